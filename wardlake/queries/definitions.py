"""Reference SQL definitions of the queries, for DuckDB.

Each file in ``sql/`` defines one result as simply as possible, using inequality joins and windows over all rows of
a key that would not scale. A definition references input tables and other definitions by name, and may use the
macros in ``macros.sql``. The tests validate the Spark queries against these definitions.
"""

import re
from functools import cache
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def read_macro_sql() -> str:
    """Return the SQL statements that create the macros."""
    return (_SQL_DIR / "macros.sql").read_text("utf-8")


@cache
def definitions() -> dict[str, str]:
    """Return the ``SELECT`` statement of each definition, keyed by name."""
    paths = [path for path in _SQL_DIR.iterdir() if path.name != "macros.sql"]
    return {path.name.removesuffix(".sql"): path.read_text("utf-8") for path in paths}


@cache
def read_by(sql: str) -> tuple[str, ...]:
    """Return the names of the definitions that a statement transitively depends on, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)
        if name in definitions()
    ]
    return tuple(
        dict.fromkeys(
            dep for name in direct_deps for dep in (*read_by(definitions()[name]), name)
        )
    )
