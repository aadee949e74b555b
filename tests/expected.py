"""Helpers to compute expected results from the SQL definitions and compare them with Spark output."""

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from wardlake.queries.definitions import definitions, read_macro_sql, read_by
from wardlake.sources.schemas import INPUT_SCHEMAS


class ExpectedTables:
    """Evaluate the SQL definitions in DuckDB over a directory of input tables, materializing each once."""

    def __init__(self, data_dir: str) -> None:
        self.connection = duckdb.connect()
        self.connection.execute(read_macro_sql())
        self._built: set[str] = set()
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            self.connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
            )

    def table(self, name: str) -> pa.Table:
        """Return the result of the named SQL definition."""
        return self.query(f"FROM {name}")

    def query(self, sql: str) -> pa.Table:
        """Run a SQL query over the inputs and definitions, materializing its dependencies first."""
        for dependency in read_by(sql):
            if dependency not in self._built:
                self.connection.execute(
                    f"CREATE TABLE {dependency} AS {definitions()[dependency]}"
                )
                self._built.add(dependency)
        return pa.table(self.connection.sql(sql))


def prefetch_results(
    request: pytest.FixtureRequest, query: Callable[[str], DataFrame]
) -> Iterator[dict[str, Future]]:
    """Prefetch the result for each ``name`` in the module's selected tests, concurrently to keep all cores busy."""
    selected = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in selected)
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(lambda query_name: query(query_name).toArrow(), name)
        for name in names
    }
    pool.shutdown(cancel_futures=True)


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that both inputs have the same columns and rows, including duplicate counts and ignoring row order."""
    left, right = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        left.column_names == right.column_names
    ), f"{left.column_names} != {right.column_names}"
    actual_rows, expected_rows = (
        Counter(map(_normalize_value, table.to_pylist())) for table in (left, right)
    )
    extra = sorted(actual_rows - expected_rows, key=repr)
    missing = sorted(expected_rows - actual_rows, key=repr)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def _normalize_value(value: object) -> object:
    match value:
        case dict():
            return tuple(map(_normalize_value, value.values()))
        case list():
            return tuple(map(_normalize_value, value))
        case datetime(tzinfo=tz) if tz is not None:
            return value.astimezone(UTC).replace(tzinfo=None)
        case _:
            return value
