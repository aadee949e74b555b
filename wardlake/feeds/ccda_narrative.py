"""Parse the first table and the list items in a C-CDA section's human-readable narrative block."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.feeds.ccda_documents import explode_sections
from wardlake.functions.text import or_else
from wardlake.operators.frames import unnest
from wardlake.sources.xml import Each, First

_ROWS = Each("tr", Each("td", "."))
_TABLE = {
    "head": First("thead", First("tr", Each("th", "."))),
    "body": First("tbody", _ROWS),
    "bare_rows": _ROWS,
}

# Section part required by the functions in this module.
NARRATIVE = {
    "narrative": First(
        "text", {"table": First(".//table", _TABLE), "items": Each(".//item", ".")}
    )
}

# Header aliases that source systems use for the time and code columns, in priority order.
START_HEADERS = ("start", "start date", "start time")
STOP_HEADERS = ("stop", "stop date", "stop time", "end")
CODE_HEADERS = ("code", "code / system", "code system")


def extract_table_rows(section: Column) -> Column:
    """Return the table's non-blank body rows as structs of ``headers`` (lowercased) and ``cells``.

    If the table has neither header cells nor a ``tbody``, its first row is used as the header.
    """
    table = section["narrative"]["table"]
    head = table["head"]
    body = table["body"]
    bare_rows = table["bare_rows"]
    first_row_is_header = F.get(head, 0).isNull() & body.isNull()

    header_cells = F.when(first_row_is_header, F.get(bare_rows, 0)).otherwise(
        F.coalesce(head, F.array())
    )
    headers = F.transform(header_cells, lambda header: F.lower(header))
    remaining_rows = F.slice(bare_rows, 2, F.array_size(bare_rows))
    rows = F.when(first_row_is_header, remaining_rows).otherwise(
        F.coalesce(body, bare_rows)
    )
    non_blank_rows = F.filter(
        rows, lambda cells: F.exists(cells, lambda text: text != "")
    )
    return F.transform(
        non_blank_rows,
        lambda cells: F.struct(headers.alias("headers"), cells.alias("cells")),
    )


def extract_list_items(section: Column) -> Column:
    """Return the text of each list item, at any nesting depth."""
    return section["narrative"]["items"]


def get_cell(row: Column, *aliases: str) -> Column:
    """Return the cell for the first of ``aliases`` found in the row's headers, or ``''`` if there is none."""
    headers = row["headers"]
    matched_header = F.get(
        F.filter(F.lit(list(aliases)), lambda alias: F.array_contains(headers, alias)),
        0,
    )
    return or_else(
        F.try_element_at(
            row["cells"], F.array_position(headers, matched_header).cast("int")
        ),
        "",
    )


def extract_times_and_code(row: Column) -> dict[str, Column]:
    """Extract ``start_raw``, ``stop_raw``, ``code_system`` and ``code`` from a table row.

    In a code cell such as ``http://snomed.info/sct 762952008``, the first token is the system and the last is the code.
    """
    code = get_cell(row, *CODE_HEADERS)
    return {
        "start_raw": get_cell(row, *START_HEADERS),
        "stop_raw": get_cell(row, *STOP_HEADERS),
        "code_system": F.regexp_extract(code, r"\A(http\S*+)\s", 1),
        "code": F.regexp_replace(code, r"(?s)\Ahttp.*\s", ""),
    }


def extract_narrative_rows(docs: DataFrame) -> DataFrame:
    """Explode each section's narrative table into rows, with any recognized time and code columns."""
    rows = unnest(
        explode_sections(docs, NARRATIVE),
        extract_table_rows(F.col("section")),
        "row",
        "table_row",
    )
    parsed_columns = [
        value.alias(name)
        for name, value in extract_times_and_code(F.col("row")).items()
    ]
    return rows.select(
        "file_name",
        "section_number",
        "table_row",
        "row.headers",
        "row.cells",
        *parsed_columns
    )
