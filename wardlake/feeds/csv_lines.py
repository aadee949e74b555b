"""Parse raw CSV lines into one table of string columns per entity."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.csv import split_values
from wardlake.functions.text import clean, lookup_value, trim
from wardlake.operators.lookup import drop_null_keys
from wardlake.operators.picks import keep_max_by
from wardlake.sources.schemas import EXTRACT_COLUMNS, EXTRACT_LINEAGE


def split_records(
    lines: DataFrame, entities: Iterable[str] = EXTRACT_COLUMNS
) -> DataFrame:
    """Parse each data line in the entities' files into lineage columns, ``entity`` and ``field_values``.

    The file's base name determines its entity. ``field_values`` is padded with nulls or truncated to the
    entity's column count. Headers and blank lines are dropped, and lines loaded more than once are deduplicated.
    """
    column_counts = {entity: len(EXTRACT_COLUMNS[entity]) for entity in entities}
    base_name = F.substring_index("src_filename", "/", -1)
    records = (
        lines.select(*EXTRACT_LINEAGE, "raw_line")
        .filter(
            (F.col("src_row_number") > 1)
            & base_name.isin([f"{entity}.csv" for entity in column_counts])
        )
        .filter(trim("raw_line") != "")
        .distinct()
        .withColumn("entity", F.substring_index(base_name, ".", 1))
    )
    column_count = lookup_value("entity", column_counts)
    padded = F.concat(
        split_values(F.col("raw_line")),
        F.array_repeat(F.lit(None).cast("string"), column_count),
    )
    return records.select(
        *EXTRACT_LINEAGE,
        "entity",
        F.slice(padded, 1, column_count).alias("field_values"),
    )


def build_entity_table(records: DataFrame, entity: str) -> DataFrame:
    """Filter ``split_records`` output to one entity and map its values to columns by position."""
    column_exprs = [
        f"field_values[{index}] AS `{name}`"
        for index, name in enumerate(EXTRACT_COLUMNS[entity])
    ]
    return records.filter(F.col("entity") == entity).selectExpr(
        *column_exprs, *EXTRACT_LINEAGE
    )


def get_latest_by_id(extract: DataFrame, key: str, *columns: Column) -> DataFrame:
    """Return each cleaned ``id``, aliased as ``key``, with ``columns`` from its last delivered row."""
    versions = drop_null_keys(
        extract.select(clean("id").alias(key), *columns, *EXTRACT_LINEAGE), [key]
    )
    return keep_max_by(versions, [key], EXTRACT_LINEAGE).drop(*EXTRACT_LINEAGE)
