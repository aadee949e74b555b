"""Data-quality reports that work on any table.

Where a report takes a ``weight``, each row counts as that many rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _weighted_count_if(condition: Column, weight: Column | int) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, weight)))


def count_nulls_by_source(df: DataFrame, column: str) -> DataFrame:
    """Count the nulls in a column per ``source_system``. Sources with no nulls are omitted."""
    return (
        df.filter(F.isnull(column))
        .groupBy("source_system")
        .agg(F.count("*").alias(f"null_{column}"))
    )


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Return ``row_count`` and ``distinct_keys``, which are equal if the key is unique and non-null."""
    return df.agg(
        F.count("*").alias("row_count"), F.count_distinct(key).alias("distinct_keys")
    )


def linkage_coverage(
    df: DataFrame, linked: Column, weight: Column | int = 1
) -> DataFrame:
    """Return the ``total`` row count, split into ``without_link`` and ``with_link``.

    ``linked`` indicates whether a row is linked or, for a weighted row, how many of the rows it represents are.
    """
    total = _weighted_count_if(F.lit(True), weight)
    with_link = F.zeroifnull(F.sum(linked.cast("long")))
    return df.agg(
        total.alias("total"),
        (total - with_link).alias("without_link"),
        with_link.alias("with_link"),
    )


def time_bounds(df: DataFrame, column: str) -> DataFrame:
    """Return the earliest and latest timestamps as ``min_dt`` and ``max_dt``."""
    return df.agg(F.min(column).alias("min_dt"), F.max(column).alias("max_dt"))


def count_sentinels(
    df: DataFrame, columns: Mapping[str, str], sentinel: str, weight: Column | int = 1
) -> DataFrame:
    """For each ``{count name: column}``, count the rows where the column equals the placeholder ``sentinel``."""
    return df.agg(
        *(
            _weighted_count_if(F.col(column) == sentinel, weight).alias(name)
            for name, column in columns.items()
        )
    )


def get_latest_rows(
    df: DataFrame, time_col: str, limit: int, then_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest ``limit`` rows, breaking ties by ``then_by``. Nulls sort last in every column."""
    return df.orderBy(
        F.desc_nulls_last(time_col), *map(F.asc_nulls_last, then_by)
    ).limit(limit)


def find_duplicate_groups(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the values of ``columns`` that occur more than once, ordered by ``copies`` descending."""
    counts_df = df.groupBy(*columns).agg(F.count("*").alias("copies"))
    return counts_df.filter(F.col("copies") > 1).orderBy(F.desc("copies"))
