"""Equi-joins used throughout the library wherever join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with any null key, using a filter that is pushed down to the scan (unlike ``dropna``)."""
    return (
        df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys)) if keys else df
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on identically named join keys. Null keys never match.

    Spark broadcasts the lookup table if it is small, and otherwise shuffles both sides and splits skewed
    partitions. Splitting requires each side to have its own shuffle, which a table that was just grouped
    by the same keys lacks. Null-safe equality hashes the keys differently, which forces that shuffle.
    """
    renamed_df = drop_null_keys(lookup_df, keys).withColumnsRenamed(
        {key: f"_lookup_{key}" for key in keys}
    )
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_lookup_{key}")) for key in keys]
    return df.join(renamed_df, join_conditions, how).drop(
        *(f"_lookup_{key}" for key in keys)
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys_df`` on all its columns, using null-safe equality."""
    return _null_safe_join(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in ``keys_df``: the complement of ``semi_join``."""
    return _null_safe_join(df, keys_df, "left_anti")


def filter_new_keys(
    df: DataFrame, history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in ``history_df``. Matching is null-safe, and ``df`` is read twice.

    A plain anti-join would shuffle the whole history. Filtering it to the keys in ``df`` first lets Spark
    scan it without a shuffle when ``df`` is small.
    """
    return anti_join(df, semi_join(history_df.select(*keys), df.select(*keys)))


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    renamed_df = keys_df.distinct().toDF(*(f"_lookup_{key}" for key in keys_df.columns))
    return df.join(
        renamed_df,
        [F.col(key).eqNullSafe(F.col(f"_lookup_{key}")) for key in keys_df.columns],
        how,
    )
