"""DataFrame helpers for unions, schema alignment, unnesting, repartitioning and clustering."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import ColumnOrName

_SMALL_INPUT_BYTES_PER_CORE = 2 * 1024 * 1024


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def align_by_keys(dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that have at most one row per key, in one shuffle instead of a chain of outer joins."""
    union_df = union_by_name(*dfs)
    value_cols = [name for name in union_df.columns if name not in keys]
    return union_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in value_cols)
    )


def conform_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select ``{name: source column}`` case-insensitively. Missing source columns become null string columns."""
    available_cols = {name.lower(): name for name in df.columns}
    null_string = F.lit(None).cast("string")
    return df.select(
        *(
            (
                F.col(available_cols[source.lower()])
                if source.lower() in available_cols
                else null_string
            ).alias(name)
            for name, source in column_mapping.items()
        )
    )


def unnest(
    df: DataFrame,
    array_col: ColumnOrName,
    item_col: str,
    position_col: str | None = None,
) -> DataFrame:
    """Explode an array into ``item_col``, with each element's 1-based position in ``position_col`` if given.

    Uses an outer explode and a filter, because Catalyst adds an empty-array check before a plain explode,
    which would evaluate an expensive array expression two more times.
    """
    exploded_df = df.select(
        "*", F.posexplode_outer(array_col).alias("_index", item_col)
    ).filter("_index IS NOT NULL")
    if position_col:
        exploded_df = exploded_df.withColumn(position_col, F.col("_index") + 1)
    return exploded_df.drop("_index")


def repartition_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash-partition rows across all shuffle partitions, for work that is expensive relative to its input size.

    An explicit partition count prevents Spark from coalescing partitions that look small.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )


def clustered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, so that filters on the columns can skip most files.

    The row hash is the last partitioning expression, which lets a skewed value span several files.
    """
    if not columns:
        return df
    return df.repartitionByRange(
        *columns, F.xxhash64(*df.columns)
    ).sortWithinPartitions(*columns)


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Return the hash bucket of a key."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)) if num_buckets > 1 else F.lit(0)


def find_candidate_buckets(
    df: DataFrame, key: str, num_buckets: int
) -> Collection[int]:
    """Return the hash buckets that may contain keys from ``df``."""
    return (
        {
            row[0]
            for row in df.select(hash_bucket(key, num_buckets)).distinct().collect()
        }
        if num_buckets > 1
        else {0}
    )


def apply_on_all_cores(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a compute-intensive transform using every core, even if the input is small.

    Spark sizes tasks by input bytes, so a few megabytes, such as a streaming micro-batch, would run on one or
    two cores. Such inputs are repartitioned first. Large inputs have enough partitions and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(plan_leaves.apply(index).stats().sizeInBytes()))
        for index in range(plan_leaves.size())
    )
    if input_bytes >= num_cores * _SMALL_INPUT_BYTES_PER_CORE:
        return transform(df)
    return transform(df.repartition(num_cores))
