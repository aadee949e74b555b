"""Skew-resistant running aggregates that split each key across tasks.

A plain window sorts all rows of a key in one partition. Here each key's rows are split into blocks of
``block_size`` positions. The window is computed per block, then combined with the aggregate of the
preceding blocks, which comes from a summary with one row per block.

Keys must not be null, and positions must be unique within a key. This limits a block to ``block_size`` rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.times import SECONDS_PER_DAY

LINES_PER_BLOCK = 50_000
SECONDS_PER_BLOCK = 60 * SECONDS_PER_DAY


def running_min(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    columns: Sequence[str],
    block_size: int,
) -> DataFrame:
    """Replace each of ``columns`` with its running minimum per key, ordered by ``position``."""
    return _running_aggregate(rows, keys, position, columns, block_size, F.min, F.least)


def running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    columns: Sequence[str],
    block_size: int,
) -> DataFrame:
    """Replace each of ``columns`` with its running sum per key, ordered by ``position``."""
    return _running_aggregate(
        rows, keys, position, columns, block_size, F.sum, _null_safe_add
    )


def forward_fill(
    rows: DataFrame, keys: Sequence[str], position: Column, column: str, block_size: int
) -> DataFrame:
    """Fill nulls in ``column`` with the key's previous non-null value, ordered by ``position``."""
    position_and_value = F.struct(
        position.alias("position"), F.col(column).alias("value")
    )
    packed_df = rows.withColumn(
        column, F.when(F.col(column).isNotNull(), position_and_value)
    )
    filled_df = _running_aggregate(
        packed_df, keys, position, [column], block_size, F.max, F.greatest
    )
    return filled_df.withColumn(column, F.col(column)["value"])


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)


def _running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    columns: Sequence[str],
    block_size: int,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    block_keys = [*keys, "_block"]
    blocks_df = rows.withColumn("_block", F.floor(position / block_size))

    block_totals_df = blocks_df.groupBy(*block_keys).agg(
        *(aggregate(name).alias(name) for name in columns)
    )
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = block_totals_df.select(
        *block_keys,
        *(
            aggregate(name).over(prefix_window).alias(f"_carried_{name}")
            for name in columns
        ),
    )

    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_df = blocks_df.withColumns(
        {name: aggregate(name).over(block_window) for name in columns}
    )
    combined_cols = {
        name: combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
        for name in columns
    }
    return partial_df.join(prefix_df, block_keys, "left").select(
        *(combined_cols.get(name, name) for name in rows.columns)
    )
