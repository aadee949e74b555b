"""Deduplicate to one row per key with an aggregate, so that hot keys are reduced before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import ColumnOrName, as_column


def nulls_last(*columns: ColumnOrName) -> list[Column]:
    """Build ordering expressions for ``keep_min_by`` that sort nulls last."""
    return [
        expr for column in map(as_column, columns) for expr in (column.isNull(), column)
    ]


def keep_min_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the row with the minimum ``order_by`` values per key. Null keys form a group, and nulls sort lowest."""
    return _keep_one_per_key(df, keys, order_by, F.min_by)


def keep_max_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the row with the maximum ``order_by`` values per key. Null keys form a group, and nulls sort lowest."""
    return _keep_one_per_key(df, keys, order_by, F.max_by)


def _keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_fn(value_struct, F.struct(*order_by)).alias("_picked")
    )
    return deduplicated_df.select(
        *(name if name in keys else f"_picked.{name}" for name in df.columns)
    )
