"""Point-in-interval range joins and aggregations.

Times are columns of whole seconds, and intervals include both endpoints. Null keys, null times
and intervals that end before they start never match.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.lookup import lookup, drop_null_keys
from wardlake.operators.pairs import skew_join
from wardlake.operators.timeline import attach_next, attach_totals
from wardlake.sources.scratch import Scratch

# Offset in seconds that makes every timestamp in the years 1 to 9999 positive.
_SHIFT = 2**36


def join_covering_intervals(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    scratch: Scratch,
    *,
    at: Column,
    start: Column,
    end: Column,
    cell_widths: Sequence[int],
) -> DataFrame:
    """Join each point to every interval with the same key that covers it.

    Time is binned into cells, and rows are only joined within a cell, so cost scales with the number of matches
    rather than quadratically with a key's rows. An interval uses the narrowest of ``cell_widths`` that it fits
    into and so spans at most two cells, even if a mistyped year makes it decades long. The widths only
    affect performance. Skewed cells are split across many tasks.
    """
    widths = sorted(cell_widths)
    best_fit_width = F.coalesce(
        *(F.when(end - start <= width, width) for width in widths[:-1]),
        F.lit(widths[-1]),
    )
    cell_width = F.col("_width")
    binned_intervals_df = (
        intervals_df.filter(start <= end)
        .withColumn("_width", best_fit_width)
        .withColumn(
            "_cell",
            F.explode(
                F.sequence(F.floor(start / cell_width), F.floor(end / cell_width))
            ),
        )
    )
    binned_points_df = (
        drop_null_keys(points_df, keys)
        .filter(at.isNotNull())
        .withColumn("_width", F.explode(F.lit(widths)))
        .withColumn("_cell", F.floor(at / cell_width))
    )
    candidates_df = skew_join(
        binned_points_df, binned_intervals_df, [*keys, "_width", "_cell"], scratch
    )
    return candidates_df.filter(at.between(start, end)).drop("_width", "_cell")


def sum_covering_weights(
    points: DataFrame | Column,
    intervals_df: DataFrame,
    keys: Sequence[str],
    *,
    at: Column,
    start: Column,
    end: Column,
    weights: Mapping[str, Column],
) -> DataFrame:
    """Sum each weight over the intervals that cover each point, without materializing the matching pairs.

    Uses a running total: an interval adds its weights at its start and subtracts them after its end. Points that are
    themselves rows of ``intervals_df`` can be passed as a filter condition, which avoids a separate scan.
    """
    boundaries = F.array(
        F.struct(start.alias("_edge"), F.lit(1).alias("_sign")),
        F.struct((end + 1).alias("_edge"), F.lit(-1).alias("_sign")),
    )
    if isinstance(points, Column):
        # A row without a valid interval may still be a point. Only its start event acts as a probe.
        events_df = intervals_df.select("*", F.inline(boundaries)).withColumn(
            "_edge", F.when(start <= end, F.col("_edge"))
        )
        points = points & (F.col("_sign") == 1)
    else:
        events_df = intervals_df.filter(start <= end).select("*", F.inline(boundaries))
    deltas = {name: weight * F.col("_sign") for name, weight in weights.items()}
    totals_df = attach_totals(
        points,
        events_df,
        keys,
        probe_time=at,
        event_time=F.col("_edge"),
        values=deltas,
        count_keys=True,
    )
    return totals_df.drop("_edge", "_sign")


def min_covering_value(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    *,
    at: Column,
    start: Column,
    end: Column,
    value: Column,
) -> DataFrame:
    """Return each distinct covered point with its intervals' minimum value as ``least``, without materializing pairs.

    An interval's level is the highest bit in which its endpoints differ. At that level it covers the end of an
    even cell and the start of the next odd cell. Only one endpoint matters within each cell, so one
    as-of join per level finds the minimum: backwards in even cells and forwards in odd ones. A point
    probes only the levels that occur among its key's intervals.
    """

    def assign_cells(df: DataFrame, time: Column) -> DataFrame:
        cell = F.call_function("shiftright", time + _SHIFT, F.col("_level"))
        return df.withColumns(
            {"_cell": cell, "_towards": F.when(cell % 2 == 0, -time).otherwise(time)}
        )

    level = F.length(F.bin((start + _SHIFT).bitwiseXOR(end + _SHIFT))) - 1
    endpoints_df = (
        intervals_df.filter(start <= end)
        .withColumn("_level", level)
        .withColumn("_end", F.explode(F.array(start, end)))
    )
    joined_df = attach_next(
        assign_cells(
            lookup(
                points_df,
                endpoints_df.select(*keys, "_level").distinct(),
                keys,
                "inner",
            ),
            at,
        ),
        assign_cells(endpoints_df, F.col("_end")),
        [*keys, "_level", "_cell"],
        probe_time=F.col("_towards"),
        event_time=F.col("_towards"),
        values={"least": value},
    )
    return (
        joined_df.filter(F.isnotnull("least"))
        .groupBy(*points_df.columns)
        .agg(F.min("least").alias("least"))
    )
