"""Forward and backward as-of joins that avoid materializing probe-event pairs.

Probes and events are merged into one timeline with a single row per key and second, so a block has at most
one row per second regardless of key skew. The probes are scanned twice, once to build the timeline and once
to join the results back, so they should come from a materialized table.

Block aggregation takes several shuffles and is only needed for skewed keys. ``count_keys`` eagerly runs a job to
detect those keys, and all other keys use a single window with one shuffle. The results are the same.

For a self-join, pass ``probes`` as a filter condition on ``events``. The count and the window then scan the table
once each, rather than once per side.

Time columns must be in whole seconds.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.frames import union_by_name
from wardlake.operators.lookup import lookup, drop_null_keys
from wardlake.operators.running import SECONDS_PER_BLOCK, running_min, running_sum

# A key is considered skewed if its combined probe and event count exceeds this threshold.
ROWS_PER_WINDOW = 20_000

# Above this number of skewed keys, all keys are treated as skewed.
_MAX_NAMED_KEYS = 1000


def attach_next(
    probes: DataFrame | Column,
    events_df: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: Column,
    event_time: Column,
    values: Mapping[str, Column],
    count_keys: bool = False,
) -> DataFrame:
    """Add to each probe the minimum of each value over its key's events at or after ``probe_time``.

    To get the next event, pass the event time, or a struct whose first field is the event time, as a value.
    Nulls are ignored separately for each value. Null keys and times never match.
    """
    return _aggregate_as_of(
        probes,
        events_df,
        keys,
        -probe_time,
        -event_time,
        values,
        F.min,
        running_min,
        count_keys,
    )


def attach_totals(
    probes: DataFrame | Column,
    events_df: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: Column,
    event_time: Column,
    values: Mapping[str, Column],
    count_keys: bool = False,
) -> DataFrame:
    """Add to each probe the sum of each value over its key's events at or before ``probe_time``, or 0 if none."""
    totals_df = _aggregate_as_of(
        probes,
        events_df,
        keys,
        probe_time,
        event_time,
        values,
        F.sum,
        running_sum,
        count_keys,
    )
    return totals_df.fillna(0, list(values))


def _aggregate_as_of(
    probes: DataFrame | Column,
    events_df: DataFrame,
    keys: Sequence[str],
    probe_time: Column,
    event_time: Column,
    values: Mapping[str, Column],
    aggregate: Callable[[str], Column],
    running: Callable[..., DataFrame],
    count_keys: bool,
) -> DataFrame:
    """Apply ``aggregate`` to each value as of each probe's time. ``running`` is its block-based equivalent."""
    timeline_keys = [*keys, "_second"]
    value_cols = [value.alias(name) for name, value in values.items()]
    is_self_join = isinstance(probes, Column)
    join_sides = (
        (events_df.filter(probes) if is_self_join else probes).withColumn(
            "_second", probe_time
        ),
        drop_null_keys(
            events_df.select(*keys, event_time.alias("_second"), *value_cols),
            timeline_keys,
        ),
    )
    if is_self_join:
        combined_df = _as_probes_and_events(
            probes, events_df, keys, probe_time, event_time, values
        )
    else:
        combined_df = union_by_name(
            join_sides[0].withColumn("_is_probe", F.lit(True)), join_sides[1]
        )

    def aggregate_over_window(df: DataFrame) -> DataFrame:
        # A probe with a null time sorts before every event.
        window = (
            Window.partitionBy(*keys)
            .orderBy("_second")
            .rangeBetween(Window.unboundedPreceding, 0)
        )
        running_df = df.withColumns(
            {name: aggregate(name).over(window) for name in values}
        )
        return running_df.filter("_is_probe").drop("_second", "_is_probe")

    def aggregate_in_blocks(
        probe_side_df: DataFrame, event_side_df: DataFrame
    ) -> DataFrame:
        union_df = union_by_name(
            event_side_df,
            drop_null_keys(probe_side_df.select(*timeline_keys), timeline_keys),
        )
        timeline_df = union_df.groupBy(*timeline_keys).agg(
            *(aggregate(name).alias(name) for name in values)
        )
        running_df = running(
            timeline_df, keys, F.col("_second"), list(values), SECONDS_PER_BLOCK
        )
        return lookup(probe_side_df, running_df, timeline_keys).drop("_second")

    if not count_keys:
        return aggregate_in_blocks(*join_sides)
    # A key must hash to the same value on both sides, even if one side uses a wider type.
    key_hash = F.xxhash64(
        F.struct(*(F.col(key).cast(combined_df.schema[key].dataType) for key in keys))
    )
    counts_df = combined_df.groupBy(key_hash.alias("key_hash")).count()
    skewed_hashes = [
        row.key_hash
        for row in counts_df.filter(F.col("count") > ROWS_PER_WINDOW).take(
            _MAX_NAMED_KEYS + 1
        )
    ]
    if not skewed_hashes:
        return aggregate_over_window(combined_df)
    if len(skewed_hashes) > _MAX_NAMED_KEYS:
        return aggregate_in_blocks(*join_sides)
    is_skewed = key_hash.isin(skewed_hashes)
    non_skewed_df = aggregate_over_window(combined_df.filter(~is_skewed))
    return non_skewed_df.unionByName(
        aggregate_in_blocks(*(side.filter(is_skewed) for side in join_sides))
    )


def _as_probes_and_events(
    probe_filter: Column,
    rows: DataFrame,
    keys: Sequence[str],
    probe_time: Column,
    event_time: Column,
    values: Mapping[str, Column],
) -> DataFrame:
    """Explode each row into a probe row with its original columns and an event row with ``values``, as applicable."""
    is_probe = F.col("_is_probe")
    is_event = reduce(and_, map(F.isnotnull, [*keys, event_time]))
    exploded_df = rows.withColumn(
        "_is_probe",
        F.explode(F.array(F.when(probe_filter, True), F.when(is_event, False))),
    )
    return exploded_df.filter(is_probe.isNotNull()).select(
        *(
            name if name in keys else F.when(is_probe, F.col(name)).alias(name)
            for name in rows.columns
        ),
        F.when(is_probe, probe_time).otherwise(event_time).alias("_second"),
        is_probe,
        *(F.when(~is_probe, value).alias(name) for name, value in values.items()),
    )
