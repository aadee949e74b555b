"""Bronze tables for the HL7 feed: lines linked to their messages, and one table per segment type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.feeds.hl7_messages import find_long_files, assign_lines_to_messages
from wardlake.feeds.hl7_segments import LAYOUTS, override_layouts, build_segment_table
from wardlake.functions.times import wall_clock_literal
from wardlake.plans import inputs
from wardlake.plans.run import BRONZE, SILVER, Run, Table, table
from wardlake.silver.orders import summarize_order_results

# Up to this many segment tables can share unpartitioned data. Beyond that, partitioning by type is cheaper.
_MAX_MIXED_TYPES = 3


@table(BRONZE, partition_by=["segment_group"])
def hl7_bronze_load(run: Run) -> DataFrame:
    """All HL7 lines with their message, patient and processing timestamp."""
    # Malformed lines have arbitrary text as their segment type, which must not end up in partition paths.
    segment_type = F.col("segment_type")
    segment_group = F.when(segment_type.isin(*LAYOUTS), segment_type).otherwise("other")
    linked_df = _link_segments_to_messages(run)
    return linked_df.withColumns(
        {
            "process_ts": wall_clock_literal(run.started_at),
            "segment_group": segment_group,
        }
    )


def _link_segments_to_messages(
    run: Run, segment_types: Sequence[str] | None = None
) -> DataFrame:
    lines_df = inputs.hl7_lines(run)
    return assign_lines_to_messages(
        lines_df,
        segment_types,
        names=run.remembered("long HL7 files", lambda: find_long_files(lines_df)),
    )


def _project_segment(run: Run, linked_df: DataFrame, segment_type: str) -> DataFrame:
    return build_segment_table(
        linked_df, segment_type, override_layouts(run.settings.hl7_fields)[segment_type]
    )


def _define_segment_table(segment_type: str) -> Table:
    def build(run: Run) -> DataFrame:
        if not run.has(hl7_bronze_load):
            return _project_segment(
                run, _link_segments_to_messages(run, [segment_type]), segment_type
            )
        segment_df = hl7_bronze_load(run).filter(F.col("segment_group") == segment_type)
        return _project_segment(run, segment_df, segment_type).withColumn(
            "process_ts", wall_clock_literal(run.started_at)
        )

    return Table(BRONZE, f"hl7_{segment_type.lower()}", build)


SEGMENT_TABLES = {
    segment_type: _define_segment_table(segment_type) for segment_type in LAYOUTS
}


def get_segment_table(run: Run, segment_type: str) -> DataFrame:
    """Return the table for a segment type."""
    return SEGMENT_TABLES[segment_type](run)


def materialize_segments(run: Run, segment_types: Sequence[str]) -> None:
    """Materialize several segment tables in a single pass over the lines instead of one pass per table."""
    missing_types = [
        segment_type
        for segment_type in segment_types
        if not run.has(SEGMENT_TABLES[segment_type])
    ]
    if missing_types:
        linked_df = _materialize_linked_segments(run, missing_types)
        for segment_type in missing_types:
            run.provide(
                SEGMENT_TABLES[segment_type],
                _project_segment(run, linked_df, segment_type),
            )


def _materialize_linked_segments(run: Run, segment_types: Sequence[str]) -> DataFrame:
    linked_df = _link_segments_to_messages(run, segment_types)
    if len(segment_types) <= _MAX_MIXED_TYPES:
        return run.scratch.hold(linked_df)
    # A partitioned write needs a sort. Rebalancing moves it out of the tasks that already sort the lines twice.
    return run.scratch.partitioned_by("segment_type").hold(
        linked_df.hint("rebalance", "segment_type")
    )


@table(SILVER)
def hl7_order_results(run: Run) -> DataFrame:
    """Each order with its results and turnaround time."""
    materialize_segments(run, ["ORC", "OBR", "OBX"])
    return summarize_order_results(
        get_segment_table(run, "ORC"),
        get_segment_table(run, "OBR"),
        get_segment_table(run, "OBX"),
    )


def load_hl7(run: Run) -> None:
    """Link all lines to their messages once, then overwrite each of the eleven segment tables from the result."""
    run.publish(hl7_bronze_load, *SEGMENT_TABLES.values())
