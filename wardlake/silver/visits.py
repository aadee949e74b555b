"""Merge overlapping HL7, C-CDA and CSV encounter reports into one visit per stay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.intervals import sum_covering_weights
from wardlake.operators.lookup import lookup, drop_null_keys
from wardlake.operators.running import SECONDS_PER_BLOCK, forward_fill

_FEEDS = ("CSV", "HL7", "CCDA")


def merge_reports(encounters: DataFrame) -> DataFrame:
    """Merge each patient's ``encounter_union`` reports whose intervals overlap or touch, directly or transitively.

    A report without a valid discharge covers only its admission time, and one without a patient or an admission is
    dropped. An admission starts a new visit if no earlier report is still active. A sweep-line algorithm determines
    this, avoiding pairwise comparisons and the need to hold a patient's full history in one task.
    """
    admit_seconds = F.unix_seconds("admit_ts")
    end_ts = F.greatest("admit_ts", "discharge_ts")
    admission_key = ["mpi_id", "admit_ts"]
    reports = drop_null_keys(encounters, admission_key)
    sweep_kwargs = {
        "at": admit_seconds,
        "start": admit_seconds + 1,
        "end": F.unix_seconds(end_ts),
        "weights": {"running": F.lit(1)},
    }
    admissions = sum_covering_weights(
        reports.select(*admission_key).distinct(), reports, ["mpi_id"], **sweep_kwargs
    )
    visit_boundaries = admissions.select(
        *admission_key,
        F.when(F.col("running") == 0, F.col("admit_ts")).alias("start_ts"),
    )
    visit_starts = forward_fill(
        visit_boundaries, ["mpi_id"], admit_seconds, "start_ts", SECONDS_PER_BLOCK
    )
    return (
        lookup(reports, visit_starts, admission_key)
        .groupBy("mpi_id", "start_ts")
        .agg(
            F.max(end_ts).alias("end_ts"),
            *(
                F.count_if(F.col("source_system") == feed).alias(
                    f"{feed.lower()}_reports"
                )
                for feed in _FEEDS
            ),
            F.sort_array(F.collect_set("encounter_id")).alias("encounter_ids"),
        )
    )
