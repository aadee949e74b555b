"""Post-discharge follow-up: the rate of timely patient contact, excluding readmissions.

Windows count the UTC hour boundaries crossed, so 10:59 to 11:01 is one hour. ``encounters`` is always the
output of ``silver.discharges.encounter_union``.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import flag, safe_ratio
from wardlake.functions.times import (
    SECONDS_PER_HOUR,
    count_boundaries_crossed,
    month_of,
    utc_wall_clock,
)
from wardlake.operators.copies import count_copies, multiply_copies
from wardlake.operators.intervals import sum_covering_weights, join_covering_intervals
from wardlake.operators.lookup import lookup, drop_null_keys
from wardlake.operators.picks import keep_min_by, nulls_last
from wardlake.operators.timeline import attach_next
from wardlake.sources.scratch import Scratch

FOLLOWUP_HOURS = 168

VISIT_KEY = ("mpi_id", "encounter_id")
NOTIFICATION_KEY = (*VISIT_KEY, "notif_ts")
CARE_CONTEXT = ("provider_id", "facility_id", "payer_id")
MEASURE_KEY = ("kpi_month", *CARE_CONTEXT)
MEASURE_COUNTS = ("disch_notif_cnt", "eligible_cnt", "followup_cnt")


def find_first_contacts(
    notifications: DataFrame, contacts: DataFrame, keys: Sequence[str] = ("mpi_id",)
) -> DataFrame:
    """Return each distinct notification with the earliest contact at or after it, with no time limit.

    Contacts are matched on ``keys``: the patient by default, or the patient and visit with ``VISIT_KEY``.
    When contacts share a timestamp, a follow-up takes precedence.
    """
    is_follow_up = F.col("contact_type") == "FOLLOW_UP"
    with_contacts = attach_next(
        notifications.select(*NOTIFICATION_KEY).distinct(),
        contacts,
        keys,
        probe_time=F.unix_seconds("notif_ts"),
        event_time=F.unix_seconds("contact_ts"),
        values={
            "first_contact_ts": F.col("contact_ts"),
            "follow_up_ts": F.when(is_follow_up, F.col("contact_ts")),
        },
        count_keys=True,
    )
    first_ts = F.col("first_contact_ts")
    first_type = F.when(first_ts == F.col("follow_up_ts"), "FOLLOW_UP").when(
        first_ts.isNotNull(), "OTHER"
    )
    return with_contacts.select(
        *NOTIFICATION_KEY,
        first_ts,
        first_type.alias("first_contact_type"),
        count_boundaries_crossed(
            F.unix_seconds("notif_ts"), F.unix_seconds(first_ts), SECONDS_PER_HOUR
        ).alias("hours_to_contact"),
    )


def find_readmitted_discharges(
    encounters: DataFrame, hours: int = FOLLOWUP_HOURS
) -> DataFrame:
    """Return discharges whose patient was readmitted within ``hours``, with the count in ``readmissions``."""
    visits = drop_null_keys(encounters, ["mpi_id"])
    is_discharged = F.isnotnull("discharge_ts")
    with_counts = sum_covering_weights(
        is_discharged,
        visits,
        ["mpi_id"],
        **_readmission_window(hours),
        weights={"readmissions": F.lit(1)},
    )
    return with_counts.filter(F.col("readmissions") > 0).select(
        *VISIT_KEY, "discharge_ts", "readmissions"
    )


def build_readmit_pairs(
    encounters: DataFrame,
    scratch: Scratch,
    hours: int = FOLLOWUP_HOURS,
    readmitted: DataFrame | None = None,
) -> DataFrame:
    """Pair each discharge with the patient's admissions in the next ``hours``, counting duplicates in ``copies``.

    Only discharges that ``find_readmitted_discharges`` returns for the same window have pairs. Pass that output
    as ``readmitted`` if it is already available.
    """
    discharges = encounters if readmitted is None else readmitted
    prior = discharges.select(
        "mpi_id", F.col("encounter_id").alias("prior_enc_id"), "discharge_ts"
    )
    admissions = encounters.select(
        "mpi_id", F.col("encounter_id").alias("readmit_enc_id"), "admit_ts"
    )
    join_inputs = (count_copies(prior), count_copies(admissions, "admission_copies"))
    pairs = join_covering_intervals(
        *join_inputs,
        ["mpi_id"],
        scratch,
        **_readmission_window(hours),
        cell_widths=[(hours + 1) * SECONDS_PER_HOUR],
    )
    return multiply_copies(pairs, "admission_copies").select(
        *prior.columns, "readmit_enc_id", "admit_ts", "copies"
    )


def flag_notifications(
    first_contacts: DataFrame, readmitted: DataFrame, hours: int = FOLLOWUP_HOURS
) -> DataFrame:
    """Add flags for contact within ``hours`` and for readmission to the output of ``find_first_contacts``.

    ``readmitted`` is the output of ``find_readmitted_discharges``.
    """
    readmitted_visits = (
        readmitted.select(*VISIT_KEY).distinct().withColumn("readmitted", F.lit(True))
    )
    return lookup(first_contacts, readmitted_visits, VISIT_KEY).select(
        *first_contacts.columns,
        flag(F.col("hours_to_contact") <= hours).alias("followup_flag"),
        flag(F.col("readmitted")).alias("readmit_flag"),
    )


def attribute_notifications(flags: DataFrame, encounters: DataFrame) -> DataFrame:
    """Assign each flagged notification a ``MEASURE_KEY``, using the visit's record with the latest discharge."""
    records = drop_null_keys(encounters, VISIT_KEY).select(
        *VISIT_KEY, "discharge_ts", *CARE_CONTEXT
    )
    latest_records = keep_min_by(
        records, VISIT_KEY, nulls_last(-F.unix_seconds("discharge_ts"), *CARE_CONTEXT)
    )
    # Most visits have no notification. Filter them out while still partitioned by visit to reduce the lookup's shuffle.
    notified_visits = latest_records.join(
        flags.select(*VISIT_KEY).distinct(), list(VISIT_KEY), "left_semi"
    )
    return lookup(flags, notified_visits, VISIT_KEY).select(
        "mpi_id",
        month_of(utc_wall_clock("notif_ts")).alias("kpi_month"),
        *CARE_CONTEXT,
        "followup_flag",
        "readmit_flag",
    )


def monthly_followup(attributed: DataFrame) -> DataFrame:
    """Compute the monthly on-time follow-up rate among eligible notifications (those without a readmission)."""
    is_eligible = F.col("readmit_flag") == 0
    counts = attributed.groupBy(*MEASURE_KEY).agg(
        F.count("*").alias("disch_notif_cnt"),
        F.count_if(is_eligible).alias("eligible_cnt"),
        F.count_if(is_eligible & (F.col("followup_flag") == 1)).alias("followup_cnt"),
    )
    return with_followup_rate(counts)


def with_followup_rate(counts: DataFrame) -> DataFrame:
    """Add ``followup_pct``, computed from the ``MEASURE_COUNTS`` columns."""
    return counts.withColumn(
        "followup_pct",
        safe_ratio(F.col("followup_cnt"), F.col("eligible_cnt"), per=100),
    )


def get_recent_notifications(flags: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Return flagged notifications from ``days`` before ``as_of`` (UTC) onwards, newest first."""
    cutoff = as_of.replace(tzinfo=UTC) - timedelta(days=days)
    return flags.filter(F.col("notif_ts") >= cutoff).orderBy(
        F.desc("notif_ts"), *VISIT_KEY
    )


def _readmission_window(hours: int) -> dict[str, Column]:
    """Return the range join arguments that match an admission to prior discharges.

    The lookback window starts ``hours`` before the admission, truncated to the hour, and ends just before it.
    """
    admit_seconds = F.unix_seconds("admit_ts")
    window_start = (
        F.floor(admit_seconds / SECONDS_PER_HOUR) - hours
    ) * SECONDS_PER_HOUR
    return {
        "at": F.unix_seconds("discharge_ts"),
        "start": window_start,
        "end": admit_seconds - 1,
    }
