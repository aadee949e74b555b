"""Inputs to the follow-up KPIs: encounters, discharge notifications and post-discharge contacts.

Times in these tables are compared across feeds and sites, so they use master patient IDs and absolute
timestamps. The ``master_ids`` argument is always the result of ``identity.master_ids``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.feeds.hl7_messages import MESSAGE_KEY
from wardlake.functions.text import (
    clean,
    clean_columns,
    first_clean,
    matches,
    or_else,
    trim,
)
from wardlake.functions.times import ccda_instant, csv_instant
from wardlake.operators.copies import count_copies, join_counted
from wardlake.operators.frames import union_by_name
from wardlake.silver.identity import replace_with_master_id

# The HL7 trigger event for a discharge.
DISCHARGE_EVENT = "A03"

# Matches the care plan reasons that indicate a follow-up contact.
FOLLOW_UP_PATTERN = "PHONE|CALL|OUTREACH|FOLLOW[- ]?UP|APPT"


def encounter_union(
    hl7_pv1: DataFrame,
    ccda_encounters: DataFrame,
    csv_encounters: DataFrame,
    master_ids: DataFrame,
) -> DataFrame:
    """Return one row per source encounter record, with facility, provider and payer where available."""
    csv_df = csv_encounters.select(
        *clean_columns(patient_id="patient", encounter_id="id"),
        F.lit("CSV").alias("source_system"),
        *clean_columns(encounter_class="encounterclass"),
        csv_instant("start_raw").alias("admit_ts"),
        csv_instant("stop_raw").alias("discharge_ts"),
        *clean_columns(
            facility_id="organization", provider_id="provider", payer_id="payer"
        ),
    )
    hl7_df = hl7_pv1.select(
        *clean_columns(
            "patient_id", encounter_id="visit_number", encounter_class="patient_class"
        ),
        F.lit("HL7").alias("source_system"),
        F.col("admit_dt_tz").alias("admit_ts"),
        F.col("discharge_dt_tz").alias("discharge_ts"),
        *clean_columns(facility_id="loc_facility", provider_id="attending_id"),
    )
    ccda_df = ccda_encounters.select(
        *clean_columns("patient_id"),
        _statement_id().alias("encounter_id"),
        F.lit("CCDA").alias("source_system"),
        ccda_instant("start_raw").alias("admit_ts"),
        ccda_instant("stop_raw").alias("discharge_ts"),
    )
    return replace_with_master_id(union_by_name(csv_df, hl7_df, ccda_df), master_ids)


def count_notifications(
    hl7_evn: DataFrame, hl7_pv1: DataFrame, ccda_plans: DataFrame, master_ids: DataFrame
) -> DataFrame:
    """Return discharge notifications with their occurrence counts in ``copies``.

    An HL7 discharge event produces one notification per visit in its message, and every C-CDA care plan entry
    counts as a discharge instruction.
    """
    discharge_events = hl7_evn.filter(
        trim("event_type_code").endswith(DISCHARGE_EVENT)
    ).select(
        *MESSAGE_KEY,
        *clean_columns("patient_id"),
        F.col("event_occurred_tz").alias("notif_ts"),
    )
    visits = hl7_pv1.select(*MESSAGE_KEY, *clean_columns(encounter_id="visit_number"))
    hl7_df = join_counted(count_copies(discharge_events), visits, MESSAGE_KEY).select(
        "patient_id",
        "encounter_id",
        "notif_ts",
        F.lit("HL7").alias("source_system"),
        F.lit("HL7_A03").alias("notif_type"),
        "copies",
    )
    ccda_df = ccda_plans.select(
        *clean_columns("patient_id"),
        _statement_id().alias("encounter_id"),
        ccda_instant("start_raw").alias("notif_ts"),
        F.lit("CCDA").alias("source_system"),
        F.lit("CCDA_DISCHARGE_INST").alias("notif_type"),
        F.lit(1).alias("copies"),
    )
    return replace_with_master_id(union_by_name(hl7_df, ccda_df), master_ids)


def post_discharge_contacts(
    careplans: DataFrame, master_ids: DataFrame, full_match: bool = True
) -> DataFrame:
    """Return one contact per care plan, timestamped at the plan's start.

    The contact type is ``FOLLOW_UP`` if the entire reason matches ``FOLLOW_UP_PATTERN``. With
    ``full_match=False``, a substring match is enough.
    """
    reason = F.upper(first_clean("reasondescription", "description"))
    is_follow_up = matches(reason, FOLLOW_UP_PATTERN, full_match)
    contacts = careplans.select(
        *clean_columns(patient_id="patient", encounter_id="encounter"),
        csv_instant("start_raw").alias("contact_ts"),
        F.when(is_follow_up, "FOLLOW_UP").otherwise("OTHER").alias("contact_type"),
        F.lit("CSV").alias("source_system"),
    )
    return replace_with_master_id(contacts, master_ids)


def union_patient_events(
    encounters: DataFrame, notifications: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Union encounters, notifications and contacts into one event table with ``kind``, ``event_ts`` and ``detail``."""

    def to_events(
        df: DataFrame,
        kind: str,
        time_column: str,
        detail_column: str,
        *extra_columns: str
    ) -> DataFrame:
        event_columns = (
            F.col(time_column).alias("event_ts"),
            F.col(detail_column).alias("detail"),
            *extra_columns,
        )
        return df.select(
            F.lit(kind).alias("kind"),
            "mpi_id",
            "encounter_id",
            "source_system",
            *event_columns,
        )

    encounter_columns = ("discharge_ts", "facility_id", "provider_id", "payer_id")
    return union_by_name(
        to_events(
            encounters, "encounter", "admit_ts", "encounter_class", *encounter_columns
        ),
        to_events(notifications, "notification", "notif_ts", "notif_type"),
        to_events(contacts, "contact", "contact_ts", "contact_type"),
    )


def _statement_id() -> Column:
    """Derive the encounter ID that C-CDA statements lack from code and start time; null if the start is missing."""
    return F.concat(
        or_else(clean("code"), ""), F.lit(":"), F.col("start_iso").cast("string")
    )
