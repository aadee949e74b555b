"""Conform CSV and C-CDA vaccine doses into one table, enriched with patient and visit context."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.feeds.csv_lines import get_latest_by_id
from wardlake.functions.text import clean, clean_columns, concat_non_null
from wardlake.functions.times import csv_wall_clock
from wardlake.operators.frames import union_by_name
from wardlake.operators.lookup import lookup
from wardlake.silver.patients import UNKNOWN

DOSE_COLUMNS = tuple(
    """patient_id patient_name gender city state encounter_id imm_date imm_ts code code_system description
    organization_id provider_id""".split()
)


def get_patient_context(csv_patients: DataFrame) -> DataFrame:
    """Return the name, gender, city and state from each patient's latest record."""
    full_name = concat_non_null(" ", clean("first_name"), clean("last_name")).alias(
        "patient_name"
    )
    return get_latest_by_id(
        csv_patients, "patient_id", full_name, *clean_columns("gender", "city", "state")
    )


def get_visit_context(csv_encounters: DataFrame) -> DataFrame:
    """Return the organization and provider from each visit's latest record."""
    return get_latest_by_id(
        csv_encounters,
        "encounter_id",
        *clean_columns(organization_id="organization", provider_id="provider"),
    )


def get_visit_context_for_doses(
    csv_encounters: DataFrame, csv_immunizations: DataFrame
) -> DataFrame:
    """Apply ``get_visit_context`` to only the visits referenced by the given doses."""
    referenced_visits = csv_immunizations.select(
        *clean_columns(named_visit="encounter")
    )
    return get_visit_context(
        csv_encounters.join(
            referenced_visits, clean("id") == F.col("named_visit"), "left_semi"
        )
    )


def conform_doses(
    csv_immunizations: DataFrame,
    ccda_immunizations: DataFrame,
    patients: DataFrame,
    visits: DataFrame,
) -> DataFrame:
    """Return one row per reported dose. Only CSV doses are enriched with patient and visit context.

    Null strings are filled with ``Unknown``. The table has daily granularity, so ``imm_ts`` is always null.
    """
    csv_doses = csv_immunizations.select(
        *clean_columns(
            "code", "description", patient_id="patient", encounter_id="encounter"
        ),
        csv_wall_clock("date_raw").cast("date").alias("imm_date"),
        F.lit(None).cast("timestamp_ntz").alias("imm_ts"),
    )
    ccda_doses = ccda_immunizations.select(
        *clean_columns("patient_id", "code", "code_system", "description"),
        F.col("start_iso").cast("date").alias("imm_date"),
    )
    enriched_doses = lookup(
        lookup(csv_doses, visits, ["encounter_id"]), patients, ["patient_id"]
    )
    return (
        union_by_name(enriched_doses, ccda_doses).select(*DOSE_COLUMNS).fillna(UNKNOWN)
    )
