"""Conform encounters from all feeds into one table, using source patient IDs and wall-clock timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import (
    clean,
    clean_columns,
    concat_nulls_as_empty,
    label_by_spelling,
    or_else,
)
from wardlake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    count_boundaries_crossed,
    csv_wall_clock,
    hl7_wall_clock,
    wall_seconds,
)
from wardlake.operators.frames import union_by_name

ENCOUNTER_COLUMNS = (
    "encounter_id",
    "patient_id",
    "admit_ts",
    "discharge_ts",
    "encounter_class",
    "preadmit_number",
    "facility_id",
    "source_system",
)

# Standard encounter classes and their aliases in the source feeds.
CLASS_ALIASES = {
    "INPATIENT": ("I", "IP", "INPATIENT"),
    "OUTPATIENT": ("O", "OP", "OUTPATIENT"),
    "EMERGENCY": ("E", "ED", "EMERGENCY"),
    "OBSERVATION": ("OBS", "OBSERVATION"),
}
UNKNOWN_CLASS = "UNKNOWN"


def conform_encounters(
    csv_encounters: DataFrame, hl7_pv1: DataFrame, ccda_encounters: DataFrame
) -> DataFrame:
    """Return one row per source encounter record, without deduplicating across messages or feeds."""
    csv_df = csv_encounters.select(
        *clean_columns(encounter_id="id", patient_id="patient"),
        csv_wall_clock("start_raw").alias("admit_ts"),
        csv_wall_clock("stop_raw").alias("discharge_ts"),
        F.upper(clean("encounterclass")).alias("encounter_class"),
        F.lit("CSV").alias("source_system"),
    )
    hl7_df = hl7_pv1.select(
        *clean_columns(
            "patient_id",
            "preadmit_number",
            encounter_id="visit_number",
            facility_id="loc_facility",
        ),
        hl7_wall_clock("admit_dt_raw").alias("admit_ts"),
        hl7_wall_clock("discharge_dt_raw").alias("discharge_ts"),
        F.upper(clean("patient_class")).alias("encounter_class"),
        F.lit("HL7").alias("source_system"),
    )
    # C-CDA documents provide neither an encounter ID nor an encounter class.
    ccda_df = ccda_encounters.select(
        F.md5(
            concat_nulls_as_empty(
                "|", clean("document_id"), F.col("start_iso").cast("string")
            )
        ).alias("encounter_id"),
        *clean_columns("patient_id"),
        F.col("start_iso").alias("admit_ts"),
        F.col("stop_iso").alias("discharge_ts"),
        F.lit("OUTPATIENT").alias("encounter_class"),
        F.lit("CCDA").alias("source_system"),
    )
    return union_by_name(csv_df, hl7_df, ccda_df).select(*ENCOUNTER_COLUMNS)


def classify_encounters(encounters: DataFrame) -> DataFrame:
    """Return each encounter's normalized class and length of stay in days, at minute granularity."""
    los_minutes = count_boundaries_crossed(
        wall_seconds("admit_ts"), wall_seconds("discharge_ts"), SECONDS_PER_MINUTE
    )
    return encounters.select(
        "encounter_id",
        "patient_id",
        "admit_ts",
        "discharge_ts",
        "source_system",
        or_else(
            label_by_spelling("encounter_class", CLASS_ALIASES), UNKNOWN_CLASS
        ).alias("class_norm"),
        (los_minutes / (SECONDS_PER_DAY // SECONDS_PER_MINUTE)).alias("los_days"),
    )
