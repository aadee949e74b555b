"""Extract comparable medication, allergy and diagnosis terms for error detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import clean, clean_columns, concat_non_null
from wardlake.functions.times import csv_wall_clock
from wardlake.operators.frames import union_by_name

TERM_COLUMNS = (
    "kind",
    "patient_key",
    "term",
    "start_dt",
    "reaction",
    "severity",
    "source_system",
)


def extract_medication_terms(
    csv_medications: DataFrame, ccda_medications: DataFrame
) -> DataFrame:
    """Return one row per prescription, using its code and description as the term."""
    term = concat_non_null(" ", clean("code"), clean("description")).alias("term")
    return union_by_name(
        _with_patient_key(
            csv_medications,
            "patient",
            F.lit("CSV"),
            term,
            csv_wall_clock("start_raw").alias("start_dt"),
        ),
        _with_patient_key(
            ccda_medications,
            "patient_id",
            F.lit("CCDA"),
            term,
            F.col("start_iso").alias("start_dt"),
        ),
    )


def extract_allergy_terms(silver_allergy: DataFrame) -> DataFrame:
    """Return one row per silver allergy record, using the allergen as the term."""
    detail_columns = clean_columns(
        "severity", term="standard_display", reaction="reaction_text"
    )
    start_dt = F.col("event_dt").alias("start_dt")
    return _with_patient_key(
        silver_allergy, "patient_id", F.col("source_system"), start_dt, *detail_columns
    )


def extract_diagnosis_terms(
    csv_conditions: DataFrame, hl7_dg1: DataFrame, ccda_problems: DataFrame
) -> DataFrame:
    """Return one row per diagnosis, using its code as the term."""
    return union_by_name(
        _with_patient_key(
            csv_conditions, "patient", F.lit("CSV"), *clean_columns(term="code")
        ),
        _with_patient_key(
            hl7_dg1, "patient_id", F.lit("HL7"), *clean_columns(term="diagnosis_code")
        ),
        _with_patient_key(
            ccda_problems, "patient_id", F.lit("CCDA"), *clean_columns(term="code")
        ),
    )


def union_terms(
    medications: DataFrame, allergies: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Union medication, allergy and diagnosis terms, labeling each row with its ``kind``."""
    terms_by_kind = {
        "medication": medications,
        "allergy": allergies,
        "diagnosis": diagnoses,
    }
    return union_by_name(
        *(df.withColumn("kind", F.lit(kind)) for kind, df in terms_by_kind.items())
    ).select(*TERM_COLUMNS)


def _with_patient_key(
    df: DataFrame, patient_id_column: str, source_system: Column, *columns: Column
) -> DataFrame:
    """Drop rows without a patient ID and select ``columns``, keyed by the MD5 hash of the source patient ID."""
    patient_id = clean(patient_id_column)
    return df.filter(patient_id.isNotNull()).select(
        F.md5(patient_id).alias("patient_key"),
        *columns,
        source_system.alias("source_system")
    )
