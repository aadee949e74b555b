"""Conform patient records from all feeds to one typed schema and merge them into one row per patient id."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import plain_number
from wardlake.functions.text import clean, clean_columns
from wardlake.functions.times import csv_wall_clock
from wardlake.operators.frames import union_by_name
from wardlake.operators.lookup import drop_null_keys
from wardlake.operators.picks import keep_max_by
from wardlake.operators.upsert import upsert

UNKNOWN = "Unknown"

PATIENT_COLUMNS = tuple(
    """patient_id first_name last_name middle prefix suffix maiden birth_date death_date gender marital_status
    ethnicity ssn drivers_license passport birthplace address city state zip county fips lat lon
    healthcare_expenses healthcare_coverage income source_system record_source_id""".split()
)

# Source systems, ordered from least to most trusted.
_SOURCE_PRIORITY = ["CCDA", "HL7", "CSV"]

_NUMBER_TYPES = {
    "lat": "decimal(9,6)",
    "lon": "decimal(9,6)",
    "healthcare_expenses": "decimal(18,2)",
    "income": "decimal(18,2)",
}


def conform_patients(
    csv_patients: DataFrame, hl7_pid: DataFrame, ccda_demographics: DataFrame
) -> DataFrame:
    """Return one row per source record across all feeds, with nulls for missing fields.

    The output has ``PATIENT_COLUMNS`` followed by the lineage columns ``file_name``, ``row_number`` and ``load_ts``.
    """
    records = union_by_name(
        _from_csv(csv_patients), _from_hl7(hl7_pid), _from_ccda(ccda_demographics)
    )
    return records.select(*PATIENT_COLUMNS, "file_name", "row_number", "load_ts")


def to_patient_rows(records: DataFrame) -> DataFrame:
    """Select the patient table columns and fill null strings with ``Unknown``."""
    return records.select(*PATIENT_COLUMNS).fillna(UNKNOWN)


def delivered_before(cutoff_date: date) -> Column:
    """Return a predicate for records delivered before the cutoff. Extracts are dated by ``csv/<delivery date>``."""
    is_earlier_folder = F.col("file_name") < f"csv/{cutoff_date.isoformat()}"
    return F.when(F.col("source_system") == "CSV", is_earlier_folder).otherwise(
        F.col("load_ts").cast("date") < cutoff_date
    )


def merge_patients(
    existing: DataFrame | None, records: DataFrame, merged_at: datetime
) -> DataFrame:
    """Upsert the top-ranked record for each patient id into the existing table.

    Records are ranked by source priority, then by recency. Non-null incoming values overwrite existing ones
    regardless of which feed those came from; nulls never overwrite existing values.
    """
    source_priority = F.array_position(F.lit(_SOURCE_PRIORITY), F.col("source_system"))
    keyed_records = drop_null_keys(records.drop("load_ts"), ["patient_id"])
    updates = keep_max_by(
        keyed_records,
        ["patient_id"],
        [source_priority, "record_source_id", "file_name", "row_number"],
    )
    merged = upsert(
        existing,
        updates.select(*PATIENT_COLUMNS),
        ["patient_id"],
        merged_at,
        keep_known=PATIENT_COLUMNS,
    )
    return merged.fillna(UNKNOWN)


def _lineage_columns(
    source_system: str, record_type: str, id_column: str
) -> list[Column]:
    return [
        F.lit(source_system).alias("source_system"),
        F.concat(F.lit(f"{source_system}:{record_type}|"), clean(id_column)).alias(
            "record_source_id"
        ),
    ]


def _parse_coverage(column: str) -> Column:
    """Parse coverage as a fraction, treating values above 1 as percentages."""
    number = plain_number(column)
    from_percentage = (number.try_cast("decimal(20,2)") / 100).try_cast("decimal(18,4)")
    return F.when(number.try_cast("decimal(38,20)") > 1, from_percentage).otherwise(
        number.try_cast("decimal(18,4)")
    )


def _from_csv(patients: DataFrame) -> DataFrame:
    return patients.select(
        *clean_columns(
            "first_name",
            "last_name",
            "prefix",
            "suffix",
            "maiden",
            "gender",
            "ethnicity",
            "ssn",
        ),
        *clean_columns(
            "passport",
            "birthplace",
            "address",
            "city",
            "state",
            "zip",
            "county",
            "fips",
        ),
        *clean_columns(
            patient_id="id", marital_status="marital", drivers_license="drivers"
        ),
        F.lit(None).cast("string").alias("middle"),
        csv_wall_clock("birthdate").alias("birth_date"),
        csv_wall_clock("deathdate").alias("death_date"),
        *(
            plain_number(name).try_cast(data_type).alias(name)
            for name, data_type in _NUMBER_TYPES.items()
        ),
        _parse_coverage("healthcare_coverage").alias("healthcare_coverage"),
        *_lineage_columns("CSV", "patients.csv", "id"),
        F.col("src_filename").alias("file_name"),
        F.col("src_row_number").alias("row_number"),
    )


def _from_hl7(pid: DataFrame) -> DataFrame:
    return pid.select(
        *clean_columns(
            "patient_id",
            "first_name",
            "last_name",
            "city",
            "state",
            gender="sex",
            zip="postal_code",
        ),
        clean(F.concat("street_1", "street_2")).alias("address"),
        F.col("dob_date").cast("timestamp_ntz").alias("birth_date"),
        *_lineage_columns("HL7", "PID", "message_id"),
        F.col("filename").alias("file_name"),
        F.col("file_row_number").alias("row_number"),
        "load_ts",
    )


def _from_ccda(demographics: DataFrame) -> DataFrame:
    return demographics.select(
        F.col("patient_id_extension").alias("patient_id"),
        F.col("given_name").alias("first_name"),
        F.col("family_name").alias("last_name"),
        F.col("date_of_birth").cast("timestamp_ntz").alias("birth_date"),
        F.col("gender_code").alias("gender"),
        F.col("ethnicity_code").alias("ethnicity"),
        F.col("street_address_line").alias("address"),
        "city",
        "state",
        F.col("postal_code").alias("zip"),
        *_lineage_columns("CCDA", "V_PATIENT_DEMOGRAPHICS", "patient_id_extension"),
        "file_name",
        "load_ts",
    )
