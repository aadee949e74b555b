"""Conform test results, vital signs and other observations from all feeds into one table with master patient ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import parse_strict_decimal
from wardlake.functions.text import clean_columns
from wardlake.functions.times import ccda_instant, csv_instant
from wardlake.operators.frames import union_by_name
from wardlake.silver.identity import replace_with_master_id

OBSERVATION_KEY = ("mpi_id", "source_system", "code", "observed_ts", "value", "unit")


def conform_observations(
    hl7_obx: DataFrame,
    ccda_measurements: DataFrame,
    csv_observations: DataFrame,
    mpi_lookup: DataFrame,
) -> DataFrame:
    """Union the feeds and deduplicate on ``OBSERVATION_KEY``, keeping the minimum description and a report count.

    Values are compared as strings, and units are never converted. ``value_numeric`` is null unless the value is a
    plain decimal that fits ``decimal(18,6)``, so that a result such as ``<0.5`` is not mistaken for a measurement.
    """
    hl7_df = hl7_obx.select(
        *clean_columns(
            "patient_id", code="observation_id_code", description="observation_id_text"
        ),
        *clean_columns(value="observation_value", unit="units_code"),
        F.col("observation_dt_tz").alias("observed_ts"),
        F.lit("HL7").alias("source_system"),
    )
    ccda_df = ccda_measurements.select(
        *clean_columns("patient_id", "code", "description", "value", "unit"),
        ccda_instant("start_raw").alias("observed_ts"),
        F.lit("CCDA").alias("source_system"),
    )
    csv_df = csv_observations.select(
        *clean_columns(
            "code", "description", "value", patient_id="patient", unit="units"
        ),
        csv_instant("date").alias("observed_ts"),
        F.lit("CSV").alias("source_system"),
    )
    observations = replace_with_master_id(
        union_by_name(hl7_df, ccda_df, csv_df), mpi_lookup
    )
    return observations.groupBy(*OBSERVATION_KEY).agg(
        F.min("description").alias("description"),
        parse_strict_decimal("value", precision=18, scale=6).alias("value_numeric"),
        F.count("*").alias("report_count"),
    )
