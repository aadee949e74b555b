"""Queries for visits and observations across all feeds, and for source extract data quality."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.plans import records, screening
from wardlake.queries.common import run_and_read_table


def silver_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return visits built by merging each patient's overlapping encounter records."""
    return run_and_read_table(spark, data_dir, records.silver_visits)


def silver_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return typed, deduplicated observations from all three feeds."""
    return run_and_read_table(spark, data_dir, records.silver_observations)


def extract_quality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split clinical records into accepted and quarantined sets and return each record's quality flags."""
    screened_df = run_and_read_table(
        spark, data_dir, screening.extract_quality_screen, screening.screen_extracts
    )
    return screened_df.drop("field_values")
