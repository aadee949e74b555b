"""Queries for vaccine doses and immunization coverage."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.gold.immunization import estimate_coverage_by_state
from wardlake.plans import immunization
from wardlake.queries.common import create_run, run_and_read_table


def immunization_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return CSV and C-CDA doses with their patient and encounter context."""
    return run_and_read_table(spark, data_dir, immunization.immunization_union)


def dim_vaccine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vaccine dimension: the clinical group and name of every vaccine code in use."""
    return immunization.dim_vaccine(create_run(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, spanning the earliest to the latest dose."""
    return immunization.dim_date(create_run(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension: every city and state in which a vaccinated patient lives."""
    return immunization.dim_location(create_run(spark, data_dir))


def immunization_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return doses that have a date, enriched with their clinical group and standard vaccine name."""
    return immunization.immunization_enriched(create_run(spark, data_dir))


def immunization_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the immunization mart and return monthly and cumulative coverage per vaccine group and slice."""
    return run_and_read_table(
        spark,
        data_dir,
        immunization.immunization_coverage,
        immunization.publish_coverage,
    )


def approx_coverage_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative coverage per state, which is not additive across slices."""
    return estimate_coverage_by_state(immunization_enriched(spark, data_dir))


def coverage_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the coverage rows flagged by data quality checks and return counts by issue type."""
    return run_and_read_table(
        spark,
        data_dir,
        immunization.coverage_checks,
        immunization.publish_coverage_checks,
    )


def coverage_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage rows with an out-of-range ratio or a very small patient count."""
    return immunization.coverage_findings(create_run(spark, data_dir))
