"""Queries for encounters, readmissions and patient volumes."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.gold import volumes
from wardlake.plans import readmission
from wardlake.queries.common import create_run, run_and_read_table


def silver_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return encounters from all three feeds in a common schema."""
    return run_and_read_table(spark, data_dir, readmission.silver_encounters)


def encounter_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every encounter with its normalized class and length of stay."""
    return readmission.encounter_classes(create_run(spark, data_dir))


def readmission_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every discharge with 30-day readmission flags by origin and destination class."""
    return run_and_read_table(
        spark,
        data_dir,
        readmission.readmission_fact,
        readmission.publish_readmission_fact,
    )


def readmission_patient_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the patient dimension of the readmission mart."""
    return run_and_read_table(spark, data_dir, readmission.readmission_patient_dim)


def readmission_rates_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readmission rates by month, origin class and gender."""
    return readmission.readmission_rates_monthly(create_run(spark, data_dir))


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consecutive 30-day readmissions after each stay, to identify frequently readmitted patients."""
    return readmission.readmission_chains(create_run(spark, data_dir))


def admissions_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact monthly admission and member counts, used as the error rate denominators."""
    return readmission.monthly_volumes(create_run(spark, data_dir))


def approx_members_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate member and admission counts per month and year, at a fraction of the cost of exact counts."""
    return volumes.estimate_volumes(
        readmission.silver_encounters(create_run(spark, data_dir))
    )


def stay_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of length of stay by class and year."""
    return volumes.estimate_stay_length_quantiles(encounter_classes(spark, data_dir))
