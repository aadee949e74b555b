"""Queries for post-discharge follow-up."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.copies import expand_copies
from wardlake.plans import followup
from wardlake.queries.common import DEFAULT_SETTINGS, create_run, run_and_read_table


def encounter_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters from all feeds with master patient ID, absolute timestamps, facility, provider and payer."""
    return followup.encounter_union(create_run(spark, data_dir))


def discharge_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all discharge notifications from HL7 discharge events and C-CDA care plans."""
    return followup.discharge_notifications(create_run(spark, data_dir))


def post_discharge_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one patient contact per care plan, classified as follow-up or other."""
    return followup.post_discharge_contacts(create_run(spark, data_dir))


def readmit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each discharge with every admission of the same patient within the following week."""
    return expand_copies(followup.readmit_pairs(create_run(spark, data_dir)))


def followup_first_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time from each notification to the patient's next contact, regardless of the follow-up window."""
    return followup.followup_first_contacts(create_run(spark, data_dir))


def followup_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notification's first contact with 7-day follow-up and readmission flags."""
    return followup.followup_flags(create_run(spark, data_dir))


def followup_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the care team's worklist: notifications from the last 30 days with follow-up status, newest first."""
    return followup.followup_recent(create_run(spark, data_dir))


def followup_kpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the follow-up tables and return the 7-day KPI by month, provider, facility and payer."""
    return run_and_read_table(
        spark, data_dir, followup.followup_kpi_monthly, followup.publish_followup
    )


def followup_kpi_48h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly KPI using a 48-hour window for both contacts and readmissions."""
    return followup.followup_kpi_monthly(
        create_run(spark, data_dir, replace(DEFAULT_SETTINGS, followup_hours=48))
    )
