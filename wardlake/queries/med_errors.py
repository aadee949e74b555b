"""Queries for medication errors and error rates."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.copies import expand_copies
from wardlake.plans import med_errors as plan
from wardlake.plans.parsing import materialize_parsed_tables
from wardlake.queries.common import create_run, run_and_read_table
from wardlake.silver.clinical_terms import union_terms


def med_error_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs to error detection: medication, allergy and diagnosis terms from all feeds."""
    run = create_run(spark, data_dir)
    materialize_parsed_tables(
        run, ["AL1", "DG1"], ["medications", "allergies", "problems"]
    )
    return union_terms(
        plan.medication_terms(run), plan.allergy_terms(run), plan.diagnosis_terms(run)
    )


def drug_allergy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's prescription-allergy pairs where the prescription text mentions the allergen."""
    run = create_run(spark, data_dir)
    materialize_parsed_tables(run, ["AL1"], ["medications", "allergies"])
    return expand_copies(plan.drug_allergy_conflicts(run))


def drug_contraindications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's prescription-diagnosis pairs that match a contraindication rule."""
    run = create_run(spark, data_dir)
    materialize_parsed_tables(run, ["DG1"], ["medications", "problems"])
    return expand_copies(plan.drug_contraindications(run))


def cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled HL7 orders as procedure errors, with their ordering providers."""
    return expand_copies(plan.cancelled_orders(create_run(spark, data_dir)))


def med_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest incident of each detected error, flagged if it falls within the reporting horizon."""
    return plan.med_errors(create_run(spark, data_dir))


def med_errors_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each error to all of the patient's encounter rows within 48 hours and fill in missing context."""
    return expand_copies(plan.med_errors_enriched(create_run(spark, data_dir)))


def med_errors_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per error, joined to the encounter with the nearest admission time, for case review."""
    return plan.med_errors_nearest(create_run(spark, data_dir))


def med_errors_per_1000_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all medication error tables and return the monthly error rate per 1,000 members."""
    return run_and_read_table(
        spark, data_dir, plan.med_errors_per_1000_members, plan.publish_med_errors
    )


def med_errors_per_1000_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly medication error rate per 1,000 encounters."""
    return plan.med_errors_per_1000_encounters(create_run(spark, data_dir))


def med_error_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of data quality checks on the error tables."""
    return plan.med_error_checks(create_run(spark, data_dir))
