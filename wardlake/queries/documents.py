"""Queries for C-CDA document validation, structure and clinical statements."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.feeds import ccda_documents, ccda_narrative, ccda_tables
from wardlake.feeds.ccda_domains import MEASUREMENT_DOMAINS
from wardlake.operators import quality
from wardlake.plans import ccda_feed, inputs
from wardlake.queries.common import create_run, run_and_read_table


def ccda_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents into the eleven domain tables and return each file's load status and row counts."""
    load_log_df = run_and_read_table(
        spark, data_dir, ccda_feed.ccda_silver_load, ccda_feed.load_ccda
    )
    return load_log_df.drop("load_ts", "error")


def ccda_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dry-run load summary: files parsed, files rejected and rows per domain."""
    return ccda_feed.ccda_load_summary(create_run(spark, data_dir))


def ccda_reload_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, reload redelivered files, and return per-file row counts before and after."""
    run = create_run(spark, data_dir)
    with run.scratch:
        return ccda_feed.load_then_reload(run)


def ccda_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal and strict validation results, with reasons, for current and superseded deliveries."""
    return ccda_documents.validate_documents(_read_ccda_docs(spark, data_dir))


def ccda_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sections of every valid current document, to profile how senders name them."""
    return ccda_documents.list_sections(_read_ccda_docs(spark, data_dir))


def ccda_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient's name, birth, address and contact details for each document."""
    return ccda_feed.ccda_demographics(create_run(spark, data_dir)).drop("load_ts")


def ccda_narrative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each section's narrative tables, used as a fallback when coded entries are missing."""
    return ccda_narrative.extract_narrative_rows(_read_ccda_docs(spark, data_dir))


def ccda_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statements of all eleven domains in one table, with patient and document lineage."""
    return ccda_feed.ccda_statements(create_run(spark, data_dir))


def ccda_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test results, vital signs and functional scores."""
    domains_df = ccda_tables.extract_domains(
        _read_ccda_docs(spark, data_dir), MEASUREMENT_DOMAINS
    )
    return ccda_tables.explode_statements(domains_df, MEASUREMENT_DOMAINS).select(
        "file_name",
        "patient_id",
        "document_id",
        "record_type",
        *ccda_tables.get_domain_columns("results")
    )


def ccda_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medications with their effective period and drug code."""
    return _read_domain(spark, data_dir, "medications")


def ccda_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return problems and diagnoses, including nested status observations."""
    return _read_domain(spark, data_dir, "problems")


def ccda_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return procedures and surgeries."""
    return _read_domain(spark, data_dir, "procedures")


def ccda_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters with their period and type."""
    return _read_domain(spark, data_dir, "encounters")


def ccda_immunizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vaccine doses."""
    return _read_domain(spark, data_dir, "immunizations")


def ccda_allergies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allergies from coded entries, falling back to the section's narrative table."""
    return _read_domain(spark, data_dir, "allergies")


def ccda_plan_of_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return care plan items from coded entries, falling back to the section's narrative table or list."""
    return _read_domain(spark, data_dir, "plan_of_care")


def ccda_social_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return social history from coded entries, falling back to the section's narrative table or list."""
    return _read_domain(spark, data_dir, "social_history")


def ccda_plan_of_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned treatments, covering more sections than the care plan plus procedures, groups and goals."""
    return _read_domain(spark, data_dir, "plan_of_treatment")


def ccda_duplicate_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate medication statements within a document, which indicate a defect in the sending system."""
    key_columns = [
        "file_name",
        "start_raw",
        "stop_raw",
        "description",
        "code_system",
        "code",
    ]
    return quality.find_duplicate_groups(ccda_medications(spark, data_dir), key_columns)


def _read_ccda_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.ccda_docs(create_run(spark, data_dir))


def _read_domain(spark: SparkSession, data_dir: str, domain: str) -> DataFrame:
    return ccda_feed.get_domain_table(create_run(spark, data_dir), domain).drop(
        "patient_ids_all", "source_system", "record_type"
    )
