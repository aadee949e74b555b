"""Queries for patient records and the crosswalks that resolve identities across feeds."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.upsert import AUDIT_COLUMNS
from wardlake.plans import identity, readmission
from wardlake.queries.common import create_run, run_and_read_table
from wardlake.silver.identity import resolve_encounter_ids


def silver_patient_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return patient records from all feeds in one typed schema, without deduplication."""
    return run_and_read_table(spark, data_dir, identity.silver_patient_load).drop(
        *AUDIT_COLUMNS
    )


def silver_patient_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert historical and then incremental records, and return the table with one row per patient ID."""
    patients_df = run_and_read_table(
        spark, data_dir, identity.silver_patient_merge, identity.rebuild_patients
    )
    return patients_df.drop("created_at", "updated_at")


def patient_crosswalk_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a master patient index that links source IDs by exact match on name, birth date and sex."""
    return run_and_read_table(spark, data_dir, identity.patient_crosswalk)


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of patient IDs linked transitively by re-registrations in the feeds."""
    return identity.patient_identity_clusters(create_run(spark, data_dir))


def master_id_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve encounter patient IDs to master IDs, to find IDs that are missing or duplicated in the index."""
    run = create_run(spark, data_dir)
    return resolve_encounter_ids(
        readmission.silver_encounters(run), identity.master_ids(run)
    )


def patient_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the patient dimension: each master ID with its source IDs and CSV demographics."""
    patient_dim_df = run_and_read_table(
        spark, data_dir, identity.patient_dim, identity.merge_patient_dim
    )
    return patient_dim_df.drop(*AUDIT_COLUMNS)


def provider_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return one master record per provider name and organization."""
    return _upsert_crosswalk(spark, data_dir, "provider")


def facility_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return one master record per facility name."""
    return _upsert_crosswalk(spark, data_dir, "facility")


def payer_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return one master record per payer name."""
    return _upsert_crosswalk(spark, data_dir, "payer")


def crosswalk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crosswalk rows with a single source feed, a blank name or a duplicate name."""
    return identity.crosswalk_audit(create_run(spark, data_dir))


def crosswalk_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the crosswalk rows that need review: blank names, duplicate names and HL7-only entries."""
    return run_and_read_table(spark, data_dir, identity.crosswalk_findings)


def _upsert_crosswalk(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    df = run_and_read_table(
        spark,
        data_dir,
        identity.CROSSWALKS[entity],
        lambda run: identity.merge_crosswalk(run, entity),
    )
    return df.drop(*AUDIT_COLUMNS)
