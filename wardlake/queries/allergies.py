"""Queries for allergies and adverse drug events."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.gold import adverse_events
from wardlake.operators import quality
from wardlake.plans import allergies, hl7_feed, inputs
from wardlake.queries.common import create_run, run_and_read_table
from wardlake.silver.allergies import standardize_allergens

_SPOT_CHECK_ROWS = 20


def allergy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allergies from all feeds in a common event schema, with master patient IDs."""
    return allergies.allergy_events(create_run(spark, data_dir))


def silver_allergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the normalized allergies, deduplicated by patient, code, time and feed."""
    return run_and_read_table(
        spark, data_dir, allergies.silver_allergy, allergies.publish_silver_allergy
    )


def allergen_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each HL7 allergen with a standard label from the lookup table, falling back to one based on its name."""
    run = create_run(spark, data_dir)
    return standardize_allergens(
        hl7_feed.get_segment_table(run, "AL1"), inputs.allergen_map(run)
    )


def allergy_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the allergen dimension and the allergy fact table, and return the fact table."""
    return run_and_read_table(
        spark, data_dir, allergies.fact_allergy_event, allergies.publish_allergy_mart
    )


def allergy_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver allergies per feed that have no timestamp and are therefore excluded from adverse events."""
    return allergies.allergy_checks(create_run(spark, data_dir))


def allergy_latest_hl7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest HL7 allergies in silver, to spot-check feed freshness."""
    hl7_allergies = allergies.silver_allergy(create_run(spark, data_dir)).filter(
        "source_system = 'HL7'"
    )
    detail_columns = ("standard_display", "display_group", "category", "severity")
    preview_df = hl7_allergies.select(
        "mpi_id",
        "code",
        "event_dt",
        "patient_source_id",
        *detail_columns,
        "source_system"
    )
    return quality.get_latest_rows(
        preview_df, "event_dt", _SPOT_CHECK_ROWS, then_by=["mpi_id", "code"]
    )


def ade_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver allergies that are suspected drug reactions, for pharmacist review."""
    return adverse_events.find_drug_reaction_candidates(
        allergies.silver_allergy(create_run(spark, data_dir))
    )


def ade_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one adverse event per patient, day and agent, with a drug flag."""
    return allergies.ade_events(create_run(spark, data_dir))


def ade_drug_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adverse events caused by a drug."""
    return allergies.ade_drug_events(create_run(spark, data_dir))


def ade_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly count of distinct causative agents per 100 members with an allergy in that month."""
    return allergies.ade_rate_monthly(create_run(spark, data_dir))


def ade_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's history of adverse drug events."""
    return allergies.ade_patient_history(create_run(spark, data_dir))


def ade_patient_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adverse events per patient and month, by drug flag and severity."""
    return allergies.ade_patient_month(create_run(spark, data_dir))


def ade_top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 agents by adverse drug event count."""
    return allergies.ade_top_agents(create_run(spark, data_dir))


def ade_patient_top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's top five agents by adverse drug event count."""
    return allergies.ade_patient_top_agents(create_run(spark, data_dir))


def ade_monthly_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly breakdown of adverse events by feed and by severity."""
    return adverse_events.compute_monthly_breakdown(ade_events(spark, data_dir))


def ade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all adverse event marts, and return each patient's history with rates and top agents."""
    return run_and_read_table(
        spark, data_dir, allergies.ade_summary, allergies.publish_adverse_events
    )
