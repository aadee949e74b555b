"""Silver allergies, the allergy mart and the adverse drug event marts."""

import logging

from pyspark.sql import DataFrame

from wardlake.gold import adverse_events, allergy_mart
from wardlake.operators import quality
from wardlake.plans import inputs
from wardlake.plans.ccda_feed import get_domain_table
from wardlake.plans.hl7_feed import get_segment_table
from wardlake.plans.identity import master_ids
from wardlake.plans.run import GOLD, SILVER, Run, table
from wardlake.silver import allergies

_log = logging.getLogger(__name__)


@table(SILVER)
def allergy_events(run: Run) -> DataFrame:
    """Allergy records from all feeds, in their source vocabulary."""
    return allergies.conform_allergies(
        get_segment_table(run, "AL1"),
        inputs.allergies(run),
        get_domain_table(run, "allergies"),
        master_ids(run),
        run.settings.csv_severity_column,
    )


@table(SILVER, partition_by=["source_system"])
def allergy_normalized(run: Run) -> DataFrame:
    """Allergy records normalized to the standard vocabulary, before deduplication."""
    return allergies.normalize(allergy_events(run), run.settings.whole_text_keywords)


@table(SILVER, cluster_by=["mpi_id", "event_dt"])
def silver_allergy(run: Run) -> DataFrame:
    """Allergy records deduplicated by patient, code, time and feed."""
    return allergies.deduplicate(allergy_normalized(run))


@table(SILVER)
def allergy_checks(run: Run) -> DataFrame:
    """Count of silver allergy records with a null ``event_dt``, per feed."""
    return quality.count_nulls_by_source(silver_allergy(run), "event_dt")


def publish_silver_allergy(run: Run) -> None:
    """Overwrite the normalized and deduplicated allergy tables, and report undated row counts per feed."""
    run.publish(allergy_normalized, silver_allergy, allergy_checks)
    _log.info("Undated allergies by feed: %s", dict(allergy_checks(run).collect()))


@table(GOLD, partition_by=["source_system"])
def fact_allergy_event(run: Run) -> DataFrame:
    """Silver allergy records with a foreign key to the allergen dimension."""
    return allergy_mart.build_allergy_fact(silver_allergy(run))


@table(GOLD)
def dim_allergen(run: Run) -> DataFrame:
    """One row per allergen."""
    return allergy_mart.build_allergen_dimension(fact_allergy_event(run))


def publish_allergy_mart(run: Run) -> None:
    """Overwrite the allergen dimension, then the fact table (partitioned by feed) that references it."""
    run.hold(silver_allergy)
    run.publish(dim_allergen)
    run.publish(fact_allergy_event)


@table(GOLD)
def ade_events(run: Run) -> DataFrame:
    """One adverse event per patient, day and agent."""
    return adverse_events.build_adverse_events(
        silver_allergy(run), run.settings.whole_text_keywords
    )


@table(GOLD)
def ade_drug_events(run: Run) -> DataFrame:
    """Adverse events caused by a drug."""
    return adverse_events.filter_drug_events(ade_events(run))


@table(GOLD)
def ade_counts_monthly(run: Run) -> DataFrame:
    """Distinct agent and member counts per month."""
    return adverse_events.compute_monthly_counts(ade_events(run))


@table(GOLD)
def ade_rate_monthly(run: Run) -> DataFrame:
    """Monthly rates per 100 members."""
    return adverse_events.compute_monthly_rates(ade_counts_monthly(run))


@table(GOLD)
def ade_patient_history(run: Run) -> DataFrame:
    """Drug event history, aggregated to one row per patient."""
    return adverse_events.build_patient_history(
        ade_drug_events(run), run.settings.as_of.date()
    )


@table(GOLD)
def ade_patient_month(run: Run) -> DataFrame:
    """Event counts per patient and month."""
    return adverse_events.count_events_by_patient_month(ade_events(run))


@table(GOLD)
def ade_top_agents(run: Run) -> DataFrame:
    """Top agents by drug event count."""
    return adverse_events.get_top_agents(ade_drug_events(run))


@table(GOLD)
def ade_patient_top_agents(run: Run) -> DataFrame:
    """Top agents by drug event count for each patient."""
    return adverse_events.get_top_agents_by_patient(ade_drug_events(run))


@table(GOLD)
def ade_source_mix(run: Run) -> DataFrame:
    """Event counts per month and feed."""
    return adverse_events.count_monthly_events_by(ade_events(run), "source_system")


@table(GOLD)
def ade_severity_mix(run: Run) -> DataFrame:
    """Event counts per month and severity."""
    return adverse_events.count_monthly_events_by(ade_events(run), "severity_bkt")


@table(GOLD)
def ade_summary(run: Run) -> DataFrame:
    """Patient history joined with the monthly rates and each patient's top agents."""
    run.hold(ade_events)
    return adverse_events.build_patient_summary(
        ade_patient_history(run), ade_rate_monthly(run), ade_patient_top_agents(run)
    )


def publish_adverse_events(run: Run) -> None:
    """Overwrite the event table, the nine marts derived from it, and the summary that joins three of them."""
    monthly_tables = (
        ade_counts_monthly,
        ade_rate_monthly,
        ade_source_mix,
        ade_severity_mix,
    )
    patient_tables = (ade_patient_history, ade_patient_month, ade_patient_top_agents)
    run.publish(
        ade_events,
        ade_drug_events,
        *monthly_tables,
        *patient_tables,
        ade_top_agents,
        ade_summary
    )
