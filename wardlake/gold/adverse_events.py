"""Adverse drug events (ADE), derived from the silver allergy table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.numbers import flag, rounded_ratio
from wardlake.functions.text import matches
from wardlake.functions.times import month_of, wall_seconds
from wardlake.operators.lookup import lookup
from wardlake.operators.picks import keep_min_by, nulls_last
from wardlake.silver.allergies import strip_semantic_tags

# An allergy is a drug reaction if it has one of these categories or its display name matches one of these drugs.
DRUG_CATEGORIES = ("drug allergy", "medication", "miscellaneous contraindication")
CANDIDATE_DRUGS = (
    "amoxicillin",
    "penicillin",
    "ibuprofen",
    "aspirin",
    "metformin",
    "lisinopril",
    "atorvastatin",
)
COUNTED_DRUGS = (*CANDIDATE_DRUGS, "warfarin", "codeine")

SEVERITIES = ("severe", "moderate", "mild")


def find_drug_reaction_candidates(
    allergies: DataFrame, full_match: bool = True
) -> DataFrame:
    """Return dated allergies that are likely drug reactions, including duplicates, for pharmacist review."""
    return allergies.filter(
        F.isnotnull("event_dt") & _is_drug_reaction(CANDIDATE_DRUGS, full_match)
    )


def build_adverse_events(allergies: DataFrame, full_match: bool = True) -> DataFrame:
    """Deduplicate dated allergies across feeds to the latest per patient, day and agent, adding ``is_drug_event``.

    A drug name must match the entire display name, or any substring of it if ``full_match=False``.
    """
    agent = F.upper(
        F.coalesce("standard_display", "display_group", "code", F.lit("UNKNOWN"))
    )
    events = allergies.filter(F.isnotnull("event_dt")).select(
        "mpi_id",
        "event_dt",
        strip_semantic_tags(agent).alias("agent_norm"),
        "code",
        "standard_display",
        "display_group",
        "category",
        F.col("severity").alias("severity_bkt"),
        flag(_is_drug_reaction(COUNTED_DRUGS, full_match)).alias("is_drug_event"),
        "source_system",
        F.col("event_dt").cast("date").alias("day"),
    )
    tiebreakers = nulls_last(
        "source_system",
        "code",
        "severity_bkt",
        "category",
        "standard_display",
        "display_group",
    )
    sort_keys = [-wall_seconds("event_dt"), -F.col("is_drug_event"), *tiebreakers]
    return keep_min_by(events, ["mpi_id", "day", "agent_norm"], sort_keys).drop("day")


def filter_drug_events(events: DataFrame) -> DataFrame:
    """Return only the adverse events caused by a drug."""
    return events.filter(_is_drug_event())


def compute_monthly_counts(events: DataFrame) -> DataFrame:
    """Count distinct *agents* (for drug events and for all events) and observed members per month.

    Deduplication preserves every patient and day in the dated allergies, so observed members can be counted
    from the events.
    """
    return events.groupBy(_event_month()).agg(
        F.count_distinct(F.when(_is_drug_event(), F.col("agent_norm"))).alias(
            "ade_events_drug"
        ),
        F.count_distinct("agent_norm").alias("ade_events_all"),
        F.count_distinct("mpi_id").alias("members_obs"),
    )


def compute_monthly_rates(counts: DataFrame) -> DataFrame:
    """Add drug and overall rates per 100 members to the output of ``compute_monthly_counts``."""

    def compute_rate_per_100(scope: str) -> Column:
        return rounded_ratio(
            F.col(f"ade_events_{scope}") * 100, F.col("members_obs"), "decimal(18,2)"
        )

    return counts.withColumns(
        {
            f"ade_per_100_{scope}": compute_rate_per_100(scope)
            for scope in ("drug", "all")
        }
    )


def build_patient_history(events: DataFrame, as_of: date) -> DataFrame:
    """Aggregate drug events per patient into first and last dates, counts, and days since the last event."""
    history = (
        filter_drug_events(events)
        .groupBy("mpi_id")
        .agg(
            F.min("event_dt").cast("date").alias("first_ade_date"),
            F.max("event_dt").cast("date").alias("last_ade_date"),
            F.count("*").alias("total_ade_events"),
            *(
                _count_severity(severity).alias(f"total_{severity}_ade")
                for severity in SEVERITIES
            ),
            F.count_distinct("agent_norm").alias("distinct_agents"),
        )
    )
    return history.withColumn(
        "days_since_last_ade", F.datediff(F.lit(as_of), "last_ade_date")
    )


def count_events_by_patient_month(events: DataFrame) -> DataFrame:
    """Count drug events, all events and events of each severity per patient and month."""
    return events.groupBy("mpi_id", _event_month()).agg(
        F.count_if(_is_drug_event()).alias("ade_events_drug"),
        F.count("*").alias("ade_events_all"),
        *(
            _count_severity(severity).alias(f"{severity}_events")
            for severity in SEVERITIES
        ),
    )


def get_top_agents(events: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` agents by drug event count."""
    by_agent = filter_drug_events(events).groupBy(
        F.col("agent_norm").alias("drug_name")
    )
    agent_counts = by_agent.agg(F.count("*").alias("number_of_events"))
    return agent_counts.orderBy(F.desc("number_of_events"), "drug_name").limit(top_n)


def get_top_agents_by_patient(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each patient's ``top_n`` agents by drug event count.

    Spark applies the rank limit before the window shuffle.
    """
    agent_counts = (
        filter_drug_events(events)
        .groupBy("mpi_id", "agent_norm")
        .agg(F.count("*").alias("event_count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("mpi_id").orderBy(F.desc("event_count"), "agent_norm")
    )
    return agent_counts.withColumn("agent_rank", rank).filter(
        F.col("agent_rank") <= top_n
    )


def count_monthly_events_by(events: DataFrame, column: str) -> DataFrame:
    """Count events grouped by month and ``column``."""
    return events.groupBy(_event_month(), column).agg(F.count("*").alias("event_count"))


def compute_monthly_breakdown(events: DataFrame) -> DataFrame:
    """Count monthly events by source and by severity in a single pass, returning one long-format table."""
    dimensions = events.select(
        _event_month(),
        F.col("source_system").alias("source"),
        F.col("severity_bkt").alias("severity"),
    )
    unpivoted = dimensions.unpivot(
        "period_month", ["source", "severity"], "split_by", "split_value"
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("event_count"))


def build_patient_summary(
    history: DataFrame, rates: DataFrame, agents: DataFrame
) -> DataFrame:
    """Join each patient's history to their top agents and the population rates for the month of their last event.

    Returns one row per patient and top agent.
    """
    history_with_month = history.withColumn("period_month", month_of("last_ade_date"))
    top_agents = agents.select(
        "mpi_id",
        F.col("agent_norm").alias("top_agent"),
        F.col("event_count").alias("top_agent_event_count"),
    )
    return lookup(
        lookup(history_with_month, rates, ["period_month"]), top_agents, ["mpi_id"]
    )


def _is_drug_reaction(drugs: Sequence[str], full_match: bool) -> Column:
    return F.lower("category").isin(*DRUG_CATEGORIES) | matches(
        "standard_display", "|".join(drugs), full_match
    )


def _is_drug_event() -> Column:
    return F.col("is_drug_event") == 1


def _event_month() -> Column:
    return month_of("event_dt").alias("period_month")


def _count_severity(severity: str) -> Column:
    return F.count_if(F.col("severity_bkt") == severity.upper())
