"""Monthly scorecard combining all five measures."""

from pyspark.sql import DataFrame

from wardlake.gold.scorecard import build_monthly_scorecard
from wardlake.plans import (
    allergies,
    followup,
    identity,
    immunization,
    med_errors,
    readmission,
)
from wardlake.plans.parsing import materialize_parsed_tables
from wardlake.plans.run import GOLD, Run, table

_MEASURES = (
    readmission.readmission_fact,
    followup.followup_kpi_monthly,
    allergies.ade_rate_monthly,
    med_errors.med_errors_per_1000_members,
    immunization.immunization_enriched,
)


@table(GOLD)
def kpi_scorecard_monthly(run: Run) -> DataFrame:
    """Combine all five measures into one monthly table."""
    segments = sorted({*followup.SEGMENTS, *med_errors.SEGMENTS})
    domains = sorted({*followup.DOMAINS, *med_errors.DOMAINS, "immunizations"})
    materialize_parsed_tables(run, segments, domains)
    run.hold(identity.master_ids)
    run.hold(
        readmission.silver_encounters,
        allergies.silver_allergy,
        followup.post_discharge_contacts,
    )
    return build_monthly_scorecard(*run.for_each(_MEASURES, run.rows))
