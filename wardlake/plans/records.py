"""Patient visits and observations consolidated across all feeds."""

from pyspark.sql import DataFrame

from wardlake.feeds.ccda_domains import MEASUREMENT_DOMAINS
from wardlake.operators.frames import union_by_name
from wardlake.plans.ccda_feed import get_domain_table, materialize_domains
from wardlake.plans.csv_feed import extract
from wardlake.plans.followup import encounter_union
from wardlake.plans.hl7_feed import get_segment_table
from wardlake.plans.identity import master_ids
from wardlake.plans.run import SILVER, Run, table
from wardlake.silver.observations import conform_observations
from wardlake.silver.visits import merge_reports


@table(SILVER)
def silver_visits(run: Run) -> DataFrame:
    """Return one row per stay, with the feeds that reported it."""
    return merge_reports(run.held(encounter_union))


@table(SILVER)
def silver_observations(run: Run) -> DataFrame:
    """Return results, vital signs and other observations, deduplicated within each feed."""
    materialize_domains(run, MEASUREMENT_DOMAINS)
    measurements = union_by_name(
        *(get_domain_table(run, name) for name in MEASUREMENT_DOMAINS)
    )
    return conform_observations(
        get_segment_table(run, "OBX"),
        measurements,
        extract(run, "observations"),
        master_ids(run),
    )
