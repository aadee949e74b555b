"""Data quality validation for the clinical extracts."""

from pyspark.sql import DataFrame

from wardlake.feeds.csv_lines import build_entity_table
from wardlake.plans.inputs import INPUTS
from wardlake.plans.run import SILVER, Run, Table, table
from wardlake.silver import screening
from wardlake.sources.schemas import CLINICAL_EXTRACTS


@table(SILVER, partition_by=["entity"])
def extract_quality_screen(run: Run) -> DataFrame:
    """Return every clinical record with its data quality flags and values."""
    checked_records = screening.check_values(
        {entity: INPUTS[entity](run) for entity in CLINICAL_EXTRACTS}
    )
    return screening.validate_records(run.scratch.hold(checked_records))


@table(SILVER, partition_by=["entity"])
def extract_quarantine(run: Run) -> DataFrame:
    """Return the records that fail validation."""
    return extract_quality_screen(run).filter("NOT accepted").drop("accepted")


@table(SILVER)
def extract_quality_report(run: Run) -> DataFrame:
    """Count records and failures per entity and flag."""
    return screening.build_quality_report(extract_quality_screen(run))


def _define_accepted_table(entity: str) -> Table:
    def build(run: Run) -> DataFrame:
        return build_entity_table(
            extract_quality_screen(run).filter("accepted"), entity
        )

    return Table(SILVER, f"accepted_{entity}", build)


ACCEPTED_TABLES = {
    entity: _define_accepted_table(entity) for entity in CLINICAL_EXTRACTS
}


def screen_extracts(run: Run) -> None:
    """Overwrite each entity's accepted records, the quarantine table and the data quality report."""
    run.publish(
        extract_quality_screen,
        *ACCEPTED_TABLES.values(),
        extract_quarantine,
        extract_quality_report,
    )
