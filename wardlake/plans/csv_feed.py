"""Bronze tables for the extracts: parsed CSV lines or records of any format, and one table per entity."""

from pyspark.sql import DataFrame

from wardlake.feeds.csv_lines import build_entity_table, split_records
from wardlake.plans import inputs
from wardlake.plans.run import BRONZE, Run, Table, table
from wardlake.sources.inputs import InputError
from wardlake.sources.schemas import EXTRACT_COLUMNS


@table(BRONZE, partition_by=["entity"])
def csv_bronze_load(run: Run) -> DataFrame:
    """Data lines from all extracts, parsed into fields."""
    return split_records(inputs.csv_lines(run))


def _define_entity_table(entity: str) -> Table:
    def build(run: Run) -> DataFrame:
        if run.has(csv_bronze_load):
            return build_entity_table(csv_bronze_load(run), entity)
        return build_entity_table(
            split_records(inputs.csv_lines(run), [entity]), entity
        )

    return Table(BRONZE, f"csv_{entity}", build)


ENTITY_TABLES = {entity: _define_entity_table(entity) for entity in EXTRACT_COLUMNS}


def load_csv(run: Run) -> None:
    """Parse all lines once, then overwrite each of the 18 entity tables from its partition of the result."""
    run.publish(csv_bronze_load, *ENTITY_TABLES.values())


@table(BRONZE, partition_by=["entity"])
def extract_records(run: Run) -> DataFrame:
    """Records from all delivered extracts, regardless of file format."""
    if not run.origin.has_files:
        raise InputError(
            "Extract records are read from delivered files, not from landed tables"
        )
    return run.origin.read(run, extract_records.name)


def _define_extract_table(entity: str) -> Table:
    return Table(
        BRONZE,
        f"extract_{entity}",
        lambda run: build_entity_table(run.held(extract_records), entity),
    )


EXTRACT_TABLES = {entity: _define_extract_table(entity) for entity in EXTRACT_COLUMNS}


def extract(run: Run, entity: str) -> DataFrame:
    """Read an entity's records directly from delivered files if available, or else parse them from landed lines."""
    return (EXTRACT_TABLES if run.origin.has_files else ENTITY_TABLES)[entity](run)


def load_extracts(run: Run) -> None:
    """Read all delivered extracts once, then overwrite each of the 18 entity tables from its partition."""
    run.publish(extract_records, *EXTRACT_TABLES.values())
