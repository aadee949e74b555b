"""Build the domain tables and the ingest manifest from a single pass over the C-CDA documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.feeds.ccda_documents import DOCUMENT_COLUMNS, parse_documents
from wardlake.feeds.ccda_domains import (
    DOMAINS,
    LOADED_DOMAINS,
    STATEMENT_FIELDS,
    get_section_parts,
)
from wardlake.functions.reuse import reused
from wardlake.functions.text import or_else
from wardlake.functions.times import ccda_wall_clock
from wardlake.operators.frames import union_by_name

LINEAGE_COLUMNS = (
    "file_name",
    "patient_id",
    "document_id",
    "patient_ids_all",
    "source_system",
    "record_type",
)
STATEMENT_COLUMNS = (
    *STATEMENT_FIELDS[:2],
    "start_iso",
    "stop_iso",
    *STATEMENT_FIELDS[2:],
)

# The allergy table uses substance_* names for its concept columns. Its reaction columns are not populated yet.
_SUBSTANCE_COLUMNS = {
    "description": "substance_desc",
    "code_system": "substance_code_system",
    "code": "substance_code",
}
_REACTION_COLUMNS = (
    "reaction_desc",
    "reaction_code_system",
    "reaction_code",
    "severity",
)


def extract_domains(
    docs: DataFrame,
    domains: Sequence[str],
    with_person: bool = False,
    all_deliveries: bool = False,
) -> DataFrame:
    """Run ``parse_documents`` and return ``DOCUMENT_COLUMNS`` plus a statement array named after each domain.

    Only the XML elements required by these domains are extracted.
    """
    parts = get_section_parts([DOMAINS[domain] for domain in domains])
    return parse_documents(docs, parts or None, with_person, all_deliveries).select(
        *DOCUMENT_COLUMNS,
        *(["person"] if with_person else []),
        *(_extract_document_statements(domain).alias(domain) for domain in domains),
    )


def explode_statements(extracted: DataFrame, domains: Sequence[str]) -> DataFrame:
    """Explode ``extract_domains`` output into one row per statement, with document lineage and parsed times.

    ``record_type`` holds the domain name. Values missing from the document are ``''``, while columns that
    do not apply to the domain are null.
    """
    by_domain = F.create_map(
        *(item for domain in domains for item in (F.lit(domain), F.col(domain)))
    )
    domain_rows = extracted.select(
        *DOCUMENT_COLUMNS, F.explode(by_domain).alias("record_type", "statements")
    )
    rows = domain_rows.select(
        "*", F.inline("statements"), F.lit("CCDA").alias("source_system")
    )
    return rows.select(
        *LINEAGE_COLUMNS, *map(_build_statement_column, STATEMENT_COLUMNS)
    )


def get_domain_columns(domain: str) -> list[str]:
    """Return the ``STATEMENT_COLUMNS`` that apply to the domain."""
    return [
        name
        for name in STATEMENT_COLUMNS
        if _get_source_field(name) in DOMAINS[domain].fields
    ]


def build_domain_table(extracted: DataFrame, domain: str) -> DataFrame:
    """Build the statement table for one domain, with only the columns that apply to it."""
    rows = explode_statements(extracted, [domain]).select(
        *LINEAGE_COLUMNS, *get_domain_columns(domain)
    )
    if domain == "allergies":
        return rows.withColumnsRenamed(_SUBSTANCE_COLUMNS).withColumns(
            dict.fromkeys(_REACTION_COLUMNS, F.lit(""))
        )
    return rows


def union_domain_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the eleven domain tables into one table with the ``explode_statements`` schema."""
    common_names = {specific: common for common, specific in _SUBSTANCE_COLUMNS.items()}
    unioned = union_by_name(
        *(
            table.withColumnsRenamed(common_names).drop(*_REACTION_COLUMNS)
            for table in tables
        )
    )
    return unioned.select(*LINEAGE_COLUMNS, *STATEMENT_COLUMNS)


def build_manifest(extracted: DataFrame) -> DataFrame:
    """Return each document's status and statement count per domain, followed by ``load_ts`` and ``error``."""
    counts = [
        F.zeroifnull(F.array_size(name)).cast("long").alias(f"count_{name}")
        for name in LOADED_DOMAINS
    ]
    return extracted.select(
        "file_name",
        "status",
        "reason",
        "patient_id",
        "document_id",
        *counts,
        "load_ts",
        "error",
    )


def summarize_load(manifest_rows: DataFrame) -> DataFrame:
    """Return one row with counts of processed files, rejected or failed files, and rows per domain."""
    return manifest_rows.agg(
        F.count_if(F.col("status") == "parsed").alias("files_processed"),
        F.count_if(F.col("status") != "parsed").alias("files_failed"),
        *(
            F.zeroifnull(F.sum(f"count_{name}")).alias(f"rows_{name}")
            for name in LOADED_DOMAINS
        ),
    )


def compare_loads(
    before: Sequence[DataFrame], after: Sequence[DataFrame], reloaded: DataFrame
) -> DataFrame:
    """Count rows per file and domain in two snapshots of the domain tables, and flag the files in ``reloaded``."""
    keys = ("file_name", "record_type")
    snapshots = {"rows_before": before, "rows_after": after}
    rows = union_by_name(
        *(
            table.select(*keys, F.lit(state).alias("state"))
            for state in snapshots
            for table in snapshots[state]
        )
    )
    counts = rows.groupBy(*keys).agg(
        *(F.count_if(F.col("state") == state).alias(state) for state in snapshots)
    )
    reload_flags = reloaded.select("file_name", F.lit(True).alias("reloaded"))
    return counts.join(reload_flags, "file_name", "left").fillna({"reloaded": False})


@reused
def _extract_document_statements(name: str) -> Column:
    domain = DOMAINS[name]
    section_statements = F.transform(
        F.filter("sections", domain.is_fed_by), domain.statements
    )
    return F.flatten(F.array_compact(section_statements))


@reused
def _build_statement_column(name: str) -> Column:
    field = _get_source_field(name)
    value = or_else(field, "") if field == name else ccda_wall_clock(field)
    domains_with_field = [
        domain for domain in DOMAINS if field in DOMAINS[domain].fields
    ]
    return F.when(F.col("record_type").isin(domains_with_field), value).alias(name)


def _get_source_field(column: str) -> str:
    return column.replace("_iso", "_raw")
