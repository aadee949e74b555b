"""Silver tables for the C-CDA feed: eleven domain tables, patient demographics and the ingest manifest."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from wardlake.feeds import ccda_documents, ccda_tables
from wardlake.feeds.ccda_domains import DOMAINS, LOADED_DOMAINS
from wardlake.functions.times import wall_clock_literal
from wardlake.plans import inputs
from wardlake.plans.run import SILVER, Run, Table, table

_log = logging.getLogger(__name__)


@table(SILVER)
def parsed_documents(run: Run) -> DataFrame:
    """Current documents, parsed into a patient header and the statements of all eleven domains."""
    return ccda_tables.extract_domains(
        inputs.ccda_docs(run), LOADED_DOMAINS, with_person=True
    )


def _define_domain_table(domain: str) -> Table:
    def build(run: Run) -> DataFrame:
        if run.has(parsed_documents) and domain in LOADED_DOMAINS:
            return ccda_tables.build_domain_table(parsed_documents(run), domain)
        return ccda_tables.build_domain_table(
            ccda_tables.extract_domains(inputs.ccda_docs(run), [domain]), domain
        )

    return Table(SILVER, f"ccda_{domain}", build)


DOMAIN_TABLES = {domain: _define_domain_table(domain) for domain in DOMAINS}
LOADED_TABLES = tuple(DOMAIN_TABLES[domain] for domain in LOADED_DOMAINS)


def get_domain_table(run: Run, domain: str) -> DataFrame:
    """Return the table for a clinical domain."""
    return DOMAIN_TABLES[domain](run)


def materialize_domains(run: Run, domains: Sequence[str]) -> None:
    """Materialize several domain tables, parsing the documents once instead of once per table."""
    missing_domains = [
        domain for domain in domains if not run.has(DOMAIN_TABLES[domain])
    ]
    if missing_domains:
        extracted_df = run.scratch.hold(
            ccda_tables.extract_domains(inputs.ccda_docs(run), missing_domains)
        )
        for domain in missing_domains:
            run.provide(
                DOMAIN_TABLES[domain],
                ccda_tables.build_domain_table(extracted_df, domain),
            )


@table(SILVER)
def ccda_demographics(run: Run) -> DataFrame:
    """Patient demographics from the header of each parsed document."""
    if run.has(parsed_documents):
        return ccda_documents.extract_demographics(parsed_documents(run))
    return ccda_documents.extract_demographics(
        ccda_documents.parse_documents(inputs.ccda_docs(run), with_person=True)
    )


@table(SILVER, partition_by=["record_type"])
def ccda_statements(run: Run) -> DataFrame:
    """Statements from all eleven domains in one table."""
    return ccda_tables.explode_statements(parsed_documents(run), LOADED_DOMAINS)


@table(SILVER)
def ccda_silver_load(run: Run) -> DataFrame:
    """Ingest manifest with each file's load status and row count per domain table."""
    return ccda_tables.build_manifest(parsed_documents(run))


@table(SILVER)
def ccda_attempts(run: Run) -> DataFrame:
    """This run's manifest, timestamped for the log of load attempts."""
    return ccda_tables.build_manifest(parsed_documents(run)).withColumn(
        "processed_at", wall_clock_literal(run.started_at)
    )


@table(SILVER)
def ccda_load_summary(run: Run) -> DataFrame:
    """Load totals for this run."""
    return ccda_tables.summarize_load(ccda_tables.build_manifest(parsed_documents(run)))


def load_ccda(run: Run) -> None:
    """Parse each file's current document once and replace all rows previously loaded from that file.

    Existing rows are retained for files that are absent from the input or already have a newer delivery loaded.
    ``ccda_silver_load`` holds the status of each file's latest delivery. ``ccda_attempts`` logs every attempt and is
    written last, so it never reports rows that were not written.
    """
    parsed_df = run.held(parsed_documents)
    manifest_df = run.stored(ccda_silver_load)
    latest_df = (
        parsed_df
        if manifest_df is None
        else run.scratch.hold(
            ccda_documents.drop_stale_documents(parsed_df, manifest_df)
        )
    )
    run.provide(parsed_documents, latest_df)
    run.append(
        *LOADED_TABLES,
        ccda_demographics,
        ccda_silver_load,
        clearing=latest_df.select("file_name"),
    )
    run.provide(parsed_documents, parsed_df)
    run.publish(ccda_load_summary)
    run.store.append(ccda_attempts.path, ccda_attempts(run), key="file_name")
    _log.info("C-CDA load: %s", ccda_load_summary(run).first().asDict())


def load_then_reload(run: Run) -> DataFrame:
    """Load each file's first delivery, reload the redelivered files, and compare the stored row counts."""
    deliveries_df = inputs.ccda_docs(run)

    def load_batch(documents_df: DataFrame) -> list[DataFrame]:
        batch_run = replace(run)
        batch_run.provide(inputs.ccda_docs, documents_df)
        load_ccda(batch_run)
        return [domain_table(batch_run) for domain_table in LOADED_TABLES]

    before_dfs = load_batch(ccda_documents.get_earliest_documents(deliveries_df))
    after_dfs = load_batch(ccda_documents.get_redelivered_documents(deliveries_df))
    return ccda_tables.compare_loads(
        before_dfs, after_dfs, ccda_documents.get_redelivered_documents(deliveries_df)
    )
