"""Bronze and silver streaming jobs, where each batch appends or upserts rows independently of other rows."""

from pyspark.sql import functions as F

from wardlake.feeds import ccda_tables
from wardlake.feeds.ccda_documents import DELIVERY_KEY
from wardlake.feeds.ccda_domains import LOADED_DOMAINS
from wardlake.operators.frames import union_by_name
from wardlake.operators.lookup import semi_join, filter_new_keys
from wardlake.plans import ccda_feed, followup, inputs
from wardlake.plans.parsing import materialize_parsed_tables
from wardlake.plans.run import Run
from wardlake.streaming.batches import StreamJob

_DOCUMENT_KEY = ("file_name", "document_id")


def update_documents(run: Run) -> None:
    """Parse new deliveries and upsert the statements from the latest parsed version of each file's document.

    Late-arriving older versions and rejected deliveries leave existing statements unchanged. Each delivery is
    logged once. The attempt log is written last because it determines which deliveries are new.
    """
    deliveries = inputs.ccda_docs(run)
    attempt_log = run.store.find(ccda_feed.ccda_attempts.path, near=deliveries)
    parsed_docs = run.scratch.hold(
        ccda_tables.extract_domains(deliveries, LOADED_DOMAINS, all_deliveries=True)
    )
    if attempt_log is not None:
        parsed_docs = filter_new_keys(parsed_docs, attempt_log, DELIVERY_KEY)

    versions = parsed_docs.select(*_DOCUMENT_KEY, "load_ts").filter(
        F.isnotnull("document_id")
    )
    if attempt_log is not None:
        versions = union_by_name(
            versions,
            semi_join(
                attempt_log.select(*versions.columns), versions.select(*_DOCUMENT_KEY)
            ),
        )
    latest_versions = versions.groupBy(*_DOCUMENT_KEY).agg(
        F.max("load_ts").alias("load_ts")
    )
    latest_docs = run.scratch.hold(semi_join(parsed_docs, latest_versions))

    run.provide(ccda_feed.parsed_documents, latest_docs)
    run.append(*ccda_feed.LOADED_TABLES, clearing=latest_docs.select(*_DOCUMENT_KEY))
    run.provide(ccda_feed.parsed_documents, parsed_docs)
    run.append(ccda_feed.ccda_attempts, key="file_name")


def append_followup_silver(run: Run) -> None:
    """Append the batch's encounters, discharge notifications and contacts."""
    materialize_parsed_tables(run, followup.SEGMENTS, followup.DOMAINS)
    run.append(*followup.SILVER_TABLES)


FOLLOWUP_FEEDS = ("encounters", "careplans", "hl7_lines", "ccda_docs")

HL7_INGEST = StreamJob(
    "hl7-ingest", ("hl7_lines",), lambda run: run.append(inputs.hl7_lines)
)
CCDA_INGEST = StreamJob(
    "ccda-ingest", ("ccda_docs",), lambda run: run.append(inputs.ccda_docs)
)
CCDA_SILVER = StreamJob("ccda-silver", ("ccda_docs",), update_documents)
FOLLOWUP_SILVER = StreamJob(
    "followup-silver", FOLLOWUP_FEEDS, append_followup_silver, followup.encounter_union
)
