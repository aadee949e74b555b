"""Full refresh of the bronze, silver and gold layers from all feeds, as one resumable job."""

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.frames import union_by_name
from wardlake.plans import (
    allergies,
    ccda_feed,
    csv_feed,
    followup,
    hl7_feed,
    identity,
    immunization,
    inputs,
    med_errors,
    readmission,
    scorecard,
)
from wardlake.plans.run import (
    GOLD,
    InputFolder,
    Job,
    Run,
    Table,
    make_publish_job,
    table,
)
from wardlake.plans.settings import Settings
from wardlake.sources.schemas import CLINICAL_EXTRACTS
from wardlake.sources.scratch import Scratch
from wardlake.sources.store import TableStore

_log = logging.getLogger(__name__)

# Inputs copied to bronze unchanged. CSV and HL7 lines are split into fields before they are stored.
_COPIED_INPUTS = ("ccda_docs", "patient_xref", *CLINICAL_EXTRACTS)
REQUIRED_INPUTS = ("csv_lines", "hl7_lines", *_COPIED_INPUTS)

# The main table of each part of the warehouse.
REPORTED_TABLES = (
    csv_feed.csv_bronze_load,
    hl7_feed.hl7_bronze_load,
    ccda_feed.ccda_silver_load,
    ccda_feed.ccda_statements,
    identity.silver_patient_merge,
    readmission.silver_encounters,
    allergies.silver_allergy,
    immunization.immunization_union,
    *identity.CROSSWALKS.values(),
    identity.patient_dim,
    *followup.SILVER_TABLES,
    readmission.readmission_fact,
    readmission.readmission_patient_dim,
    followup.followup_kpi_monthly,
    allergies.ade_summary,
    med_errors.med_errors_per_1000_members,
    immunization.immunization_coverage,
)


def _load_documents(run: Run) -> None:
    # Parsing is the most expensive step. Store its output so a resumed refresh does not repeat it.
    run.publish(ccda_feed.parsed_documents, ccda_feed.ccda_statements)
    ccda_feed.load_ccda(run)


# Jobs within a stage depend only on the output of earlier stages, so they run concurrently.
_STAGES: dict[str, Sequence[Job]] = {
    "bronze": (
        csv_feed.load_csv,
        hl7_feed.load_hl7,
        make_publish_job(*(inputs.INPUTS[name] for name in _COPIED_INPUTS)),
    ),
    "silver documents and crosswalks": (
        _load_documents,
        identity.merge_crosswalks,
        identity.merge_patient_dim,
        lambda run: run.hold(identity.master_ids),
    ),
    "silver": (
        make_publish_job(
            identity.silver_patient_merge,
            readmission.silver_encounters,
            immunization.immunization_union,
        ),
        allergies.publish_silver_allergy,
        followup.publish_followup_silver,
    ),
    "gold": (
        readmission.publish_readmission_mart,
        followup.publish_followup,
        allergies.publish_adverse_events,
        allergies.publish_allergy_mart,
        med_errors.publish_med_errors,
        immunization.publish_coverage,
    ),
    "gold summaries": (
        make_publish_job(scorecard.kpi_scorecard_monthly),
        immunization.publish_coverage_checks,
    ),
}


@table(GOLD)
def refresh_report(run: Run) -> DataFrame:
    """Return the stored row count of each main table."""

    def tag_with_table_index(reported_table: Table) -> DataFrame:
        return run.store.read(reported_table.path).select(
            F.lit(REPORTED_TABLES.index(reported_table)).alias("table")
        )

    def build_count_struct(reported_table: Table) -> Column:
        label_columns = (
            F.lit(reported_table.name).alias("table_name"),
            F.lit(reported_table.layer).alias("layer"),
        )
        return F.struct(
            *label_columns,
            F.count_if(F.col("table") == REPORTED_TABLES.index(reported_table)).alias(
                "row_count"
            )
        )

    counts = union_by_name(*map(tag_with_table_index, REPORTED_TABLES)).agg(
        F.array(*map(build_count_struct, REPORTED_TABLES)).alias("counts")
    )
    return counts.select(F.inline("counts"))


def refresh_warehouse(
    spark: SparkSession, source: InputFolder, output_folder: str, settings: Settings
) -> DataFrame:
    """Rebuild each layer from the previous one, and return the row counts of the main tables.

    The report is written last. Until then, rerunning with the same settings and unchanged input files resumes the
    interrupted refresh and skips completed tables; otherwise a new refresh starts. Audit columns use
    ``settings.as_of``, so resumed and fresh runs produce identical tables.
    """
    source.check(spark, REQUIRED_INPUTS)
    store = TableStore(spark, output_folder)
    with Scratch(spark) as scratch:
        files = source.listing(scratch, REQUIRED_INPUTS)
        fingerprint = files.select(F.bit_xor(F.xxhash64(*files.columns))).first()[0]
        rules_version = store.version(med_errors.contraindication_rules.path)
        seeded_by_refresh = "refresh" in store.writers(
            med_errors.contraindication_rules.path
        )
        batch_key = repr(
            (
                source,
                fingerprint,
                rules_version - seeded_by_refresh,
                settings,
                store.version(refresh_report.path),
            )
        )
        batch_store = store.for_batch(
            "refresh", hashlib.sha256(batch_key.encode()).hexdigest()
        )
        run = Run(
            source,
            batch_store,
            scratch,
            settings,
            started_at=settings.as_of,
            from_empty=True,
        )
        for stage, jobs in _STAGES.items():
            _log.info("Refreshing %s", stage)
            run.for_each(jobs, lambda job: job(run))
        run.publish(refresh_report)
    return store.read(refresh_report.path)
