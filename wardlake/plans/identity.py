"""Patients, master ids, and the provider, facility and payer crosswalks."""

from pyspark.sql import DataFrame

from wardlake.feeds.ccda_documents import parse_documents
from wardlake.operators.upsert import with_insert_audit_columns
from wardlake.plans import inputs
from wardlake.plans.ccda_feed import ccda_demographics
from wardlake.plans.csv_feed import extract
from wardlake.plans.hl7_feed import get_segment_table, materialize_segments
from wardlake.plans.run import SILVER, Run, table
from wardlake.silver import crosswalks, identity, patients


@table(SILVER)
def patient_records(run: Run) -> DataFrame:
    """Conformed patient records from all feeds, with nulls for missing values."""
    return patients.conform_patients(
        inputs.patients(run), get_segment_table(run, "PID"), ccda_demographics(run)
    )


@table(SILVER)
def silver_patient_load(run: Run) -> DataFrame:
    """Initial load of the patient table: all records, including duplicates."""
    return with_insert_audit_columns(
        patients.to_patient_rows(patient_records(run)), run.started_at
    )


@table(SILVER)
def silver_patient_merge(run: Run) -> DataFrame:
    """One row per patient id: the pre-cutover history with later records upserted."""
    history_df, updates_df = _split_at_cutover(run)
    return patients.merge_patients(
        patients.merge_patients(None, history_df, run.started_at),
        updates_df,
        run.started_at,
    )


def merge_patient_records(run: Run) -> None:
    """Upsert the run's patient records into the stored patient table."""
    _merge_into(run, run.stored(silver_patient_merge), patient_records(run))


def rebuild_patients(run: Run) -> None:
    """Rebuild the patient table from the pre-cutover history, then upsert the later records."""
    history_df, updates_df = _split_at_cutover(run)
    _merge_into(run, _merge_into(run, None, history_df), updates_df)


def _split_at_cutover(run: Run) -> tuple[DataFrame, DataFrame]:
    records_df = run.held(patient_records)
    is_history = patients.delivered_before(run.settings.patient_cutover)
    return records_df.filter(is_history), records_df.filter(~is_history)


def _merge_into(
    run: Run, target_df: DataFrame | None, updates_df: DataFrame
) -> DataFrame:
    merged_df = run.store.replace(
        silver_patient_merge.path,
        patients.merge_patients(target_df, updates_df, run.started_at),
    )
    run.provide(silver_patient_merge, merged_df)
    return merged_df


@table(SILVER)
def master_ids(run: Run) -> DataFrame:
    """Mapping of each feed's patient ids to master ids, from the manually maintained patient index."""
    return identity.master_ids(inputs.patient_xref(run))


@table(SILVER)
def patient_dim(run: Run) -> DataFrame:
    """Each master id with its source ids and CSV demographics."""
    return identity.build_patient_dimension(
        inputs.patient_xref(run), inputs.patients(run)
    )


def merge_patient_dim(run: Run) -> None:
    """Upsert the patient dimension on its master id."""
    run.merge(patient_dim, "mpi_id")


@table(SILVER)
def patient_crosswalk(run: Run) -> DataFrame:
    """Master patient index derived from exact demographic matches."""
    return identity.count_linked_ids(
        run.scratch.hold(identity.match_on_demographics(silver_patient_load(run)))
    )


@table(SILVER)
def patient_identity_clusters(run: Run) -> DataFrame:
    """Clusters of patient ids connected by links found in the source feeds."""
    documents_df = parse_documents(inputs.ccda_docs(run))
    links_df = identity.build_identity_links(
        inputs.hl7_lines(run),
        documents_df,
        inputs.patients(run),
        inputs.patient_xref(run),
    )
    return identity.find_identity_clusters(links_df, run.scratch)


@table(SILVER)
def provider_crosswalk(run: Run) -> DataFrame:
    """One master record per provider name and organization."""
    return crosswalks.build_provider_crosswalk(
        get_segment_table(run, "PV1"), extract(run, "providers")
    )


@table(SILVER)
def facility_crosswalk(run: Run) -> DataFrame:
    """One master record per facility name."""
    return crosswalks.build_facility_crosswalk(
        get_segment_table(run, "PV1"), extract(run, "organizations")
    )


@table(SILVER)
def payer_crosswalk(run: Run) -> DataFrame:
    """One master record per payer name."""
    return crosswalks.build_payer_crosswalk(
        get_segment_table(run, "IN1"), extract(run, "payers")
    )


CROSSWALKS = {
    "provider": provider_crosswalk,
    "facility": facility_crosswalk,
    "payer": payer_crosswalk,
}


def merge_crosswalk(run: Run, entity: str) -> None:
    """Upsert one of the ``CROSSWALKS`` on its master id."""
    run.merge(CROSSWALKS[entity], f"mpi_{entity}_id")


def merge_crosswalks(run: Run) -> None:
    """Upsert the provider, facility and payer crosswalks, then audit the merged tables."""
    materialize_segments(run, ["PV1", "IN1"])
    run.for_each(list(CROSSWALKS), lambda entity: merge_crosswalk(run, entity))
    run.publish(crosswalk_audit, crosswalk_findings)


@table(SILVER)
def crosswalk_audit(run: Run) -> DataFrame:
    """Counts of crosswalk rows with a single source feed, a missing name or a duplicate name."""
    return crosswalks.audit(
        {entity: crosswalk(run) for entity, crosswalk in CROSSWALKS.items()}
    )


@table(SILVER)
def crosswalk_findings(run: Run) -> DataFrame:
    """Crosswalk entries that need review, with one row per data quality issue."""
    materialize_segments(run, ["PV1", "IN1"])
    entries_df = crosswalks.union_crosswalks(
        {entity: crosswalk(run) for entity, crosswalk in CROSSWALKS.items()}
    )
    return crosswalks.find_quality_issues(run.scratch.hold(entries_df))
