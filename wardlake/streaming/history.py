"""Persist a stream's parsed feeds and load the full history of the patients affected by a batch."""

from collections.abc import Iterable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.feeds.ccda_documents import drop_stale_documents
from wardlake.feeds.ccda_tables import extract_domains
from wardlake.functions.text import clean, clean_columns
from wardlake.operators.frames import union_by_name
from wardlake.operators.lookup import semi_join
from wardlake.plans import followup, inputs, med_errors
from wardlake.plans.ccda_feed import DOMAIN_TABLES, ccda_demographics, parsed_documents
from wardlake.plans.hl7_feed import SEGMENT_TABLES, materialize_segments
from wardlake.plans.identity import master_ids
from wardlake.plans.run import Run, Table
from wardlake.silver.allergies import candidate_fallback_ids, patient_id_from_fallback
from wardlake.silver.orders import ORDER_KEY
from wardlake.silver.patients import UNKNOWN
from wardlake.sources.schemas import CLINICAL_EXTRACTS

# State table with each file's current delivery and the patient IDs it references.
_CURRENT_FILES = "silver/current_files"

_DOMAINS = sorted({*followup.DOMAINS, *med_errors.DOMAINS, "immunizations"})
_PATIENT_SEGMENTS = ("PID", "PV1", "EVN", "AL1", "DG1")
_ORDER_SEGMENTS = ("ORC", "OBR")

# Source column of each table's ``subject`` key: the patient ID, or the order key for the two order segments.
_DOCUMENT_SUBJECT_COLUMNS = {ccda_demographics: "patient_id_extension"} | {
    DOMAIN_TABLES[n]: "patient_id" for n in _DOMAINS
}
_SUBJECT_COLUMNS = {
    **{
        inputs.INPUTS[name]: "id" if name == "patients" else "patient"
        for name in CLINICAL_EXTRACTS
    },
    **{SEGMENT_TABLES[name]: "patient_id" for name in _PATIENT_SEGMENTS},
    **{SEGMENT_TABLES[name]: ORDER_KEY for name in _ORDER_SEGMENTS},
    **_DOCUMENT_SUBJECT_COLUMNS,
}


class History(NamedTuple):
    """A run whose feeds contain the full history of the batch's orders, ``patients`` and ``people``.

    ``patients`` holds source IDs (``patient_id``) and ``people`` holds master IDs (``mpi_id``). Null is a valid ID.
    """

    run: Run
    patients: DataFrame
    people: DataFrame


def ingest_batch(run: Run) -> None:
    """Parse the batch and append it to the stored feeds. Call ``commit_documents`` after all downstream updates."""
    run.for_each(
        [_parse_documents, _parse_lines, lambda _run: run.hold(master_ids)],
        lambda step: step(run),
    )

    def write_table(table: Table) -> None:
        if table in _DOCUMENT_SUBJECT_COLUMNS:
            run.store.append(
                table.path,
                table(run),
                clearing=parsed_documents(run).select("file_name"),
            )
        else:
            run.store.append(
                table.path, _with_subject(table, table(run)), key="subject"
            )

    run.for_each(list(_SUBJECT_COLUMNS), write_table)


def get_batch_fraction(run: Run) -> float:
    """Return the fraction of stored feed rows that came from the ingested batch. The result is stable on retry."""

    def count_rows(dfs: Iterable[DataFrame]) -> int:
        return union_by_name(*(df.select(F.lit(1).alias("row")) for df in dfs)).count()

    # Tables at version 1 contain only this batch's rows.
    if all(run.store.version(table.path) == 1 for table in _SUBJECT_COLUMNS):
        return 1.0
    stored_count = count_rows(run.store.read(table.path) for table in _SUBJECT_COLUMNS)
    return (
        count_rows(table(run) for table in _SUBJECT_COLUMNS) / stored_count
        if stored_count
        else 1.0
    )


def load_full_history(run: Run) -> Run:
    """Return a run that reads its feeds directly from the stored tables, without copying them."""
    history_run = replace(run)
    history_run.provide(master_ids, master_ids(run))
    for table in _SUBJECT_COLUMNS:
        history_run.provide(table, run.store.read(table.path).drop("subject"))
    return history_run


def load_affected_history(run: Run) -> History:
    """Materialize the stored rows of the patients and orders affected by the ingested batch."""

    def get_subject_keys(for_orders: bool) -> DataFrame:
        tables = [
            table
            for table, column in _SUBJECT_COLUMNS.items()
            if (column == ORDER_KEY) == for_orders
        ]
        return union_by_name(
            *(_with_subject(table, table(run)).select("subject") for table in tables)
        )

    order_keys = run.scratch.hold(get_subject_keys(for_orders=True).distinct())
    patient_ids, mpi_ids = _find_affected_ids(
        run, get_subject_keys(for_orders=False).toDF("patient_id")
    )
    history_run = replace(run)
    history_run.provide(master_ids, master_ids(run))

    def load_table(table: Table) -> None:
        subject_keys = (
            order_keys
            if _SUBJECT_COLUMNS[table] == ORDER_KEY
            else patient_ids.toDF("subject")
        )
        stored_df = _with_subject(table, run.store.find(table.path, near=subject_keys))
        history_run.provide(
            table, run.scratch.hold(semi_join(stored_df, subject_keys).drop("subject"))
        )

    run.for_each(list(_SUBJECT_COLUMNS), load_table)
    return History(history_run, patient_ids, mpi_ids)


def commit_documents(run: Run) -> None:
    """Mark the batch's documents as current. Until then, a retry still finds the superseded documents' patients."""
    patient_ids_col = F.array(
        clean("patient_id"), clean("person.patient_id_extension")
    ).alias("patient_ids")
    files = parsed_documents(run).select("file_name", "load_ts", patient_ids_col)
    run.store.append(_CURRENT_FILES, files, clearing=files.select("file_name"))


def _parse_lines(run: Run) -> None:
    materialize_segments(run, _PATIENT_SEGMENTS + _ORDER_SEGMENTS)


def _parse_documents(run: Run) -> None:
    deliveries = inputs.ccda_docs(run)
    parsed_docs = extract_domains(deliveries, _DOMAINS, with_person=True)
    run.provide(
        parsed_documents,
        run.scratch.hold(
            drop_stale_documents(
                parsed_docs, run.store.find(_CURRENT_FILES, near=deliveries)
            )
        ),
    )


def _with_subject(table: Table, df: DataFrame) -> DataFrame:
    return df.withColumn("subject", clean(_SUBJECT_COLUMNS[table]))


def _find_affected_ids(
    run: Run, referenced_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Expand the batch's patient IDs to all patient IDs and master IDs whose results may change."""
    files = parsed_documents(run).select("file_name")
    mpi_lookup = master_ids(run)
    patient_id_col = F.col("patient_id")
    if (current_files := run.store.find(_CURRENT_FILES, near=files)) is not None:
        referenced_ids = union_by_name(
            referenced_ids,
            semi_join(current_files, files).select(
                F.explode("patient_ids").alias("patient_id")
            ),
        )
    referenced_ids = run.scratch.hold(referenced_ids.distinct())

    fallback_ids = referenced_ids.select(
        F.explode(candidate_fallback_ids(patient_id_col)).alias("mpi_id")
    )
    mpi_ids = run.scratch.hold(
        union_by_name(
            fallback_ids, semi_join(mpi_lookup, referenced_ids).select("mpi_id")
        ).distinct()
    )
    doses = run.store.read(inputs.immunizations.path).select(
        *clean_columns("encounter", patient_id="patient")
    )
    affected_ids = union_by_name(
        mpi_ids.select(
            F.explode(
                F.array("mpi_id", patient_id_from_fallback(F.col("mpi_id")))
            ).alias("patient_id")
        ),
        semi_join(mpi_lookup, mpi_ids)
        .filter(patient_id_col.isNotNull())
        .select(patient_id_col),
        doses.join(
            inputs.encounters(run).select(*clean_columns(encounter="id")),
            "encounter",
            "left_semi",
        ).select(patient_id_col),
    )
    # Doses record a missing patient as "Unknown", so null and "Unknown" IDs are recomputed together.
    equivalent_ids = F.array(
        F.coalesce(patient_id_col, F.lit(UNKNOWN)),
        F.nullif(patient_id_col, F.lit(UNKNOWN)),
    )
    return (
        run.scratch.hold(
            affected_ids.select(
                F.explode(equivalent_ids).alias("patient_id")
            ).distinct()
        ),
        mpi_ids,
    )
