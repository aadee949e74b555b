"""Tests that streaming output matches batch output regardless of micro-batch boundaries and restarts."""

import os
import random
from datetime import date, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    document,
    failing_at,
    make_input_table,
    values,
    make_encounter,
    make_vitals_section,
    write_files,
    write_inputs,
)
from wardlake.plans.origins import ParquetSource
from wardlake.queries.common import DEFAULT_SETTINGS
from wardlake.sources.inputs import InputError
from wardlake.sources.scratch import Scratch
from wardlake.streaming import arrivals, history, ingest, measures, warehouse


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a helper that writes rows to a stream's input directories and runs it until they are processed."""

    def run_stream(job, static_dir=None, **rows_by_feed):
        for name, rows in rows_by_feed.items():
            input_dir = tmp_path / "inbox" / name
            input_dir.mkdir(parents=True, exist_ok=True)
            if rows:
                pq.write_table(
                    make_input_table(name, rows),
                    input_dir / f"{len(os.listdir(input_dir))}.parquet",
                )
        sources = {
            name: arrivals.parquet_source(spark, str(tmp_path / "inbox" / name), name)
            for name in rows_by_feed
        }
        job.start(
            sources, store, DEFAULT_SETTINGS, static_dir and ParquetSource(static_dir)
        ).awaitTermination()

    return run_stream


def split_into_batches(
    feed_name: str, rows: list[dict], num_batches: int
) -> list[list[dict]]:
    """Assign rows to random batches so duplicates can span batches. Lines of one HL7 file stay in the same batch."""
    batches = [[] for _ in range(num_batches)]
    for i, row in enumerate(rows):
        random.Random(row["filename"] if feed_name == "hl7_lines" else i).choice(
            batches
        ).append(row)
    return batches


# Each entry is (streaming job, streamed feeds, table at which to inject a failure, expected output tables).
STREAMS = [
    (
        ingest.FOLLOWUP_SILVER,
        ["encounters", "careplans", "hl7_lines"],
        "silver/discharge_notifications",
        {
            f"silver/{name}": name
            for name in (
                "encounter_union",
                "discharge_notifications",
                "post_discharge_contacts",
            )
        },
    ),
    (
        measures.ADMISSIONS,
        ["encounters", "hl7_lines"],
        "silver/counted_ids",
        {"gold/monthly_volumes": "admissions_monthly"},
    ),
    (
        measures.FOLLOWUP,
        ["encounters", "careplans"],
        "gold/followup_attribution",
        {"gold/followup_kpi_monthly": "followup_kpi_monthly"},
    ),
    (
        measures.COVERAGE,
        ["immunizations"],
        "gold/immunization_coverage",
        {
            f"gold/{name}": name
            for name in (
                "dim_vaccine",
                "immunization_enriched",
                "immunization_coverage",
            )
        },
    ),
    (
        measures.ERROR_RATES,
        ["medications"],
        "gold/med_errors",
        {
            f"gold/{name}": name
            for name in ("med_errors", "med_errors_per_1000_members")
        },
    ),
    (
        warehouse.WAREHOUSE,
        warehouse.WAREHOUSE.feeds,
        "gold/immunization_coverage",
        {table.path: table.name for table in warehouse.MEASURES}
        | {
            f"silver/{name}": name
            for name in (
                "silver_encounters",
                "silver_allergy",
                "discharge_notifications",
            )
        },
    ),
]


def test_large_batch_is_not_materialized_and_small_batch_loads_only_affected_patients(
    monkeypatch, deliver, store
):
    materialized_counts = []
    original_hold = Scratch.hold

    def hold_spy(scratch, df):
        materialized_df = original_hold(scratch, df)
        if "encounterclass" in materialized_df.columns:
            materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(Scratch, "hold", hold_spy)
    deliver(
        warehouse.WAREHOUSE,
        encounters=[make_encounter(patient, "2024-02-09") for patient in "ABCDEFGHIJ"],
        medications=[
            {"patient": "A", "description": "Aspirin", "start_raw": "2024-02-10"}
        ],
        allergies=[],
    )
    assert materialized_counts == []
    late_rows = {
        "encounters": [make_encounter("A", "2024-02-10")],
        "allergies": [{"patient": "A", "description": "aspirin"}],
    }
    deliver(warehouse.WAREHOUSE, medications=[], **late_rows)
    assert materialized_counts == [2]
    assert values(store.read("gold/med_errors_per_1000_members")) == [
        (date(2024, 2, 1), 2, 10, 200.0)
    ]


def test_batch_fraction_skips_history_scan_for_first_batch(run_over, store):
    first_run = run_over(
        encounters=[
            make_encounter("A", "2024-02-09"),
            make_encounter("A", "2024-02-09"),
            make_encounter(None, ""),
        ]
    )
    history.ingest_batch(first_run)
    with patch.object(
        store, "read", side_effect=AssertionError("a stored feed was read")
    ):
        assert history.get_batch_fraction(first_run) == 1.0
    second_run = run_over(encounters=[make_encounter("B", "2024-02-10")])
    history.ingest_batch(second_run)
    assert history.get_batch_fraction(second_run) == 0.25


def test_ingests_parquet_files_with_special_characters_in_names(
    deliver, store, tmp_path
):
    input_dir = tmp_path / "inbox" / "hl7_lines"
    names = ["a b+%20", "c[1]{x,y}", "d*", "dé"]
    input_dir.mkdir(parents=True)
    for name in names:
        lines = [
            {"filename": name, "file_row_number": row_number, "line": "MSH"}
            for row_number in (1, 2)
        ]
        pq.write_table(
            make_input_table("hl7_lines", lines),
            input_dir / f"{name}.parquet",
            row_group_size=1,
        )
    deliver(ingest.HL7_INGEST, hl7_lines=[])
    assert values(store.read("bronze/hl7_lines"), "filename") == sorted(names * 2)


def test_documents_are_replaced_only_by_newer_parsed_versions(deliver, store):
    def make_doc_row(day: int, doc: str) -> dict:
        return {"file_name": "a.xml", "load_ts": datetime(2024, 1, day), "doc": doc}

    problems_section = "<title>Problems</title><observation/>"
    deliver(
        ingest.CCDA_SILVER,
        ccda_docs=[
            make_doc_row(2, document(make_vitals_section("second"), problems_section))
        ]
        * 2,
    )
    newer_doc = make_doc_row(3, document(make_vitals_section("third")))
    other_doc = make_doc_row(
        5, document(make_vitals_section("other"), document_id="DOC2")
    )
    with failing_at("silver/ccda_attempts"), pytest.raises(StreamingQueryException):
        deliver(ingest.CCDA_SILVER, ccda_docs=[newer_doc, make_doc_row(4, "<broken")])
    deliver(
        ingest.CCDA_SILVER,
        ccda_docs=[
            make_doc_row(1, document(make_vitals_section("first"))),
            newer_doc,
            other_doc,
        ],
    )

    assert values(store.read("silver/ccda_vitals"), "document_id", "code") == [
        ("DOC1", "third"),
        ("DOC2", "other"),
    ]
    assert store.read("silver/ccda_problems").isEmpty()
    assert values(store.read("silver/ccda_attempts"), "status") == [
        *["parsed"] * 4,
        "rejected",
    ]


def test_later_prescription_moves_error_to_new_month(deliver, store, tmp_path):
    static_dir = write_inputs(
        tmp_path / "static", allergies=[{"patient": "A", "description": "aspirin"}]
    )
    for start, expected_month in (
        ("2024-02-10", 2),
        ("2024-01-10", 2),
        ("2024-03-10", 3),
    ):
        prescription = {"patient": "A", "description": "Aspirin", "start_raw": start}
        deliver(measures.ERROR_RATES, static_dir, medications=[prescription])
        rates = store.read("gold/med_errors_per_1000_members")
        assert values(rates, "month_start", "med_error_events") == [
            (date(2024, expected_month, 1), 1)
        ]


def test_late_arriving_allergies_and_encounters_update_error_rate(deliver, store):
    def ingest_and_get_rates(**rows_by_feed):
        deliver(
            warehouse.WAREHOUSE,
            **{"medications": [], "allergies": [], "encounters": [], **rows_by_feed},
        )
        return values(store.read("gold/med_errors_per_1000_members"))

    prescriptions = [
        {"patient": "A", "description": "Aspirin", "start_raw": "2024-02-10"}
    ]
    assert (
        ingest_and_get_rates(
            medications=prescriptions, encounters=[make_encounter("B", "2024-02-01")]
        )
        == []
    )
    assert ingest_and_get_rates(
        allergies=[{"patient": "A", "description": "aspirin"}]
    ) == [(date(2024, 2, 1), 1, 1, 1000.0)]
    late_encounters = [
        make_encounter("A", "2024-02-09"),
        make_encounter("A", "2024-02-10"),
        make_encounter("A", "2024-02-11"),
    ]
    assert ingest_and_get_rates(encounters=late_encounters) == [
        (date(2024, 2, 1), 3, 2, 1500.0)
    ]


def test_hidden_files_are_ingested_once_even_when_alone_in_batch(
    spark, store, tmp_path
):
    def ingest_files(files: dict[str, str]) -> None:
        file_sources = {
            "hl7_lines": arrivals.hl7_file_arrivals(
                spark, write_files(tmp_path / "inbox", files)
            )
        }
        ingest.HL7_INGEST.start(
            file_sources, store, DEFAULT_SETTINGS
        ).awaitTermination()

    ingest_files({"_b.hl7": "MSH\rPID\r"})
    with failing_at("bronze/hl7_lines"), pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        ingest_files({"_site/d.hl7": "MSH", "a.hl7": "MSH"})
    ingest_files({".c.txt": "MSH"})
    bronze_rows = values(store.read("bronze/hl7_lines"), "filename", "file_row_number")
    assert bronze_rows == [
        (".c.txt", 1),
        ("_b.hl7", 1),
        ("_b.hl7", 2),
        ("_site/d.hl7", 1),
        ("a.hl7", 1),
    ]


def test_hl7_files_are_ingested_once_and_feed_downstream_job(spark, store, tmp_path):
    def ingest_files(files: dict[str, str]) -> None:
        input_dir = write_files(tmp_path / "inbox", files)
        if "backfill.txt" in files:
            os.utime(f"{input_dir}/backfill.txt", (1e9, 1e9))
        file_sources = {
            "hl7_lines": arrivals.hl7_file_arrivals(spark, input_dir, max_files=1)
        }
        ingest.HL7_INGEST.start(
            file_sources, store, DEFAULT_SETTINGS
        ).awaitTermination()
        store.replace("bronze/hl7_lines", store.read("bronze/hl7_lines"))
        bronze_sources = {"hl7_lines": arrivals.bronze_source(store, "hl7_lines")}
        ingest.FOLLOWUP_SILVER.start(
            bronze_sources, store, DEFAULT_SETTINGS
        ).awaitTermination()

    ingest_files({"a.hl7": "MSH\rPID|1||A\rPV1\r", "b/b.hl7": "\n", "notes.md": "skip"})
    ingest_files(
        {"a.hl7": "MSH\rPID|1||A\rPV1\r", "backfill.txt": "MSH\nPV1\nPID|1||B\n"}
    )
    ingest_files({})
    assert values(
        store.read("bronze/hl7_lines").groupBy("filename").max("file_row_number")
    ) == [
        ("a.hl7", 3),
        ("b/b.hl7", 1),
        ("backfill.txt", 3),
    ]
    assert store.read("bronze/hl7_lines").count() == 7
    assert values(store.read("silver/encounter_union"), "mpi_id") == ["A", "B"]


def test_xml_files_are_ingested_once_even_if_empty(spark, store, tmp_path):
    for files in (
        {"a@20240105T103000.xml": "<a/>\r\n", "empty.xml": ""},
        {"a@20240106T000000.xml": ""},
    ):
        file_sources = {
            "ccda_docs": arrivals.ccda_file_arrivals(
                spark, write_files(tmp_path / "inbox", files)
            )
        }
        ingest.CCDA_INGEST.start(
            file_sources, store, DEFAULT_SETTINGS
        ).awaitTermination()
    bronze_df = store.read("bronze/ccda_docs")
    assert values(bronze_df, "file_name", "doc") == [
        ("a.xml", ""),
        ("a.xml", "<a/>\r\n"),
        ("empty.xml", ""),
    ]
    load_timestamps = values(bronze_df.filter("file_name = 'a.xml'"), "load_ts")
    assert load_timestamps == [datetime(2024, 1, 5, 10, 30), datetime(2024, 1, 6)]


def test_stream_can_start_before_upstream_ingest(store):
    bronze_sources = {"ccda_docs": arrivals.bronze_source(store, "ccda_docs")}
    ingest.CCDA_SILVER.start(bronze_sources, store, DEFAULT_SETTINGS).awaitTermination()
    assert store.find("silver/ccda_attempts") is None


def test_stream_rejects_output_table_written_by_another_job(spark, deliver, store):
    store.replace("gold/monthly_volumes", spark.range(1))
    with pytest.raises(InputError, match="output folder of its own"):
        deliver(measures.ADMISSIONS, encounters=[])
