"""Tests for the full warehouse refresh and the CLI."""

from pathlib import Path

import pytest

from tests.builders import (
    document,
    failing_at,
    values,
    make_encounter,
    make_vitals_section,
    write_files,
    write_inputs,
)
from tests.expected import ExpectedTables, assert_same_rows
from wardlake.cli import main
from wardlake.operators.copies import expand_copies
from wardlake.plans.origins import ParquetSource
from wardlake.plans.warehouse import REPORTED_TABLES, refresh_warehouse
from wardlake.queries.common import DEFAULT_SETTINGS
from wardlake.queries.definitions import definitions
from wardlake.sources.inputs import InputError
from wardlake.sources.store import TableStore


def assert_tables_match_expected(store: TableStore, expected: ExpectedTables) -> None:
    root = Path(store.folder.uri.removeprefix("file:"))
    table_dirs = [
        table_dir for table_dir in root.glob("*/*") if table_dir.name in definitions()
    ]
    assert len(table_dirs) > 2 * len(REPORTED_TABLES)
    for table_dir in table_dirs:
        # The SQL definition of med_errors_linked fills in the context columns, so compare it to the enriched table.
        df = store.read(
            str(table_dir.relative_to(root)).replace(
                "med_errors_linked", "med_errors_enriched"
            )
        )
        expected_table = expected.table(table_dir.name)
        expanded = expand_copies(df) if "copies" in df.columns else df
        assert_same_rows(expanded.select(*expected_table.column_names), expected_table)


def test_failed_refresh_restarts_when_input_changes(spark, store, tmp_path):
    def refresh(patient: str) -> None:
        input_dir = write_inputs(
            tmp_path / "inputs",
            encounters=[make_encounter(patient, "2024-01-01", "2024-01-02")],
        )
        refresh_warehouse(
            spark, ParquetSource(input_dir), store.folder.uri, DEFAULT_SETTINGS
        )

    with failing_at("silver/patient_dim"), pytest.raises(
        OSError, match="made-up failure"
    ):
        refresh("wrong")
    refresh("right")
    assert values(store.read("gold/readmission_fact"), "patient_id") == ["right"]


def test_refresh_writes_nothing_when_input_is_missing(spark, tmp_path):
    with pytest.raises(InputError, match="patient_xref"):
        refresh_warehouse(
            spark, ParquetSource(str(tmp_path)), str(tmp_path / "out"), DEFAULT_SETTINGS
        )
    assert not (tmp_path / "out").exists()


def test_refresh_from_raw_files(spark, store, tmp_path, capsys):
    files = {
        "csv/2024-04-01/encounters.csv": "header\nV1,2024-01-01,2024-01-05,P1,,,,inpatient\n",
        "csv/2024-04-01/conditions.csv": 'header\n2024-01-01,,P1,V1,C1,"line one\nline two"\n',
        "csv/2024-04-01/patients.json": '{"id": "P1", "first_name": "Ann"}\n',
        "csv/2024-04-01/payers.pipe": "7|Acme\n",
        "hl7/adt.hl7": "MSH|||||||||M1\rPID|1||P1\rPV1|1|E" + "|" * 42 + "20240215\r",
        "ccda/summary.xml": document(make_vitals_section("8867-4")),
    }
    input_dir = write_files(tmp_path / "delivered", files)
    write_inputs(tmp_path / "delivered")
    main(
        [
            "refresh",
            "--files",
            "--input",
            input_dir,
            "--output",
            store.folder.uri,
            "--readmission-days",
            "45",
        ]
    )

    assert "readmission_fact" in capsys.readouterr().out
    assert values(
        store.read("gold/readmission_fact"), "encounter_id", "readmit_30d_to_emergency"
    ) == [("V1", 1)]
    assert values(store.read("silver/ccda_vitals"), "file_name", "code") == [
        ("ccda/summary.xml", "8867-4")
    ]
    assert values(store.read("bronze/conditions"), "code", "description") == [
        ("C1", "line one\nline two")
    ]
    assert values(
        store.read("silver/silver_patient_merge"), "patient_id", "first_name"
    ) == [("P1", "Ann")]
    assert values(
        store.read("silver/payer_crosswalk"), "csv_payer_id", "payer_name"
    ) == [("7", "ACME")]


def test_cli_subcommands(spark, store, tmp_path, capsys):
    rules = "rule_id,drug_text_or_code,contra_dx_code,rule_desc\nR1,007,I61,Made up\n"
    input_dir = write_files(tmp_path / "in", {"rules.csv": rules, "a.hl7": "MSH\n"})
    output_args = ["--output", store.folder.uri]
    main(["rules", f"{input_dir}/rules.csv", *output_args])
    main(["run", "land-csv", "--files", "--input", input_dir, *output_args])
    main(["stream", "hl7-ingest", "--watch", input_dir, *output_args])
    main(["show", "bronze/hl7_lines", *output_args])

    assert "a.hl7" in capsys.readouterr().out
    assert values(store.read("gold/contraindication_rules"), "drug_text_or_code") == [
        "007"
    ]
    assert store.read("bronze/csv_lines").count() == 2


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["show", "gold/absent"], "No table at"),
        (["run", "patient-dim", "--input", "/nowhere"], "does not exist"),
        (["stream", "coverage"], "streams some of immunizations"),
    ],
)
def test_cli_exits_with_clear_message_on_invalid_input(
    spark, store, capsys, command, message
):
    with pytest.raises(SystemExit):
        main([*command, "--output", store.folder.uri])
    assert message in capsys.readouterr().err
