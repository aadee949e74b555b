"""Tests that file ingestion preserves the source content."""

import csv
import io
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import LOAD_TS, configured, values, write_files, write_inputs
from wardlake.sources import csv_records, landing, listing
from wardlake.sources.extracts import (
    read_csv_extract,
    read_extract,
    read_extract_records,
)
from wardlake.sources.inputs import InputError, check_inputs
from wardlake.sources.schemas import extract_schema


@pytest.mark.parametrize("broadcast_splits", [0, 1000])
def test_line_numbers_are_preserved_across_splits(
    spark, scratch, tmp_path, monkeypatch, broadcast_splits
):
    monkeypatch.setattr(landing, "MAX_BROADCAST_SPLITS", broadcast_splits)
    lines = random.Random(1).choices(
        ["", "same", ' a,"b"\t', "霧" * 40, "x" * 5000], [5, 5, 5, 5, 1], k=600
    )
    files = {"2024/a b+%20/big.csv": "\r\n".join(lines) + "\r\n", "end.csv": "h\nx"}
    folder = write_files(tmp_path / "in box+1", files)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = values(landing.land_csv_files(folder, scratch))
    expected = [
        ("2024/a b+%20/big.csv", line_number, line or None)
        for line_number, line in enumerate(lines, start=1)
    ]
    assert actual == sorted(
        [*expected, ("end.csv", 1, "h"), ("end.csv", 2, "x")], key=repr
    )


def test_hl7_landing_accepts_any_line_ending(scratch, tmp_path):
    files = {
        "cr.hl7": "MSH|a\rNULL\r\rstray\r",
        "sub/crlf.txt": "PID|1\r\n",
        "notes.md": "MSH",
        "UPPER.HL7": "MSH",
    }
    assert values(
        landing.land_hl7_files(write_files(tmp_path, files), scratch, LOAD_TS)
    ) == [
        ("cr.hl7", 1, "MSH", "MSH|a", LOAD_TS),
        ("cr.hl7", 2, None, None, LOAD_TS),
        ("cr.hl7", 3, None, None, LOAD_TS),
        ("cr.hl7", 4, "stray", "stray", LOAD_TS),
        ("sub/crlf.txt", 1, "PID", "PID|1", LOAD_TS),
    ]


def test_documents_are_ingested_verbatim_even_if_empty_or_malformed(scratch, tmp_path):
    documents = {
        "a/b.xml": "<?xml version='1.0'?>\r\n<é/>\n",
        "bé.xml": " \n",
        "cut.xml": "<a",
        "no text.xml": "",
    }
    folder = write_files(tmp_path, {**documents, "notes.md": "skip", "empty.txt": ""})
    assert values(
        landing.land_ccda_files(folder, scratch, LOAD_TS), "file_name", "doc"
    ) == list(documents.items())


@pytest.mark.parametrize("entries_per_task", [1, 1000])
def test_hidden_files_are_ingested_exactly_once(
    scratch, tmp_path, monkeypatch, entries_per_task
):
    monkeypatch.setattr(listing, "ENTRIES_PER_TASK", entries_per_task)
    stems = [".c", "_b", "_day=1/e", "_metadata", "_site/deep/d", "a", "x/.y/f", "x/g_"]
    folder = write_files(
        tmp_path,
        {
            f"{stem}.{ext}": "é\r\n\rend"
            for stem in stems
            for ext in ("hl7", "xml", "md")
        },
    )
    lines = values(
        landing.land_hl7_files(folder, scratch, LOAD_TS),
        "filename",
        "file_row_number",
        "line",
    )
    assert lines == [
        (f"{stem}.hl7", *line)
        for stem in stems
        for line in enumerate(["é", None, "end"], start=1)
    ]
    documents = values(
        landing.land_ccda_files(folder, scratch, LOAD_TS), "file_name", "doc"
    )
    assert documents == [(f"{stem}.xml", "é\r\n\rend") for stem in stems]


def test_extract_records_have_row_numbers_in_every_format(scratch, tmp_path):
    files = {
        "a/supplies.csv": 'header\n007,"two\nlines", NULL \n,,,,,\n',
        "b/supplies.json": '{"code": " 08 ", "patient": "NULL", "quantity": 3}\n{}\n',
        "c/supplies.pipe": 'x|NULL|"|||1|surplus\n',
        "d/unknown.csv": "header\nskipped",
    }
    folder = write_files(tmp_path, files)
    pq.write_table(
        pa.table({"quantity": ["1", None], "date": ["d", ""]}),
        tmp_path / "d/supplies.parquet",
    )
    assert values(
        read_extract_records(folder, scratch),
        "file_format",
        "src_row_number",
        "field_values",
    ) == [
        ("csv", 1, ["007", "two\nlines", None, None, None, None]),
        ("csv", 2, [None] * 6),
        ("json", 1, [None, "NULL", None, "08", None, "3"]),
        ("json", 2, [None] * 6),
        ("parquet", 1, ["d", None, None, None, None, "1"]),
        ("parquet", 2, [None] * 6),
        ("pipe", 1, ["x", None, '"', None, None, "1"]),
    ]
    with pytest.raises(InputError, match="_late/devices.csv"):
        read_extract_records(
            write_files(tmp_path, {"_late/devices.csv": "header"}), scratch
        )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_extracts_preserve_quoted_commas_and_line_breaks(scratch, tmp_path, ending):
    records = [
        "any,header",
        '007," a,""b""\\",NULL, NULL ,null,"one\r\ntwo\rthree\n4"',
        "#1,,é",
        ",,,,,",
    ]
    folder = write_files(
        tmp_path,
        {
            "site/supplies.csv": ending.join(records) + ending,
            "site/devices.csv": "h\nx",
        },
    )
    assert values(read_csv_extract(folder, "supplies", scratch)) == [
        ("#1", None, "é", None, None, None),
        ("007", 'a,"b"\\', None, None, "null", "one\r\ntwo\rthree\n4"),
        (None,) * 6,
    ]


@pytest.mark.parametrize("whole_file_bytes", [0, 2**20])
def test_whole_file_and_split_csv_reads_return_same_records(
    spark, scratch, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", whole_file_bytes)
    monkeypatch.setattr(csv_records, "LINES_PER_BLOCK", 50)
    # Deliberately malformed CSV with quotes at random positions.
    text = "header\n" + "".join(
        random.Random(3).choices(["a", "é", ",", '"', "\n", "\r\n"], k=20_000)
    )
    rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row][1:]
    expected = [
        [value.strip() or None for value in (row + [""] * 6)[:6]] for row in rows
    ]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        records_df = read_extract_records(
            write_files(tmp_path, {"supplies.csv": text}), scratch
        )
        assert dict(values(records_df, "src_row_number", "field_values")) == dict(
            enumerate(expected, start=1)
        )


def test_empty_string_is_preserved_in_json_but_null_in_pipe_delimited(spark, tmp_path):
    files = {
        "json/a": json.dumps({"date": "", "code": "007"}),
        "pipe/a": '|NULL|"open|007| pad\\ |""',
    }
    folder = write_files(tmp_path, files)
    schema = extract_schema("supplies")
    assert values(read_extract(spark, f"{folder}/json", "json", schema)) == [
        ("", None, None, "007", None, None)
    ]
    pipe_rows = values(read_extract(spark, f"{folder}/pipe", "pipe", schema))
    assert pipe_rows == [(None, None, '"open', "007", " pad\\ ", '""')]
    with pytest.raises(ValueError, match="Unknown file format"):
        read_extract(spark, folder, "xlsx", schema)


def test_check_inputs_reports_all_errors(spark, tmp_path: Path):
    check_inputs(spark, write_inputs(tmp_path / "good"), ["patients", "hl7_lines"])
    spark.createDataFrame(
        [("a", "1")], "filename string, file_row_number string"
    ).write.parquet(str(tmp_path / "hl7_lines.parquet"))
    with pytest.raises(
        InputError,
        match="patients.parquet cannot be read.*file_row_number is string.*line is missing",
    ):
        check_inputs(spark, str(tmp_path), ["patients", "hl7_lines"])
