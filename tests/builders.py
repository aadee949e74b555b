"""Builders for small test inputs. All people and records in the tests are synthetic."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardlake.sources.filesystem import Folder
from wardlake.sources.schemas import INPUT_SCHEMAS

LOAD_TS = datetime(2024, 6, 1)


def make_input_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table for the named input. Lineage columns get defaults; other omitted columns are null."""
    lineage = {
        "src_filename": f"csv/2024-04-01/site/{name}.csv",
        "filename": "feed.hl7",
        "load_ts": LOAD_TS,
    }
    rows_with_lineage = [
        {**lineage, "src_row_number": row_num + 1, "file_row_number": row_num, **row}
        for row_num, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_lineage, to_arrow_schema(INPUT_SCHEMAS[name]))


def make_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Return the result of ``make_input_table`` as a DataFrame."""
    return spark.createDataFrame(make_input_table(name, rows), INPUT_SCHEMAS[name])


def write_inputs(directory: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_input_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory: Path, contents_by_path: Mapping[str, str]) -> str:
    """Write UTF-8 files under ``directory``, creating subdirectories as needed, and return its path."""
    for path, text in contents_by_path.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(text.encode())
    return str(directory)


def hl7_file(*lines: str | None, filename: str = "feed.hl7") -> list[dict]:
    """Build the ``hl7_lines`` rows for one file."""
    return [
        {"filename": filename, "file_row_number": row_num, "line": line}
        for row_num, line in enumerate(lines, 1)
    ]


def make_hl7_segment(segment_type: str, fields: Mapping[int, str]) -> str:
    """Build an HL7 segment from fields keyed by position, leaving unspecified fields empty."""
    return "|".join(
        [
            segment_type,
            *(fields.get(position, "") for position in range(1, max(fields) + 1)),
        ]
    )


def document(*sections: str, patient: str = "P1", document_id: str = "DOC1") -> str:
    """Build a C-CDA document with the given section contents."""
    body = "".join(
        f"<component><section>{section}</section></component>" for section in sections
    )
    return (
        f'<ClinicalDocument xmlns="urn:hl7-org:v3"><id extension="{document_id}"/>'
        f'<recordTarget><patientRole><id extension="{patient}"/></patientRole></recordTarget>'
        f"<component><structuredBody>{body}</structuredBody></component></ClinicalDocument>"
    )


def make_vitals_section(*codes: str) -> str:
    """Build the content of a vitals section with one observation per code."""
    return "<title>Vitals</title>" + "".join(
        f'<entry><observation><code code="{code}"/></observation></entry>'
        for code in codes
    )


def make_encounter(
    patient: str | None, start: str, stop: str | None = None, **overrides: str | None
) -> dict:
    """Build an ``encounters`` row, defaulting to an inpatient encounter."""
    base_row = {
        "id": f"{patient}@{start}",
        "patient": patient,
        "start_raw": start,
        "stop_raw": stop,
    }
    return {**base_row, "encounterclass": "inpatient", **overrides}


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as tuples in deterministic order, or as scalars if only one is given."""
    rows = sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)
    return [row[0] for row in rows] if len(columns) == 1 else rows


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def failing_at(table: str) -> Iterator[None]:
    """Simulate a commit failure for ``table`` after its data files have been written."""
    original_add_text = Folder.add_text

    def fail_on_commit(folder: Folder, name: str, text: str) -> None:
        if name.startswith(f"{table}/"):
            raise OSError("made-up failure")
        original_add_text(folder, name, text)

    with patch.object(Folder, "add_text", fail_on_commit):
        yield
