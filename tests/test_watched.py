"""Tests for watched directories, where file discovery, tracking and reading run on the executors."""

import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import values, write_files
from wardlake.queries.common import DEFAULT_SETTINGS
from wardlake.sources import landing, watched
from wardlake.streaming import arrivals, ingest
from wardlake.streaming.batches import StreamJob

# Synthetic edge cases: a byte-order mark, invalid UTF-8, and control characters that must not be treated as line breaks.
CONTENTS = {
    "a [1]{x} %20+é": b"\xef\xbb\xbfMSH|1\r\nPID|Ren\xe9\r\rOBX|\x0b\x1c\xc2\x85\n\nNULL",
    "site=1/b": b"MSH\r",
    "_hidden/c": b"\xef\xbb\xbfMSH\nPID",
    "empty": b"",
}


def watch(spark, store, input_dir, job=ingest.HL7_INGEST, max_files=None, every=None):
    sources = {"hl7_lines": arrivals.hl7_file_arrivals(spark, input_dir, max_files)}
    return job.start(sources, store, DEFAULT_SETTINGS, every=every)


def write_contents(directory: Path, suffix: str) -> str:
    for name, content in CONTENTS.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / f"{name}{suffix}").write_bytes(content)
    return str(directory)


def test_checkpoint_size_does_not_grow_with_file_count(spark, store, tmp_path):
    input_dir = write_files(
        tmp_path / "inbox", {f"{i % 40}/{i}.hl7": "MSH" for i in range(300)}
    )
    watch(spark, store, input_dir).awaitTermination()
    checkpoint_dir = Path(
        store.folder.path("_streams/hl7-ingest").removeprefix("file:")
    )
    assert store.read("bronze/hl7_lines").count() == 300
    assert (
        sum(file.stat().st_size for file in checkpoint_dir.rglob("*") if file.is_file())
        < 10_000
    )


@pytest.mark.parametrize("small_file_bytes", [1000, 0])
def test_streaming_hl7_ingest_matches_batch(
    spark, store, scratch, tmp_path, monkeypatch, small_file_bytes
):
    monkeypatch.setattr(watched, "SMALL_FILE_BYTES", small_file_bytes)
    input_dir = write_contents(tmp_path / "inbox", ".hl7")
    watch(spark, store, input_dir).awaitTermination()
    streamed_df = store.read("bronze/hl7_lines")
    batch_df = landing.land_hl7_files(input_dir, scratch, DEFAULT_SETTINGS.as_of)
    compare_cols = ("filename", "file_row_number", "segment_type", F.hex("line"))
    assert streamed_df.dtypes == batch_df.dtypes
    assert sorted(streamed_df.select(*compare_cols).collect()) == sorted(
        batch_df.select(*compare_cols).collect()
    )


def test_streaming_ccda_ingest_matches_batch(spark, store, scratch, tmp_path):
    input_dir = write_contents(tmp_path / "inbox", ".xml")
    sources = {"ccda_docs": arrivals.ccda_file_arrivals(spark, input_dir)}
    ingest.CCDA_INGEST.start(sources, store, DEFAULT_SETTINGS).awaitTermination()
    streamed_df = store.read("bronze/ccda_docs")
    batch_df = landing.land_ccda_files(input_dir, scratch, DEFAULT_SETTINGS.as_of)
    compare_cols = ("file_name", F.hex("doc"))
    assert sorted(streamed_df.select(*compare_cols).collect()) == sorted(
        batch_df.select(*compare_cols).collect()
    )


def test_backlog_is_ingested_exactly_once_after_restart(spark, store, tmp_path):
    def update_and_fail_on_second_batch(run) -> None:
        ingest.HL7_INGEST.update(run)
        if store.version("bronze/hl7_lines") == 2:
            raise OSError("made-up failure")

    names = [f"{i}.hl7" for i in range(5)]
    input_dir = write_files(tmp_path / "inbox", dict.fromkeys(names, "MSH"))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        watch(
            spark,
            store,
            input_dir,
            StreamJob("hl7-ingest", ("hl7_lines",), update_and_fail_on_second_batch),
            max_files=2,
        ).awaitTermination()
    watch(spark, store, input_dir, max_files=2).awaitTermination()
    assert values(store.read("bronze/hl7_lines"), "filename") == names
    assert store.version("bronze/hl7_lines") == 3


def test_running_stream_ingests_new_files_and_skips_table_writes_when_idle(
    spark, store, tmp_path
):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not query.lastProgress or query.lastProgress.batchId < batch_id:
            assert not query.awaitTermination(1) and time.monotonic() < deadline

    input_dir = write_files(tmp_path / "inbox", {"a.hl7": "MSH", "b.part": "MSH"})
    query = watch(spark, store, input_dir, every="1 second")
    try:
        wait_for_batch(1)
        Path(input_dir, "b.part").rename(Path(input_dir, "b.hl7"))
        wait_for_batch(query.lastProgress.batchId + 2)
    finally:
        query.stop()
    assert values(store.read("bronze/hl7_lines"), "filename") == ["a.hl7", "b.hl7"]
    assert store.version("bronze/hl7_lines") == 2
