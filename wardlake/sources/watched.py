"""Ingest each file in a watched directory exactly once, listing, tracking and reading files on the executors.

Spark's built-in file source sends the status of every file, old or new, to the driver on each poll. This module
instead records ingested files in a ledger table and finds new files with an anti join.
"""

import codecs
import sys
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.frames import union_by_name, unnest
from wardlake.sources import landing, listing
from wardlake.sources.filesystem import Folder
from wardlake.sources.listing import resolve_filesystem
from wardlake.sources.scratch import Scratch
from wardlake.sources.store import TableStore

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Larger text files go to Spark's built-in reader, which can split them across tasks.
SMALL_FILE_BYTES = 16 * 2**20

_TASK_BYTES = 128 * 2**20
_CHUNK_BYTES = 2**20


class WatchedFolder(NamedTuple):
    """A ``root`` directory polled for files matching the glob ``pattern``, with at most ``max_files`` per batch."""

    root: Folder
    pattern: str
    max_files: int | None = None

    def files(self, scratch: Scratch) -> DataFrame:
        """List the currently matching files, with the ``list_files`` columns plus ``folder``."""
        matching_df = listing.list_files(self.root, scratch).filter(
            listing.matches_glob(self.pattern)
        )
        return matching_df.withColumn("folder", F.lit(self.root.uri))

    def take(
        self, pending_df: DataFrame, store: TableStore, ledger_table: str
    ) -> DataFrame:
        """Record the oldest pending files in the ledger and return them. A retried batch gets the same files."""
        if self.max_files:
            pending_df = pending_df.orderBy("modified", "file").limit(self.max_files)
        ledger_df = store.append(
            ledger_table,
            pending_df.withColumn("version", F.lit(store.version(ledger_table) + 1)),
        )
        return ledger_df.filter(F.col("version") == store.version(ledger_table))


def filter_unprocessed_files(
    files: DataFrame, store: TableStore, ledger_table: str
) -> DataFrame:
    """Return the ``files`` that are not yet recorded in the ledger."""
    ledger_df = store.find(ledger_table)
    # Force a sort-merge join: paths compress so well that Spark would broadcast even a large ledger via the driver.
    return (
        files
        if ledger_df is None
        else files.join(ledger_df.hint("merge"), ["file", "folder"], "left_anti")
    )


def read_lines(files: DataFrame, root: Folder, scratch: Scratch) -> DataFrame:
    """Read the listed files into one ``file, number, text`` row per line, matching the batch landing output."""
    is_hidden = listing.is_hidden()
    is_small = F.col("bytes") <= SMALL_FILE_BYTES
    line_dfs = [
        _read_and_split_files(files.filter(~is_hidden & is_small), root, _split_lines),
        listing.read_lines(files.filter(is_hidden), root),
    ]
    if large_files := [
        row.file
        for row in files.filter(~is_hidden & ~is_small).select("file").collect()
    ]:
        line_dfs.append(
            landing.number_lines(
                landing.scan_lines_from_files(scratch.spark.read, root, large_files),
                scratch,
            )
        )
    return union_by_name(*line_dfs)


def read_documents(files: DataFrame, root: Folder) -> DataFrame:
    """Read each listed file into a single ``file_name, doc`` row, matching the batch landing output."""
    is_hidden = listing.is_hidden()
    visible_df = _read_and_split_files(
        files.filter(~is_hidden), root, lambda content: [content]
    ).drop("number")
    return union_by_name(
        visible_df, listing.read_whole_files(files.filter(is_hidden), root)
    ).toDF("file_name", "doc")


def _split_lines(content: bytes) -> list[bytes]:
    return content.removeprefix(codecs.BOM_UTF8).splitlines()


def _read_and_split_files(
    files: DataFrame, root: Folder, cut: Callable[[bytes], list[bytes]]
) -> DataFrame:
    """Split each file into numbered records using ``cut``. Invalid UTF-8 is preserved, as in Spark's readers."""
    num_files, total_bytes = files.agg(
        F.count("*"), F.zeroifnull(F.sum("bytes"))
    ).first()
    num_partitions = (
        min(
            num_files,
            max(
                files.sparkSession.sparkContext.defaultParallelism,
                total_bytes // _TASK_BYTES,
            ),
        )
        or 1
    )
    paths_df = files.select("file").repartition(num_partitions)
    split_df = paths_df.mapInArrow(
        partial(_read_record_batches, root.uri, cut),
        "file string, pieces array<binary>",
    )
    return unnest(split_df, "pieces", "text", "number").select(
        "file", F.col("number").cast("long"), F.col("text").cast("string")
    )


def _read_record_batches(
    uri: str, cut: Callable[[bytes], list[bytes]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(uri)
    row_type = pa.struct({"file": pa.string(), "pieces": pa.list_(pa.binary())})
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["file"].to_pylist()):
        with filesystem.open_input_file(f"{root}/{path}") as file:
            content = file.read()
        rows.append((path, cut(content)))
        buffered_bytes += len(path) + len(content)
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
