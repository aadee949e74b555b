"""List a directory tree on the executors and read files that Spark's built-in readers skip.

Spark skips empty files and files whose name or directory starts with ``_`` or ``.``, but senders deliver both.
These files are listed and read with PyArrow, so the directory must be on a filesystem that PyArrow also supports.
"""

import io
import re
import sys
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.frames import union_by_name
from wardlake.sources.filesystem import Folder
from wardlake.sources.scratch import Scratch

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# After listing this many entries, a task defers its remaining directories to the next round of tasks.
ENTRIES_PER_TASK = 20_000
_LINES_PER_BATCH = 10_000


def list_files(root: Folder, scratch: Scratch) -> DataFrame:
    """Recursively list files with their relative path (``file``), size (``bytes``) and mtime (``modified``)."""
    walk = partial(_walk, root.uri, ENTRIES_PER_TASK)
    listings = []
    dirs_df = scratch.spark.range(1, numPartitions=1).select(F.lit("").alias("file"))
    while True:
        listings.append(
            scratch.hold(
                dirs_df.mapInArrow(walk, "file string, bytes long, modified long")
            )
        )
        pending_dirs_df = listings[-1].filter("bytes IS NULL")
        if pending_dirs_df.isEmpty():
            return union_by_name(*listings).filter("bytes IS NOT NULL")
        dirs_df = _repartition_files(pending_dirs_df)


def is_hidden() -> Column:
    """Return a predicate for file paths that Spark's readers skip as hidden."""
    underscore_pattern = r"_[^/=]*\z|_(?!metadata|common_metadata)[^/=]*/"
    return F.col("file").rlike(
        rf"(?:\A|/)(?:\.|{underscore_pattern})|\._COPYING_(?:/|\z)"
    )


def matches_glob(pattern: str) -> Column:
    """Return a predicate that matches a file's basename against a glob. Supports ``*``, ``?`` and ``{a,b}``."""
    glob_to_regex = {"*": "[^/]*", "?": "[^/]", "{": "(?:", ",": "|", "}": ")"}
    name_regex = "".join(glob_to_regex.get(char, re.escape(char)) for char in pattern)
    return F.col("file").rlike(rf"(?:\A|/)(?:{name_regex})\z")


def read_lines(files: DataFrame, root: Folder) -> DataFrame:
    """Read the listed files into one ``file, number, text`` row per line, splitting on LF, CRLF or CR."""
    return _repartition_files(files).mapInArrow(
        partial(_read_line_batches, root.uri), "file string, number long, text string"
    )


def read_whole_files(files: DataFrame, root: Folder) -> DataFrame:
    """Read each listed file into a single ``file, text`` row, preserving line endings."""
    return _repartition_files(files).mapInArrow(
        partial(_read_text_batches, root.uri), "file string, text string"
    )


def _repartition_files(files: DataFrame) -> DataFrame:
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return files.select("file").repartition(min(files.count(), parallelism) or 1)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a directory URI to a PyArrow filesystem and a path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _walk(
    uri: str, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield files with their sizes, then any directories still to be listed, marked by a null size."""
    filesystem, root = resolve_filesystem(uri)
    row_type = pa.struct(
        {"file": pa.string(), "bytes": pa.int64(), "modified": pa.int64()}
    )
    pending_dirs = [path for batch in batches for path in batch["file"].to_pylist()]
    while pending_dirs and budget > 0:
        file_infos = filesystem.get_file_info(
            fs.FileSelector(f"{root}/{pending_dirs.pop()}".rstrip("/"))
        )
        entries = {entry.path.removeprefix(f"{root}/"): entry for entry in file_infos}
        budget -= len(entries)
        pending_dirs += [
            path
            for path, entry in entries.items()
            if entry.type == fs.FileType.Directory
        ]
        files = [
            (path, entry.size, entry.mtime_ns)
            for path, entry in entries.items()
            if entry.is_file
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(files, row_type))
    yield pa.RecordBatch.from_struct_array(
        pa.array([(path, None, None) for path in pending_dirs], row_type)
    )


def _open_files(
    uri: str, batches: Iterator[pa.RecordBatch], newline: str | None
) -> Iterator[tuple[str, io.TextIOBase]]:
    filesystem, root = resolve_filesystem(uri)
    for path in (path for batch in batches for path in batch["file"].to_pylist()):
        with io.TextIOWrapper(
            filesystem.open_input_stream(f"{root}/{path}"),
            "utf-8-sig",
            "replace",
            newline,
        ) as file:
            yield path, file


def _read_line_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, file in _open_files(uri, batches, newline=None):
        rows = (
            {"file": path, "number": lineno, "text": line.removesuffix("\n")}
            for lineno, line in enumerate(file, 1)
        )
        while chunk := list(islice(rows, _LINES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)


def _read_text_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, file in _open_files(uri, batches, newline=""):
        yield pa.record_batch({"file": [path], "text": [file.read()]})
