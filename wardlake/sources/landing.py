"""Land delivered files as raw rows: numbered lines for CSV and HL7, whole documents for C-CDA.

Files are discovered recursively under a folder and identified by their relative path. Spark's readers scan most of
them, and ``sources.listing`` reads the files that Spark skips.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wardlake.functions.hl7 import null_if_missing, segment_type
from wardlake.functions.text import null_if_empty
from wardlake.functions.times import wall_clock_literal
from wardlake.sources import listing
from wardlake.sources.filesystem import Folder, escape_glob
from wardlake.sources.scratch import Scratch

CSV_GLOB = "*.csv"
HL7_GLOB = "*.{hl7,txt}"
CCDA_GLOB = "*.xml"

# Broadcast the line offsets (a file name and three numbers per split) for up to this many file splits.
MAX_BROADCAST_SPLITS = 500_000

Reader = DataFrameReader | DataStreamReader


def land_csv_files(folder: str, scratch: Scratch, pattern: str = CSV_GLOB) -> DataFrame:
    """Read all lines of the matching files, including headers, as ``src_filename, src_row_number, raw_line``."""
    return _read_all_lines(Folder(scratch.spark, folder), pattern, scratch).select(
        F.col("file").alias("src_filename"),
        F.col("number").alias("src_row_number"),
        null_if_empty("text").alias("raw_line"),
    )


def land_hl7_files(folder: str, scratch: Scratch, loaded_at: datetime) -> DataFrame:
    """Read all lines of the ``.hl7`` and ``.txt`` files into the raw line table schema."""
    return to_raw_hl7_lines(
        _read_all_lines(Folder(scratch.spark, folder), HL7_GLOB, scratch), loaded_at
    )


def land_ccda_files(folder: str, scratch: Scratch, loaded_at: datetime) -> DataFrame:
    """Read ``.xml`` files as ``file_name, doc, load_ts``. Empty and malformed files are kept and rejected later."""
    root = Folder(scratch.spark, folder)
    scanned = scan_documents(scratch.spark.read, root)
    documents = scanned.union(
        listing.read_whole_files(list_skipped_files(root, CCDA_GLOB, scratch), root)
    )
    return documents.withColumn("load_ts", wall_clock_literal(loaded_at))


def list_skipped_files(root: Folder, pattern: str, scratch: Scratch) -> DataFrame:
    """List each matching ``file`` that Spark's readers skip because it is empty or has a hidden path."""
    is_skipped = listing.is_hidden() | (F.col("bytes") == 0)
    return (
        listing.list_files(root, scratch)
        .filter(listing.matches_glob(pattern) & is_skipped)
        .select("file")
    )


def scan_files(
    reader: Reader,
    root: Folder,
    pattern: str,
    file_format: str,
    metadata_filter: Column | None = None,
) -> DataFrame:
    """Read the matching files, tagging each row with its source ``file`` and ``split`` offset.

    ``metadata_filter`` is an additional predicate on ``_metadata``. Files that fail it are not opened.
    """
    rows = (
        reader.format(file_format)
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(root.uri)
    )
    if metadata_filter is not None:
        rows = rows.filter(metadata_filter)
    return _with_file_metadata(rows, root)


def scan_lines(reader: Reader, root: Folder, pattern: str) -> DataFrame:
    """Read lines as ``text`` via ``scan_files``, splitting on LF, CRLF or CR. Large files are read in parallel."""
    return scan_files(reader, root, pattern, "text").withColumnRenamed("value", "text")


def scan_lines_from_files(
    reader: DataFrameReader, root: Folder, files: Sequence[str]
) -> DataFrame:
    """Read lines like ``scan_lines``, but only from the given files and without listing the folder."""
    lines = reader.text([escape_glob(root.path(file)) for file in files])
    return _with_file_metadata(lines, root).withColumnRenamed("value", "text")


def number_lines(scanned: DataFrame, scratch: Scratch) -> DataFrame:
    """Add a per-file line ``number`` to the output of ``scan_files``, which must still be in scan order.

    A task reads a split sequentially, so ids assigned during the scan give each line's position in its split. The
    line number is that position plus the line count of the file's earlier splits, so no file is sorted or collected
    into one task. The ids are materialized first because a second scan might split the files differently.
    """
    lines = scratch.hold(scanned.withColumn("id", F.monotonically_increasing_id()))
    split_stats = lines.groupBy("file", "split").agg(
        F.count("*").alias("lines"), F.max("id").alias("last_id")
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("file").orderBy("split"))
    offsets = scratch.hold(
        split_stats.select(
            "file", "split", (cumulative_lines - F.col("last_id")).alias("shift")
        )
    )
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    line_number = (F.col("id") + F.col("shift")).alias("number")
    return lines.join(offsets, ["file", "split"]).select(
        "file", line_number, *scanned.drop("file", "split").columns
    )


def to_raw_hl7_lines(numbered_lines: DataFrame, loaded_at: datetime) -> DataFrame:
    """Convert numbered lines to ``filename, file_row_number, segment_type, line, load_ts``."""
    return numbered_lines.select(
        F.col("file").alias("filename"),
        F.col("number").alias("file_row_number"),
        segment_type("text").alias("segment_type"),
        null_if_missing("text").alias("line"),
        wall_clock_literal(loaded_at).alias("load_ts"),
    )


def scan_documents(reader: Reader, root: Folder) -> DataFrame:
    """Read the ``file_name`` and exact text (``doc``) of each XML file, except those in ``list_skipped_files``."""
    return (
        scan_lines(reader.option("wholetext", True), root, CCDA_GLOB)
        .drop("split")
        .toDF("file_name", "doc")
    )


def _read_all_lines(root: Folder, pattern: str, scratch: Scratch) -> DataFrame:
    scanned = number_lines(scan_lines(scratch.spark.read, root, pattern), scratch)
    return scanned.unionByName(
        listing.read_lines(list_skipped_files(root, pattern, scratch), root)
    )


def _with_file_metadata(rows: DataFrame, root: Folder) -> DataFrame:
    file_path = _relative_path(root, F.col("_metadata.file_path"))
    return rows.select(
        file_path.alias("file"), F.col("_metadata.file_block_start").alias("split"), "*"
    )


def _relative_path(root: Folder, uri: Column) -> Column:
    """Convert a percent-encoded file URI to a path relative to ``root``, preserving literal ``+`` characters."""
    encoded_path = F.regexp_replace(
        uri, rf"\A[^:]+:(?://[^/]*)?(?:/[^/]+){{{root.depth}}}/", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
