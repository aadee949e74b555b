"""Read records from CSV files of any size, with support for multiline quoted values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.csv import ends_in_quotes, split_text
from wardlake.functions.text import trim
from wardlake.operators.frames import unnest
from wardlake.operators.running import LINES_PER_BLOCK, forward_fill, running_sum
from wardlake.sources.filesystem import Folder
from wardlake.sources.landing import number_lines, scan_files
from wardlake.sources.scratch import Scratch

# Files up to this size are read whole by one task. Larger files are read as lines in parallel, with the same result.
WHOLE_FILE_BYTES = 32 * 2**20


def read_records(root: Folder, pattern: str, scratch: Scratch) -> DataFrame:
    """Return the ``file``, ``number`` and ``text`` of each record, skipping headers and blank lines."""
    spark = scratch.spark
    is_small = F.col("_metadata.file_size") <= WHOLE_FILE_BYTES
    small_files = scan_files(
        spark.read.option("wholetext", True), root, pattern, "text", is_small
    )
    records = unnest(small_files, split_text(F.col("value")), "text", "number").select(
        "file", "number", "text"
    )
    lines = scan_files(
        spark.read.option("lineSep", "\n"), root, pattern, "text", ~is_small
    )
    if not lines.isEmpty():
        records = records.unionByName(
            _join_multiline_records(number_lines(lines, scratch), scratch)
        )
    return records.filter("number > 1").withColumn(
        "number", F.col("number").cast("long") - 1
    )


def _join_multiline_records(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Reassemble records whose quoted values span multiple lines.

    Each line preserves the in-quotes state, toggles it, or resets it to a fixed value. The state after a line is
    therefore the value of the most recent reset plus the number of toggles since then, modulo 2.
    """
    window_args = ["file"], F.col("number")
    open_if_unquoted, open_if_quoted = (
        ends_in_quotes(F.col("value"), starts_quoted) for starts_quoted in (False, True)
    )
    with_toggles = lines.withColumn(
        "flips", (open_if_unquoted & ~open_if_quoted).cast("long")
    )
    with_toggle_counts = scratch.hold(
        running_sum(with_toggles, *window_args, ["flips"], LINES_PER_BLOCK)
    )
    reset_offset = F.when(
        open_if_unquoted == open_if_quoted,
        open_if_unquoted.cast("long") - F.col("flips"),
    )
    with_offsets = scratch.hold(
        forward_fill(
            with_toggle_counts.withColumn("settled", reset_offset),
            *window_args,
            "settled",
            LINES_PER_BLOCK
        )
    )

    in_quotes = (F.zeroifnull("settled") + F.col("flips")) % 2
    with_end_flags = with_offsets.filter(
        (in_quotes == 1) | (trim("value") != "")
    ).withColumn("ended", 1 - in_quotes)
    with_record_counts = running_sum(
        with_end_flags, *window_args, ["ended"], LINES_PER_BLOCK
    )
    ordered_lines = F.sort_array(F.collect_list(F.struct("number", "value")))["value"]
    records = with_record_counts.groupBy(
        "file", (F.col("ended") + in_quotes).alias("record")
    )
    return records.agg(
        F.array_join(ordered_lines, "\n").alias("text")
    ).withColumnRenamed("record", "number")
