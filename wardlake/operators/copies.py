"""Counted rows: duplicate rows stored once, with their count in ``copies``.

The feeds resend records, and duplicates on both sides of a join cause fan-out. Joining counted rows
multiplies two counts instead. The representation is lossless: ``expand_copies`` restores the rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.frames import repartition_by, union_by_name
from wardlake.operators.lookup import lookup

ROWS_PER_CHUNK = 100_000
_MAX_LOCAL_EXPANSION = 100


def count_copies(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return the distinct rows, each with its number of occurrences."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_col))


def multiply_copies(joined_df: DataFrame, other_count_col: str) -> DataFrame:
    """Multiply ``copies`` by the other side's count after a join. Unmatched rows keep their original count."""
    return joined_df.withColumn(
        "copies", F.col("copies") * F.coalesce(other_count_col, F.lit(1))
    ).drop(other_count_col)


def join_counted(
    counted_df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the uncounted ``other_df`` to ``counted_df`` and return counted rows."""
    return multiply_copies(
        lookup(counted_df, count_copies(other_df, "_matches"), keys, how), "_matches"
    )


def expand_copies(
    counted_df: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``copies`` times.

    Small counts are expanded without a shuffle. Large counts are split into chunks and repartitioned across tasks.
    """
    columns = [name for name in counted_df.columns if name != "copies"]
    is_large = F.col("copies") > min(_MAX_LOCAL_EXPANSION, rows_per_chunk)
    chunk_offsets = F.explode(
        F.sequence(F.lit(0), F.col("copies") - 1, F.lit(rows_per_chunk))
    )
    chunks_df = repartition_by(
        counted_df.filter(is_large).withColumn("_done", chunk_offsets),
        [*columns, "_done"],
    )
    sized_chunks_df = chunks_df.withColumn(
        "copies", F.least(F.col("copies") - F.col("_done"), F.lit(rows_per_chunk))
    )
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return (
        union_by_name(counted_df.filter(~is_large), sized_chunks_df)
        .withColumn("_copy", repeats)
        .select(*columns)
    )
