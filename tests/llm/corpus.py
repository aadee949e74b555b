"""Small synthetic corpora and pure-Python reference implementations of text processing for tests."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT = pa.struct({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, source])`` tuples. The source defaults to ``web``."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(padded_rows, DOCUMENT))
    ).coalesce(partitions)


def generate_text(num_words: int, seed: object, vocabulary: int = 10**9) -> str:
    """Generate ``num_words`` random words. With the default vocabulary, different seeds almost never share a word."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def collect_by_doc_id(df: DataFrame) -> dict[int | None, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Nulls, blanks, duplicate rows, one ID with two texts, special characters, and very long texts, lines and words.
EDGE_CASE_ROWS = [
    (-7, None, "web"),
    (-6, "", None),
    (-5, " \t\r\n\x0b\x0c\n", ""),
    (None, generate_text(60, "no id"), "web"),
    (None, None, None),
    (-4, generate_text(70, "twice"), "web"),
    (-4, generate_text(70, "twice"), "web"),
    (-3, generate_text(55, "one text"), "web"),
    (-3, generate_text(55, "another text"), "books"),
    (
        -2,
        "Straße \U0001f600 \x00 nul \N{NO-BREAK SPACE} \N{LINE SEPARATOR} İ 漢字",
        "web",
    ),
    (2**62, generate_text(120_000, "long"), "books"),
    (-(2**62), "x" * 300_000, "web"),
]
