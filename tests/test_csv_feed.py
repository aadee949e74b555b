"""Tests for splitting CSV lines and loading the entity tables."""

import csv
import random

from pyspark.sql import functions as F

from tests.builders import values
from wardlake.functions.csv import split_values
from wardlake.plans import csv_feed
from wardlake.sources.schemas import EXTRACT_COLUMNS


def test_split_values_matches_python_csv_on_malformed_quoting(spark):
    rng = random.Random(3)
    lines = [
        "".join(rng.choices('",,a é😀\\', k=rng.randint(1, 14))) for _ in range(2000)
    ]
    lines.append('a,"' + 'long, ""text"" ' * 5000 + '",z')
    split_df = spark.createDataFrame([(line,) for line in lines], "line string").select(
        split_values(F.col("line"))
    )
    assert [row[0] for row in split_df.collect()] == [
        [value.strip() or None for value in next(csv.reader([line]))] for line in lines
    ]


def test_load_writes_every_entity_and_is_idempotent(run_over, store):
    raw_lines = {
        1: "HEADER",
        2: "2024-01-01,P1",
        3: " ",
        4: "a,b,c,007,NULL,f,surplus",
        5: "2024-01-01,P1",
    }
    lines = [
        {"src_filename": "x/supplies.csv", "src_row_number": n, "raw_line": text}
        for n, text in raw_lines.items()
    ]
    for _ in range(2):
        csv_feed.load_csv(run_over(csv_lines=lines + lines))

    assert values(
        store.read("bronze/csv_supplies"),
        "src_row_number",
        "patient",
        "code",
        "description",
    ) == [
        (2, "P1", None, None),
        (4, "b", "007", "NULL"),
        (5, "P1", None, None),
    ]
    for entity, columns in EXTRACT_COLUMNS.items():
        assert store.read(f"bronze/csv_{entity}").columns == [
            *columns,
            "src_filename",
            "src_row_number",
        ]
