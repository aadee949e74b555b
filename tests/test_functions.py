"""Tests for the text, timestamp and numeric column functions."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardlake.functions import numbers, text, times


def evaluate(spark, column_fn, inputs):
    df = spark.createDataFrame([(value,) for value in inputs], "value string")
    return df.select(column_fn("value")).toArrow().column(0).to_pylist()


def test_clean_trims_only_spaces_tabs_and_line_breaks(spark):
    cases = {" a b\t\r\n": "a b", " a": " a", " \t": None, "": None, None: None}
    assert evaluate(spark, text.clean, cases) == list(cases.values())


def test_keyword_matching_requires_full_match_by_default(spark):
    inputs = ["CALL", "call back", "call\n"]
    assert evaluate(spark, lambda value: text.matches(value, "phone|call"), inputs) == [
        True,
        False,
        False,
    ]
    assert (
        evaluate(
            spark, lambda value: text.matches(value, "phone|call", whole=False), inputs
        )
        == [True] * 3
    )


# For each feed, maps an input string to its expected (wall-clock time, UTC instant).
VALID_TIMESTAMPS = {
    "csv": {
        "2024-02-29": ("2024-02-29 00:00:00", "2024-02-29 00:00:00"),
        "\t2023-10-01 02:30:00 ": ("2023-10-01 02:30:00", "2023-10-01 02:30:00"),
        "2024-01-05T10:30:00Z": ("2024-01-05 10:30:00", "2024-01-05 10:30:00"),
        "2024-01-05T10:30:00-00:45": ("2024-01-05 10:30:00", "2024-01-05 11:15:00"),
        "1024-01-05T10:30:00+18:00": ("1024-01-05 10:30:00", "1024-01-04 16:30:00"),
    },
    "hl7": {
        "20240105": ("2024-01-05 00:00:00", "2024-01-05 00:00:00"),
        "20240105103000-0500": ("2024-01-05 10:30:00", "2024-01-05 15:30:00"),
    },
    "ccda": {
        "20240105+0530": ("2024-01-05 00:00:00", "2024-01-04 18:30:00"),
        "202401051030Z": ("2024-01-05 10:30:00", "2024-01-05 10:30:00"),
        "2024-01-05T10:30:59+01:00": ("2024-01-05 10:30:59", "2024-01-05 09:30:59"),
    },
}
INVALID_TIMESTAMPS = {
    "csv": [
        "2023-02-29",
        "2024-1-5",
        "2024-01-05Z",
        "2024-01-05T10:30",
        "2024-01-05T10:30:00+18:01",
        "0000-01-01",
    ],
    "hl7": [
        "2024",
        "202401051030",
        "20240105103060",
        "20240105103000Z",
        "20240105-0500",
        "20240105103000.1",
    ],
    "ccda": [
        "2024010510",
        "20241305",
        "20240105240000",
        "20240105103000+0560",
        "٢٠٢٤٠١٠٥",
    ],
}


@pytest.mark.parametrize("feed", VALID_TIMESTAMPS)
def test_timestamps_are_parsed_with_feed_specific_formats(spark, feed):
    valid = VALID_TIMESTAMPS[feed]
    invalid = [*INVALID_TIMESTAMPS[feed], "", None]
    wall_clock_times = [
        datetime.fromisoformat(wall_clock) for wall_clock, _ in valid.values()
    ]
    instants = [
        datetime.fromisoformat(instant).replace(tzinfo=UTC)
        for _, instant in valid.values()
    ]
    nulls = [None] * len(invalid)
    assert (
        evaluate(spark, getattr(times, f"{feed}_wall_clock"), [*valid, *invalid])
        == wall_clock_times + nulls
    )
    assert (
        evaluate(spark, getattr(times, f"{feed}_instant"), [*valid, *invalid])
        == instants + nulls
    )


def test_hour_difference_counts_boundaries_crossed(spark):
    def hours_since_10_59(value):
        start = times.wall_seconds(
            times.wall_clock_literal(datetime(1969, 12, 31, 10, 59))
        )
        return times.count_boundaries_crossed(
            start,
            times.wall_seconds(times.csv_wall_clock(value)),
            times.SECONDS_PER_HOUR,
        )

    inputs = [
        "1969-12-31 10:00:00",
        "1969-12-31 11:01:00",
        "1969-12-31 11:59:59",
        "1969-12-31 09:59:59",
    ]
    assert evaluate(spark, hours_since_10_59, inputs) == [0, 1, 1, -1]


def test_plain_number_accepts_only_plain_decimal_notation(spark):
    cases = {
        " -1.50 ": "-1.50",
        "+7": "+7",
        "1e3": None,
        "1,000": None,
        "NaN": None,
        ".": None,
    }
    assert evaluate(spark, numbers.plain_number, cases) == list(cases.values())


def test_ratio_rounds_half_up_and_is_null_for_zero_denominator(spark):
    def reciprocal(value):
        return numbers.rounded_ratio(F.lit(1), F.col(value), "decimal(7,6)")

    assert evaluate(spark, reciprocal, ["128", "3", "0"]) == [
        Decimal("0.007813"),
        Decimal("0.333333"),
        None,
    ]
