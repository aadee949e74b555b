"""Tests that as-of joins return the same results regardless of key skew and shuffle non-skewed keys only once."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import values
from wardlake.functions.times import SECONDS_PER_DAY
from wardlake.operators import timeline
from wardlake.operators.intervals import sum_covering_weights


def run_attach(attach, probes, events, value_col):
    time_cols = {"probe_time": F.col("at"), "event_time": F.col("at")}
    return attach(
        probes,
        events,
        ["key"],
        **time_cols,
        values={"found": value_col},
        count_keys=True
    )


@pytest.mark.parametrize("attach", [timeline.attach_next, timeline.attach_totals])
def test_non_skewed_keys_are_shuffled_once(spark, capsys, attach):
    df = spark.range(100).select(
        (F.col("id") % 7).alias("key"), F.col("id").alias("at")
    )
    run_attach(attach, df, df, F.col("at")).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize(
    ("rows_per_window", "named_keys"), [(1000, 10), (100, 10), (1, 10), (1, 1)]
)
def test_results_are_independent_of_skew_thresholds(
    spark, monkeypatch, rows_per_window, named_keys
):
    monkeypatch.setattr(timeline, "ROWS_PER_WINDOW", rows_per_window)
    monkeypatch.setattr(timeline, "_MAX_NAMED_KEYS", named_keys)
    choose = random.Random(3).choice
    times = [
        None,
        *range(-200 * SECONDS_PER_DAY, 200 * SECONDS_PER_DAY, 25 * SECONDS_PER_DAY),
    ]
    rows = [
        (choose([1, 1, 1, 1, 2, 3, None]), choose(times), choose([None, *range(99)]))
        for _ in range(300)
    ]
    probes = [*rows[:150], *rows[:5], (4, 0, 0)]
    events = rows[150:]
    input_dfs = (
        spark.createDataFrame(probes, "key int, at long, own int"),
        spark.createDataFrame(events, "key long, at long, amount int"),
    )

    def get_matching_amounts(key, probe_time, sign):
        valid_events = [event for event in events if None not in (*event, probe_time)]
        return [
            amount
            for event_key, event_time, amount in valid_events
            if event_key == key and sign * event_time >= sign * probe_time
        ]

    def collect_results(attach):
        return Counter(
            map(tuple, run_attach(attach, *input_dfs, F.col("amount")).collect())
        )

    assert collect_results(timeline.attach_next) == Counter(
        (*row, min(get_matching_amounts(*row[:2], 1), default=None)) for row in probes
    )
    assert collect_results(timeline.attach_totals) == Counter(
        (*row, sum(get_matching_amounts(*row[:2], -1))) for row in probes
    )


@pytest.mark.parametrize(
    ("count", "rows_per_window", "named_keys"),
    [(0, 1, 1), (300, 1000, 10), (300, 150, 10), (300, 1, 1)],
)
def test_probe_predicate_is_equivalent_to_filtered_dataframe(
    spark, monkeypatch, count, rows_per_window, named_keys
):
    monkeypatch.setattr(timeline, "ROWS_PER_WINDOW", rows_per_window)
    monkeypatch.setattr(timeline, "_MAX_NAMED_KEYS", named_keys)
    choose = random.Random(4).choice
    times = [
        None,
        *range(-100 * SECONDS_PER_DAY, 100 * SECONDS_PER_DAY, 25 * SECONDS_PER_DAY),
    ]
    column_choices = ([1, 1, 1, 1, 2, 3, None], times, times, [None, 1, 2, 3])
    rows = [tuple(map(choose, column_choices)) for _ in range(count)]
    df = spark.createDataFrame(rows, "key int, at long, until long, n int")
    is_probe = F.col("n") > 1
    start_col = F.col("at")
    end_col = F.col("until")

    def asof_join(probes):
        time_cols = {"probe_time": end_col, "event_time": start_col}
        return timeline.attach_next(
            probes,
            df,
            ["key"],
            **time_cols,
            values={"found": start_col},
            count_keys=True
        )

    def interval_join(probes):
        return sum_covering_weights(
            probes,
            df,
            ["key"],
            at=end_col,
            start=start_col,
            end=end_col,
            weights={"found": F.col("n")},
        )

    for join in (asof_join, interval_join):
        assert values(join(is_probe)) == values(join(df.filter(is_probe)))
