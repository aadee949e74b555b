"""Tests comparing the generic operators with brute-force results on data with nulls, duplicates and a hot key."""

import itertools
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import values
from wardlake.operators import (
    copies,
    frames,
    graph,
    intervals,
    lookup,
    picks,
    quality,
    running,
    timeline,
)
from wardlake.operators.substrings import join_on_substring
from wardlake.operators.upsert import upsert

KEYS = ["hot", "hot", "hot", "a", "b", None]


def has_same_rows(df, expected):
    return Counter(values(df)) == Counter(expected)


def generate_boundary_events(seed, count):
    """Return random (key, time) pairs with times on either side of widely spaced block boundaries."""
    choice = random.Random(seed).choice
    seconds = [
        block * running.SECONDS_PER_BLOCK + offset
        for block in (-3, 0, 1, 40)
        for offset in (-1, 0, 1, 500)
    ]
    return [(choice(KEYS), choice([*seconds, None])) for _ in range(count)]


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_forward_fill_propagates_values_across_empty_blocks(spark, block_size):
    choice = random.Random(1).choice
    rows = [
        (key, 3 * i, choice(["", "x", "y", *[None] * 9]))
        for key in "ab"
        for i in range(-5, 40)
    ]
    input_df = spark.createDataFrame(rows, "k string, n long, v string")
    filled_df = running.forward_fill(input_df, ["k"], F.col("n"), "v", block_size)

    def get_last_non_null(key, position):
        return next(
            (
                v
                for k, n, v in reversed(rows)
                if k == key and n <= position and v is not None
            ),
            None,
        )

    assert has_same_rows(
        filled_df,
        [
            (key, position, get_last_non_null(key, position))
            for key, position, _ in rows
        ],
    )


@pytest.mark.parametrize("keys", [["k"], []])
def test_as_of_joins_match_inequality_join(spark, keys):
    probes = generate_boundary_events(2, 80)
    events = generate_boundary_events(3, 25)
    input_dfs = [
        spark.createDataFrame(rows, "k string, t long") for rows in (probes, events)
    ]
    time_cols = {"probe_time": F.col("t"), "event_time": F.col("t")}

    def get_candidate_times(key, time):
        event_times = [t for k, t in events if not keys or (k == key and k is not None)]
        return [t for t in event_times if None not in (t, time)]

    expected_next = [
        (k, t, min((e for e in get_candidate_times(k, t) if e >= t), default=None))
        for k, t in probes
    ]
    expected_totals = [
        (k, t, sum(e <= t for e in get_candidate_times(k, t))) for k, t in probes
    ]
    assert has_same_rows(
        timeline.attach_next(
            *input_dfs, keys, **time_cols, values={"next": F.col("t")}
        ),
        expected_next,
    )
    assert has_same_rows(
        timeline.attach_totals(
            *input_dfs, keys, **time_cols, values={"seen": F.lit(1)}
        ),
        expected_totals,
    )


def test_interval_joins_match_between_join(spark, scratch):
    points = generate_boundary_events(4, 60)
    interval_rows = [
        (key, start, end)
        for (key, start), (_, end) in zip(
            generate_boundary_events(5, 60), generate_boundary_events(6, 60)
        )
    ]
    input_dfs = (
        spark.createDataFrame(points, "k string, t long"),
        spark.createDataFrame(interval_rows, "k string, a long, b long"),
    )
    bounds = {"at": F.col("t"), "start": F.col("a"), "end": F.col("b")}

    def find_covering_intervals(key, time):
        return [
            (a, b)
            for k, a, b in interval_rows
            if None not in (key, time, a, b) and k == key and a <= time <= b
        ]

    expected_pairs = [
        (k, t, a, b) for k, t in points for a, b in find_covering_intervals(k, t)
    ]
    assert expected_pairs
    assert has_same_rows(
        intervals.join_covering_intervals(
            *input_dfs, ["k"], scratch, **bounds, cell_widths=[2, 1000, 10**7]
        ),
        expected_pairs,
    )
    expected_counts = [(k, t, len(find_covering_intervals(k, t))) for k, t in points]
    assert has_same_rows(
        intervals.sum_covering_weights(
            *input_dfs, ["k"], **bounds, weights={"n": F.lit(1)}
        ),
        expected_counts,
    )
    expected_min_lengths = {
        (k, t, min(b - a for a, b in find_covering_intervals(k, t)))
        for k, t in points
        if find_covering_intervals(k, t)
    }
    assert has_same_rows(
        intervals.min_covering_value(
            *input_dfs, ["k"], **bounds, value=F.col("b") - F.col("a")
        ),
        expected_min_lengths,
    )


def test_substring_join_matches_terms_at_any_position(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("ab%\n😀", k=rng.randint(0, 25))) for _ in range(40)]
    texts += ["x" * 30_000 + "needle at the very end", texts[0], None]
    terms = [
        text[start:][:length]
        for text in texts[:12]
        for start, length in ((0, 1), (1, 3), (2, 5), (3, 9))
    ]
    terms += ["needle at the very end", "needle at the start", "NEEDLE", "", None]
    matches_df = join_on_substring(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "text",
        spark.createDataFrame([(term,) for term in terms], "term string"),
        "term",
    )
    assert has_same_rows(
        matches_df,
        [
            (text, term)
            for text in texts
            for term in set(terms)
            if text and term and term in text
        ],
    )


def test_connected_components_on_path_star_triangle_and_isolated_nodes(spark, scratch):
    nodes = [f"n{i:03d}" for i in random.Random(9).sample(range(500), 500)]
    path = nodes[:300]
    star = nodes[300:490]
    triangle = nodes[490:493]
    isolated = nodes[493:]
    edges = [
        *itertools.pairwise(path),
        *((max(star), leaf) for leaf in star),
        *itertools.permutations(triangle, 2),
    ]
    edges += [(node, node) for node in isolated] + edges[:20]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "a string, b string"), "a", "b", scratch
    )
    expected_components = [path, star, triangle, *([node] for node in isolated)]
    assert has_same_rows(
        components_df,
        [
            (node, min(component))
            for component in expected_components
            for node in component
        ],
    )


def test_resolve_chains_handles_arbitrary_depth(spark, scratch):
    successors = {i: i + 1 for i in range(70)} | {70: None, 99: None, 100: 35, 101: 35}

    def follow_chain(node, depth=0):
        return (
            (node, depth)
            if successors[node] is None
            else follow_chain(successors[node], depth + 1)
        )

    edges_df = spark.createDataFrame(successors.items(), "node int, next int")
    assert has_same_rows(
        graph.resolve_chains(edges_df, "node", "next", scratch),
        [(node, *follow_chain(node)) for node in successors],
    )


def test_min_by_and_max_by_group_null_keys_and_support_nulls_last(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", ""), ("a", "z"), (None, "y"), (None, "x")],
        "k string, v string",
    )
    assert has_same_rows(
        picks.keep_min_by(df, ["k"], picks.nulls_last("v")), [("a", ""), (None, "x")]
    )
    assert has_same_rows(picks.keep_max_by(df, ["k"], ["v"]), [("a", "z"), (None, "y")])


def test_expanded_counted_join_matches_regular_join(spark):
    left_df = spark.createDataFrame(
        [("a", 1)] * 5 + [("b", 2), (None, 3)] * 2, "k string, x int"
    )
    right_df = spark.createDataFrame(
        [("a", 7)] * 3 + [("a", None), (None, 8)], "k string, y int"
    )
    counted_df = copies.join_counted(
        copies.count_copies(left_df), right_df, ["k"], "left"
    )
    assert counted_df.count() == 4
    assert has_same_rows(
        copies.expand_copies(counted_df, rows_per_chunk=4),
        values(left_df.join(right_df, "k", "left")),
    )


def test_semi_join_and_filter_new_keys_are_null_safe(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), (None, 2), ("b", 3)], "k string, v int"
    )
    history_df = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    assert values(lookup.semi_join(df, history_df), "v") == [1, 1, 2]
    assert values(lookup.filter_new_keys(df, history_df, ["k"]), "v") == [3]


def test_upsert_updates_inserts_and_retains_rows(spark):
    first_ts = datetime(2024, 1, 1)
    second_ts = datetime(2024, 2, 1)
    schema = "id int, name string, city string"
    target_df = upsert(
        None,
        spark.createDataFrame([(1, "Ann", "North"), (2, "Bo", "South")], schema),
        ["id"],
        first_ts,
    )
    updates_df = spark.createDataFrame([(2, None, None), (3, "Cy", None)], schema)
    assert values(
        upsert(target_df, updates_df, ["id"], second_ts, keep_known=["city"])
    ) == [
        (1, "Ann", "North", first_ts, first_ts, "kept"),
        (2, None, "South", first_ts, second_ts, "updated"),
        (3, "Cy", None, second_ts, second_ts, "inserted"),
    ]


def test_conform_columns_adds_missing_columns_as_null(spark):
    df = spark.createDataFrame([("x", "y")], "START string, other string")
    conformed_df = frames.conform_columns(
        df, {"start_raw": "start", "severity": "severity"}
    )
    assert conformed_df.dtypes == [("start_raw", "string"), ("severity", "string")]
    assert values(conformed_df) == [("x", None)]


def test_quality_reports_return_zeros_for_empty_table(spark):
    df = spark.createDataFrame(
        [("e1", "V1"), ("e1", None), ("UNKNOWN", None)], "id string, visit string"
    )
    assert values(quality.key_uniqueness(df, "id")) == [(3, 2)]
    assert values(quality.linkage_coverage(df, F.isnotnull("visit"))) == [(3, 2, 1)]
    assert values(quality.linkage_coverage(df.limit(0), F.isnotnull("visit"))) == [
        (0, 0, 0)
    ]
    assert values(
        quality.count_sentinels(df, {"ids": "id", "visits": "visit"}, "UNKNOWN")
    ) == [(1, 0)]
