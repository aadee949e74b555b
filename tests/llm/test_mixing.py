"""Tests that source targets are proportional to their weights up to the cap, and that sampling approximates them."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    get_physical_plan,
    generate_text,
)
from wardlake.llm.frames import join_source_attributes
from wardlake.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    assign_round_robin_weights,
    with_repeats,
    with_word_counts,
)


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def compute_mix_targets(spark, scratch, sizes, weights, config=MixConfig()):
    sized_df = spark.createDataFrame(
        [(0, *row) for row in sizes.items()], "doc_id long, source string, size long"
    )
    return {
        row.source: row.target
        for row in plan_mix(
            sized_df, make_weights_df(spark, **weights), scratch, config
        ).collect()
    }


def test_redistributes_excess_until_no_source_exceeds_cap(spark, scratch):
    # With a 3000-word budget, a is capped first. That raises b from 1000 to 1400, so it is capped too, leaving 1600.
    sizes = {"a": 100, "b": 600, "c": 800, "d": 500}
    weights = {"a": 4.0, "b": 4.0, "c": 3.0, "d": 1.0}
    assert compute_mix_targets(spark, scratch, sizes, weights) == pytest.approx(
        {"a": 200, "b": 1200, "c": 1200, "d": 400}
    )


def test_unreachable_budget_fills_weighted_sources_to_cap(spark, scratch):
    targets = compute_mix_targets(
        spark,
        scratch,
        {"a": 10, "b": 30, "c": 50},
        {"a": 1.0, "b": -1.0, "gone": 5.0},
        MixConfig(9, 2.5),
    )
    assert targets == {"a": 25, "b": 0, "c": 0, "gone": 0}


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark, scratch):
    docs_df = documents(
        spark, [(0, "", source) for source in ["é", None, "b", "B", "", "b"]]
    )
    assert dict(assign_round_robin_weights(docs_df, scratch).collect()) == {
        "": 3,
        "B": 1,
        "b": 2,
        "é": 3,
        None: 1,
    }


def test_round_robin_weights_continue_across_partitions(spark, scratch):
    hosts_df = spark.range(500_000).selectExpr(
        "concat(lpad(id, 6, '0'), '.', md5(string(id))) AS source"
    )
    weights_df = assign_round_robin_weights(hosts_df, scratch)
    assert len(weights_df.inputFiles()) > 1
    assert (
        weights_df.filter("weight = array(3, 1, 2)[int(left(source, 6)) % 3]").count()
        == 500_000
    )


def test_sampling_approximates_targets_and_is_deterministic_per_seed(spark, scratch):
    rows = [
        (doc_id, generate_text(doc_id % 40, doc_id), ["a", "b", None][doc_id % 7 % 3])
        for doc_id in range(400)
    ]

    def run_mix(rows, num_partitions, config):
        sized_df = with_word_counts(documents(spark, rows, num_partitions))
        return collect_by_doc_id(
            with_repeats(
                sized_df,
                plan_mix(
                    sized_df,
                    assign_round_robin_weights(sized_df, scratch),
                    scratch,
                    config,
                ),
                config,
            )
        )

    baseline = run_mix(rows, 1, MixConfig())
    sampled_sizes = Counter()
    for row in baseline.values():
        sampled_sizes[row["source"]] += row["taken"]
        assert row["size"] == row["doc_id"] % 40 and row["taken"] <= 2 * row["size"]
    targets = {row["source"]: row["target"] for row in baseline.values()}
    assert sampled_sizes == pytest.approx(targets, abs=39 / 2)
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in baseline.values())
    )
    assert baseline == run_mix(rows[::-1], 3, MixConfig())
    assert any(
        baseline[doc_id]["taken"] != row["taken"]
        for doc_id, row in run_mix(rows, 1, MixConfig(seed=1)).items()
    )


def test_mix_repeats_whole_documents(spark, scratch):
    docs_df = documents(
        spark,
        [
            (1, "a b", "twice"),
            (2, "c d", "once"),
            (3, "e f", "never"),
            (4, None, "twice"),
        ],
    )
    mixed_df = mix_sources(
        docs_df,
        make_weights_df(spark, twice=2.0, once=1.0),
        scratch,
        MixConfig(budget=1),
    )
    assert sorted(mixed_df.collect()) == [
        (1, "a b", "twice", 0),
        (1, "a b", "twice", 1),
        (2, "c d", "once", 0),
    ]


def test_salted_join_matches_broadcast_join(spark):
    docs_df = documents(
        spark,
        [
            (None, "", "a"),
            *((doc_id, "", "a" if doc_id % 9 else None) for doc_id in range(99)),
        ],
    )
    attributes_df = spark.createDataFrame(
        [("a", 1), (None, 2)], "source string, fact int"
    )
    broadcast_df = join_source_attributes(docs_df, attributes_df)
    salted_df = join_source_attributes(docs_df, attributes_df, broadcast_bytes=0)
    assert salted_df.count() == 100 and collect_by_doc_id(
        salted_df
    ) == collect_by_doc_id(broadcast_df)
    assert "salt" in get_physical_plan(salted_df) and "salt" not in get_physical_plan(
        broadcast_df
    )
