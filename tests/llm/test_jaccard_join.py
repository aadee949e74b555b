"""Tests that the blocked Jaccard join finds the same links and components as an all-pairs comparison."""

import random

import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    replace_words,
    lower,
    generate_text,
    split_words,
)
from wardlake.llm.jaccard_join import (
    BlockingConfig,
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from wardlake.llm.queries import near_duplicates, read_table


def cluster_brute_force(rows, similarity=SimilarityConfig()):
    shingles, size = {}, similarity.shingle_words
    for doc_id, text in rows:
        words = split_words(lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
        } - {()}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= similarity.percent * (
            len(left) + len(right) - overlap
        )

    neighbors = {
        a: [b for b in shingles if b != a and is_similar(shingles[a], shingles[b])]
        for a in shingles
    }
    component_ids = {}
    for root_id in sorted(shingles):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += neighbors[doc_id]
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], len(neighbors[doc_id]))
        for doc_id in shingles
    )


def make_near_threshold_corpus():
    """Build a corpus with many near-threshold pairs: edit chains, nested prefixes and texts sharing a passage."""
    rng = random.Random(3)
    texts = [None, "", " ", "a b", "A\tB", "a b c", "É", "é"]
    for seed in range(12):
        text = generate_text(rng.randrange(20, 120), seed)
        for step in range(12):
            texts += [text] * rng.choice([1, 1, 3])
            text = replace_words(text, rng.randrange(120), mark=f"step{step}")
    words = generate_text(60, "nested").split()
    texts += [" ".join(words[:length]) for length in range(1, 60)]
    texts += [
        f"{generate_text(80, 'passage')} {generate_text(i % 30, f'own {i}')}"
        for i in range(90)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -50))


@pytest.mark.parametrize(
    ("similarity", "blocking"),
    [
        (SimilarityConfig(), BlockingConfig()),
        (
            SimilarityConfig(),
            BlockingConfig(
                entries_per_shard=2500, entries_per_block=1500, rows_per_block=16
            ),
        ),
        (SimilarityConfig(), BlockingConfig(entries_per_shard=100)),
        (
            SimilarityConfig(2, 55),
            BlockingConfig(entries_per_block=2000, rows_per_block=30),
        ),
    ],
)
def test_clusters_match_brute_force(spark, scratch, similarity, blocking):
    rows = make_near_threshold_corpus()
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), scratch, similarity, blocking
    )
    assert sorted(clusters_df.collect()) == cluster_brute_force(rows, similarity)


@pytest.mark.parametrize("entries_per_shard", [BlockingConfig.entries_per_shard, 1000])
def test_counts_all_links_in_large_duplicate_clusters(
    spark, scratch, entries_per_shard
):
    near_text = generate_text(100, "near")
    exact_text = generate_text(100, "exact")
    rows = [
        (doc_id, f"{near_text} own{doc_id}" if doc_id < 1500 else exact_text)
        for doc_id in range(2500)
    ]
    blocking = BlockingConfig(entries_per_shard, rows_per_block=256)
    results = collect_by_doc_id(
        cluster_near_duplicates(documents(spark, rows), scratch, blocking=blocking)
    )
    assert [
        (results[doc_id]["component_id"], results[doc_id]["n_links"])
        for doc_id in range(2500)
    ] == ([(0, 1499)] * 1500 + [(1500, 999)] * 1000)


def test_keeps_one_row_per_component(spark, scratch):
    text_a, text_b, text_c = (generate_text(60, seed) for seed in range(3))
    rows = [
        (4, text_a),
        (4, text_a),
        (5, replace_words(text_a, 0)),
        (5, text_b),
        (6, text_b),
        (None, text_a),
        (7, text_c),
        (8, ""),
        (9, ""),
    ]
    deduped_rows = (
        drop_near_duplicates(documents(spark, rows), scratch)
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(deduped_rows, key=str) == [
        (4, text_a),
        (7, text_c),
        (8, ""),
        (9, ""),
        (None, text_a),
    ]


def test_report_matches_brute_force_on_sample(spark, small_sample_dir):
    rows = (
        read_table(spark, small_sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        near_duplicates(spark, small_sample_dir).collect()
    ) == cluster_brute_force(rows)
