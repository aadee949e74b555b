"""Tests that decontamination detects benchmark items at any offset without flagging clean documents."""

import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import collect_by_doc_id, documents, replace_words, generate_text
from wardlake.llm.decontamination import MatchConfig, find_leaks

BENCHMARK_ITEMS = {
    size: generate_text(size, size) for size in (5, 9, 15, 31, 59, 100, 400)
}


def collect_leaks(spark, scratch, texts, items, match_config=MatchConfig()):
    benchmark_df = spark.createDataFrame(
        list(items), "item_id long, text string"
    ).coalesce(1)
    results = collect_by_doc_id(
        find_leaks(
            documents(spark, enumerate(texts)), benchmark_df, scratch, match_config
        )
    )
    return [results[doc_id]["leaks"] for doc_id in range(len(texts))]


def get_shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def find_leaks_brute_force(text, items, min_similarity=0.8):
    """Return the leaks in a text by scoring every window against every benchmark item."""
    doc_freq = Counter(
        shingle
        for item in set(items.values())
        for shingle in get_shingles(item.split())
    )
    words, leaks = text.split(), []
    for item_id, item in items.items():
        size, item_shingles = len(item.split()), get_shingles(item.split())
        overlaps = [
            item_shingles & get_shingles(words[i : i + size])
            for i in range(max(len(words) - size, 0) + 1)
        ]
        total, *weights = (
            math.fsum(1 / doc_freq[shingle] for shingle in shingles)
            for shingles in [item_shingles, *overlaps]
        )
        if max(weights) / total >= min_similarity:
            start = weights.index(max(weights))
            leaks.append(
                (max(weights) / total, item_id, start, min(start + size, len(words)))
            )
    return [
        dict(zip(("similarity", "item_id", "first_word", "end_word"), leak))
        for leak in sorted(leaks)[::-1]
    ]


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(entries_per_pass=50_000),
        MatchConfig(entries_per_pass=400),
    ],
)
def test_detects_exact_copies_of_any_size_at_any_offset(spark, scratch, matching):
    cases = [
        (size, before, after)
        for size in BENCHMARK_ITEMS
        for before, after in [(0, 0), (3, 0), (0, 3), (8190, 50)]
    ]
    texts = [
        f"{generate_text(before, 'before')} {BENCHMARK_ITEMS[size]} {generate_text(after, 'after')}"
        for size, before, after in cases
    ]
    assert collect_leaks(spark, scratch, texts, BENCHMARK_ITEMS.items(), matching) == [
        [
            {
                "similarity": 1.0,
                "item_id": size,
                "first_word": before,
                "end_word": before + size,
            }
        ]
        for size, before, _ in cases
    ]


def test_detects_edited_copies_with_high_recall_and_exact_scores(spark, scratch):
    items = {i: generate_text(40 + i % 30, f"item {i}") for i in range(200)}
    texts = [
        f"{generate_text(30, i)} {replace_words(item, 20)} {generate_text(30, -i)}"
        for i, item in items.items()
    ]
    leaks = [
        leak
        for doc_leaks in collect_leaks(spark, scratch, texts, items.items())
        for leak in doc_leaks
    ]
    assert len(leaks) >= 190
    assert all(
        leak["similarity"] == pytest.approx(1 - 5 / (36 + leak["item_id"] % 30))
        for leak in leaks
    )


@pytest.mark.parametrize(
    "size, lost, changed", [(40, 4, 0), (40, 6, 0), (48, 8, 0), (56, 0, 4), (44, 8, 0)]
)
def test_detects_all_truncated_or_block_edited_copies(
    spark, scratch, size, lost, changed
):
    items = {i: generate_text(size, f"item {i}") for i in range(100)}
    copies = [
        replace_words(" ".join(item.split()[: size - lost]), *range(20, 20 + changed))
        for item in items.values()
    ]
    texts = [
        f"{generate_text(30, i)} {copy} {generate_text(30, f'after {i}')}"
        for i, copy in enumerate(copies)
    ]
    actual = collect_leaks(spark, scratch, texts, items.items())
    assert sum(map(len, actual)) == len(items)
    assert actual == [
        find_leaks_brute_force(text, {i: items[i]}) for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize("min_similarity", [0.3, 0.8, 1.0])
def test_repeated_and_shared_shingle_scores_match_brute_force(
    spark, scratch, min_similarity
):
    rng = random.Random(1)
    template = generate_text(20, "template")
    items = {i: generate_text(6 + 3 * i, i, vocabulary=3) for i in range(8)}
    items |= {i: f"{template} {generate_text(i, i)}" for i in range(8, 16)}
    fragments = [
        item.split()[start:] for item in items.values() for start in (0, 1, 4, 16)
    ]
    texts = [
        " ".join(
            word
            for fragment in rng.choices(fragments, k=1 + i % 4)
            for word in fragment
        )
        for i in range(60)
    ]
    actual = collect_leaks(
        spark, scratch, texts, items.items(), MatchConfig(min_similarity=min_similarity)
    )
    assert actual == [
        find_leaks_brute_force(text, items, min_similarity) for text in texts
    ]


def test_detects_truncated_copies_throughout_long_text(spark, scratch):
    items = {i: generate_text(48, f"item {i}") for i in range(900)}
    text = " ".join(word for item in items.values() for word in item.split()[:41])
    [leaks] = collect_leaks(spark, scratch, [text], items.items())
    assert {leak["item_id"]: leak["similarity"] for leak in leaks} == dict.fromkeys(
        items, 37 / 44
    )


def test_matching_ignores_case_and_punctuation(spark, scratch):
    item = "Wie groß ist die Fläche, wenn jede Seite drei Meter misst?"
    [leaks] = collect_leaks(
        spark, scratch, [f"FRAGE: «{item.upper().replace(' ', '!!\n')}»"], [(1, item)]
    )
    assert [leak["similarity"] for leak in leaks] == [1.0]


def test_ignores_reordered_words_and_items_split_across_documents(spark, scratch):
    words = BENCHMARK_ITEMS[59].split()
    texts = [
        " ".join(words[::-1]),
        " ".join(words[:30]),
        " ".join(words[30:]),
        "too short to count",
        None,
        "",
    ]
    items = [*BENCHMARK_ITEMS.items(), (1, "too short to count"), (2, None), (3, "")]
    exact_match = {"similarity": 1.0, "item_id": 1, "first_word": 0, "end_word": 4}
    assert collect_leaks(spark, scratch, texts, items) == [
        [],
        [],
        [],
        [exact_match],
        [],
        [],
    ]


def test_item_shorter_than_shingle_requires_exact_match(spark, scratch):
    items = [(1, "Name the largest moon."), (2, "Photosynthesis?"), (3, "?!")]
    texts = [
        "Now name the largest moon, Jo",
        "name the largest",
        "moon the largest name",
        "on photosynthesis",
        "?!",
    ]
    actual = [
        [tuple(leak.values()) for leak in doc_leaks]
        for doc_leaks in collect_leaks(spark, scratch, texts, items)
    ]
    assert actual == [[(1.0, 1, 1, 5)], [], [], [(1.0, 2, 1, 2)], []]


def test_ignores_template_shared_by_many_items(spark, scratch):
    template = generate_text(56, "template")
    items = [(i, f"{template} {generate_text(6, f'question {i}')}") for i in range(40)]
    texts = [
        f"{template} {generate_text(6, 'other')}",
        f"{items[7][1]} and again {items[7][1]}",
    ]
    template_leaks, item_leaks = collect_leaks(
        spark, scratch, texts, [*items, items[7], (None, items[7][1])]
    )
    assert template_leaks == []
    assert [(leak["item_id"], leak["first_word"]) for leak in item_leaks] == [
        (7, 0),
        (None, 0),
    ]


def test_empty_benchmark_returns_no_leaks(spark, scratch):
    assert collect_leaks(spark, scratch, [BENCHMARK_ITEMS[59]], []) == [[]]
