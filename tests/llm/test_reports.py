"""Tests that the mixing, leak, license and secret reports match Python references on the sample corpus."""

import re
from collections import Counter
from hashlib import sha256
from itertools import cycle

import pytest

from tests.llm.corpus import collect_by_doc_id, split_words
from tests.llm.test_secret_scan import compute_reference_findings
from wardlake.llm.queries import (
    benchmark_leaks,
    license_notices,
    read_table,
    secret_spans,
    source_mix,
)


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return collect_by_doc_id(read_table(spark, sample_dir, "documents"))


def test_mix_matches_targets_computed_by_bisection(spark, sample_dir, sample):
    mix = collect_by_doc_id(source_mix(spark, sample_dir))
    sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, doc in sample.items():
        sizes[doc["source"]] += len(split_words(doc["text"]))
        sampled_sizes[doc["source"]] += mix[doc_id]["taken"]

    low, high = 0.0, 2.0 * sizes.total()
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            name: min(weight * scale, 2 * sizes[name])
            for name, weight in zip(sorted(sizes), cycle([3, 1, 2]))
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < 1.5 * sizes.total()
            else (low, scale)
        )

    assert {row["source"]: row["target"] for row in mix.values()} == pytest.approx(
        targets
    )
    assert {row["source"]: row["source_size"] for row in mix.values()} == sizes
    assert sampled_sizes == pytest.approx(
        targets, abs=max(row["size"] for row in mix.values()) / 2
    )


def test_leaks_include_exact_copies_and_require_shingle_overlap(
    spark, sample_dir, sample
):
    def get_shingles(text):
        words = re.findall(r"\w+", text.casefold())
        return set(zip(*(words[i:] for i in range(5))))

    items = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    item_shingles = set().union(*map(get_shingles, items))
    exact_match_ids = {
        doc_id
        for doc_id, doc in sample.items()
        if any(item in doc["text"] for item in items)
    }
    overlapping_ids = {
        doc_id
        for doc_id, doc in sample.items()
        if len(get_shingles(doc["text"]) & item_shingles) >= 5
    }
    flagged_ids = {
        doc_id
        for doc_id, row in collect_by_doc_id(benchmark_leaks(spark, sample_dir)).items()
        if row["contaminated"]
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids <= overlapping_ids


def test_notice_counts_match_license_line_counts(spark, sample_dir, sample):
    notice_pattern = "licensed under|released under|all rights reserved"
    expected = {
        doc_id: len(re.findall(notice_pattern, doc["text"], re.I))
        for doc_id, doc in sample.items()
    }
    assert any(expected.values())
    assert (
        dict(license_notices(spark, sample_dir).select("doc_id", "n_notices").collect())
        == expected
    )


def test_secret_counts_and_digests(spark, sample_dir, sample):
    for doc_id, row in collect_by_doc_id(secret_spans(spark, sample_dir)).items():
        findings = compute_reference_findings(sample[doc_id]["text"])
        spans = ["{kind}:{start}:{end}".format_map(finding) for finding in findings]
        assert row["base_sha256"] == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row["spans"].split(","))
        counts = Counter(finding["kind"] for finding in findings)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == (
            counts["assign"],
            counts["access"],
            counts["hex"],
        )
