"""Tests that per-page counts match a Python reference and that hosts are rejected only with sufficient evidence."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    get_physical_plan,
    generate_text,
    split_words,
)
from wardlake.llm.quality_rules import (
    apply_host_rules,
    apply_page_rules,
    fit_prior,
    extract_host,
)
from wardlake.llm.queries import quality_verdicts, read_table


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    alphabet = [
        *"aAb#|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\N{NO-BREAK SPACE}",
        "\U0001f600",
    ]
    texts = [
        None,
        "a a a",
        "a a a a",
        generate_text(49, 1),
        generate_text(50, 1),
        generate_text(100_000, 1, vocabulary=60),
    ]
    texts += [
        f"{generate_text(15, 1)} {generate_text(filler_size, 2)} {generate_text(15, 1)}"
        for filler_size in (29, 30)
    ]
    texts += ["".join(rng.choices(alphabet, k=length)) for length in range(400)]
    pages_df = apply_page_rules(documents(spark, enumerate(texts)))
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(pages_df))
    results = collect_by_doc_id(pages_df)
    for doc_id, text in enumerate(texts):
        assert compute_reference_counts(text).items() <= results[doc_id].items()


def test_rejects_host_only_with_sufficient_evidence(spark, scratch):
    host_counts = {f"usual{i}": (2 + i % 5, 30) for i in range(30)}
    host_counts |= {"farm": (180, 20), "unlucky": (2, 1), None: (50, 1)}
    pages = [
        (text, host)
        for host, (n_bad, n_good) in host_counts.items()
        for text in ["short"] * n_bad + [generate_text(60, 1)] * n_good
    ]
    docs_df = documents(spark, [(doc_id, *page) for doc_id, page in enumerate(pages)])
    rows = collect_by_doc_id(
        apply_host_rules(apply_page_rules(docs_df), scratch)
    ).values()
    assert {row["source"] for row in rows if row["host_rejected"]} == {"farm"}
    kept_counts = Counter(row["source"] for row in rows if row["kept"])
    assert kept_counts == {
        host: n_good for host, (_, n_good) in host_counts.items() if host != "farm"
    }


def test_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    page_counts = rng.integers(5, 200, 3000)
    rows = [
        *zip(
            page_counts.tolist(),
            rng.binomial(page_counts, rng.beta(4, 16, 3000)).tolist(),
        ),
        (10**9, 10**9),
    ]
    assert fit_prior(
        spark.createDataFrame(rows, "pages long, failures long")
    ) == pytest.approx((0.2, 20), rel=0.15)


def test_extracts_host_from_url(spark):
    urls_df = spark.createDataFrame(
        [("https://WWW.Example.org:8/a?b",), ("no url",), (None,)], "url string"
    )
    assert urls_df.select(extract_host("url")).collect() == [
        ("example.org",),
        (None,),
        (None,),
    ]


def test_verdicts_agree_with_sample_labels(spark, sample_dir):
    rows = (
        quality_verdicts(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert not any(row.kept for row in rows if row.base_failed)
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        >= 0.99
    )
    assert np.mean([row.kept for row in rows if row.quality == 0]) <= 0.1
