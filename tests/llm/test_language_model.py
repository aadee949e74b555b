"""Tests that the sharded language model matches an in-memory reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    lower,
    generate_text,
    split_words,
)
from wardlake.llm.language_model import score_texts, train_model
from wardlake.llm.ngram_counts import iter_ngrams
from wardlake.llm.queries import language_model_scores, read_table

START, END = 0, 1


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        top_order_counts = Counter(
            ngram for text in texts for ngram in self.grams(text)
        )
        self.plain = Counter()
        for ngram, count in top_order_counts.items():
            self.plain.update({ngram[start:]: count for start in range(order)})
        continuations = Counter(ngram[1:] for ngram in self.plain)
        self.counts = {
            g: n if len(g) == order or g[0] == START else continuations[g]
            for g, n in self.plain.items()
        }
        count_of_counts = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        self.discounts = {
            n: self.estimate([count_of_counts[n, count] for count in range(5)])
            for n in range(1, order + 1)
        }
        self.total = Counter()
        self.freed = defaultdict(float)
        for ngram, count in self.counts.items():
            self.total[ngram[:-1]] += count
            self.freed[ngram[:-1]] += self.discounts[len(ngram)][min(count, 3)]
        self.tokens, self.vocabulary = top_order_counts.total(), sum(
            len(ngram) == 1 for ngram in self.plain
        )

    @staticmethod
    def estimate(n):
        estimates = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            for k in (1, 2, 3)
            if all(n[1:])
        ]
        return [0, *estimates] if min(estimates, default=0) > 0 else [0, 0.5, 1, 1.5]

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_words(lower(text)) + [END]
        return list(zip(*(tokens[i:] for i in range(self.order))))

    def probability(self, ngram):
        backoff_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (self.vocabulary + 1)
        )
        count = self.counts.get(ngram, 0)
        total = self.total[ngram[:-1]]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.freed[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def scores(self, text):
        counts = [self.plain[ngram[-1:]] for ngram in self.grams(text)]
        return {
            "n_tokens": len(counts),
            "n_known": sum(map(bool, counts)),
            "base_score": sum(
                math.log10((count + 1) / (self.tokens + self.vocabulary + 1))
                for count in counts
            ),
            "score": sum(
                math.log10(self.probability(ngram)) for ngram in self.grams(text)
            ),
        }


def assert_scores(actual, texts, reference_model):
    for doc_id, text in texts.items():
        expected = reference_model.scores(text)
        assert {name: actual[doc_id][name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )


@pytest.mark.parametrize(("order", "passes"), [(2, 2), (4, 1)])
def test_scores_match_reference_and_probabilities_sum_to_one(
    spark, scratch, order, passes
):
    train_texts = [
        None,
        "",
        "</s> W1",
        *(generate_text(i % 25, i % 70, vocabulary=30) for i in range(100)),
    ]
    texts = dict(
        enumerate(
            [
                *train_texts,
                "unknown w1 w2 É",
                generate_text(200, "held out", vocabulary=35),
            ]
        )
    )
    model = train_model(
        documents(spark, enumerate(train_texts)), scratch, order, passes
    )
    assert_scores(
        collect_by_doc_id(score_texts(documents(spark, texts.items()), model)),
        texts,
        ReferenceModel(train_texts, order),
    )

    next_words = [
        "",
        "unknown",
        *{word for text in train_texts for word in split_words(lower(text))},
    ]
    for context in ("", train_texts[10], "never seen"):
        position = len(split_words(context))
        ngrams = [
            next(iter_ngrams([f"{context} {word}".encode()], order))[0]
            for word in next_words
        ]
        columns = list(
            np.array([[column[position] for column in ngram] for ngram in ngrams]).T
        )
        assert model.probabilities(columns)[0].sum() == pytest.approx(1)


def test_report_excludes_held_out_documents_from_training(spark, small_sample_dir):
    texts = dict(
        read_table(spark, small_sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference_model = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], order=3
    )
    results = collect_by_doc_id(language_model_scores(spark, small_sample_dir))
    assert_scores(results, texts, reference_model)
    assert {
        doc_id for doc_id, row in results.items() if row["held_out"]
    } == held_out_ids
    assert {row["train_tokens"] for row in results.values()} == {reference_model.tokens}


def test_scores_match_reference_with_many_shards(spark, scratch):
    texts = {
        doc_id: generate_text(doc_id % 25, doc_id % 70, vocabulary=30)
        for doc_id in range(100)
    }
    docs_df = documents(spark, texts.items())
    model = train_model(docs_df, scratch, passes=1, text_per_shard=20)
    assert_scores(
        collect_by_doc_id(score_texts(docs_df, model)),
        texts,
        ReferenceModel(list(texts.values()), 3),
    )
