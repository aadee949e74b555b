"""Interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) and document perplexity scoring.

Spark computes the n-gram counts and stores them as sorted hash arrays in the shared directory. For scoring, workers
memory-map and search those files, which avoids shuffling text or broadcasting data that grows with the corpus.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from wardlake.llm.arrays import lengths_to_offsets, factorize_hashes
from wardlake.llm.batches import annotate
from wardlake.llm.ngram_counts import (
    NgramCounts,
    NgramTotals,
    count_ngrams,
    iter_ngrams,
)
from wardlake.llm.shards import Arrays
from wardlake.sources.scratch import Scratch

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_SLICE_BYTES = 3 * 2**20


@dataclass(frozen=True)
class NgramModel:
    """A trained model. ``totals[n]`` summarizes the n-grams of order n, and ``totals[0]`` the raw unigram counts."""

    counts: NgramCounts
    totals: list[NgramTotals]

    @property
    def tokens(self) -> int:
        """Number of tokens in the training corpus."""
        return self.totals[0].total

    def probabilities(self, columns: Arrays) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word's conditional probability and raw count, for n-grams given as one column per word."""
        # Unigrams repeat far more often than longer n-grams, so deduplicate them before the lookup.
        unique_words, inverse_indices = factorize_hashes(columns[-1])
        continuation_counts, raw_counts = self.counts.of_words(unique_words)
        unigrams = self.totals[1]
        context_stats = (
            unigrams.total,
            unigrams.once,
            unigrams.twice,
            unigrams.different - unigrams.once - unigrams.twice,
        )
        probs = _interpolate(
            continuation_counts,
            context_stats,
            discounts(unigrams),
            1 / (unigrams.different + 1),
        ).take(inverse_indices)
        for order, totals in enumerate(self.totals[2:], 2):
            counts = self.counts.of_grams(columns[-order:])
            context_stats = self.counts.followers(columns[-order:-1])
            probs = _interpolate(counts, context_stats, discounts(totals), probs)
        return probs, raw_counts.take(inverse_indices)


def train_model(
    docs: DataFrame,
    scratch: Scratch,
    order: int = 3,
    passes: int = 6,
    text_per_shard: int = 12 * 2**20,
) -> NgramModel:
    """Train a model on n-grams of up to ``order`` words. Null text is treated as empty, and duplicate rows all count.

    Model files are written to scratch storage. Increasing ``passes`` reduces shuffle space at the cost of more input
    scans. Each task holds the n-grams of about ``text_per_shard`` bytes of text. Neither setting affects the model.
    """
    if order < 2:
        raise ValueError("A Kneser-Ney model has an order of at least 2")
    return NgramModel(*count_ngrams(docs, scratch, order, passes, text_per_shard))


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Add each text's ``score`` (log10 probability) and ``perplexity``, along with a unigram baseline.

    ``n_tokens`` is the token count and ``n_known`` the in-vocabulary token count. ``base_score`` is the log10
    probability under a unigram model with add-one smoothing. A null or empty text consists of just the end token.
    All out-of-vocabulary words share one extra vocabulary entry, so a model trained on an empty corpus gives every
    text a score of 0.
    """
    output_schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return annotate(
        docs, partial(_score_batch, model), output_schema, portion_bytes=_SLICE_BYTES
    )


def discounts(totals: NgramTotals) -> np.ndarray:
    """Return the modified Kneser-Ney discounts for counts of 0, 1, 2 and 3+."""
    counts_of_counts = (totals.once, totals.twice, totals.thrice, totals.four_times)
    if all(counts_of_counts):
        scale = totals.once / (totals.once + 2 * totals.twice)
        estimates = [
            k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0.0, *estimates])
    return np.array(_FALLBACK_DISCOUNTS)


def _interpolate(
    counts: np.ndarray,
    context_stats: Iterable,
    discount_table: np.ndarray,
    lower_order_probs: np.ndarray | float,
) -> np.ndarray:
    """Interpolate discounted relative frequencies with lower-order probabilities weighted by the discounted mass."""
    total, n1, n2, n3_plus = context_stats
    backoff_mass = (
        discount_table[1] * n1 + discount_table[2] * n2 + discount_table[3] * n3_plus
    )
    smoothed_counts = (
        counts
        - discount_table.take(counts, mode="clip")
        + backoff_mass * lower_order_probs
    )
    return np.where(
        total > 0, smoothed_counts / np.maximum(total, 1), lower_order_probs
    )


def _score_batch(model: NgramModel, texts: list[bytes]) -> Iterator[tuple]:
    chunks, lengths = zip(*iter_ngrams(texts, model.counts.order))
    n_tokens = np.concatenate(lengths)
    probs, raw_counts = model.probabilities(
        [np.concatenate(column) for column in zip(*chunks)]
    )
    baseline_probs = (raw_counts + 1) / (model.tokens + model.totals[0].different + 1)
    per_token = (
        (raw_counts > 0).astype(np.int64),
        np.log10(baseline_probs),
        np.log10(probs),
    )
    n_known, base_score, score = (
        np.add.reduceat(values, lengths_to_offsets(n_tokens)[:-1])
        for values in per_token
    )
    return zip(
        *(
            column.tolist()
            for column in (
                n_tokens,
                n_known,
                base_score,
                score,
                10 ** (-score / n_tokens),
            )
        )
    )
