"""Detect benchmark contamination in documents, including lightly edited copies of benchmark items.

Each item is compared with sliding windows of the same word count, or with the whole text if it is shorter. A window's
similarity is the weighted fraction of the item's shingles that it contains. Shingles are weighted by inverse item
frequency, so boilerplate shared by many items contributes little. Case and punctuation are ignored.

Candidate filtering has no false negatives. Enough of each item's highest-weight shingles (anchors) are indexed that
the rest cannot reach the threshold alone. Wherever a text matches enough anchors, all surrounding windows are scored.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import KeyIndex, lengths_to_offsets, distinct, hash_windows
from wardlake.llm.batches import annotate
from wardlake.llm.words import TokenizedTexts, split_words
from wardlake.operators.frames import union_by_name
from wardlake.sources.scratch import Scratch

LEAKS_SCHEMA = (
    "array<struct<similarity: double, item_id: long, first_word: long, end_word: long>>"
)

_SLICE_BYTES = 2**20
_PROBES_PER_BATCH = 2**15
# Added to the similarity upper bound so rounding error never prunes a window that is exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria, and the approximate number of words and index entries broadcast and kept in memory per pass."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    entries_per_pass: int = 8_000_000

    def shingle_size(self, item_words: int) -> int:
        """Return an item's shingle size in words. A short item is treated as a single shingle."""
        return max(min(item_words, self.shingle_words), 1)


class _BenchmarkItem(NamedTuple):
    """A benchmark item of ``length`` words, with its distinct shingles in ascending order and their weights."""

    item_id: int | None
    length: int
    shingles: np.ndarray
    weights: np.ndarray

    def anchors(self, min_similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-weight shingles and their normalized weights. The rest sum to under half the threshold.

        A cutoff just below the threshold would also preserve recall, but one common phrase could then yield a candidate.
        """
        order = np.argsort(self.weights, kind="stable")
        normalized_weights = self.weights[order] / self.weights.sum()
        cutoff = np.searchsorted(np.cumsum(normalized_weights[:-1]), min_similarity / 2)
        return self.shingles[order[cutoff:]], normalized_weights[cutoff:]

    def best_window(self, shingles: np.ndarray, width: int) -> tuple[float, int]:
        """Return the similarity and start of the best window of ``width`` shingles. Ties go to the earliest window."""
        slots = np.searchsorted(self.shingles, shingles).clip(
            max=len(self.shingles) - 1
        )
        positions = np.flatnonzero(self.shingles[slots] == shingles)
        positions = positions[np.argsort(slots[positions], kind="stable")]
        slots = slots[positions]
        # To avoid double counting, a repeated shingle counts only in windows that start after its previous occurrence.
        min_starts = np.maximum(positions - width + 1, 0)
        duplicates = np.flatnonzero(slots[1:] == slots[:-1]) + 1
        min_starts[duplicates] = np.maximum(
            min_starts[duplicates], positions[duplicates - 1] + 1
        )
        # Fixed-point weights avoid drift in the cumulative sum, so windows with the same shingles tie exactly.
        scaled_weights = (self.weights[slots] / self.weights.sum() * 2**62).astype(
            np.int64
        )
        deltas = np.zeros(len(shingles) + 1, np.int64)
        np.add.at(deltas, min_starts, scaled_weights)
        np.subtract.at(deltas, positions + 1, scaled_weights)
        start = int(np.cumsum(deltas).argmax())
        matched_slots = distinct(
            slots[(start <= positions) & (positions < start + width)]
        )
        return math.fsum(self.weights[matched_slots]) / math.fsum(self.weights), start


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Add ``leaks``, the ``benchmark`` items (``item_id, text``) found in each text, and a ``contaminated`` flag.

    Each item is listed once with its best window (the earliest on ties), in descending order of similarity. Null and
    empty texts are never contaminated. An item shorter than one shingle must match in full, and an item with no words
    never matches. Benchmark rows are deduplicated. A large benchmark is scanned in multiple passes with the same result.
    """
    items_df = _build_weighted_items(benchmark, config, scratch)
    num_passes = math.ceil(
        (items_df.agg(F.sum("entries")).first()[0] or 1) / config.entries_per_pass
    )

    def scan(df: DataFrame, pass_index: int) -> DataFrame:
        pass_items = (
            items_df.filter(F.pmod("wording", F.lit(num_passes)) == pass_index)
            .select(*_BenchmarkItem._fields)
            .toArrow()
        )
        scanner = _LeakScanner(
            docs.sparkSession.sparkContext.broadcast(pass_items), config
        )
        return annotate(
            df, scanner.scan, f"leaks {LEAKS_SCHEMA}", portion_bytes=_SLICE_BYTES
        )

    if num_passes == 1:
        scanned_df = scan(docs, 0)
    else:
        scanned_df = _run_leak_scans(
            docs,
            (scan(docs.select("text"), pass_index) for pass_index in range(num_passes)),
            scratch,
        )
    return scanned_df.withColumns(
        {"leaks": F.sort_array("leaks", asc=False), "contaminated": F.size("leaks") > 0}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop rows that contain a benchmark item, leaving the remaining rows unchanged."""
    scanned_df = find_leaks(
        docs.select("text", F.struct("*").alias("document")), benchmark, scratch, config
    )
    return scanned_df.filter(~F.col("contaminated")).select("document.*")


def _tokenize(texts: Sequence[bytes]) -> TokenizedTexts:
    casefolded = [
        text if text.isascii() else text.decode(errors="replace").casefold().encode()
        for text in texts
    ]
    return split_words(casefolded, at_punctuation=True)


def _run_leak_scans(
    docs: DataFrame, scans: Iterator[DataFrame], scratch: Scratch
) -> DataFrame:
    """Run the scans sequentially, so each task holds one index at a time, and join the results back to ``docs``."""
    join_key = f"digest_{uuid4().hex}"
    digest = F.sha2("text", 256)
    leaks_df = union_by_name(
        *(
            scratch.hold(
                scan.select(digest.alias(join_key), F.explode("leaks").alias("leak"))
            )
            for scan in scans
        )
    )
    leaks_by_text_df = scratch.hold(
        leaks_df.groupBy(join_key).agg(F.collect_set("leak").alias("leaks"))
    )
    joined_df = (
        docs.drop("leaks")
        .join(leaks_by_text_df, digest == F.col(join_key), "left")
        .drop(join_key)
    )
    return joined_df.withColumn(
        "leaks", F.coalesce("leaks", F.array().cast(LEAKS_SCHEMA))
    )


def _build_weighted_items(
    benchmark: DataFrame, config: MatchConfig, scratch: Scratch
) -> DataFrame:
    """Return the ``_BenchmarkItem`` fields, a content hash (``wording``) and a word plus shingle count (``entries``).

    A shingle's weight is the reciprocal of the number of distinct items that contain it.
    """

    def hash_items(texts: list[bytes]) -> Iterator[tuple]:
        words = _tokenize(texts)
        for hashes in map(words.of_text, range(len(texts))):
            shingles = distinct(hash_windows(hashes, config.shingle_size(len(hashes))))
            yield hashes.view(np.int64), shingles.view(np.int64), len(hashes) + len(
                shingles
            )

    texts_df = benchmark.select(F.col("item_id").cast("long"), "text")
    hashed_df = annotate(
        texts_df, hash_items, "words array<long>, shingles array<long>, entries long"
    )
    items_df = scratch.hold(hashed_df.drop("text").distinct()).withColumn(
        "wording", F.xxhash64("words")
    )
    shingles_df = items_df.select("wording", "shingles").distinct()
    shingles_df = shingles_df.select("wording", F.explode("shingles").alias("shingle"))
    by_item = shingles_df.join(
        shingles_df.groupBy("shingle").count(), "shingle"
    ).groupBy("wording")
    sorted_pairs = F.sort_array(
        F.collect_list(F.struct("shingle", (1 / F.col("count")).alias("weight")))
    )
    weights_df = by_item.agg(
        sorted_pairs["shingle"].alias("shingles"),
        sorted_pairs["weight"].alias("weights"),
    )
    sizes_df = items_df.select(
        "item_id", "wording", "entries", F.size("words").alias("length")
    )
    return scratch.hold(sizes_df.join(weights_df, "wording"))


class _AnchorIndex:
    """An inverted index of anchor shingles, used to find candidate spans where a window may reach the threshold."""

    def __init__(
        self, items: list[_BenchmarkItem], shingle_words: int, min_similarity: float
    ) -> None:
        self.items = items
        self.shingle_words = shingle_words
        anchors, weights = zip(*(item.anchors(min_similarity) for item in items))
        self._index = KeyIndex(np.concatenate(anchors).view(np.uint64))
        self._owners = np.repeat(
            np.arange(len(items)), [len(item_anchors) for item_anchors in anchors]
        )
        self._shares = np.concatenate(weights)
        self._needed = np.array(
            [min_similarity - (1 - item_weights.sum()) for item_weights in weights]
        )
        self._reach = np.array([item.length - shingle_words for item in items])

    def stretches(
        self, words: TokenizedTexts, shingles: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield candidate spans as ``[text_idx, item_idx, start, end]``, with batch-wide, end-exclusive word offsets."""
        for offset in range(0, len(shingles), _PROBES_PER_BATCH):
            # Chunks overlap so that every window is fully contained in at least one of them.
            positions, entries = self._index.matches(
                shingles[offset : offset + _PROBES_PER_BATCH + self._reach.max()]
            )
            order = np.argsort(self._owners[entries], kind="stable")
            positions = offset + positions[order]
            entries = entries[order]
            in_bounds = (
                positions + self.shingle_words
                <= words.bounds[words.text_of(positions) + 1]
            )
            if in_bounds.any():
                yield from self._around(
                    words, positions[in_bounds], entries[in_bounds]
                ).tolist()

    def _around(
        self, words: TokenizedTexts, positions: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Return spans around runs of an item's anchor matches with enough weight. Runs end at gaps no window can cover."""
        text_idx = words.text_of(positions)
        item_idx = self._owners[entries]
        is_boundary = (
            (np.diff(item_idx) != 0)
            | (np.diff(text_idx) != 0)
            | (np.diff(positions) > self._reach[item_idx[1:]])
        )
        run_starts = np.flatnonzero(np.r_[True, is_boundary])
        run_ends = np.flatnonzero(np.r_[is_boundary, True])
        text_idx = text_idx[run_starts]
        item_idx = item_idx[run_starts]
        starts = np.maximum(
            positions[run_starts] - self._reach[item_idx], words.bounds[text_idx]
        )
        ends = np.minimum(
            positions[run_ends] + self._reach[item_idx] + self.shingle_words,
            words.bounds[text_idx + 1],
        )
        is_candidate = (
            np.add.reduceat(self._shares[entries], run_starts) + _FLOAT_TOLERANCE
            >= self._needed[item_idx]
        )
        return np.stack([text_idx, item_idx, starts, ends], axis=1)[is_candidate]


class _LeakScanner:
    """Scans texts for the benchmark items in one pass. Each task lazily builds its own index."""

    def __init__(self, items: Broadcast[pa.Table], config: MatchConfig) -> None:
        self._broadcast, self._matching = items, config

    @cached_property
    def _indexes(self) -> list[_AnchorIndex]:
        """One anchor index per shingle size."""
        items_by_size = defaultdict(list)
        for item_id, length, shingles, weights in zip(*self._broadcast.value.columns):
            item = _BenchmarkItem(
                item_id.as_py(),
                length.as_py(),
                shingles.values.to_numpy(),
                weights.values.to_numpy(),
            )
            items_by_size[self._matching.shingle_size(item.length)].append(item)
        return [
            _AnchorIndex(items, size, self._matching.min_similarity)
            for size, items in items_by_size.items()
        ]

    def scan(self, texts: list[bytes]) -> Iterator[tuple]:
        """Return a ``(leaks,)`` tuple for each text."""
        words = _tokenize(texts)
        leaks: list[list[dict]] = [[] for _ in texts]
        for index in self._indexes:
            for (text_idx, _), leak in self._best_windows(words, index).items():
                leaks[text_idx].append(leak)
        return ((text_leaks,) for text_leaks in leaks)

    def _best_windows(
        self, words: TokenizedTexts, index: _AnchorIndex
    ) -> dict[tuple[int, int], dict]:
        """Return the best match for each ``(text_idx, item_idx)`` pair that meets the similarity threshold."""
        shingles = hash_windows(words.hashes, index.shingle_words)
        overlap = index.shingle_words - 1
        best = {}
        for text_idx, item_idx, start, stop in index.stretches(words, shingles):
            item = index.items[item_idx]
            offset = int(words.bounds[text_idx])
            span_shingles = shingles[start : stop - overlap].view(np.int64)
            similarity, window_start = item.best_window(
                span_shingles, item.length - overlap
            )
            first = start + window_start - offset
            end = min(start + window_start + item.length, stop) - offset
            best_similarity = (
                best[text_idx, item_idx]["similarity"]
                if (text_idx, item_idx) in best
                else 0
            )
            if (
                similarity >= self._matching.min_similarity
                and similarity > best_similarity
            ):
                best[text_idx, item_idx] = dict(
                    similarity=similarity,
                    item_id=item.item_id,
                    first_word=first,
                    end_word=end,
                )
        return best
