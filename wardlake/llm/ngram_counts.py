"""Count all n-grams in a corpus for Kneser-Ney smoothing, without pruning.

N-grams are pre-aggregated within each chunk of text and hash-partitioned into shards. Each shard stores its n-grams
and emits partial aggregates for the next lower order: keyed by suffix to count distinct predecessors, and keyed by
context to count successors. This takes one shuffle per order and limits skew, since a frequent word or phrase adds
only one entry per upstream producer to a shard.

The shuffle data is several times larger than the text, so the job runs in passes that release their shuffle files.
N-grams are assigned to passes by their penultimate word, which they share with their contexts and suffixes.

Text is tokenized on ASCII whitespace, with A-Z lowercased and one end-of-text token appended to each text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    factorize_hashes,
    chunk_by_weight,
    hash_sequences,
)
from wardlake.llm.batches import text_bytes
from wardlake.llm.count_tables import CountTable, sum_by_key
from wardlake.llm.shards import (
    PAYLOAD_SCHEMA,
    Arrays,
    ShardFiles,
    partition_by_lane,
    map_shards,
    pack_payloads,
    plan_shard_layout,
    shard_hash_range,
    run_and_release_shuffle,
    assign_shards,
)
from wardlake.llm.words import SPLIT_BYTES, split_words, slice_by_text_bytes
from wardlake.sources.scratch import Scratch

# The start and end tokens use arbitrary sentinel hashes so that no literal word is mistaken for them.
_START = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)
# Per-context aggregates: the total successor count, and the number of successors with a count of 1, 2 and 3+.
_NUM_CONTEXT_SUMS = 4
_SLICE_BYTES_PER_PASS = 4 * 2**20


class NgramTotals(NamedTuple):
    """Statistics for one n-gram order: distinct n-grams, total count, and counts of counts from 1 to 4."""

    different: int
    total: int
    once: int
    twice: int
    thrice: int
    four_times: int


@dataclass(frozen=True)
class NgramCounts:
    """Sharded n-gram count tables. Word sequences are passed as one column of hashes per word position.

    Highest-order n-grams and n-grams that start a text store their raw count. All others store their continuation
    count: the number of distinct preceding words.
    """

    order: int
    passes: int
    words: CountTable
    words_by_pass: ShardFiles
    grams: dict[int, CountTable]
    contexts: dict[int, CountTable]

    def of_words(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the continuation count and raw count of each word."""
        keys = hash_sequences([word_hashes])
        return self.words.look_up(self.shard_in_pass(keys), keys)

    def of_grams(self, columns: Arrays) -> np.ndarray:
        """Return the count of each n-gram of order 2 or higher."""
        return self._look_up(self.grams[len(columns)], columns, columns[-2])[0]

    def followers(self, columns: Arrays) -> np.ndarray:
        """Return each context's total successor count and its number of successors with a count of 1, 2 and 3+."""
        if len(columns) > 1:
            return self._look_up(self.contexts[len(columns)], columns, columns[-1])
        unique_words, inverse = factorize_hashes(columns[0])
        return self._look_up(self.contexts[1], [unique_words], unique_words).take(
            inverse, axis=1
        )

    def shard_in_pass(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's shard. Keys are not range-partitioned, as the tables need their leading bits to vary."""
        return assign_shards(keys * GOLDEN_GAMMA, self.words.files.shards)

    def file_number(
        self, shard: np.ndarray | int, pass_index: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the file index for a shard and pass."""
        return shard * self.passes + pass_index

    def _look_up(
        self, table: CountTable, columns: Arrays, pass_keys: np.ndarray
    ) -> np.ndarray:
        keys = hash_sequences(columns)
        return table.look_up(
            self.file_number(
                self.shard_in_pass(keys), assign_shards(pass_keys, self.passes)
            ),
            keys,
        )


def count_ngrams(
    docs: DataFrame, scratch: Scratch, order: int, num_passes: int, bytes_per_shard: int
) -> tuple[NgramCounts, list[NgramTotals]]:
    """Return n-gram counts over all rows, and totals indexed by order. Index 0 holds the raw word count totals."""
    spark = docs.sparkSession
    texts = docs.select(text_bytes())
    layout = plan_shard_layout(
        spark,
        texts.agg(F.sum(F.length("text") + 1)).first()[0],
        bytes_per_shard * num_passes,
    )
    shards, lanes = layout

    def create_shard_files(name: str) -> ShardFiles:
        return ShardFiles(scratch.new_path(name), shards * num_passes)

    counts = NgramCounts(
        order,
        num_passes,
        words=CountTable(ShardFiles(scratch.new_path("words"), shards), 2, np.uint64),
        words_by_pass=create_shard_files("words-by-pass"),
        grams={
            n: CountTable(create_shard_files("ngrams"), 1) for n in range(2, order + 1)
        },
        contexts={
            n: CountTable(create_shard_files("contexts"), _NUM_CONTEXT_SUMS)
            for n in range(1, order)
        },
    )
    for pass_index in range(num_passes):
        payloads = texts.mapInArrow(
            partial(_count_batches, counts, lanes, pass_index), PAYLOAD_SCHEMA
        )
        for n in range(order, 0, -1):
            width = n + 2 + 1 + _NUM_CONTEXT_SUMS
            store = partial(_store_level, counts, lanes, pass_index)
            payloads = map_shards(
                payloads,
                layout,
                width,
                partial(_aggregate_and_route, counts),
                store,
                PAYLOAD_SCHEMA,
            )
        run_and_release_shuffle(payloads)

    schema = ", ".join(f"{name} long" for name in ("length", *NgramTotals._fields))
    shard_totals = spark.range(shards, numPartitions=shards).mapInArrow(
        partial(_finalize_shards, counts), schema
    )
    return counts, [
        NgramTotals(*row[1:])
        for row in sorted(
            shard_totals.groupBy("length").sum(*NgramTotals._fields).collect()
        )
    ]


def iter_ngrams(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[Arrays, np.ndarray]]:
    """Yield the n-gram ending at each token and the token count of each text, one chunk of texts at a time."""
    for chunk in chunk_by_weight(np.array([len(text) for text in texts]), SPLIT_BYTES):
        words = split_words(texts[chunk])
        token_counts = np.diff(words.bounds) + 1
        columns = [np.insert(words.hashes, words.bounds[1:], _END)]
        while len(columns) < order:
            columns.insert(0, np.roll(columns[0], 1))
            columns[0][lengths_to_offsets(token_counts)[:-1]] = _START
        yield columns, token_counts


def _count_batches(
    counts: NgramCounts, lanes: int, number: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_hash, max_hash = shard_hash_range(number, counts.passes)

    def filter_to_pass(columns: Arrays) -> Arrays:
        indices = np.flatnonzero(columns[-2] - min_hash <= max_hash - min_hash)
        return [column.take(indices) for column in columns]

    empty_contexts = [np.empty(0, np.uint64)] * (1 + _NUM_CONTEXT_SUMS)
    for batch in batches:
        for sub_batch in slice_by_text_bytes(
            batch, _SLICE_BYTES_PER_PASS * counts.passes
        ):
            chunks = [
                filter_to_pass(columns)
                for columns, _ in iter_ngrams(
                    sub_batch["text"].to_pylist(), counts.order
                )
            ]
            columns = [np.concatenate(column) for column in zip(*chunks)]
            ones = np.ones(len(columns[0]), np.uint8)
            yield _aggregate_and_route(
                counts, lanes, [*columns, ones, ones, *empty_contexts]
            )


def _split_payload(arrays: Arrays) -> tuple[Arrays, Arrays, Arrays]:
    """Split a payload into n-gram word columns, adjusted and raw counts, and context keys and sums."""
    context_start = len(arrays) - 1 - _NUM_CONTEXT_SUMS
    return (
        arrays[: context_start - 2],
        arrays[context_start - 2 : context_start],
        arrays[context_start:],
    )


def _aggregate_and_route(
    counts: NgramCounts, lanes: int, arrays: Arrays
) -> pa.RecordBatch:
    """Sum values by n-gram and by context, and route each aggregate to its shard."""
    columns, values, contexts = _split_payload(arrays)
    first_indices, keys, sums = sum_by_key(hash_sequences(columns), *values)
    _, context_keys, context_sums = sum_by_key(*contexts)
    return partition_by_lane(
        lanes,
        (
            counts.shard_in_pass(keys),
            [*(column.take(first_indices) for column in columns), *sums],
        ),
        (counts.shard_in_pass(context_keys), [context_keys, *context_sums]),
    )


def _store_level(
    counts: NgramCounts, lanes: int, number: int, shard: int, arrays: Arrays
) -> pa.RecordBatch:
    """Write a shard's n-grams and contexts of one order, and emit partial aggregates for the next lower order."""
    columns, values, contexts = _split_payload(arrays)
    n = len(columns)
    file_index = counts.file_number(shard, number)
    if n < counts.order:
        counts.contexts[n].write(file_index, *sum_by_key(*contexts)[1:])
    first_indices, keys, (adjusted, raw) = sum_by_key(hash_sequences(columns), *values)
    if n == 1:
        counts.words_by_pass.write(file_index, [keys, adjusted, raw])
        return pack_payloads([])
    columns = [column.take(first_indices) for column in columns]
    adjusted = np.where(columns[0] == _START, raw, adjusted)
    counts.grams[n].write(file_index, keys, [adjusted])
    context_stats = [
        hash_sequences(columns[:-1]),
        adjusted,
        adjusted == 1,
        adjusted == 2,
        adjusted > 2,
    ]
    return _aggregate_and_route(
        counts, lanes, [*columns[1:], np.ones(len(keys), np.uint8), raw, *context_stats]
    )


def _finalize_shards(
    counts: NgramCounts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge word counts across passes and yield the totals for each file."""
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        file_indices = [
            counts.file_number(shard, pass_index) for pass_index in range(counts.passes)
        ]
        partial_counts = map(
            np.concatenate, zip(*map(counts.words_by_pass.read, file_indices))
        )
        counts.words.write(shard, *sum_by_key(*partial_counts)[1:])

        rows, freqs = counts.words.histogram(shard)
        totals = [
            _compute_totals(0, rows[:, 1], freqs),
            _compute_totals(1, rows[:, 0], freqs),
        ]
        for n, table in counts.grams.items():
            totals += [
                _compute_totals(n, rows[:, 0], freqs)
                for rows, freqs in map(table.histogram, file_indices)
            ]
        yield pa.RecordBatch.from_pylist(totals)


def _compute_totals(n: int, values: np.ndarray, freqs: np.ndarray) -> dict[str, int]:
    totals = NgramTotals(
        freqs.sum(),
        values @ freqs,
        *(freqs[values == count].sum() for count in (1, 2, 3, 4)),
    )
    return {"length": n, **totals._asdict()}
