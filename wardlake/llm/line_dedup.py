"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and copied passages.

Spark computes the document frequency of each distinct line hash. Each shard of hashes gets a minimal perfect hash
that indexes arrays of fingerprints, counts and keeper ids (the document that retains the line). Lookups run map-side,
so text is never shuffled and documents do not need to be exploded into lines and reassembled.

A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import groups, narrow
from wardlake.llm.batches import annotate, text_bytes
from wardlake.llm.perfect_hash import PerfectHash
from wardlake.llm.shards import (
    PAYLOAD_SCHEMA,
    Arrays,
    ShardFiles,
    partition_by_lane,
    plan_shard_layout,
    assign_shards,
)
from wardlake.llm.words import slice_by_text_bytes
from wardlake.sources.scratch import Scratch

_SLICE_BYTES = 16 * 2**20


class _LineKeys(NamedTuple):
    """Text index, line index and 128-bit hash (high and low halves) of each key that meets the minimum length."""

    text: np.ndarray
    line: np.ndarray
    high: np.ndarray
    low: np.ndarray


@dataclass(frozen=True)
class LineIndex:
    """Maps each line key of at least ``min_chars`` code points to its document frequency and largest document id."""

    files: ShardFiles
    min_chars: int

    def probe(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each hash's document count and largest id. Unknown hashes, detected by fingerprint, return 0."""
        counts, keeper_ids = np.zeros((2, len(high)), np.int64)
        for shard, indices in groups(assign_shards(high, self.files.shards)):
            fingerprints, shard_counts, shard_keeper_ids, *perfect_hash = (
                self.files.read(shard)
            )
            slots = PerfectHash(*perfect_hash).slots(high[indices], low[indices])
            indices = indices[slots >= 0]
            slots = slots[slots >= 0]
            found = fingerprints[slots] == low[indices].astype(np.uint32)
            counts[indices[found]], keeper_ids[indices[found]] = (
                shard_counts[slots[found]],
                shard_keeper_ids[slots[found]],
            )
        return counts, keeper_ids


def index_lines(
    docs: DataFrame,
    scratch: Scratch,
    min_chars: int = 40,
    keys_per_shard: int = 2_000_000,
) -> LineIndex:
    """Index the lines of all documents. Rows with the same ``doc_id`` count once, and null ids are ignored."""
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes()).filter(
        "doc_id IS NOT NULL"
    )
    occurrences = texts.mapInArrow(
        partial(_emit_key_occurrences, min_chars), "high long, low long, doc_id long"
    )
    key_stats = scratch.hold(
        occurrences.groupBy("high", "low").agg(
            F.count_distinct("doc_id").alias("documents"),
            F.max("doc_id").alias("keeper"),
        )
    )
    shards, lanes = plan_shard_layout(
        docs.sparkSession, key_stats.count(), keys_per_shard
    )
    files = ShardFiles(scratch.new_path("lines"), shards)
    payloads = key_stats.mapInArrow(
        partial(_route_batches, shards, lanes), PAYLOAD_SCHEMA
    )
    files.fill(
        payloads,
        lanes,
        len(key_stats.columns),
        partial(_route_to_shards, shards),
        _build_shard,
    )
    return LineIndex(files, min_chars)


def drop_common_lines(
    docs: DataFrame, index: LineIndex, min_documents: int = 5
) -> DataFrame:
    """Drop ``text`` lines whose key occurs in at least ``min_documents`` documents; add ``n_lines`` and ``n_dropped``.

    Among the documents that contain a key, the one with the largest id keeps all of its occurrences. A row with a
    null id never keeps them. A null or empty text counts as one empty line and is left unchanged. The cleaned text
    may be empty.
    """
    doc_id = F.col("doc_id").cast("long")
    is_null = F.col("text").isNull()
    clean_batch = partial(_remove_common_lines, index, min_documents)
    output_schema = "text binary, n_lines long, n_dropped long"
    cleaned = annotate(
        docs, clean_batch, output_schema, doc_id, is_null, portion_bytes=_SLICE_BYTES
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _extract_line_keys(texts: Sequence[bytes], min_chars: int) -> _LineKeys:
    positions, digests = [], []
    for text_idx, text in enumerate(texts):
        for line_idx, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            # A UTF-8 code point is at most four bytes, so most keys pass the length check without decoding.
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                positions += text_idx, line_idx
                digests.append(xxhash.xxh3_128_digest(key))
    hash_halves = np.frombuffer(b"".join(digests), np.uint64)
    return _LineKeys(
        *np.array(positions, np.int64).reshape(-1, 2).T, *hash_halves.reshape(-1, 2).T
    )


def _emit_key_occurrences(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_text_bytes(batch, _SLICE_BYTES):
            keys = _extract_line_keys(chunk["text"].to_pylist(), min_chars)
            high = keys.high.view(np.int64)
            low = keys.low.view(np.int64)
            yield pa.record_batch(
                {"high": high, "low": low, "doc_id": chunk["doc_id"].take(keys.text)}
            )


def _route_batches(
    shards: int, lanes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        high, low, counts, keeper_ids = (column.to_numpy() for column in batch.columns)
        yield _route_to_shards(
            shards,
            lanes,
            [high.view(np.uint64), low.view(np.uint64), counts, keeper_ids],
        )


def _route_to_shards(shards: int, lanes: int, arrays: Arrays) -> pa.RecordBatch:
    return partition_by_lane(lanes, (assign_shards(arrays[0], shards), arrays))


def _build_shard(arrays: Arrays) -> Arrays:
    high, low, counts, keeper_ids = arrays
    perfect_hash = PerfectHash.build(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    return [
        low[slot_order].astype(np.uint32),
        narrow(counts[slot_order]),
        keeper_ids[slot_order],
        *perfect_hash,
    ]


def _remove_common_lines(
    index: LineIndex,
    min_documents: int,
    texts: list[bytes],
    ids: list[int | None],
    null_mask: list[bool],
) -> Iterator[tuple[bytes | None, int, int]]:
    keys = _extract_line_keys(texts, index.min_chars)
    counts, keeper_ids = index.probe(keys.high, keys.low)
    dropped_by_text: list[set[int]] = [set() for _ in texts]
    for text_idx, line_idx, keeper_id in np.stack(
        [keys.text, keys.line, keeper_ids], 1
    )[counts >= min_documents].tolist():
        if ids[text_idx] != keeper_id:
            dropped_by_text[text_idx].add(line_idx)
    for text, is_null, dropped in zip(texts, null_mask, dropped_by_text):
        cleaned = (
            b"\n".join(
                line for i, line in enumerate(text.split(b"\n")) if i not in dropped
            )
            if dropped
            else text
        )
        yield None if is_null else cleaned, text.count(b"\n") + 1, len(dropped)
