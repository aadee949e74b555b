"""Build a sparse document-shingle incidence matrix, pruned to the entries that can link two documents.

Most shingles occur in only one document and contribute nothing to any overlap. The matrix is shuffled by column to
drop these singletons and rank the remaining shingles by document frequency, then shuffled back into rows. A row is
dropped if it has too few shared shingles to be similar to any other row.

Rows are keyed by ``doc_id`` and ``stamp``. The stamp packs the shingle count into the high 32 bits and part of the
shingle set's digest into the low 32 bits, which distinguishes different texts with the same ID.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import (
    KeyIndex,
    lengths_to_offsets,
    distinct,
    mix64,
    narrow,
    concat_ranges,
    find_runs,
    hash_windows,
)
from wardlake.llm.batches import text_bytes
from wardlake.llm.shards import (
    PAYLOAD_SCHEMA,
    Arrays,
    RouteFn,
    group_by_lane,
    map_shards,
    pack_payloads,
    plan_shard_layout,
    assign_shards,
)
from wardlake.llm.words import SPLIT_BYTES, split_words, slice_by_text_bytes
from wardlake.sources.scratch import Scratch

_SLICE_BYTES = 8 * 2**20
# A shingle is hot if at least this many documents in one batch slice contain it. The hottest shingles are salted.
_HOT_SHINGLE_THRESHOLD = 4
_MIN_SALTED_DOCUMENTS = 500
_MAX_SALTED_SHINGLES = 500_000
# A ranked column ID keeps this many low bits of the shingle hash, with log2 of its document frequency in the high bits.
_HASH_BITS = 57


class IncidenceMatrix(NamedTuple):
    """All ``documents`` (``doc_id, stamp, digest, size``; one per input row) and the candidate ``rows`` for matching.

    Documents with the same stamp and digest have identical shingle sets. Rows contain ``doc_id, stamp``, their shared
    ``columns`` ordered from rarest to most common, and an ``anchor``: a MinHash value that similar rows tend to share.
    """

    documents: DataFrame
    rows: DataFrame


class _SparseRows(NamedTuple):
    """Full or partial rows in a CSR-like layout. Row ``i`` consists of the next ``lengths[i]`` values of ``columns``."""

    ids: np.ndarray
    stamps: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(
            np.arange(len(self.ids), dtype=np.int32), self.lengths.astype(np.int64)
        )

    def home_shards(self, shards: int) -> np.ndarray:
        """Return the shard where each row is reassembled."""
        return assign_shards(
            mix64(self.ids.view(np.uint64) ^ self.stamps.view(np.uint64)), shards
        )

    def send(
        self, entries: np.ndarray, destinations: np.ndarray, lanes: int
    ) -> pa.RecordBatch:
        """Pack ``entries`` (indices in ascending order) into shuffle payloads for their destination shards."""
        row_indices = self.owners()

        def select_entries(indices: np.ndarray) -> _SparseRows:
            starts, lengths = find_runs(row_indices[indices])
            rows = row_indices[indices[starts]]
            return _SparseRows(
                self.ids[rows],
                self.stamps[rows],
                narrow(lengths),
                self.columns[indices],
            )

        return pack_payloads(
            (lane, select_entries(entries[positions]))
            for lane, positions in group_by_lane(destinations, lanes)
        )


class _SaltedColumns:
    """Salted columns and their approximate document counts. Each task lazily builds its own lookup index."""

    def __init__(self, crowded: Broadcast) -> None:
        self._crowded = crowded

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex(self._crowded.value[0])

    def among(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of salted columns in ``columns`` and their approximate document counts."""
        positions, salted_indices = self._index.matches(columns)
        return positions, self._crowded.value[1][salted_indices]


def build_incidence_matrix(
    docs: DataFrame,
    scratch: Scratch,
    shingle_words: int,
    min_shared_percent: int,
    entries_per_shard: int,
) -> IncidenceMatrix:
    """Fingerprint all documents and build rows for those sharing at least ``min_shared_percent`` of their shingles."""
    spark = docs.sparkSession
    num_arrays = len(_SparseRows._fields)
    texts_df = docs.select(F.col("doc_id").cast("long"), text_bytes())
    profile_schema = "doc_id long, stamp long, digest long, crowded array<struct<shingle: long, documents: long>>"
    profile_df = scratch.hold(
        texts_df.mapInArrow(partial(_profile_documents, shingle_words), profile_schema)
    )
    documents_df = profile_df.select(
        "doc_id", "stamp", "digest", F.shiftright("stamp", 32).alias("size")
    )
    layout = plan_shard_layout(
        spark, documents_df.agg(F.sum("size")).first()[0], entries_per_shard
    )
    salted = _SaltedColumns(
        spark.sparkContext.broadcast(_find_hot_shingles(profile_df))
    )

    by_column = partial(_route_by_column, salted, layout.shards)
    by_row = partial(_route_by_row, layout.shards)
    valid_df = texts_df.filter("doc_id IS NOT NULL")
    entries_df = valid_df.mapInArrow(
        partial(_entries, shingle_words, by_column, layout.lanes), PAYLOAD_SCHEMA
    )
    shared_df = map_shards(
        entries_df,
        layout,
        num_arrays,
        by_column,
        partial(_rank_columns, salted, *layout),
        PAYLOAD_SCHEMA,
    )
    row_schema = "doc_id long, stamp long, anchor long, columns array<long>"
    return IncidenceMatrix(
        documents_df,
        map_shards(
            shared_df,
            layout,
            num_arrays,
            by_row,
            partial(_assemble_rows, min_shared_percent),
            row_schema,
        ),
    )


def _shingle_sets(batch: pa.RecordBatch, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text shorter than ``shingle_words`` forms a single shingle."""
    sets = []
    for chunk in slice_by_text_bytes(batch, SPLIT_BYTES):
        words = split_words(chunk["text"].to_pylist())
        shingles = hash_windows(words.hashes, shingle_words)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= shingle_words:
                sets.append(distinct(shingles[start : end - shingle_words + 1]))
            else:
                sets.append(hash_windows(words.hashes[start:end], max(end - start, 1)))
    return sets


def _fingerprint_sets(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    digest_halves = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(shingles) for shingles in sets), np.int64
    )
    return (
        np.array([len(shingles) << 32 for shingles in sets])
        | digest_halves[0::2] & 0xFFFFFFFF,
        digest_halves[1::2],
    )


def _profile_documents(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one fingerprint row per document. The first row of each batch slice also lists that slice's hot shingles."""
    for batch in batches:
        for chunk in slice_by_text_bytes(batch, _SLICE_BYTES):
            sets = _shingle_sets(chunk, shingle_words)
            shingles = np.sort(np.concatenate(sets)).view(np.int64)
            starts, counts = find_runs(shingles)
            is_hot = counts >= _HOT_SHINGLE_THRESHOLD
            hot_shingles = pa.StructArray.from_arrays(
                [shingles[starts[is_hot]], counts[is_hot]], ["shingle", "documents"]
            )
            hot_shingle_lists = pa.ListArray.from_arrays(
                [0] + [len(hot_shingles)] * len(sets), hot_shingles
            )
            stamps, digests = _fingerprint_sets(sets)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "stamp": stamps,
                    "digest": digests,
                    "crowded": hot_shingle_lists,
                }
            )


def _find_hot_shingles(profile_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``_MAX_SALTED_SHINGLES`` hot shingles and approximate counts. These affect shard balance, not results."""
    counts_df = (
        profile_df.select(F.inline("crowded"))
        .groupBy("shingle")
        .agg(F.sum("documents").alias("documents"))
    )
    top_df = (
        counts_df.filter(F.col("documents") >= _MIN_SALTED_DOCUMENTS)
        .orderBy(F.desc("documents"))
        .limit(_MAX_SALTED_SHINGLES)
    )
    shingles, doc_counts = (column.to_numpy() for column in top_df.toArrow().columns)
    return shingles.view(np.uint64), doc_counts


def _entries(
    shingle_words: int, route: RouteFn, lanes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_text_bytes(batch, _SLICE_BYTES):
            sets = _shingle_sets(chunk, shingle_words)
            row_keys = np.stack(
                [chunk["doc_id"].to_numpy(), _fingerprint_sets(sets)[0]]
            )
            (ids, stamps), first_indices = np.unique(
                row_keys, axis=1, return_index=True
            )
            sets = [sets[index] for index in first_indices]
            yield route(
                lanes,
                _SparseRows(
                    ids,
                    stamps,
                    np.array([len(shingles) for shingles in sets]),
                    np.concatenate(sets),
                ),
            )


def _route_by_column(
    salted: _SaltedColumns, shards: int, lanes: int, arrays: Arrays
) -> pa.RecordBatch:
    """Route each entry to its column's shard, or to its row's shard if the column is salted."""
    rows = _SparseRows(*arrays)
    destinations = assign_shards(rows.columns, shards)
    salted_positions, _ = salted.among(rows.columns)
    destinations[salted_positions] = rows.home_shards(shards)[
        rows.owners()[salted_positions]
    ]
    return rows.send(np.arange(len(destinations)), destinations, lanes)


def _route_by_row(shards: int, lanes: int, arrays: Arrays) -> pa.RecordBatch:
    rows = _SparseRows(*arrays)
    return rows.send(
        np.arange(len(rows.columns)), rows.home_shards(shards)[rows.owners()], lanes
    )


def _rank_columns(
    salted: _SaltedColumns, shards: int, lanes: int, _shard: int, arrays: Arrays
) -> pa.RecordBatch:
    """Rank columns by document frequency, drop singletons and route the remaining entries to their rows' shards."""
    rows = _SparseRows(*arrays)
    order = np.argsort(rows.columns)
    _, lengths = find_runs(rows.columns[order])
    doc_counts = np.empty(len(order), np.int64)
    doc_counts[order] = np.repeat(lengths, lengths)
    salted_positions, approx_counts = salted.among(rows.columns)
    doc_counts[salted_positions] = approx_counts

    ranked = (
        np.log2(doc_counts).astype(np.uint64) << _HASH_BITS
        | rows.columns & 2**_HASH_BITS - 1
    )
    shared = np.flatnonzero(doc_counts > 1)
    return rows._replace(columns=ranked).send(
        shared, rows.home_shards(shards)[rows.owners()[shared]], lanes
    )


def _assemble_rows(
    min_shared_percent: int, _shard: int, arrays: Arrays
) -> pa.RecordBatch:
    ids, stamps, lengths, columns = (array.astype(np.int64) for array in arrays)
    offsets = lengths_to_offsets(lengths)
    order = np.lexsort([stamps, ids])
    starts, counts = find_runs(ids[order], stamps[order])
    is_candidate = 100 * np.add.reduceat(
        lengths[order], starts
    ) >= min_shared_percent * (stamps[order[starts]] >> 32)
    row_fragments = [
        order[start : start + count]
        for start, count in zip(starts[is_candidate], counts[is_candidate])
    ]
    rows = [
        distinct(columns[concat_ranges(offsets[fragments], lengths[fragments])])
        for fragments in row_fragments
    ]
    first_indices = order[starts[is_candidate]]
    return pa.record_batch(
        {
            "doc_id": ids[first_indices],
            "stamp": stamps[first_indices],
            "anchor": np.array(
                [(row & 2**_HASH_BITS - 1).min() for row in rows], np.int64
            ),
            "columns": pa.array(rows, pa.list_(pa.int64())),
        }
    )
