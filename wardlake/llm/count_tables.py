"""Count tables keyed by hash, stored as sorted arrays in shard files that workers memory-map for lookups."""

from collections.abc import Sequence

import numpy as np

from wardlake.llm.arrays import (
    lengths_to_offsets,
    groups,
    narrow,
    factorize_hashes,
    hash_sequences,
    sort_hashes,
)
from wardlake.llm.shards import Arrays, ShardFiles

# A bucket holds 8 to 16 hashes on average.
_BUCKET_BITS = 4


def sum_by_key(
    keys: np.ndarray, *values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Arrays]:
    """Return one input index per distinct key, the distinct keys in ascending order, and the per-key sums of ``values``."""
    order, sorted_keys = sort_hashes(keys)
    is_first = np.ones(len(keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_first[1:])
    starts = np.flatnonzero(is_first)
    first_indices = order.take(starts)
    if 2 * len(starts) < len(keys):
        sums = [
            np.add.reduceat(value.take(order), starts, dtype=np.uint64)
            for value in values
        ]
    else:
        # ``reduceat`` has per-key overhead, so when most keys are unique, accumulate only the duplicates.
        duplicates = np.flatnonzero(~is_first)
        group_ids = duplicates - np.arange(1, len(duplicates) + 1)
        positions = order.take(duplicates)
        sums = [value.take(first_indices).astype(np.uint64) for value in values]
        for total, value in zip(sums, values):
            np.add.at(total, group_ids, value.take(positions).astype(np.uint64))
    return first_indices, sorted_keys.take(starts), [narrow(total) for total in sums]


class CountTable:
    """A sorted table that maps each hash to ``width`` counts, using about six bytes per hash.

    A directory maps hash prefixes to bucket offsets, so only the following ``suffix_type`` bits are stored per hash.
    32-bit suffixes give an error rate of one in 250 million lookups; 64-bit suffixes preserve the full hash. Rows of
    counts have low cardinality, so they are dictionary-encoded.
    """

    def __init__(
        self, files: ShardFiles, width: int, suffix_type: type = np.uint32
    ) -> None:
        self.files = files
        self._width = width
        self._suffix_type = suffix_type

    def write(
        self, shard: int, keys: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write one shard's keys and count columns. Keys must be distinct and in ascending order."""
        prefix_bits = _leading_bits(len(keys))
        directory = lengths_to_offsets(
            np.bincount(_bucket_ids(keys, prefix_bits), minlength=2**prefix_bits)
        )
        codes, unique_indices = _factorize_rows(columns)
        # Code 0 is reserved for missing keys and maps to a row of zeros.
        rows = np.zeros((len(unique_indices) + 1, self._width), np.int64)
        rows[1:] = np.stack([column.take(unique_indices) for column in columns], axis=1)
        self.files.write(
            shard,
            [narrow(directory), self._suffixes(keys, prefix_bits), codes, rows.ravel()],
        )

    def look_up(self, shards: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Look up each key in its shard and return the count columns. Missing keys have counts of 0."""
        tables = []
        row_indices = np.empty(len(keys), np.int64)
        offset = 0
        for shard, positions in groups(shards):
            directory, suffixes, codes, rows = self.files.read(shard)
            row_indices[positions] = offset + self._codes(
                keys[positions], directory, suffixes, codes
            )
            tables.append(rows.reshape(-1, self._width))
            offset += len(tables[-1])
        return np.concatenate(tables).T.take(row_indices, axis=1)

    def histogram(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct count rows and the number of keys that map to each."""
        _, _, codes, rows = self.files.read(shard)
        return rows.reshape(-1, self._width)[1:], np.bincount(codes)[1:]

    def _suffixes(self, keys: np.ndarray, prefix_bits: int) -> np.ndarray:
        return (keys << prefix_bits >> 64 - np.iinfo(self._suffix_type).bits).astype(
            self._suffix_type
        )

    def _codes(
        self,
        keys: np.ndarray,
        directory: np.ndarray,
        suffixes: np.ndarray,
        codes: np.ndarray,
    ) -> np.ndarray:
        """Return each key's dictionary code (0 if missing), using a vectorized binary search within buckets."""
        if not len(codes):
            return np.zeros(len(keys), np.int64)
        prefix_bits = _leading_bits(len(codes))
        buckets = _bucket_ids(keys, prefix_bits)
        targets = self._suffixes(keys, prefix_bits)
        slots = directory.take(buckets).astype(np.int64)
        last_slots = directory[1:].take(buckets).astype(np.int64) - 1
        is_nonempty = slots <= last_slots
        probes = np.empty_like(slots)
        for power in reversed(
            range(int((last_slots - slots).max(initial=0)).bit_length())
        ):
            np.minimum(np.add(slots, 2**power, out=probes), last_slots, out=probes)
            slots += (suffixes.take(probes) <= targets) * 2**power
        np.minimum(slots, last_slots, out=slots)
        return codes.take(slots).astype(np.int64) * (
            is_nonempty & (suffixes.take(slots) == targets)
        )


def _factorize_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode count rows, returning a 1-based code per row and one representative row index per code."""
    unique_hashes, codes = factorize_hashes(
        hash_sequences([column.astype(np.uint64) for column in columns])
    )
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return narrow(codes + 1), unique_indices


def _leading_bits(num_keys: int) -> int:
    return max(num_keys.bit_length() - _BUCKET_BITS, 1)


def _bucket_ids(keys: np.ndarray, prefix_bits: int) -> np.ndarray:
    return (keys >> 64 - prefix_bits).view(np.int64)
