"""Whole-array building blocks for the work inside tasks. Hashes are ``uint64`` throughout."""

from collections.abc import Iterator, Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# So many hashes and their working copies stay in the processor's cache.
_HASH_CHUNK_SIZE = 2**15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble values one to one, so that every bit of a result depends on every bit of its value."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_sequences(columns: Sequence[np.ndarray]) -> np.ndarray:
    """One hash for each row across equally long columns of hashes. Their order matters."""
    hashes = columns[0].copy()
    for start in range(0, len(hashes), _HASH_CHUNK_SIZE):
        part = slice(start, start + _HASH_CHUNK_SIZE)
        combined = hashes[part]
        for column in columns[1:]:
            combined *= GOLDEN_GAMMA
            combined += column[part]
        hashes[part] = mix64(combined)
    return hashes


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive hashes."""
    count = max(len(hashes) - size + 1, 0)
    return hash_sequences([hashes[offset : offset + count] for offset in range(size)])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after another."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of rows that are equal in all columns."""
    is_edge = np.zeros(len(columns[0]) + 1, bool)
    is_edge[0] = is_edge[-1] = True
    for column in columns:
        is_edge[1:-1] |= column[1:] != column[:-1]
    edges = np.flatnonzero(is_edge)
    return edges[:-1], edges[1:] - edges[:-1]


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order. On hashes this is several times faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[find_runs(ordered)[0]]


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions that put hashes in ascending order, and the hashes in that order.

    Sorting values is several times faster than ``np.argsort``, so each position travels in the low bits of its hash.
    The rare hashes that differ in those bits alone are put right afterwards.
    """
    low_bits = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~low_bits
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= low_bits
    order = packed.view(np.int64)
    ordered = hashes.take(order)
    if (ordered[1:] < ordered[:-1]).any():
        mended = np.argsort(ordered, kind="stable")
        return order[mended], ordered[mended]
    return order, ordered


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes in ascending order, and the place of each given hash among them."""
    order, ordered = sort_hashes(hashes)
    starts, lengths = find_runs(ordered)
    places = np.empty(len(hashes), np.int64)
    places[order] = np.repeat(np.arange(len(starts)), lengths)
    return ordered.take(starts), places


def groups(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each of the non-negative numbers once, with its positions in ascending order."""
    order = np.argsort(narrow(numbers), kind="stable")
    for start, length in zip(*find_runs(numbers[order])):
        yield int(numbers[order[start]]), order[start : start + length]


def narrow(counts: np.ndarray) -> np.ndarray:
    """Non-negative integers in the smallest type that holds them all."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``. A heavier element gets a slice of its own."""
    bounds, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


class KeyIndex:
    """An inverted index for probes that mostly miss. A bitmap of the keys' low bits turns most of them away."""

    _LOW_BITS = 2**22 - 1

    def __init__(self, keys: np.ndarray) -> None:
        self._entries = narrow(np.argsort(keys))
        ordered = keys[self._entries]
        self._starts, self._lengths = map(narrow, find_runs(ordered))
        self._keys = ordered[self._starts]
        present = np.zeros(self._LOW_BITS + 1, bool)
        present[self._keys & self._LOW_BITS] = True
        self._present = np.packbits(present, bitorder="little")

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of a probe and of a key, for all that are equal, in the order of the probes."""
        low = (probes & self._LOW_BITS).view(np.int64)
        likely = np.flatnonzero(
            (self._present.take(low >> 3) >> (low.astype(np.uint8) & 7) & 1).view(bool)
        )
        slots = np.searchsorted(self._keys, probes[likely]).clip(
            max=len(self._keys) - 1
        )
        found = self._keys[slots] == probes[likely]
        starts = self._starts[slots[found]]
        lengths = self._lengths[slots[found]]
        return np.repeat(likely[found], lengths), self._entries[
            concat_ranges(starts, lengths)
        ].astype(np.int64)
