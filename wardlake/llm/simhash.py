"""SimHash fingerprints of word windows, and an index that finds all fingerprints within a Hamming radius."""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np

from wardlake.llm.arrays import KeyIndex

# Per-bit counts are stored in single bytes.
MAX_WINDOW = 255
# Sized so that a batch's bit counts stay in the CPU cache.
_WINDOWS_PER_BATCH = 4096
# The bit offset and width of each block of a fingerprint.
_BIT_BLOCKS = (0, 22), (22, 21), (43, 21)


def fingerprints(hashes: np.ndarray, window_sizes: Sequence[int]) -> list[np.ndarray]:
    """For each window size, compute the SimHash (bitwise majority) of every sliding window of word hashes."""
    results = [
        np.empty(max(len(hashes) - size + 1, 0), np.uint64) for size in window_sizes
    ]
    for start in range(0, len(hashes), _WINDOWS_PER_BATCH):
        batch = hashes[start : start + _WINDOWS_PER_BATCH + MAX_WINDOW]
        # Each uint64 packs eight one-byte counters. Their carries cancel out when two prefix sums are subtracted.
        prefix_sums = np.zeros((len(batch) + 1, 8), np.uint64)
        np.cumsum(
            np.unpackbits(batch.view(np.uint8)).view(np.uint64).reshape(-1, 8),
            axis=0,
            out=prefix_sums[1:],
        )
        for size, result in zip(window_sizes, results):
            bit_counts = prefix_sums[size:] - prefix_sums[:-size]
            result[start : start + len(bit_counts)] = np.packbits(
                bit_counts.view(np.uint8) > size // 2
            ).view(np.uint64)
    return results


def entries_per_fingerprint(radius: int) -> int:
    """Return the number of entries that a ``HammingIndex`` stores per fingerprint."""
    return sum(
        math.comb(width, flips)
        for _, width in _BIT_BLOCKS
        for flips in range(radius // len(_BIT_BLOCKS) + 1)
    )


class HammingIndex:
    """Multi-index hashing (Norouzi et al., "Fast search in Hamming space with multi-index hashing", 2012).

    Two fingerprints that differ in at most ``radius`` bits differ in at most a third of that in one of three blocks.
    Each block has a table of every value within that distance of a stored one, so three lookups find every match.
    """

    def __init__(self, stored: np.ndarray, radius: int) -> None:
        self._fingerprints, self._radius = stored, radius
        self._tables = [
            KeyIndex(
                (
                    _bit_flip_masks(width, radius // len(_BIT_BLOCKS))[:, None]
                    ^ _extract_bit_block(stored, offset, width)
                ).ravel()
            )
            for offset, width in _BIT_BLOCKS
        ]

    def near(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and stored fingerprint indices of all pairs within the radius. Pairs may repeat."""
        matches = [
            table.matches(_extract_bit_block(probes, *block))
            for table, block in zip(self._tables, _BIT_BLOCKS)
        ]
        probe_idx, entry_idx = (np.concatenate(parts) for parts in zip(*matches))
        stored_idx = entry_idx % len(self._fingerprints)
        within_radius = (
            np.bitwise_count(probes[probe_idx] ^ self._fingerprints[stored_idx])
            <= self._radius
        )
        return probe_idx[within_radius], stored_idx[within_radius]


def _extract_bit_block(values: np.ndarray, offset: int, width: int) -> np.ndarray:
    return (values >> offset) & (2**width - 1)


def _bit_flip_masks(width: int, max_flips: int) -> np.ndarray:
    bit_combinations = (
        bits
        for flips in range(max_flips + 1)
        for bits in combinations(range(width), flips)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
