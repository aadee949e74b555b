"""A minimal perfect hash that maps n distinct keys to slots 0 to n - 1, using about four bits per key.

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are rehashed into a
smaller array at the next level (Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets",
2017). A key's slot is its bit's rank: the number of set bits before it. Keys are 128-bit, in high and low halves.
"""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from wardlake.llm.arrays import lengths_to_offsets, mix64, narrow


class PerfectHash(NamedTuple):
    """The ``bits`` of all levels packed into 64-bit words, each word's starting rank, and each level's bit offset."""

    bits: np.ndarray
    ranks: np.ndarray
    level_bounds: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> Self:
        """Build a perfect hash for the given keys, which must be unique."""
        levels = []
        while len(high):
            if len(levels) == 100:
                raise ValueError("The keys of a perfect hash must all differ")
            num_bits = len(high) + -len(high) % 64
            positions = _bit_positions(high, low, len(levels), num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            collided = ~levels[-1][positions]
            high, low = high[collided], low[collided]
        bits = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        return cls(
            bits,
            narrow(lengths_to_offsets(np.bitwise_count(bits))),
            lengths_to_offsets([len(level) for level in levels]),
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (start, end) in enumerate(pairwise(self.level_bounds.tolist())):
            word_index, bit_index = np.divmod(
                start + _bit_positions(high[pending], low[pending], level, end - start),
                64,
            )
            prefix_bits = self.bits[word_index] << (63 - bit_index).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self.ranks[word_index[is_set]]
                + np.bitwise_count(prefix_bits[is_set])
                - 1
            )
            pending = pending[~is_set]
        return slots


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, num_bits: int
) -> np.ndarray:
    return (mix64(mix64(high + np.uint64(level)) ^ low) % np.uint64(num_bits)).astype(
        np.int64
    )
