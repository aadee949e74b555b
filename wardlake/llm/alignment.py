"""Winnowing and banded local alignment of word sequences."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """An alignment score and the (pattern index, text index) pair of each matched word."""

    score: int
    matches: list[tuple[int, int]]


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct indices of each window's minimum hash, taking the rightmost on ties (Schleimer et al., 2003).

    Any ``window_size`` consecutive hashes include a selected one. A shorter sequence is treated as a single window.
    """
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align_in_band(
    pattern: Sequence[int], text: Sequence[int], min_offset: int, max_offset: int
) -> Alignment:
    """Return the best Smith-Waterman alignment within a diagonal band.

    The text index minus the pattern index must be between ``min_offset`` and ``max_offset``, inclusive. Only that
    band of the score matrix is computed, so the cost is independent of the text length.
    """
    band_width = max_offset - min_offset + 1
    # scores[i][k] corresponds to pattern index i - 1 and diagonal min_offset + k - 1. The border is zero-padded.
    scores = [[0] * (band_width + 2)]
    for pattern_idx, word in enumerate(pattern):
        prev_row = scores[-1]
        row = [0] * (band_width + 2)
        text_offset = pattern_idx + min_offset - 1
        for col in range(
            max(1, -text_offset), min(band_width + 1, len(text) - text_offset)
        ):
            diagonal_score = prev_row[col] + (
                MATCH if text[text_offset + col] == word else MISMATCH
            )
            row[col] = max(
                0, diagonal_score, prev_row[col + 1] + GAP, row[col - 1] + GAP
            )
        scores.append(row)

    row = max(range(len(scores)), key=lambda i: max(scores[i]))
    best_score = max(scores[row])
    col, matches = scores[row].index(best_score), []
    while score := scores[row][col]:
        text_idx = row + min_offset + col - 2
        is_match = pattern[row - 1] == text[text_idx]
        if score == scores[row - 1][col] + (MATCH if is_match else MISMATCH):
            row -= 1
            if is_match:
                matches.append((row, text_idx))
        elif score == scores[row - 1][col + 1] + GAP:
            row, col = row - 1, col + 1
        else:
            col -= 1
    return Alignment(best_score, matches[::-1])
