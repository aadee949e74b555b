"""Per-tile computations for block matrix multiplication."""

import numpy as np
import pyarrow as pa

from wardlake.llm.arrays import chunk_by_weight, concat_ranges, find_runs

# Dense multiplication is cheaper for a column that contributes to more than this fraction of a tile's cells.
_DENSITY_THRESHOLD = 1 / 512
_DENSE_COLUMNS_PER_BATCH = 2048
_PAIRS_PER_BATCH = 2**21


class _SparseColumnMatrix:
    """A sparse binary matrix, built from each row's nonzero columns and stored in column-major order."""

    def __init__(self, rows: pa.ListArray) -> None:
        columns = rows.flatten().to_numpy()
        order = np.argsort(columns)
        self.height = len(rows)
        self._rows = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())[
            order
        ]
        self._starts, self.counts = find_runs(columns[order])
        self.columns = columns[order[self._starts]]

    def rows_of(self, column_idx: np.ndarray) -> np.ndarray:
        """Return the nonzero row indices of the selected columns, concatenated column by column."""
        return self._rows[
            concat_ranges(self._starts[column_idx], self.counts[column_idx])
        ]

    def dense(self, column_idx: np.ndarray) -> np.ndarray:
        """Return the selected columns as a dense matrix."""
        matrix = np.zeros((self.height, len(column_idx)), np.float32)
        matrix[
            self.rows_of(column_idx),
            np.repeat(np.arange(len(column_idx)), self.counts[column_idx]),
        ] = 1
        return matrix


def count_overlaps(left_rows: pa.ListArray, right_rows: pa.ListArray) -> np.ndarray:
    """Count the columns that each left row shares with each right row, i.e. compute ``left @ right.T``."""
    left = _SparseColumnMatrix(left_rows)
    right = _SparseColumnMatrix(right_rows)
    _, left_idx, right_idx = np.intersect1d(
        left.columns, right.columns, assume_unique=True, return_indices=True
    )
    overlaps = np.zeros((left.height, right.height), np.int64)
    pair_counts = left.counts[left_idx] * right.counts[right_idx]
    is_dense = pair_counts > _DENSITY_THRESHOLD * overlaps.size

    dense_idx = np.flatnonzero(is_dense)
    for start in range(0, len(dense_idx), _DENSE_COLUMNS_PER_BATCH):
        batch_idx = dense_idx[start : start + _DENSE_COLUMNS_PER_BATCH]
        overlaps += (
            left.dense(left_idx[batch_idx]) @ right.dense(right_idx[batch_idx]).T
        ).astype(np.int64)

    sparse_idx = np.flatnonzero(~is_dense)
    for chunk in chunk_by_weight(pair_counts[sparse_idx], _PAIRS_PER_BATCH):
        left_cols = left_idx[sparse_idx[chunk]]
        right_cols = np.repeat(right_idx[sparse_idx[chunk]], left.counts[left_cols])
        cells = np.repeat(
            left.rows_of(left_cols) * right.height, right.counts[right_cols]
        ) + right.rows_of(right_cols)
        overlaps += np.bincount(cells, minlength=overlaps.size).reshape(overlaps.shape)
    return overlaps


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node ID in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
