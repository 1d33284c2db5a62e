"""Multiply one row block of an incidence matrix by the transpose of another, within a task."""

import numpy as np

from rotorwatch.llm.arrays import concat_ranges, find_runs, slice_by_weight

# Columns that contribute to more than this fraction of the output cells use dense multiplication.
DENSITY_THRESHOLD = 1 / 256
_DENSE_COLUMNS_PER_BATCH = 512
_PAIRS_PER_BATCH = 1 << 19


def count_overlaps(
    columns: np.ndarray, row_sizes: np.ndarray, left: range, right: range
) -> np.ndarray:
    """Count the columns that each row in ``left`` shares with each row in ``right``.

    ``columns`` concatenates each row's distinct column ids, and ``row_sizes`` gives their count per
    row. ``left`` must be a prefix of the rows and ``right`` a suffix; both may cover all rows.
    """
    order = np.argsort(columns, kind="stable")
    rows = np.repeat(np.arange(len(row_sizes)), row_sizes)[order]
    overlaps = np.zeros((len(left), len(right)))
    starts, counts = find_runs(columns[order])
    if not len(starts):
        return overlaps
    # Rows are sorted within each column's run, so left rows come first and right rows come last.
    n_left = np.add.reduceat(rows < left.stop, starts)
    n_right = np.add.reduceat(rows >= right.start, starts)
    right_starts = starts + counts - n_right
    n_pairs = n_left * n_right
    is_dense = n_pairs > DENSITY_THRESHOLD * overlaps.size

    dense_columns = np.flatnonzero(is_dense)
    for batch_start in range(0, len(dense_columns), _DENSE_COLUMNS_PER_BATCH):
        batch = dense_columns[batch_start : batch_start + _DENSE_COLUMNS_PER_BATCH]
        matrix = np.zeros((len(row_sizes), len(batch)), np.float32)
        column_indices = np.repeat(np.arange(len(batch)), counts[batch])
        matrix[rows[concat_ranges(starts[batch], counts[batch])], column_indices] = 1
        overlaps += matrix[: left.stop] @ matrix[right.start :].T

    sparse_columns = np.flatnonzero(~is_dense & (n_pairs > 0))
    for batch_slice in slice_by_weight(n_pairs[sparse_columns], _PAIRS_PER_BATCH):
        batch = sparse_columns[batch_slice]
        fanout = np.repeat(n_right[batch], n_left[batch])
        left_rows = np.repeat(rows[concat_ranges(starts[batch], n_left[batch])], fanout)
        right_rows = (
            rows[concat_ranges(np.repeat(right_starts[batch], n_left[batch]), fanout)]
            - right.start
        )
        np.add.at(overlaps.reshape(-1), left_rows * len(right) + right_rows, 1.0)
    return overlaps.astype(np.int64)
