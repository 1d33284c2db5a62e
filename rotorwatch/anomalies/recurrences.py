"""Recurrences that window functions cannot express, computed on matrices with one series per row."""

from collections.abc import Callable

import numpy as np
import pandas as pd


def apply_batched_recurrence(
    series: pd.Series, recurrence: Callable[[np.ndarray], np.ndarray]
) -> pd.Series:
    """Apply a recurrence to a batch of arrays, vectorising across arrays of equal length."""
    results = {}
    for _, length_group in series.groupby(series.map(len)):
        results.update(
            zip(length_group.index, recurrence(np.stack(length_group.to_list())))
        )
    return pd.Series([results[index] for index in series.index], dtype=object)


def accumulated_shortfall(
    scores: np.ndarray, allowance: float, limit: float
) -> np.ndarray:
    """Compute Page's one-sided CUSUM, resetting to 0 after it exceeds ``limit``."""
    cusum = np.empty_like(scores)
    prev_cusum = np.zeros(len(scores))
    for step in range(scores.shape[1]):
        cusum[:, step] = np.maximum(0.0, prev_cusum - scores[:, step] - allowance)
        prev_cusum = np.where(cusum[:, step] > limit, 0.0, cusum[:, step])
    return cusum


def segment_starts(values: np.ndarray, min_length: int, penalty: float) -> np.ndarray:
    """Return the start index of each value's segment in the minimum-cost segmentation.

    Uses optimal partitioning (Jackson et al., 2005): the optimal segmentation of a prefix is that
    of a shorter prefix plus one segment. Takes quadratic time and linear space per series.
    """
    num_series, length = values.shape
    centred = values - values.mean(axis=1, keepdims=True)
    prefix_sums = np.pad(np.cumsum(centred, axis=1), ((0, 0), (1, 0)))
    min_cost = np.full((num_series, length + 1), np.inf)
    min_cost[:, 0] = 0.0
    last_start = np.zeros((num_series, length + 1), dtype=np.int32)
    for end in range(min_length, length + 1):
        starts = np.arange(end - min_length + 1)
        # The sum of squared values is the same for every segmentation, so the cost omits it.
        explained_ss = (prefix_sums[:, [end]] - prefix_sums[:, starts]) ** 2 / (
            end - starts
        )
        costs = min_cost[:, starts] - explained_ss + penalty
        min_cost[:, end], last_start[:, end] = costs.min(axis=1), costs.argmin(axis=1)

    result = np.empty((num_series, length), dtype=np.int32)
    start = last_start[:, length]
    for index in reversed(range(length)):
        start = np.where(index < start, last_start[:, index + 1], start)
        result[:, index] = start
    return result
