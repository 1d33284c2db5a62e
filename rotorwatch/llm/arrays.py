"""Small NumPy and Arrow helpers for use inside Spark tasks."""

from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def get_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose total weight is at most ``limit`` plus the weight of their first item."""
    if len(weights):
        split_points = np.flatnonzero(np.diff(np.cumsum(weights) // limit)) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(weights)])
        )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    bounds = offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows with equal ``keys``."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), values)


def release_memory() -> None:
    """Release unused Arrow and NumPy memory to the operating system.

    Spark reuses Python workers across stages, so they would otherwise stay at peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def then_releasing_memory(transform: BatchTransform) -> BatchTransform:
    """Decorate a ``mapInArrow`` function to call :func:`release_memory` when its task finishes."""

    @wraps(transform)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        release_memory()

    return wrapper
