"""Shared helpers for embedding operators: vector validation, normalisation and statistics."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    col,
    greatest,
    when,
)

from rotorwatch.llm.arrays import get_lengths
from rotorwatch.llm.hashing import digest
from rotorwatch.validation import require_columns


def deduplicate_vectors_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one row per non-null ``vec_id``, with ``id``, ``vector`` and the vector's ``digest``.

    The last two are null if the vector is null, empty or all zeros, or has a null or non-finite
    component. For duplicate ids, the lexicographically greatest valid vector is kept.
    """
    require_columns(embeddings, ["vec_id", "embedding"])
    # array_contains returns null, not false, if the value is absent and the array contains a null.
    is_complete = ~array_contains("embedding", math.nan)
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    valid_vector = when(
        is_complete & (max_abs > 0) & (max_abs < math.inf), col("embedding")
    )
    return (
        embeddings.filter(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.max(valid_vector).alias("vector"))
        .withColumn("digest", when(col("vector").isNotNull(), digest("vector")))
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Stack the vectors as rows of a float64 matrix, zero-padding them to ``dimension``."""
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < get_lengths(vectors)[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so that squaring cannot overflow."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class VectorStats:
    """The count, mean and covariance of the L2-normalised vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def dimension(self) -> int:
        """The maximum number of components in any vector."""
        return len(self.mean)


def compute_vector_stats(points: DataFrame) -> VectorStats:
    """Compute ``vector`` statistics for a materialised table. Each task emits one moment matrix."""
    count, dimension = points.agg(F.count("*"), F.max(array_size("vector"))).first()
    if not count:
        return VectorStats(0, np.zeros(1), np.zeros((1, 1)))
    augmented_dim = dimension + 1

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((augmented_dim, augmented_dim))
        for batch in batches:
            rows = np.ones((len(batch), augmented_dim))
            rows[:, :-1] = normalize_rows(to_matrix(batch["vector"], dimension))
            gram_matrix += rows.T @ rows
        flat_indices = np.flatnonzero(np.triu(gram_matrix))
        yield pa.record_batch(
            {"cell": flat_indices, "product": gram_matrix.flat[flat_indices]}
        )

    sums = (
        points.select("vector")
        .mapInArrow(compute_partial_moments, "cell long, product double")
        .groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
    )
    moments = np.zeros((augmented_dim, augmented_dim))
    # Round to mask floating-point differences caused by the order in which partial sums are merged.
    moments.flat[sums["cell"].to_numpy()] = np.round(
        sums["product"].to_numpy() / count, 9
    )
    moments += np.triu(moments, 1).T
    mean = moments[-1, :-1]
    return VectorStats(count, mean, moments[:-1, :-1] - np.outer(mean, mean))
