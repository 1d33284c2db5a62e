"""Find near-duplicate embeddings with an epsilon grid order join (Böhm et al., 2001).

Unit vectors whose cosine similarity meets the threshold are within distance epsilon, and projecting
them onto the leading principal axes can only reduce that distance. The vectors are sorted by cell
in a grid of width epsilon. The sorted sequence is then self-joined by recursively splitting both
intervals, pruning any pair of intervals whose bounding boxes are more than epsilon apart. Spark
runs the recursion down to block level; each task continues it within one pair of blocks.

The result is exact. The speedup depends on the data: if no axis spans more than epsilon, nothing
can be pruned, and the work is quadratic, though evenly distributed.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    sequence,
    shiftleft,
    shiftright,
    transform,
)

from rotorwatch.llm.arrays import to_list_array
from rotorwatch.llm.linking import (
    FOREST_SCHEMA,
    UnionFind,
    connect,
    with_component,
    with_link_count,
    with_canonical_node,
)
from rotorwatch.llm.ordering import get_shuffle_partitions, with_row_index
from rotorwatch.llm.vectors import (
    VectorStats,
    to_matrix,
    normalize_rows,
    compute_vector_stats,
    rescale_rows,
    deduplicate_vectors_by_id,
)
from rotorwatch.operators.skew import skew_join
from rotorwatch.validation import require_positive
from rotorwatch.workspace import checkpoint, materialise, materialise_step

GRID_AXES = 16
# Maximum number of vector components per block. Each task holds two blocks.
BLOCK_CELLS = 1 << 21
# Split each interval into 2 ** 3 parts per level to reduce the number of Spark jobs.
_SPLIT_BITS = 3
_LEAF_ROWS = 512
_ROUNDING_TOLERANCE = 1e-9


def link_similar_vectors(
    embeddings: DataFrame, min_cosine: float = 0.95, block_rows: int | None = None
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``min_cosine``; return one row per ``vec_id``.

    ``n_links`` counts the other directly linked vectors, ``component_id`` is the smallest id in the
    connected component, and ``kept`` flags the vector with that id. Identical vectors are
    deduplicated before the join, and pairs are counted but never materialised. ``block_rows`` only
    controls task size.

    Null vectors, zero vectors and vectors with null or non-finite components have no links.
    Shorter vectors are zero-padded. Rows with a null id are dropped, and for duplicate ids the
    greatest valid vector is used. Empty input returns no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"min_cosine must lie between -1 and 1, got {min_cosine!r}")
    if block_rows is not None:
        require_positive("block_rows", block_rows)
    members = with_canonical_node(materialise(deduplicate_vectors_by_id(embeddings)))
    is_canonical = (col("id") == col("node")) & col("vector").isNotNull()
    points = members.filter(is_canonical).select("id", "copies", "vector")
    forests = materialise_step(
        embeddings.sparkSession, _join, points, min_cosine, block_rows
    )
    return with_component(with_link_count(members, forests), connect(forests)).select(
        col("id").alias("vec_id"),
        "n_links",
        "component_id",
        (col("id") == col("component_id")).alias("kept"),
    )


@dataclass(frozen=True)
class Grid:
    """The leading principal axes of the unit vectors and the cosine threshold for linking them."""

    axes: np.ndarray
    min_cosine: float

    @classmethod
    def over(cls, stats: VectorStats, min_cosine: float) -> "Grid":
        """Build a grid on the principal axes with the highest variance."""
        return cls(
            np.linalg.eigh(stats.covariance)[1][:, ::-1][:, :GRID_AXES].copy(),
            min_cosine,
        )

    @property
    def epsilon(self) -> float:
        """The maximum Euclidean distance between linked unit vectors."""
        return math.sqrt(2 - 2 * self.min_cosine + _ROUNDING_TOLERANCE)

    def coordinates(self, vector: Column | str) -> Column:
        """Normalize a vector and project it onto the grid axes."""

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            projected = normalize_rows(to_matrix(vectors, len(self.axes))) @ self.axes
            return to_list_array(
                projected.ravel(), np.full(len(vectors), self.axes.shape[1])
            )

        return project(vector)


def in_grid_order(points: DataFrame, grid: Grid, block_rows: int) -> DataFrame:
    """Add each vector's ``position`` and ``block``, ordered by grid cell."""
    cell = transform(
        "coordinates", lambda value: floor(value / grid.epsilon).cast("int")
    )
    projected = points.withColumn("coordinates", grid.coordinates("vector"))
    ordered = with_row_index(projected.withColumn("cell", cell), ["cell", "id"])
    return ordered.withColumn("block", floor(col("position") / block_rows)).drop("cell")


def find_candidate_block_pairs(
    ordered: DataFrame, grid: Grid, num_blocks: int
) -> DataFrame:
    """Return the block pairs, with ``left <= right``, that may contain linked vectors."""
    axes = range(grid.axes.shape[1])

    def bounding_box_aggs(low_col: str, high_col: str) -> list[Column]:
        return [
            array(*(F.min(col(low_col)[axis]) for axis in axes)).alias("low"),
            array(*(F.max(col(high_col)[axis]) for axis in axes)).alias("high"),
        ]

    def explode_subintervals(side: str) -> Column:
        first = shiftleft(side, _SPLIT_BITS)
        return explode(sequence(first, first + (1 << _SPLIT_BITS) - 1))

    squared_gap_sql = "pow(greatest(0, left_low[{0}] - right_high[{0}], right_low[{0}] - left_high[{0}]), 2)"
    within_epsilon = (
        expr(" + ".join(map(squared_gap_sql.format, axes))) <= grid.epsilon**2
    )
    boxes = materialise(
        ordered.groupBy("block").agg(*bounding_box_aggs("coordinates", "coordinates"))
    )
    pairs = ordered.sparkSession.sql("SELECT 0L AS left, 0L AS right")
    for shift in reversed(range(0, (num_blocks - 1).bit_length(), _SPLIT_BITS)):
        intervals = boxes.groupBy(shiftright("block", shift)).agg(
            *bounding_box_aggs("low", "high")
        )
        intervals = checkpoint(intervals)
        for side in ("left", "right"):
            side_intervals = intervals.toDF(side, f"{side}_low", f"{side}_high")
            pairs = skew_join(
                pairs.withColumn(side, explode_subintervals(side)), side_intervals, side
            )
        candidates = pairs.filter((col("left") <= col("right")) & within_epsilon)
        pairs = materialise(candidates.select("left", "right").hint("rebalance"))
    return pairs


def _join(points: DataFrame, min_cosine: float, block_rows: int | None) -> DataFrame:
    spark = points.sparkSession
    stats = compute_vector_stats(points)
    grid = Grid.over(stats, min_cosine)
    rows_for_parallelism = math.ceil(
        stats.count / math.sqrt(4 * get_shuffle_partitions(spark))
    )
    block_rows = block_rows or max(
        1, min(BLOCK_CELLS // stats.dimension, rows_for_parallelism)
    )
    ordered = materialise_step(spark, in_grid_order, points, grid, block_rows)
    pairs = find_candidate_block_pairs(
        ordered, grid, max(1, math.ceil(stats.count / block_rows))
    )
    pair_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )

    def join_pair(rows: pa.Table) -> pa.Table:
        return _BlockJoin(rows.sort_by("position"), grid).links()

    return (
        skew_join(ordered.drop("coordinates"), pair_blocks, "block")
        .groupBy("left", "right")
        .applyInArrow(join_pair, FOREST_SCHEMA)
    )


class _BlockJoin:
    """Recursive similarity join over the grid-ordered vectors of one or two blocks."""

    def __init__(self, rows: pa.Table, grid: Grid):
        self._grid = grid
        self._blocks = rows["block"].to_numpy()
        self._vectors = rescale_rows(to_matrix(rows["vector"], len(grid.axes)))
        self._squares = np.square(self._vectors).sum(axis=1)
        unit_vectors = self._vectors / np.sqrt(self._squares)[:, None]
        self._coordinates = unit_vectors @ grid.axes
        self._rough = unit_vectors.astype(np.float32)
        self._rough_limit = (
            grid.min_cosine - (len(grid.axes) + 4) * np.finfo(np.float32).eps
        )
        self._forest = UnionFind(rows["id"].to_numpy(), rows["copies"].to_numpy())

    def links(self) -> pa.Table:
        """Return the links within a single block, or between the two blocks of a pair."""
        rows = range(len(self._blocks))
        first_block = rows[: np.count_nonzero(self._blocks == self._blocks[0])]
        self._join(first_block, rows[len(first_block) :] or first_block)
        return self._forest.table()

    def _join(self, left: range, right: range) -> None:
        if self._are_apart(left, right):
            return
        if len(left) < len(right):
            left, right = right, left
        lower = left[: len(left) // 2]
        upper = left[len(left) // 2 :]
        if len(left) <= _LEAF_ROWS:
            self._compare(left, right)
        elif left == right:
            for pair in ((lower, lower), (lower, upper), (upper, upper)):
                self._join(*pair)
        else:
            for half in (lower, upper):
                self._join(half, right)

    def _are_apart(self, left: range, right: range) -> bool:
        a, b = (self._coordinates[rows.start : rows.stop] for rows in (left, right))
        gaps = np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0))
        return np.linalg.norm(gaps.clip(0)) > self._grid.epsilon

    def _compare(self, left: range, right: range) -> None:
        """Prefilter candidates in single precision, then verify links in double precision."""
        approx_cosines = (
            self._rough[left.start : left.stop]
            @ self._rough[right.start : right.stop].T
        )
        is_candidate = approx_cosines >= self._rough_limit
        if left == right:
            is_candidate = np.triu(is_candidate, 1)
        if not is_candidate.any():
            return
        a = np.flatnonzero(is_candidate.any(axis=1)) + left.start
        b = np.flatnonzero(is_candidate.any(axis=0)) + right.start
        norms = np.sqrt(np.outer(self._squares[a], self._squares[b]))
        is_linked = (
            self._vectors[a] @ self._vectors[b].T / norms >= self._grid.min_cosine
        )
        row, column = np.nonzero(
            is_linked & (a[:, None] < b) if left == right else is_linked
        )
        self._forest.link(a[row], b[column])
