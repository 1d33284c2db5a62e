"""Approximate nearest neighbour search using shifted space-filling curves.

Queries and candidates are range-sorted together along several Hilbert curves, and each curve is
split into equal-sized windows. A query is scored against the windows within its search radius on
every curve, and the top matches from all windows are merged and ranked by exact inner product.

The radius is calibrated on a sample of queries: one scan finds their exact neighbours, and the
smallest radius that meets the target recall is used. It stays small for structured embeddings and
grows to a constant fraction of the table for pure noise, where no index can do much better.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    posexplode,
    row_number,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rotorwatch.llm.arrays import concat_ranges, find_runs, slice_by_weight
from rotorwatch.llm.hilbert import Curves
from rotorwatch.llm.linking import with_canonical_node
from rotorwatch.llm.ordering import with_prefix_sums
from rotorwatch.llm.vectors import (
    VectorStats,
    to_matrix,
    compute_vector_stats,
    deduplicate_vectors_by_id,
)
from rotorwatch.operators.skew import join_lookup
from rotorwatch.validation import require_positive
from rotorwatch.workspace import materialise, materialise_step

PROBES = 256
# Maximum number of values in a window or a score matrix.
MAX_CELLS = 1 << 21
_MIN_WINDOW_ROWS = 32
_MATCH_SCHEMA = "node long, id long, score double"


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.93,
    curves: int = 24,
    probes: int = PROBES,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate top ``k`` embeddings by inner product for each row of ``queries``.

    Both inputs have ``vec_id`` and ``embedding`` columns. The result has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``, the double-precision inner product. Ties go to the smaller
    id, and a query never matches its own id. With fewer than ``k`` candidates, all are returned.

    The search radius is calibrated on at most ``probes`` queries to meet the target ``recall``.
    Whole windows are scored, which raises recall slightly. More ``curves`` reduce the radius, but
    each one shuffles another copy of the vectors.

    Null ids are ignored, as are vectors that are null, zero, or have null or non-finite components.
    Shorter vectors are zero-padded, and duplicate ids keep the maximum vector. Duplicate vectors
    add no search cost: identical queries are searched once, and identical candidates are indexed
    only for the ``k + 1`` smallest ids, since no others can be returned. Empty inputs give no rows.
    """
    for name, value in (("k", k), ("curves", curves), ("probes", probes)):
        require_positive(name, value)
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, got {recall!r}")
    query_nodes = with_canonical_node(
        materialise(deduplicate_vectors_by_id(queries).dropna())
    )
    duplicate_rank = row_number().over(Window.partitionBy("digest").orderBy("id"))
    candidates = (
        deduplicate_vectors_by_id(embeddings)
        .dropna()
        .withColumn("copy", duplicate_rank)
    )
    points = materialise(
        candidates.filter(col("copy") <= k + 1)
        .select(lit(False).alias("is_query"), "id", "vector")
        .union(
            query_nodes.filter(col("id") == col("node")).select(
                lit(True), "id", "vector"
            )
        )
    )
    index = CurveIndex.build(points, curves, seed)
    matches = index.search(k + 1, index.reach_for(k + 1, recall, probes))
    return (
        join_lookup(
            query_nodes.select("node", col("id").alias("query_id")), matches, "node"
        )
        .filter(col("id") != col("query_id"))
        .withColumn("rank", row_number().over(_score_rank_window("query_id")))
        .filter(col("rank") <= k)
        .select("query_id", "rank", col("id").alias("vec_id"), "score")
    )


@dataclass(frozen=True)
class CurveIndex:
    """Materialised points with ``places``, the number of preceding candidates on each curve."""

    points: DataFrame
    candidates: int
    dimension: int

    @classmethod
    def build(cls, points: DataFrame, curves: int, seed: int = 0) -> "CurveIndex":
        """Index materialised ``(is_query, id, vector)`` rows, sorting only keys and ids."""
        stats = compute_vector_stats(points)
        num_candidates = points.filter(~col("is_query")).count()
        indexed_points = materialise_step(
            points.sparkSession,
            _assign_curve_positions,
            points,
            stats,
            num_candidates,
            curves,
            seed,
        )
        return cls(indexed_points, num_candidates, stats.dimension)

    def reach_for(self, k: int, recall: float, probes: int) -> int:
        """Return the search radius, at least ``k``, that achieves ``recall`` on sampled queries."""
        dimension = self.dimension
        sample = self.points.filter("is_query").orderBy(xxhash64("id")).limit(probes)
        probe_queries = sample.select("id", "vector").toArrow()
        candidates = self.points.filter(~col("is_query"))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _top_k_matches(
                    probe_queries, batch, k, dimension
                ).to_batches()

        exact_top_k = _merge(
            candidates.select("id", "vector").mapInArrow(scan, _MATCH_SCHEMA), k
        )
        origins = sample.select(col("id").alias("node"), col("places").alias("origins"))
        neighbours = exact_top_k.filter(col("id") != col("node")).join(
            broadcast(origins), "node"
        )
        distance = array_min(zip_with("places", "origins", lambda a, b: F.abs(a - b)))
        radius = candidates.join(broadcast(neighbours), "id").agg(
            percentile(distance, recall)
        )
        return max(k, math.ceil(radius.first()[0] or 0))

    def search(self, k: int, search_radius: int) -> DataFrame:
        """Return the top ``k`` ``(id, score)`` matches within the radius per query ``node``."""
        dimension = self.dimension
        window_size = max(
            1, min(max(search_radius // 2, _MIN_WINDOW_ROWS), MAX_CELLS // dimension)
        )
        radius = when(col("is_query"), search_radius).otherwise(0)

        def window_at(pos: Column) -> Column:
            return floor(
                greatest(least(pos, lit(self.candidates - 1)), lit(0)) / window_size
            )

        def score_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, current_window = [], None
            for batch in batches:
                curve = batch["curve"].to_numpy()
                window = batch["window"].to_numpy()
                is_query = batch["is_query"].to_numpy(zero_copy_only=False)
                for start, count in zip(*find_runs(curve, window, is_query)):
                    if current_window != (curve[start], window[start]):
                        buffer = []
                        current_window = (curve[start], window[start])
                    if not is_query[start]:
                        buffer.append(batch.slice(start, count))
                    elif buffer:
                        queries = batch.slice(start, count)
                        candidates = pa.Table.from_batches(buffer)
                        yield from _top_k_matches(
                            queries, candidates, k, dimension
                        ).to_batches()

        windows = sequence(
            window_at(col("place") - radius), window_at(col("place") + radius)
        )
        # A window's candidates sort first and are buffered, so any number of queries can stream.
        matches = (
            self.points.select("*", posexplode("places").alias("curve", "place"))
            .select(
                "curve", explode(windows).alias("window"), "is_query", "id", "vector"
            )
            .repartition("curve", "window")
            .sortWithinPartitions("window", "curve", "is_query")
            .mapInArrow(score_windows, _MATCH_SCHEMA)
        )
        return _merge(matches, k)


def _assign_curve_positions(
    points: DataFrame, spread: VectorStats, candidates: int, count: int, seed: int
) -> DataFrame:
    curves = Curves.through(spread, count, seed)
    dimension = spread.dimension

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve, key in enumerate(
                curves.keys(to_matrix(batch["vector"], dimension))
            ):
                columns = [
                    np.full(len(key), curve),
                    key,
                    batch["id"],
                    batch["is_query"],
                ]
                yield pa.record_batch(columns, ["curve", "key", "id", "is_query"])

    keyed = points.mapInArrow(
        compute_keys, "curve long, key long, id long, is_query boolean"
    )
    ordered = with_prefix_sums(
        keyed, keyed.columns, ahead=(~col("is_query")).cast("long")
    )
    positions = transform(
        sort_array(collect_list("ahead")),
        lambda offset, curve: offset - curve.cast("long") * candidates,
    )
    point_positions = ordered.groupBy("id", "is_query").agg(positions.alias("places"))
    return points.join(point_positions, ["id", "is_query"])


def _score_rank_window(query_col: str):
    return Window.partitionBy(query_col).orderBy(desc("score"), "id")


def _merge(matches: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` distinct matches per query. Each task applies the limit locally first."""
    ranked = matches.withColumn("rank", dense_rank().over(_score_rank_window("node")))
    return ranked.filter(col("rank") <= k).drop("rank").distinct()


def _top_k_matches(queries, candidates, k: int, dimension: int) -> pa.Table:
    """Return the top ``k`` matches in a batch of candidates for each query in a batch.

    Matrix multiplication may round identical pairs differently, so it is only used to shortlist.
    Scores are then recomputed per pair, so that a pair gets the same score in every window.
    """
    query_ids = queries["id"].to_numpy()
    ids = candidates["id"].to_numpy()
    candidate_matrix = to_matrix(candidates["vector"], dimension)
    matches = [(query_ids[:0], ids[:0], np.zeros(0))]
    for chunk in slice_by_weight(
        np.full(len(queries) if len(ids) else 0, len(ids) + dimension), MAX_CELLS
    ):
        query_matrix = to_matrix(queries["vector"][chunk], dimension)
        approx_scores = query_matrix @ candidate_matrix.T
        kth_index = max(len(ids) - k, 0)
        tolerance = (
            1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(candidate_matrix).max()
        )
        threshold = (
            np.partition(approx_scores, kth_index, axis=1)[:, kth_index] - tolerance
        )
        row, column = np.nonzero(~(approx_scores < threshold[:, None]))
        scores = np.concatenate(
            [
                (query_matrix[row[pairs]] * candidate_matrix[column[pairs]]).sum(axis=1)
                for pairs in slice_by_weight(
                    np.full(len(row), dimension), MAX_CELLS >> 4
                )
            ]
        )
        starts, counts = find_runs(row)
        top_k = np.lexsort((ids[column], -scores, row))[
            concat_ranges(starts, np.minimum(counts, k))
        ]
        matches.append(
            (query_ids[chunk][row[top_k]], ids[column[top_k]], scores[top_k])
        )
    return pa.table(
        [np.concatenate(arrays) for arrays in zip(*matches)], ["node", "id", "score"]
    )
