import itertools

import numpy as np
import pytest

from rotorwatch.llm.hilbert import hilbert_keys
from rotorwatch.llm.neighbours import CurveIndex, find_nearest_neighbours
from rotorwatch.llm.queries import embedding_neighbours, read_table
from tests.llm.corpora import EMBEDDINGS_SCHEMA, INF, NAN, with_clashing_columns


def find_neighbours_brute_force(
    vectors: dict, query_id: int, k: int
) -> list[tuple[int, float]]:
    scores = [
        (i, float(np.dot(vectors[query_id], v)))
        for i, v in vectors.items()
        if i != query_id
    ]
    return sorted(scores, key=lambda pair: (-pair[1], pair[0]))[:k]


def group_by_query(result_df) -> dict[int, list[tuple[int, float]]]:
    neighbours = {}
    for row in sorted(result_df.collect()):
        neighbours.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_and_exact_scores_on_sample_embeddings(spark, small_fleet):
    rows = read_table(spark, small_fleet, "embeddings").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    actual = group_by_query(embedding_neighbours(spark, small_fleet))
    assert sorted(actual) == [vec_id for vec_id in sorted(vectors) if vec_id % 20 == 0]
    hits = 0
    for query_id, matches in actual.items():
        assert len(matches) == 20 and matches == sorted(
            matches, key=lambda pair: -pair[1]
        )
        assert dict(matches) == pytest.approx(
            {i: vectors[i] @ vectors[query_id] for i, _ in matches}
        )
        hits += len(
            dict(matches).keys()
            & dict(find_neighbours_brute_force(vectors, query_id, 20)).keys()
        )
    assert hits >= 0.9 * 20 * len(actual)


def test_low_rank_embeddings_achieve_high_recall_with_small_search_window(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6000, 4)) @ rng.normal(size=(4, 32))
    vectors = dict(enumerate(matrix / np.linalg.norm(matrix, axis=1, keepdims=True)))
    rows = [(False, i, v.tolist()) for i, v in vectors.items()]
    rows += [(True, i, v) for _, i, v in rows[::60]]
    points = spark.createDataFrame(
        rows, "is_query boolean, id long, vector array<double>"
    )
    index = CurveIndex.build(points, curves=8)
    search_radius = index.reach_for(11, 0.93, probes=40)
    actual = {(row.node, row.id) for row in index.search(11, search_radius).collect()}
    expected = {
        (q, i)
        for q in range(0, 6000, 60)
        for i, _ in find_neighbours_brute_force(vectors, q, 10)
    }
    assert search_radius < 60 and len(actual & expected) >= 0.9 * len(expected)


def test_handles_invalid_vectors_duplicates_and_ties(crowded_spark):
    valid = {i: [1.0, 0.0] for i in range(10, 50)} | {
        1: [3.0, 1.0],
        2: [-1.0, 2.0],
        3: [2.0, 0.0],
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [NAN, 1.0], [-INF, 1.0]]
    rows = [
        *valid.items(),
        *enumerate(invalid, 60),
        (None, [9.0, 9.0]),
        (1, [3.0, 1.0]),
    ]
    rows = [(3, [2.0]) if row[0] == 3 else row for row in rows] + [
        (2, [-5.0, 0.0]),
        (2, None),
    ]
    embeddings = with_clashing_columns(
        crowded_spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    )
    actual = group_by_query(
        find_nearest_neighbours(embeddings, embeddings, k=4, curves=2)
    )
    assert actual == {
        query_id: find_neighbours_brute_force(valid, query_id, 4) for query_id in valid
    }


@pytest.mark.parametrize("rows", [[], [(0, [1.0]), (1, [-2.0])]])
def test_handles_fewer_than_k_candidates(spark, rows):
    embeddings = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    expected = {0: [(1, -2.0)], 1: [(0, -2.0)]} if rows else {}
    assert (
        group_by_query(find_nearest_neighbours(embeddings, embeddings, curves=2))
        == expected
    )
