import duckdb
import numpy as np
import pytest

from rotorwatch.llm.grid_join import (
    Grid,
    find_candidate_block_pairs,
    in_grid_order,
    link_similar_vectors,
)
from rotorwatch.llm.queries import embedding_groups
from rotorwatch.llm.statements import EMBEDDING_GROUPS_SQL
from rotorwatch.llm.vectors import compute_vector_stats
from tests.llm.corpora import (
    EMBEDDINGS_SCHEMA,
    INF,
    NAN,
    find_connected_components,
    with_clashing_columns,
)

INVALID_VECTORS = [
    None,
    [0.0] * 5,
    [0.0] * 5,
    [1.0, None, 0.0, 0.0, 0.0],
    [NAN] * 5,
    [INF] * 5,
]


def generate_vectors(count: int, dimension: int) -> np.ndarray:
    return (
        np.random.default_rng(count).normal(size=(count, dimension)).astype(np.float32)
    )


@pytest.mark.parametrize("block_rows", [150, 1500])
def test_links_match_brute_force_for_any_block_size(spark, block_rows):
    matrix = generate_vectors(2400, 3)
    matrix[:400] = matrix[0] + 0.02 * matrix[400:800]
    matrix[400:800] = matrix[400]
    unit_vectors = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.998
    roots = find_connected_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    embeddings_df = spark.createDataFrame(enumerate(matrix.tolist()), EMBEDDINGS_SCHEMA)
    assert sorted(link_similar_vectors(embeddings_df, 0.998, block_rows).collect()) == [
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in roots.items()
    ]


def test_prunes_most_block_pairs_for_dispersed_vectors(spark):
    rows = enumerate((generate_vectors(2000, 2) @ generate_vectors(2, 16)).tolist())
    vectors_df = spark.createDataFrame(rows, "id long, vector array<float>")
    grid = Grid.over(compute_vector_stats(vectors_df), 0.999)
    assert (
        40
        <= find_candidate_block_pairs(
            in_grid_order(vectors_df, grid, 50), grid, 40
        ).count()
        < 40 * 41 / 2 / 3
    )


def test_query_matches_reference_sql(spark, tmp_path):
    rows = enumerate(
        [
            *generate_vectors(150, 5).tolist(),
            *generate_vectors(150, 5)[:9].tolist(),
            *INVALID_VECTORS,
        ]
    )
    spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    conn = duckdb.connect()
    conn.execute(
        f"CREATE VIEW embeddings AS FROM '{tmp_path}/embeddings.parquet/*.parquet'"
    )
    expected = sorted(conn.execute(EMBEDDING_GROUPS_SQL).fetchall())
    assert sorted(embedding_groups(spark, str(tmp_path)).collect()) == expected
    assert sum(not is_kept for *_, is_kept in expected) > 9


def test_edge_case_rows_and_threshold_boundary(crowded_spark):
    rows = [
        (5, [1.0]),
        (5, [1.0]),
        (6, [19.0, 5.0, 3.0, 2.0, 1.0]),
        (7, [19.0, -5.0, -3.0, -2.0, -1.001]),
        (8, [0.0, 1e-30]),
        (9, [0.0, 1e30]),
        (9, None),
        (10, []),
        (None, [1.0]),
    ]
    embeddings_df = with_clashing_columns(
        crowded_spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    )
    assert sorted(link_similar_vectors(embeddings_df).collect()) == [
        (5, 1, 5, True),
        (6, 1, 5, False),
        (7, 0, 7, True),
        (8, 1, 8, True),
        (9, 1, 8, False),
        (10, 0, 10, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        link_similar_vectors(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).collect()
        == []
    )
