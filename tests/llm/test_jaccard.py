import itertools
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rotorwatch.llm import jaccard
from rotorwatch.llm.jaccard import drop_near_duplicates, link_similar_texts
from rotorwatch.llm.linking import UnionFind
from rotorwatch.llm.queries import near_duplicate_groups
from rotorwatch.llm.shingles import compute_shingle_sets
from rotorwatch.llm.sparse_product import count_overlaps
from rotorwatch.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    generate_words,
    find_connected_components,
    with_clashing_columns,
)

TEXTS_SCHEMA = "doc_id long, text string"


def get_shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def generate_varied_texts() -> dict[int, str | None]:
    """Generate clusters that straddle the similarity threshold, a long chain, and edge cases."""
    rng, texts = random.Random(3), []
    for cluster in range(5):
        for member in range(16):
            words = generate_words(cluster, 70 + 20 * cluster)[rng.randrange(8) :]
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"typo{member % 5}"
            texts.append(" ".join(words + generate_words(99, 10) * (member % 2)))
    texts += [
        " ".join(generate_words(50, 300)[start : start + 94])
        for start in range(0, 200, 10)
    ]
    texts += [" ".join(generate_words(51, length)) for length in (104, 84, 67)]
    texts += [
        " ".join(generate_words(52, 30_000)),
        " ".join(generate_words(52, 29_000)),
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \t\n",
        "A b",
        "a\x0bB ",
        "a b c",
        "É",
        "é",
        "a\xa0b",
    ]
    texts += ["la " * 9, "la " * 5, "la " * 4] + ["one and the same short text"] * 30
    rng.shuffle(texts)
    return dict(enumerate(texts, -20))


@pytest.fixture(scope="module")
def expected():
    shingle_sets = {
        doc_id: get_shingles(text) for doc_id, text in generate_varied_texts().items()
    }
    edges = [
        (a, b)
        for (a, x), (b, y) in itertools.combinations(shingle_sets.items(), 2)
        if x and 100 * len(x & y) >= 80 * (len(x) + len(y) - len(x & y))
    ]
    roots = find_connected_components(shingle_sets, edges)
    degrees = Counter(itertools.chain(*edges))
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé \n\x0b\x1c\x85\0", max_size=30),
        min_size=2,
        max_size=6,
    )
)
def test_hashing_preserves_shingle_overlap(texts):
    hashes, sizes = compute_shingle_sets(pa.array(texts, pa.string()), 5)
    hash_sets = [
        set(doc_hashes) for doc_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
    ]
    for a, b in itertools.product(range(len(texts)), repeat=2):
        assert len(hash_sets[a] & hash_sets[b]) == len(
            get_shingles(texts[a]) & get_shingles(texts[b])
        )


@pytest.mark.parametrize(
    "left, right", [(range(90), range(90)), (range(40), range(40, 90))]
)
def test_count_overlaps_handles_sparse_and_dense_columns(left, right):
    matrix = (
        np.random.default_rng(0).random((90, 1500)) < np.linspace(0, 0.6, 1500) ** 2
    )
    counts = count_overlaps(np.nonzero(matrix)[1], matrix.sum(axis=1), left, right)
    assert (counts == matrix[left].astype(int) @ matrix[right].T).all()


@given(
    st.sets(
        st.tuples(st.integers(0, 11), st.integers(0, 11)).filter(lambda p: p[0] < p[1])
    )
)
def test_union_find_tracks_connected_components(edges):
    union_find = UnionFind(np.arange(12)[::-1].copy(), np.ones(12, int))
    for batch in np.array_split(np.array(list(edges), int).reshape(-1, 2), 2):
        union_find.link(*batch.T)
    roots = find_connected_components(range(12), [(11 - a, 11 - b) for a, b in edges])
    rows = union_find.table().to_pylist()
    assert all(row["root"] == roots[row["node"]] for row in rows)
    assert sum(row["links"] for row in rows) == 2 * len(edges)


def test_components_match_brute_force_with_small_blocks_and_hot_shingles(
    crowded_spark, expected
):
    documents_df = crowded_spark.createDataFrame(
        generate_varied_texts().items(), TEXTS_SCHEMA
    )
    result_df = link_similar_texts(documents_df, block_rows=4)
    assert sorted(result_df.collect()) == [row[:3] for row in expected]


def test_link_counts_match_brute_force(spark, expected):
    documents_df = spark.createDataFrame(generate_varied_texts().items(), TEXTS_SCHEMA)
    result_df = link_similar_texts(documents_df, count_links=True, block_rows=7)
    assert sorted(result_df.collect()) == expected


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    words = generate_words(1, 200)
    texts = [" ".join([*words, f"own{i}"]) for i in range(600)]
    captured_dfs = []
    original_connect = jaccard.connect
    monkeypatch.setattr(
        jaccard, "connect", lambda df: captured_dfs.append(df) or original_connect(df)
    )
    components_df = link_similar_texts(
        spark.createDataFrame(enumerate(texts), TEXTS_SCHEMA), block_rows=20
    )
    assert {row.component_id for row in components_df.collect()} == {0}
    [forests_df] = captured_dfs
    assert sum(row.links for row in forests_df.collect()) < 600 * 25


def test_query_matches_reference_sql(spark, small_fleet):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{small_fleet}/documents.parquet'")
    expected_rows = sorted(conn.execute(NEAR_DUPLICATE_GROUPS_SQL).fetchall())
    assert sorted(near_duplicate_groups(spark, small_fleet).collect()) == expected_rows


def test_deduplication_handles_null_ids_duplicate_ids_and_clashing_columns(spark):
    long_text = " ".join(generate_words(1, 40))
    short_text = " ".join(generate_words(2, 9))
    rows = [
        (None, long_text),
        (1, long_text),
        (1, long_text),
        (1, short_text),
        (2, long_text + " end"),
        (3, short_text),
    ]
    documents_df = with_clashing_columns(spark.createDataFrame(rows, TEXTS_SCHEMA))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(rows[:4] + rows[5:])
    assert_clashing_columns_preserved(deduplicated_df.first())


def test_empty_input_returns_no_rows(spark):
    assert link_similar_texts(spark.createDataFrame([], TEXTS_SCHEMA)).collect() == []
