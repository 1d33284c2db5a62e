import random
from collections import Counter

import pytest

from rotorwatch.llm.mixing import assign_round_robin_weights, plan_mix
from rotorwatch.llm.queries import plan_corpus_mix, read_table, source_mix
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_preserved,
    with_clashing_columns,
)

WEIGHTS_SCHEMA = "source string, weight double"


def compute_redistributed_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                s: 3 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]
            }
        ):
            return capped | shares
        capped |= newly_capped


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "B", "", "\U0001f600", "\uff5e", "b"]
    documents = spark.createDataFrame(
        [(0, "", source) for source in sources], DOCUMENTS_SCHEMA
    )
    weights = dict(assign_round_robin_weights(documents, (1, 2, 3)).collect())
    assert weights == {"": 1, "B": 2, "b": 3, "\uff5e": 1, "\U0001f600": 2, None: 3}


def test_source_mix_query_meets_targets_and_is_deterministic(spark, small_fleet):
    documents = read_table(spark, small_fleet, "documents")
    word_counts = {
        row.doc_id: len(row.text.encode().split()) for row in documents.collect()
    }
    result_df = source_mix(spark, small_fleet)
    rows = sorted(result_df.collect())
    sizes = Counter()
    sampled = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled[row.source] += row.taken
    targets = compute_redistributed_targets(
        sizes, {s: n % 3 + 1 for n, s in enumerate(sorted(sizes))}
    )
    assert {row.doc_id: row.size for row in rows} == word_counts
    assert {row.source: row.source_size for row in rows} == sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(row.taken in range(0, 3 * row.size + 1, row.size) for row in rows)
    assert all(
        abs(sampled[source] - targets[source]) <= max(word_counts.values())
        for source in sizes
    )
    assert 0 <= sizes.total() - sampled.total() < max(word_counts.values())
    assert sorted(plan_corpus_mix(documents.repartition(5)).taken().collect()) == rows


def test_every_prefix_follows_weights_and_exhausted_source_share_is_redistributed(
    crowded_spark,
):
    rng = random.Random(0)
    sources = ["web"] * 400 + ["books"] * 150 + [None] * 10
    rows = [
        (i, "word " * rng.randint(1, 9), source) for i, source in enumerate(sources)
    ]
    documents = with_clashing_columns(
        crowded_spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    weights = crowded_spark.createDataFrame(
        [("web", 1.0), ("books", 3.0), (None, 4.0)], WEIGHTS_SCHEMA
    )
    mix = plan_mix(documents, weights)
    mixed_rows = mix.apply(documents).collect()
    cumulative_words = Counter()
    for row in mixed_rows:
        cumulative_words[row.source] += len(row.text.split())
        assert abs(cumulative_words["web"] - cumulative_words["books"] / 3) <= 9
    occurrences = Counter(row.doc_id for row in mixed_rows)
    assert {occurrences[doc_id] for doc_id in range(550, 560)} == {3}
    assert {occurrences[doc_id] for doc_id in range(400)} == {0, 1}
    assert all(
        row.taken == occurrences[row.doc_id] * row.size for row in mix.taken().collect()
    )
    assert_clashing_columns_preserved(mixed_rows[0])


def test_handles_edge_case_rows_and_budget_larger_than_corpus(spark):
    rows = [
        (1, "a\tb\x0bc", "x"),
        (1, "a\tb\x0bc", "x"),
        (None, "a\xa0b", "x"),
        (2, None, "x"),
    ]
    rows += [(3, " ", "mute"), (4, "w " * 50_000, "unweighted"), (5, "w", "broken")]
    weights = spark.createDataFrame(
        [("x", 0.1), ("mute", 1.0), ("broken", float("nan"))], WEIGHTS_SCHEMA
    )
    mix = plan_mix(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        weights,
        budget=10**6,
        max_epochs=2,
    )
    assert Counter(row[:5] for row in mix.taken().collect()) == Counter(
        [(1, 3, 7, 14.0, 6)] * 2
        + [(None, 1, 7, 14.0, 2), (2, 0, 7, 14.0, 0), (3, 0, 0, 0.0, 0)]
        + [(4, 50_000, 50_000, 0.0, 0), (5, 1, 1, 0.0, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_corpus_mix(spark.createDataFrame([], DOCUMENTS_SCHEMA)).taken().collect()
        == []
    )
