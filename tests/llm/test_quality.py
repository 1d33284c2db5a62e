import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from rotorwatch.llm.quality import QualityModel, fit_quality_model
from rotorwatch.llm.queries import (
    fit_corpus_quality_model,
    is_held_out,
    quality_scores,
    read_table,
)
from tests.llm.corpora import generate_words, with_clashing_columns

TEXTS = "doc_id long, text string"
LABELS = "doc_id long, quality int"


def good(seed: int, words: int = 150) -> str:
    return " ".join(generate_words(seed, words))


def bad(seed: int, words: int = 150) -> str:
    """Generate synthetic, deliberately corrupted text."""
    return "$$$ ".join(generate_words(seed, words)).upper()


def scores(spark, model: QualityModel, texts: list) -> list[float]:
    scored_df = spark.createDataFrame(enumerate(texts), TEXTS).select(
        "doc_id", model.score()
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def model(crowded_spark):
    rows = [(i, (bad, good)[i % 4 > 0](i)) for i in range(200)]
    rows += [*rows[:5], (None, "stray"), (200, None), (201, ""), (202, good(0, 50_000))]
    labels = [(i, int(i % 4 > 0)) for i in range(210)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 1),
    ]
    documents = with_clashing_columns(crowded_spark.createDataFrame(rows, TEXTS))
    return fit_quality_model(
        documents, crowded_spark.createDataFrame(labels, LABELS), 60
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, small_fleet):
    rows = quality_scores(spark, small_fleet).collect()
    assert len(rows) == read_table(spark, small_fleet, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    labels = dict(
        read_table(spark, small_fleet, "labels").select("doc_id", "quality").collect()
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    label, score, predicted = np.array(
        [(labels[r.doc_id], r.score, r.predicted) for r in held_out]
    ).T
    assert predicted[label == 1].mean() >= 0.97 and predicted[label == 0].mean() <= 0.2
    assert np.mean((score - label) ** 2) < 0.03


def test_held_out_labels_do_not_leak_into_training(spark, tiny_fleet, tmp_path):
    flipped = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels = read_table(spark, tiny_fleet, "labels").withColumn("quality", flipped)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    documents = read_table(spark, tiny_fleet, "documents")
    refitted = fit_corpus_quality_model(documents.repartition(3), str(tmp_path))
    assert refitted == fit_corpus_quality_model(documents, tiny_fleet)


def test_score_uses_full_text(spark, model):
    texts = [
        good(500),
        bad(500),
        good(501, 40_000),
        good(502, 2_000) + bad(502, 40_000),
    ]
    assert [round(score) for score in scores(spark, model, texts)] == [1, 0, 1, 0]


def test_null_and_empty_texts_have_equal_scores(spark, model):
    null_score, empty_score = scores(spark, model, [None, ""])
    assert 0 < null_score == empty_score < 1
    assert scores(spark, model, []) == []


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    assert QualityModel.load(spark, str(tmp_path / "model.json")) == model
    with pytest.raises(FileNotFoundError):
        QualityModel.load(spark, str(tmp_path / "absent.json"))


@pytest.mark.parametrize("labels, share", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_smoothed_class_prior_with_too_few_labels(spark, labels, share):
    documents = spark.createDataFrame([(0, good(0)), (1, good(1))], TEXTS)
    constant_model = fit_quality_model(documents, spark.createDataFrame(labels, LABELS))
    assert scores(spark, constant_model, [good(2), bad(2)]) == pytest.approx(
        [share, share]
    )


def test_fits_model_when_all_examples_are_below_minimum_length(spark):
    documents = spark.createDataFrame(
        enumerate(["#" * 9, "plain words here"] * 2), TEXTS
    )
    fitted_model = fit_quality_model(
        documents, spark.createDataFrame(enumerate([0, 1] * 2), LABELS)
    )
    bad_score, good_score = scores(spark, fitted_model, ["#" * 9, "plain words here"])
    assert bad_score < good_score
