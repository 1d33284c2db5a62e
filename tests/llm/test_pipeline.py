from collections import Counter

import pytest

import corpus_pipeline
from rotorwatch.workspace import materialise
from tests.llm.corpora import generate_words, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"


def generate_page(seed: int, num_lines: int = 4) -> str:
    return "\n".join(
        " ".join(generate_words(100 * seed + line, 30)) for line in range(num_lines)
    )


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return each stage's output for 60 clean pages, 20 synthetic low-quality pages and edge cases."""
    texts = {i: generate_page(i) for i in range(60)}
    texts |= {i: generate_page(i).upper().replace(" ", "### ") for i in range(60, 80)}
    texts |= {80: generate_page(1), 81: f"{generate_page(81)}\n{generate_page(2, 3)}"}
    texts |= {82: generate_page(3).replace("\n", " ") + " more"}
    texts |= {83: None, 84: "", 85: generate_page(85, 90), None: generate_page(86)}
    rows = [
        (i, text, None, [None, "a", "b"][(i or 0) % 3], None)
        for i, text in texts.items()
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(80)], LABELS_SCHEMA)
    labels.write.parquet(str(data_dir / "labels.parquet"))
    docs = input_df = with_clashing_columns(
        spark.createDataFrame(rows + rows[:1], DOCUMENTS_SCHEMA)
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialise(stage(spark, docs, str(data_dir)))
        results[name] = docs.collect()
    return results


def get_doc_ids(rows) -> set:
    return {row.doc_id for row in rows}


def test_quality_classifier_drops_only_low_quality_documents(outputs):
    assert get_doc_ids(outputs["quality_classifier"]) == {
        *range(60),
        *range(80, 86),
        None,
    }


def test_line_dedup_removes_repeated_passages_and_drops_emptied_documents(outputs):
    assert get_doc_ids(outputs["quality_classifier"]) - get_doc_ids(
        outputs["line_dedup"]
    ) == {80}
    [trimmed] = [row for row in outputs["line_dedup"] if row.doc_id == 81]
    assert (trimmed.text, trimmed.n_chars) == (
        generate_page(81),
        len(generate_page(81)),
    )


def test_jaccard_join_keeps_one_document_per_near_duplicate_pair(outputs):
    assert get_doc_ids(outputs["line_dedup"]) - get_doc_ids(
        outputs["ngram_jaccard_join"]
    ) == {82}


def test_source_mixing_upsamples_some_documents_and_drops_others(outputs):
    occurrences = Counter(
        row.doc_id for row in outputs["source_mixing"] if row.doc_id != 0
    )
    assert occurrences.keys() < get_doc_ids(outputs["ngram_jaccard_join"]) - {83, 84}
    assert 1 < max(occurrences.values()) <= 3


def test_every_mixed_row_is_encoded(outputs):
    mixed = outputs["source_mixing"]
    encoded = outputs["bpe_encoding"]
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("labels", LABELS_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
