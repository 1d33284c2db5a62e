"""From raw documents to training tokens: filter, deduplicate twice, mix and encode.

    spark-submit corpus_pipeline.py --tables corpus --output tokens

Each stage reads the previous stage's output and is materialised as Parquet before the next one
starts, so losing an executor never forces more than one stage to be recomputed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.llm import queries
from rotorwatch.llm.jaccard import drop_near_duplicates
from rotorwatch.llm.lines import drop_repeated_lines
from rotorwatch.session import create_spark_session
from rotorwatch.workspace import materialise_step

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the batch size if unset; Spark holds several off-heap copies of each 64 MB batch."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on their ``labels``.

    Null and empty texts are scored like any other. If there are no labels, all documents are kept.
    """
    _set_default_arrow_batch_size(spark)
    return docs.filter(
        queries.fit_corpus_quality_model(docs, sf_dir).score() >= queries.MIN_QUALITY
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and drop documents that become empty.

    ``n_chars`` is recomputed. Texts that were already null or blank pass through unchanged.
    """
    length = F.length("text").cast("long")
    return drop_repeated_lines(docs).withColumn("n_chars", length)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the smallest id per cluster and all texts with no words."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the source mix in training order, sampling each document zero to three times.

    A null source is treated as its own source. Texts with no words are never sampled.
    """
    return queries.plan_corpus_mix(docs).apply(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids and digests of the ids and decoded text. Null text produces no tokens."""
    _set_default_arrow_batch_size(spark)
    return queries.with_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``. Empty input produces empty output."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise_step(spark, stage, spark, docs, sf_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder with documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the tokens")
    args = parser.parse_args()
    with create_spark_session() as spark:
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
