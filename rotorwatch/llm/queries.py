"""Queries that run each operator with its production settings on a directory of corpus tables.

The directory contains these tables as ``<name>.parquet``: ``documents`` (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``), ``labels`` for a subset of documents (``doc_id``, ``quality``),
``embeddings`` (``vec_id``, ``embedding``) and ``pages`` (``page_id``, ``url``).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, crc32, lit, log, sha2

from rotorwatch.llm.bpe import Tokenizer, encode
from rotorwatch.llm.grid_join import link_similar_vectors
from rotorwatch.llm.jaccard import link_similar_texts
from rotorwatch.llm.licenses import scan_licenses
from rotorwatch.llm.lines import remove_repeated_lines
from rotorwatch.llm.mixing import MixPlan, assign_round_robin_weights, plan_mix
from rotorwatch.llm.neighbours import find_nearest_neighbours
from rotorwatch.llm.quality import QualityModel, fit_quality_model
from rotorwatch.llm.sharding import assign_shards, categorical_coordinate, stored_size
from rotorwatch.llm.urls import classify_urls, match_list, mine_rules
from rotorwatch.sources.dataset import repartition_small_table
from rotorwatch.sources.files import join_path

QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20
NUM_FOLDS = 5
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 40
TOKENIZER_FILE = "word_bpe_49k.json"
URL_LIST = """
    SELECT * FROM VALUES
        ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'),
        ('com', '/de/', 'block')
    AS listed (host, path, verdict)
"""


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(join_path(sf_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents, repartitioning so that even a single small file uses all cores."""
    return repartition_small_table(
        read_table(spark, sf_dir, "documents"), rows_per_stripe=64
    )


def is_held_out() -> Column:
    """Flag one in five documents as held out from training, for evaluating the classifier."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def fit_corpus_quality_model(documents: DataFrame, sf_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents that are not held out."""
    labels = read_table(documents.sparkSession, sf_dir, "labels")
    return fit_quality_model(documents, labels.filter(~is_held_out()))


def plan_corpus_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix with the corpus word count as budget and round-robin source weights 1, 2 and 3."""
    return plan_mix(documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS))


def with_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, digests of the ids and decoded text, and ``token_ids``.

    The vocabulary is read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(vocab_dir, TOKENIZER_FILE))
    serialised_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encode(
        documents.select("doc_id", "text"), tokenizer, with_decoded=True
    ).select(
        "doc_id",
        array_size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialised_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 embeddings by inner product for every twentieth id."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return find_nearest_neighbours(embeddings, queries, NUM_NEIGHBOURS)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being good and whether it meets ``MIN_QUALITY``."""
    model = fit_corpus_quality_model(read_table(spark, sf_dir, "documents"), sf_dir)
    return (
        read_documents(spark, sf_dir)
        .select("doc_id", is_held_out().alias("held_out"), model.score().alias("score"))
        .withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count in the mix, with its source's size and target."""
    return plan_corpus_mix(read_table(spark, sf_dir, "documents")).taken()


def stated_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the location and text of each match."""
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id", "licenses", "findings"
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's links, group and keep flag at a cosine similarity of 0.95."""
    return link_similar_vectors(read_table(spark, sf_dir, "embeddings"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity of 0.8 on five-word shingles."""
    return link_similar_texts(read_documents(spark, sf_dir))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page using the allow/block list or rules mined from the pages it matches."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    url_list = spark.sql(URL_LIST)
    return classify_urls(pages, url_list, mine_rules(match_list(pages, url_list))).drop(
        "url"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line sequences from each document and report removed spans."""
    return remove_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return with_tokens(read_documents(spark, sf_dir)).drop("token_ids")


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal byte size, split by length, language and source."""
    dimensions = [
        log(stored_size()),
        categorical_coordinate("lang"),
        categorical_coordinate("source"),
    ]
    return assign_shards(
        read_table(spark, sf_dir, "documents"), dimensions, NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
