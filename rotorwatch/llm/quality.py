"""Compression-based text quality classifier, trained on good and bad examples.

One zstandard dictionary is trained per class. A text's margin is the number of bytes the good
dictionary saves over the bad one, per byte of text. A logistic regression fitted on held-out
examples maps the margin to the probability that the text is good. Scoring needs no shuffle.
"""

import base64
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    octet_length,
    sequence,
    substring,
    transform,
    xxhash64,
)

from rotorwatch.operators.skew import join_lookup
from rotorwatch.sources.files import HadoopFileSystem
from rotorwatch.validation import require_columns, require_positive
from rotorwatch.workspace import checkpoint, materialise, scratch_scope

EXAMPLES_PER_LABEL = 2_000
DICTIONARY_BYTES = 64 << 10
# Compress in chunks, or a long text would match its own earlier content instead of the dictionary.
CHUNK_BYTES = 1_024
# Smooth each margin with this many bytes at the mean margin, so one byte cannot skew a short text.
PRIOR_BYTES = 64
_COMPRESSION_LEVEL = 3
_L2_PENALTY = 0.02
_EXCERPTS, _EXCERPT_BYTES = 8, 512


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries and the logistic calibration of their margin."""

    good: bytes = b""
    bad: bytes = b""
    usual_margin: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is good.

        Null or empty texts fall back to the prior, the mean margin stored in ``usual_margin``.
        """
        savings = (
            _bytes_saved(text, self.good, self.bad) + self.usual_margin * PRIOR_BYTES
        )
        margin = savings / (_byte_count(text) + PRIOR_BYTES)
        return 1 / (1 + exp(-(self.slope * margin + self.intercept)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        encoded = {
            name: base64.b64encode(getattr(self, name)).decode()
            for name in ("good", "bad")
        }
        HadoopFileSystem(spark).write_json(path, asdict(self) | encoded)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by :meth:`save`."""
        if (fields := HadoopFileSystem(spark).read_json(path)) is None:
            raise FileNotFoundError(f"no quality model at {path}")
        return cls(
            **fields
            | {name: base64.b64decode(fields[name]) for name in ("good", "bad")}
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_label: int = EXAMPLES_PER_LABEL,
) -> QualityModel:
    """Fit a model on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    At most ``examples_per_label`` documents per class are sampled by id hash. Half of them each
    contribute up to 4 kB of evenly spaced excerpts to their class's dictionary. The rest are scored
    in full for calibration, weighted to match the class distribution of all labels.

    Other labels, null ids and empty texts are not used as examples. Ids are deduplicated, keeping
    the minimum label and the maximum text. If either class has fewer than two examples, every text
    scores the smoothed fraction of good labels, which is 0.5 when there are no labels.
    """
    require_columns(documents, ["doc_id", "text"])
    require_columns(labels, ["doc_id", "quality"])
    require_positive("examples_per_label", examples_per_label)
    doc_labels = _get_document_labels(documents, labels)
    label_counts = {0: 0, 1: 0} | dict(doc_labels.groupBy("quality").count().collect())
    with scratch_scope():
        examples = _sample_training_examples(documents, doc_labels, examples_per_label)
        sampled = sorted(
            examples.select(xxhash64("doc_id"), "quality", _excerpts()).collect()
        )
        bad, good = (
            [row for row in sampled if row.quality == label] for label in (0, 1)
        )
        if min(len(bad), len(good)) < 2:
            return QualityModel(
                intercept=math.log((label_counts[1] + 1) / (label_counts[0] + 1))
            )
        dictionaries = [
            _train_dictionary(
                [bytes(excerpt) for row in rows[::2] for excerpt in row.excerpts]
            )
            for rows in (good, bad)
        ]
        size_cols = _bytes_saved("text", *dictionaries), _byte_count("text")
        scored = examples.select(xxhash64("doc_id"), "quality", *size_cols).collect()

    held_out = {row[0] for rows in (good, bad) for row in rows[1::2]}
    is_good, savings, size = np.array(
        [row[1:] for row in sorted(scored) if row[0] in held_out]
    ).T
    weights = (np.array([label_counts[0], label_counts[1]]) / np.bincount(is_good))[
        is_good
    ]
    mean_margin = float(np.average(savings / size, weights=weights))
    margins = (savings + mean_margin * PRIOR_BYTES) / (size + PRIOR_BYTES)
    return QualityModel(
        *dictionaries, mean_margin, *_fit_logistic_regression(margins, is_good, weights)
    )


def _get_document_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the minimum valid label for each labelled id in ``documents``."""
    valid = labels.filter(col("quality").isin(0, 1))
    min_labels = valid.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    return checkpoint(min_labels.join(documents.select("doc_id").distinct(), "doc_id"))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    bad, good = (
        labels.filter(col("quality") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_label)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", "text").filter(col("text") != "")
    sampled = join_lookup(texts, bad.union(good), "doc_id")
    return materialise(
        sampled.groupBy("doc_id", "quality").agg(F.max("text").alias("text"))
    )


def _excerpts() -> Column:
    size = octet_length("text")
    step = greatest(ceil(size / _EXCERPTS).cast("int"), lit(_EXCERPT_BYTES))
    return transform(
        sequence(lit(1), size, step),
        lambda start: substring(col("text").cast("binary"), start, _EXCERPT_BYTES),
    ).alias("excerpts")


def _train_dictionary(samples: Sequence[bytes]) -> bytes:
    """Train a dictionary smaller than its samples, so it also learns their byte frequencies."""
    size = min(DICTIONARY_BYTES, max(sum(map(len, samples)) // 2, 512))
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train on; fall back to a zstandard raw content dictionary.
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _byte_count(text: Column | str) -> Column:
    return coalesce(octet_length(text), lit(0))


def _bytes_saved(text: Column | str, good_dict: bytes, bad_dict: bytes) -> Column:
    """Return the compressed size using ``bad_dict`` minus the size using ``good_dict``."""

    @arrow_udf("long")
    def bytes_saved(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress_good, compress_bad = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dict_data),
                write_dict_id=False,
            ).compress
            for dict_data in (good_dict, bad_dict)
        )

        def compute_savings(data: bytes) -> int:
            chunks = (
                data[pos : pos + CHUNK_BYTES]
                for pos in range(0, len(data), CHUNK_BYTES)
            )
            return sum(
                len(compress_bad(chunk)) - len(compress_good(chunk)) for chunk in chunks
            )

        for texts in batches:
            yield pa.array(
                [compute_savings(value.as_py() or b"") for value in texts], pa.int64()
            )

    return bytes_saved((col(text) if isinstance(text, str) else text).cast("binary"))


def _fit_logistic_regression(
    margins: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Return the fitted slope and intercept. A weak L2 penalty bounds them on separable data."""
    mean, scale = margins.mean(), margins.std() or 1.0
    features = np.column_stack([(margins - mean) / scale, np.ones(len(margins))])
    weights = weights / weights.mean()

    def loss(coef: np.ndarray) -> float:
        logits = features @ coef
        return (
            weights @ (np.logaddexp(0, logits) - is_good * logits)
            + _L2_PENALTY * coef @ coef / 2
        )

    coef = np.zeros(2)
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ coef))
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + _L2_PENALTY * np.eye(2)
        neg_gradient = features.T @ (weights * (is_good - probs)) - _L2_PENALTY * coef
        step = np.linalg.solve(hessian, neg_gradient)
        coef = min((coef + step / 2**halvings for halvings in range(10)), key=loss)
    return [float(coef[0] / scale), float(coef[1] - coef[0] * mean / scale)]
