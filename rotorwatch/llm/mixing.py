"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
source's cumulative token count, including that document, divided by the source's weight. All queues
are sorted together by finish time and truncated at the token budget. Every prefix of the mix thus
keeps the sources in proportion, and an exhausted source's share is redistributed to the others.

Both orderings are range-partitioned sorts of ids and sizes, so no source is collected in one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from rotorwatch.functions.measures import is_finite
from rotorwatch.functions.names import quoted
from rotorwatch.llm.ordering import (
    get_shuffle_partitions,
    with_row_index,
    with_prefix_sums,
)
from rotorwatch.operators.skew import skew_join
from rotorwatch.validation import require_columns, require_positive
from rotorwatch.workspace import checkpoint, materialise, materialise_step


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0))


def _source_join_key() -> Column:
    """Build a null-safe join key for ``source`` that sorts nulls last."""
    return struct(col("source").isNull().alias("unnamed"), "source").alias("queue")


def _item_struct(size: Column) -> Column:
    tokens = greatest(size.cast("long"), lit(0))
    return struct("doc_id", "source", tokens.alias("size")).alias("item")


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    ranked = with_row_index(documents.select(_source_join_key()).distinct(), ["queue"])
    weight = lit([float(w) for w in weights])[
        (col("position") % len(weights)).cast("int")
    ]
    return ranked.select("queue.source", weight.alias("weight"))


@dataclass(frozen=True)
class MixPlan:
    """A materialised plan returned by :func:`plan_mix`."""

    size: Column
    budget: int
    items: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def taken(self) -> DataFrame:
        """Return one row per input row, with the number of tokens it contributes to the mix.

        The columns are ``doc_id``, ``size``, the source's ``source_size`` and ``target``,
        ``taken`` (tokens sampled across all epochs), and ``source``.
        """
        epoch_counts = self.schedule.groupBy("item").agg(count("*").alias("epochs"))
        return (
            skew_join(self.items, self.targets, "queue")
            .join(epoch_counts, "item", "left")
            .withColumn("copy", explode(sequence(lit(1), "copies")))
            .select(
                "item.doc_id",
                "item.size",
                "source_size",
                "target",
                (col("item.size") * coalesce("epochs", lit(0))).alias("taken"),
                "item.source",
            )
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the documents in training order, with one row per scheduled occurrence.

        The columns are unchanged. Partitions hold consecutive ranges of the mix with equal token
        counts. The boundaries are known up front, which avoids a sampling pass over the texts.
        """
        num_partitions = get_shuffle_partitions(documents.sparkSession)
        partition_id = floor(col("start") / max(self.budget, 1) * num_partitions).cast(
            "int"
        )
        keyed_documents = documents.select(
            _item_struct(self.size),
            struct(*map(quoted, documents.columns)).alias("row"),
        )
        return (
            skew_join(keyed_documents, self.schedule, "item")
            .repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("start")
            .select("row.*")
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of at most ``budget`` tokens, using each document at most ``max_epochs`` times.

    ``weights`` has ``source`` and ``weight`` columns; null is a valid source. ``size`` is a
    document's token count and defaults to its word count. The budget defaults to the corpus size.
    A source's target is its weighted share of the budget, capped at ``max_epochs`` times its size;
    any excess is redistributed to the other sources. Documents are never split, so a source can
    miss its target by about one document.

    Sources without a positive, finite weight and documents without tokens are excluded. Rows with
    the same id, source and size (null-safe) are all counted and scheduled together. Ties in finish
    time go to the source that is exhausted first, then by name. The plan depends on ``seed`` but
    not on row order or partitioning. Empty input produces an empty mix.
    """
    require_columns(documents, ["doc_id", "source"])
    require_columns(weights, ["source", "weight"])
    require_positive("max_epochs", max_epochs)
    if budget is not None:
        require_positive("budget", budget)
    size = word_count() if size is None else size
    items = materialise(
        documents.groupBy(_item_struct(size))
        .agg(count("*").alias("copies"))
        .select("*", "item.source", (col("copies") * col("item.size")).alias("tokens"))
        .select("item", "copies", "tokens", _source_join_key())
    )
    sources = _join_source_weights(items, weights)
    is_served = col("weight").isNotNull() & (col("source_size") > 0)
    corpus_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum(when(is_served, col("weight")))
    ).first()
    budget = budget or corpus_size or 0

    served = checkpoint(
        with_prefix_sums(
            sources.filter(is_served).withColumn(
                "dry_at", col("source_size") / col("weight")
            ),
            ["dry_at", "queue"],
            queue_start=col("source_size") * max_epochs,
            weight_before=col("weight"),
        )
    )
    # For each source, assume exactly the preceding ones are exhausted and the rest share the
    # remaining budget. A wrong assumption underestimates the end time, so the maximum is correct.
    remaining_weight = greatest("weight", lit(total_weight) - col("weight_before"))
    end_time = (
        served.agg(F.max((budget - col("queue_start")) / remaining_weight)).first()[0]
        or 0.0
    )
    share = end_time * coalesce("weight", lit(0.0))
    targets = sources.withColumn(
        "target", least(col("source_size") * max_epochs, share)
    )
    schedule = materialise_step(
        documents.sparkSession, _schedule_items, items, served, budget, max_epochs, seed
    )
    return MixPlan(size, budget, items, targets, schedule)


def _join_source_weights(items: DataFrame, weights: DataFrame) -> DataFrame:
    valid_weights = weights.select(
        _source_join_key(), col("weight").cast("double")
    ).filter(is_finite("weight") & (col("weight") > 0))
    source_sizes = items.groupBy("queue").agg(F.sum("tokens").alias("source_size"))
    max_weights = valid_weights.groupBy("queue").agg(F.max("weight").alias("weight"))
    return checkpoint(source_sizes.join(max_weights, "queue", "left"))


def _schedule_items(
    items: DataFrame, served: DataFrame, budget: int, epochs: int, seed: int
) -> DataFrame:
    """Return each occurrence of an ``item`` in the mix, with its token offset as ``start``."""
    queued = (
        skew_join(items.filter(col("tokens") > 0), served, "queue")
        .withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "item"))
        .select("queue_start", "epoch", "lot", "item", "tokens", "weight")
    )
    tokens = col("tokens")
    offsets = with_prefix_sums(
        queued, ["queue_start", "epoch", "lot", "item"], ahead=tokens
    )
    finish_time = (col("ahead") - col("queue_start") + tokens) / col("weight")
    with_finish_time = offsets.select(
        finish_time.alias("finish_time"), "ahead", "item", "tokens"
    )
    merged = with_prefix_sums(with_finish_time, ["finish_time", "ahead"], start=tokens)
    return merged.filter(col("start") + tokens <= budget).select("item", "start")
