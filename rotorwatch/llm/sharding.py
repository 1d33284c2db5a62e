"""Split a corpus into size-balanced shards of similar documents, using a k-d tree over metadata.

Each leaf is a shard, and all nodes of a level are split at once. One range sort of the ids by node
and by each node's widest dimension, with a cumulative sum of bytes, gives every node's exact
weighted median. Ties are broken by hash, so a dominant source is split like any other.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    crc32,
    element_at,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)

from rotorwatch.functions.names import quoted
from rotorwatch.llm.ordering import with_row_index, with_prefix_sums
from rotorwatch.operators.skew import skew_join
from rotorwatch.validation import require_columns, require_positive
from rotorwatch.workspace import (
    checkpoint,
    materialise,
    materialise_step,
    scratch_scope,
)

ROW_OVERHEAD_BYTES = 16
# Duplicate texts are co-located as long as they take up at most this fraction of a shard.
GROUP_SHARE = 0.01


def categorical_coordinate(value: Column | str) -> Column:
    """Hash a categorical value, such as a language, to a numeric coordinate."""
    return xxhash64(value).cast("double")


def stored_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus the per-row overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def _manifest_entry_columns() -> list[Column]:
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    return [col("doc_id"), stored_size().alias("size"), checksum.alias("text_crc32")]


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[Column],
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Build a manifest assigning each input row to a shard, given ``shards`` or ``target_bytes``.

    Its columns are ``doc_id``, ``size``, ``text_crc32``, a zero-based ``shard`` and ``slot``, the
    zero-based row index within the shard, ordered by id. ``dimensions`` are numeric expressions,
    each normalised by its range in the corpus. Ties go to the first dimension, and null or
    non-finite values are treated as 0. A node that covers an odd number of shards is split
    proportionally rather than at its median.

    Duplicate texts are co-located unless their total size exceeds both ``GROUP_SHARE`` of a shard
    and the largest document. Shard sizes deviate from the mean by at most the greater of these two,
    so a document larger than a shard leaves other shards empty. A null text counts as zero bytes.
    Null ids and duplicate rows get shards and slots like any others. Empty input produces an empty
    manifest.
    """
    require_columns(documents, ["doc_id", "text"])
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    require_positive(
        "shards or target_bytes", target_bytes if shards is None else shards
    )
    require_positive("the number of dimensions", len(dimensions))

    axes = [f"axis{index}" for index in range(len(dimensions))]
    rows = materialise(
        documents.select(
            *_manifest_entry_columns(),
            xxhash64(coalesce("text", lit(""))).alias("content"),
            monotonically_increasing_id().alias("row"),
            *(
                _to_coordinate(value).alias(axis)
                for value, axis in zip(dimensions, axes)
            ),
        )
    )
    corpus_stats = rows.agg(
        F.sum("size"), F.max("size"), *map(_axis_range, axes)
    ).first()
    total_bytes, max_doc_bytes, *widths = (value or 0 for value in corpus_stats)
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))

    rows = _with_assignment_unit(
        rows, axes, max(max_doc_bytes, GROUP_SHARE * total_bytes / shards)
    )
    units = materialise(
        rows.groupBy("unit")
        .agg(F.sum("size").alias("size"), *(F.min(axis).alias(axis) for axis in axes))
        .withColumns({"shard": lit(0), "end": lit(shards)})
    )
    for _ in range((shards - 1).bit_length()):
        units = materialise_step(
            documents.sparkSession,
            _bisect_shard_ranges,
            units,
            dict(zip(axes, widths)),
            total_bytes / shards,
        )
    return _with_slots(skew_join(rows, units.select("unit", "shard"), "unit"))


def write_shards(documents: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write each shard from :func:`assign_shards` as a ``shard=N`` partition under a new ``path``.

    Rows within a shard are sorted by slot. Texts are shuffled once, except for rows with so many
    duplicates that they were split across shards.
    """
    row = struct(*map(quoted, documents.drop("shard").columns))
    packed = documents.select(
        struct(*_manifest_entry_columns()).alias("entry"), row.alias("row")
    )
    entry = struct("doc_id", "size", "text_crc32")
    assignments = manifest.select(entry.alias("entry"), "shard", "slot")
    with scratch_scope():
        (
            _with_shard_assignments(packed, materialise(assignments))
            .repartition("shard")
            .sortWithinPartitions("shard", "slot")
            .select("row.*", "shard")
            .write.partitionBy("shard")
            .parquet(path)
        )


def _with_shard_assignments(packed: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join each ``row`` to the ``shard`` and ``slot`` assigned to its ``entry``.

    Duplicates that span several shards share a join key, so they are matched to slots by row index.
    """
    entry_locations = checkpoint(
        assignments.groupBy("entry").agg(
            *(F.min(name).alias(name) for name in ("shard", "slot")),
            (F.min("shard") < F.max("shard")).alias("is_divided"),
        )
    )
    joined = skew_join(packed, entry_locations, "entry")
    unsplit_rows = joined.filter(~col("is_divided")).select("row", "shard", "slot")
    if (
        split_entries := entry_locations.filter("is_divided").select("entry")
    ).isEmpty():
        return unsplit_rows
    duplicate_id = monotonically_increasing_id().alias("copy")
    duplicates = materialise(
        joined.filter("is_divided").select("entry", "row", duplicate_id)
    )
    slots = with_row_index(
        skew_join(assignments, split_entries, "entry", "left_semi"), assignments.columns
    )
    split_rows = with_row_index(duplicates, ["entry", "copy"]).join(
        slots, ["entry", "position"]
    )
    return unsplit_rows.union(split_rows.select(unsplit_rows.columns))


def _to_coordinate(value: Column) -> Column:
    coordinate = value.cast("double")
    return when(F.abs(coordinate) < math.inf, coordinate).otherwise(0.0)


def _axis_range(axis: str) -> Column:
    return F.max(axis) - F.min(axis)


def _with_assignment_unit(
    rows: DataFrame, axes: Sequence[str], limit: float
) -> DataFrame:
    """Add ``unit``, a grouping key for rows that must be assigned to the same shard.

    Duplicate texts share a unit unless they total over ``limit`` bytes; then each row gets its own.
    """
    content_groups = rows.groupBy("content").agg(
        (F.sum("size") > limit).alias("is_heavy")
    )
    hot_keys = checkpoint(content_groups.filter("is_heavy").select("content"))
    grouped = skew_join(rows, hot_keys, "content", "left_anti").withColumn(
        "unit", col("content")
    )
    hot_rows = skew_join(rows, hot_keys, "content", "left_semi")
    indexed = with_row_index(hot_rows, ["content", "doc_id", *axes, "row"])
    singletons = indexed.withColumn("unit", xxhash64("content", "position")).drop(
        "position"
    )
    return grouped.unionByName(singletons)


def _bisect_shard_ranges(
    units: DataFrame, corpus_widths: dict[str, float], shard_bytes: float
) -> DataFrame:
    """Split every tree node in two. A node is the set of units with the range ``[shard, end)``.

    Split points use corpus-wide byte offsets, so errors do not accumulate across levels.
    """
    widths = array(
        *(_axis_range(axis) / (width or 1.0) for axis, width in corpus_widths.items())
    )
    widest_axis = array_position(widths, array_max(widths)).cast("int")
    nodes = units.groupBy("shard").agg(widest_axis.alias("widest"))
    projected = units.join(broadcast(nodes), "shard").select(
        *units.columns,
        element_at(array(*corpus_widths), col("widest")).alias("coordinate"),
    )
    midpoint = shiftright(col("shard") + col("end"), 1)
    is_leaf = midpoint == col("shard")
    is_upper = is_leaf | (col("before") + col("size") / 2 >= midpoint * shard_bytes)
    return (
        with_prefix_sums(projected, ["shard", "coordinate", "unit"], before=col("size"))
        .withColumns(
            {
                "shard": when(is_upper, midpoint).otherwise(col("shard")),
                "end": when(is_upper, col("end")).otherwise(midpoint),
            }
        )
        .select(units.columns)
    )


def _with_slots(assigned: DataFrame) -> DataFrame:
    sort_keys = ["shard", "doc_id", "size", "text_crc32", "row"]
    indexed = with_row_index(assigned.select(sort_keys), sort_keys)
    shard_offsets = indexed.groupBy("shard").agg(F.min("position").alias("start"))
    slot = col("position") - col("start")
    return indexed.join(broadcast(shard_offsets), "shard").select(
        "doc_id", "size", "text_crc32", "shard", slot.alias("slot")
    )
