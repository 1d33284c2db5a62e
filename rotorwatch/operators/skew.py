"""Skew-aware joins that stay balanced when one key holds a large share of the rows.

Two session settings configure this module and the operators built on it. They affect query plans,
never results.

``spark.rotorwatch.broadcastBytes``
    Maximum measured size of a table to broadcast. Size-based broadcasting is disabled in a session
    that has turned ``spark.sql.autoBroadcastJoinThreshold`` off.
``spark.rotorwatch.groupRows``
    Row count above which a group is split across several tasks.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from rotorwatch.functions.names import quoted, unique_column_name
from rotorwatch.workspace import checkpoint

BROADCAST_BYTES_CONF = "spark.rotorwatch.broadcastBytes"
GROUP_ROWS_CONF = "spark.rotorwatch.groupRows"
DEFAULT_BROADCAST_BYTES = 32 << 20
DEFAULT_GROUP_ROWS = 250_000

MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_GROUP = 100
# Bloom filter size in 64-bit words. The filter stays selective up to roughly ten million keys.
_BLOOM_FILTER_WORDS = 1 << 20
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_UNHASHABLE_TYPES = ("map<", "variant")


def group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across several tasks."""
    return int(spark.conf.get(GROUP_ROWS_CONF, str(DEFAULT_GROUP_ROWS)))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def _size_in_bytes(rows: DataFrame) -> Column:
    length_terms = (
        f" + coalesce(octet_length(cast({quoted(field.name)} AS string)), 0)"
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    )
    return expr(
        f"coalesce(sum({8 * (len(rows.columns) + 1)}L{''.join(length_terms)}), 0L)"
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys too large for one task and the number of salts (``shares``) each needs.

    Sizes are estimated from a sample; they affect row placement, never results. The output is
    checkpointed so that every consumer sees the same keys. It holds at most the ``MAX_HOT_KEYS``
    largest keys, so it is marked for broadcast.
    """
    limit = group_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_GROUP / limit)
    hot_keys = (
        rows.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(*keys)
        .agg(ceil(count("*") / (fraction * limit)).alias("shares"))
        .filter(col("shares") > 1)
        .orderBy(desc("shares"))
        .limit(MAX_HOT_KEYS)
    )
    return broadcast(checkpoint(hot_keys))


def row_salt(rows: DataFrame) -> Column:
    """Return a salt that spreads rows, even identical ones, and is stable across task retries."""
    hashable_cols = (
        quoted(name)
        for name, dtype in rows.dtypes
        if not any(marker in dtype for marker in _UNHASHABLE_TYPES)
    )
    return xxhash64(spark_partition_id(), *hashable_cols)


def join_planned(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Lazy variant of :func:`join_lookup`: runs no job, writes no file and lets AQE plan the join.

    Adaptive query execution broadcasts a small lookup. It splits a hot key only when both sides are
    plain shuffles, so the lookup is first rebalanced to discard its aggregation's partitioning.
    """
    return rows.join(
        lookup.hint("rebalance"), [on] if isinstance(on, str) else list(on), how
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Variant of :func:`skew_join` for a lookup that is not yet materialised.

    A single job computes the lookup, checkpoints it and measures its size.
    """
    observed = lookup.observe("size", _size_in_bytes(lookup))
    checkpointed = checkpoint(observed)
    # An Observation would block on a listener event, which a busy application may drop.
    size_metric = observed._jdf.queryExecution().observedMetrics().get("size")
    if size_metric.isEmpty():
        return skew_join(rows, checkpointed, on, how)
    return _broadcast_or_salted_join(
        rows, checkpointed, size_metric.get().getLong(0), on, how
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join possibly skewed rows with a materialised lookup that has few rows per key.

    The lookup is measured first. If it is small it is broadcast and ``rows`` is not shuffled at
    all. Otherwise each hot key is salted and only that key's lookup rows are replicated; finding
    those keys takes one more scan of the key columns. Rows with a null key match nothing and can go
    to any partition. A hot key's rows must be deterministic when recomputed, as materialised rows
    are.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    return _broadcast_or_salted_join(
        rows, lookup, lookup.agg(_size_in_bytes(lookup)).first()[0], on, how
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible ``lookup`` matches and definite non-matches.

    Only a Bloom filter of bounded size is broadcast. A larger lookup gives more false positives,
    but all rows of a key always land in the same output. Key types must match on both sides.
    """
    key_hash = xxhash64(*keys)
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    index_col = unique_column_name("word", rows)
    bits_col = unique_column_name("marks", rows)
    bloom_filter = broadcast(
        lookup.groupBy(word_index.alias(index_col)).agg(bit_or(mask).alias(bits_col))
    )
    might_contain = (word_index == col(index_col)) & (
        col(bits_col).bitwiseAND(mask) == mask
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def bloom_filter_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Variant of :func:`skew_join` for few matches. Rows the Bloom filter rejects are not shuffled.

    ``how`` is ``inner``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"a sparse lookup cannot be joined with how={how!r}")
    lookup_bytes = lookup.agg(_size_in_bytes(lookup)).first()[0]
    if lookup_bytes <= _get_broadcast_threshold(rows.sparkSession):
        return _broadcast_or_salted_join(rows, lookup, lookup_bytes, keys, how)
    candidates, unmatched = split_by_bloom_filter(rows, lookup, keys)
    joined = _broadcast_or_salted_join(candidates, lookup, lookup_bytes, keys, how)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def _broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    lookup_bytes: int,
    on: str | Sequence[str],
    how: str,
) -> DataFrame:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with how={how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if lookup_bytes <= _get_broadcast_threshold(rows.sparkSession):
        return rows.join(broadcast(lookup), keys, how)

    hot_keys = find_hot_keys(rows, keys)
    num_hot_keys, min_salts = hot_keys.agg(count("*"), F.min("shares")).first()
    num_salts_col = unique_column_name("shares", rows, lookup)
    salt_col = unique_column_name("share", rows, lookup)
    hot_keys = hot_keys.withColumnRenamed("shares", num_salts_col)
    # If the hot key list hit its cap, an unlisted key may be as large as the smallest listed one.
    num_salts = coalesce(
        num_salts_col, lit(min_salts if num_hot_keys == MAX_HOT_KEYS else 1)
    )
    has_null_key = reduce(operator.or_, (col(key).isNull() for key in keys))
    salt = when(has_null_key, row_salt(rows)).otherwise(pmod(row_salt(rows), num_salts))
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    left = (
        rows.join(hot_keys, keys, "left").withColumn(salt_col, salt).drop(num_salts_col)
    )
    right = (
        lookup.join(hot_keys, keys, "left")
        .withColumn(salt_col, exploded_salts)
        .drop(num_salts_col)
    )
    return left.join(right.hint("merge"), [*keys, salt_col], how).drop(salt_col)
