"""Shuffles that range-partition rows by key.

Hash partitioning on a key such as date, turbine and timestamp scatters each turbine's day over all
partitions. Such rows compress poorly and need another shuffle to be aggregated or written by date.
Range partitioning keeps adjacent keys together, so a single shuffle is enough.
"""

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rotorwatch.functions.names import unique_column_name
from rotorwatch.operators.skew import group_rows

ROWS_PER_TASK = 1_000_000
# Rows are counted per hash bucket of their key. A hot key puts its bucket well above the average.
_NUM_HASH_BUCKETS = 1024

# Returns one row per key with the same columns, and can safely be reapplied to its own output.
Reduction = Callable[[DataFrame], DataFrame]
Reducer = Callable[[DataFrame, Sequence[str], Reduction], DataFrame]


class RangePartitionPlan(NamedTuple):
    """The partition ``keys``, partition count (``tasks``) and skewed hash buckets (``crowded``)."""

    keys: Sequence[str]
    tasks: int
    crowded: list[int]

    def is_crowded(self) -> Column:
        """True for rows whose key is too large for one task or shares a hash bucket with one."""
        return _hash_bucket(self.keys).isin(self.crowded)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Range-partition the rows by the plan's keys."""
        return rows.repartitionByRange(self.tasks, *self.keys)


def _hash_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_NUM_HASH_BUCKETS))


def plan_range_partitions(rows: DataFrame, keys: Sequence[str]) -> RangePartitionPlan:
    """Size the partitions from one scan of the keys. This affects row placement, never results."""
    spark = rows.sparkSession
    bucket_counts = dict(rows.groupBy(_hash_bucket(keys)).count().collect())
    total = sum(bucket_counts.values())
    limit = group_rows(spark)
    min_partitions = min(spark.sparkContext.defaultParallelism, ceil(4 * total / limit))
    skewed_buckets = [
        bucket
        for bucket, count in bucket_counts.items()
        if count > total / _NUM_HASH_BUCKETS + limit
    ]
    return RangePartitionPlan(
        keys, max(1, min_partitions, ceil(total / ROWS_PER_TASK)), skewed_buckets
    )


def reduce_in_ranges(
    rows: DataFrame, keys: Sequence[str], reduce: Reduction
) -> DataFrame:
    """Apply ``reduce``, which groups by ``keys``, leaving the result range-partitioned by them.

    Hot keys are pre-aggregated so that no task receives all rows of one. ``rows`` is scanned more
    than once.
    """
    plan = plan_range_partitions(rows, keys)
    if plan.crowded:
        rows = rows.filter(~plan.is_crowded()).unionByName(
            reduce(rows.filter(plan.is_crowded()))
        )
    return reduce(plan.deal(rows))


def reduce_planned(
    rows: DataFrame, keys: Sequence[str], reduce: Reduction
) -> DataFrame:
    """Lazy variant of :func:`reduce_in_ranges`: runs no job and uses the session's partition count."""
    bucket_col = unique_column_name("cell", rows)
    skewed_buckets = broadcast(
        rows.groupBy(_hash_bucket(keys).alias(bucket_col))
        .count()
        .agg(
            collect_list(struct(bucket_col, "count")).alias("cells"),
            F.sum("count").alias("total"),
        )
        .select(inline("cells"), "total")
        .filter(
            col("count")
            > col("total") / _NUM_HASH_BUCKETS + group_rows(rows.sparkSession)
        )
        .select(bucket_col)
    )
    join_condition = _hash_bucket(keys) == col(bucket_col)
    skewed_rows, other_rows = (
        rows.join(skewed_buckets, join_condition, how)
        for how in ("left_semi", "left_anti")
    )
    reduced = reduce(
        other_rows.unionByName(reduce(skewed_rows)).repartitionByRange(*keys)
    )
    # The generator blocks filter and projection pushdown, so all plan branches reuse one shuffle.
    return reduced.select(inline(array(struct("*"))))
