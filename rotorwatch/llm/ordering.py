"""Prefix sums over a globally ordered table, without moving it to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, struct

from rotorwatch.workspace import materialise


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add one column per keyword with the exclusive prefix sum of its value in ``order_by`` order.

    The input is range-partitioned and materialised, so that retried tasks see the same ranges. Each
    partition is summed independently and offset by the total of the preceding partitions. These
    offsets, one row per partition, are broadcast. ``order_by`` must uniquely identify each row,
    which also keeps the partitions balanced.
    """
    partitioned = materialise(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )

    def prefix_sum(value: Column, window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    totals = partitioned.groupBy("_range").agg(
        *(F.sum(c).alias(name) for name, c in values.items())
    )
    offsets = struct(
        *(prefix_sum(col(n), Window.orderBy("_range")).alias(n) for n in values)
    )
    local_window = Window.partitionBy("_range").orderBy(*order_by)
    return (
        partitioned.withColumns(
            {name: prefix_sum(c, local_window) for name, c in values.items()}
        )
        .join(broadcast(totals.select("_range", offsets.alias("_shift"))), "_range")
        .withColumns({name: col(name) + col("_shift")[name] for name in values})
        .drop("_range", "_shift")
    )


def with_row_index(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``position``, the zero-based row index when sorted by ``order_by``."""
    return with_prefix_sums(df, order_by, position=lit(1))
