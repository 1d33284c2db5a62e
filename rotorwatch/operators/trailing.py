"""Trailing 24-hour moments for each row, computed in time linear in the number of rows.

A sliding range frame recomputes its aggregate for every row, which is quadratic in the reporting
rate. Instead, the window is split at midnight: the 24 hours before 14:00 are today up to 14:00 plus
yesterday from 14:00 on. Each row is duplicated with its timestamp shifted forward one day
(``echo`` = 1), so the result is a running aggregate over the day's earlier original rows plus one
over its later shifted rows. Values are never subtracted from an aggregate, so a spike leaves no
residual rounding error once it falls out of the window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    lit,
    posexplode,
    try_divide,
    when,
)

from rotorwatch.functions.evaluation import evaluate_once
from rotorwatch.functions.instants import DAY, floor_to_period, shift_timestamp
from rotorwatch.functions.statistics import Moments
from rotorwatch.operators.timeline import preceding_rows_frame, with_time_blocks


def compute_trailing_day_moments(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the moments of ``value_col`` over [event_ts - 24 h, event_ts) for each row.

    Returns the keys, ``event_ts``, the value and the packed moments in ``history``, which can be
    read with ``Moments.unpack``. Timestamps must be unique within a series.
    """
    exploded_df = df.select(
        *keys,
        value_col,
        posexplode(array("event_ts", shift_timestamp("event_ts", DAY))).alias(
            "echo", "event_ts"
        ),
    )
    blocked_df = with_time_blocks(exploded_df, keys)
    current_day_value = when(col("echo") == 0, col(value_col))
    previous_day_value = when(col("echo") == 1, col(value_col))

    # Only high-volume days are split into multiple blocks and need cross-block aggregates.
    block_moments_df = (
        blocked_df.filter("crowded")
        .groupBy(*keys, "block")
        .agg(
            Moments.of(current_day_value).pack().alias("earlier_blocks"),
            Moments.of(previous_day_value).pack().alias("later_blocks"),
            floor_to_period("block", DAY).alias("day"),
        )
    )
    day_window = Window.partitionBy(*keys, "day")
    block_moments_df = _accumulate_moments(
        block_moments_df, "earlier_blocks", day_window.orderBy("block")
    )
    block_moments_df = _accumulate_moments(
        block_moments_df, "later_blocks", day_window.orderBy(desc("block"))
    )
    other_block_moments = _merge_moments("earlier_blocks", "later_blocks").alias(
        "other_blocks"
    )

    # On ties, the shifted row counts as later, so a reading exactly 24 hours old is included.
    block_window = Window.partitionBy(*keys, "block")
    ascending_frame = preceding_rows_frame(block_window.orderBy("event_ts"))
    descending_frame = preceding_rows_frame(
        block_window.orderBy(desc("event_ts"), desc("echo"))
    )
    return (
        blocked_df.withColumn(
            "later_echoes", Moments.of(previous_day_value, descending_frame).pack()
        )
        .filter(col("echo") == 0)
        .withColumn("earlier_rows", Moments.of(col(value_col), ascending_frame).pack())
        .join(
            block_moments_df.select(*keys, "block", other_block_moments),
            [*keys, "block"],
            "left",
        )
        # Merge in a separate step, since only a projection eliminates the common subexpressions.
        .withColumn(
            "history", _merge_moments("earlier_rows", "later_echoes", "other_blocks")
        )
        .select(
            *keys, "event_ts", value_col, evaluate_once(col("history")).alias("history")
        )
    )


def _merge_moments(*moments_cols: str) -> Column:
    return Moments.pool(*map(Moments.unpack, moments_cols)).pack()


def _accumulate_moments(
    blocks_df: DataFrame, moments_col: str, window: WindowSpec
) -> DataFrame:
    """Replace each block's moments with the pooled moments of all preceding blocks in ``window``."""
    block_moments = Moments.unpack(moments_col)
    preceding_frame = preceding_rows_frame(window)
    n = coalesce(F.sum(block_moments.n).over(preceding_frame), lit(0))
    mean = coalesce(
        try_divide(
            F.sum(block_moments.n * block_moments.mean).over(preceding_frame), n
        ),
        lit(0.0),
    )
    running_moments = Moments(col("n"), col("mean"), lit(0.0))
    m2_increment = Moments.pool(running_moments, block_moments).m2
    return (
        blocks_df.withColumns({"n": n, "mean": mean})
        .withColumn(
            moments_col,
            running_moments._replace(
                m2=F.sum(m2_increment).over(preceding_frame)
            ).pack(),
        )
        .drop("n", "mean")
    )
