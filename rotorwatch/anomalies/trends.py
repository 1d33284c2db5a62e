"""Trends in each turbine's fleet score: anomaly streaks, gradual drift and change points.

The input has one row per turbine and period, so series length depends on the date range rather
than the turbine's reporting rate.
"""

from collections.abc import Callable
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lag,
    max_by,
    pandas_udf,
    struct,
    when,
)

from rotorwatch.anomalies import recurrences
from rotorwatch.anomalies.recurrences import (
    accumulated_shortfall,
    apply_batched_recurrence,
    segment_starts,
)
from rotorwatch.operators.summaries import PERIOD_KEY
from rotorwatch.validation import require_positive

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(recurrences)


def find_anomaly_streaks(scores: DataFrame) -> DataFrame:
    """Find maximal runs of consecutive periods where a turbine is flagged in the same direction."""
    streak_window = Window.partitionBy("turbine_id", "side").orderBy("period_start")
    is_consecutive = col("period_start").eqNullSafe(
        lag("period_end").over(streak_window)
    )
    return (
        scores.where("is_anomaly")
        .withColumn("side", when(col("z_score") < 0, "low").otherwise("high"))
        .withColumn("starts_streak", ~is_consecutive)
        .withColumn("streak", count_if("starts_streak").over(streak_window))
        .groupBy("turbine_id", "side", "streak")
        .agg(
            F.min("period_start").alias("streak_start"),
            F.max("period_end").alias("streak_end"),
            count("*").alias("period_count"),
            max_by("z_score", F.abs("z_score")).alias("peak_z"),
        )
        .select(
            "turbine_id", "streak_start", "streak_end", "side", "period_count", "peak_z"
        )
    )


def _apply_recurrence_per_turbine(
    scores: DataFrame, recurrence: Callable, output_col: str, value_type: str
) -> DataFrame:
    """Apply a recurrence to each turbine's z-scores in period order, returning one value per row."""

    @pandas_udf(f"array<{value_type}>")
    def recurrence_udf(series: pd.Series) -> pd.Series:
        return apply_batched_recurrence(series, recurrence)

    periods = array_sort(collect_list(struct("period_start", "period_end", "z_score")))
    return (
        scores.groupBy("turbine_id")
        .agg(periods.alias("period"))
        .withColumn(output_col, recurrence_udf(col("period.z_score")))
        .select("turbine_id", inline(arrays_zip("period", output_col)))
        .select("turbine_id", "period.*", output_col)
    )


def compute_cusum_alarms(
    scores: DataFrame, allowance: float = 0.5, limit: float = 5.0
) -> DataFrame:
    """Compute the CUSUM of z-score shortfalls below ``-allowance``; flag values above ``limit``."""
    require_positive("limit", limit)
    recurrence = partial(accumulated_shortfall, allowance=allowance, limit=limit)
    return _apply_recurrence_per_turbine(scores, recurrence, "drift", "double").select(
        *PERIOD_KEY, "z_score", "drift", (col("drift") > limit).alias("is_alarm")
    )


def segment_by_change_points(
    scores: DataFrame, min_periods: int = 3, penalty: float = 4.0
) -> DataFrame:
    """Split each turbine's scores into segments with a constant mean.

    The segmentation minimises the squared error plus ``penalty`` per segment.
    """
    require_positive("min_periods", min_periods)
    recurrence = partial(segment_starts, min_length=min_periods, penalty=penalty)
    return (
        _apply_recurrence_per_turbine(scores, recurrence, "segment", "int")
        .groupBy("turbine_id", "segment")
        .agg(
            F.min("period_start").alias("segment_start"),
            F.max("period_end").alias("segment_end"),
            count("*").alias("period_count"),
            avg("z_score").alias("mean_z"),
        )
        .drop("segment")
    )
