"""Detect gradual performance degradation using the Theil-Sen slope and the Mann-Kendall test.

Both are rank-based statistics over pairwise changes between days, so they are robust to downtime
and extreme outliers.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    unix_date,
)

from rotorwatch.functions.instants import utc_date

MIN_DAYS = 10
DEGRADATION_Z_THRESHOLD = -3.0
_TIE_TOLERANCE = 1e-9


def compute_performance_trends(daily_performance: DataFrame) -> DataFrame:
    """Compute each turbine's daily ``performance_ratio`` trend; null if there are too few days.

    Day pairs are never materialised as rows. They exist in memory only while a task processes one
    turbine's series, whose size depends only on the number of days.
    """

    @arrow_udf("array<double>")
    def trend_udf(series: pa.Array) -> pa.Array:
        columns = (turbine_series.values.flatten() for turbine_series in series)
        trends = [
            _estimate_trend(day.to_numpy(), ratio.to_numpy()) for day, ratio in columns
        ]
        return pa.array(trends, pa.list_(pa.float64()))

    point = struct(
        unix_date(utc_date("period_start")).alias("day"), "performance_ratio"
    )
    return (
        daily_performance.groupBy("turbine_id")
        .agg(
            count("*").alias("day_count"),
            sort_array(collect_list(point)).alias("series"),
        )
        .withColumn("trend", trend_udf("series"))
        .select(
            "turbine_id",
            "day_count",
            col("trend")[0].alias("slope_per_day"),
            col("trend")[1].alias("trend_z"),
        )
        .withColumn(
            "is_degrading",
            coalesce(col("trend_z") < DEGRADATION_Z_THRESHOLD, lit(False)),
        )
    )


def _estimate_trend(days: np.ndarray, ratios: np.ndarray) -> tuple[float, float] | None:
    """Return the Theil-Sen slope (lower median of pairwise slopes) and Mann-Kendall z-score."""
    if (n := len(days)) < MIN_DAYS:
        return None
    slopes = []
    for lag in range(1, n):
        deltas = ratios[lag:] - ratios[:-lag]
        slopes.append(
            np.where(abs(deltas) > _TIE_TOLERANCE, deltas, 0)
            / (days[lag:] - days[:-lag])
        )
    slopes = np.concatenate(slopes)
    median_index = (len(slopes) - 1) // 2
    slopes.partition(median_index)
    return slopes[median_index], np.sign(slopes).sum() / np.sqrt(
        n * (n - 1) * (2 * n + 5) / 18
    )
