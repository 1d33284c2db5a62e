"""Forecast each turbine's hourly power at a given lead time.

A single fleet-wide linear regression uses current turbine and fleet power, the turbine's rolling
and expanding means, and its daily seasonality as features.
"""

import math
from datetime import datetime
from fractions import Fraction

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    covar_pop,
    floor,
    greatest,
    lit,
    sin,
    try_divide,
    unix_seconds,
    when,
)

from rotorwatch.functions.instants import HOUR, shift_timestamp
from rotorwatch.operators.quantiles import approx_quantile
from rotorwatch.operators.skew import join_lookup
from rotorwatch.operators.summaries import hourly_power
from rotorwatch.validation import require_whole_hours
from rotorwatch.workspace import materialise

# Power above this multiple of the 90th percentile of producing hours is a unit error or a spike.
POWER_CAP_MULTIPLIER = 4
FEATURES = (
    "usual",
    "now",
    "last_3_hours",
    "last_day",
    "fleet_now",
    "cycle_now",
    "cycle_ahead",
)


def _compute_power_cap(hourly_df: DataFrame) -> float:
    producing_df = hourly_df.filter(col("power_mw") > 0).withColumn("fleet", lit(True))
    p90_row = approx_quantile(
        producing_df, ["fleet"], "power_mw", "ninth", Fraction(9, 10)
    ).first()
    return POWER_CAP_MULTIPLIER * p90_row["ninth"] if p90_row else math.inf


def _build_examples(hourly_df: DataFrame, lead_hours: int, limit: float) -> DataFrame:
    """Build features for each turbine-hour, labelled with the power ``lead_hours`` later.

    Features exclude power above ``limit`` and use no data after the forecast origin.
    """
    hour, power = col("hour"), col("plausible_mw")
    hourly_df = hourly_df.withColumns(
        {
            "hour": floor(unix_seconds("hour_start") / HOUR.seconds),
            "plausible_mw": when(col("power_mw") <= limit, col("power_mw")),
        }
    )
    fleet_avg_df = hourly_df.groupBy("hour").agg(avg(power).alias("fleet_mw"))
    window = Window.partitionBy("turbine_id").orderBy(hour)
    expanding_window = window.rowsBetween(Window.unboundedPreceding, 0)

    # Subtract running totals, since Spark would re-aggregate a sliding frame for every row.
    def rolling_mean(window_hours: int) -> Column:
        lagged_window = window.rangeBetween(Window.unboundedPreceding, -window_hours)
        total, count = (
            agg(power).over(expanding_window)
            - coalesce(agg(power).over(lagged_window), lit(0))
            for agg in (F.sum, F.count)
        )
        return try_divide(total, count)

    # First daily harmonic of the turbine's history, evaluated hours_ahead after the origin.
    def daily_seasonality(hours_ahead: int) -> Column:
        origin_phase, target_phase = (
            math.tau * ((hour + h) % 24) / 24 for h in (0, hours_ahead)
        )
        sin_term, cos_term = (
            covar_pop(power, fn(origin_phase)).over(expanding_window) * fn(target_phase)
            for fn in (sin, cos)
        )
        return sin_term + cos_term

    expanding_mean = coalesce(avg(power).over(expanding_window), lit(0.0))
    power_levels = (power, rolling_mean(3), rolling_mean(24), col("fleet_mw"))
    features = (
        expanding_mean,
        *(coalesce(level, expanding_mean) for level in power_levels),
        *(coalesce(daily_seasonality(h), lit(0.0)) for h in (0, lead_hours)),
    )
    return (
        join_lookup(hourly_df, fleet_avg_df, "hour")
        .select(
            "turbine_id",
            shift_timestamp("hour_start", lead_hours * HOUR).alias("hour_start"),
            col("power_mw").alias("last_known_mw"),
            F.max("power_mw")
            .over(window.rangeBetween(lead_hours, lead_hours))
            .alias("actual_mw"),
            *(
                feature.alias(name)
                for feature, name in zip(features, FEATURES, strict=True)
            ),
        )
        .dropna(subset="actual_mw")
    )


def forecast_power(
    cleaned_df: DataFrame, train_before: datetime, lead_hours: int = 6
) -> DataFrame:
    """Train on the hours before ``train_before``, and forecast from each hour at or after it.

    ``hour_start`` is the target hour, and ``last_known_mw`` is the power ``lead_hours`` earlier.
    Without training data, fall back to a persistence forecast (``last_known_mw``).
    """
    require_whole_hours("lead_hours", lead_hours)
    hourly_df = materialise(hourly_power(cleaned_df))
    cap_mw = _compute_power_cap(hourly_df.filter(col("hour_start") < train_before))
    examples = materialise(_build_examples(hourly_df, lead_hours, cap_mw))
    examples = examples.withColumn("features", array_to_vector(array(*FEATURES))).drop(
        *FEATURES
    )
    train_df = examples.filter(
        (col("hour_start") < train_before) & (col("actual_mw") <= cap_mw)
    )
    test_df = examples.filter(col("hour_start") >= train_before + lead_hours * HOUR)

    if train_df.isEmpty():
        predictions_df = test_df.withColumn("prediction", col("last_known_mw"))
    else:
        model = LinearRegression(labelCol="actual_mw", regParam=1e-4).fit(train_df)
        predictions_df = model.transform(test_df)
    forecast = greatest("prediction", lit(0.0))
    return predictions_df.withColumn("forecast_mw", forecast).drop(
        "features", "prediction"
    )
