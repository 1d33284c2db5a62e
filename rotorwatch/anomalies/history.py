"""Anomaly scoring against each turbine's own history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, unix_micros, when

from rotorwatch.functions.instants import DAY, to_micros
from rotorwatch.functions.statistics import MIN_SPREAD, Moments, z_score
from rotorwatch.operators.readings import KEY
from rotorwatch.operators.scoring import DEFAULT_THRESHOLD, flag_anomalies
from rotorwatch.operators.summaries import PERIOD_KEY
from rotorwatch.operators.trailing import compute_trailing_day_moments


def score_against_history(
    scores: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    lookback_days: int = 7,
    min_days: int = 4,
) -> DataFrame:
    """Score each turbine's ratio to the fleet mean against its ratios over the preceding days.

    Normalising by the fleet mean controls for weather. ``scores`` must be daily fleet scores.
    """
    relative_output = col("relative_output")
    lookback_window = (
        Window.partitionBy("turbine_id")
        .orderBy(unix_micros("period_start"))
        .rangeBetween(-to_micros(lookback_days * DAY), -1)
    )
    history_days = count(relative_output).over(lookback_window)
    history_mean = avg(relative_output).over(lookback_window)
    history_stddev = when(
        history_days >= min_days, stddev_samp(relative_output).over(lookback_window)
    )
    scored = (
        scores.filter(col("fleet_avg_power_mw") > 0)
        .withColumn("relative_output", col("avg_power_mw") / col("fleet_avg_power_mw"))
        .select(
            *PERIOD_KEY,
            "relative_output",
            history_days.cast("int").alias("history_days"),
            history_mean.alias("history_mean"),
            z_score(relative_output, history_mean, history_stddev, MIN_SPREAD).alias(
                "z_score"
            ),
        )
    )
    return flag_anomalies(scored, threshold)


def find_outlier_readings(
    cleaned: DataFrame, threshold: float = 3.0, min_history: int = 12
) -> DataFrame:
    """Return readings that are outliers relative to the same turbine's preceding 24 hours."""
    history = Moments.unpack("history")
    power = col("power_output_mw")
    return (
        compute_trailing_day_moments(cleaned, ["turbine_id"], "power_output_mw")
        .select(
            *KEY,
            power,
            history.n.alias("history_count"),
            history.mean.alias("history_avg_mw"),
            history.stddev.alias("history_stddev_mw"),
            z_score(power, history.mean, history.stddev, MIN_SPREAD).alias("z_score"),
        )
        .filter(col("history_count") >= min_history)
        # Round so that floating-point error cannot push a score at the threshold over it.
        .filter(
            (F.abs("z_score") > threshold) & (F.round(F.abs("z_score"), 6) > threshold)
        )
    )
