"""Ramp events: steep hour-over-hour changes in a site's power output."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when

from rotorwatch.functions.instants import HOUR, shift_timestamp
from rotorwatch.operators.register import with_rating
from rotorwatch.operators.summaries import hourly_power

MIN_RAMP_SHARE = 0.3


def find_steep_ramps(
    cleaned_readings: DataFrame,
    turbines: DataFrame,
    models: DataFrame,
    min_share: float = MIN_RAMP_SHARE,
) -> DataFrame:
    """Find hour-over-hour changes in site output that exceed ``min_share`` of capacity.

    Only turbines that reported in both hours count, so missing data is not mistaken for a drop.
    """
    turbine_window = Window.partitionBy("turbine_id").orderBy("hour_start")
    is_consecutive = lag("hour_start").over(turbine_window) == shift_timestamp(
        "hour_start", -HOUR
    )
    rated_readings = with_rating(cleaned_readings, turbines, models).dropna(
        subset="site_id"
    )
    return (
        hourly_power(rated_readings, "site_id", "rated_mw")
        .withColumn(
            "previous_mw", when(is_consecutive, lag("power_mw").over(turbine_window))
        )
        .dropna(subset="previous_mw")
        .groupBy("site_id", "hour_start")
        .agg(
            count("*").alias("turbine_count"),
            F.sum("previous_mw").alias("previous_mw"),
            F.sum("power_mw").alias("power_mw"),
            F.sum("rated_mw").alias("capacity_mw"),
        )
        .withColumn(
            "ramp_share", (col("power_mw") - col("previous_mw")) / col("capacity_mw")
        )
        .filter(F.round(F.abs("ramp_share"), 9) > min_share)
    )
