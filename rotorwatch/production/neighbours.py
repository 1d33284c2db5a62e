"""Power output correlation between neighbouring turbines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    covar_samp,
    floor,
    inline,
    least,
    stddev_samp,
    when,
)

from rotorwatch.functions.instants import DAY, HOUR, elapsed, floor_to_period
from rotorwatch.functions.statistics import MIN_SPREAD
from rotorwatch.operators.proximity import NEIGHBOUR_RADIUS_M, POSITION, nearby_pairs
from rotorwatch.workspace import materialise

MIN_SHARED_HOURS = 24


def _build_daily_vectors(cleaned_readings: DataFrame) -> DataFrame:
    """Build an array of 24 hourly power means per turbine and day, with null for missing hours."""
    day = floor_to_period("event_ts", DAY)
    hours = list(range(DAY // HOUR))
    return (
        cleaned_readings.withColumn("hour", floor(elapsed(day, "event_ts", HOUR)))
        .groupBy("turbine_id", day.alias("day"))
        .pivot("hour", hours)
        .avg("power_output_mw")
        .select("turbine_id", "day", array(*map(str, hours)).alias("power"))
    )


def compute_power_correlation(
    cleaned_readings: DataFrame,
    turbines: DataFrame,
    radius_m: int = NEIGHBOUR_RADIUS_M,
    min_shared_hours: int = MIN_SHARED_HOURS,
) -> DataFrame:
    """Compute the Pearson correlation of hourly mean power for each pair of neighbours on a site.

    Each series is packed into one row per day for the joins. The correlation is null if either
    series is constant.
    """
    positions = turbines.select("turbine_id", *POSITION)
    pairs = (
        nearby_pairs(positions, positions, radius_m)
        .select("a.turbine_id", "b.turbine_id", "distance_m")
        .toDF("turbine_a", "turbine_b", "distance_m")
        .filter(col("turbine_a") < col("turbine_b"))
    )
    daily_vectors = materialise(_build_daily_vectors(cleaned_readings))
    stddev_a = stddev_samp("a")
    stddev_b = stddev_samp("b")
    correlation = when(
        least(stddev_a, stddev_b) >= MIN_SPREAD,
        covar_samp("a", "b") / (stddev_a * stddev_b),
    )
    return (
        pairs.join(daily_vectors.toDF("turbine_a", "day", "a"), "turbine_a")
        .join(
            daily_vectors.toDF("turbine_b", "day", "b").hint("merge"),
            ["turbine_b", "day"],
        )
        .select(*pairs.columns, inline(arrays_zip("a", "b")))
        .dropna(subset=["a", "b"])
        .groupBy(*pairs.columns)
        .agg(count("*").alias("shared_hours"), correlation.alias("correlation"))
        .filter(col("shared_hours") >= min_shared_hours)
    )
