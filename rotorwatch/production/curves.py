"""Measured and warranted (data sheet) power curves per turbine model."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from rotorwatch.functions.instants import utc_date
from rotorwatch.functions.measures import MAX_WIND_SPEED, is_finite, speed_bin
from rotorwatch.operators.cleaning import aggregate_cleaned
from rotorwatch.operators.quantiles import MEDIAN, exact_median, exact_quantiles
from rotorwatch.operators.register import with_model
from rotorwatch.operators.skew import join_lookup
from rotorwatch.workspace import checkpoint, materialise

CURVE_QUANTILES = {
    "p10_power_mw": Fraction(1, 10),
    "median_power_mw": MEDIAN,
    "p90_power_mw": Fraction(9, 10),
}
_MODEL_BIN_KEY = ["model_code", "bin_start"]


def _bin_by_speed(cleaned_readings: DataFrame, turbines: DataFrame) -> DataFrame:
    measured_readings = with_model(
        cleaned_readings.dropna(subset="wind_speed"), turbines
    )
    return measured_readings.withColumn("bin_start", speed_bin())


def compute_measured_curves(
    usable_readings: DataFrame, turbines: DataFrame
) -> DataFrame:
    """Compute the mean and exact quantiles of power per model and 0.5 m/s bin of measured speed.

    A single pre-aggregation by turbine and bin provides the counts, the means and the turbines
    that pass cleaning. Only the quantiles need to rescan the readings.
    """
    measurements = usable_readings.select(
        "turbine_id", "wind_speed", "wind_direction", "power_output_mw"
    )
    binned_readings = materialise(measurements).withColumn("bin_start", speed_bin())
    bin_totals = aggregate_cleaned(
        binned_readings,
        [col("bin_start")],
        count("*").alias("readings"),
        F.sum("wind_speed").alias("speed"),
        F.sum("power_output_mw").alias("power"),
    )
    bin_totals = checkpoint(with_model(bin_totals.dropna(subset="bin_start"), turbines))
    bin_means = bin_totals.groupBy(*_MODEL_BIN_KEY).agg(
        F.sum("readings").alias("reading_count"),
        count("*").alias("turbine_count"),
        (F.sum("speed") / F.sum("readings")).alias("avg_speed"),
        (F.sum("power") / F.sum("readings")).alias("avg_power_mw"),
    )
    model_lookup = bin_totals.select("turbine_id", "model_code").distinct()
    measured_readings = join_lookup(
        binned_readings.dropna(subset="wind_speed"), model_lookup, "turbine_id"
    )
    quantiles = exact_quantiles(
        measured_readings, _MODEL_BIN_KEY, "power_output_mw", CURVE_QUANTILES
    )
    return bin_means.join(quantiles.drop("value_count"), _MODEL_BIN_KEY)


def with_typical_power(cleaned_readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Add ``typical_mw``: the exact median power of the turbine's model in the same speed bin.

    Readings without a measured speed or a registered model are dropped.
    """
    readings = _bin_by_speed(cleaned_readings, turbines)
    return join_lookup(
        readings,
        exact_median(readings, _MODEL_BIN_KEY, "power_output_mw", "typical_mw"),
        _MODEL_BIN_KEY,
    )


def _build_curve_segments(models: DataFrame) -> DataFrame:
    """Split each usable curve into linear segments, with one row per 1 m/s bucket they overlap.

    A segment covers speeds in [from_speed, to_speed). The first and last segments are unbounded,
    with null power at the unbounded end, so every speed falls in exactly one segment.
    """
    speed_window = Window.partitionBy("model_code").orderBy("wind_speed")
    points = (
        models.select("model_code", inline("power_curve"))
        .filter(is_finite("wind_speed") & is_finite("power_mw"))
        .groupBy("model_code", "wind_speed")
        .agg(F.max("power_mw").alias("power_mw"))
        .withColumn("is_first", row_number().over(speed_window) == 1)
        .withColumn(
            "to_speed", lead("wind_speed", default=float("inf")).over(speed_window)
        )
        .withColumn("to_mw", lead("power_mw").over(speed_window))
        .filter(~col("is_first") | col("to_mw").isNotNull())
    )
    segments = points.select(
        "model_code", "wind_speed", "power_mw", "to_speed", "to_mw"
    )
    leading_segments = points.filter("is_first").select(
        "model_code", lit(float("-inf")), lit(None), "wind_speed", "power_mw"
    )
    speed_bucket = col("whole_speed")
    return (
        segments.union(leading_segments)
        .toDF("model_code", "from_speed", "from_mw", "to_speed", "to_mw")
        .withColumn(
            "whole_speed", explode(sequence(lit(0), floor(lit(MAX_WIND_SPEED))))
        )
        .filter(
            (col("from_speed") < speed_bucket + 1) & (speed_bucket < col("to_speed"))
        )
    )


def with_warranted_power(
    readings: DataFrame, models: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``warranted_mw`` for each reading's ``model_code`` and measured speed.

    The curve is linearly interpolated between its points and is 0 outside their range. A ``left``
    join keeps readings whose model has no curve, with a null ``warranted_mw``.
    """
    speed = col("wind_speed")
    from_speed = col("from_speed")
    slope = (col("to_mw") - col("from_mw")) / (col("to_speed") - from_speed)
    interpolated_mw = coalesce(col("from_mw") + slope * (speed - from_speed), lit(0.0))
    warranted_mw = when(speed == from_speed, col("from_mw")).when(
        speed > from_speed, interpolated_mw
    )
    bucketed_readings = readings.withColumn("whole_speed", floor(speed))
    return (
        join_lookup(
            bucketed_readings,
            _build_curve_segments(models),
            ["model_code", "whole_speed"],
            how,
        )
        .filter(from_speed.isNull() | (from_speed <= speed) & (speed < col("to_speed")))
        .select(*readings.columns, warranted_mw.alias("warranted_mw"))
    )


def compute_warranty_shortfall(
    cleaned_readings: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Compare mean power with warranted power at the measured speeds, per turbine and UTC date."""
    return (
        with_warranted_power(
            with_model(cleaned_readings.dropna(subset="wind_speed"), turbines), models
        )
        .groupBy("turbine_id", utc_date("event_ts").alias("event_date"))
        .agg(
            count("*").alias("reading_count"),
            avg("power_output_mw").alias("avg_power_mw"),
            avg("warranted_mw").alias("avg_warranted_mw"),
        )
        .withColumn("delivered_ratio", try_divide("avg_power_mw", "avg_warranted_mw"))
    )
