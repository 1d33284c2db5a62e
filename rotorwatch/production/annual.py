"""Annual energy production (AEP) from each turbine's power curve and site wind distribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp

from rotorwatch.functions.measures import (
    SPEED_BIN_WIDTH,
    exceeds_rated_power,
    speed_bin,
)
from rotorwatch.operators.register import with_rating
from rotorwatch.operators.skew import join_lookup
from rotorwatch.production.curves import with_warranted_power
from rotorwatch.workspace import checkpoint

HOURS_PER_YEAR = 8760


def estimate_annual_energy(
    cleaned_readings: DataFrame,
    turbines: DataFrame,
    models: DataFrame,
    weibull_fits: DataFrame,
) -> DataFrame:
    """Estimate AEP by weighting each speed bin's mean and warranted power by its probability.

    ``weibull_fits`` holds each site's ``weibull_shape`` and ``weibull_scale``. Bins in which the
    turbine has no plausible reading are excluded. ``covered_share`` is the fraction of the year
    covered by the remaining bins.
    """
    rated_readings = with_rating(
        cleaned_readings.dropna(subset="wind_speed"), turbines, models
    )
    bin_means = checkpoint(
        with_warranted_power(
            rated_readings.filter(~exceeds_rated_power()), models, "left"
        )
        .groupBy("turbine_id", "site_id", "rated_mw", speed_bin().alias("bin_start"))
        .agg(
            avg("power_output_mw").alias("measured"),
            avg("warranted_mw").alias("warranted"),
        )
    )

    def weibull_survival(speed: Column) -> Column:
        return exp(-F.pow(speed / col("weibull_scale"), "weibull_shape"))

    weight = weibull_survival(col("bin_start")) - weibull_survival(
        col("bin_start") + SPEED_BIN_WIDTH
    )
    weibull_params = weibull_fits.select(
        "site_id", "weibull_shape", "weibull_scale"
    ).dropna()
    return (
        join_lookup(bin_means, weibull_params, "site_id")
        .groupBy("turbine_id", "site_id", "rated_mw")
        .agg(
            count("*").cast("int").alias("bin_count"),
            F.sum(weight).alias("covered_share"),
            (HOURS_PER_YEAR * F.sum(weight * col("measured"))).alias("annual_mwh"),
            (HOURS_PER_YEAR * F.sum(weight * col("warranted"))).alias("warranted_mwh"),
        )
        .withColumn("full_load_hours", col("annual_mwh") / col("rated_mw"))
        .drop("rated_mw")
    )
