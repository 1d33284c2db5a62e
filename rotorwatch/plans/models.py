"""Machine learning queries. Those with a training period return hold-out period predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rotorwatch.functions.instants import utc_midnight
from rotorwatch.learning import (
    clusters,
    fault_classifier,
    forecast,
    speed_estimate,
    unusual,
)
from rotorwatch.learning.power_baseline import (
    BASELINE,
    fit_baseline,
    with_expected_power,
)
from rotorwatch.operators.readings import KEY
from rotorwatch.plans.inputs import FleetInputs

HOLD_OUT_FROM = date(2025, 10, 28)


def learned_power_baseline(
    spark: SparkSession, data_dir: str, hold_out_from: date = HOLD_OUT_FROM
) -> DataFrame:
    """Fit and store each turbine model's power curve, then compare hold-out readings against it."""
    fleet = FleetInputs(spark, data_dir)
    is_training = col("event_ts") < utc_midnight(hold_out_from)
    measured_df = fleet.unfilled().dropna(subset="wind_speed")
    turbines_df = fleet.turbines()
    baseline_df = fit_baseline(measured_df.filter(is_training), turbines_df)
    stored_df = fleet.scratch_store().overwrite(BASELINE, baseline_df)
    hold_out_df = measured_df.filter(~is_training).select(
        *KEY, "wind_speed", "power_output_mw"
    )
    return with_expected_power(hold_out_df, turbines_df, stored_df)


def learned_speed_fill(
    spark: SparkSession, data_dir: str, hold_out_from: date = HOLD_OUT_FROM
) -> DataFrame:
    """Estimate wind speed from a turbine's power and its neighbours, alongside measured values."""
    fleet = FleetInputs(spark, data_dir)
    return speed_estimate.estimate_speeds(
        fleet.unfilled(), fleet.turbines(), utc_midnight(hold_out_from)
    )


def fault_day_classifier(
    spark: SparkSession, data_dir: str, hold_out_from: date = HOLD_OUT_FROM
) -> DataFrame:
    """Predict each turbine-day's fault probability, alongside its label from the service log."""
    fleet = FleetInputs(spark, data_dir)
    return fault_classifier.score_fault_days(
        fleet.unfilled(), fleet.turbines(), fleet.tickets(), utc_midnight(hold_out_from)
    )


def six_hour_power_forecast(
    spark: SparkSession, data_dir: str, hold_out_from: date = HOLD_OUT_FROM
) -> DataFrame:
    """Forecast each turbine's hourly power six hours ahead, alongside actual values."""
    return forecast.forecast_power(
        FleetInputs(spark, data_dir).unfilled(), utc_midnight(hold_out_from)
    )


def turbine_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form four turbine clusters by load in four speed bands to find peers and underperformers."""
    fleet = FleetInputs(spark, data_dir)
    profiles_df = clusters.load_profiles(
        fleet.unfilled(), fleet.turbines(), fleet.models()
    )
    return clusters.cluster_profiles(profiles_df)


def unusual_reading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rarity of each reading's combination of speed, direction, power and their deltas."""
    fleet = FleetInputs(spark, data_dir)
    return unusual.score_readings(fleet.unfilled(), fleet.turbines())
