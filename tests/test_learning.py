"""Tests for ML models: holdout accuracy and absence of data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from rotorwatch.functions.instants import HOUR, utc_midnight
from rotorwatch.learning import fault_classifier, forecast, speed_estimate, unusual
from rotorwatch.plans import models
from rotorwatch.plans.inputs import FleetInputs
from tests.builders import READINGS_SCHEMA, TURBINES_SCHEMA, make_df, at_hour, values
from tests.comparison import assert_same_rows, run_statement

HOLD_OUT_CUTOFF = utc_midnight(models.HOLD_OUT_FROM)


def table(df):
    return df.toArrow().to_pandas()


def split_readings(fleet_dir):
    """Split cleaned readings into training and holdout sets, with imputed speeds set to null."""
    readings = run_statement("cleaned_rows", fleet_dir).to_pandas()
    readings["wind_speed"] = readings.wind_speed.where(readings.speed_ok)
    is_holdout = readings.event_ts >= HOLD_OUT_CUTOFF.replace(tzinfo=None)
    return readings[~is_holdout], readings[is_holdout]


@pytest.fixture(scope="module")
def awkward(spark, awkward_fleet):
    fleet = FleetInputs(spark, awkward_fleet)
    return fleet, fleet.unfilled()


def test_turbine_holdout_speeds_do_not_leak_into_its_estimates(awkward):
    fleet, cleaned = awkward
    is_target_turbine = col("turbine_id") == "T01"
    perturbed_speed = when(
        is_target_turbine & (col("event_ts") >= HOLD_OUT_CUTOFF), 70.0
    ).otherwise(col("wind_speed"))

    def get_estimates(readings):
        estimates = speed_estimate.estimate_speeds(
            readings, fleet.turbines(), HOLD_OUT_CUTOFF
        )
        return estimates.where(is_target_turbine).drop("measured_speed")

    assert_same_rows(
        get_estimates(cleaned.withColumn("wind_speed", perturbed_speed)),
        get_estimates(cleaned),
    )


def test_future_readings_do_not_leak_into_forecasts(awkward):
    _, cleaned = awkward
    as_of = HOLD_OUT_CUTOFF + 12 * HOUR
    perturbed_power = when(col("event_ts") >= as_of, 9.0).otherwise(
        col("power_output_mw")
    )

    def get_forecasts(readings):
        forecasts = forecast.forecast_power(readings, HOLD_OUT_CUTOFF)
        return forecasts.where(col("hour_start") < as_of + 6 * HOUR).drop("actual_mw")

    assert_same_rows(
        get_forecasts(cleaned.withColumn("power_output_mw", perturbed_power)),
        get_forecasts(cleaned),
    )


def test_future_tickets_and_readings_do_not_leak_into_fault_scores(awkward):
    fleet, cleaned = awkward
    next_day = HOLD_OUT_CUTOFF + 24 * HOUR

    def get_fault_scores(readings, tickets):
        scored = fault_classifier.score_fault_days(
            readings, fleet.turbines(), tickets, HOLD_OUT_CUTOFF
        )
        return values(scored.where(col("period_start") < next_day), "fault_score")

    point_in_time_scores = get_fault_scores(
        cleaned.where(col("event_ts") < next_day),
        fleet.tickets().where(col("opened_at") < HOLD_OUT_CUTOFF),
    )
    assert point_in_time_scores == pytest.approx(
        get_fault_scores(cleaned, fleet.tickets()), abs=1e-6
    )


def test_injected_anomalies_rank_among_highest_scores(any_spark):
    speeds = [8 + 4 * np.sin(hour / 9) for hour in range(600)]
    rows = [
        ["A", at_hour(hour), speed, 200.0, speed**3 / 500]
        for hour, speed in enumerate(speeds)
    ]
    rows[15][4], rows[300][3] = 0.0, 20.0
    turbines = make_df(any_spark, TURBINES_SCHEMA, [("A", 1, "big", 0, 0)])
    scored = table(
        unusual.score_readings(make_df(any_spark, READINGS_SCHEMA, rows), turbines)
    )
    assert len(scored) == len(rows)
    top_reasons = scored.nlargest(5, "unusualness").set_index("event_ts").main_reason
    assert (
        top_reasons[at_hour(15)].startswith("power")
        and top_reasons[at_hour(300)] == "direction_change"
    )
