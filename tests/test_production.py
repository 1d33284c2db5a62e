"""Tests for energy production and losses, wind directions and distributions, and incidents."""

import math
import random
from datetime import date

import numpy as np
import pytest

from rotorwatch.plans.reports import site_weibull_fit
from rotorwatch.production import energy, outages, reliability
from tests.builders import (
    READINGS_SCHEMA,
    TICKETS_SCHEMA,
    TURBINES_SCHEMA,
    make_model_specs,
    make_df,
    at_hour,
    collect_tuples,
)

SPEED_RANGES_SCHEMA = "model_code string, cut_in_speed double, cut_out_speed double"


def test_daily_energy_caps_reading_duration_at_one_hour_and_splits_at_midnight(
    any_spark,
):
    power_by_hour = {20: 1.0, 20.25: 2.0, 23.5: 4.0}
    rows = [("A", at_hour(hour), 5.0, 5.0, mw) for hour, mw in power_by_hour.items()]
    cleaned = make_df(any_spark, READINGS_SCHEMA, rows)
    assert collect_tuples(
        energy.compute_daily_energy(cleaned),
        "event_date",
        "covered_hours",
        "energy_mwh",
    ) == [
        (date(2025, 6, 2), 1.75, 4.25),
        (date(2025, 6, 3), 0.5, 2.0),
    ]


def test_overlapping_tickets_attribute_lost_energy_to_fault_only(any_spark):
    powers = [3.0, 3.0, 3.0, 3.0, 0.0, 1.0, 2.5]
    rows = [("A", at_hour(hour), 9.0, 5.0, mw) for hour, mw in enumerate(powers)]
    ticket_rows = [
        (1, "A", "planned", at_hour(4), at_hour(6)),
        (2, " A", "fault", at_hour(4.9), at_hour(5)),
    ]
    losses = reliability.compute_lost_energy(
        make_df(any_spark, READINGS_SCHEMA, rows),
        make_df(any_spark, TURBINES_SCHEMA, [("A", 1, "big", 0, 0)]),
        make_model_specs(any_spark),
        make_df(any_spark, TICKETS_SCHEMA, ticket_rows),
    )
    assert collect_tuples(losses, "cause", "hour_count", "lost_mwh") == [
        ("fault", 1, 3.0),
        ("no_ticket", 5, 0.5),
        ("planned", 1, 2.0),
    ]


def test_availability_weights_hours_equally_and_excludes_wind_outside_operating_range(
    spark,
):
    readings = [
        (0, 9.0, 1.0),
        (1, 9.0, 0.0),
        (1.5, 9.0, 1.0),
        (2, 3.0, 0.0),
        (3, 30.0, 0.0),
    ]
    weekly_availability = outages.compute_availability(
        make_df(
            spark,
            READINGS_SCHEMA,
            [("A", at_hour(hour), speed, 5.0, mw) for hour, speed, mw in readings],
        ),
        make_df(spark, TURBINES_SCHEMA, [("A", 1, "big", 0, 0)]),
        make_df(spark, SPEED_RANGES_SCHEMA, [("big", 3.0, 25.0)]),
    )
    assert collect_tuples(
        weekly_availability, "windy_hours", "running_hours", "availability"
    ) == [(2, 1.5, 0.75)]


def fit_weibull_by_bisection(speeds):
    if len(speeds) < 30 or len(set(speeds)) == 1:
        return None, None
    scaled = np.array(speeds) / max(speeds)
    low, high = 1e-3, 1e7
    for _ in range(100):
        shape = math.sqrt(low * high)
        log_speeds = np.log(scaled)
        score = (
            np.average(log_speeds, weights=scaled**shape)
            - log_speeds.mean()
            - 1 / shape
        )
        low, high = (shape, high) if score < 0 else (low, shape)
    scale = max(speeds) * np.mean(scaled**shape) ** (1 / shape)
    return pytest.approx(shape, rel=1e-9), pytest.approx(scale, rel=1e-9)


def test_cascading_outages_of_adjacent_turbines_form_one_incident(spark):
    adjacent_turbines = [(f"T{n:02}", 1, None, 1000 * n, 0) for n in range(12)]
    isolated_turbines = [
        ("far", 1, None, 0, 1001),
        ("other site", 2, None, 0, 0),
        ("nowhere", 1, None, None, 0),
    ]
    episodes = [
        (turbine_id, at_hour(9 * n), at_hour(9 * n + 9))
        for n, (turbine_id, *_) in enumerate(adjacent_turbines)
    ]
    episodes += [
        (turbine_id, at_hour(0), at_hour(5)) for turbine_id, *_ in isolated_turbines
    ] + [("T00", at_hour(18.5), at_hour(21))]
    incidents = outages.group_into_incidents(
        make_df(
            spark,
            "turbine_id string, episode_start timestamp, episode_end timestamp",
            episodes,
        ),
        make_df(spark, TURBINES_SCHEMA, adjacent_turbines + isolated_turbines),
    )
    assert collect_tuples(incidents.drop("turbine_id", "episode_start").distinct()) == [
        ("T00", at_hour(0), at_hour(108), 12),
        ("T00", at_hour(18.5), at_hour(21), 1),
        *(
            (turbine_id, at_hour(0), at_hour(5), 1)
            for turbine_id in ("far", "nowhere", "other site")
        ),
    ]
