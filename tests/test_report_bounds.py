"""Boundary tests for reports and scores against hand-computed values."""

from datetime import date

import pytest
from pytest import approx

from rotorwatch.anomalies.peers import score_wind_adjusted, score_within_model
from rotorwatch.anomalies.tickets import backtest_thresholds
from rotorwatch.operators.scoring import score_fleet
from rotorwatch.production.curves import compute_measured_curves, with_warranted_power
from rotorwatch.production.energy import (
    compute_capacity_factors,
    summarise_by_local_day,
)
from rotorwatch.production.neighbours import compute_power_correlation
from rotorwatch.production.outages import find_idle_episodes
from rotorwatch.production.ramps import find_steep_ramps
from tests.builders import (
    MEANS_SCHEMA,
    READINGS_SCHEMA,
    TICKETS_SCHEMA,
    TURBINES_SCHEMA,
    make_daily_means,
    make_model_specs,
    make_df,
    at_hour,
    make_turbines,
    collect_tuples,
    parse_utc,
    values,
)


def make_reading(turbine_id, hour, power=1.0, speed=8.0, direction=90.0) -> tuple:
    return turbine_id, at_hour(hour), speed, direction, float(power)


def test_backtest_uses_exclusive_thresholds_and_counts_each_turbine_day_once(spark):
    z_scores = {"A": -2.5, "B": 2.0, "C": 2.25, "D": 0.0, "E": 0.0}
    score_rows = [
        (turbine_id, at_hour(0), at_hour(24), 1.0, z)
        for turbine_id, z in z_scores.items()
    ]
    scores = make_df(spark, f"{MEANS_SCHEMA}, z_score double", score_rows)
    ticket_rows = [
        (1, " A ", "fault", at_hour(23), None),
        (2, "A", "fault", at_hour(1), at_hour(2)),
        (3, "B", "fault", at_hour(-5), at_hour(0.01)),
        (4, "C", "fault", at_hour(-5), at_hour(0)),
        (5, "D", "fault", at_hour(3), at_hour(3)),
        (6, "E", "planned", at_hour(1), at_hour(2)),
        (7, "E", "fault", at_hour(24), None),
    ]
    assert collect_tuples(
        backtest_thresholds(
            scores, make_df(spark, TICKETS_SCHEMA, ticket_rows), [1.5, 2.0, 2.5]
        )
    ) == [
        (1.5, 2, 1, 0, 2, 2 / 3, 1.0),
        (2.0, 1, 1, 1, 2, 0.5, 0.5),
        (2.5, 0, 0, 2, 3, None, 0.0),
    ]


def test_unregistered_and_null_model_turbines_share_a_peer_group(spark):
    model_by_turbine = {"T00": "M", "T01": "M", "T02": "M", "T03": "N", "T04": None}
    turbines = make_df(
        spark,
        TURBINES_SCHEMA,
        [
            (turbine_id, 1, model_code, 0, 0)
            for turbine_id, model_code in model_by_turbine.items()
        ],
    )
    scored = score_within_model(
        make_daily_means(spark, [1, 2, 3, 50, 10, 20, 30]), turbines
    )
    assert values(scored, "peer_count") == [3, 3, 3, 1, 3, 3, 3]
    assert values(scored, "z_score") == approx([-1, 0, 1, 0, -1, 0, 1])


def test_peer_scores_match_fleet_scores_for_single_model_fleet(spark):
    summary = make_daily_means(spark, [2, 2, 2, 2, 2, 0])
    scored = score_within_model(
        summary, make_turbines(spark, *(f"T{n:02}" for n in range(6)))
    )
    assert values(scored, "z_score") == approx(values(score_fleet(summary), "z_score"))
    assert values(scored, "is_anomaly") == [False] * 5 + [True]


def test_wind_adjusted_score_uses_lower_median_power_per_speed_bin(spark):
    rows = [
        make_reading("A", 0, 1),
        make_reading("B", 0, 2, 8.49),
        make_reading("C", 0, 9, 8.5),
    ]
    rows += [
        make_reading("A", 1, 3, 8.5),
        make_reading("A", 2, 99, None),
        make_reading("D", 0, 0, 1.0),
    ]
    scored = score_wind_adjusted(
        make_df(spark, READINGS_SCHEMA, rows),
        make_turbines(spark, *"ABCD"),
        threshold=1.0,
    )
    columns = (
        "turbine_id",
        "reading_count",
        "performance_ratio",
        "z_score",
        "is_anomaly",
    )
    assert collect_tuples(scored, *columns) == [
        ("A", 2, 1.0, -1.0, False),
        ("B", 1, 2.0, 0.0, False),
        ("C", 1, 3.0, 1.0, False),
    ]


def test_power_curve_weights_readings_equally_and_counts_distinct_turbines(any_spark):
    rows = [make_reading("A", hour, hour, 8.0) for hour in range(1, 11)] + [
        make_reading("B", 0, 22, 8.44)
    ]
    rows += [
        make_reading("B", 1, 0, 8.5),
        make_reading("B", 2, 99, None),
        make_reading("unregistered", 0, 99),
    ]
    rows += [make_reading("no vane", 0, 99, direction=None)]
    turbines = make_turbines(any_spark, "A", "B", "no vane")
    assert collect_tuples(
        compute_measured_curves(make_df(any_spark, READINGS_SCHEMA, rows), turbines)
    ) == [
        ("M", 8.0, 11, 2, approx(8.04), 7.0, 2.0, 6.0, 10.0),
        ("M", 8.5, 1, 1, 8.5, 0.0, 0.0, 0.0, 0.0),
    ]


def test_warranted_power_is_interpolated_and_zero_beyond_curve(spark):
    rows = [("M", speed) for speed in (0.0, 2.5, 10.0, 25.0, 25.01)]
    readings = make_df(spark, "model_code string, wind_speed double", rows)
    warranted = with_warranted_power(readings, make_model_specs(spark))
    assert values(warranted, "warranted_mw", "wind_speed") == [0.0, 0.5, 2.0, 2.0, 0.0]


def test_energy_totals_reconcile_across_grains_including_null_site(spark):
    energy_rows = [
        ("A", 24.0, 24.0),
        ("A", 6.0, 6.0),
        ("B", 30.0, 10.0),
        ("C", 99.0, 1.0),
    ]
    daily_energy = make_df(
        spark, "turbine_id string, energy_mwh double, covered_hours double", energy_rows
    )
    turbine_rows = [
        ("A", 1, "M", 0, 0),
        ("B", None, "M", 0, 0),
        ("C", 1, "unknown", 0, 0),
    ]
    assert collect_tuples(
        compute_capacity_factors(
            daily_energy,
            make_df(spark, TURBINES_SCHEMA, turbine_rows),
            make_model_specs(spark),
        )
    ) == [
        ("fleet", None, None, 2, 60.0, 80.0, 0.75),
        ("model", None, "M", 2, 60.0, 80.0, 0.75),
        ("site", None, None, 1, 30.0, 20.0, 1.5),
        ("site", 1, None, 1, 30.0, 60.0, 0.5),
        ("site_model", None, "M", 1, 30.0, 20.0, 1.5),
        ("site_model", 1, "M", 1, 30.0, 60.0, 0.5),
    ]


@pytest.mark.parametrize(
    "zone, used, counts",
    [("Europe/Berlin", "Europe/Berlin", [1, 25, 2]), ("+02:00", "UTC", [3, 24, 1])],
)
def test_local_day_follows_dst_for_named_zone_or_falls_back_to_utc(
    spark, zone, used, counts
):
    start = parse_utc("2025-10-25T21:00")
    rows = [("A", start + (at_hour(n) - at_hour(0)), 8.0, 90.0, 1.0) for n in range(28)]
    sites = make_df(spark, "site_id bigint, time_zone string", [(1, zone)])
    daily_summary = summarise_by_local_day(
        make_df(spark, READINGS_SCHEMA, rows), make_turbines(spark, "A"), sites
    )
    assert collect_tuples(
        daily_summary, "local_date", "time_zone", "reading_count"
    ) == [(date(2025, 10, day), used, count) for day, count in enumerate(counts, 25)]


def test_correlation_requires_pairs_within_one_km_with_24_shared_hours(spark):
    eastings = {"A": 0, "edge": 1000, "far": -1001, "flat": 1, "short": 2}
    turbines = make_df(
        spark,
        TURBINES_SCHEMA,
        [(turbine_id, 1, "M", easting, 0) for turbine_id, easting in eastings.items()],
    )
    rows = [
        make_reading(turbine_id, n, n) for turbine_id in ("A", "far") for n in range(25)
    ]
    rows += [make_reading("edge", n, 50 - 2 * n) for n in range(24)]
    rows += [make_reading("flat", n) for n in range(25)] + [
        make_reading("short", n, n) for n in range(23)
    ]
    assert collect_tuples(
        compute_power_correlation(make_df(spark, READINGS_SCHEMA, rows), turbines)
    ) == [
        ("A", "edge", 1000.0, 24, approx(-1.0)),
        ("A", "flat", 1.0, 25, None),
        ("edge", "flat", 999.0, 24, None),
    ]


def test_idle_episode_requires_two_hours_with_gaps_of_at_most_three_hours(spark):
    idle_hours = {"two": (23, 25), "short": (0, 1.99), "step": (0, 3), "gap": (0, 3.01)}
    midpoint_measures = {
        "cut in": (0, 3.0),
        "cut out": (0, 25.0),
        "ran": (0.001, 8.0),
        "filled": (1, None),
    }
    idle_hours |= dict.fromkeys(midpoint_measures, (0, 2))
    rows = [
        make_reading(turbine_id, hour, 0)
        for turbine_id, hours in idle_hours.items()
        for hour in hours
    ]
    rows += [
        make_reading(turbine_id, 1, *measures)
        for turbine_id, measures in midpoint_measures.items()
    ]
    turbines = make_turbines(spark, *idle_hours)
    assert collect_tuples(
        find_idle_episodes(
            make_df(spark, READINGS_SCHEMA, rows), turbines, make_model_specs(spark)
        )
    ) == [
        ("filled", at_hour(0), at_hour(2), 2, 8.0),
        ("step", at_hour(0), at_hour(3), 2, 8.0),
        ("two", at_hour(23), at_hour(25), 2, 8.0),
    ]


def test_ramp_detection_uses_exclusive_threshold_and_ignores_missing_readings(spark):
    rows = [
        make_reading("A", hour, power)
        for hour, power in {0: 0.2, 1: 0.8, 2: 1.42, 4: 0}.items()
    ]
    rows.append(make_reading("B", 1, 2))
    ramps = find_steep_ramps(
        make_df(spark, READINGS_SCHEMA, rows),
        make_turbines(spark, *"AB"),
        make_model_specs(spark),
    )
    assert collect_tuples(ramps) == [(1, at_hour(2), 1, 0.8, 1.42, 2.0, approx(0.31))]
