"""Boundary tests for feed audits and repairs, using hand-computed cases at and just past each threshold."""

from datetime import date

import pytest

from rotorwatch.operators.readings import parse_keyed_rows
from rotorwatch.quality import coverage, feed, repair
from tests.builders import (
    FEED_SCHEMA,
    INF,
    NAN,
    READINGS_SCHEMA,
    TURBINES_SCHEMA,
    make_feed_row,
    make_df,
    at_hour,
    make_turbines,
    collect_tuples,
)

MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)


def keyed(spark, *rows):
    return parse_keyed_rows(make_df(spark, FEED_SCHEMA, rows))


def make_readings(spark, *rows):
    """Build a readings DataFrame from (turbine ID, hour, wind speed, power) tuples."""
    return make_df(
        spark,
        READINGS_SCHEMA,
        [(turbine_id, at_hour(hour), v, 90.0, mw) for turbine_id, hour, v, mw in rows],
    )


def test_exact_duplicates_are_not_conflicts_and_max_power_ignores_infinity(spark):
    df = keyed(
        spark,
        make_feed_row("A", 0),
        make_feed_row("A", 1),
        make_feed_row(" A", 1, received=9, file="b.csv"),
        *(make_feed_row("A", 2, power) for power in (1.0, 3.0, 3.0, INF)),
    )
    assert collect_tuples(feed.find_duplicate_keys(df)) == [
        ("A", at_hour(1), 2, 2, 1, False, 1.0, 1.0, at_hour(2), at_hour(9)),
        ("A", at_hour(2), 4, 1, 3, True, 1.0, 3.0, at_hour(3), at_hour(3)),
    ]


def test_profile_assigns_each_value_to_exactly_one_category(spark):
    speeds = [None, NAN, INF, -0.1, 75.1, 0.0, 75.0]
    profile = feed.profile_values(
        make_df(spark, FEED_SCHEMA, [make_feed_row("A", 0, speed=v) for v in speeds])
    )
    assert collect_tuples(profile.filter("measure = 'wind_speed'")) == [
        (MONDAY, "wind_speed", 1, 2, 2, 2, 0.0, 75.0, 37.5, pytest.approx(75 / 2**0.5))
    ]


def test_unregistered_ids_are_matched_on_alphanumeric_characters(spark):
    df = keyed(
        spark,
        *(
            make_feed_row(turbine_id, 0)
            for turbine_id in ("WT1", "wt-1", "wt-1", "X9", "??")
        ),
    )
    unregistered_df = feed.find_unregistered_ids(
        df, make_turbines(spark, "WT1", "WT_1", "--")
    )
    assert collect_tuples(
        unregistered_df, "turbine_id", "reading_count", "likely_id"
    ) == [
        ("??", 1, None),
        ("X9", 1, None),
        ("wt-1", 1, "WT1"),
    ]


def test_late_reading_counts_use_exclusive_thresholds_and_earliest_arrival(spark):
    delays = [24, 24.5, 48, 48.5, 168, 168.5]
    first_arrivals = [
        make_feed_row(f"T{n}", 0, received=delay) for n, delay in enumerate(delays)
    ]
    df = keyed(spark, *first_arrivals, make_feed_row("T0", 0, received=999))
    assert collect_tuples(feed.compute_arrival_delays(df)) == [
        (MONDAY, 6, 5, 3, 1, 80.25, 168.5)
    ]


def test_completeness_counts_distinct_hours_on_in_service_days_only(spark):
    turbines = make_df(
        spark,
        "turbine_id string, commissioned_on date, retired_on date",
        [("A", None, None), ("NEW", TUESDAY, None), ("OLD", None, MONDAY)],
    )
    readings = make_readings(
        spark, *(("A", hour, 8.0, 1.0) for hour in (0, 0.5, 1, 23.9, 24))
    )
    assert collect_tuples(coverage.compute_completeness(readings, turbines)) == [
        ("A", MONDAY, 4, 3, 0.125, False),
        ("A", TUESDAY, 1, 1, 1 / 24, False),
        ("NEW", TUESDAY, 0, 0, 0.0, True),
        ("OLD", MONDAY, 0, 0, 0.0, True),
    ]


def test_site_alerts_trigger_only_above_rate_thresholds(spark):
    full_days = [
        (turbine_id, day, 24) for turbine_id in "BCDE" for day in (MONDAY, TUESDAY)
    ]
    coverage_df = make_df(
        spark,
        "turbine_id string, event_date date, hours_covered int",
        [("A", MONDAY, 12), ("A", TUESDAY, 11), *full_days],
    )
    df = keyed(
        spark,
        *(make_feed_row("A", hour) for hour in (0, *range(19), 24, *range(24, 42))),
    )
    alerts = coverage.build_site_alerts(df, coverage_df, make_turbines(spark, *"ABCDE"))
    assert collect_tuples(alerts, "event_date", "alert", "affected", "total") == [
        (TUESDAY, "duplicate_keys", 1, 19),
        (TUESDAY, "missing_data", 13, 120),
    ]


def test_interpolates_speed_across_gaps_of_at_most_six_hours(any_spark):
    speeds = {19: None, 20: 4.0, 21.5: None, 26: 8.0, 27: None, 32.5: 2.0, 33: None}
    readings = make_readings(
        any_spark, *(("A", hour, speed, 1.0) for hour, speed in speeds.items())
    )
    assert collect_tuples(repair.interpolate_speed(readings).drop("turbine_id")) == [
        (at_hour(19), None, at_hour(20), None),
        (at_hour(21.5), at_hour(20), at_hour(26), 5.0),
        (at_hour(27), at_hour(26), at_hour(32.5), None),
        (at_hour(33), at_hour(32.5), None, None),
    ]


def test_speed_imputation_weights_peers_equally_and_excludes_self_and_other_sites(
    spark,
):
    sites = {"A": 1, "B": 1, "C": 1, "FAR": 2}
    turbines = make_df(
        spark,
        TURBINES_SCHEMA,
        [(turbine_id, site, "M", 0, 0) for turbine_id, site in sites.items()],
    )
    readings = make_readings(
        spark,
        ("A", 0, None, 1.0),
        ("A", 0.5, 70.0, 1.0),
        ("A", 1, 99.0, 1.0),
        ("A", 2, None, -1.0),
        ("B", 0, 2.0, 1.0),
        ("B", 0.5, 4.0, -1.0),
        ("C", 0.9, 9.0, 1.0),
        ("FAR", 0, 50.0, 1.0),
    )
    assert collect_tuples(repair.impute_speed_from_site(readings, turbines)) == [
        ("A", at_hour(0), 2, 6.0),
        ("A", at_hour(1), 0, None),
    ]


def test_forward_fills_power_to_hourly_grid_while_under_three_hours_old(spark):
    readings = make_readings(
        spark,
        *(("A", hour, 8.0, mw) for hour, mw in [(0, 1.0), (5.2, 2.0), (5.5, 3.0)]),
    )
    assert collect_tuples(
        repair.align_to_hours(readings), "grid_ts", "power_output_mw"
    ) == [
        *((at_hour(hour), 1.0) for hour in (0, 1, 2)),
        *((at_hour(hour), 3.0) for hour in (6, 7, 8)),
    ]
