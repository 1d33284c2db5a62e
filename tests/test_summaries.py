"""Tests for period boundaries, summary statistics and rollups of pre-aggregated summaries."""

import math
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from rotorwatch.operators.summaries import roll_up, aggregate_rolling_windows, summarise
from tests.builders import make_df, at_hour, collect_tuples, parse_utc
from tests.comparison import assert_same_rows

POWER_SCHEMA = "turbine_id string, event_ts timestamp, power_output_mw double"


def test_computes_statistics_over_half_open_periods(spark):
    rows = [
        ("T01", at_hour(0), 2.0),
        ("T01", at_hour(23.99), 6.0),
        ("T01", at_hour(24), 5.0),
    ]
    assert collect_tuples(
        summarise(make_df(spark, POWER_SCHEMA, [*rows, ("T01", None, 9.0)]))
    ) == [
        (
            "T01",
            at_hour(0),
            at_hour(24),
            2.0,
            6.0,
            4.0,
            math.sqrt(8),
            2,
            date(2025, 6, 2),
        ),
        ("T01", at_hour(24), at_hour(48), 5.0, 5.0, 5.0, None, 1, date(2025, 6, 3)),
    ]


@pytest.mark.parametrize(
    ("hours", "instant", "start"),
    [
        (5, "2025-03-04 00:30", "2025-03-03 20:00"),
        (168, "2025-03-04 00:30", "2025-02-27 00:00"),
        (24, "1969-12-31 23:59", "1969-12-31 00:00"),
    ],
)
def test_periods_are_aligned_to_unix_epoch(spark, hours, instant, start):
    summary = summarise(
        make_df(spark, POWER_SCHEMA, [("T01", parse_utc(instant), 1.0)]), hours
    )
    assert collect_tuples(summary, "period_start") == [(parse_utc(start),)]


def test_time_zone_affects_period_date_but_not_period_start(spark):
    readings = make_df(
        spark, POWER_SCHEMA, [("T01", parse_utc("2025-03-04 12:00"), 1.0)]
    )
    summary = summarise(readings, time_zone="America/New_York")
    assert collect_tuples(summary, "period_start", "period_date") == [
        (parse_utc("2025-03-04"), date(2025, 3, 3))
    ]


@pytest.mark.parametrize("hours", [0, -1, 1.5, True, "24"])
def test_window_hours_must_be_a_positive_integer(spark, hours):
    with pytest.raises(ValueError, match="window_hours"):
        summarise(make_df(spark, POWER_SCHEMA, []), hours)


def test_roll_up_is_numerically_stable_for_large_values_with_low_variance(spark):
    hours = [0, 1, 2, 30, 50, 51, 100]
    readings = make_df(
        spark,
        POWER_SCHEMA,
        [("T01", at_hour(hour), 1e6 + hour / 100) for hour in hours],
    )
    assert_same_rows(roll_up(summarise(readings), 168), summarise(readings, 168))


def test_roll_up_rejects_periods_that_cross_a_window_boundary(spark):
    summary = summarise(
        make_df(spark, POWER_SCHEMA, [("T01", parse_utc("2025-03-04 00:30"), 1.0)]), 5
    )
    with pytest.raises(SparkRuntimeException, match="straddles"):
        roll_up(summary, 24).collect()


def test_each_reading_is_counted_in_four_rolling_windows(spark):
    summary = summarise(
        make_df(
            spark, POWER_SCHEMA, [("T01", at_hour(1), 1.0), ("T01", at_hour(7), 3.0)]
        ),
        6,
    )
    assert collect_tuples(
        aggregate_rolling_windows(summary, 6),
        "window_start",
        "reading_count",
        "avg_power_mw",
    ) == [
        (at_hour(-18), 1, 1.0),
        (at_hour(-12), 2, 2.0),
        (at_hour(-6), 2, 2.0),
        (at_hour(0), 2, 2.0),
        (at_hour(6), 1, 3.0),
    ]
