"""Tests for per-turbine historical scores, follow-up reports and power curves against hand-computed values."""

import pytest
from pyspark.sql.functions import expr

from rotorwatch.anomalies import follow_up, history
from rotorwatch.production.curves import compute_measured_curves
from tests.builders import (
    READINGS_SCHEMA,
    make_df,
    at_hour,
    make_turbines,
    collect_tuples,
)

SCORES_SCHEMA = (
    "turbine_id string, period_start timestamp, reading_count bigint, z_score double, "
    "is_anomaly boolean"
)


def scores(spark, *rows):
    """Build daily scores from (turbine, day, count, z-score) tuples, flagging |z| > 2."""
    return make_df(
        spark,
        SCORES_SCHEMA,
        [
            (turbine_id, at_hour(24 * day), count, z, abs(z) > 2)
            for turbine_id, day, count, z in rows
        ],
    )


def make_power_readings(spark, *rows):
    return make_df(
        spark,
        READINGS_SCHEMA,
        [(turbine_id, at_hour(hour), 8.0, 90.0, mw) for turbine_id, hour, mw in rows],
    )


def test_worst_turbines_rank_by_low_flags_then_mean_score_then_id(spark):
    z_scores = {"A": [-1.9, -1.9], "B": [-2.1, 2.0], "C": [3.0, -1.0], "D": [1.0, 1.0]}
    rows = [
        (turbine_id, day, 1, z)
        for turbine_id, daily_scores in z_scores.items()
        for day, z in enumerate(daily_scores)
    ]
    worst_turbines = follow_up.get_worst_turbines_per_site(
        scores(spark, *rows), make_turbines(spark, *z_scores)
    )
    assert collect_tuples(worst_turbines, "site_rank", "turbine_id", "low_flags") == [
        (1, "B", 1),
        (2, "A", 0),
        (3, "C", 0),
    ]


def test_only_flagged_periods_are_traced_to_source_files(spark):
    readings = make_power_readings(
        spark, ("A", 0, 1.0), ("A", 5, 2.0), ("A", 23.9, 9.0), ("A", 24, 9.0)
    )
    readings = readings.withColumn(
        "source_file", expr("if(power_output_mw > 5, 'b.csv', 'a.csv')")
    )
    traced = follow_up.trace_anomalies_to_source_files(
        scores(spark, ("A", 0, 3, 2.5), ("A", 1, 1, 2.0)), readings
    )
    assert collect_tuples(traced.drop("turbine_id", "period_start")) == [
        ("a.csv", 2.5, 2, 1.0, 2.0, at_hour(0), at_hour(5)),
        ("b.csv", 2.5, 1, 9.0, 9.0, at_hour(23.9), at_hour(23.9)),
    ]


def test_restatements_prioritise_flag_over_count_and_ignore_score_only_changes(spark):
    old_scores = scores(spark, *((turbine_id, 0, 1, 1.0) for turbine_id in "BCDE"))
    new_scores = scores(
        spark, ("A", 0, 1, 1.0), ("C", 0, 2, 3.0), ("D", 0, 2, 1.0), ("E", 0, 1, 1.5)
    )
    assert collect_tuples(
        follow_up.find_restatements(old_scores, new_scores), "turbine_id", "change_kind"
    ) == [
        ("A", "added"),
        ("B", "removed"),
        ("C", "flag_changed"),
        ("D", "count_changed"),
    ]


def test_history_score_requires_four_of_previous_seven_days(spark):
    ratio_by_day = {0: 1.0, 1: 1.0, 2: 1.0, 3: 3.0, 7: 4.5, 9: 1.0}
    daily_means = make_df(
        spark,
        "turbine_id string, period_start timestamp, avg_power_mw double, fleet_avg_power_mw double",
        [
            ("A", at_hour(96), 1.0, 0.0),
            *(
                ("A", at_hour(24 * day), 2 * ratio, 2.0)
                for day, ratio in ratio_by_day.items()
            ),
        ],
    )
    scored = history.score_against_history(daily_means)
    assert collect_tuples(
        scored, "period_start", "history_days", "z_score", "is_anomaly"
    )[3:] == [
        (at_hour(72), 3, 0.0, False),
        (at_hour(168), 4, pytest.approx(3.0), True),
        (at_hour(216), 3, 0.0, False),
    ]


def test_outlier_requires_twelve_readings_in_trailing_day_and_z_score_above_three(
    any_spark,
):
    # Twelve values with a mean of 10 and a sample standard deviation of 2.
    baseline = [6.0, 14.0, 8.0, 12.0, 9.0, 11.0, 9.0, 11.0, 10.0, 10.0, 10.0, 10.0]
    latest_by_turbine = {"PAST": (24, 16.2), "ON": (24, 16.0), "SHORT": (24.01, 99.0)}
    rows = [
        (turbine_id, hour, mw)
        for turbine_id, latest in latest_by_turbine.items()
        for hour, mw in [*enumerate(baseline), latest]
    ]
    assert collect_tuples(
        history.find_outlier_readings(make_power_readings(any_spark, *rows))
    ) == [("PAST", at_hour(24), 16.2, 12, *map(pytest.approx, (10.0, 2.0, 3.1)))]


def test_power_curve_quantiles_use_nearest_rank(any_spark):
    rows = [
        ("AB"[mw % 2], at_hour(mw), 8.0 + mw % 2 / 4, 90.0, float(mw))
        for mw in range(1, 13)
    ]
    rows += [("A", at_hour(20), 8.5, 90.0, 0.0), ("A", at_hour(21), None, 90.0, 50.0)]
    rows += [("UNREGISTERED", at_hour(0), 8.0, 90.0, 50.0)]
    curves = compute_measured_curves(
        make_df(any_spark, READINGS_SCHEMA, rows), make_turbines(any_spark, "A", "B")
    )
    assert collect_tuples(curves) == [
        ("M", 8.0, 12, 2, 8.125, 6.5, 2.0, 6.0, 11.0),
        ("M", 8.5, 1, 1, 8.5, 0.0, 0.0, 0.0, 0.0),
    ]
