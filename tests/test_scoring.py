"""Tests for fleet baselines, z-scores, anomaly flags and the operator's anomaly report."""

import pytest

from rotorwatch.operators.scoring import get_earliest_anomalies, score_fleet
from tests.builders import (
    NAN,
    make_daily_means,
    at_hour,
    get_physical_plan,
    collect_tuples,
    values,
)


def get_anomalous_turbine_ids(scores):
    return values(scores.filter("is_anomaly"), "turbine_id")


def test_flags_underperforming_turbine_and_preserves_all_rows(any_spark):
    scores = score_fleet(make_daily_means(any_spark, [1.0] + [4.0] * 8))
    assert values(scores, "z_score") == pytest.approx([-8 / 3] + [1 / 3] * 8)
    assert values(scores, "fleet_avg_power_mw") == pytest.approx([11 / 3] * 9)
    assert values(scores, "fleet_stddev_mw") == pytest.approx([1.0] * 9)
    assert get_anomalous_turbine_ids(scores) == ["T00"]


def test_default_threshold_needs_at_least_six_turbines_to_flag_anomaly(spark):
    scores = score_fleet(
        make_daily_means(spark, [1e6, 1, 1, 1, 1], [1e6, 1, 1, 1, 1, 1])
    )
    assert collect_tuples(scores.filter("is_anomaly"), "period_start") == [
        (at_hour(24),)
    ]


def test_z_score_is_zero_when_stddev_is_null_or_zero(spark):
    scores = score_fleet(make_daily_means(spark, [3.0], [2.0, 2.0]))
    assert collect_tuples(scores, "fleet_stddev_mw", "z_score", "is_anomaly") == [
        (None, 0.0, False),
        (0.0, 0.0, False),
        (0.0, 0.0, False),
    ]


def test_score_equal_to_threshold_is_not_flagged(spark):
    means = make_daily_means(spark, [1, 2, 3])
    assert get_anomalous_turbine_ids(score_fleet(means, threshold=1.0)) == []
    assert get_anomalous_turbine_ids(score_fleet(means, threshold=0.99)) == [
        "T00",
        "T02",
    ]


def test_min_stddev_prevents_false_positives_from_rounding_error(spark):
    assert (
        get_anomalous_turbine_ids(
            score_fleet(
                make_daily_means(spark, [0.3] * 10 + [0.1 + 0.2]), min_stddev=1e-9
            )
        )
        == []
    )


def test_rescoring_replaces_existing_scores(spark):
    scored = score_fleet(make_daily_means(spark, [1, 2, 3]))
    rescored = score_fleet(scored, threshold=0.5)
    assert sorted(rescored.columns) == sorted(scored.columns)
    assert get_anomalous_turbine_ids(rescored) == ["T00", "T02"]


@pytest.mark.parametrize("threshold", [0, -2.0, NAN])
def test_threshold_must_be_positive(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        score_fleet(make_daily_means(spark, [1]), threshold)


def test_report_returns_earliest_anomalies_regardless_of_severity(spark):
    scores = score_fleet(
        make_daily_means(spark, [1, 2, 3], [0, 1, 1, 1, 1, 1]), threshold=0.9
    )
    report = get_earliest_anomalies(scores, limit=2)
    assert collect_tuples(report, "period_start", "turbine_id") == [
        (at_hour(0), "T00"),
        (at_hour(0), "T02"),
    ]


def test_scoring_plan_has_no_window_operator(spark):
    assert "Window" not in get_physical_plan(
        score_fleet(make_daily_means(spark, [1, 2, 3]))
    )
