"""Test alternative baselines, trends and ticket matching against hand-computed or brute-force results."""

import random
import statistics
from itertools import combinations, pairwise

import pytest

from rotorwatch.anomalies import peers, robust, tickets, trends
from rotorwatch.operators.scoring import score_fleet
from tests.builders import (
    TICKETS_SCHEMA,
    TURBINES_SCHEMA,
    make_daily_means,
    make_df,
    at_hour,
    collect_tuples,
    values,
)

SCORES_SCHEMA = (
    "turbine_id string, period_start timestamp, period_end timestamp, z_score double"
)


def make_daily_scores(spark, **series):
    """Build a DataFrame of daily z-scores per turbine, omitting days whose score is None."""
    rows = [
        (turbine_id, at_hour(24 * day), at_hour(24 * day + 24), float(score))
        for turbine_id, scores in series.items()
        for day, score in enumerate(scores)
        if score is not None
    ]
    scores = make_df(spark, SCORES_SCHEMA, rows)
    return scores.withColumn("is_anomaly", (scores.z_score > 2) | (scores.z_score < -2))


def test_extreme_outlier_masks_underperforming_turbine_only_in_standard_z_score(spark):
    means = make_daily_means(
        spark, [3000, 0.2] + [3 + number / 100 for number in range(18)]
    )

    def get_anomalous_ids(scores):
        return values(scores.filter("is_anomaly"), "turbine_id")

    assert get_anomalous_ids(score_fleet(means)) == ["T00"]
    assert get_anomalous_ids(robust.score_by_median(means)) == ["T00", "T01"]
    clipped = robust.score_with_sigma_clipping(means)
    assert values(clipped, "removed_in_round") == [1, 2] + [None] * 18


def test_site_baseline_excludes_scored_turbine(spark):
    peer_means = [1.0, 1.002, 1.005]
    means = make_daily_means(
        spark, [1e12, *peer_means], [0.0, *peer_means], [1.003, *peer_means]
    )
    turbines = make_df(
        spark, TURBINES_SCHEMA, [(f"T0{number}", 1, None, 0, 0) for number in range(4)]
    )
    scored = peers.score_against_site(means, turbines).filter("turbine_id = 'T00'")
    mean = statistics.mean(peer_means)
    stddev = statistics.stdev(peer_means)
    expected = [(power - mean) / stddev for power in (1e12, 0.0, 1.003)]
    assert values(scored, "z_score", "period_start") == pytest.approx(
        expected, rel=1e-9
    )


def test_streak_ends_on_normal_day_missing_day_or_sign_change(spark):
    streaks = trends.find_anomaly_streaks(
        make_daily_scores(spark, A=[-3, -5, 0, -3, None, -3, 4])
    )
    assert collect_tuples(
        streaks, "streak_start", "side", "period_count", "peak_z"
    ) == [
        (at_hour(0), "low", 2, -5.0),
        (at_hour(72), "low", 1, -3.0),
        (at_hour(120), "low", 1, -3.0),
        (at_hour(144), "high", 1, 4.0),
    ]


def test_cusum_accumulates_across_gaps_and_resets_after_alarm(spark):
    alarms = trends.compute_cusum_alarms(
        make_daily_scores(spark, A=[1, -3, None, -3, -1, -1, 9])
    )
    assert values(alarms, "drift", "period_start") == [0.0, 2.5, 5.0, 5.5, 0.5, 0.0]
    assert collect_tuples(alarms.filter("is_alarm"), "period_start") == [(at_hour(96),)]


def compute_segmentation_cost(series, boundaries):
    segments = [series[start:end] for start, end in pairwise(boundaries)]
    return sum(len(segment) * statistics.pvariance(segment) + 4 for segment in segments)


def find_min_segmentation_cost(series):
    change_point_sets = (
        points
        for count in range(5)
        for points in combinations(range(1, len(series)), count)
    )
    candidates = ([0, *points, len(series)] for points in change_point_sets)
    valid = [
        boundaries
        for boundaries in candidates
        if all(b - a >= 3 for a, b in pairwise(boundaries))
    ]
    return min(
        compute_segmentation_cost(series, boundaries)
        for boundaries in valid or [[0, len(series)]]
    )


def test_change_point_segmentation_has_minimum_cost(spark):
    rng = random.Random(3)
    series = {
        f"T{number:02}": [
            rng.gauss(3 * (day // 4 % 2), 1.5) for day in range(number % 14 + 1)
        ]
        for number in range(42)
    }
    segments = trends.segment_by_change_points(make_daily_scores(spark, **series))
    actual = collect_tuples(
        segments, "turbine_id", "segment_start", "period_count", "mean_z"
    )
    for turbine_id, scores in series.items():
        boundaries = [0]
        for _, start, count, mean in (row for row in actual if row[0] == turbine_id):
            assert start == at_hour(24 * boundaries[-1]) and count >= min(
                3, len(scores)
            )
            assert mean == pytest.approx(
                statistics.mean(scores[boundaries[-1] :][:count])
            )
            boundaries.append(boundaries[-1] + count)
        assert boundaries[-1] == len(scores)
        assert compute_segmentation_cost(scores, boundaries) == pytest.approx(
            find_min_segmentation_cost(scores), abs=1e-9
        )


def test_overlapping_ticket_hours_are_not_double_counted(any_spark):
    intervals = [(1, 9), (2, 3), (8, 10.5), (22, 48), (5, 4), (6, 6), (95, None)]
    rows = [
        (n, " A", None, at_hour(start), end and at_hour(end))
        for n, (start, end) in enumerate(intervals)
    ]
    scores = make_daily_scores(any_spark, A=[3] * 5)
    matched_df = tickets.match_anomalies_to_tickets(
        scores, make_df(any_spark, TICKETS_SCHEMA, rows)
    )
    assert values(matched_df, "ticket_count", "period_start") == [4, 1, 0, 1, 1]
    assert values(matched_df, "covered_hours", "period_start") == [
        11.5,
        24.0,
        0.0,
        1.0,
        24.0,
    ]
