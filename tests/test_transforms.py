"""Tests for the four pipeline steps as side-effect-free DataFrame transforms."""

from pathlib import Path

import pytest

from rotorwatch import transforms
from rotorwatch.plans.core import library_transform_chain
from tests.builders import FEED_SCHEMA, make_daily_means, make_feed_row, make_df, values


def test_transform_chain_is_lazy_and_has_no_side_effects(spark):
    raw_df = make_df(spark, FEED_SCHEMA, [make_feed_row("A", 1)]).selectExpr(
        "*", "'mine' AS median_speed"
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def snapshot_state():
        job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup()
        return (
            max(job_ids, default=-1),
            set(checkpoint_dir.iterdir()),
            spark.conf.getAll,
        )

    state_before = snapshot_state()
    cleaned_df = transforms.clean(transforms.standardise(raw_df))
    transforms.score_fleet(transforms.summarise(cleaned_df))
    assert snapshot_state() == state_before
    assert values(cleaned_df, "median_speed") == ["mine"]


def test_error_lists_missing_columns_in_sorted_order(spark):
    with pytest.raises(ValueError, match="power_output_mw, wind_direction, wind_speed"):
        transforms.clean(make_df(spark, "turbine_id string", []))


def test_score_fleet_works_as_standalone_transform(spark):
    scores = transforms.score_fleet(make_daily_means(spark, [0.5] + [3] * 8))
    assert values(scores, "is_anomaly") == [True] + [False] * 8
