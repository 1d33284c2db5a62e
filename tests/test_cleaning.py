"""Tests for range validation, power filtering and median imputation."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rotorwatch.operators.cleaning import (
    clean,
    clean_unfilled,
    compute_histogram_wind_medians,
    compute_wind_medians,
)
from rotorwatch.operators.quantiles import planned_quantiles
from rotorwatch.operators.readings import KEY, MEASURES
from rotorwatch.operators.skew import GROUP_ROWS_CONF
from tests.builders import (
    INF,
    NAN,
    READINGS_SCHEMA,
    make_df,
    at_hour,
    collect_tuples,
    values,
)


def make_series(spark, *measures):
    return make_df(
        spark,
        READINGS_SCHEMA,
        [("T01", at_hour(hour), *row) for hour, row in enumerate(measures)],
    )


def test_imputes_invalid_wind_and_drops_invalid_power(spark):
    readings = make_series(
        spark, (6.5, 200.0, 1.2), (None, 512.0, 0.8), (7.0, 210.0, -0.4)
    )
    assert collect_tuples(clean(readings), *KEY, *MEASURES) == [
        ("T01", at_hour(0), 6.5, 200.0, 1.2),
        ("T01", at_hour(1), 6.5, 200.0, 0.8),
    ]


def test_power_must_be_finite_and_non_negative(spark):
    powers = [0.0, 1e6, -0.001, None, NAN, INF, -INF]
    cleaned = clean(make_series(spark, *((5.0, 5.0, power) for power in powers)))
    assert values(cleaned, "power_output_mw", "event_ts") == [0.0, 1e6]


def test_out_of_range_wind_is_set_to_null(spark):
    winds = [
        (0.0, 0.0),
        (75.0, 359.999),
        (75.001, 360.0),
        (-0.001, -0.001),
        (NAN, NAN),
        (INF, INF),
    ]
    unfilled = clean_unfilled(make_series(spark, *((*wind, 1.0) for wind in winds)))
    assert values(unfilled, "wind_speed", "event_ts") == [0.0, 75.0, *[None] * 4]
    assert values(unfilled, "wind_direction", "event_ts") == [0.0, 359.999, *[None] * 4]


def test_imputes_lower_median_of_readings_with_valid_power(any_spark):
    measured = [(speed, 5.0, 1.0) for speed in (4.0, 3.0, 2.0, 1.0)]
    readings = make_series(
        any_spark, (None, 5.0, 1.0), *measured, *[(50.0, 5.0, -1.0)] * 9
    )
    assert values(clean(readings), "wind_speed", "event_ts")[0] == 2.0


def test_drops_turbines_with_no_valid_speed_or_no_valid_direction(spark):
    rows = [
        ("no speed", at_hour(0), None, 5.0, 1.0),
        ("no direction", at_hour(0), 5.0, 360.0, 1.0),
        ("one of each", at_hour(0), None, 5.0, 1.0),
        ("one of each", at_hour(99), 5.0, None, 1.0),
    ]
    for clean_fn in (clean, clean_unfilled):
        assert (
            values(clean_fn(make_df(spark, READINGS_SCHEMA, rows)), "turbine_id")
            == ["one of each"] * 2
        )


@pytest.mark.parametrize(("group_rows", "partitions"), [(1_000_000, 8), (50_000, 3)])
def test_large_group_medians_are_exact_regardless_of_config(
    spark, group_rows, partitions
):
    session, row_count = spark.newSession(), 200_000
    session.conf.set(GROUP_ROWS_CONF, group_rows)
    valid_readings = session.range(row_count, numPartitions=partitions).select(
        lit("T01").alias("turbine_id"),
        (col("id") * 7919 % row_count / row_count * 0.01).alias("wind_speed"),
        (col("id") / row_count * 360).alias("wind_direction"),
    )
    median_fraction = (row_count / 2 - 1) / row_count
    for medians in (
        compute_wind_medians(valid_readings),
        compute_histogram_wind_medians(valid_readings, planned_quantiles),
    ):
        assert medians.collect() == [
            ("T01", row_count, row_count, median_fraction * 0.01, median_fraction * 360)
        ]
