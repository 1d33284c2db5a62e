"""Tests for timestamp parsing, ID trimming and deduplication of readings."""

import math

import pytest
from pyspark.sql.functions import col, min_by

from rotorwatch.functions.instants import parse_timestamp
from rotorwatch.operators.readings import (
    KEY,
    dedup_priority,
    deduplicate_readings,
    parse_keyed_rows,
    standardise,
)
from tests.builders import (
    INF,
    NAN,
    RAW_SCHEMA,
    make_df,
    at_hour,
    get_physical_plan,
    collect_tuples,
    parse_utc,
    values,
)

VALID_TIMESTAMPS = {
    "2025-03-04T05:06:07Z": "2025-03-04 05:06:07",
    "  2025-03-04T05:06:07+00:00 ": "2025-03-04 05:06:07",
    "2025-03-04 05:06:07": "2025-03-04 05:06:07",
    "2025-03-04T05:06:07.25": "2025-03-04 05:06:07.250",
    "2025-03-04T05:06:07.123456789Z": "2025-03-04 05:06:07.123456",
    "2025-03-04T00:00:00+05:30": "2025-03-03 18:30:00",
    "2025-03-04T23:00:00-0200": "2025-03-05 01:00:00",
    "2025-03-04 05:06:07 +01": "2025-03-04 04:06:07",
    "2025-03-04 05:06:07 UTC": "2025-03-04 05:06:07",
    "2025-03-04T05:06:07 Asia/Tokyo": "2025-03-03 20:06:07",
    "2025-03-04T05:06": "2025-03-04 05:06:00",
    " 2024-02-29 ": "2024-02-29 00:00:00",
    "1969-12-31T23:59:59Z": "1969-12-31 23:59:59",
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "junk",
    "05:00:00",
    "T05:00:00",
    "2025-02-30",
    "2025-03-04T25:00:00Z",
    "2025-03-04T05:06:07+99:00",
    "2025-03-04 05:06:07 PM",
    "\t2025-03-04",
    "2025-03-04\n",
    "1760263200",
    "now",
]


def parse_timestamps(spark, texts, time_zone="UTC"):
    df = make_df(spark, "place int, text string", enumerate(texts))
    return values(
        df.withColumn("time", parse_timestamp(col("text"), time_zone)), "time", "place"
    )


def test_parses_supported_timestamp_formats(spark):
    assert parse_timestamps(spark, VALID_TIMESTAMPS) == [
        parse_utc(text) for text in VALID_TIMESTAMPS.values()
    ]


def test_invalid_timestamps_parse_to_null(spark):
    assert parse_timestamps(spark, INVALID_TIMESTAMPS) == [None] * len(
        INVALID_TIMESTAMPS
    )


def test_local_times_follow_daylight_saving(spark):
    local_to_utc = {
        "2025-03-09": "2025-03-09 05:00",
        "2025-03-09T02:30:00": "2025-03-09 07:30",
        "2025-11-02 01:30:00": "2025-11-02 05:30",
        "2025-11-02T01:30:00Z": "2025-11-02 01:30",
    }
    assert parse_timestamps(spark, local_to_utc, "America/New_York") == [
        parse_utc(text) for text in local_to_utc.values()
    ]


def test_only_spaces_are_trimmed_from_ids(spark):
    turbine_ids = [None, "", "  ", " T01 ", "T01", "t01", "\t", "T01\u00a0"]
    raw_df = make_df(
        spark,
        RAW_SCHEMA,
        [("2025-06-02", turbine_id, 1.0, 1.0, 1.0) for turbine_id in turbine_ids],
    )
    assert values(standardise(raw_df), "turbine_id") == [
        "\t",
        "T01",
        "T01\u00a0",
        "t01",
    ]


def test_missing_columns_are_reported_in_sorted_order(spark):
    raw_df = make_df(spark, RAW_SCHEMA, []).drop("wind_speed", "timestamp")
    with pytest.raises(ValueError, match="timestamp, wind_speed$"):
        standardise(raw_df)


def test_deduplication_preserves_extra_columns(spark):
    rows = [
        ("2025-06-02T00:00:00Z", "T01", 1.0, 1.0, -1.0, "first"),
        ("2025-06-02T02:00:00+02:00", "T01", 1.0, 1.0, 2.0, "second"),
        (None, "T02", 1.0, 1.0, 2.0, "third"),
    ]
    deduplicated_df = standardise(make_df(spark, f"{RAW_SCHEMA}, note string", rows))
    assert collect_tuples(deduplicated_df, *KEY, "power_output_mw", "note") == [
        ("T01", at_hour(0), 2.0, "second")
    ]


def test_duplicates_rank_by_finite_power_then_wind_then_source_file(spark):
    ranked_duplicates = [
        (1.0, 1.0, 2.0, "z"),
        (NAN, 1.0, -1.0, "z"),
        (INF, 1.0, -1.0, "z"),
        (9.0, NAN, -1.0, "z"),
        (9.0, 1.0, -1.0, "z"),
        (9.0, None, -1.0, "z"),
        (-INF, 1.0, -1.0, "z"),
        (None, 1.0, -1.0, "z"),
        (9.0, 1.0, NAN, "a"),
        (9.0, 1.0, INF, "b"),
        (9.0, 1.0, None, "c"),
    ]
    # Turbine n has the duplicates from rank n onwards, so deduplication must keep rank n.
    rows = [
        ("2025-06-02", f"T{best_rank:02}", *duplicate, rank)
        for best_rank in range(len(ranked_duplicates))
        for rank, duplicate in reversed(list(enumerate(ranked_duplicates)))
        if rank >= best_rank
    ]
    keyed_df = parse_keyed_rows(
        make_df(spark, f"{RAW_SCHEMA}, source_file string, place int", rows)
    )
    top_priority_df = keyed_df.groupBy(*KEY).agg(
        min_by("place", dedup_priority()).alias("place")
    )
    for deduplicated_df in (deduplicate_readings(keyed_df), top_priority_df):
        assert values(deduplicated_df, "place") == list(range(len(ranked_duplicates)))


def test_standardise_leaves_invalid_measures_unchanged(spark):
    row = standardise(
        make_df(spark, RAW_SCHEMA, [("2025-06-02", "T01", 99.0, None, NAN)])
    ).first()
    assert (row.wind_speed, row.wind_direction) == (99.0, None)
    assert math.isnan(row.power_output_mw)


def test_partial_deduplication_runs_before_the_only_shuffle(spark, tiny_fleet):
    raw_df = spark.read.parquet(f"{tiny_fleet}/turbine_readings.parquet")
    plan = get_physical_plan(
        standardise(raw_df.withColumnRenamed("power_output", "power_output_mw"))
    )
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle
