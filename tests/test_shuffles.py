"""Tests that readings are range-partitioned by date once and written without another shuffle."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rand, spark_partition_id
from rotorwatch.jobs.batch import load_exports
from rotorwatch.operators.ranges import reduce_in_ranges, reduce_planned
from rotorwatch.operators.readings import KEY, standardise
from rotorwatch.operators.skew import bloom_filter_join, split_by_bloom_filter
from rotorwatch.plans.catalog import get_named_queries
from rotorwatch.quality.rejections import find_rejected_rows
from rotorwatch.quality.repair import compute_peer_speeds
from rotorwatch.sources import dense
from tests.builders import (
    CORRECTIONS_SCHEMA,
    FEED_SCHEMA,
    CSV_HEADER,
    READINGS_SCHEMA,
    TICKETS_SCHEMA,
    make_model_specs,
    make_feed_row,
    make_df,
    at_hour,
    get_physical_plan,
    make_turbines,
    collect_tuples,
    values,
)

QUERIES = get_named_queries()
FEED_ROWS = [
    make_feed_row(turbine_id, hour, received=30)
    for turbine_id in "ABC"
    for hour in (1, 2, 25)
]
DELETE_CORRECTIONS = [(1, "A", at_hour(1), "delete", None, None, None, at_hour(40))]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a named query on a three-turbine dataset."""
    folder = tmp_path_factory.mktemp("three")
    tables = {
        "turbine_readings": make_df(spark, FEED_SCHEMA, FEED_ROWS),
        "reading_corrections": make_df(spark, CORRECTIONS_SCHEMA, DELETE_CORRECTIONS),
        "service_log": make_df(
            spark, TICKETS_SCHEMA, [(1, "A", "fault", at_hour(3), None)]
        ),
        "export_lines": make_df(
            spark, "file_name string, line_no bigint, line_text string", []
        ),
        "turbines": make_turbines(spark, *"ABC"),
        "turbine_models": make_model_specs(spark),
    }
    for name, df in tables.items():
        source_df = df.withColumnRenamed("power_output_mw", "power_output")
        source_df.write.parquet(f"{folder}/{name}.parquet")
    return lambda name, session=spark, **settings: QUERIES[name](
        session, str(folder), **settings
    )


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of each write, keyed by output folder name or ``checkpoint``."""
    captured_plans = {}
    dataframe_cls = type(spark.range(0))

    def spy_on(cls, method, get_name_and_df):
        original = getattr(cls, method)

        def wrapper(*args, **kwargs):
            name, df = get_name_and_df(*args)
            captured_plans.setdefault(name, []).append(get_physical_plan(df))
            return original(*args, **kwargs)

        monkeypatch.setattr(cls, method, wrapper)

    for method in ("parquet", "save"):
        spy_on(
            DataFrameWriter,
            method,
            lambda writer, path, *_: (Path(path).name, writer._df),
        )
    spy_on(dataframe_cls, "checkpoint", lambda df: ("checkpoint", df))
    return captured_plans


def has_hash_partitioning(plans, *columns):
    """Return whether any plan hash-partitions on any of the given columns."""
    lines = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "hashpartitioning" in line
    ]
    return any(f"{column}#" in line for line in lines for column in columns)


def test_replay_writes_readings_and_quarantine_without_reshuffling(run, plans):
    run("quarantine_replay")
    assert not has_hash_partitioning(plans["unique_readings"], "event_ts", "event_date")
    assert "SortMergeJoin" not in "".join(plans["quarantine"])


def test_read_dense_uses_small_splits_without_changing_session_config(
    spark, tmp_path, monkeypatch
):
    spark.range(20_000, numPartitions=1).write.parquet(path := str(tmp_path / "rows"))
    monkeypatch.setattr(dense, "SPLIT_BYTES", 8192)
    conf_before = spark.conf.getAll
    df = dense.read_dense(spark, [path], "id bigint")
    assert df.rdd.getNumPartitions() > 8
    assert values(df, "id", "id") == list(range(20_000))
    assert df.sparkSession is spark and spark.conf.getAll == conf_before


@pytest.mark.parametrize("reducer", [reduce_in_ranges, reduce_planned])
def test_hot_key_is_pre_aggregated_before_range_partitioning(crowded_spark, reducer):
    def aggregate_by_key(df):
        return df.groupBy("key").agg(
            F.sum("total").alias("total"), count("*").alias("met")
        )

    df = crowded_spark.range(52).selectExpr(
        "least(id, 2) AS key", "1L AS total", "1L AS met"
    )
    assert collect_tuples(reducer(df, ["key"], aggregate_by_key)) == [
        (0, 1, 1),
        (1, 1, 1),
        (2, 50, 1),
    ]


def test_deduplicated_readings_are_range_partitioned_by_date_and_turbine(crowded_spark):
    rows = [
        make_feed_row(turbine_id, hour, power)
        for turbine_id in "AB"
        for hour in range(48)
        for power in (1.0, 2.0)
    ]
    deduplicated = standardise(
        make_df(crowded_spark, FEED_SCHEMA, rows), reducer=reduce_in_ranges
    )
    is_second_day = (col("event_ts") >= at_hour(24)).alias("second_day")
    partitioned_rows = deduplicated.select(
        is_second_day, *KEY, "power_output_mw", spark_partition_id()
    ).collect()
    *_, powers, partition_ids = zip(*sorted(partitioned_rows))
    assert powers == (2.0,) * 96
    assert list(partition_ids) == sorted(partition_ids) and len(set(partition_ids)) > 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, unmatched = split_by_bloom_filter(
        spark.range(5000), spark.range(0, 5000, 50), ["id"]
    )
    candidates = values(candidates, "id", "id")
    unmatched = values(unmatched, "id", "id")
    assert set(range(0, 5000, 50)) <= set(candidates) and len(candidates) < 110
    assert sorted(candidates + unmatched) == list(range(5000))


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_regular_join(crowded_spark, how):
    df = make_df(crowded_spark, "key int", [(None,), (1,), (1,), (2,), (3,)])
    lookup = make_df(crowded_spark, "key int", [(None,), (1,), (1,), (4,)])
    assert collect_tuples(
        bloom_filter_join(df, lookup, ["key"], how)
    ) == collect_tuples(df.join(lookup, "key", how))


def test_transform_chain_reuses_shuffle_across_branches(run):
    scored = run("library_transform_chain")
    assert len(scored.collect()) == 9
    final_plan_lines = (
        get_physical_plan(scored).partition("== Initial Plan ==")[0].splitlines()
    )
    shuffles = [
        line for line in final_plan_lines if "Exchange" in line and "event_ts#" in line
    ]
    main_shuffle, hot_key_shuffle = (
        line for line in shuffles if "ReusedExchange" not in line
    )
    assert "rangepartitioning" in main_shuffle and "hashpartitioning" in hot_key_shuffle


def test_streaming_summary_tables_are_written_without_reshuffling_by_date(run, plans):
    assert run("stream_period_summary").count() == 6
    assert not has_hash_partitioning(
        plans["turbine_summary"] + plans["provisional_summary"], "period_date"
    )


def test_rerun_writes_cleaned_readings_without_reshuffling(run, plans):
    assert run("rerun_replaces_tables").isEmpty()
    assert not has_hash_partitioning(
        plans["rows"] + plans["cleaned_measurements"], "event_ts", "event_date"
    )


def test_quality_gate_audits_and_publishes_without_reshuffling_readings(run, plans):
    assert collect_tuples(run("gated_publish_job"), "duplicate_share") == [
        (0.0,),
        (0.0,),
    ]
    assert not has_hash_partitioning(plans["date_audit"], "event_ts")
    assert not has_hash_partitioning(plans["held_cleaned_measurements"], "event_date")


def test_hot_key_duplicates_are_rejected_except_for_top_ranked_row(any_spark):
    rows = (
        [make_feed_row("A", 1)] * 40
        + [make_feed_row("A", 1, power=2.0)] * 2
        + [make_feed_row("A", 2)]
    )
    rejected = find_rejected_rows(make_df(any_spark, FEED_SCHEMA, rows))
    expected = [("duplicate", 1.0)] * 40 + [("duplicate", 2.0)]
    assert collect_tuples(rejected, "reason", "power_output_mw") == expected
    assert "LeftAnti" not in get_physical_plan(rejected)


def test_quarantine_write_leaves_no_materialised_feed(spark, run):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/rows"))
    run("rejected_readings")
    assert set(checkpoint_dir.glob("*/rows")) == paths_before


def test_restart_scores_stored_summary_without_reshuffling_by_date(run, plans):
    assert run("restart_after_stop").count() == 6
    assert not has_hash_partitioning(plans["turbine_anomalies"], "period_date")


def test_restart_materialises_only_usable_readings_not_raw_feed(run, plans):
    assert (
        collect_tuples(run("restart_after_stop"), "cleaned_rows")
        == [(1,)] * 3 + [(2,)] * 3
    )
    assert ["row_number" in plan for plan in plans["rows"]] == [True]


def test_load_exports_scans_csv_files_once(spark, tmp_path, plans):
    (csv_path := tmp_path / "exports.csv").write_text(
        f"{CSV_HEADER}\n{at_hour(1).isoformat()},A,8,90,1"
    )
    assert (
        load_exports(spark, str(csv_path), str(tmp_path / "out")).cleaned.count() == 1
    )
    assert ["FileScan csv" in plan for plan in plans["rows"]] == [True, False]


def test_is_dense_scan_requires_deterministic_parquet_scan_with_small_splits(
    spark, tmp_path, monkeypatch
):
    spark.range(20_000, numPartitions=1).write.parquet(path := str(tmp_path / "rows"))
    assert dense.is_dense_scan(spark.read.parquet(path))

    monkeypatch.setattr(dense, "SPLIT_BYTES", 8192)
    df = dense.read_dense(spark, [path], "id bigint")
    assert dense.is_dense_scan(df.filter("id > 5").repartition("id").toDF("number"))
    assert not dense.is_dense_scan(spark.read.parquet(path))
    assert not dense.is_dense_scan(df.filter(rand() < 0.5))
    assert not dense.is_dense_scan(df.join(spark.range(5), "id"))
    assert not dense.is_dense_scan(df.limit(5))


def test_cleaned_arrivals_are_appended_without_a_shuffle(run, plans):
    assert run("stream_clean_readings", live_from=date(2025, 6, 1)).count() == 9
    assert not has_hash_partitioning(plans["cleaned_arrivals"], "event_date")


def test_peer_speed_counts_each_peer_turbine_once(any_spark):
    speeds = {
        "A": [2.0] * 11 + [14.0],
        "B": [5.0],
        "C": [None],
        "ALONE": [9.0],
        "APART": [1.0],
    }
    rows = [
        (turbine_id, at_hour(minute / 60), speed, 90.0, 1.0)
        for turbine_id, series in speeds.items()
        for minute, speed in enumerate(series)
    ]
    peers = compute_peer_speeds(
        make_df(any_spark, READINGS_SCHEMA, rows),
        make_turbines(any_spark, *"ABC"),
        True,
    )
    assert collect_tuples(peers, "turbine_id", "peer_count", "peer_speed") == [
        *[("A", 1, 5.0)] * 12,
        ("ALONE", 0, None),
        ("APART", 0, None),
        ("B", 1, 3.0),
        ("C", 2, 4.0),
    ]


def test_first_arrivals_are_appended_without_reshuffling(run, plans):
    assert run("stream_unique_readings").count() == 9
    assert not has_hash_partitioning(plans["first_arrivals"], "event_ts", "event_date")


def test_wind_vane_offsets_avoid_hash_partitioning_by_hour(run, plans):
    offsets = run("wind_vane_offsets")
    assert values(offsets, "compared_hours") == [3, 3, 3]
    assert not has_hash_partitioning(
        [get_physical_plan(offsets), *plans["checkpoint"]], "hour_start"
    )


def test_readings_are_bloom_filtered_when_faults_are_too_large_to_broadcast(
    crowded_spark, run, plans
):
    context = run("stream_fault_context", crowded_spark)
    assert collect_tuples(context, *KEY) == [("A", at_hour(1)), ("A", at_hour(2))]
    assert "bit_or" in "".join(plans["fault_context"])


def test_restatement_summarises_deduplicated_readings_without_reshuffling(run, plans):
    assert run("late_data_restatement").isEmpty()
    assert not has_hash_partitioning(plans["checkpoint"], "event_ts")


def test_hourly_summaries_are_merged_and_written_without_reshuffling(run, plans):
    assert collect_tuples(run("retention_downsample"), "tier") == [("hourly",)] * 9
    assert not has_hash_partitioning(
        plans["hourly_power"] + plans["cleaned_measurements"], "event_date"
    )


def test_scoring_input_is_stored_with_dense_codec(run):
    scores = run("unusual_reading_scores")
    assert scores.count() == 9
    assert {path.rsplit(".", 2)[1] for path in scores.inputFiles()} == {dense.CODEC}


def test_date_range_summary_uses_readings_written_without_a_shuffle(run, plans):
    summary = run("stored_range_summary", first=date(2025, 6, 2), last=date(2025, 6, 2))
    assert values(summary, "reading_count") == [2, 2, 2]
    assert not has_hash_partitioning(plans["cleaned_measurements"], "event_date")
