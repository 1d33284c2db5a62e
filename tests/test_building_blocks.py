"""Test the skew-safe operators against brute-force results, with and without skew mitigation."""

import math
import random
import statistics
from fractions import Fraction
from itertools import combinations, groupby

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from rotorwatch.functions.instants import HOUR
from rotorwatch.functions.statistics import Moments
from rotorwatch.operators.components import find_connected_components
from rotorwatch.operators.quantiles import (
    INITIAL_BUCKET_WIDTH,
    exact_quantiles,
    approx_quantile,
)
from rotorwatch.operators.skew import BROADCAST_BYTES_CONF, GROUP_ROWS_CONF, join_lookup
from rotorwatch.operators.timeline import (
    find_runs,
    with_running_extrema,
    with_time_blocks,
)
from rotorwatch.operators.trailing import compute_trailing_day_moments
from tests.builders import INF, make_df, at_hour, get_physical_plan, collect_tuples
from tests.comparison import assert_same_rows

SERIES_SCHEMA = "turbine_id string, event_ts timestamp, value double"


@pytest.fixture
def chance():
    return random.Random(1)


def generate_random_series(chance, choices):
    """Generate a dense series and a sparse one with missing days, on a grid to hit boundaries exactly."""
    series_specs = {
        "dense": (range(0, 60 * 60, 15), 150),
        "sparse": (range(0, 400 * 60, 60), 25),
    }
    return [
        (turbine_id, at_hour(minute / 60), chance.choice(choices))
        for turbine_id, (grid, count) in series_specs.items()
        for minute in sorted(chance.sample(grid, count))
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(any_spark, how):
    keys = ["hot"] * 60 + ["cold", "absent"] + [None] * 30
    df = make_df(
        any_spark,
        "key string, share int",
        [(key, n % 40) for n, key in enumerate(keys)],
    )
    entries = [("hot", 1), ("hot", 2), ("cold", 3), ("unused", 4), (None, 5)]
    lookup = make_df(any_spark, "key string, shares int", entries)
    assert_same_rows(join_lookup(df, lookup, "key", how), df.join(lookup, "key", how))


def test_lookup_join_broadcasts_below_threshold_and_salts_hot_keys_above(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(GROUP_ROWS_CONF, "200")
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    df = session.range(20_000).select("id", skewed_key)
    lookup = session.range(20_000).toDF("key")
    assert "SortMergeJoin" not in get_physical_plan(join_lookup(df, lookup, "key"))

    session.conf.set(BROADCAST_BYTES_CONF, "1000")
    joined = join_lookup(df, lookup, "key")
    assert "SortMergeJoin" in get_physical_plan(joined)
    partition_sizes = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5_000


@pytest.fixture
def groups(chance):
    return {
        "one": [3.0],
        "two": [2.0, 1.0],
        "equal": [0.0] * 50,
        "ties": [float(chance.randrange(4)) for _ in range(300)],
        "spread": [chance.lognormvariate(0, 3) for _ in range(1000)],
        "packed": [1 + step * 2**-52 for step in range(200)],
        "signed": [-INF, -1e308, -2.0, -1e-300, 5e-324, 1e-9, 1e308, INF],
    }


def make_grouped_values(spark, groups):
    rows = [(name, value) for name, group in groups.items() for value in [*group, None]]
    return make_df(spark, "name string, value double", rows)


@pytest.mark.parametrize("buckets", [5, 10_000])
def test_quantiles_are_exact_regardless_of_bucket_count(any_spark, groups, buckets):
    levels = {
        "low": Fraction(1, 10),
        "middle": Fraction(1, 2),
        "high": Fraction(9, 10),
        "top": 1,
    }

    def compute_quantiles(group):
        return [
            sorted(group)[math.ceil(level * len(group)) - 1]
            for level in levels.values()
        ]

    df = make_grouped_values(any_spark, groups).repartition(4)
    assert collect_tuples(
        exact_quantiles(df, ["name"], "value", levels, buckets)
    ) == sorted(
        (name, len(group), *compute_quantiles(group)) for name, group in groups.items()
    )


def test_approx_median_is_within_tolerance_and_independent_of_partitioning(
    spark, groups
):
    df = make_grouped_values(spark, groups)
    single_partition, multi_partition = (
        collect_tuples(
            approx_quantile(df.repartition(count), ["name"], "value", "median")
        )
        for count in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == len(groups)
    for name, _, median in single_partition:
        exact = statistics.median_low(groups[name])
        assert abs(median - exact) <= INITIAL_BUCKET_WIDTH * (1 + abs(exact))


def test_splits_only_skewed_days_into_minute_blocks(crowded_spark):
    rows = [("A", at_hour(minute / 60), 1.0) for minute in [*range(30), 1500, 1600]]
    blocks_df = with_time_blocks(
        make_df(crowded_spark, SERIES_SCHEMA, rows), ["turbine_id"]
    )
    sizes = collect_tuples(blocks_df.groupBy("block").count())
    assert sizes == [
        *((at_hour(minute / 60), 1) for minute in range(30)),
        (at_hour(24), 2),
    ]


def test_running_extrema_ignore_nulls_and_span_blocks(any_spark, chance):
    rows = generate_random_series(chance, [None] * 6 + [1.0])
    observed_ts = when(col("value").isNotNull(), col("event_ts"))
    result_df = with_running_extrema(
        make_df(any_spark, SERIES_SCHEMA, rows),
        ["turbine_id"],
        max_before={"before": observed_ts},
        min_after={"after": observed_ts},
    )
    expected = []
    for turbine_id, event_ts, value in rows:
        times = [
            time
            for other_id, time, other_value in rows
            if other_id == turbine_id and other_value
        ]
        before = max((time for time in times if time < event_ts), default=None)
        after = min((time for time in times if time > event_ts), default=None)
        expected.append((turbine_id, event_ts, value, before, after))
    assert (
        collect_tuples(result_df, "turbine_id", "event_ts", "value", "before", "after")
        == expected
    )


@pytest.mark.parametrize("max_step", [None, HOUR / 2])
def test_runs_are_maximal_across_blocks(any_spark, chance, max_step):
    rows = generate_random_series(chance, [1.0] * 12 + [2.0, None])
    keyed_times, gap_count = [], 0
    for previous, row in zip([rows[0], *rows], rows):
        gap_count += bool(max_step and row[1] - previous[1] > max_step)
        keyed_times.append(((row[0], row[2], gap_count), row[1]))
    runs = [
        (key, [time for _, time in run])
        for key, run in groupby(keyed_times, lambda row: row[0])
    ]
    expected = [
        (turbine_id, times[0], times[-1], len(times), state * len(times))
        for (turbine_id, state, _), times in runs
        if state and len(times) >= 3
    ]
    result_df = find_runs(
        make_df(any_spark, SERIES_SCHEMA, rows),
        ["turbine_id"],
        state=col("value"),
        worth_reporting=col("reading_count") >= 3,
        max_step=max_step,
        summed=["value"],
    )
    assert (
        collect_tuples(
            result_df, "turbine_id", "run_start", "run_end", "reading_count", "value"
        )
        == expected
    )


def test_trailing_moments_stay_accurate_after_spike_leaves_window(any_spark, chance):
    rows = generate_random_series(chance, [1.001, 1.002, 1.004])
    rows[3] = (*rows[3][:2], 1e9)
    history = Moments.unpack("history")
    moments = compute_trailing_day_moments(
        make_df(any_spark, SERIES_SCHEMA, rows), ["turbine_id"], "value"
    )
    moments = moments.withColumns({"count": history.n, "stddev": history.stddev})
    actual = collect_tuples(moments, "turbine_id", "event_ts", "count", "stddev")

    for (turbine_id, event_ts, _), (*_, count, stddev) in zip(
        rows, actual, strict=True
    ):
        window = [
            v
            for other_id, t, v in rows
            if other_id == turbine_id and event_ts - 24 * HOUR <= t < event_ts
        ]
        assert count == len(window)
        assert stddev == (
            pytest.approx(statistics.stdev(window), rel=1e-9) if count > 1 else None
        )


def test_connected_components_of_long_chain_star_and_clique(spark, chance):
    chain = chance.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        (700, 700),
    ]
    edges += [*combinations(range(500, 506), 2), (501, 500)]
    roots = find_connected_components(make_df(spark, "a int, b int", edges))
    components = (range(200), range(300, 400), range(500, 506))
    assert collect_tuples(roots) == [
        (node, component[0]) for component in components for node in component[1:]
    ]
