"""Small precomputed, mergeable sketches for approximate queries without scanning the readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    timestamp_micros,
    unix_date,
    xxhash64,
)

from rotorwatch.functions.instants import (
    DAY,
    WEEK,
    floor_to_period,
    to_micros,
    utc_date,
)
from rotorwatch.operators.readings import KEY
from rotorwatch.operators.register import with_site
from rotorwatch.sources.store import Table

# A KLL sketch of this size has a rank error of about 0.3% and uses under 30 KB.
QUANTILE_SKETCH_SIZE = 1000
# HyperLogLog with 2^14 registers has a standard error of 0.8% and uses 16 KB.
DISTINCT_SKETCH_BITS = 14

PERCENTILES = {"p10_mw": 0.1, "p50_mw": 0.5, "p90_mw": 0.9}

POWER_SKETCHES = Table(
    "power_digests",
    "site_id bigint, reading_count bigint, power binary, event_date date",
    "event_date",
)
COVERAGE_SKETCHES = Table(
    "coverage_digests",
    "event_date date, row_count bigint, turbines binary, readings binary, received_date date",
    "received_date",
)


def build_power_sketches(cleaned_df: DataFrame, turbines_df: DataFrame) -> DataFrame:
    """Build one KLL quantile sketch of power per site and UTC date."""
    return (
        with_site(cleaned_df, turbines_df)
        .groupBy("site_id", utc_date("event_ts").alias("event_date"))
        .agg(
            count("*").alias("reading_count"),
            kll_sketch_agg_double("power_output_mw", QUANTILE_SKETCH_SIZE).alias(
                "power"
            ),
        )
    )


def estimate_weekly_percentiles(sketches_df: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of power per site and 168-hour period."""
    day_start = timestamp_micros(unix_date("event_date") * to_micros(DAY))
    weekly_df = sketches_df.groupBy(
        "site_id", floor_to_period(day_start, WEEK).alias("period_start")
    ).agg(
        F.sum("reading_count").alias("reading_count"),
        kll_merge_agg_double("power", QUANTILE_SKETCH_SIZE).alias("power"),
    )
    estimates = {
        name: kll_sketch_get_quantile_double("power", lit(quantile))
        for name, quantile in PERCENTILES.items()
    }
    return weekly_df.withColumns(estimates).drop("power")


def build_coverage_sketches(keyed_df: DataFrame) -> DataFrame:
    """Build HLL sketches of distinct turbines and readings per event date and arrival date."""
    return keyed_df.groupBy(
        utc_date("event_ts").alias("event_date"),
        utc_date("received_at").alias("received_date"),
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("turbine_id"), DISTINCT_SKETCH_BITS).alias("turbines"),
        hll_sketch_agg(xxhash64(*KEY), DISTINCT_SKETCH_BITS).alias("readings"),
    )


def estimate_coverage(sketches_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct turbines and readings, per event date and for ``all``."""
    scope = coalesce(col("event_date").cast("string"), lit("all"))
    return (
        sketches_df.rollup("event_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("turbines")).alias("turbine_estimate"),
            hll_sketch_estimate(hll_union_agg("readings")).alias("reading_estimate"),
        )
        .select(
            scope.alias("scope"), "row_count", "turbine_estimate", "reading_estimate"
        )
    )
