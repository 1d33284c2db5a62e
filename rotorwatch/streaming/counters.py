"""Maintain hourly data quality counters for the incoming feed."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, trunc
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.functions.instants import HOUR, floor_to_period, utc_date
from rotorwatch.functions.measures import (
    is_valid_direction,
    is_valid_power,
    is_valid_speed,
)
from rotorwatch.operators.readings import has_id, has_time, with_keys
from rotorwatch.sources.arrivals import Arrivals
from rotorwatch.sources.store import Table, TableStore
from rotorwatch.streaming.runner import start_upserts

COUNTERS = Table(
    "quality_counters",
    "hour_start timestamp, row_count bigint, bad_time bigint, blank_id bigint, bad_power bigint, "
    "bad_speed bigint, bad_direction bigint, sound_rows bigint, month date",
    "month",
)


def count_defects(raw_df: DataFrame) -> DataFrame:
    """Count valid rows and each defect type per UTC arrival hour. Also works in batch mode."""
    defects = {
        "bad_time": ~has_time(),
        "blank_id": ~has_id(),
        "bad_power": ~is_valid_power(),
        "bad_speed": ~is_valid_speed(),
        "bad_direction": ~is_valid_direction(),
    }
    return (
        with_keys(raw_df)
        .groupBy(floor_to_period("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            *(count_if(condition).alias(name) for name, condition in defects.items()),
            count_if(~reduce(or_, defects.values())).alias("sound_rows"),
        )
    )


def start(
    feed: Arrivals, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``COUNTERS``; the state is one row per hour."""
    month = trunc(utc_date("hour_start"), "month")
    updates = feed.transform(
        lambda raw_df: count_defects(raw_df).withColumn("month", month)
    )
    return start_upserts(updates, store, COUNTERS, _sum_counters, every)


def _sum_counters(counts: DataFrame) -> DataFrame:
    keys = "hour_start", "month"
    totals = (F.sum(name).alias(name) for name in counts.columns if name not in keys)
    return counts.groupBy(*keys).agg(*totals)


def read_counters(store: TableStore) -> DataFrame:
    """Read the stored hourly counters."""
    return store.read(COUNTERS).drop("month")
