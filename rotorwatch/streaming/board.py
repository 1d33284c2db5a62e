"""Maintain a live table of the latest reading for each turbine."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, pmod, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.functions.instants import HOUR, to_micros, micros_between
from rotorwatch.functions.measures import is_valid_power
from rotorwatch.jobs.tables import READING_FIELDS
from rotorwatch.operators.cleaning import nullify_invalid_wind
from rotorwatch.operators.readings import MEASURES, dedup_priority, parse_keyed_rows
from rotorwatch.sources.arrivals import Arrivals
from rotorwatch.sources.store import Table, TableStore
from rotorwatch.streaming.runner import start_upserts

# Each batch rewrites only the buckets of the turbines it contains.
NUM_BUCKETS = 32
# Readings are stored uncleaned so that later duplicates can be ranked against them.
LATEST_READINGS = Table(
    "latest_readings", f"{READING_FIELDS}, source_file string, bucket int", "bucket"
)


def start(
    feed: Arrivals, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert each turbine's latest reading with valid power; the state is one row per turbine."""
    updates = feed.transform(
        lambda raw_df: _get_latest_readings(
            parse_keyed_rows(raw_df).filter(is_valid_power())
        )
    )
    return start_upserts(updates, store, LATEST_READINGS, _get_latest_readings, every)


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    reading = struct("event_ts", *MEASURES, "source_file")
    newest_first = struct(-unix_micros("event_ts"), dedup_priority())
    return (
        readings.groupBy("turbine_id")
        .agg(min_by(reading, newest_first).alias("reading"))
        .select("turbine_id", "reading.*")
        .withColumn("bucket", pmod(F.hash("turbine_id"), lit(NUM_BUCKETS)))
    )


def read_latest_state(
    store: TableStore, stale_after: timedelta = 6 * HOUR
) -> DataFrame:
    """Read the latest readings, flagging those over ``stale_after`` behind the fleet's newest."""
    latest_df = nullify_invalid_wind(store.read(LATEST_READINGS)).drop(
        "source_file", "bucket"
    )
    max_event_ts = latest_df.select(F.max("event_ts")).scalar()
    return latest_df.withColumn(
        "is_stale", micros_between("event_ts", max_event_ts) > to_micros(stale_after)
    )
