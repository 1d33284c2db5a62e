"""Streaming queries, replayed over the archived tables.

The archive is split into a few deliveries. After each one the job resumes from its checkpoint,
processes the available data and stops, so every query is also exercised across restarts. Each
query returns its final stored output.
"""

from collections.abc import Callable
from datetime import date
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.functions.instants import utc_midnight
from rotorwatch.jobs.tables import SUMMARY
from rotorwatch.plans.inputs import FleetInputs
from rotorwatch.sources.arrivals import Arrivals
from rotorwatch.sources.exports import delivered_exports
from rotorwatch.sources.replay import (
    split_deliveries_by_interval,
    write_export_deliveries,
)
from rotorwatch.sources.store import TableStore
from rotorwatch.streaming import (
    alerts,
    board,
    cleaning,
    counters,
    faults,
    ingest,
    sessions,
    summaries,
    unique,
)

NUM_DELIVERIES = 3


def _replay(
    feed: DataFrame,
    store: TableStore,
    start: Callable[[Arrivals, TableStore], StreamingQuery],
) -> TableStore:
    deliveries = split_deliveries_by_interval(feed, NUM_DELIVERIES)
    for _ in deliveries.land():
        start(deliveries.stream(), store).awaitTermination()
    return store


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports incrementally and report stored and quarantined rows per file."""
    fleet = FleetInputs(spark, data_dir)
    store = fleet.scratch_store()
    deliveries = write_export_deliveries(fleet.export_lines(), NUM_DELIVERIES)
    for _ in deliveries.land():
        ingest.start(
            delivered_exports(spark, deliveries.landing), store
        ).awaitTermination()
    return ingest.build_file_report(store)


def stream_unique_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the first arrival of each reading."""
    fleet = FleetInputs(spark, data_dir)
    store = _replay(fleet.feed(), fleet.scratch_store(), unique.start)
    return store.read(unique.FIRST_ARRIVALS).drop("event_date")


def stream_clean_readings(
    spark: SparkSession, data_dir: str, live_from: date = date(2025, 10, 14)
) -> DataFrame:
    """Clean readings as they arrive from ``live_from`` onwards, using medians of earlier rows."""
    fleet = FleetInputs(spark, data_dir)
    store = fleet.scratch_store()
    is_live = col("received_at") >= utc_midnight(live_from)
    cleaning.bootstrap_from_history(fleet.feed().filter(~is_live), store)
    _replay(fleet.feed().filter(is_live), store, cleaning.start)
    return store.read(cleaning.CLEANED_ARRIVALS).drop("event_date")


def stream_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily summary incrementally so that it converges to the batch result."""
    fleet = FleetInputs(spark, data_dir)
    return _replay(fleet.feed(), fleet.scratch_store(), summaries.start).read(SUMMARY)


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit anomaly alerts once, 48 hours after each day ends. Alerts are never updated."""
    fleet = FleetInputs(spark, data_dir)
    store = _replay(fleet.feed(), fleet.scratch_store(), alerts.start)
    alerts.close_remaining_days(store)
    return store.read(alerts.ALERTS)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each turbine's readings, splitting on gaps of more than three hours."""
    fleet = FleetInputs(spark, data_dir)
    store = _replay(fleet.feed(), fleet.scratch_store(), sessions.start)
    return store.read(sessions.SESSIONS).drop("end_date")


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's latest reading, marked stale if it lags the fleet by over six hours."""
    fleet = FleetInputs(spark, data_dir)
    return board.read_latest_state(
        _replay(fleet.feed(), fleet.scratch_store(), board.start)
    )


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the feed per arrival hour."""
    fleet = FleetInputs(spark, data_dir)
    return counters.read_counters(
        _replay(fleet.feed(), fleet.scratch_store(), counters.start)
    )


def stream_fault_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fault ticket to its turbine's readings from the six hours before it was opened."""
    fleet = FleetInputs(spark, data_dir)
    store = fleet.scratch_store()
    feed_deliveries = split_deliveries_by_interval(fleet.feed(), NUM_DELIVERIES)
    ticket_deliveries = split_deliveries_by_interval(
        fleet.tickets(), NUM_DELIVERIES, time="opened_at"
    )
    for _ in zip_longest(feed_deliveries.land(), ticket_deliveries.land()):
        faults.start(
            feed_deliveries.stream(), ticket_deliveries.stream(), store
        ).awaitTermination()
    return store.read(faults.FAULT_CONTEXT)
