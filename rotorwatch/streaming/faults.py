"""Join each fault ticket to the readings that preceded it, regardless of arrival order.

Either side may arrive arbitrarily late, so a stream-stream join would need unbounded state. Both
sides are stored in tables instead and joined incrementally: each batch joins new readings to all
tickets in range, and new tickets to the readings from earlier batches.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.functions.instants import (
    DAY,
    HOUR,
    floor_to_period,
    period_starts,
    shift_timestamp,
    utc_date,
)
from rotorwatch.jobs.tables import READING_FIELDS
from rotorwatch.operators.service import filter_fault_tickets
from rotorwatch.operators.skew import bloom_filter_join
from rotorwatch.sources.arrivals import Arrivals
from rotorwatch.sources.store import Table, TableStore, collect_distinct_dates
from rotorwatch.streaming.runner import start_stream
from rotorwatch.streaming.unique import FIRST_ARRIVALS, record_first_arrivals

FAULT_LOOKBACK = 6 * HOUR

FAULT_TICKETS = Table(
    "fault_tickets",
    "ticket_id bigint, turbine_id string, opened_at timestamp, opened_on date",
    "opened_on",
)
FAULT_CONTEXT = Table(
    "fault_context", f"ticket_id bigint, {READING_FIELDS}, opened_at timestamp"
)


def start(
    feed: Arrivals,
    tickets: Arrivals,
    store: TableStore,
    every: str | None = None,
    lookback: timedelta = FAULT_LOOKBACK,
) -> StreamingQuery:
    """Join faults to the readings in their ``lookback`` window and append to ``FAULT_CONTEXT``."""
    is_ticket = col("ticket_id").isNotNull()

    def select_faults(tickets_df: DataFrame) -> DataFrame:
        faults_df = filter_fault_tickets(tickets_df).withColumn(
            "opened_on", utc_date("opened_at")
        )
        return faults_df.select(FAULT_TICKETS.columns)

    def explode_lookback_hours(faults_df: DataFrame) -> DataFrame:
        hours = period_starts(
            shift_timestamp("opened_at", -lookback), "opened_at", HOUR
        )
        return faults_df.withColumn("hour_start", explode(hours))

    def join_to_faults(readings: DataFrame, faults_df: DataFrame) -> DataFrame:
        binned_df = readings.withColumn("hour_start", floor_to_period("event_ts", HOUR))
        return (
            bloom_filter_join(
                binned_df,
                explode_lookback_hours(faults_df),
                ["turbine_id", "hour_start"],
            )
            .filter(col("event_ts") >= shift_timestamp("opened_at", -lookback))
            .filter(col("event_ts") < col("opened_at"))
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_readings = record_first_arrivals(
            store, batch_df.filter(~is_ticket), batch_id
        )
        store.append(FAULT_TICKETS, batch_df.filter(is_ticket), batch_id)
        new_faults = store.read_batch(FAULT_TICKETS, batch_id)

        days = explode_lookback_hours(new_faults).withColumn(
            "day", utc_date("hour_start")
        )
        earlier_readings = store.read_before(
            FIRST_ARRIVALS, batch_id, collect_distinct_dates(days, "day")
        )
        lookahead_days = explode(
            period_starts("event_ts", shift_timestamp("event_ts", lookback), DAY)
        )
        days = new_readings.select(lookahead_days.alias("start")).select(
            utc_date("start").alias("day")
        )
        candidate_faults = store.read(
            FAULT_TICKETS, collect_distinct_dates(days, "day")
        )
        new_matches = join_to_faults(new_readings, candidate_faults).union(
            join_to_faults(earlier_readings, new_faults)
        )
        store.append(FAULT_CONTEXT, new_matches, batch_id)

    combined_feed = feed.union(tickets.transform(select_faults))
    return start_stream(combined_feed, store, "faults", write_batch, every)
