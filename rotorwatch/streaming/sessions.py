"""Sessionise each turbine's readings; the gaps between sessions are outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exists, lit
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.functions.instants import (
    HOUR,
    floor_to_period,
    to_micros,
    micros_between,
    shift_timestamp,
    utc_date,
)
from rotorwatch.operators.readings import KEY, parse_keyed_rows, with_event_date
from rotorwatch.operators.timeline import preceding_rows_frame
from rotorwatch.sources.arrivals import Arrivals
from rotorwatch.sources.store import Change, Table, TableStore, collect_distinct_dates
from rotorwatch.streaming.runner import start_stream
from rotorwatch.workspace import checkpoint, materialise

SESSION_GAP = 3 * HOUR

SEEN_TIMESTAMPS = Table(
    "seen_instants",
    "turbine_id string, event_ts timestamp, event_date date",
    "event_date",
)
SESSIONS = Table(
    "reporting_sessions",
    "turbine_id string, session_start timestamp, session_end timestamp, reading_count bigint, "
    "end_date date",
    "end_date",
)
# The earliest start and latest end in each ``SESSIONS`` partition, used for partition pruning.
SESSION_SPANS = Table(
    "session_spans", "session_start timestamp, session_end timestamp, end_date date"
)


def start(
    feed: Arrivals,
    store: TableStore,
    every: str | None = None,
    max_silence: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Incrementally update ``SESSIONS``. A late row may extend a session or merge two."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_marker = f"sessions-{batch_id}"
        if store.has_receipt(commit_marker):
            return
        incoming_df = materialise(
            with_event_date(parse_keyed_rows(batch_df).select(*KEY))
        )
        dates = collect_distinct_dates(incoming_df, "event_date")
        existing_keys = store.read_before(SEEN_TIMESTAMPS, batch_id, dates).hint(
            "merge"
        )
        new_keys = (
            incoming_df.select(*KEY)
            .distinct()
            .join(existing_keys, list(KEY), "left_anti")
        )
        store.append(SEEN_TIMESTAMPS, with_event_date(new_keys), batch_id)

        new_events = store.read_batch(SEEN_TIMESTAMPS, batch_id, dates)
        spans = store.read(SESSION_SPANS)
        end_dates = sorted(
            {*dates, *_find_candidate_partitions(spans, dates, max_silence)}
        )
        sessions = checkpoint(
            merge_into_sessions(
                store.read(SESSIONS, end_dates), new_events, max_silence
            )
        )
        spans = spans.filter(~col("end_date").isin(end_dates)).unionByName(
            _compute_partition_spans(sessions)
        )
        store.rewrite(
            Change(SESSIONS, sessions, end_dates),
            Change(SESSION_SPANS, spans),
            receipt=commit_marker,
        )

    return start_stream(feed, store, "sessions", write_batch, every)


def _compute_partition_spans(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("end_date").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    )


def _find_candidate_partitions(
    spans: DataFrame, dates: list[str], max_silence: timedelta
) -> list[str]:
    """Return the session partitions that an event on any of ``dates`` could affect."""
    lower_bound = shift_timestamp("session_start", -max_silence)
    upper_bound = shift_timestamp("session_end", max_silence)
    event_dates = lit(dates).cast("array<date>")
    in_range = exists(
        event_dates,
        lambda day: day.between(utc_date(lower_bound), utc_date(upper_bound)),
    )
    return collect_distinct_dates(spans.filter(in_range), "end_date")


def merge_into_sessions(
    sessions: DataFrame, new_events: DataFrame, max_silence: timedelta
) -> DataFrame:
    """Merge events that have not been counted yet into existing sessions.

    Events in the same ``max_silence``-wide time bucket always share a session. They are aggregated
    first, so a turbine's window partition grows with the time range, not with its reporting rate.
    """
    buckets = new_events.groupBy(
        "turbine_id", floor_to_period("event_ts", max_silence).alias("slot")
    ).agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        count("*").alias("reading_count"),
    )
    window = Window.partitionBy("turbine_id").orderBy("session_start")
    gap_micros = micros_between(
        F.max("session_end").over(preceding_rows_frame(window)), "session_start"
    )
    return (
        sessions.unionByName(buckets.drop("slot"), allowMissingColumns=True)
        .withColumn("after_outage", gap_micros > to_micros(max_silence))
        .withColumn("session", count_if("after_outage").over(window))
        .groupBy("turbine_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("reading_count").alias("reading_count"),
        )
        .drop("session")
        .withColumn("end_date", utc_date("session_end"))
    )
