"""Emit final anomaly alerts for each day once its grace period expires.

The watermark is derived from the latest ``received_at`` seen so far. An event-time watermark would
let one turbine with a fast clock close a day for the whole fleet.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.functions.instants import DAY, HOUR, shift_timestamp, utc_date
from rotorwatch.jobs.tables import READING_FIELDS, SCORE_FIELDS
from rotorwatch.operators.cleaning import filter_usable_readings
from rotorwatch.operators.readings import (
    deduplicate_readings,
    parse_keyed_rows,
    with_event_date,
)
from rotorwatch.operators.scoring import score_fleet
from rotorwatch.operators.summaries import summarise
from rotorwatch.sources.arrivals import Arrivals
from rotorwatch.sources.store import Change, Table, TableStore
from rotorwatch.streaming.runner import start_stream
from rotorwatch.workspace import checkpoint, materialise

GRACE_PERIOD = 48 * HOUR

ON_TIME_ROWS = Table("on_time_rows", f"{READING_FIELDS}, event_date date", "event_date")
LATE_ROWS = Table(
    "late_rows", f"{READING_FIELDS}, source_file string, received_at timestamp"
)
ALERTS = Table(
    "anomaly_alerts",
    "turbine_id string, period_start timestamp, period_end timestamp, reading_count bigint, "
    f"avg_power_mw double, {SCORE_FIELDS}",
)
# The last batch that advanced the watermark, and the first open day before and after that batch.
ALERT_WATERMARK = Table(
    "alert_clock", "closing_batch bigint, open_before date, open_after date"
)
_FINAL_BATCH = 2**63 - 1


def start(
    feed: Arrivals,
    store: TableStore,
    every: str | None = None,
    grace: timedelta = GRACE_PERIOD,
) -> StreamingQuery:
    """Emit alerts as each day closes, and route late-arriving rows to ``LATE_ROWS``."""
    arrival_cutoff = utc_date(shift_timestamp("received_at", -grace))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings = materialise(with_event_date(parse_keyed_rows(batch_df)))
        previous_watermark = _get_first_open_day(store, batch_id)
        late_cutoff = greatest(arrival_cutoff, lit(previous_watermark).cast("date"))
        is_late = col("event_date") < late_cutoff
        store.append(LATE_ROWS, readings.filter(is_late), batch_id)
        store.append(ON_TIME_ROWS, readings.filter(~is_late), batch_id)
        if new_watermark := readings.agg(F.max(arrival_cutoff)).first()[0]:
            _close_days(store, previous_watermark, new_watermark, batch_id)

    return start_stream(feed, store, "alerts", write_batch, every)


def close_remaining_days(store: TableStore) -> None:
    """Close all remaining days after the stream has stopped permanently."""
    _close_days(store, _get_first_open_day(store, _FINAL_BATCH), date.max, _FINAL_BATCH)


def _get_first_open_day(store: TableStore, batch_id: int) -> date | None:
    """Return the first day that was open before the batch, even if the batch is a retry."""
    if (watermark := store.read(ALERT_WATERMARK).first()) is None:
        return None
    return (
        watermark.open_before
        if watermark.closing_batch == batch_id
        else watermark.open_after
    )


def _close_days(
    store: TableStore, first: date | None, new_watermark: date, batch_id: int
) -> None:
    if first and new_watermark <= first:
        return
    readings = store.read(
        ON_TIME_ROWS,
        store.dates(ON_TIME_ROWS, first and str(first), str(new_watermark - DAY)),
    )
    summary = checkpoint(
        summarise(filter_usable_readings(deduplicate_readings(readings)))
    )
    store.append(ALERTS, score_fleet(summary).filter("is_anomaly"), batch_id)
    values = lit(batch_id).cast("bigint"), lit(first).cast("date"), lit(new_watermark)
    watermark_df = (
        store.spark.range(0, 1, numPartitions=1)
        .select(*values)
        .toDF(*ALERT_WATERMARK.columns)
    )
    store.rewrite(Change(ALERT_WATERMARK, watermark_df))
