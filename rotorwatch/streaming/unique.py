"""Deduplicate streaming readings, keeping the first arrival of each."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.jobs.tables import READING_FIELDS
from rotorwatch.operators.ranges import reduce_in_ranges
from rotorwatch.operators.readings import (
    KEY,
    deduplicate_readings,
    parse_keyed_rows,
    with_event_date,
)
from rotorwatch.sources.arrivals import Arrivals
from rotorwatch.sources.sinks import as_they_lie
from rotorwatch.sources.store import Table, TableStore, collect_distinct_dates
from rotorwatch.streaming.runner import start_stream
from rotorwatch.workspace import materialise_dense

FIRST_ARRIVALS = Table(
    "first_arrivals",
    f"{READING_FIELDS}, source_file string, received_at timestamp, event_date date",
    "event_date",
)


def record_first_arrivals(
    store: TableStore, raw_df: DataFrame, batch_id: int
) -> DataFrame:
    """Append the readings not seen in earlier batches, and return the appended rows.

    Duplicates within a batch are resolved by earliest arrival, then by the standard deduplication
    priority. ``dropDuplicates`` would not guarantee this ordering.
    """
    incoming_df = materialise_dense(with_event_date(parse_keyed_rows(raw_df)))
    dates = collect_distinct_dates(incoming_df, "event_date")
    existing_keys = store.read_before(FIRST_ARRIVALS, batch_id, dates).select(*KEY)
    # Existing keys always rank first, so one shuffle deduplicates both within and across batches.
    candidates = incoming_df.unionByName(
        existing_keys.withColumn("stored", lit(True)), allowMissingColumns=True
    )
    arrival_order = [desc("stored"), asc("received_at")]
    deduplicated_df = deduplicate_readings(
        candidates, prefer=arrival_order, reducer=reduce_in_ranges
    )
    store.append(
        FIRST_ARRIVALS,
        deduplicated_df.filter(col("stored").isNull()),
        batch_id,
        as_they_lie,
    )
    return store.read_batch(FIRST_ARRIVALS, batch_id, dates)


def start(
    feed: Arrivals, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``FIRST_ARRIVALS`` from a stream of raw rows in arrival order."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        record_first_arrivals(store, batch_df, batch_id)

    return start_stream(feed, store, "unique", write_batch, every)
