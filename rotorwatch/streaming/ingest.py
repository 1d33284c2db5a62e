"""Ingest CSV exports as they arrive, quarantining rows without a valid key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.jobs.tables import READING_FIELDS
from rotorwatch.operators.readings import has_valid_key, with_event_date, with_keys
from rotorwatch.sources.arrivals import Arrivals
from rotorwatch.sources.store import Table, TableStore
from rotorwatch.streaming.runner import start_stream
from rotorwatch.workspace import materialise

_LOADED_FIELDS = f"{READING_FIELDS}, source_file string, ingested_at timestamp"
LOADED_ROWS = Table("loaded_rows", f"{_LOADED_FIELDS}, event_date date", "event_date")
QUARANTINED_ROWS = Table("quarantined_rows", f"timestamp string, {_LOADED_FIELDS}")


def start(
    exports: Arrivals, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Ingest each incoming file exactly once, without deduplicating rows."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = materialise(batch_df)
        store.append(LOADED_ROWS, with_event_date(df.filter(has_valid_key())), batch_id)
        store.append(QUARANTINED_ROWS, df.filter(~has_valid_key()), batch_id)

    return start_stream(
        exports.transform(with_keys), store, "ingest", write_batch, every
    )


def build_file_report(store: TableStore) -> DataFrame:
    """Return each file's loaded and quarantined row counts and its loaded event-time range."""
    loaded_df = store.read(LOADED_ROWS).select("source_file", "event_ts")
    quarantined_df = store.read(QUARANTINED_ROWS).select("source_file")
    return (
        loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            count("event_ts").alias("stored_rows"),
            count_if(col("event_ts").isNull()).alias("quarantined_rows"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
