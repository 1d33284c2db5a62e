"""Maintain a daily summary that matches the batch result over all data received so far."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.jobs.incremental import refresh_summary
from rotorwatch.sources.arrivals import Arrivals
from rotorwatch.sources.store import TableStore
from rotorwatch.streaming.runner import start_stream


def start(
    feed: Arrivals, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert the summaries for the dates affected by each batch.

    A streaming aggregation would not work: a higher-priority duplicate replaces a reading that was
    already counted, and min and max aggregates do not support retraction.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        refresh_summary(store, batch_df)

    return start_stream(feed, store, "summaries", write_batch, every)
