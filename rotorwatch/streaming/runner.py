"""Helpers for starting streaming queries that write micro-batches to a table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.sources.arrivals import Arrivals, Transform
from rotorwatch.sources.files import join_path
from rotorwatch.sources.store import Change, Table, TableStore, collect_distinct_dates
from rotorwatch.workspace import checkpoint, scratch_scope


def start_stream(
    source: Arrivals,
    store: TableStore,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume the stream ``name``, checkpointing alongside the store's tables.

    With a ``trigger_interval``, such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes the available data and exits, which suits scheduled runs. Spark retries interrupted
    batches, so ``write_batch`` must be idempotent for a given batch ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(source.rows_of(batch_df), batch_id)

    store.recover()
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        source.stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", join_path(store.folder, "_checkpoints", name))
        .trigger(**trigger)
        .start()
    )


def start_upserts(
    updates: Arrivals,
    store: TableStore,
    table: Table,
    merge: Transform,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each batch into ``table`` exactly once, rewriting only the affected partitions.

    ``updates`` must have the table's columns. ``merge`` reduces existing rows and updates to one
    row per key, and that key must determine the row's partition.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_marker = f"{table.name}-{batch_id}"
        if store.has_receipt(commit_marker):
            return
        updates_df = checkpoint(batch_df)
        partitions = collect_distinct_dates(updates_df, table.partition_column)
        merged_df = merge(store.read(table, partitions).unionByName(updates_df))
        store.rewrite(Change(table, merged_df, partitions), receipt=commit_marker)

    return start_stream(updates, store, table.name, write_batch, trigger_interval)
