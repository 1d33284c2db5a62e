"""Tests for table compaction: untouched partitions, failure recovery and target file size."""

from datetime import date

import pytest

from rotorwatch.jobs import compaction, tables
from rotorwatch.operators.readings import standardise
from rotorwatch.operators.scoring import score_fleet
from rotorwatch.sources.store import TableStore
from tests.builders import (
    FEED_SCHEMA,
    Stopped,
    list_data_files,
    make_feed_row,
    make_df,
    fail_on_nth_call,
    collect_tuples,
)
from tests.comparison import assert_same_rows


def list_partition_files(store, day):
    return {path for path in list_data_files(store.folder) if f"={day}/" in path}


def test_interrupted_compaction_recovers_without_data_loss(spark, store, monkeypatch):
    rows = [make_feed_row("A", 1, received=24 * day) for day in (1, 1, 2, 3)] + [
        make_feed_row("A", 25)
    ]
    compaction.append_by_arrival_date(store, make_df(spark, FEED_SCHEMA, rows))
    rows_before = store.read(compaction.DELIVERED_ROWS).toArrow()
    already_compact_files = list_partition_files(store, "2025-06-03")
    assert len(list_partition_files(store, "2025-06-02")) == 3

    fail_on_nth_call(monkeypatch, TableStore, "replace", 1)
    with pytest.raises(Stopped):
        compaction.compact(store, compaction.DELIVERED_ROWS)
    reopened = TableStore(spark, store.folder)
    compaction.compact(reopened, compaction.DELIVERED_ROWS)

    assert_same_rows(reopened.read(compaction.DELIVERED_ROWS), rows_before)
    assert len(list_partition_files(store, "2025-06-02")) == 1
    assert list_partition_files(store, "2025-06-03") == already_compact_files


def test_large_partition_is_compacted_into_multiple_files(spark, store):
    rows = [make_feed_row(f"T{i}", 1, received=24 * (i % 9)) for i in range(300)]
    compaction.append_by_arrival_date(store, make_df(spark, FEED_SCHEMA, rows))
    partition_bytes = (
        compaction.get_partition_file_stats(store, compaction.DELIVERED_ROWS)
        .first()
        .total_bytes
    )
    file_counts = compaction.compact(
        store, compaction.DELIVERED_ROWS, target_bytes=partition_bytes // 3 + 1
    )
    assert collect_tuples(file_counts, "files_before", "files_after") == [(9, 3)]
