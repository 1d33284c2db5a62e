"""Streaming tests for micro-batch boundaries, out-of-order data and mid-batch failures."""

import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from rotorwatch.jobs.tables import SUMMARY
from rotorwatch.sources.arrivals import write_manifest, init_landing_folder
from rotorwatch.sources.dataset import delivered_rows
from rotorwatch.sources.exports import delivered_exports, loose_exports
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
from tests.builders import (
    FEED_SCHEMA,
    CSV_HEADER,
    TICKETS_SCHEMA,
    Stopped,
    make_feed_row,
    make_df,
    at_hour,
    collect_tuples,
)


class LandingZone:
    """Test helper that writes deliveries to a landing folder and reads them as a stream."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = init_landing_folder(spark, str(folder))
        self.fields = schema
        self.names = (f"delivery-{i}" for i in count())

    def add(self, *rows, rows_per_file=0, announced=True):
        name = next(self.names)
        writer = make_df(self.spark, self.fields, rows).coalesce(1).write
        writer.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{self.folder}/{name}"
        )
        if announced:
            write_manifest(self.spark, self.folder, name)
        return name

    def stream(self, **settings):
        return delivered_rows(self.spark, self.folder, self.fields, **settings)


@pytest.fixture
def feed(spark, tmp_path):
    return LandingZone(spark, tmp_path / "feed", FEED_SCHEMA)


@pytest.fixture
def run_twice(monkeypatch):
    """Fail a micro-batch after its writes but before its commit, then restart to replay it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def fail_before_commit(writer, write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise Stopped

        return original_foreach_batch(writer, write_and_fail)

    def run(start_query):
        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", fail_before_commit)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_files_without_manifest_are_ingested_once_regardless_of_mtime(
    spark, store, tmp_path, run_twice
):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.csv").write_text(
        f"{CSV_HEADER}\n2025-06-02,T01,1,2,3\njunk\n2025-06-02,T01,1,2,3"
    )
    ingest.start(loose_exports(spark, str(landing)), store).awaitTermination()
    (landing / "b.csv").write_text(f"{CSV_HEADER}\n2025-06-02, ,1,2,3")
    os.utime(landing / "b.csv", (1e9, 1e9))
    run_twice(lambda: ingest.start(loose_exports(spark, str(landing)), store))
    assert collect_tuples(ingest.build_file_report(store)) == [
        ("a.csv", 2, 1, at_hour(0), at_hour(0)),
        ("b.csv", 0, 1, None, None),
    ]


def test_manifest_can_list_individual_files_be_empty_or_have_old_mtime(
    spark, store, tmp_path
):
    landing = Path(init_landing_folder(spark, str(tmp_path / "landing")))
    for name in ("a.csv", "b c.csv", "unannounced.csv"):
        (landing / name).write_text(f"{CSV_HEADER}\n2025-06-02,T01,1,2,3\njunk")
    write_manifest(spark, str(landing), "first", ["a.csv", "a.csv"])
    ingest.start(delivered_exports(spark, str(landing)), store).awaitTermination()

    (landing / "manifests" / "empty").write_text("\n")
    write_manifest(spark, str(landing), "copied", ["b c.csv"])
    os.utime(landing / "manifests" / "copied", (1e9, 1e9))
    ingest.start(
        delivered_exports(spark, str(landing), per_batch=1), store
    ).awaitTermination()
    report = collect_tuples(
        ingest.build_file_report(store),
        "source_file",
        "stored_rows",
        "quarantined_rows",
    )
    assert report == [("a.csv", 1, 1), ("b c.csv", 1, 1)]


def test_backlog_is_processed_in_order_without_splitting_deliveries(store, feed):
    for i in range(3):
        readings = (
            make_feed_row("A", hour, float(i), received=50 + i) for hour in range(5)
        )
        feed.add(*list(readings)[: 3 + i], rows_per_file=1)
    unique.start(feed.stream(per_batch=2), store).awaitTermination()

    batches = [store.read_batch(unique.FIRST_ARRIVALS, batch_id) for batch_id in (0, 1)]
    powers = [collect_tuples(batch, "power_output_mw") for batch in batches]
    assert powers == [[(0.0,), (0.0,), (0.0,), (1.0,)], [(2.0,)]]
    source_logs = Path(store.folder).glob("_checkpoints/unique/sources/0/[0-9]*")
    assert sum(log.read_text().count('"path"') for log in source_logs) == 3


def test_write_manifest_rejects_missing_paths_hidden_names_and_duplicates(spark, feed):
    name = feed.add(make_feed_row("A", 0), announced=False)
    with pytest.raises(FileNotFoundError, match="elsewhere"):
        write_manifest(spark, feed.folder, name, [name, "elsewhere"])
    with pytest.raises(ValueError, match="would not see"):
        write_manifest(spark, feed.folder, "_hidden", [name])
    write_manifest(spark, feed.folder, name)
    with pytest.raises(FileExistsError):
        write_manifest(spark, feed.folder, name)


def test_deduplication_keeps_first_arrival_and_removes_scratch_folders(
    spark, store, feed, run_twice
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(checkpoint_dir.glob("rotorwatch-*"))
    duplicates = [(1.0, 2), (2.0, 2), (8.0, 3)]
    feed.add(
        *(make_feed_row("A", 1, power, received=hour) for power, hour in duplicates)
    )
    unique.start(feed.stream(), store).awaitTermination()
    feed.add(
        make_feed_row("A", 1, 9.0, received=9000),
        make_feed_row("A", 0, 5.0, received=9000),
    )
    run_twice(lambda: unique.start(feed.stream(), store))

    stored = store.read(unique.FIRST_ARRIVALS)
    assert collect_tuples(stored, "event_ts", "power_output_mw") == [
        (at_hour(0), 5.0),
        (at_hour(1), 2.0),
    ]
    assert set(checkpoint_dir.glob("rotorwatch-*")) == scratch_before


def test_arrivals_are_imputed_with_fixed_historical_medians(
    spark, store, feed, run_twice
):
    history = [
        make_feed_row("A", hour, speed=speed) for hour, speed in enumerate([4.0, 6.0])
    ]
    cleaning.bootstrap_from_history(make_df(spark, FEED_SCHEMA, history), store)
    feed.add(
        make_feed_row("A", 1, received=50),
        *(make_feed_row("A", hour, speed=20.0) for hour in (30, 31, 32)),
        make_feed_row("A", 33, speed=None),
        make_feed_row("NEW", 33, speed=None),
        make_feed_row("A", 34, power=-1.0),
    )
    run_twice(lambda: cleaning.start(feed.stream(), store))
    assert collect_tuples(
        store.read(cleaning.CLEANED_ARRIVALS), "wind_speed", "was_filled"
    ) == [
        (4.0, True),
        *[(20.0, False)] * 3,
    ]


def test_higher_ranked_duplicate_updates_summary_minimum(store, feed, run_twice):
    feed.add(make_feed_row("A", 1, 1.0), make_feed_row("A", 2, 3.0))
    summaries.start(feed.stream(), store).awaitTermination()
    feed.add(make_feed_row("A", 1, 2.0, received=9000))
    run_twice(lambda: summaries.start(feed.stream(), store))
    assert collect_tuples(store.read(SUMMARY), "min_power_mw", "reading_count") == [
        (2.0, 2)
    ]


def test_daily_alerts_are_emitted_once_when_grace_period_ends(store, feed, run_twice):
    def make_fleet_rows(hour, anomalous_index):
        return [
            make_feed_row(f"T{n}", hour, 0.0 if n == anomalous_index else 3.0)
            for n in range(7)
        ]

    feed.add(
        *make_fleet_rows(1, anomalous_index=0),
        make_feed_row("T0", 2, 0.0, received=71.99),
    )
    alerts.start(feed.stream(), store).awaitTermination()
    assert store.read(alerts.ALERTS).isEmpty()

    feed.add(
        make_feed_row("T0", 3, 99.0, received=72),
        *make_fleet_rows(71, anomalous_index=1),
    )
    run_twice(lambda: alerts.start(feed.stream(), store))
    assert collect_tuples(store.read(alerts.ALERTS), "turbine_id", "reading_count") == [
        ("T0", 2)
    ]
    assert collect_tuples(store.read(alerts.LATE_ROWS), "event_ts") == [(at_hour(3),)]

    for _ in range(2):
        alerts.close_remaining_days(store)
    assert collect_tuples(store.read(alerts.ALERTS), "turbine_id") == [("T0",), ("T1",)]


def test_late_row_merges_two_sessions_across_midnight(store, feed, run_twice):
    feed.add(*(make_feed_row("A", hour) for hour in (18, 20, 26, 29, 32.001)))
    sessions.start(feed.stream(), store).awaitTermination()
    assert store.read(sessions.SESSIONS).count() == 3

    feed.add(
        make_feed_row("A", 23, received=9000), make_feed_row("A", 20, received=9000)
    )
    run_twice(lambda: sessions.start(feed.stream(), store))
    stored = store.read(sessions.SESSIONS)
    assert collect_tuples(stored, "session_start", "session_end", "reading_count") == [
        (at_hour(18), at_hour(29), 5),
        (at_hour(32.001), at_hour(32.001), 1),
    ]


def test_older_reading_does_not_overwrite_latest_state(store, feed, run_twice):
    feed.add(
        make_feed_row("A", 10, speed=99.0),
        make_feed_row("B", 3),
        make_feed_row("C", 3.99),
    )
    board.start(feed.stream(), store).awaitTermination()
    feed.add(
        make_feed_row("A", 9, 5.0), make_feed_row("A", 11, -1.0), make_feed_row("B", 4)
    )
    run_twice(lambda: board.start(feed.stream(), store))
    assert collect_tuples(
        board.read_latest_state(store),
        "turbine_id",
        "event_ts",
        "wind_speed",
        "is_stale",
    ) == [
        ("A", at_hour(10), None, False),
        ("B", at_hour(4), 8.0, False),
        ("C", at_hour(3.99), 8.0, True),
    ]


def test_latest_state_keeps_top_ranked_duplicate_despite_invalid_speed(store, feed):
    for speed in (99.0, 8.0):
        feed.add(make_feed_row("A", 1, speed=speed))
    board.start(feed.stream(per_batch=1), store).awaitTermination()
    assert collect_tuples(board.read_latest_state(store), "wind_speed") == [(None,)]


def test_counters_are_idempotent_on_restart_and_support_interval_trigger(
    store, feed, run_twice
):
    feed.add(make_feed_row("A", 0), make_feed_row(" ", 0, power=None))
    run_twice(lambda: counters.start(feed.stream(), store))

    query = counters.start(feed.stream(), store, every="100 milliseconds")
    try:
        feed.add(make_feed_row("A", 0.5, speed=None))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(counters.read_counters(store)) == [
        (at_hour(1), 3, 0, 1, 1, 1, 0, 1)
    ]


def test_tickets_and_readings_join_exactly_once_in_either_arrival_order(
    spark, store, feed, tmp_path, run_twice
):
    tickets = LandingZone(spark, tmp_path / "tickets", TICKETS_SCHEMA)

    def start_query():
        return faults.start(feed.stream(), tickets.stream(), store)

    feed.add(make_feed_row("A", 19), make_feed_row("A", 20), make_feed_row("A", 26))
    tickets.add(
        (1, " A", "fault", at_hour(26), None), (2, "A", "planned", at_hour(26), None)
    )
    start_query().awaitTermination()
    feed.add(
        make_feed_row("A", 25, received=9000), make_feed_row("A", 20, received=9000)
    )
    tickets.add(
        (3, "A", "fault", at_hour(27), None), (4, None, "fault", at_hour(27), None)
    )
    run_twice(start_query)
    assert collect_tuples(
        store.read(faults.FAULT_CONTEXT), "ticket_id", "event_ts"
    ) == [
        (1, at_hour(20)),
        (1, at_hour(25)),
        (3, at_hour(25)),
        (3, at_hour(26)),
    ]


@pytest.mark.parametrize("job", [summaries, sessions, alerts, counters])
def test_micro_batch_reads_only_nearby_date_partitions(store, feed, job):
    feed.add(*(make_feed_row("A", 24 * day) for day in range(0, 200, 8)))
    job.start(feed.stream(), store).awaitTermination()
    old_files = [
        path for path in Path(store.folder).rglob("*.parquet") if "=2025-0" in str(path)
    ]
    assert old_files
    for path in old_files:
        # Deliberately corrupt the file so that any read of an old partition fails.
        path.write_bytes(b"made up for this test")

    feed.add(make_feed_row("A", 24 * 200), make_feed_row("NEW", 24 * 200))
    job.start(feed.stream(), store).awaitTermination()
    assert all(path.exists() for path in old_files)
