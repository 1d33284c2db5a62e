"""End-to-end tests for the maintenance and streaming CLIs, from arguments to stored tables."""

from datetime import date

import pytest

from rotorwatch.jobs import __main__ as upkeep
from rotorwatch.jobs.tables import ANOMALIES, CLEANED, SUMMARY
from rotorwatch.sources.arrivals import write_manifest
from rotorwatch.sources.store import TableStore
from rotorwatch.streaming import __main__ as streaming
from tests.builders import (
    CORRECTIONS_SCHEMA,
    FEED_SCHEMA,
    TICKETS_SCHEMA,
    Stopped,
    list_data_files,
    make_feed_row,
    make_df,
    at_hour,
    fail_on_nth_call,
    collect_tuples,
)


@pytest.fixture
def parquet(spark, tmp_path):
    def write_parquet(name, schema, *rows):
        source_df = make_df(
            spark, schema.replace("power_output_mw", "power_output"), rows
        )
        source_df.coalesce(1).write.parquet(str(tmp_path / name), "append")
        return tmp_path / name

    return write_parquet


def run_upkeep(store, command):
    upkeep.run(
        store.spark,
        upkeep.parse_arguments([*command.split(), "--tables", store.folder]),
    )


def run_stream(store, command):
    args = streaming.parse_arguments([*command.split(), "--tables", store.folder])
    streaming.start(store.spark, args).awaitTermination()


def test_backfill_after_merge_updates_only_requested_date(store, parquet):
    feed_path = parquet(
        "feed", FEED_SCHEMA, make_feed_row("A", 1), make_feed_row("A", 25)
    )
    run_upkeep(store, f"merge --feed {feed_path}")
    assert collect_tuples(store.read(ANOMALIES), "period_start") == [
        (at_hour(0),),
        (at_hour(24),),
    ]

    parquet("feed", FEED_SCHEMA, make_feed_row("A", 2), make_feed_row("A", 26))
    run_upkeep(
        store, f"backfill --feed {feed_path} --first 2025-06-03 --last 2025-06-03"
    )
    for table in (SUMMARY, ANOMALIES):
        counts = collect_tuples(store.read(table), "period_start", "reading_count")
        assert counts == [(at_hour(0), 1), (at_hour(24), 2)]


def test_corrections_persist_after_full_reload(store, parquet):
    feed_path = parquet(
        "feed", FEED_SCHEMA, *(make_feed_row("A", hour) for hour in (1, 25, 49))
    )
    for hour in (1, 25):
        delete_row = (hour, "A", at_hour(hour), "delete", None, None, None, at_hour(99))
        corrections_path = parquet(
            f"corrections-{hour}", CORRECTIONS_SCHEMA, delete_row
        )
        run_upkeep(store, f"load --feed {feed_path}")
        run_upkeep(store, f"correct --corrections {corrections_path}")
    assert collect_tuples(store.read(CLEANED), "event_ts") == [(at_hour(49),)]
    assert collect_tuples(store.read(ANOMALIES), "period_start") == [(at_hour(48),)]


@pytest.mark.parametrize("table", [CLEANED, CLEANED._replace(partition_column=None)])
def test_compacts_appended_batches_and_keeps_latest_batch_retryable(
    store, monkeypatch, table
):
    def append_batch(power, batch_id):
        row = ("A", at_hour(0), 5.0, 5.0, float(power), date(2025, 6, 2))
        store.append(table, make_df(store.spark, table.schema, [row]), batch_id)

    for batch_id in range(4):
        append_batch(batch_id, batch_id)
    fail_on_nth_call(monkeypatch, TableStore, "replace", 1)
    with pytest.raises(Stopped):
        run_upkeep(store, f"compact --table {table.name}")
    run_upkeep(store, f"compact --table {table.name}")
    assert len(list_data_files(store.path(table))) == 2

    append_batch(30, batch_id=3)
    assert collect_tuples(store.read_before(table, 3), "power_output_mw") == [
        (0.0,),
        (1.0,),
        (2.0,),
    ]
    assert collect_tuples(store.read_batch(table, 3), "power_output_mw") == [(30.0,)]


@pytest.mark.parametrize("mode", ["", "--loose-files"])
def test_streams_sharing_a_directory_write_separate_tables(spark, store, parquet, mode):
    history_path = parquet("history", FEED_SCHEMA, make_feed_row("A", 0, speed=4.0))
    landing_path = parquet(
        "landing/first", FEED_SCHEMA, make_feed_row("A", 1, speed=None)
    ).parent
    tickets_path = parquet(
        "tickets/first", TICKETS_SCHEMA, (7, "A", "fault", at_hour(2), None)
    ).parent
    for path in [] if mode else [landing_path, tickets_path]:
        write_manifest(spark, str(path), "first")
    run_stream(
        store, f"cleaning --landing {landing_path} --history {history_path} {mode}"
    )
    run_stream(
        store, f"faults --landing {landing_path} --tickets {tickets_path} {mode}"
    )

    files_before_rerun = list_data_files(store.folder)
    run_stream(
        store, f"cleaning --landing {landing_path} --history {history_path} {mode}"
    )
    assert list_data_files(store.folder) == files_before_rerun

    cleaned = spark.read.parquet(f"{store.folder}/cleaning/cleaned_arrivals")
    fault_context = spark.read.parquet(f"{store.folder}/faults/fault_context")
    assert collect_tuples(cleaned, "event_ts", "wind_speed") == [(at_hour(1), 4.0)]
    assert collect_tuples(fault_context, "ticket_id", "event_ts") == [(7, at_hour(1))]


@pytest.mark.parametrize(
    ("command", "arguments"),
    [
        (upkeep, "merge --tables t"),
        (upkeep, "merge --tables t --feed f --threshold 0"),
        (upkeep, "thin --tables t --keep-from yesterday"),
        (streaming, "faults --landing l --tables t"),
        (streaming, "board --landing l --tables t --deliveries-per-batch 0"),
        (streaming, "unknown --landing l --tables t"),
    ],
)
def test_invalid_arguments_exit_with_usage_error(command, arguments):
    with pytest.raises(SystemExit, match="2"):
        command.parse_arguments(arguments.split())
