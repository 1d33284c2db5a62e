"""Tests for table storage, date partition overwrites and scratch folders."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from rotorwatch.sources.store import Change, Table, TableStore, collect_distinct_dates
from rotorwatch.workspace import (
    materialise,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)
from tests.builders import (
    Stopped,
    list_data_files,
    make_df,
    fail_on_nth_call,
    collect_tuples,
)

NOTES_TABLE = Table("notes", "number int, day date", "day")
TOTALS_TABLE = Table("totals", "number int")
FIRST, SECOND, THIRD = (date(2025, 6, day) for day in (1, 2, 3))


def make_notes(spark, *rows):
    return make_df(spark, NOTES_TABLE.schema, rows)


def test_reading_unwritten_table_returns_empty_dataframe(store):
    assert store.read(NOTES_TABLE).columns == ["number", "day"]
    assert (
        store.read(NOTES_TABLE).isEmpty()
        and store.read(NOTES_TABLE, [str(FIRST)]).isEmpty()
    )


def test_replace_overwrites_only_listed_partitions_even_without_new_rows(spark, store):
    store.overwrite(NOTES_TABLE, make_notes(spark, (1, FIRST), (2, SECOND), (3, THIRD)))
    untouched_files = {
        path for path in list_data_files(store.folder) if str(THIRD) in path
    }
    store.replace(
        Change(
            NOTES_TABLE,
            make_notes(spark, (10, FIRST), (30, THIRD)),
            [str(FIRST), str(SECOND)],
        )
    )
    assert collect_tuples(store.read(NOTES_TABLE)) == [(3, THIRD), (10, FIRST)]
    assert untouched_files <= list_data_files(store.folder)
    assert len(store.read(NOTES_TABLE, [str(THIRD)]).inputFiles()) == 1


def test_append_with_same_batch_id_replaces_previous_attempt(spark, store):
    for batch_id, number in [(0, 1), (1, 2), (1, 3)]:
        store.append(NOTES_TABLE, make_notes(spark, (number, FIRST)), batch_id)
    assert collect_tuples(store.read(NOTES_TABLE), "number") == [(1,), (3,)]
    assert collect_tuples(store.read_before(NOTES_TABLE, 1), "number") == [(1,)]
    assert collect_tuples(store.read_batch(NOTES_TABLE, 1), "number") == [(3,)]


@pytest.mark.parametrize("published", [0, 1])
def test_interrupted_rewrite_is_applied_exactly_once_on_reopen(
    spark, store, monkeypatch, published
):
    store.overwrite(NOTES_TABLE, make_notes(spark, (1, FIRST), (2, SECOND)))
    store.overwrite(TOTALS_TABLE, make_df(spark, TOTALS_TABLE.schema, [(3,)]))

    def double_numbers(table):
        return store.read(table).withColumn("number", 2 * col("number"))

    fail_on_nth_call(monkeypatch, TableStore, "replace", published + 1)
    with pytest.raises(Stopped):
        changes = Change(
            NOTES_TABLE, double_numbers(NOTES_TABLE), [str(SECOND)]
        ), Change(TOTALS_TABLE, double_numbers(TOTALS_TABLE))
        store.rewrite(*changes, receipt="doubling")
    assert not store.has_receipt("doubling")

    for _ in range(2):
        reopened = TableStore(spark, store.folder)
    assert collect_tuples(reopened.read(NOTES_TABLE)) == [(1, FIRST), (4, SECOND)]
    assert collect_tuples(reopened.read(TOTALS_TABLE)) == [(6,)]
    assert reopened.has_receipt("doubling")


def test_rewrite_with_analysis_error_leaves_data_files_unchanged(spark, store):
    store.overwrite(NOTES_TABLE, make_notes(spark, (1, FIRST)))
    files_before = list_data_files(store.folder)
    with pytest.raises(AnalysisException):
        store.rewrite(
            Change(NOTES_TABLE, make_notes(spark, (2, FIRST))),
            Change(TOTALS_TABLE, spark.range(1)),
        )
    assert list_data_files(store.folder) == files_before


def test_partitions_support_years_outside_python_date_range(spark, store):
    df = spark.sql(
        "SELECT * FROM VALUES (1, DATE'0000-12-31'), (2, DATE'+10000-01-01')"
    )
    dates = collect_distinct_dates(df := df.toDF("number", "day"), "day")
    store.replace(Change(NOTES_TABLE, df, dates))
    assert collect_tuples(store.read(NOTES_TABLE, dates), "number") == [(1,), (2,)]
    assert collect_distinct_dates(store.read(NOTES_TABLE), "day") == dates


def test_scratch_folders_use_checkpoint_dir_and_are_removed_on_scope_exit(spark):
    unscoped_folder = Path(create_scratch_folder(spark))
    assert unscoped_folder.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    with pytest.raises(Stopped), scratch_scope():
        (scoped_file,) = materialise(spark.range(1, numPartitions=1)).inputFiles()
        raise Stopped
    assert not Path(scoped_file.removeprefix("file://")).exists()
    assert unscoped_folder.exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_spark = mock.Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_spark)
