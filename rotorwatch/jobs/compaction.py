"""Small-file compaction for date-partitioned tables."""

from collections.abc import Mapping
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    pmod,
    regexp_extract,
    size,
    spark_partition_id,
    xxhash64,
)

from rotorwatch.functions.instants import utc_date
from rotorwatch.jobs.tables import READING_FIELDS
from rotorwatch.operators.readings import parse_keyed_rows, with_event_date
from rotorwatch.operators.skew import skew_join
from rotorwatch.sources.files import HadoopFileSystem
from rotorwatch.sources.store import Change, Table, TableStore
from rotorwatch.validation import require_positive
from rotorwatch.workspace import checkpoint

TARGET_FILE_BYTES = 128 << 20
ROWS_PER_APPEND_TASK = 1_000_000

DELIVERED_ROWS = Table(
    "delivered_rows",
    f"{READING_FIELDS}, source_file string, received_at timestamp, event_date date",
    "event_date",
)


def append_by_arrival_date(store: TableStore, raw_df: DataFrame) -> None:
    """Append rows with valid keys, including duplicates, in separate files per arrival date.

    Produces the file layout of daily appends in a single write, for any number of days.
    """
    arrival_date = utc_date("received_at")
    if tasks := _collect_aggregate_by_date(
        raw_df, arrival_date, ceil(count("*") / ROWS_PER_APPEND_TASK)
    ):
        keyed_df = with_event_date(parse_keyed_rows(raw_df)).select(
            DELIVERED_ROWS.columns
        )
        output_df = _repartition_by_date(keyed_df, arrival_date, tasks)
        output_df.write.parquet(
            store.path(DELIVERED_ROWS), "append", DELIVERED_ROWS.partition_by
        )


def get_partition_file_stats(store: TableStore, table: Table) -> DataFrame:
    """Return ``file_count`` and ``total_bytes`` per date partition without opening any files."""
    HadoopFileSystem(store.spark).make_folder(store.path(table))
    files_df = store.spark.read.load(
        store.path(table), "binaryFile", recursiveFileLookup=True
    )
    date_col = regexp_extract("path", rf".*/{table.partition_column}=([^/]+)/", 1).cast(
        "date"
    )
    return files_df.groupBy(date_col.alias(table.partition_column)).agg(
        count("*").alias("file_count"), F.sum("length").alias("total_bytes")
    )


def compact(
    store: TableStore, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact only the date partitions that have more files than ``target_bytes`` requires.

    Rows are staged first, so an interruption loses no data. Returns ``files_before`` and
    ``files_after`` for every partition.
    """
    require_positive("target_bytes", target_bytes)
    date_col = col(table.partition_column)
    before_df = checkpoint(get_partition_file_stats(store, table))
    target_files = ceil(col("total_bytes") / target_bytes)
    if tasks := _collect_aggregate_by_date(
        before_df.filter(col("file_count") > target_files),
        date_col,
        F.max(target_files),
    ):
        partitioner = partial(_repartition_by_date, day=date_col, tasks=tasks)
        store.rewrite(Change(table, store.read(table, tasks), list(tasks), partitioner))

    after_df = checkpoint(get_partition_file_stats(store, table))
    return before_df.select(date_col, col("file_count").alias("files_before")).join(
        after_df.select(date_col, col("file_count").alias("files_after")),
        table.partition_column,
    )


def summarize_partition_contents(store: TableStore) -> DataFrame:
    """Return the per-date counts and timestamp range that compaction must preserve."""
    return (
        store.read(DELIVERED_ROWS)
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("turbine_id").alias("turbine_count"),
            size(collect_set(utc_date("received_at")))
            .cast("bigint")
            .alias("delivery_days"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def _collect_aggregate_by_date(
    rows: DataFrame, day: Column, agg_expr: Column
) -> dict[str, int]:
    aggregated_df = rows.groupBy(day.alias("day")).agg(agg_expr.alias("number"))
    return dict(aggregated_df.select(col("day").cast("string"), "number").collect())


def _repartition_by_date(
    rows: DataFrame, day: Column, tasks: Mapping[str, int]
) -> DataFrame:
    """Spread each date's rows evenly over ``tasks[date]`` tasks, each writing its own files."""
    counts = list(tasks.values())
    plan = pa.table(
        {"_day": list(tasks), "_count": counts, "_end": list(accumulate(counts))}
    )
    plan_df = rows.sparkSession.createDataFrame(plan).withColumn(
        "_day", col("_day").cast("date")
    )
    salt = pmod(xxhash64(spark_partition_id(), *rows.columns), "_count")
    return (
        skew_join(rows.withColumn("_day", day), plan_df, "_day", "left")
        .select(*rows.columns, (col("_end") - 1 - salt).cast("int").alias("_task"))
        .repartitionById(sum(counts), "_task")
        .drop("_task")
    )
