"""A store of date-partitioned Parquet tables that are updated a few partitions at a time.

The tables are plain Parquet that any reader can open. Rows are deleted only through Spark's
partition overwrite. Each store supports a single writer at a time.
"""

from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import DateType, StructType

from rotorwatch.sources.dense import CODEC, read_dense
from rotorwatch.sources.files import HadoopFileSystem, join_path
from rotorwatch.sources.sinks import LayoutTransform, overwrite_table

_CONCURRENT_WRITES = 8
_BATCH_ID_COLUMN = "batch_id"

# Date partition values, kept as strings because a faulty clock can produce a year that Spark
# accepts but Python's ``date`` does not.
Dates = Collection[str]


class Table(NamedTuple):
    """A table definition: directory name, DDL schema and optional partition column.

    The partition column is usually a date. On a full overwrite, each file is sorted by
    ``sort_by``. ``in_batches`` marks a view of an append table that exposes the batch ID
    partition column.
    """

    name: str
    schema: str
    partition_column: str | None = None
    sort_by: Sequence[str] = ()
    in_batches: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return StructType.fromDDL(self.schema).names

    @property
    def partition_by(self) -> list[str]:
        """The partition columns."""
        return [self.partition_column] if self.partition_column else []


class Change(NamedTuple):
    """Replacement rows for the ``dates`` partitions, or for the whole table if ``dates`` is None.

    ``arrange`` controls the output file layout; by default Spark rebalances the rows.
    """

    table: Table
    rows: DataFrame
    dates: Dates | None = None
    arrange: LayoutTransform | None = None


def collect_distinct_dates(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct non-null values of ``column`` as sorted partition value strings."""
    dates_df = df.select(column).dropna().distinct().select(col(column).cast("string"))
    return sorted(day for (day,) in dates_df.collect())


def _date_sort_key(day: str) -> tuple[int, ...]:
    return tuple(map(int, day.rsplit("-", 2)))


def _with_batch_id(table: Table) -> Table:
    return table._replace(
        schema=f"{table.schema}, {_BATCH_ID_COLUMN} bigint", in_batches=True
    )


class TableStore:
    """Manages the tables under ``folder``. Opening a store recovers any interrupted rewrite."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = HadoopFileSystem(spark)
        self._journal_path = join_path(folder, "_pending_rewrite.json")
        self.recover()

    def path(self, table: Table) -> str:
        """Return the table's root path."""
        return join_path(self.folder, table.name)

    def exists(self, table: Table) -> bool:
        """Return whether the table has been written."""
        return self._files.exists(self.path(table))

    def dates(
        self, table: Table, start: str | None = None, end: str | None = None
    ) -> list[str]:
        """List partition dates from ``start`` to ``end`` inclusive, without opening any files."""
        days = (
            name.partition("=")[2] for name in self._files.names_in(self.path(table))
        )
        return [
            day
            for day in days
            if _date_sort_key(start or day)
            <= _date_sort_key(day)
            <= _date_sort_key(end or day)
        ]

    def describe(self, name: str) -> Table:
        """Infer a stored table's definition from the merged schema of its files.

        The table must be partitioned by date, by batch ID, or by both.
        """
        path = current_dir = join_path(self.folder, name)
        partition_cols = []
        while subdirs := [
            entry for entry in self._files.names_in(current_dir) if "=" in entry
        ]:
            partition_cols.append(subdirs[0].partition("=")[0])
            current_dir = join_path(current_dir, subdirs[0])
        schema = (
            self.spark.read.parquet(path, mergeSchema=True)
            .drop(*{_BATCH_ID_COLUMN} & {*partition_cols})
            .schema
        )
        date_cols = [column for column in partition_cols if column != _BATCH_ID_COLUMN]
        if not partition_cols or [
            schema[column].dataType for column in date_cols
        ] not in ([], [DateType()]):
            raise ValueError(f"{path} is partitioned neither by a date nor by batch")
        return Table(name, schema.toDDL(), *date_cols)

    def batches(self, table: Table) -> dict[str | None, list[int]]:
        """Return the stored batch IDs by date, keyed by None if there is no partition column."""
        partition_paths = {None: self.path(table)}
        if table.partition_column:
            partition_paths = {
                day: self._folder(table, day) for day in self.dates(table)
            }
        batches_by_date = {}
        for day, path in partition_paths.items():
            for name in self._files.names_in(path):
                if name.startswith(f"{_BATCH_ID_COLUMN}="):
                    batches_by_date.setdefault(day, []).append(
                        int(name.partition("=")[2])
                    )
        return batches_by_date

    def read(self, table: Table, dates: Dates | None = None) -> DataFrame:
        """Read the table or the given partitions. A missing table reads as an empty DataFrame."""
        return self._scan(table, table.schema, dates).select(table.columns)

    def read_before(
        self, table: Table, batch_id: int, dates: Dates | None = None
    ) -> DataFrame:
        """Read the rows appended before ``batch_id``, ignoring any failed attempt at that batch."""
        df = self._scan(table, _with_batch_id(table).schema, dates)
        return df.filter(col(_BATCH_ID_COLUMN) < batch_id).select(table.columns)

    def read_batch(
        self, table: Table, batch_id: int, dates: Dates | None = None
    ) -> DataFrame:
        """Read the rows appended by batch ``batch_id``."""
        df = self._scan(table, _with_batch_id(table).schema, dates)
        return df.filter(col(_BATCH_ID_COLUMN) == batch_id).select(table.columns)

    def overwrite(
        self, table: Table, df: DataFrame, layout: LayoutTransform | None = None
    ) -> DataFrame:
        """Overwrite the whole table and return the stored result."""
        df = df.select(table.columns)
        path = self.path(table)
        return overwrite_table(
            df, path, table.partition_by, sort_by=table.sort_by, arrange=layout
        )

    def clear(self, *tables: Table) -> None:
        """Truncate the given tables, skipping any that do not exist."""
        for table in filter(self.exists, tables):
            self.overwrite(table, self._no_rows(table.schema))

    def append(
        self,
        table: Table,
        df: DataFrame,
        batch_id: int,
        layout: LayoutTransform | None = None,
    ) -> None:
        """Append a batch as its own sub-partition, so that retries are idempotent."""
        df = df.select(table.columns)
        df = layout(df) if layout else df.hint("rebalance", *table.partition_by)
        self._overwrite_partitions(
            table, df.withColumn(_BATCH_ID_COLUMN, lit(batch_id)), _BATCH_ID_COLUMN
        )

    def fold(self, table: Table) -> None:
        """Compact each date's batches into one sub-partition, except for the table's latest batch.

        Only the latest batch can still be retried. The others are assigned the preceding batch ID,
        so a retry overwrites only its own rows and reads the same earlier rows.
        """
        batches = self.batches(table)
        latest_id = max(map(max, batches.values()), default=0)
        if dates := [
            day for day, ids in batches.items() if len({*ids} - {latest_id}) > 1
        ]:
            dates = dates if table.partition_column else None
            table = _with_batch_id(table)
            compacted_id = greatest(_BATCH_ID_COLUMN, lit(latest_id - 1))
            self.rewrite(
                Change(
                    table,
                    self.read(table, dates).withColumn(_BATCH_ID_COLUMN, compacted_id),
                    dates,
                )
            )

    def replace(self, change: Change) -> None:
        """Apply a change directly. Its rows must be recomputable and not read from the target."""
        table, df, dates, layout = change
        if table.in_batches:
            self._overwrite_folders(table, df, dates)
        elif dates is None:
            self.overwrite(table, df, layout)
        elif dates:
            df = df.select(table.columns).filter(
                col(table.partition_column).isin(list(dates))
            )
            old_files = {
                path: self._files.names_in(path)
                for path in self._partitions(table, dates)
            }
            output_df = (
                layout(df) if layout else df.hint("rebalance", table.partition_column)
            )
            self._overwrite_partitions(table, output_df)
            # Dynamic overwrite skips partitions with no new rows, so truncate those explicitly.
            stale_paths = [
                path
                for path in old_files
                if self._files.names_in(path) == old_files[path]
            ]
            self._overwrite_with_no_rows(table, stale_paths)

    def rewrite(self, *changes: Change, receipt: str | None = None) -> None:
        """Apply changes derived from their own target tables as an all-or-nothing commit.

        An interrupted overwrite would lose rows that a retry needs. The new rows are therefore
        staged and journaled before any table is modified, so :meth:`recover` can replay the
        overwrites. ``receipt`` names a commit marker to record with the changes.
        """
        staging = self._files.make_temporary_folder(self.folder, "_staged")
        try:
            for table, df, *_ in changes:
                writer = df.select(table.columns).write.option("compression", CODEC)
                partition_cols = table.partition_by if table.in_batches else []
                writer.parquet(
                    join_path(staging.path, table.name), partitionBy=partition_cols
                )
        except Exception:
            staging.remove()
            raise
        entries = [
            (table, None if dates is None else list(dates))
            for table, _, dates, _ in changes
        ]
        journal = {"staging": staging.name, "changes": entries, "receipt": receipt}
        self._files.write_json(self._journal_path, journal)

        staged = [
            change._replace(rows=self._staged(staging.name, change.table))
            for change in changes
        ]
        self._publish(staged, receipt)
        staging.remove()

    def recover(self) -> None:
        """Replay an interrupted rewrite from the journal, if one is pending."""
        if journal := self._files.read_json(self._journal_path):
            tables = [(Table(*fields), dates) for fields, dates in journal["changes"]]
            staged = [
                Change(table, self._staged(journal["staging"], table), dates)
                for table, dates in tables
            ]
            self._publish(staged, journal["receipt"])

    def has_receipt(self, receipt: str) -> bool:
        """Return whether the named commit marker exists."""
        return self._files.exists(self._receipt_path(receipt))

    def add_receipt(self, receipt: str) -> None:
        """Write a commit marker recording that the named operation is complete."""
        self._files.write_json(self._receipt_path(receipt), {})

    def _receipt_path(self, receipt: str) -> str:
        return join_path(self.folder, "_receipts", receipt)

    def _partitions(self, table: Table, dates: Dates) -> list[str]:
        """Return the paths of the existing partitions for ``dates``."""
        requested = {f"{table.partition_column}={day}" for day in dates}
        existing = self._files.names_in(self.path(table))
        return [
            join_path(self.path(table), name) for name in existing if name in requested
        ]

    def _scan(self, table: Table, schema: str, dates: Dates | None) -> DataFrame:
        """Read partitions by path instead of filtering, to avoid listing files for other dates."""
        root = self.path(table)
        paths = [root] if dates is None else self._partitions(table, dates)
        if not paths or not self._files.exists(root):
            return self._no_rows(schema)
        return read_dense(self.spark, paths, schema, basePath=root)

    def _no_rows(self, schema: str) -> DataFrame:
        null_struct = lit(None).cast(StructType.fromDDL(schema)).alias("row")
        return self.spark.range(0).select(null_struct).select("row.*").limit(0)

    def _overwrite_partitions(
        self, table: Table, df: DataFrame, *sub_partitions: str
    ) -> None:
        writer = df.write.options(partitionOverwriteMode="dynamic", compression=CODEC)
        writer.parquet(
            self.path(table), "overwrite", [*table.partition_by, *sub_partitions]
        )

    def _folder(self, table: Table, day: str) -> str:
        return join_path(self.path(table), f"{table.partition_column}={day}")

    def _overwrite_folders(
        self, table: Table, df: DataFrame, dates: Dates | None
    ) -> None:
        """Overwrite each date separately, as dynamic overwrite would keep old batch partitions."""

        def write_partition(day: str | None) -> None:
            partition_df, path = df, self.path(table)
            if day is not None:
                partition_df = df.filter(col(table.partition_column) == day).drop(
                    *table.partition_by
                )
                path = self._folder(table, day)
            overwrite_table(partition_df, path, [_BATCH_ID_COLUMN])

        with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            list(pool.map(write_partition, [None] if dates is None else dates))

    def _overwrite_with_no_rows(self, table: Table, partition_paths: list[str]) -> None:
        if partition_paths:
            empty_df = self._no_rows(table.schema).drop(table.partition_column)
            with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
                list(
                    pool.map(
                        lambda path: empty_df.write.parquet(path, "overwrite"),
                        partition_paths,
                    )
                )

    def _staged(self, staging_name: str, table: Table) -> DataFrame:
        path = join_path(self.folder, staging_name, table.name)
        return read_dense(self.spark, [path], table.schema)

    def _publish(self, staged: list[Change], receipt: str | None) -> None:
        for change in staged:
            self.replace(change)
        if receipt:
            self.add_receipt(receipt)
        self._files.write_json(self._journal_path, None)
