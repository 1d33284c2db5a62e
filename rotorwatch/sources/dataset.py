"""Readers for a fleet's Parquet input tables. All non-key columns are nullable."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod

from rotorwatch.sources.arrivals import (
    DELIVERIES_PER_BATCH,
    LANDING_OPTIONS,
    Arrivals,
    read_manifest_stream,
)
from rotorwatch.sources.dense import read_dense
from rotorwatch.sources.files import join_path

FEED_SCHEMA = (
    "timestamp string, turbine_id string, wind_speed double, wind_direction double, "
    "power_output double, source_file string, received_at timestamp"
)
TICKET_SCHEMA = (
    "ticket_id bigint, turbine_id string, ticket_type string, opened_at timestamp, "
    "closed_at timestamp"
)

_COLUMN_RENAMES = {"power_output": "power_output_mw"}


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Load raw readings in ``FEED_SCHEMA``, renaming ``power_output`` to ``power_output_mw``."""
    source_df = spark.read.parquet(path)
    if (df := repartition_small_table(source_df)) is source_df:
        df = read_dense(spark, [path], source_df.schema)
    return df.withColumnsRenamed(_COLUMN_RENAMES)


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Load corrections to individual readings, in no particular order.

    Each ``correction_id`` targets a ``turbine_id`` and ``event_ts``, and has a ``change_type``, the
    three new measurements and an ``issued_at`` timestamp.
    """
    return spark.read.parquet(path).withColumnsRenamed(_COLUMN_RENAMES)


def delivered_rows(
    spark: SparkSession,
    folder: str,
    schema: str = FEED_SCHEMA,
    per_batch: int = DELIVERIES_PER_BATCH,
) -> Arrivals:
    """Stream rows from the Parquet files listed by the manifests in ``folder``."""

    def read_paths(paths: list[str]) -> DataFrame:
        df = read_dense(spark, paths, schema, recursiveFileLookup=True)
        return df.withColumnsRenamed(_COLUMN_RENAMES)

    return read_manifest_stream(spark, folder, read_paths, per_batch)


def loose_rows(spark: SparkSession, folder: str, schema: str = FEED_SCHEMA) -> Arrivals:
    """Stream Parquet files without manifests. This requires Spark to track every file."""
    reader = spark.readStream.schema(schema).options(**LANDING_OPTIONS)
    return Arrivals(reader.parquet(folder).withColumnsRenamed(_COLUMN_RENAMES))


def repartition_small_table(df: DataFrame, rows_per_stripe: int = 1024) -> DataFrame:
    """Repartition a table that is too small for Spark to split but expensive to process.

    Rows are distributed by row index, so frequent values cannot cause skew. The table is returned
    unchanged if its scan already uses at least half of the cores.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    stripe = floor(col("_metadata.row_index") / rows_per_stripe)
    partition_id = pmod(F.hash("_metadata.file_path") + stripe, lit(parallelism)).cast(
        "int"
    )
    return (
        df.withColumn("_task", partition_id)
        .repartitionById(parallelism, "_task")
        .drop("_task")
    )


@dataclass(frozen=True)
class Dataset:
    """Lazy readers for the tables stored in ``folder`` as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return join_path(self.folder, f"{name}.parquet")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def feed(self) -> DataFrame:
        """Read ``turbine_readings``; see :func:`read_feed`."""
        return read_feed(self.spark, self._path("turbine_readings"))

    def corrections(self) -> DataFrame:
        """Read ``reading_corrections``; see :func:`read_corrections`."""
        return read_corrections(self.spark, self._path("reading_corrections"))

    def export_lines(self) -> DataFrame:
        """Read the CSV export archive: ``file_name``, ``line_no`` and ``line_text``."""
        return self._read("export_lines")

    def turbines(self) -> DataFrame:
        """Read the turbine register, keyed by ``turbine_id``.

        Columns include ``site_id``, the site grid coordinates ``east_m`` and ``north_m``, the
        expected ``report_seconds``, and the dates ``commissioned_on`` and ``retired_on``.
        """
        return self._read("turbines")

    def sites(self) -> DataFrame:
        """Read ``wind_sites``: the ``site_name`` and IANA ``time_zone`` of each ``site_id``."""
        return self._read("wind_sites")

    def models(self) -> DataFrame:
        """Read the specifications in ``turbine_models``, keyed by ``model_code``.

        Columns include ``rated_mw``, ``cut_in_speed``, ``cut_out_speed`` and the warranted
        ``power_curve``, an array of ``wind_speed`` and ``power_mw`` points.
        """
        return self._read("turbine_models")

    def tickets(self) -> DataFrame:
        """Read ``service_log`` (``TICKET_SCHEMA``): faults, planned work and curtailments."""
        return self._read("service_log")
