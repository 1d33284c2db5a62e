"""Full-table overwrites in Parquet or Delta format."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rotorwatch.sources.dense import CODEC
from rotorwatch.sources.files import HadoopFileSystem, join_path

TABLE_FORMATS = ("delta", "parquet")
DELTA_EXTENSION = "io.delta.sql.DeltaSparkSessionExtension"

LayoutTransform = Callable[[DataFrame], DataFrame]


def as_they_lie(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged, to skip the shuffle when each task holds few table partitions."""
    return rows


def require_supported_format(table_format: str) -> None:
    """Raise ``ValueError`` if ``table_format`` is not supported."""
    if table_format not in TABLE_FORMATS:
        raise ValueError(
            f"format must be one of {', '.join(TABLE_FORMATS)}, got {table_format!r}"
        )


def require_writable(spark: SparkSession, path: str, table_format: str) -> None:
    """Raise if a Delta write lacks its connector or Parquet would overwrite a Delta table."""
    require_supported_format(table_format)
    if table_format == "delta":
        if DELTA_EXTENSION not in (spark.conf.get("spark.sql.extensions", None) or ""):
            raise RuntimeError(
                f"Delta output needs a session with the extension {DELTA_EXTENSION}"
            )
    elif HadoopFileSystem(spark).exists(join_path(path, "_delta_log")):
        raise ValueError(
            f"{path} holds a Delta table; write it with the format 'delta'"
        )


def overwrite_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    table_format: str = "parquet",
    sort_by: Sequence[str] = (),
    arrange: LayoutTransform | None = None,
) -> DataFrame:
    """Overwrite the data, partitions and schema of the table at ``path``, then read it back.

    By default, one rebalance shuffle compacts small partitions into few files and splits large ones
    across tasks. Pass ``arrange`` for custom partitioning. ``sort_by`` sorts rows within each task.
    """
    spark = rows.sparkSession
    require_writable(spark, path, table_format)
    output_df = arrange(rows) if arrange else rows.hint("rebalance", *partition_by)
    if sort_by:
        output_df = output_df.sortWithinPartitions(*partition_by, *sort_by)
    writer = output_df.write.options(
        partitionOverwriteMode="static", overwriteSchema=True
    )
    writer.save(path, table_format, "overwrite", list(partition_by), compression=CODEC)
    return read_table(spark, path, rows.schema, table_format)


def read_table(
    spark: SparkSession, path: str, schema: StructType, table_format: str = "parquet"
) -> DataFrame:
    """Read a stored table with its columns in the order of ``schema``."""
    # An empty Parquet table has no files to infer a schema from; a Delta table stores its own.
    read_schema = schema if table_format == "parquet" else None
    return spark.read.load(path, table_format, read_schema).select(schema.names)
