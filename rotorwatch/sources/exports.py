"""Batch and streaming readers for CSV exports.

The schema is explicit, never inferred. Blank lines are skipped, and a file's first non-blank line
is its header. Malformed lines are kept: missing or unparseable fields become null, and extra fields
are ignored.
"""

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    current_timestamp,
    elt,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
    when,
)

from rotorwatch.functions import csv_text
from rotorwatch.functions.csv_text import (
    DIALECT,
    EXPORT_COLUMNS,
    parse_number,
    text_schema,
)
from rotorwatch.functions.file_names import unescape_file_name
from rotorwatch.operators.skew import join_lookup
from rotorwatch.sources.arrivals import (
    DELIVERIES_PER_BATCH,
    LANDING_OPTIONS,
    Arrivals,
    read_manifest_stream,
)
from rotorwatch.workspace import checkpoint

EXPORT_SCHEMA = text_schema(EXPORT_COLUMNS)


class HeaderScan(NamedTuple):
    """Rows from valid files, plus the ``source_file`` and ``missing_names`` of rejected files."""

    rows: DataFrame
    refused: DataFrame


def _source_file_column() -> Column:
    # Spark reports the name URI-encoded, with spaces and percent signs escaped.
    file_name = col("_metadata.file_name")
    decoded = url_decode(replace(file_name, lit("+"), lit("%2B")))
    return unescape_file_name(
        when(file_name.contains("%"), decoded).otherwise(file_name)
    ).alias("source_file")


def _parse_fields(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(
        "timestamp",
        "turbine_id",
        parse_number(col("wind_speed")).alias("wind_speed"),
        parse_number(col("wind_direction")).alias("wind_direction"),
        parse_number(col("power_output")).alias("power_output_mw"),
        "source_file",
    )


def _parse_with_load_metadata(raw_df: DataFrame, load_time: Column) -> DataFrame:
    return _parse_fields(raw_df.select("*", _source_file_column())).withColumn(
        "ingested_at", load_time
    )


def read_exports(
    spark: SparkSession,
    path: str,
    ingested_at: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read a file, folder or glob by column position, adding ``source_file`` and ``ingested_at``.

    The load time is fixed here, so it is the same for every action on the DataFrame. With
    ``strict``, the read fails unless each header lists the five expected columns in order.
    """
    raw_df = spark.read.csv(
        path, EXPORT_SCHEMA, header=True, enforceSchema=not strict, **DIALECT
    )
    return _parse_with_load_metadata(
        raw_df, lit(ingested_at or datetime.now(timezone.utc))
    )


def delivered_exports(
    spark: SparkSession, folder: str, per_batch: int = DELIVERIES_PER_BATCH
) -> Arrivals:
    """Stream the files listed by the manifests in ``folder``, parsed as in :func:`read_exports`."""

    def read_paths(paths: list[str]) -> DataFrame:
        reader = spark.read.options(recursiveFileLookup=True)
        raw_df = reader.csv(paths, EXPORT_SCHEMA, header=True, **DIALECT)
        return _parse_with_load_metadata(raw_df, lit(datetime.now(timezone.utc)))

    return read_manifest_stream(spark, folder, read_paths, per_batch)


def loose_exports(spark: SparkSession, folder: str) -> Arrivals:
    """Stream CSV exports without manifests. This requires Spark to track every file."""
    reader = spark.readStream.options(**LANDING_OPTIONS)
    raw_df = reader.csv(folder, EXPORT_SCHEMA, header=True, **DIALECT)
    return Arrivals(_parse_with_load_metadata(raw_df, current_timestamp()))


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with its ``path``, ``source_file`` and header ``names``."""
    lines = spark.read.text(path).select(
        "value",
        col("_metadata.file_path").alias("path"),
        _source_file_column(),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
    )
    header = min_by("value", when(~csv_text.is_blank(col("value")), col("place")))
    return lines.groupBy("path", "source_file").agg(
        csv_text.parse_header(header).alias("names")
    )


def read_exports_by_header(spark: SparkSession, path: str) -> HeaderScan:
    """Read files with different layouts, resolving columns by name from each file's header.

    One scan finds the headers and a second reads all files together, so the number of jobs does
    not grow with the number of files or layouts.
    """
    missing_columns = csv_text.missing_required_columns(col("names"))
    headers = checkpoint(
        _read_headers(spark, path).withColumn("missing_names", missing_columns)
    )
    position_cols = {name: f"{name}_place" for name in EXPORT_COLUMNS}
    layouts = headers.filter(col("missing_names") == "").select(
        "path",
        *(
            array_position("names", name).cast("int").alias(position_col)
            for name, position_col in position_cols.items()
        ),
    )

    num_fields = layouts.agg(F.max(greatest(*position_cols.values()))).first()[
        0
    ] or len(EXPORT_COLUMNS)
    field_names = [f"field_{i}" for i in range(1, num_fields + 1)]
    raw_df = spark.read.csv(
        path, text_schema(field_names), header=True, **DIALECT
    ).select("*", col("_metadata.file_path").alias("path"), _source_file_column())
    mapped_df = join_lookup(raw_df, layouts, "path").select(
        *(
            elt(position_col, *field_names).alias(name)
            for name, position_col in position_cols.items()
        ),
        "source_file",
    )
    rejected_files = headers.filter(col("missing_names") != "").select(
        "source_file", "missing_names"
    )
    return HeaderScan(_parse_fields(mapped_df), rejected_files)
