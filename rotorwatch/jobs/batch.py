"""Full load of raw telemetry into cleaned readings, summaries and fleet scores.

Each stage reads the persisted output of the previous one, so the input is cleaned only once and the
three tables stay consistent. Maintenance tables derived from an earlier load, such as hourly
summaries, are cleared first.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import NamedTuple
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rotorwatch.jobs.tables import ANOMALIES, CLEANED, SUMMARY, MAINTENANCE_TABLES
from rotorwatch.operators.cleaning import clean
from rotorwatch.operators.ranges import reduce_in_ranges
from rotorwatch.operators.readings import RAW_COLUMNS, standardise, with_event_date
from rotorwatch.operators.scoring import DEFAULT_THRESHOLD, score_fleet
from rotorwatch.operators.summaries import summarise
from rotorwatch.sources.dense import is_dense_scan
from rotorwatch.sources.exports import read_exports
from rotorwatch.sources.files import HadoopFileSystem, join_path
from rotorwatch.sources.sinks import (
    as_they_lie,
    read_table,
    overwrite_table,
    require_supported_format,
    require_writable,
)
from rotorwatch.sources.store import TableStore
from rotorwatch.validation import require_columns, require_positive, require_whole_hours
from rotorwatch.workspace import materialise_dense, scratch_scope


@dataclass(frozen=True)
class JobSettings:
    """Configuration for a batch run.

    ``time_zone`` applies to timestamps without a UTC offset and to partition dates. It does not
    affect period boundaries.
    """

    window_hours: int = 24
    threshold: float = DEFAULT_THRESHOLD
    time_zone: str = "UTC"
    table_format: str = "parquet"

    def __post_init__(self) -> None:
        require_whole_hours("window_hours", self.window_hours)
        require_positive("threshold", self.threshold)
        require_supported_format(self.table_format)
        try:
            ZoneInfo(self.time_zone)
        except (ZoneInfoNotFoundError, ValueError, OSError):
            raise ValueError(
                f"time_zone must be an IANA name, got {self.time_zone!r}"
            ) from None


class JobTables(NamedTuple):
    """The three output tables, read back from storage."""

    cleaned: DataFrame
    summary: DataFrame
    anomalies: DataFrame


def _clean_raw_readings(raw_df: DataFrame, time_zone: str) -> DataFrame:
    # Range partitioning scans the input repeatedly: to size, sample and populate the ranges.
    materialised_df = raw_df if is_dense_scan(raw_df) else materialise_dense(raw_df)
    readings_df = standardise(materialised_df, time_zone, reduce_in_ranges)
    return with_event_date(clean(readings_df), time_zone)


def write_stages(
    raw_df: DataFrame,
    output: str,
    settings: JobSettings = JobSettings(),
    run_id: str | None = None,
) -> Iterator[DataFrame]:
    """Overwrite the three tables under ``output`` in order, yielding each once it is written.

    An interrupted run is always safe to retry. Reusing its ``run_id`` declares that the input is
    unchanged, so stages that already completed are skipped.
    """
    spark = raw_df.sparkSession
    time_zone = settings.time_zone
    table_format = settings.table_format
    stages = {
        CLEANED: lambda df: _clean_raw_readings(df, time_zone),
        SUMMARY: lambda df: summarise(df, settings.window_hours, time_zone),
        ANOMALIES: lambda df: score_fleet(df, settings.threshold),
    }
    require_columns(raw_df, RAW_COLUMNS)
    for table in stages:
        require_writable(spark, join_path(output, table.name), table_format)

    fs = HadoopFileSystem(spark)
    progress_path = join_path(output, "_progress.json")
    run_config = {"id": run_id, **asdict(settings)}
    progress = fs.read_json(progress_path)
    if run_id is None or not progress or progress["run"] != run_config:
        TableStore(spark, output).clear(*MAINTENANCE_TABLES)
        progress = {"run": run_config, "finished": {}}
        fs.write_json(progress_path, progress)

    df = raw_df
    for table, transform in stages.items():
        path = join_path(output, table.name)
        if schema := progress["finished"].get(table.name):
            df = read_table(spark, path, StructType.fromJson(schema), table_format)
        else:
            # Only the summary stage loses the date ordering; the others keep their partitioning.
            partitioner = None if table is SUMMARY else as_they_lie
            with scratch_scope():
                df = overwrite_table(
                    transform(df),
                    path,
                    table.partition_by,
                    table_format,
                    table.sort_by,
                    partitioner,
                )
            progress["finished"][table.name] = df.schema.jsonValue()
            fs.write_json(progress_path, progress)
        yield df


def write_tables(
    raw_df: DataFrame,
    output: str,
    settings: JobSettings = JobSettings(),
    run_id: str | None = None,
) -> JobTables:
    """Run :func:`write_stages` to completion on raw rows from any source."""
    return JobTables(*write_stages(raw_df, output, settings, run_id))


def load_exports(
    spark: SparkSession,
    csv_path: str,
    output: str,
    settings: JobSettings = JobSettings(),
    run_id: str | None = None,
    ingested_at: datetime | None = None,
) -> JobTables:
    """Run the full load on a CSV file, directory or glob."""
    return write_tables(
        read_exports(spark, csv_path, ingested_at), output, settings, run_id
    )
