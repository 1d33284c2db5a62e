"""Command-line interface that runs the full load and prints the earliest anomalies."""

import argparse
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.jobs.batch import JobSettings, load_exports
from rotorwatch.operators.scoring import REPORT_ROWS, get_earliest_anomalies
from rotorwatch.session import create_spark_session
from rotorwatch.sources.sinks import TABLE_FORMATS


class Command(NamedTuple):
    """Validated command-line arguments."""

    csv_path: str
    output: str
    settings: JobSettings
    run_id: str | None

    def run(self, spark: SparkSession) -> DataFrame:
        """Write the three output tables and return the anomaly report."""
        tables = load_exports(
            spark, self.csv_path, self.output, self.settings, self.run_id
        )
        return get_earliest_anomalies(tables.anomalies)


def parse_command(argv: Sequence[str] | None = None) -> Command:
    """Parse and validate the arguments, exiting before Spark starts if any are invalid."""
    parser = argparse.ArgumentParser(
        prog="rotorwatch",
        description="Clean CSV telemetry, summarise each turbine and flag those that stray.",
        argument_default=argparse.SUPPRESS,
    )
    add_arg = parser.add_argument
    add_arg(
        "--input",
        required=True,
        metavar="PATH",
        help="exports to load: file, folder or glob",
    )
    add_arg(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where the three tables are replaced",
    )
    add_arg("--window-hours", type=int, help="length of a period (default: 24)")
    add_arg(
        "--threshold", type=float, help="z-score beyond which to flag (default: 2.0)"
    )
    add_arg(
        "--time-zone",
        help="IANA zone of dates and of times without offset (default: UTC)",
    )
    add_arg(
        "--format",
        dest="table_format",
        choices=TABLE_FORMATS,
        help="(default: parquet)",
    )
    add_arg(
        "--run-id",
        default=None,
        help="repeat it after a stop to keep the finished tables",
    )

    args = vars(parser.parse_args(argv))
    csv_path, output, run_id = (
        args.pop(name) for name in ("input", "output", "run_id")
    )
    try:
        return Command(csv_path, output, JobSettings(**args), run_id)
    except ValueError as error:
        parser.error(str(error))


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point of the ``rotorwatch`` command."""
    command = parse_command(argv)
    with create_spark_session(command.settings.table_format) as spark:
        command.run(spark).show(REPORT_ROWS, truncate=False)
