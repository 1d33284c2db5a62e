"""End-to-end full load queries, covering configuration, the CLI, reruns and restarts."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.cli import parse_command
from rotorwatch.jobs.batch import JobSettings, load_exports, write_stages, write_tables
from rotorwatch.jobs.inspection import inventory, reconcile
from rotorwatch.plans.inputs import FleetInputs
from rotorwatch.sources.exports import read_exports
from rotorwatch.workspace import create_scratch_folder


def telemetry_batch_job(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Load the CSV exports into the three output tables, and return the stored fleet scores."""
    input_glob = FleetInputs(spark, data_dir).export_files()
    return load_exports(
        spark, input_glob, create_scratch_folder(spark), settings
    ).anomalies


def configured_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load with 5-hour periods, threshold 1.5 and source timestamps in New York time."""
    settings = JobSettings(window_hours=5, threshold=1.5, time_zone="America/New_York")
    return telemetry_batch_job(spark, data_dir, settings)


def delta_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into Delta tables. The session must have the Delta Lake connector."""
    return telemetry_batch_job(spark, data_dir, JobSettings(table_format="delta"))


def cleaned_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the first stage of the load, and return the stored cleaned readings."""
    raw_df = read_exports(spark, FleetInputs(spark, data_dir).export_files())
    return next(write_stages(raw_df, create_scratch_folder(spark)))


def anomaly_report_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load from command-line arguments, and return its report of the first 20 anomalies."""
    input_glob = FleetInputs(spark, data_dir).export_files()
    output_dir = create_scratch_folder(spark)
    return parse_command(
        ["--input", input_glob, "--output", output_dir, "--format", "parquet"]
    ).run(spark)


def rerun_replaces_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, overwrite the tables from the exports, and return the table inventory."""
    fleet = FleetInputs(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    write_tables(fleet.feed(), output_dir)
    return inventory(load_exports(spark, fleet.export_files(), output_dir))


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after its first table, restart it, and reconcile the three tables."""
    feed_df = FleetInputs(spark, data_dir).feed()
    output_dir = create_scratch_folder(spark)
    first_attempt = write_stages(feed_df, output_dir, run_id="feed")
    next(first_attempt)
    first_attempt.close()
    return reconcile(write_tables(feed_df, output_dir, run_id="feed"))
