"""Data quality queries: rejected rows, missing data and imputation."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.jobs.quarantine import store_rejected
from rotorwatch.plans.inputs import FleetInputs
from rotorwatch.quality import coverage, exports, feed, instruments, rejections, repair
from rotorwatch.sources.exports import read_exports_by_header
from rotorwatch.sources.files import join_path
from rotorwatch.sources.sinks import overwrite_table
from rotorwatch.workspace import create_scratch_folder


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that cleaning drops, and return them with their rejection reasons."""
    fleet = FleetInputs(spark, data_dir)
    return rejections.build_rejection_report(
        store_rejected(fleet.scratch_store(), fleet.feed())
    )


def file_quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected at each step, retained and imputed, per source file."""
    return rejections.build_file_funnel(FleetInputs(spark, data_dir).feed())


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV lines with the wrong field count or non-numeric values in numeric fields."""
    return exports.malformed_lines(FleetInputs(spark, data_dir).export_lines())


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's header, since a positional read can silently swap columns."""
    return exports.header_audit(FleetInputs(spark, data_dir).export_lines())


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exports by column name, skipping and recording files with missing columns."""
    scan = read_exports_by_header(spark, FleetInputs(spark, data_dir).export_files())
    overwrite_table(
        scan.refused, join_path(create_scratch_folder(spark), "refused_files")
    )
    return scan.rows


def duplicate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports that are line-for-line duplicates of another file and can be skipped."""
    return exports.repeated_files(FleetInputs(spark, data_dir).export_lines())


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate reading keys, distinguishing identical values from conflicting ones."""
    return feed.find_duplicate_keys(FleetInputs(spark, data_dir).keyed())


def sensor_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw measure by arrival date to detect data drift early."""
    return feed.profile_values(FleetInputs(spark, data_dir).feed())


def unregistered_turbine_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered IDs included in the fleet baseline, with the likely intended ID."""
    fleet = FleetInputs(spark, data_dir)
    return feed.find_unregistered_ids(fleet.keyed(), fleet.turbines())


def over_rated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned readings more than 10% above their model's rated power."""
    fleet = FleetInputs(spark, data_dir)
    return feed.find_over_rated_readings(
        fleet.usable(), fleet.turbines(), fleet.models()
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each day's arrival delays to assess when its results become reliable."""
    return feed.compute_arrival_delays(FleetInputs(spark, data_dir).keyed())


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each turbine's time series, with the number of missing readings per gap."""
    fleet = FleetInputs(spark, data_dir)
    return coverage.find_gaps(fleet.keyed(), fleet.turbines())


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours with data per day and in-service turbine, including those with no readings."""
    fleet = FleetInputs(spark, data_dir)
    return coverage.compute_completeness(fleet.usable(), fleet.turbines())


def site_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily alerts for sites with low completeness or many duplicate readings."""
    fleet = FleetInputs(spark, data_dir)
    completeness_df = daily_completeness(spark, data_dir)
    return coverage.build_site_alerts(fleet.keyed(), completeness_df, fleet.turbines())


def frozen_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wind sensors stuck at the same valid value for at least six consecutive readings."""
    return coverage.find_frozen_runs(FleetInputs(spark, data_dir).standardised())


def implausible_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find turbines with timestamps from a reset or fast clock, or outside their service period."""
    fleet = FleetInputs(spark, data_dir)
    return instruments.find_implausible_times(fleet.keyed(), fleet.turbines())


def power_unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find turbine-days reported in kW instead of MW, which distort the daily fleet baseline."""
    fleet = FleetInputs(spark, data_dir)
    return instruments.find_power_unit_errors(
        fleet.usable(), fleet.turbines(), fleet.models()
    )


def wind_vane_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each turbine's wind direction with its site's to detect misaligned vanes."""
    fleet = FleetInputs(spark, data_dir)
    return instruments.compute_vane_offsets(fleet.unfilled(), fleet.turbines())


def anemometer_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each turbine's wind speed with its site's to detect biased sensors."""
    fleet = FleetInputs(spark, data_dir)
    return instruments.compute_speed_biases(fleet.unfilled(), fleet.turbines())


def interpolate_wind_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing wind speeds from the turbine's previous and next measurements."""
    return repair.interpolate_speed(FleetInputs(spark, data_dir).unfilled())


def fill_speed_from_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing wind speeds from the site's other turbines in the same hour."""
    fleet = FleetInputs(spark, data_dir)
    return repair.impute_speed_from_site(fleet.standardised(), fleet.turbines())


def hourly_aligned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all turbines to an hourly grid, forward-filling power over gaps under three hours."""
    return repair.align_to_hours(FleetInputs(spark, data_dir).usable())
