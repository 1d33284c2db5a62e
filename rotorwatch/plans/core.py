"""Individual stages of the full load: read, standardise, clean, summarise and score."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch import transforms
from rotorwatch.operators.cleaning import (
    clean,
    filter_usable_readings,
    compute_wind_medians,
)
from rotorwatch.operators.readings import KEY, MEASURES, with_event_date
from rotorwatch.operators.scoring import summarise_fleet_baseline
from rotorwatch.operators.skew import join_planned
from rotorwatch.operators.summaries import (
    PERIOD_KEY,
    clean_and_summarise,
    aggregate_rolling_windows,
    with_period,
)
from rotorwatch.plans.inputs import FleetInputs
from rotorwatch.sources.exports import read_exports
from rotorwatch.workspace import materialise


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV data lines by column position, adding the source file and load time."""
    return read_exports(spark, FleetInputs(spark, data_dir).export_files())


def standardise_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings with a parseable timestamp and an ID, leaving values unchanged."""
    return (
        FleetInputs(spark, data_dir)
        .standardised("source_file")
        .select(*KEY, *MEASURES, "source_file")
    )


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with valid power, imputing invalid wind values with the turbine's median."""
    return with_event_date(
        clean(FleetInputs(spark, data_dir).standardised()).select(*KEY, *MEASURES)
    )


def approx_wind_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wind medians used for imputation, with their sample counts."""
    return compute_wind_medians(
        materialise(filter_usable_readings(FleetInputs(spark, data_dir).standardised()))
    )


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max, mean, stddev and count of power per turbine and 24-hour period."""
    return clean_and_summarise(FleetInputs(spark, data_dir).standardised())


def rolling_summary(
    spark: SparkSession, data_dir: str, step_hours: int = 6
) -> DataFrame:
    """Compute power statistics over sliding 24-hour windows, with a default step of six hours."""
    step_summary_df = clean_and_summarise(
        FleetInputs(spark, data_dir).standardised(), step_hours
    )
    return aggregate_rolling_windows(step_summary_df, step_hours)


def fleet_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine-day's fleet z-score and flag those beyond two standard deviations."""
    return FleetInputs(spark, data_dir).scores()


def hourly_fleet_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fleet's output level, spread and anomaly count per hour."""
    return summarise_fleet_baseline(FleetInputs(spark, data_dir).scores(window_hours=1))


def library_transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned reading to its daily fleet score, using the side-effect-free transforms."""
    cleaned_df = transforms.clean(
        transforms.standardise(FleetInputs(spark, data_dir).feed())
    )
    scores_df = transforms.score_fleet(transforms.summarise(cleaned_df))
    reading_cols = ["power_output_mw", "source_file", "received_at"]
    return join_planned(with_period(cleaned_df), scores_df, PERIOD_KEY).select(
        *KEY, *reading_cols, "avg_power_mw", "z_score", "is_anomaly"
    )
