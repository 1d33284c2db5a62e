"""Anomaly detection queries: alternative baselines, trends and anomaly triage."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.anomalies import (
    degradation,
    follow_up,
    history,
    peers,
    robust,
    tickets,
    trends,
)
from rotorwatch.functions.instants import HOUR, to_micros, micros_between
from rotorwatch.operators.ranges import reduce_in_ranges
from rotorwatch.operators.readings import deduplicate_readings
from rotorwatch.operators.scoring import score_fleet
from rotorwatch.operators.summaries import clean_and_summarise, summarise
from rotorwatch.plans.inputs import FleetInputs
from rotorwatch.workspace import checkpoint, materialise_dense


def model_baseline_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score turbine-days within each model, so that capacity differences do not trigger flags."""
    fleet = FleetInputs(spark, data_dir)
    return peers.score_within_model(fleet.summary(), fleet.turbines())


def site_peer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score turbine-days against a leave-one-out site baseline, so small sites can raise flags."""
    fleet = FleetInputs(spark, data_dir)
    return peers.score_against_site(fleet.summary(), fleet.turbines())


def wind_adjusted_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score daily output relative to the model's typical output at the same wind speed."""
    fleet = FleetInputs(spark, data_dir)
    return peers.score_wind_adjusted(fleet.unfilled(), fleet.turbines())


def robust_fleet_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score turbine-days against the fleet's median and median absolute deviation."""
    return robust.score_by_median(FleetInputs(spark, data_dir).summary())


def clipped_fleet_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score turbine-days against a fleet baseline that is sigma-clipped until convergence."""
    return robust.score_with_sigma_clipping(FleetInputs(spark, data_dir).summary())


def own_history_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a turbine's fleet score deviates from its own trailing week."""
    return history.score_against_history(FleetInputs(spark, data_dir).scores())


def trailing_reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings over three standard deviations from the turbine's trailing 24-hour mean."""
    return history.find_outlier_readings(FleetInputs(spark, data_dir).unfilled())


def anomaly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive flagged days into streaks to separate persistent faults from one-offs."""
    return trends.find_anomaly_streaks(FleetInputs(spark, data_dir).scores())


def output_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CUSUM alarms for small, persistent shortfalls in 6-hour fleet scores."""
    return trends.compute_cusum_alarms(
        FleetInputs(spark, data_dir).scores(window_hours=6)
    )


def output_level_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each turbine's daily scores at change points, such as faults or repairs."""
    return trends.segment_by_change_points(FleetInputs(spark, data_dir).scores())


def degradation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each turbine's rate of decline in wind-adjusted output, robust to outlier days."""
    fleet = FleetInputs(spark, data_dir)
    daily_performance_df = peers.compute_daily_performance(
        fleet.unfilled(), fleet.turbines()
    )
    return degradation.compute_performance_trends(daily_performance_df)


def weakest_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three turbines per site furthest below the fleet baseline, for inspection."""
    fleet = FleetInputs(spark, data_dir)
    return follow_up.get_worst_turbines_per_site(fleet.scores(), fleet.turbines())


def anomaly_service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match flagged days to service tickets to find uninvestigated anomalies."""
    fleet = FleetInputs(spark, data_dir)
    return tickets.match_anomalies_to_tickets(fleet.scores(), fleet.tickets())


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against recorded faults for thresholds from 1.0 to 4.0."""
    fleet = FleetInputs(spark, data_dir)
    return tickets.backtest_thresholds(fleet.scores(), fleet.tickets())


def fault_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from each recorded fault to its first daily anomaly flag, if any."""
    fleet = FleetInputs(spark, data_dir)
    return tickets.compute_detection_delays(fleet.scores(), fleet.tickets())


def anomaly_source_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each flagged day back to the source files of its readings."""
    cleaned_df = FleetInputs(spark, data_dir).unfilled("source_file")
    return follow_up.trace_anomalies_to_source_files(
        score_fleet(checkpoint(summarise(cleaned_df))), cleaned_df
    )


def late_data_restatement(
    spark: SparkSession, data_dir: str, on_time: timedelta = 48 * HOUR
) -> DataFrame:
    """Find summaries and flags changed by late-arriving rows (over 48 hours late by default)."""
    keyed_df = materialise_dense(
        FleetInputs(spark, data_dir).keyed().drop("source_file")
    )

    def compute_scores(df: DataFrame) -> DataFrame:
        readings_df = deduplicate_readings(df, reducer=reduce_in_ranges)
        return score_fleet(checkpoint(clean_and_summarise(readings_df)))

    on_time_df = keyed_df.filter(
        micros_between("event_ts", "received_at") <= to_micros(on_time)
    )
    return follow_up.find_restatements(
        old=compute_scores(on_time_df), new=compute_scores(keyed_df)
    )
