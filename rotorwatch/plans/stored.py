"""Queries that maintain stored tables or read from them without rescanning the raw feed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rotorwatch.functions.instants import (
    utc_midnight,
    parse_timestamp,
    parse_legacy_instant,
    utc_date,
)
from rotorwatch.functions.measures import finite_or_null
from rotorwatch.jobs import (
    backfill,
    compaction,
    corrections,
    digests,
    gate,
    incremental,
    quarantine,
    retention,
    upkeep,
)
from rotorwatch.jobs.inspection import range_summary, with_stored_count
from rotorwatch.jobs.tables import ANOMALIES, CLEANED, HOURLY_POWER, READINGS, SUMMARY
from rotorwatch.operators.scoring import score_fleet
from rotorwatch.operators.summaries import PERIOD_KEY, clean_and_summarise, roll_up
from rotorwatch.plans.core import clean_readings, period_summary
from rotorwatch.plans.inputs import FleetInputs
from rotorwatch.sources.replay import split_deliveries_by_week
from rotorwatch.sources.sinks import as_they_lie
from rotorwatch.workspace import materialise


def rescore_stored_summary(
    spark: SparkSession, data_dir: str, window_hours: int = 6, threshold: float = 3.0
) -> DataFrame:
    """Store an unpartitioned summary and score its means (defaults: 6 hours, threshold 3.0)."""
    fleet = FleetInputs(spark, data_dir)
    summary_df = clean_and_summarise(fleet.standardised(), window_hours)
    stored_df = fleet.scratch_store().overwrite(
        SUMMARY._replace(partition_column=None), summary_df
    )
    return score_fleet(
        stored_df.select(*PERIOD_KEY, "period_end", "avg_power_mw"), threshold
    )


def stored_range_summary(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 10, 13),
    last: date = date(2025, 10, 19),
) -> DataFrame:
    """Store the cleaned readings, and summarise a date range using partition pruning."""
    store = FleetInputs(spark, data_dir).scratch_store()
    stored_df = store.overwrite(CLEANED, clean_readings(spark, data_dir), as_they_lie)
    return range_summary(stored_df, first, last)


def weekly_from_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily summary, and roll it up into a weekly summary."""
    store = FleetInputs(spark, data_dir).scratch_store()
    stored_df = store.overwrite(SUMMARY, period_summary(spark, data_dir))
    return roll_up(stored_df, window_hours=168)


def incremental_reading_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in weekly batches, and return the deduplicated readings table."""
    fleet = FleetInputs(spark, data_dir)
    store = fleet.scratch_store()
    deliveries = split_deliveries_by_week(fleet.feed())
    incremental.apply_deliveries(
        store, deliveries.batches(), incremental.upsert_readings
    )
    return store.read(READINGS).drop("event_date")


def incremental_anomaly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh summaries and scores after each weekly batch, and return the stored scores."""
    fleet = FleetInputs(spark, data_dir)
    store = fleet.scratch_store()
    deliveries = split_deliveries_by_week(fleet.feed())
    incremental.apply_deliveries(
        store, deliveries.batches(), incremental.refresh_anomalies
    )
    return store.read(ANOMALIES)


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the standardised readings, merge the corrections in, and return the table."""
    fleet = FleetInputs(spark, data_dir)
    store = fleet.scratch_store()
    corrections.store_readings(store, fleet.standardised("source_file"), as_they_lie)
    corrections.merge_corrections(store, fleet.corrections())
    return store.read(corrections.CORRECTED).drop("event_date")


def correction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the corrections, reporting which would change a reading and why others would not."""
    fleet = FleetInputs(spark, data_dir)
    return corrections.outcomes(fleet.corrections(), fleet.keyed())


def date_range_backfill(
    spark: SparkSession,
    data_dir: str,
    loaded_on: date = date(2025, 11, 3),
    first: date = date(2025, 11, 1),
    last: date = date(2025, 11, 3),
) -> DataFrame:
    """Store the summary as of ``loaded_on``, then backfill a date range with late-arriving rows."""
    fleet = FleetInputs(spark, data_dir)
    store = fleet.scratch_store()
    feed_df = fleet.feed()
    backfill.load_summary(
        store, feed_df.filter(col("received_at") < utc_midnight(loaded_on))
    )
    backfill.backfill_summary(store, feed_df, first, last)
    return store.read(backfill.NAMED_SUMMARY)


def compact_reading_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files left by daily appends, and report row and file counts per date."""
    fleet = FleetInputs(spark, data_dir)
    store = fleet.scratch_store()
    compaction.append_by_arrival_date(store, fleet.feed())
    file_counts_df = compaction.compact(store, compaction.DELIVERED_ROWS)
    return compaction.summarize_partition_contents(store).join(
        file_counts_df, "event_date"
    )


def retention_downsample(
    spark: SparkSession, data_dir: str, keep_from: date = date(2025, 10, 29)
) -> DataFrame:
    """Store the cleaned readings, downsample old ones to hourly summaries, and return both tiers."""
    store = FleetInputs(spark, data_dir).scratch_store()
    store.overwrite(CLEANED, clean_readings(spark, data_dir), as_they_lie)
    retention.downsample_before(store, keep_from)
    return retention.read_history(store)


def approx_weekly_power_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly power percentiles per site by merging stored daily sketches."""
    fleet = FleetInputs(spark, data_dir)
    sketches_df = digests.build_power_sketches(fleet.unfilled(), fleet.turbines())
    return digests.estimate_weekly_percentiles(
        fleet.scratch_store().overwrite(digests.POWER_SKETCHES, sketches_df)
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct turbines and readings per day by merging stored per-delivery sketches."""
    fleet = FleetInputs(spark, data_dir)
    sketches_df = digests.build_coverage_sketches(fleet.keyed())
    stored_df = fleet.scratch_store().overwrite(digests.COVERAGE_SKETCHES, sketches_df)
    return digests.estimate_coverage(stored_df)


def table_upkeep_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, merge, backfill and downsample one store, and return scores with reading counts."""

    def received_before(cutoff_date: date) -> Column:
        return col("received_at") < utc_midnight(cutoff_date)

    fleet = FleetInputs(spark, data_dir)
    store = fleet.scratch_store()
    feed_df = fleet.feed()
    start_date = date(2025, 11, 1)
    end_date = date(2025, 11, 3)
    before_load_cutoff = received_before(date(2025, 10, 27))
    before_merge_cutoff = received_before(date(2025, 11, 3))
    in_range = (
        utc_date(parse_timestamp(col("timestamp")))
        .between(start_date, end_date)
        .eqNullSafe(True)
    )
    in_backfill = in_range & received_before(date(2025, 11, 5))

    upkeep.load(store, feed_df.filter(before_load_cutoff))
    retention.downsample_before(store, date(2025, 10, 20))
    upkeep.load(store, feed_df.filter(before_load_cutoff))
    upkeep.merge(store, feed_df.filter(before_merge_cutoff & ~before_load_cutoff))
    upkeep.backfill(store, feed_df.filter(in_backfill), start_date, end_date)
    upkeep.merge(store, feed_df.filter(~before_merge_cutoff & ~in_backfill))
    retention.downsample_before(store, date(2025, 10, 29))

    scores_df = with_stored_count(
        store.read(ANOMALIES), store.read(CLEANED), "raw_rows", count("*")
    )
    return with_stored_count(
        scores_df, store.read(HOURLY_POWER), "thinned_rows", F.sum("reading_count")
    )


def corrected_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to stored tables in weekly batches, and return scores with the old flags."""
    fleet = FleetInputs(spark, data_dir)
    store = fleet.scratch_store()
    upkeep.load(store, fleet.feed())
    flags_df = store.read(ANOMALIES).select(
        *PERIOD_KEY, col("is_anomaly").alias("was_anomaly")
    )
    original_flags_df = materialise(flags_df)
    deliveries = split_deliveries_by_week(fleet.corrections(), time="issued_at")
    incremental.apply_deliveries(store, deliveries.batches(), upkeep.correct)

    cleaned_df = store.read(CLEANED)
    scores_df = with_stored_count(
        store.read(ANOMALIES), cleaned_df, "cleaned_rows", count("*")
    )
    return scores_df.join(original_flags_df, list(PERIOD_KEY), "left")


def gated_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed through a quality gate, and report which dates were published or blocked."""
    fleet = FleetInputs(spark, data_dir)
    store = fleet.scratch_store()
    gate.publish_passing_dates(store, fleet.feed(), fleet.turbines(), fleet.models())
    return gate.build_quality_gate_report(store)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined rows using two legacy timestamp formats, and report each row's outcome."""
    fleet = FleetInputs(spark, data_dir)
    store = fleet.scratch_store()
    feed_df = fleet.feed()
    readings_df = incremental.unique_readings(incremental.delivered_copies(feed_df))
    store.overwrite(READINGS, readings_df, as_they_lie)
    quarantine.store_rejected(store, feed_df)
    return quarantine.replay_bad_timestamps(store, parse_legacy_instant).select(
        "outcome",
        col("timestamp").alias("raw_time"),
        "raw_id",
        "event_ts",
        "wind_speed",
        "wind_direction",
        finite_or_null("power_output_mw").alias("power_output_mw"),
        "source_file",
        "received_at",
    )
