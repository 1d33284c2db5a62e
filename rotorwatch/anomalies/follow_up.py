"""Anomaly triage: use fleet scores to find turbines to inspect and source files to audit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, row_number, when

from rotorwatch.operators.register import with_site
from rotorwatch.operators.skew import join_lookup
from rotorwatch.operators.summaries import PERIOD_KEY, with_period


def get_worst_turbines_per_site(
    scores: DataFrame, turbines: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each site's worst turbines, ranked by most low flags, then lowest mean z-score."""
    turbine_stats = scores.groupBy("turbine_id").agg(
        count("*").alias("period_count"),
        count_if(col("is_anomaly") & (col("z_score") < 0)).alias("low_flags"),
        avg("z_score").alias("mean_z"),
    )
    rank_window = Window.partitionBy("site_id").orderBy(
        desc("low_flags"), F.round("mean_z", 9), "turbine_id"
    )
    return (
        with_site(turbine_stats, turbines)
        .withColumn("site_rank", row_number().over(rank_window))
        .filter(col("site_rank") <= top_n)
        .select("site_id", "site_rank", *turbine_stats.columns)
    )


def trace_anomalies_to_source_files(
    scores: DataFrame, cleaned: DataFrame, window_hours: int = 24
) -> DataFrame:
    """Aggregate the readings of each flagged period by ``source_file``."""
    flagged = scores.filter("is_anomaly").select(*PERIOD_KEY, "z_score")
    return (
        join_lookup(with_period(cleaned, window_hours), flagged, PERIOD_KEY)
        .groupBy(*PERIOD_KEY, "source_file", "z_score")
        .agg(
            count("*").alias("reading_count"),
            F.min("power_output_mw").alias("min_power_mw"),
            F.max("power_output_mw").alias("max_power_mw"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def find_restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two runs, returning periods that were added, removed, or whose flag or count changed."""
    compare_cols = ("reading_count", "z_score", "is_anomaly")

    def prefix_columns(scores: DataFrame, prefix: str) -> DataFrame:
        renamed = (col(name).alias(f"{prefix}_{name}") for name in compare_cols)
        return scores.select(*PERIOD_KEY, *renamed)

    change_kind = (
        when(col("old_reading_count").isNull(), "added")
        .when(col("new_reading_count").isNull(), "removed")
        .when(col("old_is_anomaly") != col("new_is_anomaly"), "flag_changed")
        .when(col("old_reading_count") != col("new_reading_count"), "count_changed")
    )
    diff_cols = (
        f"{prefix}_{name}" for name in compare_cols for prefix in ("old", "new")
    )
    return (
        prefix_columns(old, "old")
        .join(prefix_columns(new, "new"), list(PERIOD_KEY), "full")
        .select(*PERIOD_KEY, change_kind.alias("change_kind"), *diff_cols)
        .filter(col("change_kind").isNotNull())
    )
