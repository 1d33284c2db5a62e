"""Scoring against peers more comparable than the whole fleet: same model, site or wind speed.

These functions scan the input summary more than once, so it should be materialised or
checkpointed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide, when

from rotorwatch.functions.statistics import (
    MIN_SPREAD,
    ROUNDING_TOLERANCE,
    Moments,
    z_score,
)
from rotorwatch.operators.register import with_register_columns, with_site
from rotorwatch.operators.scoring import (
    DEFAULT_THRESHOLD,
    flag_anomalies,
    add_group_z_scores,
)
from rotorwatch.operators.skew import join_lookup
from rotorwatch.operators.summaries import PERIOD_KEY, with_period
from rotorwatch.production.curves import with_typical_power
from rotorwatch.workspace import checkpoint


def score_within_model(
    summary: DataFrame, turbines: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each turbine within its model group. Turbines with an unknown model form one group."""
    turbine_periods = with_register_columns(summary, turbines, "model_code").select(
        *PERIOD_KEY,
        "model_code",
        "avg_power_mw",
        # Wrap the model code in a struct to make the join key null-safe.
        struct("model_code").alias("peer_group"),
    )
    scored = add_group_z_scores(
        turbine_periods,
        ["period_start", "peer_group"],
        "avg_power_mw",
        size="peer_count",
        mean="model_avg_power_mw",
        stddev="model_stddev_mw",
    )
    return flag_anomalies(scored.drop("peer_group"), threshold)


def score_against_site(
    summary: DataFrame, turbines: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each turbine's leave-one-out z-score against the other turbines on its site.

    Peer moments are derived by removing the turbine from the site's moments. Removing an extreme
    outlier this way would cause catastrophic cancellation, so peers are aggregated directly for
    turbines with the site's unique maximum or minimum.
    """
    group_keys = ["site_id", "period_start"]
    power = col("avg_power_mw")
    turbine_periods = with_site(summary.select(*PERIOD_KEY, "avg_power_mw"), turbines)
    extremes = turbine_periods.groupBy(*group_keys).agg(
        F.min(power).alias("lowest"), F.max(power).alias("highest")
    )
    site_moments = (
        join_lookup(turbine_periods, extremes, group_keys)
        .groupBy(*group_keys, "lowest", "highest")
        .agg(
            Moments.of(power).pack().alias("site"),
            Moments.of(when(power > col("lowest"), power)).pack().alias("above"),
            Moments.of(when(power < col("highest"), power)).pack().alias("below"),
        )
    )
    peer_count = col("site.n") - 1
    leave_one_out_moments = (
        when((power == col("highest")) & (col("below.n") == peer_count), col("below"))
        .when((power == col("lowest")) & (col("above.n") == peer_count), col("above"))
        .otherwise(Moments.unpack("site").without(power).pack())
    )
    peers = Moments.unpack("peers")
    scored = (
        join_lookup(turbine_periods, site_moments, group_keys)
        .withColumn("peers", leave_one_out_moments)
        .select(
            *PERIOD_KEY,
            "site_id",
            "avg_power_mw",
            peers.n.alias("peer_count"),
            peers.average.alias("peer_avg_power_mw"),
            z_score(power, peers.mean, peers.stddev, MIN_SPREAD).alias("z_score"),
        )
    )
    return flag_anomalies(scored, threshold)


def compute_daily_performance(cleaned: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compute each turbine's daily output as a ratio to its model's median at equal wind speed."""
    return (
        with_period(with_typical_power(cleaned, turbines))
        .groupBy(*PERIOD_KEY)
        .agg(
            count("*").alias("reading_count"),
            try_divide(F.sum("power_output_mw"), F.sum("typical_mw")).alias(
                "performance_ratio"
            ),
        )
        .filter(col("performance_ratio").isNotNull())
    )


def score_wind_adjusted(
    cleaned: DataFrame, turbines: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each turbine's daily output relative to its model's median at equal wind speed.

    ``cleaned`` must not be imputed: readings without a measured wind speed are excluded.
    """
    daily_performance = checkpoint(compute_daily_performance(cleaned, turbines))
    scored = add_group_z_scores(
        daily_performance,
        ["period_start"],
        "performance_ratio",
        "mean",
        "stddev",
        min_stddev=ROUNDING_TOLERANCE,
    )
    return flag_anomalies(scored.drop("mean", "stddev"), threshold)
