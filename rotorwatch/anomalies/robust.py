"""Robust fleet baselines that prevent one extreme outlier from masking other anomalies.

These functions scan the input summary more than once, so it should be materialised or
checkpointed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_position,
    avg,
    coalesce,
    col,
    element_at,
    least,
    lit,
    nullif,
    stddev_samp,
    struct,
    transform,
    when,
)

from rotorwatch.functions.statistics import ROUNDING_TOLERANCE, z_score
from rotorwatch.operators.quantiles import exact_median
from rotorwatch.operators.scoring import DEFAULT_THRESHOLD, flag_anomalies
from rotorwatch.operators.skew import join_lookup, skew_join
from rotorwatch.operators.summaries import PERIOD_KEY
from rotorwatch.validation import require_positive
from rotorwatch.workspace import checkpoint

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_STDDEV = 1.4826
CLIP_DEVIATIONS = 3.0


def score_by_median(
    summary: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each turbine using the fleet's exact median and median absolute deviation (MAD)."""
    turbine_periods = summary.select(*PERIOD_KEY, "avg_power_mw")
    medians = exact_median(
        turbine_periods, ["period_start"], "avg_power_mw", "fleet_median_mw"
    )
    deviation = col("avg_power_mw") - col("fleet_median_mw")
    centred = join_lookup(turbine_periods, medians, "period_start").withColumn(
        "distance", F.abs(deviation)
    )
    mad_by_period = exact_median(centred, ["period_start"], "distance", "fleet_mad_mw")

    is_scorable = least("distance", "fleet_mad_mw") >= ROUNDING_TOLERANCE
    score = when(
        is_scorable, deviation / (MAD_TO_STDDEV * col("fleet_mad_mw"))
    ).otherwise(0.0)
    scored = join_lookup(centred, mad_by_period, "period_start").select(
        *turbine_periods.columns,
        "fleet_median_mw",
        "fleet_mad_mw",
        score.alias("robust_z"),
    )
    return flag_anomalies(scored, threshold, "robust_z")


def score_with_sigma_clipping(
    summary: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    clip: float = CLIP_DEVIATIONS,
) -> DataFrame:
    """Score each turbine against a baseline that is sigma-clipped until convergence.

    Each iteration removes turbines more than ``clip`` standard deviations from the current mean.
    ``removed_in_round`` records that iteration, and removed turbines are always flagged. The only
    state between iterations is each period's list of baselines; input rows are never rewritten.
    """
    require_positive("clip", clip)
    turbine_periods = summary.select(*PERIOD_KEY, "avg_power_mw")
    power = col("avg_power_mw")

    def is_clipped(baseline: Column, value: Column) -> Column:
        exceeds_limit = F.abs(value - baseline["mean"]) > clip * baseline["stddev"]
        return coalesce(
            (baseline["stddev"] >= ROUNDING_TOLERANCE) & exceeds_limit, lit(False)
        )

    def compute_baselines(remaining: DataFrame) -> DataFrame:
        baseline = struct(avg(power).alias("mean"), stddev_samp(power).alias("stddev"))
        return remaining.groupBy("period_start").agg(
            baseline.alias("baseline"),
            (
                is_clipped(baseline, F.min(power)) | is_clipped(baseline, F.max(power))
            ).alias("unstable"),
        )

    initial_baselines = array("baseline").alias("baselines")
    period_state = checkpoint(
        compute_baselines(turbine_periods).select(
            "period_start", initial_baselines, "unstable"
        )
    )
    updated_baselines = array_compact(array_append("baselines", col("baseline")))
    clip_flags = transform("baselines", lambda baseline: is_clipped(baseline, power))
    while not (unconverged := period_state.filter("unstable")).isEmpty():
        candidates = skew_join(turbine_periods, unconverged, "period_start")
        remaining = candidates.filter(~array_contains(clip_flags, True))
        period_state = checkpoint(
            period_state.drop("unstable")
            .join(compute_baselines(remaining), "period_start", "left")
            .withColumn("baselines", updated_baselines)
            .drop("baseline")
        )

    final_baseline = element_at("baselines", -1)
    scored = skew_join(turbine_periods, period_state, "period_start").select(
        *turbine_periods.columns,
        nullif(array_position(clip_flags, True), lit(0))
        .cast("int")
        .alias("removed_in_round"),
        final_baseline["mean"].alias("baseline_avg_mw"),
        final_baseline["stddev"].alias("baseline_stddev_mw"),
        z_score(
            power, final_baseline["mean"], final_baseline["stddev"], ROUNDING_TOLERANCE
        ).alias("z_score"),
    )
    was_removed = col("removed_in_round").isNotNull()
    return flag_anomalies(scored, threshold).withColumn(
        "is_anomaly", col("is_anomaly") | was_removed
    )
