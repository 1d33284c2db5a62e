"""Estimate a turbine's wind speed without its anemometer.

Power predicts wind speed well at partial load, but at standstill or full load neighbouring turbines
are a better predictor. The estimate therefore blends the inverse power curve with the speed at the
site's other turbines, using a weight fitted per turbine model and power bin.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from rotorwatch.functions.measures import MAX_WIND_SPEED
from rotorwatch.functions.statistics import clamp
from rotorwatch.learning.median_curves import Axis, apply_curves, fit_curves
from rotorwatch.operators.readings import KEY
from rotorwatch.operators.skew import join_lookup
from rotorwatch.quality.repair import compute_peer_speeds
from rotorwatch.workspace import checkpoint, materialise_dense

_POWER = Axis("power_output_mw", step=0.05, limit=20.0)
# Ridge penalty, in (m/s)^2, that shrinks the peer weight of sparse power bins towards 0.5.
_SHRINKAGE = 1.0


def estimate_speeds(
    cleaned_df: DataFrame, turbines_df: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on readings before ``train_before`` and estimate wind speed for the rest."""
    is_training = (col("event_ts") < train_before) & col("wind_speed").isNotNull()
    curves_df = checkpoint(
        fit_curves(cleaned_df.filter(is_training), turbines_df, _POWER, "wind_speed")
    )
    peer_speeds_df = compute_peer_speeds(cleaned_df, turbines_df, per_reading=True)
    curve_speeds_df = apply_curves(
        peer_speeds_df, turbines_df, curves_df, _POWER, "curve_speed"
    )
    features_df = materialise_dense(
        curve_speeds_df.select(
            *KEY, "wind_speed", "curve", "knot", "curve_speed", "peer_speed"
        )
    )

    peer_delta = col("peer_speed") - col("curve_speed")
    residual = col("wind_speed") - col("curve_speed")
    peer_weight = (F.sum(peer_delta * residual) + _SHRINKAGE / 2) / (
        F.sum(peer_delta * peer_delta) + _SHRINKAGE
    )
    grouped_by_bin = features_df.filter(is_training).groupBy("curve", "knot")
    weights_df = grouped_by_bin.agg(peer_weight.alias("peer_share"))

    blended_speed = (
        col("curve_speed") + clamp(coalesce("peer_share", lit(1.0)), 0, 1) * peer_delta
    )
    estimate = coalesce(blended_speed, "curve_speed", "peer_speed", lit(0.0))
    test_df = features_df.filter(col("event_ts") >= train_before)
    return join_lookup(test_df, weights_df, ["curve", "knot"], "left").select(
        *KEY,
        col("wind_speed").alias("measured_speed"),
        clamp(estimate, 0, MAX_WIND_SPEED).alias("estimated_speed"),
    )
