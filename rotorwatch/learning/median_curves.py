"""Piecewise linear median regression of one measure on another, per turbine model.

Medians are robust to the downtime and outliers common in training data. Each curve is a small
table that is easy to store, inspect and join.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    last,
    lead,
    least,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
    try_element_at,
)

from rotorwatch.operators.quantiles import approx_quantile
from rotorwatch.operators.register import with_register_columns
from rotorwatch.operators.skew import skew_join

CURVE_SCHEMA = "model_code string, knot bigint, level double, next_level double"


class Axis(NamedTuple):
    """The input ``column`` of a curve, with a knot at every ``step`` from 0 to ``limit``."""

    column: str
    step: float
    limit: float

    def position(self) -> Column:
        """Return the input in units of ``step``, capped so the curve is flat beyond ``limit``."""
        return least(col(self.column), lit(self.limit)) / self.step


def fit_curves(
    df: DataFrame, turbines_df: DataFrame, axis: Axis, target_col: str
) -> DataFrame:
    """Compute the median of ``target_col`` around each knot for every turbine model with data.

    The fleet curve has a null ``model_code`` and averages the model curves, weighted by row count.
    Knots without data are forward-filled, and leading gaps are back-filled.
    """
    binned_df = with_register_columns(df, turbines_df, "model_code").select(
        struct("model_code").alias("model"),
        floor(axis.position() + 0.5).alias("knot"),
        target_col,
    )
    model_and_fleet_keys = array_distinct(array("model.model_code", lit(None)))
    weight = col("value_count")
    levels_df = (
        approx_quantile(binned_df, ["model", "knot"], target_col, "median")
        .withColumn("model_code", explode(model_and_fleet_keys))
        .groupBy("model_code", "knot")
        .agg((F.sum(weight * col("median")) / F.sum(weight)).alias("level"))
        .groupBy("model_code")
        .agg(
            map_from_entries(collect_list(struct("knot", "level"))).alias("levels"),
            min_by("level", "knot").alias("first_level"),
        )
    )
    knots = sequence(lit(0), ceil(lit(axis.limit / axis.step)))
    window = Window.partitionBy("model_code").orderBy("knot")
    filled_level = last(try_element_at("levels", col("knot")), ignorenulls=True).over(
        window
    )
    return (
        levels_df.withColumn("knot", explode(knots))
        .select(
            "model_code", "knot", coalesce(filled_level, "first_level").alias("level")
        )
        .withColumn("next_level", coalesce(lead("level").over(window), "level"))
    )


def apply_curves(
    df: DataFrame,
    turbines_df: DataFrame,
    curves_df: DataFrame,
    axis: Axis,
    output_col: str,
) -> DataFrame:
    """Add the interpolated curve value as ``output_col``, plus the ``curve`` and ``knot`` used.

    Models without a curve fall back to the fleet curve. The value is null only if no curve exists.
    """
    fitted_models_df = curves_df.filter(col("knot") == 0).select("model_code")
    matched_turbines_df = skew_join(
        turbines_df, fitted_models_df, "model_code", "left_semi"
    )
    curve_key = struct("model_code").alias("curve")
    binned_df = with_register_columns(df, matched_turbines_df, "model_code").select(
        *df.columns, curve_key, floor(axis.position()).alias("knot")
    )
    level_offset = (col("next_level") - col("level")) * (axis.position() - col("knot"))
    segments_df = curves_df.select(curve_key, "knot", "level", "next_level")
    return (
        skew_join(binned_df, segments_df, ["curve", "knot"], "left")
        .withColumn(output_col, col("level") + level_offset)
        .drop("level", "next_level")
    )
