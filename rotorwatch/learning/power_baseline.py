"""Baseline of expected power by turbine model and wind speed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from rotorwatch.functions.measures import MAX_WIND_SPEED, SPEED_BIN_WIDTH
from rotorwatch.learning.median_curves import (
    CURVE_SCHEMA,
    Axis,
    apply_curves,
    fit_curves,
)
from rotorwatch.sources.store import Table

BASELINE = Table("power_baseline", CURVE_SCHEMA)
_SPEED = Axis("wind_speed", SPEED_BIN_WIDTH, MAX_WIND_SPEED)


def fit_baseline(cleaned_df: DataFrame, turbines_df: DataFrame) -> DataFrame:
    """Fit a power curve per turbine model, since per-turbine curves would mask underperformance."""
    return fit_curves(
        cleaned_df.dropna(subset="wind_speed"), turbines_df, _SPEED, "power_output_mw"
    )


def with_expected_power(
    cleaned_df: DataFrame, turbines_df: DataFrame, baseline_df: DataFrame
) -> DataFrame:
    """Add ``expected_mw`` and ``residual_mw`` from a baseline; both are null without wind speed."""
    expected = when(col("wind_speed").isNotNull(), coalesce("expected_mw", lit(0.0)))
    return (
        apply_curves(cleaned_df, turbines_df, baseline_df, _SPEED, "expected_mw")
        .select(*cleaned_df.columns, expected.alias("expected_mw"))
        .withColumn("residual_mw", col("power_output_mw") - col("expected_mw"))
    )
