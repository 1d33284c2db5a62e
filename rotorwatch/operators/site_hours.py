"""Hourly turbine aggregates alongside the site totals for the same hour.

Both operators take readings with a ``site_id``, aggregates per turbine and hour (``own``), and
expressions over those to sum across the site's turbines (``summed``). One shuffle by site and hour
serves both levels; only a site-hour too large for one task is aggregated and joined back. A turbine
without a site has null sums. The readings are scanned more than once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, when

from rotorwatch.functions.instants import HOUR, floor_to_period
from rotorwatch.operators.ranges import plan_range_partitions
from rotorwatch.operators.skew import join_lookup
from rotorwatch.workspace import materialise

_SITE_HOUR_KEY = ("site_id", "lone_turbine", "hour_start")

NamedColumns = Mapping[str, Column]


def site_hours(
    readings: DataFrame, own: NamedColumns, summed: NamedColumns
) -> DataFrame:
    """Return one row per turbine and ``hour_start``, with its ``site_id`` and the named columns."""
    keyed_readings = _with_site_hour_key(readings)
    plan = plan_range_partitions(keyed_readings, _SITE_HOUR_KEY)
    hourly = _aggregate_turbine_hours(
        plan.deal(keyed_readings.filter(~plan.is_crowded())), own
    )
    hourly = hourly.withColumns(_site_window_sums(summed, lit(True)))
    if plan.crowded:
        hourly = hourly.unionByName(
            _aggregate_skewed_hours(
                keyed_readings.filter(plan.is_crowded()), own, summed
            )
        )
    return hourly.drop("lone_turbine")


def with_site_hour(
    readings: DataFrame, own: NamedColumns, summed: NamedColumns
) -> DataFrame:
    """Enrich each reading with the :func:`site_hours` columns for its turbine and hour."""
    keyed_readings = _with_site_hour_key(readings)
    plan = plan_range_partitions(keyed_readings, _SITE_HOUR_KEY)
    ordered_window = Window.partitionBy(*_SITE_HOUR_KEY, "turbine_id").orderBy(
        "event_ts"
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    turbine_aggregates = {
        name: expr.over(unbounded_window) for name, expr in own.items()
    }
    enriched = (
        plan.deal(keyed_readings.filter(~plan.is_crowded()))
        .withColumns(
            turbine_aggregates | {"place_in_hour": row_number().over(ordered_window)}
        )
        .withColumns(_site_window_sums(summed, col("place_in_hour") == 1))
        .drop("place_in_hour")
    )
    if plan.crowded:
        skewed_rows = keyed_readings.filter(plan.is_crowded())
        join_keys = ["turbine_id", "hour_start"]
        hourly = _aggregate_skewed_hours(skewed_rows, own, summed).select(
            *join_keys, *own, *summed
        )
        enriched = enriched.unionByName(join_lookup(skewed_rows, hourly, join_keys))
    return enriched.drop("lone_turbine")


def _with_site_hour_key(readings: DataFrame) -> DataFrame:
    """Add the site-hour key. Turbines without a site get their own key, to avoid null-key skew."""
    fallback_key = when(col("site_id").isNull(), col("turbine_id"))
    return readings.withColumns(
        {"lone_turbine": fallback_key, "hour_start": floor_to_period("event_ts", HOUR)}
    )


def _aggregate_turbine_hours(keyed_readings: DataFrame, own: NamedColumns) -> DataFrame:
    aggregates = (expr.alias(name) for name, expr in own.items())
    return keyed_readings.groupBy(*_SITE_HOUR_KEY, "turbine_id").agg(*aggregates)


def _site_window_sums(summed: NamedColumns, is_included: Column) -> dict[str, Column]:
    site_window, is_included = (
        Window.partitionBy(*_SITE_HOUR_KEY),
        is_included & col("site_id").isNotNull(),
    )
    return {
        name: F.sum(when(is_included, expr)).over(site_window)
        for name, expr in summed.items()
    }


def _aggregate_skewed_hours(
    keyed_readings: DataFrame, own: NamedColumns, summed: NamedColumns
) -> DataFrame:
    hourly = materialise(_aggregate_turbine_hours(keyed_readings, own))
    join_keys = ["site_id", "hour_start"]
    site_totals = hourly.groupBy(*join_keys).agg(
        *(F.sum(expr).alias(name) for name, expr in summed.items())
    )
    return join_lookup(hourly, site_totals, join_keys, "left")
