"""Power summaries per turbine and period. Periods are half-open and aligned to the epoch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    lit,
    raise_error,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from rotorwatch.functions.instants import (
    HOUR,
    floor_to_period,
    local_date,
    shift_timestamp,
)
from rotorwatch.operators.cleaning import (
    drop_turbines_without_wind,
    filter_usable_readings,
    wind_count_aggregates,
)
from rotorwatch.validation import require_columns, require_whole_hours

PERIOD_KEY = ("turbine_id", "period_start")
POWER_STATISTICS = (
    "min_power_mw",
    "max_power_mw",
    "avg_power_mw",
    "power_stddev_mw",
    "reading_count",
)
SUMMARY_COLUMNS = (*PERIOD_KEY, "period_end", *POWER_STATISTICS, "period_date")


def with_period(readings: DataFrame, window_hours: int = 24) -> DataFrame:
    """Add ``period_start`` and ``period_end`` of the tumbling window containing ``event_ts``."""
    require_whole_hours("window_hours", window_hours)
    period_length = window_hours * HOUR
    return readings.withColumn(
        "period_start", floor_to_period("event_ts", period_length)
    ).withColumn("period_end", shift_timestamp("period_start", period_length))


def _aggregate_by_period(
    readings: DataFrame, window_hours: int, time_zone: str, *extra_aggs: Column
) -> DataFrame:
    power = col("power_output_mw")
    agg_funcs = (F.min, F.max, avg, stddev_samp, F.count)
    return (
        with_period(readings, window_hours)
        .filter(col("event_ts").isNotNull())
        .groupBy(*PERIOD_KEY)
        .agg(
            shift_timestamp("period_start", window_hours * HOUR).alias("period_end"),
            *(
                agg_func(power).alias(name)
                for agg_func, name in zip(agg_funcs, POWER_STATISTICS)
            ),
            local_date("period_start", time_zone).alias("period_date"),
            *extra_aggs,
        )
    )


def summarise(
    cleaned: DataFrame, window_hours: int = 24, time_zone: str = "UTC"
) -> DataFrame:
    """Compute min, max, mean, sample standard deviation and count of power per turbine and period.

    ``time_zone`` only determines ``period_date``; it does not shift the period boundaries.
    """
    require_columns(cleaned, ["turbine_id", "event_ts", "power_output_mw"])
    return _aggregate_by_period(cleaned, window_hours, time_zone)


def provisional_summary(readings: DataFrame, window_hours: int = 24) -> DataFrame:
    """Summarise standardised readings with valid power, and count their measured wind values.

    The result still includes the turbines that cleaning drops; the counts identify them.
    """
    return _aggregate_by_period(
        filter_usable_readings(readings), window_hours, "UTC", *wind_count_aggregates()
    )


def clean_and_summarise(readings: DataFrame, window_hours: int = 24) -> DataFrame:
    """Compute ``summarise(clean(readings))`` in a single pass over standardised readings.

    Summaries do not use imputed wind values, so no median is computed, and turbines without wind
    data are filtered out of the summary instead of the readings.
    """
    provisional = provisional_summary(readings, window_hours)
    return drop_turbines_without_wind(provisional).select(*SUMMARY_COLUMNS)


def hourly_power(cleaned: DataFrame, *turbine_columns: str) -> DataFrame:
    """Return each turbine's mean ``power_mw`` per UTC hour, to normalise for reporting rate."""
    hour_start = floor_to_period("event_ts", HOUR).alias("hour_start")
    return cleaned.groupBy("turbine_id", *turbine_columns, hour_start).agg(
        avg("power_output_mw").alias("power_mw")
    )


def _merge_summaries(summaries: DataFrame, start_col: str) -> DataFrame:
    """Pool the few summary rows per turbine and ``start_col``, as if aggregating their readings."""
    count = col("reading_count")
    mean = col("avg_power_mw")
    window = Window.partitionBy("turbine_id", start_col)
    sum_squares_within = coalesce(col("power_stddev_mw") ** 2 * (count - 1), lit(0.0))
    sum_squares_between = count * (mean - col("pooled_mean")) ** 2
    variance = try_divide(
        F.sum(sum_squares_within + sum_squares_between), F.sum(count) - 1
    )
    return (
        summaries.withColumn(
            "pooled_mean", F.sum(count * mean).over(window) / F.sum(count).over(window)
        )
        .groupBy("turbine_id", start_col)
        .agg(
            F.min("min_power_mw").alias("min_power_mw"),
            F.max("max_power_mw").alias("max_power_mw"),
            F.max("pooled_mean").alias("avg_power_mw"),
            sqrt(variance).alias("power_stddev_mw"),
            F.sum(count).alias("reading_count"),
        )
    )


def roll_up(summary: DataFrame, window_hours: int) -> DataFrame:
    """Roll a summary up into longer periods, which must be a multiple of its period length."""
    require_whole_hours("window_hours", window_hours)
    period_length = window_hours * HOUR
    start = floor_to_period("period_start", period_length)
    boundary_error = raise_error(
        lit(f"a period straddles the edge of a {window_hours}-hour period")
    )
    valid_start = when(
        col("period_end") <= shift_timestamp(start, period_length), start
    ).otherwise(boundary_error)
    return (
        _merge_summaries(
            summary.withColumn("period_start", valid_start), "period_start"
        )
        .withColumn("period_end", shift_timestamp("period_start", period_length))
        .withColumn("period_date", local_date("period_start", "UTC"))
        .select(*SUMMARY_COLUMNS)
    )


def aggregate_rolling_windows(
    summary: DataFrame, step_hours: int, window_hours: int = 24
) -> DataFrame:
    """Aggregate sliding windows that start every ``step_hours``, from a summary with that period.

    Only summary rows are replicated per window, not the underlying readings.
    """
    require_whole_hours("step_hours", step_hours)
    require_whole_hours("window_hours", window_hours)
    if window_hours % step_hours:
        raise ValueError("window_hours must be a multiple of step_hours")
    starts = [
        shift_timestamp("period_start", -offset * HOUR)
        for offset in range(0, window_hours, step_hours)
    ]
    exploded = summary.withColumn("window_start", explode(array(*starts)))
    return _merge_summaries(exploded, "window_start").select(
        "turbine_id",
        "window_start",
        shift_timestamp("window_start", window_hours * HOUR).alias("window_end"),
        *POWER_STATISTICS,
    )
