"""Completeness checks: gaps, non-reporting turbines, stuck sensors and site-level alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    unix_seconds,
    when,
)

from rotorwatch.functions.instants import (
    HOUR,
    SECOND,
    floor_to_period,
    to_micros,
    micros_between,
    utc_date,
)
from rotorwatch.operators.cleaning import aggregate_cleaned, nullify_invalid_wind
from rotorwatch.operators.readings import KEY
from rotorwatch.operators.register import with_register_columns, with_site
from rotorwatch.operators.timeline import find_runs, with_running_extrema
from rotorwatch.workspace import checkpoint, materialise

DEFAULT_REPORT_SECONDS = 3600
MIN_FROZEN_READINGS = 6
HOURS_PER_DAY = 24
MISSING_DATA_PERCENT = 10
DUPLICATE_KEYS_PERCENT = 5


def find_gaps(keyed_readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Find gaps longer than 1.5 reporting intervals and count the missed readings in each."""
    distinct_keys = materialise(keyed_readings.select(*KEY).distinct())
    series = with_register_columns(distinct_keys, turbines, "report_seconds")
    lagged_series = with_running_extrema(
        series, ["turbine_id"], max_before={"gap_start": col("event_ts")}
    )

    seconds = col("report_seconds").cast("bigint")
    interval_micros = when(seconds > 0, seconds).otherwise(
        DEFAULT_REPORT_SECONDS
    ) * to_micros(SECOND)
    gap_micros = micros_between("gap_start", "event_ts")
    return lagged_series.filter(2 * gap_micros > 3 * interval_micros).select(
        "turbine_id",
        "gap_start",
        col("event_ts").alias("gap_end"),
        (gap_micros / to_micros(SECOND)).alias("gap_seconds"),
        (
            call_function("div", 2 * gap_micros + interval_micros, 2 * interval_micros)
            - 1
        ).alias("missed_readings"),
    )


def find_frozen_runs(
    readings: DataFrame, min_readings: int = MIN_FROZEN_READINGS
) -> DataFrame:
    """Find runs of standardised readings in which a wind sensor repeats the same valid value."""
    sensor_columns = ["wind_speed", "wind_direction"]
    wind_readings = materialise(
        nullify_invalid_wind(readings).select(*KEY, *sensor_columns)
    )
    runs = find_runs(
        wind_readings.unpivot(list(KEY), sensor_columns, "sensor", "value"),
        ["turbine_id", "sensor"],
        state=col("value"),
        worth_reporting=col("reading_count") >= min_readings,
    )
    return runs.select(
        "turbine_id",
        "sensor",
        "run_start",
        "run_end",
        "reading_count",
        col("state").alias("stuck_value"),
    )


def compute_completeness(usable_readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compute the fraction of hours with readings per registered turbine and day.

    Covers every day on which the fleet reported and the turbine was in service, even if the turbine
    itself sent no readings.
    """
    hour_of_day = pmod(
        unix_seconds(floor_to_period("event_ts", HOUR)) / 3600, lit(HOURS_PER_DAY)
    )
    hour_bit = call_function("shiftleft", lit(1), hour_of_day.cast("int"))
    daily_coverage = checkpoint(
        aggregate_cleaned(
            usable_readings,
            [utc_date("event_ts").alias("event_date")],
            count("*").alias("reading_count"),
            bit_count(bit_or(hour_bit)).alias("hours_covered"),
        )
    )

    def is_in_service(day: Column) -> Column:
        return day.between(
            coalesce("commissioned_on", day), coalesce("retired_on", day)
        )

    reported_dates = daily_coverage.select(collect_set("event_date")).scalar()
    expected_days = turbines.withColumn("calendar", reported_dates).select(
        "turbine_id", explode(F.filter("calendar", is_in_service)).alias("event_date")
    )
    return (
        expected_days.join(daily_coverage, ["turbine_id", "event_date"], "left")
        .fillna(0)
        .withColumn("completeness", col("hours_covered") / HOURS_PER_DAY)
        .withColumn("is_silent", col("reading_count") == 0)
    )


def build_site_alerts(
    keyed_readings: DataFrame, daily_completeness: DataFrame, turbines: DataFrame
) -> DataFrame:
    """Build alerts for site-days with over 10% missing hours or over 5% duplicate rows."""
    missing_counts = daily_completeness.select(
        "turbine_id",
        "event_date",
        lit("missing_data").alias("alert"),
        lit(MISSING_DATA_PERCENT).alias("limit_percent"),
        (HOURS_PER_DAY - col("hours_covered")).alias("affected"),
        lit(HOURS_PER_DAY).alias("total"),
    )
    duplicate_counts = keyed_readings.groupBy(
        "turbine_id", utc_date("event_ts").alias("event_date")
    ).agg(
        lit("duplicate_keys").alias("alert"),
        lit(DUPLICATE_KEYS_PERCENT).alias("limit_percent"),
        (count("*") - count_distinct("event_ts")).alias("affected"),
        count("*").alias("total"),
    )
    return (
        with_site(missing_counts.union(duplicate_counts), turbines)
        .groupBy("site_id", "event_date", "alert", "limit_percent")
        .agg(F.sum("affected").alias("affected"), F.sum("total").alias("total"))
        .filter(100 * col("affected") > col("limit_percent") * col("total"))
        .drop("limit_percent")
        .withColumn("affected_share", col("affected") / col("total"))
    )
