"""Imputation methods that use more context than a turbine's overall median."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from rotorwatch.functions.instants import (
    HOUR,
    ceil_to_period,
    floor_to_period,
    to_micros,
    micros_between,
    shift_timestamp,
)
from rotorwatch.functions.measures import is_valid_power, is_valid_speed
from rotorwatch.operators.cleaning import aggregate_cleaned
from rotorwatch.operators.readings import KEY
from rotorwatch.operators.register import with_register_columns
from rotorwatch.operators.site_hours import site_hours, with_site_hour
from rotorwatch.operators.skew import join_lookup
from rotorwatch.operators.timeline import with_running_extrema
from rotorwatch.validation import require_whole_hours
from rotorwatch.workspace import materialise


def interpolate_speed(
    cleaned_df: DataFrame, max_span: timedelta = 6 * HOUR
) -> DataFrame:
    """Linearly interpolate missing wind speeds between the nearest measured values.

    Expects readings that have not been imputed, and returns only those that lacked a speed. The
    speed stays null unless both neighbours exist and are at most ``max_span`` apart.
    """
    measurement = when(col("wind_speed").isNotNull(), struct("event_ts", "wind_speed"))
    neighbours = with_running_extrema(
        cleaned_df.select(*KEY, "wind_speed"),
        ["turbine_id"],
        max_before={"before": measurement},
        min_after={"after": measurement},
    )
    span = micros_between("before.event_ts", "after.event_ts")
    fraction = micros_between("before.event_ts", "event_ts") / span
    prev_speed = col("before.wind_speed")
    next_speed = col("after.wind_speed")
    return neighbours.filter(col("wind_speed").isNull()).select(
        *KEY,
        col("before.event_ts").alias("before_ts"),
        col("after.event_ts").alias("after_ts"),
        when(
            span <= to_micros(max_span),
            prev_speed + (next_speed - prev_speed) * fraction,
        ).alias("wind_speed"),
    )


def compute_peer_speeds(
    readings: DataFrame, turbines: DataFrame, per_reading: bool = False
) -> DataFrame:
    """Compute ``own_speed`` and the site peers' speed for each turbine-hour with a reading.

    ``peer_speed`` averages the hourly means of ``peer_count`` turbines, and is null with no peers.
    It is derived from the site total minus the turbine's own value, which avoids a self-join.
    ``unmeasured`` counts the turbine's readings in that hour that lack a valid speed. With
    ``per_reading``, these columns are added to every reading, so callers need not join them back.
    """
    aggregate_hourly, passthrough_cols = (
        (with_site_hour, readings.columns)
        if per_reading
        else (site_hours, ["turbine_id"])
    )
    # Use decimals so that subtracting a turbine's speed from the total leaves no rounding error.
    own_speed = col("own_speed").cast("decimal(18,15)")
    own_count = col("own_speed").isNotNull().cast("int")
    hourly_df = aggregate_hourly(
        with_register_columns(readings, turbines, "site_id"),
        own={
            "own_speed": avg(when(is_valid_speed(), col("wind_speed"))),
            "unmeasured": count(when(~is_valid_speed(), True)),
        },
        summed={"site_count": own_count, "site_total": own_speed},
    )
    peer_count = coalesce(col("site_count") - own_count, lit(0))
    peer_total = coalesce(col("site_total") - own_speed, "site_total").cast("double")
    return hourly_df.select(
        *passthrough_cols,
        "hour_start",
        "own_speed",
        "unmeasured",
        peer_count.alias("peer_count"),
        try_divide(peer_total, peer_count).alias("peer_speed"),
    )


def impute_speed_from_site(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Return the hourly peer speed for each standardised reading with valid power but no speed."""
    readings = materialise(readings.select(*KEY, "wind_speed", "power_output_mw"))
    missing_speed_df = readings.filter(is_valid_power() & ~is_valid_speed()).select(
        *KEY, floor_to_period("event_ts", HOUR).alias("hour_start")
    )
    peer_speeds = compute_peer_speeds(readings, turbines).filter(col("unmeasured") > 0)
    return join_lookup(
        missing_speed_df, peer_speeds, ["turbine_id", "hour_start"]
    ).select(*KEY, "peer_count", col("peer_speed").alias("wind_speed"))


def align_to_hours(usable_df: DataFrame, carry_hours: int = 3) -> DataFrame:
    """Forward-fill each turbine's power onto an hourly grid while it is under ``carry_hours`` old.

    Readings are first reduced to the latest one per hour, so the window processes at most 24 rows
    per turbine-day regardless of the reporting frequency.
    """
    require_whole_hours("carry_hours", carry_hours)
    latest_df = aggregate_cleaned(
        usable_df,
        [ceil_to_period("event_ts", HOUR).alias("first_hour")],
        F.max("event_ts").alias("source_ts"),
        max_by("power_output_mw", "event_ts").alias("power_output_mw"),
    )
    replaced_at = lead("first_hour").over(
        Window.partitionBy("turbine_id").orderBy("first_hour")
    )
    grid_hours = array(
        *(shift_timestamp("first_hour", offset * HOUR) for offset in range(carry_hours))
    )
    return (
        latest_df.withColumn("replaced_at", replaced_at)
        .withColumn("grid_ts", explode(grid_hours))
        .filter(col("replaced_at").isNull() | (col("grid_ts") < col("replaced_at")))
        .select("turbine_id", "grid_ts", "source_ts", "power_output_mw")
    )
