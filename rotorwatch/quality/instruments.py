"""Detect faults that pass range checks: clock errors, unit errors and wind sensor bias."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    cos,
    count,
    count_if,
    degrees,
    hypot,
    least,
    lit,
    radians,
    sin,
    stddev_samp,
    try_divide,
    when,
)

from rotorwatch.functions.instants import DAY, to_micros, micros_between, utc_date
from rotorwatch.functions.measures import MAX_LOAD_RATIO, MIN_STEADINESS
from rotorwatch.operators.cleaning import aggregate_cleaned
from rotorwatch.operators.readings import KEY
from rotorwatch.operators.register import with_rating, with_register_columns, with_site
from rotorwatch.operators.site_hours import site_hours
from rotorwatch.quality.repair import compute_peer_speeds

KILOWATTS_PER_MEGAWATT = 1000


def find_implausible_times(
    keyed_df: DataFrame, turbines: DataFrame, max_delay: timedelta = 90 * DAY
) -> DataFrame:
    """Summarise readings with implausible timestamps by turbine and ``problem``.

    ``problem`` is the first match among ``after_arrival``, ``long_before_arrival`` (e.g. after a
    clock reset) and ``out_of_service`` (outside the service dates in the turbine register).
    """
    readings = (
        with_register_columns(keyed_df, turbines, "commissioned_on", "retired_on")
        .groupBy(*KEY, "commissioned_on", "retired_on")
        .agg(F.min("received_at").alias("arrived"))
    )
    delay = micros_between("event_ts", "arrived")
    event_date = utc_date("event_ts")
    problem = (
        when(delay < 0, "after_arrival")
        .when(delay > to_micros(max_delay), "long_before_arrival")
        .when(
            (event_date < col("commissioned_on")) | (event_date > col("retired_on")),
            "out_of_service",
        )
    )
    return (
        readings.withColumn("problem", problem)
        .dropna(subset="problem")
        .groupBy("turbine_id", "problem")
        .agg(
            count("*").alias("reading_count"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def find_power_unit_errors(
    usable_df: DataFrame, turbines: DataFrame, models: DataFrame, min_readings: int = 3
) -> DataFrame:
    """Return turbine-days with power reported in kW, along with the corrected mean in MW.

    A reading is suspect if it is out of range in MW but in range in kW. To rule out isolated
    spikes, suspect readings must number at least ``min_readings`` and make up more than half of
    the day's producing readings. Only suspect readings are converted, as the unit may change
    during a day.
    """
    power = col("power_output_mw")
    max_power_mw = MAX_LOAD_RATIO * col("rated_mw")
    is_suspect = (power > max_power_mw) & (
        power <= max_power_mw * KILOWATTS_PER_MEGAWATT
    )
    suspect_count = col("suspect_readings")
    corrected_mw = when(is_suspect, power / KILOWATTS_PER_MEGAWATT).otherwise(power)
    daily_stats = aggregate_cleaned(
        with_rating(usable_df, turbines, models),
        [utc_date("event_ts").alias("event_date")],
        count_if(power > 0).alias("producing_readings"),
        count_if(is_suspect).alias("suspect_readings"),
        avg(power).alias("reported_avg"),
        avg(corrected_mw).alias("corrected_avg_mw"),
    )
    return daily_stats.filter(
        (suspect_count >= min_readings)
        & (2 * suspect_count > col("producing_readings"))
    )


def compute_vane_offsets(
    cleaned_df: DataFrame, turbines: DataFrame, min_peers: int = 2
) -> DataFrame:
    """Compute each turbine's wind vane offset from its site peers, in degrees clockwise.

    The turbine's hourly mean direction is compared with its peers' vector sum (the site sum minus
    its own vector). ``consistency``, from 0 to 1, distinguishes a fixed misalignment from noise.
    """
    angle = radians("wind_direction")
    hourly_vectors = site_hours(
        with_site(cleaned_df.dropna(subset="wind_direction"), turbines),
        own={"east": avg(sin(angle)), "north": avg(cos(angle))},
        summed={
            "site_count": lit(1),
            "site_east": col("east"),
            "site_north": col("north"),
        },
    )

    own_vector = col("east"), col("north")
    peer_vector = col("site_east") - col("east"), col("site_north") - col("north")
    offset = atan2(*own_vector) - atan2(*peer_vector)
    mean_offset = avg(sin(offset)), avg(cos(offset))
    return (
        hourly_vectors.filter(col("site_count") > min_peers)
        .filter(least(hypot(*own_vector), hypot(*peer_vector)) >= MIN_STEADINESS)
        .groupBy("turbine_id", "site_id")
        .agg(
            count("*").alias("compared_hours"),
            degrees(atan2(*mean_offset)).alias("offset_degrees"),
            hypot(*mean_offset).alias("consistency"),
        )
    )


def compute_speed_biases(
    cleaned_df: DataFrame, turbines: DataFrame, min_peers: int = 2
) -> DataFrame:
    """Compute the bias of each turbine's hourly wind speed relative to its site peers.

    An anemometer that reads low overstates the turbine's performance against any power curve.
    """
    difference = col("own_speed") - col("peer_speed")
    return (
        compute_peer_speeds(cleaned_df.dropna(subset="wind_speed"), turbines)
        .filter(col("peer_count") >= min_peers)
        .groupBy("turbine_id")
        .agg(
            count("*").alias("compared_hours"),
            try_divide(F.sum("own_speed"), F.sum("peer_speed")).alias("speed_ratio"),
            avg(difference).alias("mean_difference"),
            stddev_samp(difference).alias("difference_stddev"),
        )
    )
