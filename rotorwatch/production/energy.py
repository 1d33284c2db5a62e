"""Daily energy, capacity factors and power summaries by local date."""

from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    concat,
    count,
    grouping_id,
    inline,
    least,
    lit,
    split,
    struct,
)

from rotorwatch.functions.instants import (
    DAY,
    HOUR,
    floor_to_period,
    local_date,
    to_micros,
    micros_between,
    shift_timestamp,
    utc_date,
)
from rotorwatch.operators.cleaning import aggregate_cleaned
from rotorwatch.operators.readings import KEY
from rotorwatch.operators.register import with_rating, with_register_columns
from rotorwatch.operators.skew import skew_join
from rotorwatch.operators.timeline import with_running_extrema
from rotorwatch.workspace import checkpoint


def compute_daily_energy(cleaned_readings: DataFrame) -> DataFrame:
    """Compute energy per turbine and UTC date, weighting each reading by its duration.

    A reading is valid until the next one, capped at one hour, so an outage contributes no energy.
    """
    intervals = with_running_extrema(
        cleaned_readings.select(*KEY, "power_output_mw"),
        ["turbine_id"],
        min_after={"next_ts": col("event_ts")},
    )
    end_ts = least("next_ts", shift_timestamp("event_ts", HOUR))
    midnight = shift_timestamp(floor_to_period("event_ts", DAY), DAY)

    def build_segment(start: Column, end: Column) -> Column:
        duration = micros_between(start, end)
        return struct(utc_date(start).alias("event_date"), duration.alias("held"))

    segments = array(
        build_segment(col("event_ts"), least(end_ts, midnight)),
        build_segment(midnight, end_ts),
    )
    return (
        intervals.select("turbine_id", "power_output_mw", inline(segments))
        .filter(col("held") > 0)
        .groupBy("turbine_id", "event_date")
        .agg(
            (F.sum("held") / to_micros(HOUR)).alias("covered_hours"),
            F.sum(col("power_output_mw") * (col("held") / to_micros(HOUR))).alias(
                "energy_mwh"
            ),
        )
        .withColumn("weighted_power_mw", col("energy_mwh") / col("covered_hours"))
    )


def compute_capacity_factors(
    daily_energy: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Divide actual energy by energy at rated power, per site, model, site-model pair and fleet."""
    turbine_totals = daily_energy.groupBy("turbine_id").agg(
        F.sum("energy_mwh").alias("energy_mwh"),
        F.sum("covered_hours").alias("covered_hours"),
    )
    grain = lit(["site_model", "site", "model", "fleet"])[grouping_id()]
    aggregations = {
        "turbine_count": count("*"),
        "energy_mwh": F.sum("energy_mwh"),
        "possible_mwh": F.sum(col("rated_mw") * col("covered_hours")),
    }
    return (
        with_rating(checkpoint(turbine_totals), turbines, models)
        .cube("site_id", "model_code")
        .agg(
            grain.alias("grain"),
            *(column.alias(name) for name, column in aggregations.items())
        )
        .select("grain", "site_id", "model_code", *aggregations)
        .withColumn("capacity_factor", col("energy_mwh") / col("possible_mwh"))
    )


def _is_valid_time_zone(time_zone: Column) -> Column:
    """Check for an exact IANA name that Spark supports. Spark alone accepts offsets like +02:00."""
    iana_names = split(lit(",".join(sorted(available_timezones()))), ",")
    parsed_ts = concat(lit("2000-01-01 00:00:00 "), time_zone).try_cast("timestamp")
    return array_contains(iana_names, time_zone) & parsed_ts.isNotNull()


def summarise_by_local_day(
    usable_readings: DataFrame, turbines: DataFrame, sites: DataFrame
) -> DataFrame:
    """Summarise power per turbine and site-local date, using UTC if the time zone is unknown."""
    site_zones = sites.filter(_is_valid_time_zone(col("time_zone"))).select(
        "site_id", "time_zone"
    )
    turbine_zones = skew_join(
        turbines.select("turbine_id", "site_id"), site_zones, "site_id"
    )
    return aggregate_cleaned(
        with_register_columns(usable_readings, turbine_zones, "time_zone").fillna(
            {"time_zone": "UTC"}
        ),
        [
            local_date("event_ts", col("time_zone")).alias("local_date"),
            col("time_zone"),
        ],
        count("*").alias("reading_count"),
        F.min("power_output_mw").alias("min_power_mw"),
        F.max("power_output_mw").alias("max_power_mw"),
        avg("power_output_mw").alias("avg_power_mw"),
    )
