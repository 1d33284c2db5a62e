"""Audits of the raw feed: duplicates, invalid values, unregistered ids and late arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    regexp_replace,
    stddev_samp,
    struct,
    upper,
    when,
)

from rotorwatch.functions.instants import (
    HOUR,
    elapsed,
    to_micros,
    micros_between,
    utc_date,
)
from rotorwatch.functions.measures import (
    MAX_LOAD_RATIO,
    finite_or_null,
    is_finite,
    is_valid_direction,
    is_valid_power,
    is_valid_speed,
)
from rotorwatch.operators.cleaning import aggregate_cleaned
from rotorwatch.operators.readings import KEY, MEASURES
from rotorwatch.operators.register import with_rating
from rotorwatch.operators.skew import join_lookup, skew_join
from rotorwatch.workspace import checkpoint, materialise

LATENESS_HOURS = (24, 48, 168)


def find_duplicate_keys(keyed_readings: DataFrame) -> DataFrame:
    """Return one row per duplicate key, flagging whether its values conflict.

    Distinct aggregates multiply the shuffled rows, so they run on the duplicate keys only.
    """
    keyed_readings = materialise(keyed_readings)
    duplicate_keys = (
        keyed_readings.groupBy(*KEY).count().filter(col("count") > 1).select(*KEY)
    )
    variant_count = count_distinct(struct(*MEASURES))
    return (
        join_lookup(keyed_readings, duplicate_keys, KEY, "left_semi")
        .groupBy(*KEY)
        .agg(
            count("*").alias("copies"),
            count_distinct("source_file").alias("file_count"),
            variant_count.alias("variants"),
            (variant_count > 1).alias("is_conflict"),
            F.min(finite_or_null("power_output_mw")).alias("min_power_mw"),
            F.max(finite_or_null("power_output_mw")).alias("max_power_mw"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def profile_values(raw_readings: DataFrame) -> DataFrame:
    """Profile null, non-finite, out-of-range and valid values per arrival date and measure."""

    def build_profile(measure: str, value: Column, is_valid: Column) -> Column:
        valid_value = when(is_valid, value)
        return struct(
            lit(measure).alias("measure"),
            count_if(value.isNull()).alias("null_count"),
            count_if(value.isNotNull() & ~is_finite(value)).alias("non_finite_count"),
            count_if(is_finite(value) & ~is_valid).alias("out_of_range_count"),
            count_if(is_valid).alias("valid_count"),
            F.min(valid_value).alias("valid_min"),
            F.max(valid_value).alias("valid_max"),
            avg(valid_value).alias("valid_mean"),
            stddev_samp(valid_value).alias("valid_stddev"),
        )

    profiles = array(
        build_profile("wind_speed", col("wind_speed"), is_valid_speed()),
        build_profile("wind_direction", col("wind_direction"), is_valid_direction()),
        build_profile("power_output", col("power_output_mw"), is_valid_power()),
    )
    return (
        raw_readings.groupBy(utc_date("received_at").alias("received_date"))
        .agg(profiles.alias("profiles"))
        .select("received_date", inline("profiles"))
    )


def _normalise_id(id_column: str) -> Column:
    return upper(regexp_replace(id_column, "[^A-Za-z0-9]", ""))


def find_unregistered_ids(keyed_readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Find turbine ids missing from the register and suggest a registered match for each.

    ``likely_id`` matches on ASCII letters and digits, ignoring case.
    """
    unregistered_ids = checkpoint(
        skew_join(
            keyed_readings.select(*KEY),
            turbines.select("turbine_id"),
            "turbine_id",
            "left_anti",
        )
        .groupBy("turbine_id")
        .agg(
            count_distinct("event_ts").alias("reading_count"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
        .withColumn("plain_form", _normalise_id("turbine_id"))
    )
    suggestions = (
        turbines.groupBy(_normalise_id("turbine_id").alias("plain_form"))
        .agg(F.min("turbine_id").alias("likely_id"))
        .filter(col("plain_form") != "")
    )
    return join_lookup(unregistered_ids, suggestions, "plain_form", "left").drop(
        "plain_form"
    )


def find_over_rated_readings(
    usable_readings: DataFrame,
    turbines: DataFrame,
    models: DataFrame,
    max_ratio: float = MAX_LOAD_RATIO,
) -> DataFrame:
    """Find cleaned readings whose power exceeds ``max_ratio`` times their model's rated power.

    A turbine's other readings are aggregated into one row, used to check that it passes cleaning.
    """
    load_ratio = col("power_output_mw") / col("rated_mw")
    output_columns = (
        "event_ts",
        "model_code",
        "power_output_mw",
        "rated_mw",
        load_ratio.alias("load_ratio"),
    )
    flagged_reading = when(load_ratio > max_ratio, struct(*output_columns)).alias(
        "reading"
    )
    groups = aggregate_cleaned(
        with_rating(usable_readings, turbines, models), [flagged_reading]
    )
    return groups.dropna(subset="reading").select("turbine_id", "reading.*")


def compute_arrival_delays(keyed_readings: DataFrame) -> DataFrame:
    """Summarise the delay from event time to each reading's first arrival, per event date."""
    first_arrivals = keyed_readings.groupBy(*KEY).agg(
        F.min("received_at").alias("arrived")
    )
    delay_micros = micros_between("event_ts", "arrived")
    return first_arrivals.groupBy(utc_date("event_ts").alias("event_date")).agg(
        count("*").alias("reading_count"),
        *(
            count_if(delay_micros > to_micros(hours * HOUR)).alias(f"late_{hours}h")
            for hours in LATENESS_HOURS
        ),
        avg(elapsed("event_ts", "arrived", HOUR)).alias("avg_delay_hours"),
        F.max(elapsed("event_ts", "arrived", HOUR)).alias("max_delay_hours"),
    )
