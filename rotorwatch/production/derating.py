"""Derating detection: periods in which a turbine's output plateaus below the available power."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    timestamp_micros,
    unix_micros,
    when,
)

from rotorwatch.functions.instants import HOUR, to_micros, micros_between
from rotorwatch.operators.register import with_rating
from rotorwatch.operators.timeline import with_running_extrema
from rotorwatch.production.curves import with_warranted_power

# A reading is derated if it is below the available power by more than this fraction of rated power.
MIN_SHORTFALL = 0.15
# A plateau continues while power stays within this relative tolerance of its first reading.
LEVEL_TOLERANCE = 0.05
MAX_STEP = 3 * HOUR
MIN_READINGS = 3
MIN_DURATION = 2 * HOUR


def find_plateaus(
    cleaned_readings: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Find sustained plateaus of derated readings, with their mean power and wind speed.

    A plateau's end depends on its first reading, so derated readings must be scanned sequentially.
    Any non-derated reading resets the state, so the runs between them are processed in parallel.
    """
    power = col("power_output_mw")
    available_power = col("possible_mw")
    rated_readings = with_rating(
        cleaned_readings.dropna(subset="wind_speed"), turbines, models
    )
    is_derated = (power > 0) & (
        F.round((available_power - power) / col("rated_mw"), 9) > MIN_SHORTFALL
    )
    readings = (
        with_warranted_power(rated_readings, models)
        .withColumn("possible_mw", least("warranted_mw", "rated_mw"))
        .select(
            "turbine_id",
            "event_ts",
            "wind_speed",
            power,
            available_power,
            is_derated.alias("is_held"),
        )
    )
    run_boundary = {"run": when(~col("is_held"), unix_micros("event_ts"))}
    derated_readings = (
        with_running_extrema(readings, ["turbine_id"], max_before=run_boundary)
        .filter("is_held")
        .withColumn("event_ts", unix_micros("event_ts"))
        .repartition("turbine_id", "run")
        .sortWithinPartitions("turbine_id", "event_ts")
    )
    return (
        derated_readings.mapInArrow(
            _with_stretch_start, f"{derated_readings.schema.toDDL()}, start long"
        )
        .groupBy("turbine_id", timestamp_micros("start").alias("plateau_start"))
        .agg(
            timestamp_micros(F.max("event_ts")).alias("plateau_end"),
            count("*").alias("reading_count"),
            avg(power).alias("level_mw"),
            avg(available_power).alias("possible_mw"),
            avg("wind_speed").alias("avg_speed"),
        )
        .filter(col("reading_count") >= MIN_READINGS)
        .filter(
            micros_between("plateau_start", "plateau_end") >= to_micros(MIN_DURATION)
        )
    )


def _with_stretch_start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the start timestamp of each reading's plateau.

    Only the current plateau's state is kept between batches, so a run can be of any length.
    """
    current_run_key = start_ts = previous_ts = start_power = None
    max_gap_micros = to_micros(MAX_STEP)
    for batch in batches:
        plateau_starts = []
        columns = batch.select(
            ["turbine_id", "run", "event_ts", "power_output_mw"]
        ).to_pydict()
        for *run_key, event_ts, power in zip(*columns.values()):
            is_contiguous = (
                run_key == current_run_key and event_ts - previous_ts <= max_gap_micros
            )
            if (
                not is_contiguous
                or round(abs(power / start_power - 1), 9) > LEVEL_TOLERANCE
            ):
                current_run_key = run_key
                start_ts = event_ts
                start_power = power
            previous_ts = event_ts
            plateau_starts.append(start_ts)
        yield batch.append_column("start", pa.array(plateau_starts, pa.int64()))
