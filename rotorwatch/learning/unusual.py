"""Unsupervised anomaly scoring of individual readings.

The model is a set of conditional histograms: power given speed, power change given speed change,
and so on. A reading's surprisal in a histogram is the negative log of its cell's relative frequency
within the row, and its score is the sum over all histograms. The counts are fitted in a single
aggregation and are robust to outliers, and the largest surprisal tells the operator why a reading
is anomalous.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    floor,
    greatest,
    inline,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from rotorwatch.functions.instants import (
    HOUR,
    MINUTE,
    elapsed,
    to_micros,
    micros_between,
)
from rotorwatch.functions.measures import angle_between
from rotorwatch.operators.readings import KEY, MEASURES
from rotorwatch.operators.register import with_register_columns
from rotorwatch.operators.skew import skew_join
from rotorwatch.operators.timeline import with_running_extrema
from rotorwatch.workspace import checkpoint, materialise_dense

# Maximum time gap for comparing a reading with the previous one.
MAX_STEP = 3 * HOUR
# Added to each histogram row's total, so a row seen only once still has a high surprisal.
SMOOTHING_PSEUDOCOUNT = 10


def _log_scale_bin(value: Column, min_width: float) -> Column:
    """Return the bin index. Width is ``min_width`` near 0 and about ``value / 4`` far from it."""
    return floor(4 * asinh(value / (4 * min_width)) + 0.5)


def _histogram_specs() -> dict[str, tuple[list[Column], Column]]:
    """Return the conditioning columns and the observed column for each histogram."""
    speed = F.col("wind_speed")
    power = F.col("power_output_mw")
    speed_change_bin = _log_scale_bin(speed - F.col("previous.wind_speed"), 0.5)
    direction_change = angle_between(
        F.col("previous.wind_direction"), F.col("wind_direction")
    )
    time_gap_bin = _log_scale_bin(elapsed("previous.event_ts", "event_ts", MINUTE), 20)
    return {
        "power_for_speed": (
            [struct("model_code"), floor(speed)],
            _log_scale_bin(power, 0.1),
        ),
        "power_change": (
            [speed_change_bin],
            _log_scale_bin(power - F.col("previous.power_output_mw"), 0.1),
        ),
        "speed_change": ([time_gap_bin], speed_change_bin),
        "direction_change": (
            [time_gap_bin, _log_scale_bin(speed, 3)],
            _log_scale_bin(direction_change, 5),
        ),
    }


def _histogram_keys(
    name: str, conditioning_cols: list[Column], observed_col: Column
) -> Column:
    """Return the histogram ``row`` and ``cell`` as 64-bit hashes, or null if any input is null."""
    is_complete = reduce(
        and_, (col.isNotNull() for col in (*conditioning_cols, observed_col))
    )
    row_key = xxhash64(lit(name), *conditioning_cols)
    return when(
        is_complete,
        struct(row_key.alias("row"), xxhash64(row_key, observed_col).alias("cell")),
    )


def score_readings(cleaned_df: DataFrame, turbines_df: DataFrame) -> DataFrame:
    """Return each reading with its ``unusualness``, in nats, and top contributing histogram.

    A histogram contributes nothing if the reading lacks one of its inputs. If no histogram
    applies, ``main_reason`` is null.
    """
    previous_cols = {"previous": struct("event_ts", *MEASURES)}
    is_recent = micros_between("previous.event_ts", "event_ts") <= to_micros(MAX_STEP)
    readings_df = with_register_columns(
        cleaned_df.select(*KEY, *MEASURES), turbines_df, "model_code"
    )
    specs = _histogram_specs()
    binned_df = materialise_dense(
        with_running_extrema(readings_df, ["turbine_id"], max_before=previous_cols)
        .withColumn("previous", when(is_recent, F.col("previous")))
        .select(
            *KEY,
            *MEASURES,
            *(_histogram_keys(name, *spec).alias(name) for name, spec in specs.items()),
        )
    )
    row_total = F.sum("count").over(Window.partitionBy("row"))
    surprisal_df = checkpoint(
        binned_df.select(inline(array(*specs)))
        .dropna()
        .groupBy("row", "cell")
        .count()
        .select(
            "cell",
            log((row_total + SMOOTHING_PSEUDOCOUNT) / F.col("count")).alias("surprise"),
        )
    )

    scored_df = binned_df
    for name in specs:
        keyed_df = scored_df.withColumn("cell", F.col(f"{name}.cell")).drop(name)
        scored_df = skew_join(keyed_df, surprisal_df.toDF("cell", name), "cell", "left")

    contributions = (
        struct(F.col(name).alias("surprise"), lit(name).alias("view")) for name in specs
    )
    top_contribution = greatest(*contributions)
    return scored_df.select(
        *KEY,
        *MEASURES,
        sum(coalesce(name, lit(0.0)) for name in specs).alias("unusualness"),
        when(top_contribution["surprise"].isNotNull(), top_contribution["view"]).alias(
            "main_reason"
        ),
    )
