"""Clean standardised turbine readings.

Power is never imputed: readings with invalid power are dropped. Invalid wind values are imputed
with the turbine's median. If a turbine is missing either median, all its readings are dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    least,
    shiftright,
    sort_array,
    struct,
    when,
)

from rotorwatch.functions.measures import (
    is_valid_direction,
    is_valid_power,
    is_valid_speed,
)
from rotorwatch.functions.names import quoted, unique_column_name
from rotorwatch.operators.quantiles import MEDIAN, exact_quantiles
from rotorwatch.operators.skew import find_hot_keys, join_lookup
from rotorwatch.workspace import materialise_dense


def nullify_invalid_wind(readings: DataFrame) -> DataFrame:
    """Set wind values outside their physical range to null."""
    return readings.withColumns(
        {
            "wind_speed": when(is_valid_speed(), col("wind_speed")),
            "wind_direction": when(is_valid_direction(), col("wind_direction")),
        }
    )


def filter_usable_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with valid power and set their invalid wind values to null."""
    return nullify_invalid_wind(readings.filter(is_valid_power()))


def has_missing_wind() -> Column:
    """Return a predicate for usable readings that need at least one wind value imputed."""
    return col("wind_speed").isNull() | col("wind_direction").isNull()


def wind_count_aggregates() -> list[Column]:
    """Return aggregates that count the non-null wind speeds and directions in usable readings."""
    return [
        count("wind_speed").alias("speed_count"),
        count("wind_direction").alias("direction_count"),
    ]


def find_turbines_without_wind(counts: DataFrame) -> DataFrame:
    """Return the ids of turbines with no valid wind speed or no valid wind direction.

    ``counts`` holds partial counts from :func:`wind_count_aggregates`.
    """
    min_count = least(F.sum("speed_count"), F.sum("direction_count"))
    totals = counts.groupBy("turbine_id").agg(min_count.alias("fewest"))
    return totals.filter(col("fewest") == 0).select("turbine_id")


def drop_turbines_without_wind(aggregated: DataFrame) -> DataFrame:
    """Drop the aggregated rows of turbines with no valid wind speed or no valid wind direction.

    Expects a few rows per turbine with the :func:`wind_count_aggregates` columns. A report that
    aggregates once can include these counts and avoid materialising the readings.
    """
    window = Window.partitionBy("turbine_id")
    min_count = least(
        F.sum("speed_count").over(window), F.sum("direction_count").over(window)
    )
    flagged = aggregated.withColumn("has_wind", min_count > 0)
    return flagged.filter("has_wind").drop("has_wind", "speed_count", "direction_count")


def aggregate_cleaned(
    usable: DataFrame, keys: Sequence[Column], *aggregates: Column
) -> DataFrame:
    """Aggregate the usable readings that cleaning keeps, by turbine and ``keys``, in one pass."""
    aggregated = usable.groupBy("turbine_id", *keys).agg(
        *aggregates, *wind_count_aggregates()
    )
    return drop_turbines_without_wind(aggregated)


def compute_wind_medians(usable: DataFrame) -> DataFrame:
    """Compute the exact lower median wind speed and direction for each turbine that has both.

    A turbine's values are sorted in one task if they fit. Otherwise,
    :func:`compute_histogram_wind_medians` computes identical medians while keeping the values
    distributed. ``usable`` is scanned more than once.
    """
    hot_keys = find_hot_keys(usable, ["turbine_id"])
    if hot_keys.isEmpty():
        return _compute_medians_in_memory(usable)
    in_memory_medians = _compute_medians_in_memory(
        usable.join(hot_keys, "turbine_id", "left_anti")
    )
    return in_memory_medians.unionByName(
        compute_histogram_wind_medians(usable.join(hot_keys, "turbine_id", "left_semi"))
    )


def _compute_medians_in_memory(usable: DataFrame) -> DataFrame:
    def lower_median(sensor: str) -> Column:
        median_index = shiftright(count(sensor) - 1, 1).cast("int")
        return get(sort_array(collect_list(sensor)), median_index)

    return (
        usable.groupBy("turbine_id")
        .agg(
            *wind_count_aggregates(),
            lower_median("wind_speed").alias("median_speed"),
            lower_median("wind_direction").alias("median_direction"),
        )
        .dropna()
    )


def compute_histogram_wind_medians(
    usable: DataFrame, quantile_fn: Callable[..., DataFrame] = exact_quantiles
) -> DataFrame:
    """Compute the result of :func:`compute_wind_medians` from histograms, for any history size."""
    values = usable.unpivot(
        "turbine_id", ["wind_speed", "wind_direction"], "sensor", "value"
    )

    def sensor_statistic(sensor: str, statistic: str) -> Column:
        return F.max(when(col("sensor") == sensor, col(statistic)))

    return (
        quantile_fn(values, ["turbine_id", "sensor"], "value", {"median": MEDIAN})
        .groupBy("turbine_id")
        .agg(
            sensor_statistic("wind_speed", "value_count").alias("speed_count"),
            sensor_statistic("wind_direction", "value_count").alias("direction_count"),
            sensor_statistic("wind_speed", "median").alias("median_speed"),
            sensor_statistic("wind_direction", "median").alias("median_direction"),
        )
        .dropna()
    )


def with_medians_filled(
    usable: DataFrame, medians: DataFrame, join_fn: Callable[..., DataFrame], how: str
) -> DataFrame:
    """Fill null wind values from ``medians``, joined using ``join_fn`` with join type ``how``."""
    medians_col = unique_column_name("medians", usable)
    packed = medians.select(
        "turbine_id", struct("median_speed", "median_direction").alias(medians_col)
    )
    fill_exprs = {
        "wind_speed": coalesce("wind_speed", f"{medians_col}.median_speed"),
        "wind_direction": coalesce("wind_direction", f"{medians_col}.median_direction"),
    }
    filled = join_fn(usable, packed, "turbine_id", how).withColumns(fill_exprs)
    return filled.select(*map(quoted, usable.columns))


def impute_wind(usable: DataFrame, medians: DataFrame) -> DataFrame:
    """Fill null wind values from ``medians``, and drop the readings that cannot be filled.

    Complete readings (the vast majority) bypass the join, so they are not shuffled even when the
    medians table is too large to broadcast.
    """
    imputed = with_medians_filled(
        usable.filter(has_missing_wind()), medians, join_lookup, "inner"
    )
    return usable.filter(~has_missing_wind()).union(imputed)


def clean(readings: DataFrame) -> DataFrame:
    """Drop readings with invalid power and impute invalid wind values with the turbine's median.

    The input is read once into a scratch table. ``rotorwatch.transforms.clean`` avoids this copy.
    """
    usable = materialise_dense(filter_usable_readings(readings))
    return impute_wind(usable, compute_wind_medians(usable))


def clean_unfilled(readings: DataFrame) -> DataFrame:
    """Return the same rows as :func:`clean`, with nulls in place of imputed medians.

    Use this as the input to analyses, so they cannot mistake imputed values for measurements and
    avoid the cost of computing medians. The result is cheap to scan repeatedly.
    """
    usable = materialise_dense(filter_usable_readings(readings))
    counts = usable.groupBy("turbine_id").agg(*wind_count_aggregates())
    return join_lookup(
        usable, find_turbines_without_wind(counts), "turbine_id", "left_anti"
    )
