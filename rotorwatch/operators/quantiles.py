"""Quantiles for groups of any size, computed by iterative histogram refinement.

Spark's exact percentile collects a group's distinct values in one task. Here one aggregation builds
a histogram per group, and the cumulative count identifies the bucket containing a quantile. Each
further pass subdivides that bucket until it holds a single value; two passes are usually enough.
No task has to hold more of a group than its histogram.

Null values are ignored, and keys must not be null.
"""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    inline,
    lit,
    log1p,
    rint,
    signum,
    struct,
    when,
)

from rotorwatch.operators.skew import join_planned, skew_join
from rotorwatch.validation import require_positive
from rotorwatch.workspace import checkpoint

MEDIAN = Fraction(1, 2)
# The value range is unknown in the first pass, so bucket width is this fraction of 1 + |value|.
INITIAL_BUCKET_WIDTH = 0.005
BUCKETS_PER_PASS = 10_000


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: Mapping[str, Fraction],
    buckets: int = BUCKETS_PER_PASS,
) -> DataFrame:
    """Return one row per group with a column per level, holding the value at rank ceil(level * n).

    ``value_count`` is n. ``buckets`` only trades histogram size against the number of passes,
    each of which scans ``rows``.
    """
    require_positive("buckets", buckets)
    values = _select_non_null_values(rows, keys, value)
    is_unresolved = col("low") < col("high")
    brackets = checkpoint(_find_initial_brackets(values, keys, levels))
    while not (unresolved := brackets.filter(is_unresolved)).isEmpty():
        refined = _refine_brackets(
            skew_join(values, unresolved, keys), keys, _sub_bucket(buckets)
        )
        brackets = checkpoint(brackets.filter(~is_unresolved).unionByName(refined))
    return _pivot_by_level(brackets, keys, levels)


def planned_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, levels: Mapping[str, Fraction]
) -> DataFrame:
    """Lazy variant of :func:`exact_quantiles`: build a three-pass plan without triggering a job.

    The last pass groups by the distinct values that remain, within a millionth of the range.
    """
    values = _select_non_null_values(rows, keys, value)
    brackets = _find_initial_brackets(values, keys, levels)
    for bucket in (_sub_bucket(BUCKETS_PER_PASS), col("value")):
        brackets = _refine_brackets(join_planned(values, brackets, keys), keys, bucket)
    return _pivot_by_level(brackets, keys, levels)


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Return the lower median of each group in the column ``output_col``."""
    return exact_quantiles(rows, keys, value, {output_col: MEDIAN}).drop("value_count")


def approx_quantile(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    output_col: str,
    level: Fraction = MEDIAN,
) -> DataFrame:
    """Return each group's ``value_count`` and quantile, to within an initial bucket, in one scan.

    Unlike a quantile sketch, the result does not depend on how the rows are partitioned, so a model
    trained on it is reproducible.
    """
    brackets = _find_initial_brackets(
        _select_non_null_values(rows, keys, value), keys, {output_col: level}
    )
    rank_fraction = (col("rank") - 0.5) / col("size")
    estimate = col("low") + rank_fraction * (col("high") - col("low"))
    return brackets.select(*keys, "value_count", estimate.alias(output_col))


def _select_non_null_values(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    return rows.filter(col(value).isNotNull()).select(*keys, col(value).alias("value"))


def _find_initial_brackets(
    values: DataFrame, keys: Sequence[str], levels: Mapping[str, Fraction]
) -> DataFrame:
    """For each group and ``level``, find the quantile's bucket and its ``rank`` within it."""

    def build_target_rank(name: str, level: Fraction) -> Column:
        ceil_numerator = col("value_count") * level.numerator + (level.denominator - 1)
        rank = call_function("div", ceil_numerator, lit(level.denominator))
        return struct(lit(name).alias("level"), rank.alias("rank"))

    bucket = rint(signum("value") * log1p(F.abs("value")) / INITIAL_BUCKET_WIDTH)
    return _find_bucket_at_rank(
        _build_histogram(values, keys, bucket)
        .withColumn("value_count", F.sum("size").over(Window.partitionBy(*keys)))
        .select(
            "*", inline(array(*(build_target_rank(*item) for item in levels.items())))
        )
    )


def _sub_bucket(buckets: int) -> Column:
    bucket_index = rint(
        (col("value") - col("low")) / (col("high") - col("low")) * buckets
    )
    should_split = (col("size") > buckets) & (col("low") < col("high"))
    return when(should_split, bucket_index).otherwise(col("value"))


def _refine_brackets(
    bracketed_values: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    in_range = bracketed_values.filter(col("value").between(col("low"), col("high")))
    return _find_bucket_at_rank(
        _build_histogram(in_range, [*keys, "value_count", "level", "rank"], bucket)
    )


def _pivot_by_level(
    brackets: DataFrame, keys: Sequence[str], levels: Iterable[str]
) -> DataFrame:
    quantile_exprs = (
        F.min(when(col("level") == name, col("low"))).alias(name) for name in levels
    )
    return brackets.groupBy(*keys, "value_count").agg(*quantile_exprs)


def _build_histogram(
    values: DataFrame, group_keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Return each bucket's ``size``, ``low`` and ``high`` value, and the row count ``below`` it."""
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*group_keys).orderBy("low")
    )
    return (
        values.groupBy(*group_keys, bucket.alias("bucket"))
        .agg(
            count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .select(
            *group_keys,
            "size",
            "low",
            "high",
            (cumulative_count - col("size")).alias("below"),
        )
    )


def _find_bucket_at_rank(histogram: DataFrame) -> DataFrame:
    bucket_ranks = histogram.withColumn("rank", col("rank") - col("below")).drop(
        "below"
    )
    return bucket_ranks.filter(col("rank").between(1, col("size")))
