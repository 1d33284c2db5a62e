"""Score each turbine against the fleet baseline for the same period."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, stddev_samp

from rotorwatch.functions.statistics import z_score
from rotorwatch.operators.skew import join_lookup
from rotorwatch.validation import require_columns, require_positive

DEFAULT_THRESHOLD = 2.0
REPORT_ROWS = 20


def add_group_z_scores(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    mean: str,
    stddev: str,
    size: str | None = None,
    min_stddev: float = 0.0,
    join: Callable[..., DataFrame] = join_lookup,
) -> DataFrame:
    """Add ``z_score`` and group statistics in columns named by ``size``, ``mean`` and ``stddev``.

    The statistics are aggregated and joined back. A window would put a period's whole fleet in one
    task, and there are few periods to parallelise over. ``rows`` is scanned more than once.
    """
    statistics = {size: count(value_col)} if size else {}
    statistics |= {mean: avg(value_col), stddev: stddev_samp(value_col)}
    rows = rows.drop(*statistics)
    baseline = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in statistics.items())
    )
    return (
        join(rows, baseline, keys)
        .select(*rows.columns, *statistics)
        .withColumn(
            "z_score", z_score(col(value_col), col(mean), col(stddev), min_stddev)
        )
    )


def flag_anomalies(
    scored: DataFrame, threshold: float = DEFAULT_THRESHOLD, score_col: str = "z_score"
) -> DataFrame:
    """Add ``is_anomaly``, true when the absolute score is strictly greater than the threshold."""
    require_positive("threshold", threshold)
    return scored.withColumn("is_anomaly", F.abs(score_col) > threshold)


def score_fleet(
    summary: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    min_stddev: float = 0.0,
    join: Callable[..., DataFrame] = join_lookup,
) -> DataFrame:
    """Add the period's fleet mean and standard deviation, a z-score and an anomaly flag to each row.

    Turbines are weighted equally and included in their own baseline, so with n turbines no score
    can exceed (n - 1) / sqrt(n): five or fewer are never flagged at 2.0. Raise ``min_stddev`` to
    prevent false positives from rounding noise when the turbine means are nearly equal.
    """
    require_positive("threshold", threshold)
    require_columns(summary, ["period_start", "period_end", "avg_power_mw"])
    scored = add_group_z_scores(
        summary,
        ["period_start", "period_end"],
        "avg_power_mw",
        mean="fleet_avg_power_mw",
        stddev="fleet_stddev_mw",
        min_stddev=min_stddev,
        join=join,
    )
    return flag_anomalies(scored, threshold)


def summarise_fleet_baseline(scores: DataFrame) -> DataFrame:
    """Return fleet size, mean, standard deviation, and high and low anomaly counts per period."""
    return scores.groupBy("period_start").agg(
        count("*").alias("turbine_count"),
        F.sum("reading_count").alias("reading_count"),
        F.max("fleet_avg_power_mw").alias("fleet_avg_power_mw"),
        F.max("fleet_stddev_mw").alias("fleet_stddev_mw"),
        count_if(col("is_anomaly") & (col("z_score") > 0)).alias("flagged_high"),
        count_if(col("is_anomaly") & (col("z_score") < 0)).alias("flagged_low"),
    )


def get_earliest_anomalies(scores: DataFrame, limit: int = REPORT_ROWS) -> DataFrame:
    """Return the first ``limit`` anomalies by period and then turbine, for the operator's report."""
    return (
        scores.filter("is_anomaly").orderBy("period_start", "turbine_id").limit(limit)
    )
