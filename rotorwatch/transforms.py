"""The four pipeline steps as lazy DataFrame transforms: standardise, clean, summarise and score.

Each only extends the query plan. None reads data, triggers a Spark job, writes files, needs a
scratch directory or changes configuration, and the results match those of the jobs. The trade-off
is that an action may scan its input several times, and skew is left to adaptive query execution.
The jobs use the versions in :mod:`rotorwatch.operators`, which materialise reused results.
"""

from pyspark.sql import DataFrame

from rotorwatch.operators import cleaning, scoring
from rotorwatch.operators.quantiles import planned_quantiles
from rotorwatch.operators.ranges import reduce_planned
from rotorwatch.operators.readings import MEASURES
from rotorwatch.operators.readings import standardise as standardise_with
from rotorwatch.operators.skew import join_planned
from rotorwatch.operators.summaries import summarise
from rotorwatch.validation import require_columns

__all__ = ["standardise", "clean", "summarise", "score_fleet"]


def standardise(raw_df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Deduplicate by trimmed ID and parsed timestamp. Measures and extra columns are unchanged."""
    return standardise_with(raw_df, time_zone, reduce_planned)


def clean(readings: DataFrame) -> DataFrame:
    """Keep rows with valid power, and impute invalid wind values with the turbine's exact median.

    Other columns pass through. Spark prunes the medians if no wind column is used downstream.
    """
    require_columns(readings, ["turbine_id", *MEASURES])
    usable_df = cleaning.filter_usable_readings(readings)
    wind_counts = usable_df.groupBy("turbine_id").agg(*cleaning.wind_count_aggregates())
    imputable_df = join_planned(
        usable_df,
        cleaning.find_turbines_without_wind(wind_counts),
        "turbine_id",
        "left_anti",
    )
    medians = cleaning.compute_histogram_wind_medians(usable_df, planned_quantiles)
    return cleaning.with_medians_filled(imputable_df, medians, join_planned, "left")


def score_fleet(
    summary: DataFrame,
    threshold: float = scoring.DEFAULT_THRESHOLD,
    min_stddev: float = 0.0,
) -> DataFrame:
    """Add the fleet mean and standard deviation per period, plus z-scores and anomaly flags."""
    return scoring.score_fleet(summary, threshold, min_stddev, join_planned)
