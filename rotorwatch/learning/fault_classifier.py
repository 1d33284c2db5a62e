"""Classify faulty turbine-days using historical fault tickets as labels.

Features compare each day's readings with the power baseline and with the turbine's own history,
to distinguish persistent underperformance from a new fault.
"""

from datetime import datetime
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    sqrt,
    transform,
    when,
)

from rotorwatch.anomalies.tickets import with_fault_label
from rotorwatch.learning.power_baseline import fit_baseline, with_expected_power
from rotorwatch.operators.summaries import PERIOD_KEY, with_period
from rotorwatch.workspace import checkpoint

# Below this expected power, the actual-to-expected ratio is mostly noise.
MIN_EXPECTED_MW = 0.1
# Bin edges for the actual-to-expected ratio. Each bin's share of a day's readings is a feature.
RATIO_BANDS = (0.0, 0.3, 0.45, 0.6, 0.75, 0.9)
MAX_RATIO = 1.2
HISTORY_DAYS = 14


def build_daily_features(
    cleaned_df: DataFrame, turbines_df: DataFrame, baseline_df: DataFrame
) -> DataFrame:
    """Build one ``features`` vector per turbine and day, using no data from later days."""
    has_min_expected = col("expected_mw") >= MIN_EXPECTED_MW
    uncapped_ratio = col("power_output_mw") / col("expected_mw")
    ratio = when(has_min_expected, least(uncapped_ratio, lit(MAX_RATIO)))
    bands = [
        ratio == 0,
        *((low < ratio) & (ratio <= high) for low, high in pairwise(RATIO_BANDS)),
    ]
    daily_df = (
        with_period(with_expected_power(cleaned_df, turbines_df, baseline_df))
        .groupBy(*PERIOD_KEY, "period_end")
        .agg(
            count("*").alias("reading_count"),
            coalesce(avg(ratio), lit(1.0)).alias("ratio"),
            array(*(count_if(band) / count("*") for band in bands)).alias(
                "band_shares"
            ),
        )
    )

    turbine_window = Window.partitionBy("turbine_id").orderBy("period_start")
    rolling_window = turbine_window.rowsBetween(-HISTORY_DAYS, 0)
    drop_from_mean = avg("ratio").over(rolling_window) - col("ratio")
    history_features = array(
        "ratio",
        lag("ratio", default=1.0).over(turbine_window),
        F.max("ratio").over(rolling_window),
        drop_from_mean,
        sqrt(greatest(drop_from_mean, lit(0.0))),
        col("reading_count") / F.max("reading_count").over(rolling_window),
    )
    # Square roots let a linear model separate whether a condition occurred from how long it lasted.
    sqrt_shares = transform("band_shares", lambda share: sqrt(share))
    features = concat("band_shares", sqrt_shares, "history")
    return daily_df.withColumn("history", history_features).select(
        *PERIOD_KEY, "period_end", array_to_vector(features).alias("features")
    )


def score_fault_days(
    cleaned_df: DataFrame,
    turbines_df: DataFrame,
    tickets_df: DataFrame,
    train_before: datetime,
) -> DataFrame:
    """Train on days before ``train_before`` and predict fault probability for the rest."""
    baseline_df = checkpoint(
        fit_baseline(cleaned_df.filter(col("event_ts") < train_before), turbines_df)
    )
    features_df = checkpoint(build_daily_features(cleaned_df, turbines_df, baseline_df))
    labelled_df = checkpoint(with_fault_label(features_df, tickets_df))
    is_training = col("period_start") < train_before
    train_df = labelled_df.filter(is_training).withColumn(
        "label", col("is_faulty").cast("double")
    )
    test_df = labelled_df.filter(~is_training)

    fault_rate = train_df.agg(avg("label")).first()[0] or 0.0
    if fault_rate in (0.0, 1.0):
        return test_df.select(
            *PERIOD_KEY, "is_faulty", lit(fault_rate).alias("fault_score")
        )
    model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(train_df)
    return model.transform(test_df).select(
        *PERIOD_KEY,
        "is_faulty",
        vector_to_array(col("probability"))[1].alias("fault_score")
    )
