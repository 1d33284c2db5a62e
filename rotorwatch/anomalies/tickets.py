"""Evaluate daily fleet scores against service tickets.

These functions scan the input scores more than once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
)

from rotorwatch.functions.instants import (
    DAY,
    HOUR,
    elapsed,
    floor_to_period,
    to_micros,
    micros_between,
    shift_timestamp,
)
from rotorwatch.operators.service import filter_fault_tickets, split_tickets_by_period
from rotorwatch.operators.skew import join_lookup
from rotorwatch.operators.summaries import PERIOD_KEY
from rotorwatch.operators.timeline import with_running_extrema
from rotorwatch.workspace import checkpoint

CANDIDATE_THRESHOLDS = (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0)


def with_fault_label(turbine_days: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``is_faulty``, which is true if a fault ticket for the turbine overlaps the day."""
    faults = split_tickets_by_period(filter_fault_tickets(tickets), turbine_days)
    fault_labels = (
        faults.select(*PERIOD_KEY).distinct().withColumn("is_faulty", lit(True))
    )
    return turbine_days.join(fault_labels, list(PERIOD_KEY), "left").fillna(
        {"is_faulty": False}
    )


def match_anomalies_to_tickets(scores: DataFrame, tickets: DataFrame) -> DataFrame:
    """For each flagged day, count tickets of any type and the hours covered by at least one."""
    flagged = scores.filter("is_anomaly")
    intervals = checkpoint(
        split_tickets_by_period(tickets, flagged)
        .groupBy(*PERIOD_KEY, "covered_from")
        .agg(count("*").alias("tickets"), F.max("covered_until").alias("covered_until"))
    )
    intervals_with_max_end = with_running_extrema(
        intervals,
        PERIOD_KEY,
        "covered_from",
        max_before={"reached": col("covered_until")},
    )
    newly_covered_micros = micros_between(
        greatest("covered_from", "reached"), "covered_until"
    )
    coverage = intervals_with_max_end.groupBy(*PERIOD_KEY).agg(
        F.sum("tickets").alias("ticket_count"),
        (F.sum(greatest(newly_covered_micros, lit(0))) / to_micros(HOUR)).alias(
            "covered_hours"
        ),
    )
    return (
        flagged.select(*PERIOD_KEY, "z_score")
        .join(coverage, list(PERIOD_KEY), "left")
        .fillna({"ticket_count": 0, "covered_hours": 0.0})
        .withColumn("is_unexplained", col("ticket_count") == 0)
    )


def compute_detection_delays(scores: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute the delay from the opening of each fault ticket to its detection, if any.

    Detection is the end of the first overlapping day with a low flag, the earliest time the daily
    scores could have reported the fault. ``already_flagged`` means the turbine had a low flag the
    day before the ticket opened, so the detection may be unrelated to this fault.
    """
    faults = filter_fault_tickets(tickets)
    low_flags = scores.filter(col("is_anomaly") & (col("z_score") < 0))
    detections = (
        join_lookup(
            split_tickets_by_period(faults, low_flags),
            low_flags.select(*PERIOD_KEY),
            PERIOD_KEY,
        )
        .groupBy("ticket_id")
        .agg(shift_timestamp(F.min("period_start"), DAY).alias("detected_at"))
    )
    faults_with_prior_day = faults.withColumn(
        "period_start", shift_timestamp(floor_to_period("opened_at", DAY), -DAY)
    )
    flag_lookup = low_flags.select(*PERIOD_KEY, lit(True).alias("flagged"))
    faults_with_prior_flag = join_lookup(
        faults_with_prior_day, flag_lookup, PERIOD_KEY, "left"
    )
    return faults_with_prior_flag.join(detections, "ticket_id", "left").select(
        "ticket_id",
        "turbine_id",
        "opened_at",
        "detected_at",
        elapsed("opened_at", "detected_at", HOUR).alias("delay_hours"),
        col("flagged").isNotNull().alias("already_flagged"),
    )


def backtest_thresholds(
    scores: DataFrame,
    tickets: DataFrame,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each threshold in a single pass."""
    is_faulty = col("is_faulty")

    def build_metrics(threshold: float) -> Column:
        is_flagged = F.abs("z_score") > threshold
        true_positives = count_if(is_flagged & is_faulty)
        return struct(
            lit(float(threshold)).alias("threshold"),
            true_positives.alias("true_flags"),
            count_if(is_flagged & ~is_faulty).alias("false_flags"),
            count_if(~is_flagged & is_faulty).alias("missed_faults"),
            count_if(~is_flagged & ~is_faulty).alias("quiet_rows"),
            try_divide(true_positives, count_if(is_flagged)).alias("flag_precision"),
            try_divide(true_positives, count_if(is_faulty)).alias("fault_recall"),
        )

    metrics = array(*map(build_metrics, thresholds)).alias("outcomes")
    return with_fault_label(scores, tickets).agg(metrics).select(inline("outcomes"))
