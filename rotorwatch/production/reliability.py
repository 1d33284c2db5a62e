"""Reliability metrics: lost energy, mean time between failures and mean time to repair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    min_by,
    try_divide,
    when,
    zeroifnull,
)

from rotorwatch.functions.instants import HOUR, elapsed, floor_to_period
from rotorwatch.functions.measures import exceeds_rated_power
from rotorwatch.operators.register import with_model, with_rating
from rotorwatch.operators.service import filter_fault_tickets, split_tickets_by_period
from rotorwatch.operators.summaries import PERIOD_KEY, with_period
from rotorwatch.production.curves import with_typical_power
from rotorwatch.workspace import checkpoint

# Ticket types in order of precedence, used to attribute an hour covered by several tickets.
CAUSES = ("fault", "planned", "curtailment")


def compute_lost_energy(
    cleaned_readings: DataFrame,
    turbines: DataFrame,
    models: DataFrame,
    tickets: DataFrame,
    causes: Sequence[str] = CAUSES,
) -> DataFrame:
    """Compare energy per turbine and ``cause`` with the model's typical output in the same wind.

    Each UTC hour with a measured speed counts as a full hour at its mean power. Its cause is the
    type of an overlapping ticket, or ``no_ticket``. ``lost_mwh`` is negative for a gain.

    Readings above the model's rating (spikes, or values reported in kW) are excluded from both sums
    and from ``hour_count``; ``impossible_hours`` counts the hours that contain any.
    """
    readings = with_typical_power(cleaned_readings, turbines).drop("model_code")
    hourly_power = (
        with_rating(readings, turbines, models, "left")
        .groupBy("turbine_id", floor_to_period("event_ts", HOUR).alias("period_start"))
        .agg(
            avg(when(~exceeds_rated_power(), col("power_output_mw"))).alias("produced"),
            avg(when(~exceeds_rated_power(), col("typical_mw"))).alias("expected"),
            F.max(exceeds_rated_power()).alias("is_impossible"),
        )
    )
    relevant_tickets = tickets.filter(col("ticket_type").isin(*causes))
    precedence = array_position(lit(list(causes)), col("ticket_type"))
    hourly_causes = (
        split_tickets_by_period(
            relevant_tickets, with_period(cleaned_readings, window_hours=1), HOUR
        )
        .groupBy(*PERIOD_KEY)
        .agg(min_by("ticket_type", precedence).alias("cause"))
    )
    return (
        hourly_power.join(hourly_causes, list(PERIOD_KEY), "left")
        .fillna({"cause": "no_ticket"})
        .groupBy("turbine_id", "cause")
        .agg(
            count("produced").alias("hour_count"),
            count_if("is_impossible").alias("impossible_hours"),
            zeroifnull(F.sum("produced")).alias("produced_mwh"),
            zeroifnull(F.sum("expected")).alias("expected_mwh"),
        )
        .withColumn("lost_mwh", col("expected_mwh") - col("produced_mwh"))
    )


def compute_fault_rates(
    daily_summary: DataFrame, turbines: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Compute reported turbine-days per fault ticket and mean time to repair for each model.

    A ticket that is still open, or has a non-positive duration, counts as a fault but is excluded
    from the mean repair time.
    """
    hours_open = elapsed("opened_at", "closed_at", HOUR)
    repair_hours = when(hours_open > 0, hours_open)
    fault_totals = (
        filter_fault_tickets(tickets)
        .groupBy("turbine_id")
        .agg(
            count("*").alias("faults"),
            count(repair_hours).alias("repairs"),
            F.sum(repair_hours).alias("repair_hours"),
        )
    )
    day_counts = daily_summary.groupBy("turbine_id").agg(count("*").alias("days"))
    return (
        with_model(
            checkpoint(day_counts.join(fault_totals, "turbine_id", "full").fillna(0)),
            turbines,
        )
        .groupBy("model_code")
        .agg(
            count("*").alias("turbine_count"),
            F.sum("days").alias("reported_days"),
            F.sum("faults").alias("fault_count"),
            try_divide(F.sum("days"), F.sum("faults")).alias("days_between_faults"),
            try_divide(F.sum("repair_hours"), F.sum("repairs")).alias(
                "mean_repair_hours"
            ),
        )
    )
