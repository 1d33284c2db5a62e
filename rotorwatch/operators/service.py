"""Match service tickets to time periods.

A ticket covers [opened_at, closed_at), with no upper bound while it is open. Its turbine id is
entered manually, so surrounding spaces are trimmed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, trim, when

from rotorwatch.functions.instants import (
    DAY,
    MICROSECOND,
    floor_to_period,
    period_starts,
    shift_timestamp,
)
from rotorwatch.operators.skew import join_lookup
from rotorwatch.operators.summaries import PERIOD_KEY

PERIODS_PER_BLOCK = 24


def _normalise_tickets(tickets: DataFrame) -> DataFrame:
    turbine_id = trim("turbine_id").alias("turbine_id")
    return tickets.select(
        "ticket_id", turbine_id, "ticket_type", "opened_at", "closed_at"
    )


def filter_fault_tickets(tickets: DataFrame) -> DataFrame:
    """Return the tickets of type ``fault``, with ids trimmed and remarks dropped."""
    return _normalise_tickets(tickets.filter(col("ticket_type") == "fault"))


def split_tickets_by_period(
    tickets: DataFrame, periods: DataFrame, period_length: timedelta = DAY
) -> DataFrame:
    """Split each ticket into one row per period, with ``covered_from`` and ``covered_until``.

    This turns an overlap test into an equi-join. Tickets are first clipped to the span of their
    turbine's ``periods`` within each block of ``PERIODS_PER_BLOCK``. This bounds open tickets, and
    a reading timestamped years ahead adds only one block rather than every period up to it.
    """
    block = floor_to_period("period_start", PERIODS_PER_BLOCK * period_length).alias(
        "block"
    )
    spans = periods.groupBy("turbine_id", block).agg(
        F.min("period_start").alias("first"), F.max("period_end").alias("last")
    )
    start = greatest("opened_at", "first")
    end = least("closed_at", "last")
    starts = when(
        start < end,
        period_starts(start, shift_timestamp(end, -MICROSECOND), period_length),
    )
    return (
        join_lookup(_normalise_tickets(tickets), spans, "turbine_id")
        .withColumn("period_start", explode(starts))
        .select(
            "ticket_id",
            "ticket_type",
            *PERIOD_KEY,
            greatest(start, "period_start").alias("covered_from"),
            least(end, shift_timestamp("period_start", period_length)).alias(
                "covered_until"
            ),
        )
    )
