"""Quarantine table that stores rejected rows exactly as received so they can be replayed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    trim,
    when,
)

from rotorwatch.jobs.tables import READINGS
from rotorwatch.operators.readings import (
    KEY,
    dedup_priority,
    has_id,
    has_valid_key,
    has_time,
    with_event_date,
)
from rotorwatch.operators.skew import join_lookup, split_by_bloom_filter
from rotorwatch.quality.rejections import find_rejected_rows
from rotorwatch.sources.dataset import FEED_SCHEMA
from rotorwatch.sources.sinks import as_they_lie
from rotorwatch.sources.store import Change, Table, TableStore, collect_distinct_dates
from rotorwatch.workspace import materialise, scratch_scope

QUARANTINE = Table("quarantine", f"{FEED_SCHEMA}, reason string", "reason")
_REPLAYABLE_REASONS = ["bad_time"]


@scratch_scope()
def store_rejected(store: TableStore, raw: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with the rows cleaning drops from ``raw`` and return them."""
    return _to_cleaned_column_names(
        store.overwrite(QUARANTINE, _to_raw_column_names(find_rejected_rows(raw)))
    )


def replay_bad_timestamps(
    store: TableStore, parse_ts: Callable[[Column], Column]
) -> DataFrame:
    """Reparse quarantined timestamps with ``parse_ts`` and move recovered rows to ``READINGS``.

    Returns every attempted row with its ``raw_id``, key and ``outcome``: ``bad_time`` (still
    invalid), ``blank_id``, ``already_stored``, ``duplicate`` (of a preferred replayed row) or
    ``restored``. Both tables change in one rewrite, so an interruption cannot lose or duplicate rows.
    """
    parsed_df = materialise(
        with_event_date(
            _to_cleaned_column_names(
                store.read(QUARANTINE, _REPLAYABLE_REASONS)
            ).withColumns(
                {
                    "raw_id": col("turbine_id"),
                    "turbine_id": trim("turbine_id"),
                    "event_ts": parse_ts(col("timestamp")),
                    "row_id": monotonically_increasing_id(),
                }
            )
        )
    )
    outcomes_df = materialise(_with_replay_outcome(parsed_df, store))
    is_restored = col("outcome") == "restored"
    restored_df = outcomes_df.filter(is_restored).withColumnRenamed(
        "received_at", "first_received"
    )
    if dates := collect_distinct_dates(restored_df, "event_date"):
        inserts_df = restored_df.select(READINGS.columns).hint(
            "rebalance", "event_date"
        )
        readings_df = store.read(READINGS, dates).union(inserts_df)
        remaining_df = outcomes_df.filter(~is_restored).withColumn(
            "turbine_id", col("raw_id")
        )
        store.rewrite(
            Change(READINGS, readings_df, dates, as_they_lie),
            Change(QUARANTINE, _to_raw_column_names(remaining_df), _REPLAYABLE_REASONS),
        )
    return outcomes_df


def _with_replay_outcome(df: DataFrame, store: TableStore) -> DataFrame:
    keyed_df = df.filter(has_valid_key())
    existing_df, _ = split_by_bloom_filter(
        store.read(READINGS, collect_distinct_dates(keyed_df, "event_date")),
        keyed_df,
        KEY,
    )
    dedup_order = struct(dedup_priority(), "received_at", "timestamp", "raw_id")
    key_lookup_df = (
        keyed_df.groupBy(*KEY)
        .agg(min_by("row_id", dedup_order).alias("preferred"))
        .join(existing_df.select(*KEY, lit(True).alias("is_stored")), list(KEY), "left")
    )
    outcome = (
        when(~has_time(), "bad_time")
        .when(~has_id(), "blank_id")
        .when(col("is_stored"), "already_stored")
        .when(col("row_id") != col("preferred"), "duplicate")
        .otherwise("restored")
    )
    return join_lookup(df, key_lookup_df, KEY, "left").select(
        *df.columns, outcome.alias("outcome")
    )


def _to_raw_column_names(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("power_output_mw", "power_output")


def _to_cleaned_column_names(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("power_output", "power_output_mw")
