"""Clean incoming readings using medians precomputed from historical data."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.jobs.tables import WIND_MEDIANS, READING_FIELDS
from rotorwatch.operators.cleaning import (
    impute_wind,
    has_missing_wind,
    filter_usable_readings,
    compute_wind_medians,
)
from rotorwatch.operators.ranges import reduce_in_ranges
from rotorwatch.operators.readings import RAW_COLUMNS, standardise
from rotorwatch.sources.arrivals import Arrivals
from rotorwatch.sources.sinks import as_they_lie
from rotorwatch.sources.store import Table, TableStore
from rotorwatch.streaming.runner import start_stream
from rotorwatch.streaming.unique import record_first_arrivals
from rotorwatch.workspace import materialise_dense, scratch_scope

CLEANED_ARRIVALS = Table(
    "cleaned_arrivals",
    f"{READING_FIELDS}, was_filled boolean, event_date date",
    "event_date",
)
_HISTORY_BATCH = -1


def bootstrap_from_history(history: DataFrame, store: TableStore) -> None:
    """Store exact wind medians and seed the deduplication state from raw historical readings.

    Each store is bootstrapped only once, so the medians stay the same across restarts.
    """
    if store.has_receipt("history"):
        return
    with scratch_scope():
        readings = standardise(history.select(*RAW_COLUMNS), reducer=reduce_in_ranges)
        usable_df = materialise_dense(filter_usable_readings(readings))
        store.overwrite(WIND_MEDIANS, compute_wind_medians(usable_df))
        record_first_arrivals(store, history, _HISTORY_BATCH)
    store.add_receipt("history")


def start(
    feed: Arrivals, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append first arrivals with valid power, imputing missing wind from the stored medians."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        usable_df = filter_usable_readings(
            record_first_arrivals(store, batch_df, batch_id)
        )
        cleaned_df = impute_wind(
            usable_df.withColumn("was_filled", has_missing_wind()),
            store.read(WIND_MEDIANS),
        )
        store.append(CLEANED_ARRIVALS, cleaned_df, batch_id, as_they_lie)

    return start_stream(feed, store, "cleaning", write_batch, every)
