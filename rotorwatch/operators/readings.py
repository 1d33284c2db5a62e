"""Parse and deduplicate raw rows into standardised readings, one per turbine and timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    isnan,
    row_number,
    shiftright,
    struct,
    trim,
    unix_micros,
    when,
    xxhash64,
)

from rotorwatch.functions.evaluation import evaluate_once
from rotorwatch.functions.instants import local_date, parse_timestamp, utc_date
from rotorwatch.functions.measures import finite_or_null
from rotorwatch.functions.names import unique_column_name
from rotorwatch.operators.ranges import Reducer
from rotorwatch.validation import require_columns

KEY = ("turbine_id", "event_ts")
DATED_KEY = ("event_date", *KEY)
MEASURES = ("wind_speed", "wind_direction", "power_output_mw")
RAW_COLUMNS = ("timestamp", "turbine_id", *MEASURES)


def with_keys(raw: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Parse ``timestamp`` into ``event_ts`` and trim spaces from the id, keeping every row."""
    require_columns(raw, RAW_COLUMNS)
    parsed_ts = evaluate_once(parse_timestamp(col("timestamp"), time_zone))
    return raw.withColumn("turbine_id", trim("turbine_id")).withColumn(
        "event_ts", parsed_ts
    )


def has_time() -> Column:
    """True if the row's timestamp was parsed successfully."""
    return col("event_ts").isNotNull()


def has_id() -> Column:
    """True if the row's trimmed id is neither null nor empty."""
    return col("turbine_id").isNotNull() & (col("turbine_id") != "")


def has_valid_key() -> Column:
    """True if the row has both a turbine id and a valid timestamp."""
    return has_time() & has_id()


def parse_keyed_rows(raw: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return the rows with a turbine id and a valid timestamp, including duplicates."""
    return with_keys(raw, time_zone).filter(has_valid_key()).drop("timestamp")


def _tiebreak_columns() -> list[Column]:
    return [finite_or_null("power_output_mw"), col("wind_speed"), col("wind_direction")]


def sortable_key() -> list[Column | str]:
    """Return the key with a numeric prefix that sorts cheaply and keeps a turbine's rows together.

    Spark sorts by the first eight bytes of the first column and compares full rows only on a tie.
    Serial numbers usually share those bytes.
    """
    prefix = shiftright(xxhash64("turbine_id"), 1) + unix_micros("event_ts")
    return [prefix, *KEY]


def duplicate_row_number(
    readings: DataFrame, *extra_keys: Column | str, prefer: Sequence[Column] = ()
) -> Column:
    """Return the 1-based row number among duplicates that share a key and ``extra_keys``."""
    sort_order = [
        *prefer,
        *(measure.desc_nulls_last() for measure in _tiebreak_columns()),
    ]
    if "source_file" in readings.columns:
        sort_order.append(asc("source_file"))
    return row_number().over(
        Window.partitionBy(*sortable_key(), *extra_keys).orderBy(*sort_order)
    )


def deduplicate_readings(
    readings: DataFrame, prefer: Sequence[Column] = (), reducer: Reducer | None = None
) -> DataFrame:
    """Keep one row per key, chosen independently of input order.

    Duplicates are ranked by ``prefer``, then by highest finite power, so that a corrupt
    retransmission cannot replace a valid reading. Ties are broken by highest speed, highest
    direction and, if the column exists, lowest ``source_file``. Spark also applies the window group
    limit before the shuffle, so even a heavily duplicated reading shuffles one row per task.

    With a ``reducer`` from :mod:`rotorwatch.operators.ranges`, the same rows are range-partitioned
    by date and turbine, so they can be written or aggregated without another shuffle.
    """
    row_number_col = unique_column_name("place", readings)
    date_col = unique_column_name("day", readings)

    def deduplicate(rows: DataFrame, *extra_keys: str) -> DataFrame:
        ranked = rows.withColumn(
            row_number_col, duplicate_row_number(rows, *extra_keys, prefer=prefer)
        )
        return ranked.filter(col(row_number_col) == 1).drop(row_number_col)

    if reducer is None:
        return deduplicate(readings)
    dated_readings = readings.withColumn(date_col, utc_date("event_ts"))
    return reducer(
        dated_readings, [date_col, *KEY], lambda rows: deduplicate(rows, date_col)
    ).drop(date_col)


def dedup_priority() -> Column:
    """Return the sort order of :func:`deduplicate_readings` as a struct for ``min_by``."""

    def descending_sort_key(measure: Column) -> Column:
        return when(measure.isNull(), float("nan")).when(~isnan(measure), -measure)

    return struct(*map(descending_sort_key, _tiebreak_columns()), "source_file")


def standardise(
    raw: DataFrame, time_zone: str = "UTC", reducer: Reducer | None = None
) -> DataFrame:
    """Deduplicate by trimmed id and parsed timestamp. Measures and extra columns are unchanged."""
    return deduplicate_readings(parse_keyed_rows(raw, time_zone), reducer=reducer)


def with_event_date(readings: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add ``event_date``, the partition column of the readings tables."""
    return readings.withColumn("event_date", local_date("event_ts", time_zone))
