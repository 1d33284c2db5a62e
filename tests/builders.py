"""Helpers for building small test DataFrames and collecting results as plain Python values."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NAN, INF = float("nan"), float("inf")
MEASURE_FIELDS = "wind_speed double, wind_direction double, power_output_mw double"
RAW_SCHEMA = f"timestamp string, turbine_id string, {MEASURE_FIELDS}"
FEED_SCHEMA = f"{RAW_SCHEMA}, source_file string, received_at timestamp"
READINGS_SCHEMA = f"turbine_id string, event_ts timestamp, {MEASURE_FIELDS}"
MEANS_SCHEMA = "turbine_id string, period_start timestamp, period_end timestamp, avg_power_mw double"
TURBINES_SCHEMA = (
    "turbine_id string, site_id bigint, model_code string, east_m int, north_m int"
)
TICKETS_SCHEMA = (
    "ticket_id bigint, turbine_id string, ticket_type string, opened_at timestamp, "
    "closed_at timestamp"
)
CORRECTIONS_SCHEMA = (
    "correction_id bigint, turbine_id string, event_ts timestamp, change_type string, "
    f"{MEASURE_FIELDS}, issued_at timestamp"
)
CSV_HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output"


def parse_utc(text: str) -> datetime:
    """Parse an ISO-8601 string without an offset as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def at_hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after midnight UTC on Monday, 2025-06-02."""
    return parse_utc("2025-06-02") + timedelta(hours=hours)


def make_feed_row(
    turbine_id, event_hour, power=1.0, speed=8.0, received=None, file="a.csv"
) -> tuple:
    """Build a ``FEED_SCHEMA`` row. Both times are hour offsets, as in :func:`at_hour`."""
    received_at = at_hour(event_hour + 1 if received is None else received)
    return (
        at_hour(event_hour).isoformat(),
        turbine_id,
        speed,
        90.0,
        power,
        file,
        received_at,
    )


def make_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_turbines(spark: SparkSession, *turbine_ids: str) -> DataFrame:
    """Build model M turbines on site 1, always in service and with no known reporting interval."""
    ddl = (
        f"{TURBINES_SCHEMA}, report_seconds int, commissioned_on date, retired_on date"
    )
    return make_df(
        spark,
        ddl,
        [(turbine_id, 1, "M", 0, 0, None, None, None) for turbine_id in turbine_ids],
    )


def make_model_specs(spark: SparkSession) -> DataFrame:
    """Build the spec for model M, which runs from 3 to 25 m/s and reaches 2 MW at 10 m/s."""
    ddl = (
        "model_code string, rated_mw double, cut_in_speed double, cut_out_speed double, "
        "power_curve array<struct<wind_speed double, power_mw double>>"
    )
    return make_df(
        spark, ddl, [("M", 2.0, 3.0, 25.0, [(0.0, 0.0), (10.0, 2.0), (25.0, 2.0)])]
    )


def make_daily_means(spark: SparkSession, *daily_means: list[float]) -> DataFrame:
    """Build a summary from one list of means per day, for turbines T00, T01 and so on."""
    rows = [
        (f"T{i:02}", at_hour(24 * day), at_hour(24 * day + 24), float(mean))
        for day, means in enumerate(daily_means)
        for i, mean in enumerate(means)
    ]
    return make_df(spark, MEANS_SCHEMA, rows)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples. Timestamps stay timezone-aware."""
    selected_df = df.select(*columns or df.columns)
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]


def values(df: DataFrame, column: str, order_by: str = "turbine_id") -> list:
    """Collect one column as a list, sorted by ``order_by``."""
    return df.orderBy(order_by).toArrow()[column].to_pylist()


def list_data_files(folder: str | Path) -> set[str]:
    """List a folder's Parquet files recursively. Spark generates new file names on every write."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


class Stopped(Exception):
    """Simulates an application crash."""


def fail_on_nth_call(monkeypatch, target: object, name: str, n: int) -> None:
    """Patch a function so that its nth call (1-based) raises :class:`Stopped` without running."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(name)
        if len(calls) == n:
            raise Stopped(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
