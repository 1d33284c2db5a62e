"""Table definitions shared across jobs."""

from rotorwatch.operators.readings import KEY
from rotorwatch.sources.store import Table

READING_FIELDS = (
    "turbine_id string, event_ts timestamp, wind_speed double, wind_direction double, "
    "power_output_mw double"
)
SUMMARY_FIELDS = (
    "turbine_id string, period_start timestamp, period_end timestamp, min_power_mw double, "
    "max_power_mw double, avg_power_mw double, power_stddev_mw double, reading_count bigint, "
    "period_date date"
)
SCORE_FIELDS = "fleet_avg_power_mw double, fleet_stddev_mw double, z_score double"

# Sorting by turbine improves compression and partial aggregation before the shuffle.
CLEANED = Table(
    "cleaned_measurements", f"{READING_FIELDS}, event_date date", "event_date", KEY
)
SUMMARY = Table("turbine_summary", SUMMARY_FIELDS, "period_date")
ANOMALIES = Table(
    "turbine_anomalies",
    f"{SUMMARY_FIELDS}, {SCORE_FIELDS}, is_anomaly boolean",
    "period_date",
)

READINGS = Table(
    "unique_readings",
    f"{READING_FIELDS}, source_file string, first_received timestamp, event_date date",
    "event_date",
)
_WIND_COUNT_FIELDS = "speed_count bigint, direction_count bigint"
# Daily summaries of all turbines, so one can be added to past periods without rescanning readings.
PROVISIONAL_SUMMARY = Table(
    "provisional_summary", f"{SUMMARY_FIELDS}, {_WIND_COUNT_FIELDS}", "period_date"
)
WIND_TOTALS = Table(
    "wind_totals",
    f"turbine_id string, {_WIND_COUNT_FIELDS}, first_date date, last_date date",
)
WIND_MEDIANS = Table(
    "wind_medians", "turbine_id string, median_speed double, median_direction double"
)
HOURLY_POWER = Table(
    "hourly_power",
    "turbine_id string, start_ts timestamp, reading_count bigint, min_power_mw double, "
    "max_power_mw double, avg_power_mw double, event_date date",
    "event_date",
)
# Dates whose deduplicated readings were purged, with the reading count for each.
SEALED_DATES = Table(
    "sealed_dates", "reading_count bigint, event_date date", "event_date"
)

# Auxiliary tables written by the maintenance jobs. A full load invalidates all of them.
MAINTENANCE_TABLES = (
    WIND_TOTALS,
    PROVISIONAL_SUMMARY,
    READINGS,
    WIND_MEDIANS,
    HOURLY_POWER,
    SEALED_DATES,
)
