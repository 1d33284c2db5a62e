"""Timestamp parsing and bucketing.

Spark's calendar functions use the session time zone. These helpers use microseconds since the
Unix epoch instead, so results are the same in every session and jobs do not have to modify
session configuration shared with the caller.
"""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_replace,
    rtrim,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    transform,
    trim,
    unix_micros,
    unix_seconds,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Regex fragments for the ISO-8601 formats that data loggers may use.
_DATE_PATTERN = r"\d\d\d\d-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_TIME_PATTERN = _HOUR_MINUTE_PATTERN + r":\d\d(?:\.\d++)?+"
_ZONE_PATTERN = r" *+(?:[+-]\d\d:?+\d\d|[+-]\d\d|[A-Z][\w/+:-]*+)"


def parse_timestamp(text: Column, time_zone: str = "UTC") -> Column:
    """Parse an ISO-8601 timestamp, assuming ``time_zone`` if it has no zone; null if invalid.

    The format is validated first because Spark's cast is too lenient: it assigns today's date to
    a time-only string, so the same file would load differently from one day to the next.
    """

    def matches(pattern: str) -> Column:
        return text.rlike(rf"^ *+{pattern} *+\z")

    def append_defaults(time_suffix: str) -> Column:
        return concat(rtrim(text), lit(f"{time_suffix} {time_zone}"))

    return (
        when(matches(_DATE_PATTERN + _TIME_PATTERN + _ZONE_PATTERN), text)
        .when(matches(_DATE_PATTERN + _TIME_PATTERN), append_defaults(""))
        .when(matches(_DATE_PATTERN + _HOUR_MINUTE_PATTERN), append_defaults(":00"))
        .when(matches(_DATE_PATTERN), append_defaults("T00:00:00"))
        .try_cast("timestamp")
    )


def parse_legacy_instant(text: Column) -> Column:
    """Parse ten-digit epoch seconds or ``dd/MM/yyyy HH:mm`` in UTC; return null otherwise."""
    trimmed = trim(text)
    dmy_pattern = r"^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z"
    return when(
        trimmed.rlike(r"^\d{10}\z"), timestamp_seconds(trimmed.try_cast("long"))
    ).when(
        trimmed.rlike(dmy_pattern),
        parse_timestamp(regexp_replace(trimmed, dmy_pattern, "$3-$2-$1 $4")),
    )


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def utc_midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time.min, timezone.utc)


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def floor_to_period(ts: Column | str, period: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(period))))


def ceil_to_period(ts: Column | str, period: timedelta) -> Column:
    """Return the first period boundary at or after the timestamp."""
    return floor_to_period(shift_timestamp(ts, period - MICROSECOND), period)


def period_starts(start: Column | str, end: Column | str, period: timedelta) -> Column:
    """Return an array of the start timestamps of all periods that overlap [start, end]."""
    step = lit(to_micros(period)).cast("long")
    boundaries = sequence(
        unix_micros(floor_to_period(start, period)), unix_micros(end), step
    )
    return transform(boundaries, lambda boundary: timestamp_micros(boundary))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of ``unit``."""
    return micros_between(start, end) / to_micros(unit)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, for exact comparisons."""
    return unix_micros(end) - unix_micros(start)


def utc_date(ts: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    epoch_days = unix_seconds(floor_to_period(ts, DAY)) / DAY.total_seconds()
    return date_from_unix_date(epoch_days.cast("int"))


def local_date(ts: Column | str, time_zone: Column | str) -> Column:
    """Return the timestamp's date in a time zone, given as a name or a column of names."""
    if isinstance(time_zone, str) and time_zone == "UTC":
        return utc_date(ts)
    return utc_date(from_utc_timestamp(ts, time_zone))
