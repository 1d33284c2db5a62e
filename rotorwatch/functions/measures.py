"""Physical range checks for power, wind speed and wind direction. Predicates never return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, pmod, when

MAX_WIND_SPEED = 75.0
FULL_CIRCLE = 360.0
SPEED_BIN_WIDTH = 0.5
# A turbine may briefly exceed its rated power, but not by more than this factor.
MAX_LOAD_RATIO = 1.1
# The circular mean is undefined when the mean resultant length is below this value.
MIN_STEADINESS = 1e-6


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that the value is not null, infinite or NaN (which Spark orders above infinity)."""
    return _column(value).isNotNull() & (F.abs(value) < float("inf"))


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), _column(value))


def is_valid_power(power: Column | str = "power_output_mw") -> Column:
    """Check that power is finite and non-negative. No upper bound applies, as it varies by model."""
    return is_finite(power) & (_column(power) >= 0)


def is_valid_speed(speed: Column | str = "wind_speed") -> Column:
    """Check that wind speed is within [0, 75] m/s."""
    return _column(speed).isNotNull() & _column(speed).between(0, MAX_WIND_SPEED)


def is_valid_direction(direction: Column | str = "wind_direction") -> Column:
    """Check that wind direction is within [0, 360) degrees; 360 is a sensor fault, not north."""
    degrees = _column(direction)
    return degrees.isNotNull() & (degrees >= 0) & (degrees < FULL_CIRCLE)


def angle_between(start: Column, end: Column) -> Column:
    """Return the shortest signed angle from start to end, in [-180, 180) degrees clockwise."""
    return pmod(end - start + FULL_CIRCLE / 2, lit(FULL_CIRCLE)) - FULL_CIRCLE / 2


def speed_bin(speed: Column | str = "wind_speed") -> Column:
    """Return the lower edge of the 0.5 m/s bin containing the wind speed."""
    return floor(_column(speed) / SPEED_BIN_WIDTH) * SPEED_BIN_WIDTH


def exceeds_rated_power() -> Column:
    """Check whether power exceeds ``MAX_LOAD_RATIO`` times ``rated_mw``; false if either is null."""
    ratio = col("power_output_mw") / col("rated_mw")
    return coalesce(ratio > MAX_LOAD_RATIO, lit(False))
