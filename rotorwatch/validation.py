"""Argument checks that fail before any data is read or written."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise ``ValueError`` if required columns are missing, listing them in sorted order."""
    if missing := sorted(name for name in required if name not in df.columns):
        raise ValueError(f"required columns are absent: {', '.join(missing)}")


def require_positive(name: str, value: float) -> None:
    """Raise ``ValueError`` if ``value`` is zero, negative or NaN."""
    if not value > 0:
        raise ValueError(f"{name} must be above zero, got {value!r}")


def require_whole_hours(name: str, value: int) -> None:
    """Raise ``ValueError`` unless the period length is a positive integer."""
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} must be a whole number of hours, got {value!r}")
    require_positive(name, value)
