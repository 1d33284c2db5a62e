"""Z-scores, and moments that can be merged without rescanning the data."""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

# Power is metered at 1 kW resolution, so a smaller standard deviation gives no meaningful score.
MIN_SPREAD = 0.001
# Differences below this come from floating-point arithmetic, not from the data.
ROUNDING_TOLERANCE = 1e-9


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to [low, high], preserving nulls."""
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def z_score(
    value: Column, mean: Column, stddev: Column, min_stddev: float = 0.0
) -> Column:
    """Return the z-score, or 0 if ``stddev`` is null, 0 or below ``min_stddev``."""
    has_valid_stddev = (stddev > 0) & (stddev >= min_stddev)
    return when(has_valid_stddev, (value - mean) / stddev).otherwise(0.0)


class Moments(NamedTuple):
    """Count, mean and sum of squared deviations from the mean for a set of values.

    All fields are zero for an empty set. Unlike raw sums of squares, this form is numerically
    stable when the values are large and close together (Chan, Golub and LeVeque, 1983).
    """

    n: Column
    mean: Column
    m2: Column

    @classmethod
    def of(cls, value: Column, window: WindowSpec | None = None) -> Moments:
        """Aggregate the non-null values of a group or window frame."""
        aggs = count(value), avg(value), var_pop(value)
        n, mean, variance = (
            aggs if window is None else (agg.over(window) for agg in aggs)
        )
        return cls(n, coalesce(mean, lit(0.0)), coalesce(variance * n, lit(0.0)))

    @classmethod
    def unpack(cls, col_name: str) -> Moments:
        """Read a struct column created by :meth:`pack`, treating null as the empty set."""
        return cls(*(coalesce(col(col_name)[field], lit(0)) for field in cls._fields))

    def pack(self) -> Column:
        """Return the moments as a single struct column."""
        return struct(
            *(column.alias(field) for field, column in zip(self._fields, self))
        )

    @classmethod
    def pool(cls, *groups: Moments) -> Moments:
        """Merge the moments of several groups."""
        n = reduce(add, (group.n for group in groups))
        mean = reduce(add, (group.n * group.mean for group in groups)) / greatest(
            n, lit(1)
        )
        m2 = reduce(
            add, (group.m2 + group.n * (group.mean - mean) ** 2 for group in groups)
        )
        return cls(n, mean, m2)

    def without(self, value: Column) -> Moments:
        """Return the moments with one value removed. Loses precision if that value dominates."""
        n = self.n - 1
        mean = self.mean + (self.mean - value) / greatest(n, lit(1))
        m2 = self.m2 - (value - self.mean) * (value - mean)
        return Moments(n, mean, greatest(m2, lit(0.0)))

    @property
    def average(self) -> Column:
        """The mean, null for the empty set."""
        return when(self.n > 0, self.mean)

    @property
    def stddev(self) -> Column:
        """The sample standard deviation, null for fewer than two values."""
        return when(self.n > 1, sqrt(self.m2 / (self.n - 1)))
