"""Threshold and band predicates used by the built-in classifiers.

Both treat null as zero, use strict inequalities and never match NaN. They are written as plain column comparisons so
that they can be pushed down to Parquet statistics, and they never evaluate to null.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when

# The normal temperature band in degrees Celsius, and the alert threshold for high temperature or humidity.
DEFAULT_BAND_LOW = 20.0
DEFAULT_BAND_HIGH = 25.0
DEFAULT_THRESHOLD = 25.0

# A computed value within this tolerance of a limit is treated as equal to it.
ROUNDING_TOLERANCE = 1e-9


def above(value: Column, limit: float = DEFAULT_THRESHOLD) -> Column:
    return _above_or_nan(value, limit) & ~isnan(value)


def _above_or_nan(value: Column, limit: float) -> Column:
    """Match NaN and values above `limit`. Parquet has no NaN filter, so exclude NaN outside any `or` for pushdown."""
    return (
        value.isNull() | (value > limit)
        if limit < 0
        else value.isNotNull() & (value > limit)
    )


def below(value: Column, limit: float) -> Column:
    return (
        value.isNull() | (value < limit)
        if limit > 0
        else value.isNotNull() & (value < limit)
    )


@dataclass(frozen=True)
class Band:
    """The inclusive range of normal readings."""

    low: float = DEFAULT_BAND_LOW
    high: float = DEFAULT_BAND_HIGH

    def __post_init__(self) -> None:
        if not self.low <= self.high:
            raise ValueError(
                f"the low limit {self.low} must not exceed the high limit {self.high}"
            )

    def alerts(self, value: Column) -> Column:
        return (below(value, self.low) | _above_or_nan(value, self.high)) & ~isnan(
            value
        )

    def level(self, value: Column) -> Column:
        return when(self.alerts(value), "CRITICAL").otherwise("OK")

    def widened(self, margin: float) -> "Band":
        return Band(self.low - margin, self.high + margin)


NORMAL_BAND = Band()
