"""Finiteness checks for doubles. Spark orders NaN above every number, but a NaN reading must fail all comparisons."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_max, col, when


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def finite(name: str) -> Column:
    """Replace the column's non-finite values with null so that aggregates skip them."""
    return when(is_finite(name), col(name))


def all_finite(values: Column | str) -> Column:
    """Check that an array of doubles contains no null, NaN or infinite values. The result is never null."""
    # `array_contains` returns null instead of false when the value is not found and the array contains a null.
    return (
        (array_max(values) < math.inf) & ~array_contains(values, -math.inf)
    ).eqNullSafe(True)
