"""Duration parsing and epoch-aligned time arithmetic, independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, timestamp_micros, unix_micros

MICROS_PER_SECOND = 1_000_000

# Microseconds per duration unit.
_MICROS_PER_UNIT = {
    "us": 1,
    "ms": 1_000,
    "s": MICROS_PER_SECOND,
    "m": 60 * MICROS_PER_SECOND,
    "h": 3_600 * MICROS_PER_SECOND,
    "d": 86_400 * MICROS_PER_SECOND,
}
_DURATION_TERM_PATTERN = rf"(\d+)({'|'.join(_MICROS_PER_UNIT)})"


def duration_to_micros(duration: str) -> int:
    """Convert a duration such as `250ms`, `10s` or `1m30s` to microseconds."""
    if not re.fullmatch(f"(?:{_DURATION_TERM_PATTERN})+", duration):
        raise ValueError(
            f"{duration!r} is not a duration; write it like '250ms', '10s' or '1m30s'"
        )
    micros = sum(
        int(count) * _MICROS_PER_UNIT[unit]
        for count, unit in re.findall(_DURATION_TERM_PATTERN, duration)
    )
    if micros == 0:
        raise ValueError("a duration must be longer than zero")
    return micros


def to_spark_interval(duration: str) -> str:
    """Convert a duration to a Spark interval string for windows, watermarks and triggers."""
    return f"{duration_to_micros(duration)} microseconds"


def floor_time(timestamp: Column | str, duration: str) -> Column:
    """Return the start of the epoch-aligned interval that contains `timestamp`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(duration_to_micros(duration)))
    )


def shift_time(timestamp: Column | str, offset_micros: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + offset_micros)
