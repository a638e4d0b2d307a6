"""Text log sink. Each line is a prefix followed by one point, serialized losslessly as JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    length,
    lit,
    replace,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import MapType

from gaugeflow.functions.fields import column

_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}
_POINT_START = ' {"seq":'

# JSON allows these characters unescaped, but some readers treat them as line terminators.
_UNICODE_LINE_BREAKS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


def format_log_lines(
    points: DataFrame, prefix: Column, hide: tuple[str, ...] = ()
) -> DataFrame:
    """Format each point as a log line in the `value` column, omitting nulls, empty maps and the `hide` columns."""
    logged_columns = [
        (
            when(size(column(field.name)) > 0, column(field.name)).alias(field.name)
            if isinstance(field.dataType, MapType)
            else column(field.name)
        )
        for field in points.schema
        if field.name not in ("seq", *hide)
    ]
    point_json = to_json(struct("seq", *logged_columns), _WRITE_OPTIONS)
    line = concat(_escape_characters(prefix, "\r\n"), lit(" "), point_json)
    return points.select(_escape_characters(line, _UNICODE_LINE_BREAKS).alias("value"))


def parse_log_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each line into its `prefix` and the columns in `schema`, keeping the raw text as `log_line`."""
    line = col("value")
    prefix = substring_index(line, _POINT_START, 1)
    point = from_json(substr(line, length(prefix) + 2), schema)
    return lines.select(
        prefix.alias("prefix"), inline(array(point)), line.alias("log_line")
    )


def _escape_characters(text: Column, characters: str) -> Column:
    for character in characters:
        text = replace(text, lit(character), lit(f"\\u{ord(character):04x}"))
    return text
