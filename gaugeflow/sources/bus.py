"""Bus source: parses messages from any topic into mixed points and rejects invalid ones with a reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    map_filter,
    size,
    struct,
    timestamp_seconds,
    transform_values,
    when,
)

from gaugeflow.functions import strict_json
from gaugeflow.functions.fields import FIELD_MAPS, empty_map, numeric_field
from gaugeflow.operators.frames import observe_counts, with_column_evaluated_once

COUNTERS = ("points_rx", "read_fail", "dropped_points_invalid")

# Exclusive upper bound for valid timestamps: the start of the year 10000, in epoch seconds.
_MAX_EPOCH_SECONDS = 253_402_300_800


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the four field maps and a rejection `reason`, which is null for valid messages.

    Fields are the payload's top-level numbers, strings and booleans. Rejection reasons, in order of precedence, are
    `read_failed`, `no_topic`, `malformed` and `no_fields`.
    """
    typed_members = transform_values(
        strict_json.members(messages.sparkSession, col("payload")),
        lambda _, value: struct(
            strict_json.scalar_type(value).alias("type"), value.alias("value")
        ),
    )
    scalars = map_filter(typed_members, lambda _, member: member["type"].isNotNull())

    def build_field_map(data_type: str) -> Column:
        matching_members = map_filter(
            "scalars", lambda _, member: member["type"] == data_type
        )
        return transform_values(
            matching_members, lambda _, member: member["value"].cast(data_type)
        )

    reason = (
        when(col("payload").isNull(), "read_failed")
        .when(col("topic").isNull() | (col("topic") == ""), "no_topic")
        .when(col("scalars").isNull(), "malformed")
        .when(size("scalars") == 0, "no_fields")
    )
    field_maps = {
        map_name: build_field_map(data_type)
        for data_type, map_name in FIELD_MAPS.items()
    }
    return (
        with_column_evaluated_once(messages, "scalars", scalars)
        .withColumns({**field_maps, "reason": reason})
        .drop("scalars")
    )


def counters() -> list[Column]:
    """Return the `COUNTERS` aggregates for parsed messages. Each message increments exactly one counter."""
    reason = col("reason")
    conditions = (reason.isNull(), reason == "read_failed", reason != "read_failed")
    return [
        count_if(condition).alias(name)
        for name, condition in zip(COUNTERS, conditions, strict=True)
    ]


def parse_messages_with_metrics(messages: DataFrame) -> DataFrame:
    """Apply `parse_messages` and report the counters as observed metrics in the streaming query's progress."""
    return observe_counts(parse_messages(messages), *counters())


def to_points(
    parsed_df: DataFrame, db: str, rp: str, time_field: str | None = None
) -> DataFrame:
    """Convert valid messages to untagged points, using the topic as the measurement name.

    The timestamp is the arrival time, unless `time_field` names a numeric field that holds valid epoch seconds.
    """
    point_time = col("received_at")
    if time_field is not None:
        seconds = numeric_field(parsed_df, time_field)
        point_time = when(
            seconds.between(0, _MAX_EPOCH_SECONDS - 1), timestamp_seconds(seconds)
        ).otherwise(point_time)
    return filter_valid_messages(parsed_df).select(
        "seq",
        point_time.alias("point_time"),
        lit(db).alias("db"),
        lit(rp).alias("rp"),
        col("topic").alias("measurement"),
        empty_map("string").alias("tags"),
        *FIELD_MAPS.values(),
    )


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Add only the `reason` column from `parse_messages` to the original messages."""
    return parse_messages(messages).drop(*FIELD_MAPS.values())


def refused(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL")


def filter_valid_messages(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").drop("reason")
