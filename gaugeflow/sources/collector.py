"""Collector: converts raw sensor messages from subscribed topics to wide points of a single measurement."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, map_filter, size

from gaugeflow.functions import strict_json
from gaugeflow.operators.frames import observe_counts, with_column_evaluated_once
from gaugeflow.schemas import SENSOR_FIELDS


@dataclass(frozen=True)
class Collector:
    """Extracts numeric `fields` from messages on the subscribed `topics` into points of `measurement`.

    A trailing `#` in a topic is a wildcard for prefix matching. All other topics must match exactly.
    """

    topics: tuple[str, ...] = ("temperature/#", "climate/#")
    measurement: str = "point_data"
    fields: tuple[str, ...] = SENSOR_FIELDS

    def to_points(self, messages: DataFrame) -> DataFrame:
        """Return one point per subscribed message whose payload is a JSON object with a top-level number.

        Invalid messages are dropped and reported as `dropped_points_invalid` in the streaming query's progress.
        """
        members = strict_json.members(messages.sparkSession, col("payload"))
        numbers = map_filter(
            members, lambda _, value: strict_json.is_number(value)
        ).cast("map<string,double>")
        is_valid = col("numbers").isNotNull() & (size("numbers") > 0)
        counters = (
            count_if(is_valid).alias("points_rx"),
            count_if(~is_valid).alias("dropped_points_invalid"),
        )
        return (
            observe_counts(
                with_column_evaluated_once(
                    messages.filter(self._subscribed()), "numbers", numbers
                ),
                *counters,
            )
            .filter(is_valid)
            .select(
                lit(self.measurement).alias("measurement"),
                "seq",
                col("received_at").alias("point_time"),
                "host",
                "topic",
                *(col("numbers")[name].alias(name) for name in self.fields),
            )
        )

    def _subscribed(self) -> Column:
        topic = col("topic")
        conditions = (
            (
                topic.startswith(pattern[:-1])
                if pattern.endswith("#")
                else topic == pattern
            )
            for pattern in self.topics
        )
        return reduce(or_, conditions, lit(False))
