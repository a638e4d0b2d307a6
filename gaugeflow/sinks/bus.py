"""Message bus sink. Each message payload contains only the fields of one point."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from gaugeflow.functions.fields import fields_json


@dataclass(frozen=True)
class Publisher:
    """Output settings for a publisher. If `folder` is not set, messages go under the run's output directory."""

    folder: str | None = None
    file_format: str = "parquet"


# Default publisher for runs that do not configure their own.
SAMPLE_PUBLISHER = "sample_publisher"


def to_messages(
    points: DataFrame,
    publisher: Column | str,
    topic: Column,
    keep: Collection[str] = (),
) -> DataFrame:
    """Convert each point to a message, with `seq`, the timestamp and the `keep` columns outside the payload.

    Messages have the columns of the bus input schema, so one engine's output can feed another.
    """
    return points.select(
        "seq",
        col("point_time").alias("received_at"),
        lit(publisher).alias("publisher"),
        topic.alias("topic"),
        fields_json(points).alias("payload"),
        *keep,
    )
