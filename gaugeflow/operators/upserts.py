"""Merge and upsert rules for rows that share a key. Each gives the same result however its input is batched."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from gaugeflow.operators.frames import join_groups_null_safe
from gaugeflow.schemas import SENSOR_FIELDS, SERIES_KEYS

_POINT_KEY = (*SERIES_KEYS, "point_time")


def with_field_versions(
    points: DataFrame, fields: Sequence[str] = SENSOR_FIELDS
) -> DataFrame:
    """Prepare points for `merge_writes` by adding `<field>_seq`, the `seq` of the write that set each field."""
    version_cols = [
        when(col(name).isNotNull(), col("seq")).alias(f"{name}_seq") for name in fields
    ]
    return points.select(
        *_POINT_KEY, *fields, *version_cols, col("seq").alias("last_seq")
    )


def merge_writes(writes: DataFrame, fields: Sequence[str] = SENSOR_FIELDS) -> DataFrame:
    """Merge writes into one row per series and timestamp, keeping the latest non-null value of each field."""
    return writes.groupBy(*_POINT_KEY).agg(
        *(max_by(name, f"{name}_seq").alias(name) for name in fields),
        *(F.max(f"{name}_seq").alias(f"{name}_seq") for name in fields),
        F.max("last_seq").alias("last_seq"),
    )


def upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df` into `target_df`, replacing rows that match on `keys`."""
    return join_groups_null_safe(
        target_df, updates_df.select(*keys), keys, "left_anti"
    ).unionByName(updates_df)
