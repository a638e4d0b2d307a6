"""DataFrame helpers shared by the operators."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, broadcast, explode, lit, struct
from pyspark.sql.types import DoubleType, MapType

# Row limit for broadcasting or collecting settings tables (task lists, rules and interface lists).
MAX_SETTINGS_ROWS = 10_000


def deduplicate(df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries. Select the columns you need first, including `seq`.

    Duplicates are identical in every column. Grouping by the string columns as well as `seq` lets Spark use a hash
    aggregate instead of sorting; doubles are excluded from the key because grouping would normalise -0.0 to 0.0.
    """
    return df.dropDuplicates(
        [f.name for f in df.schema if not isinstance(f.dataType, (DoubleType, MapType))]
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    The optimizer inlines an ordinary column's expression into every filter that references it, which would parse a
    document several times. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(value)))


def observe_counts(df: DataFrame, *counters: Column) -> DataFrame:
    """Attach named counters to `df` as observed metrics, which Spark reports in streaming query progress."""
    return df.observe(f"input_{uuid.uuid4().hex[:8]}", *counters)


def join_groups_null_safe(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a table with one row per value of `keys`, using null-safe equality.

    Both sides are reshuffled unless one is small, which gives the plan that Spark's skew join optimization requires.
    """
    join_key = struct(lit(0), *keys)
    keyed_groups_df = groups_df.withColumn("_group", join_key).drop(*keys)
    return (
        df.withColumn("_group", join_key)
        .join(keyed_groups_df, "_group", how)
        .drop("_group")
    )


def broadcast_if_small(
    settings_df: DataFrame, size_of: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if the settings have at most `MAX_SETTINGS_ROWS` rows. Larger tables use a shuffle join.

    Pass `size_of` to count the table that the settings summarise instead.
    """
    df_to_count = settings_df if size_of is None else size_of
    is_small = (
        len(df_to_count.select().take(MAX_SETTINGS_ROWS + 1)) <= MAX_SETTINGS_ROWS
    )
    return broadcast(settings_df) if is_small else settings_df


def collect_settings(settings_df: DataFrame) -> list[Row]:
    """Collect a settings table to the driver, raising `ValueError` if it exceeds `MAX_SETTINGS_ROWS`."""
    rows = settings_df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"a table of settings may have at most {MAX_SETTINGS_ROWS} rows"
        )
    return rows
