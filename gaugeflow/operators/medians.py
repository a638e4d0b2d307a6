"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from gaugeflow.operators.frames import join_groups_null_safe
from gaugeflow.operators.series import SeriesOrder, Slices
from gaugeflow.scratch import materialize, working_tables


def medians(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Group by `keys` and return the exact `median` of `value`, which must be finite, and the group `size`.

    Spark's built-in `median` holds all of a group's distinct values in one buffer. This computes cumulative counts
    over slices of the sorted values instead.
    """
    with working_tables(df.sparkSession) as write_temp_table:
        histogram_df = write_temp_table(df.groupBy(*keys, value.alias("value")).count())
        group_sizes_df = histogram_df.groupBy(*keys).agg(F.sum("count").alias("size"))
        slices = Slices.of(
            histogram_df.withColumn("through", col("count")),
            SeriesOrder(tuple(keys), ("value",)),
        )
        middle_values_df = join_groups_null_safe(
            slices.accumulate({"through": F.sum}), group_sizes_df, keys
        ).filter("size BETWEEN 2 * (through - count) AND 2 * through")
        return materialize(
            middle_values_df.groupBy(*keys, "size").agg(avg("value").alias("median"))
        )
