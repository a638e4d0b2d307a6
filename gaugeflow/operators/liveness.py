"""Deadman checks: detecting intervals with missing points.

All checks start from per-interval counts. A sender has at most one such row per interval regardless of its rate,
so window partitions scale with the monitored time range rather than the data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    lag,
    lead,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from gaugeflow.functions.times import floor_time, duration_to_micros, shift_time

# A sender is dead in an interval of this length if its point count is at or below the threshold.
DEADMAN_INTERVAL = "10s"
DEADMAN_THRESHOLD = 0.0


def count_activity(
    df: DataFrame, keys: Sequence[str], interval: str, time_column: str = "point_time"
) -> DataFrame:
    """Count rows per sender and `interval_start` as `collected`. Empty intervals are omitted."""
    return df.groupBy(
        *keys, floor_time(time_column, interval).alias("interval_start")
    ).agg(count("*").alias("collected"))


def generate_intervals(df: DataFrame, time_column: str, interval: str) -> DataFrame:
    """Generate every `interval_start` from the earliest row's interval through the latest row's."""
    start_micros = unix_micros(floor_time(time_column, interval))
    first, last = df.agg(F.min(start_micros), F.max(start_micros)).first()
    spark: SparkSession = df.sparkSession
    starts_df = (
        spark.range(0)
        if first is None
        else spark.range(first, last + 1, duration_to_micros(interval))
    )
    return starts_df.select(timestamp_micros("id").alias("interval_start"))


def deadman(
    points: DataFrame,
    task: str,
    node: str = "from",
    interval: str = DEADMAN_INTERVAL,
    threshold: float = DEADMAN_THRESHOLD,
) -> DataFrame:
    """Return the point count, `alive` or `dead` status and alert message for every interval, including empty ones."""
    zero_counts_df = generate_intervals(points, "point_time", interval).withColumn(
        "collected", lit(0)
    )
    received_df = points.select(
        floor_time("point_time", interval).alias("interval_start"),
        lit(1).alias("collected"),
    )
    message = concat(
        lit(f"node '{node}' in task '{task}' is "),
        col("liveness"),
        lit(": "),
        col("collected").cast("decimal(22,3)").cast("string"),
        lit(f" points/{interval}."),
    )
    return (
        received_df.unionByName(zero_counts_df)
        .groupBy("interval_start")
        .agg(F.sum("collected").alias("collected"))
        .withColumn("liveness", _classify_liveness(col("collected"), threshold))
        .withColumn("message", message)
    )


def find_outages(
    points: DataFrame, keys: Sequence[str], interval: str = DEADMAN_INTERVAL
) -> DataFrame:
    """Find each sender's runs of empty intervals, from its first point up to the latest point of any sender."""
    step_micros = duration_to_micros(interval)
    monitoring_end = points.agg(
        shift_time(floor_time(F.max("point_time"), interval), step_micros)
    ).scalar()
    next_active_start = lead("interval_start").over(
        Window.partitionBy(*keys).orderBy("interval_start")
    )
    return (
        count_activity(points, keys, interval)
        .select(
            *keys,
            shift_time("interval_start", step_micros).alias("outage_start"),
            next_active_start.alias("back_at"),
        )
        .withColumn("outage_end", coalesce("back_at", monitoring_end))
        .filter("outage_end > outage_start")
        .withColumn(
            "n_intervals",
            expr(
                f"(unix_micros(outage_end) - unix_micros(outage_start)) div {step_micros}"
            ),
        )
        .withColumn("ongoing", col("back_at").isNull())
        .drop("back_at")
    )


def detect_liveness_changes(
    activity_df: DataFrame,
    keys: Sequence[str],
    interval: str,
    threshold: float = DEADMAN_THRESHOLD,
) -> DataFrame:
    """Return each sender's first interval and every change in `liveness`, given the output of `count_activity`.

    A sender's last row is always `dead`, so callers should filter to the intervals they have monitored.
    """
    start = col("interval_start")
    step_micros = duration_to_micros(interval)
    window = Window.partitionBy(*keys).orderBy(start)
    is_alive = col("collected") > threshold
    next_start = shift_time(start, step_micros)
    was_alive = (lag(start).over(window) == shift_time(start, -step_micros)) & lag(
        is_alive
    ).over(window)
    flagged_df = activity_df.withColumns(
        {
            "differs": ~was_alive.eqNullSafe(is_alive),
            "falls_silent": is_alive & ~lead(start).over(window).eqNullSafe(next_start),
        }
    )

    def build_change(flag_column: str, time: Column, collected: Column) -> Column:
        liveness = _classify_liveness(collected, threshold).alias("liveness")
        return when(
            col(flag_column),
            struct(
                time.alias("interval_start"), liveness, collected.alias("collected")
            ),
        )

    changes = array(
        build_change("differs", start, col("collected")),
        build_change("falls_silent", next_start, lit(0)),
    )
    return flagged_df.select(*keys, inline(array_compact(changes)))


def _classify_liveness(collected: Column, threshold: float) -> Column:
    return when(collected <= threshold, "dead").otherwise("alive")
