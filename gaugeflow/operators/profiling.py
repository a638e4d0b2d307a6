"""Per-point processing timestamps and the latency reports built from them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    grouping,
    lit,
    percentile,
    reflect,
    unix_millis,
    when,
)

from gaugeflow.functions.fields import is_mixed, updated_field_maps, with_fields

ENTRY_TIME_FIELD = "ts_udf_entry"
EXIT_TIME_FIELD = "ts_udf_exit"


def wall_clock_millis() -> Column:
    """Return epoch milliseconds, evaluated per row in the JVM. `current_timestamp` is constant for a whole batch."""
    return reflect(lit("java.lang.System"), lit("currentTimeMillis")).cast("bigint")


def stamped(
    points: DataFrame,
    work: Callable[[DataFrame], DataFrame] = lambda points: points,
    entry: str = ENTRY_TIME_FIELD,
    leave: str = EXIT_TIME_FIELD,
) -> DataFrame:
    """Apply `work` and add each point's entry and exit timestamps as integer fields.

    `work` must preserve the `entry` column. Exit never precedes entry, even if the clock is set back.
    """
    processed_df = work(points.withColumn(entry, wall_clock_millis())).withColumn(
        leave, greatest(entry, wall_clock_millis())
    )
    if is_mixed(processed_df):
        return with_fields(
            processed_df, {entry: col(entry), leave: col(leave)}, "bigint"
        ).drop(entry, leave)
    return processed_df


def add_timestamps_where(points: DataFrame, condition: Column) -> DataFrame:
    """Add entry and exit timestamps to matching mixed points. Other rows skip the clock reads and map rebuilds."""
    entry_df = points.withColumn(ENTRY_TIME_FIELD, when(condition, wall_clock_millis()))
    exit_df = entry_df.withColumn(
        EXIT_TIME_FIELD,
        when(condition, greatest(ENTRY_TIME_FIELD, wall_clock_millis())),
    )
    maps = updated_field_maps(
        {
            ENTRY_TIME_FIELD: col(ENTRY_TIME_FIELD),
            EXIT_TIME_FIELD: col(EXIT_TIME_FIELD),
        },
        "bigint",
    )
    conditional_maps = {
        name: when(condition, updated).otherwise(col(name))
        for name, updated in maps.items()
    }
    return exit_df.withColumns(conditional_maps).drop(ENTRY_TIME_FIELD, EXIT_TIME_FIELD)


def build_latency_report(
    points: DataFrame, task: Column, by: str = "host"
) -> DataFrame:
    """Report latency percentiles and throughput of timestamped wide points, per `by` and in total (`is_total`).

    `task` identifies the Spark task that processed a point. A task occupies one core from its first timestamp to its
    last, including I/O, and `cores_needed` is the number of cores required to keep up with the send rate at that cost.
    Latencies are whole milliseconds, so the points aggregate to a small histogram that gives exact percentiles.
    """
    points = points.withColumn("_task", task)
    task_stats_df = points.groupBy("_task").agg(
        count("*").alias("n"),
        (F.max(EXIT_TIME_FIELD) - F.min(ENTRY_TIME_FIELD) + 1).alias("busy_ms"),
    )
    core_seconds_per_point = task_stats_df.agg(
        F.sum("busy_ms") / F.sum("n") / 1000
    ).scalar()
    sent_ms = unix_millis("point_time")
    histogram_df = points.groupBy(
        by, (col(EXIT_TIME_FIELD) - col(ENTRY_TIME_FIELD)).alias("latency")
    ).agg(
        count("*").alias("n"),
        F.min(ENTRY_TIME_FIELD).alias("first_entry"),
        F.max(EXIT_TIME_FIELD).alias("last_exit"),
        F.min(sent_ms).alias("first_sent"),
        F.max(sent_ms).alias("last_sent"),
    )

    def rate_per_second(start_column: str, end_column: str) -> Column:
        return F.sum("n") * 1000.0 / (F.max(end_column) - F.min(start_column) + 1)

    percentiles = percentile("latency", [0.5, 0.95, 0.99], col("n"))
    report_df = histogram_df.rollup(by).agg(
        (grouping(by) == 1).alias("is_total"),
        F.sum("n").alias("n_points"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
        ),
        F.max("latency").alias("max_ms"),
        (F.sum(col("latency") * col("n")) / F.sum("n")).alias("mean_ms"),
        rate_per_second("first_entry", "last_exit").alias("points_per_second"),
        rate_per_second("first_sent", "last_sent").alias("sent_per_second"),
    )
    return report_df.withColumn(
        "cores_needed", col("sent_per_second") * core_seconds_per_point
    )
