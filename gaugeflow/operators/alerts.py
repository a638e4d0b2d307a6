"""Alerts that depend on neighbouring points: level changes, episodes and as-of joins for alert context."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_if,
    lag,
    last,
    lit,
    struct,
    when,
)

from gaugeflow.functions.limits import NORMAL_BAND, ROUNDING_TOLERANCE, Band
from gaugeflow.functions.numbers import is_finite
from gaugeflow.functions.times import duration_to_micros, shift_time
from gaugeflow.operators.series import IS_OVERLAP, BY_TIME, SLICE, SeriesOrder, Slices
from gaugeflow.operators.smoothing import MOVING_AVERAGE_SIZE, with_moving_average

LEVEL_CHANGED = "alert_level IS DISTINCT FROM previous_level"


def level_changes(
    points: DataFrame,
    band: Band = NORMAL_BAND,
    field: str = "temperature",
    series: SeriesOrder = BY_TIME,
) -> DataFrame:
    """Return the points where a series enters or leaves the band, with `alert_level` and `previous_level`.

    The first point of a series counts as a change.
    """
    levels_df = Slices.of(points, series).look_back(
        1, lambda df, window: with_alert_levels(df, window, band, field)
    )
    return levels_df.filter(LEVEL_CHANGED)


def detect_smoothed_level_changes(
    points: DataFrame,
    band: Band = NORMAL_BAND,
    field: str = "temperature",
    size: int = MOVING_AVERAGE_SIZE,
    series: SeriesOrder = BY_TIME,
) -> DataFrame:
    """Detect level changes in the moving average `m_average`. Smoothing and comparison share one shuffle and sort."""
    widened_band = band.widened(ROUNDING_TOLERANCE)

    def with_smoothed_levels(df: DataFrame, window: WindowSpec) -> DataFrame:
        return with_alert_levels(
            with_moving_average(df, window, field, size, "m_average"),
            window,
            widened_band,
            "m_average",
        )

    return (
        Slices.of(points.filter(is_finite(field)), series)
        .look_back(size, with_smoothed_levels)
        .filter(LEVEL_CHANGED)
    )


def flag_value_changes(points: DataFrame, field: str, series: SeriesOrder) -> DataFrame:
    """Add `previous_seq` and a `changed` flag, true for a series' first point and whenever `field` changes."""

    def compare_with_previous(df: DataFrame, window: WindowSpec) -> DataFrame:
        previous_seq = lag("seq").over(window)
        changed = previous_seq.isNull() | ~lag(field).over(window).eqNullSafe(
            col(field)
        )
        return df.withColumns({"previous_seq": previous_seq, "changed": changed})

    return Slices.of(points, series).look_back(1, compare_with_previous)


def with_alert_levels(
    df: DataFrame, window: WindowSpec, band: Band, field: str
) -> DataFrame:
    """Add `alert_level` and its lag over `window`, `previous_level`."""
    levels_df = df.withColumn("alert_level", band.level(col(field)))
    return levels_df.withColumn("previous_level", lag("alert_level").over(window))


def find_alert_episodes(
    points: DataFrame,
    band: Band = NORMAL_BAND,
    field: str = "temperature",
    series: SeriesOrder = BY_TIME,
) -> DataFrame:
    """Return one row per run of consecutive alerting points, with its time range, finite min/max and recovery time.

    Each slice of a series is first aggregated into partial episodes. Only those missing their start or their
    recovery, at most two per slice, are then merged across the slices of the series.
    """
    is_alert = band.alerts(col(field))

    def mark_episode_starts(df: DataFrame, window: WindowSpec) -> DataFrame:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        start_seq = when(
            is_alert & ~col("follows_alert") & ~col(IS_OVERLAP), col("seq")
        )
        return df.withColumn(
            "follows_alert", lag(is_alert, 1, False).over(window)
        ).withColumns(
            {
                "first_seq": last(start_seq, ignorenulls=True).over(cumulative_window),
                "slice": col(SLICE),
            }
        )

    alert_reading = when(is_alert & is_finite(field), col(field))
    partial_episodes_df = (
        Slices.of(points.select("seq", "point_time", *series.keys, field), series)
        .look_back(1, mark_episode_starts)
        .filter(is_alert | col("follows_alert"))
        .groupBy(*series.keys, "slice", "first_seq")
        .agg(
            F.min(when(is_alert, col("point_time"))).alias("start_time"),
            F.max(when(is_alert, col("point_time"))).alias("end_time"),
            count_if(is_alert).alias("n_points"),
            F.min(alert_reading).alias("lowest"),
            F.max(alert_reading).alias("highest"),
            F.max(when(~is_alert, col("point_time"))).alias("recovered_at"),
        )
    )
    merge_window = Window.partitionBy(*series.keys, "whole_episode").orderBy(
        "slice", asc_nulls_first("first_seq")
    )
    return (
        partial_episodes_df.withColumn(
            "whole_episode", when(col("recovered_at").isNotNull(), col("first_seq"))
        )
        .withColumn("first_seq", last("first_seq", ignorenulls=True).over(merge_window))
        .groupBy("first_seq", *series.keys, "whole_episode")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("n_points").alias("n_points"),
            F.min("lowest").alias(f"min_{field}"),
            F.max("highest").alias(f"max_{field}"),
            F.max("recovered_at").alias("recovered_at"),
        )
        .drop("whole_episode")
    )


def join_asof(
    points: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    tolerance: str,
    output: str,
) -> DataFrame:
    """Join each point to the latest row of `right_df` that is at most `tolerance` older, as the struct `output`.

    Rows match on equal, non-null join keys `on`; ties in `point_time` go to the greatest `seq`. The inputs are unioned
    and sorted, and the latest row is forward-filled, which avoids generating candidate row pairs.
    """
    value_columns = [
        name for name in right_df.columns if name not in (*on, "point_time", "seq")
    ]
    candidates_df = right_df.dropna(subset=list(on)).select(
        *on,
        "point_time",
        "seq",
        lit(0).alias("is_point"),
        struct("point_time", "seq", *value_columns).alias(output),
    )
    union_df = points.withColumn("is_point", lit(1)).unionByName(
        candidates_df, allowMissingColumns=True
    )
    filled_df = Slices.of(
        union_df, SeriesOrder(tuple(on), ("point_time", "is_point", "seq"))
    ).accumulate({output: F.max})
    is_recent = col(output)["point_time"] >= shift_time(
        "point_time", -duration_to_micros(tolerance)
    )
    return (
        filled_df.filter("is_point = 1")
        .drop("is_point")
        .withColumn(output, when(is_recent, col(output)))
    )
