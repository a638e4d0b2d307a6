"""Batch reports on classifier and sender behaviour."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    percentile_approx,
    row_number,
    unix_micros,
    when,
)

from gaugeflow.functions.fields import drop_null_entries
from gaugeflow.functions.limits import NORMAL_BAND, Band
from gaugeflow.functions.numbers import is_finite
from gaugeflow.functions.times import floor_time, duration_to_micros
from gaugeflow.operators.classifiers import build_classifier_predicates
from gaugeflow.operators.frames import deduplicate
from gaugeflow.operators.series import SeriesOrder, Slices
from gaugeflow.schemas import SERIES_KEYS


def _hour_start() -> Column:
    return floor_time("point_time", "1h").alias("hour_start")


def compute_classifier_overlap(points: DataFrame) -> DataFrame:
    """Count the points per host and hour that match each built-in classifier, both thresholds, or neither."""
    predicates = build_classifier_predicates(points)
    is_warm = predicates["temperature"]
    is_humid = predicates["humidity"]
    return (
        deduplicate(
            points.select("seq", "host", _hour_start(), "temperature", "humidity")
        )
        .groupBy("host", "hour_start")
        .agg(
            count("*").alias("n_points"),
            count_if(predicates["band"]).alias("n_band"),
            count_if(col("temperature").isNull()).alias("n_no_temperature"),
            count_if(is_warm).alias("n_warm"),
            count_if(is_humid).alias("n_humid"),
            count_if(is_warm & is_humid).alias("n_both"),
            count_if(~is_warm & ~is_humid).alias("n_neither"),
        )
        .withColumn("band_share", col("n_band") / col("n_points"))
    )


def get_top_alerting_sensors(
    points: DataFrame, limit: int = 10, band: Band = NORMAL_BAND
) -> DataFrame:
    """Return the top `limit` sensors by band alerts per hour. Each task ranks its own partition before the shuffle."""
    rank_window = Window.partitionBy("hour_start").orderBy(
        desc("n_alerts"), *map(asc_nulls_last, SERIES_KEYS)
    )
    return (
        deduplicate(
            points.select(
                "seq",
                *SERIES_KEYS,
                _hour_start(),
                band.alerts(col("temperature")).alias("alerts"),
            )
        )
        .groupBy("hour_start", *SERIES_KEYS)
        .agg(count_if("alerts").alias("n_alerts"), count("*").alias("n_points"))
        .filter("n_alerts > 0")
        .select(
            "hour_start",
            row_number().over(rank_window).alias("alert_rank"),
            *SERIES_KEYS,
            "n_alerts",
            "n_points",
        )
        .filter(col("alert_rank") <= limit)
    )


def summarize_late_points(
    points: DataFrame, thresholds: Sequence[str] = ("1s", "10s", "60s")
) -> DataFrame:
    """Summarise late arrivals per host, measured against the latest `point_time` received so far from any host."""
    arrivals_df = points.select(
        "seq", "host", "point_time", col("point_time").alias("newest")
    )
    delay_micros = unix_micros("newest") - unix_micros("point_time")
    return (
        Slices.of(arrivals_df, SeriesOrder((), ("seq",)))
        .accumulate({"newest": F.max})
        .groupBy("host")
        .agg(
            count("*").alias("n_points"),
            *(
                count_if(delay_micros > duration_to_micros(threshold)).alias(
                    f"n_late_{threshold}"
                )
                for threshold in thresholds
            ),
            F.max(delay_micros).alias("max_delay_us"),
        )
    )


def estimate_reading_quantiles(
    points: DataFrame, field: str = "temperature", rank_error: float = 0.005
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each topic's finite readings."""
    quantile_aggs = _build_quantile_aggs(
        col(field), {"p05": 0.05, "p50": 0.5, "p95": 0.95}, rank_error
    )
    return (
        points.filter(is_finite(field))
        .groupBy("topic")
        .agg(count("*").alias("n_readings"), *quantile_aggs)
    )


def estimate_clock_lag(points: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate per-host percentiles of the lag from the sensor timestamp `ts` to `point_time`."""
    lag_ms = (unix_micros("point_time") - col("ts") * 1e6) / 1e3
    quantile_aggs = _build_quantile_aggs(
        lag_ms, {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}, rank_error
    )
    valid_ts_df = points.filter(is_finite("ts") & (col("ts") > 0))
    return valid_ts_df.groupBy("host").agg(count("*").alias("n_points"), *quantile_aggs)


def _build_quantile_aggs(
    value: Column, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Build quantile aggregates from one sketch, at 4x the requested accuracy because merging sketches adds error."""
    percentiles = percentile_approx(
        value, list(quantiles.values()), math.ceil(4 / rank_error)
    )
    return [percentiles[index].alias(name) for index, name in enumerate(quantiles)]


def compute_counter_increases(points: DataFrame) -> DataFrame:
    """Compute hourly increases per host for the cumulative counters in the integer fields of mixed points.

    A reading below the previous one is treated as a counter reset to zero, so its full value counts as the increase.
    """
    readings_df = points.select(
        "seq",
        "point_time",
        col("tags")["host"].alias("host"),
        explode(drop_null_entries("fields_int")).alias("counter_name", "reading"),
    )

    def with_previous_reading(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "previous", coalesce(lag("reading").over(window), "reading")
        )

    reading = col("reading")
    previous = col("previous")
    return (
        Slices.of(
            readings_df, SeriesOrder(("host", "counter_name"), ("point_time", "seq"))
        )
        .look_back(1, with_previous_reading)
        .groupBy("host", "counter_name", _hour_start())
        .agg(
            count("*").alias("n_readings"),
            count_if(reading < previous).alias("n_resets"),
            F.sum(
                when(reading < previous, reading).otherwise(reading - previous)
            ).alias("increase"),
        )
    )
