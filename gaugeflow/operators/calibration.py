"""Calibrating band limits from historical data."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from gaugeflow.functions.limits import ROUNDING_TOLERANCE, above, below
from gaugeflow.functions.numbers import is_finite
from gaugeflow.operators.frames import deduplicate, join_groups_null_safe
from gaugeflow.schemas import SERIES_KEYS
from gaugeflow.scratch import materialize, working_tables


def sweep_thresholds(
    points: DataFrame, low_limits: Sequence[float], high_limits: Sequence[float]
) -> DataFrame:
    """Return the alert count, number of alerting sensors and alert rate for each pair of low and high limits.

    The points are scanned once. Alerts are counted per sensor and limit, and each pair sums its two counts.
    """
    if max(low_limits) > min(high_limits):
        raise ValueError("no low limit may exceed a high limit")
    temperature = col("temperature")
    series_counts_df = (
        deduplicate(points.select("seq", *SERIES_KEYS, "temperature"))
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n_points"),
            array(*(count_if(below(temperature, low)) for low in low_limits)).alias(
                "n_below"
            ),
            array(*(count_if(above(temperature, high)) for high in high_limits)).alias(
                "n_above"
            ),
        )
    )
    # A placeholder sensor with no points ensures every pair appears even if the input is empty.
    placeholder_df = points.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("n_points")
    )
    n_alerts = coalesce(
        col("n_below")[col("low")] + col("n_above")[col("high")], lit(0)
    )
    return (
        series_counts_df.unionByName(placeholder_df, allowMissingColumns=True)
        .select("*", posexplode(lit(list(low_limits))).alias("low", "low_limit"))
        .select("*", posexplode(lit(list(high_limits))).alias("high", "high_limit"))
        .groupBy("low_limit", "high_limit")
        .agg(
            F.sum(n_alerts).alias("n_alerts"),
            count_if(n_alerts > 0).alias("n_series"),
            try_divide(F.sum(n_alerts), F.sum("n_points")).alias("alert_share"),
        )
    )


@dataclass(frozen=True)
class SigmaClipping:
    """Iterative outlier removal by sigma clipping.

    Each pass permanently drops readings more than `deviations` standard deviations from the mean of the remaining
    readings. Iteration stops when a pass drops nothing, or after `max_passes`.
    """

    deviations: float = 3.0
    max_passes: int = 10

    def bands(
        self, points: DataFrame, field: str = "temperature", min_readings: int = 30
    ) -> DataFrame:
        """Compute each sensor's band from its inliers. `n_rounds` is the number of passes that dropped outliers.

        Each pass is an aggregation, so a series of any length stays distributed across the cluster.
        """
        readings_df = points.filter(is_finite(field)).select(
            *SERIES_KEYS, "seq", col(field).alias("x")
        )
        with working_tables(points.sparkSession) as write_temp_table:
            stats_df = materialize(
                self._clip(
                    write_temp_table(deduplicate(readings_df).drop("seq")),
                    write_temp_table,
                )
            )
        mean = col("mean")
        half_width = col("deviation") * self.deviations
        limits = {"low_limit": mean - half_width, "high_limit": mean + half_width}
        return (
            stats_df.filter(col("n_readings") >= min_readings)
            .withColumns(limits)
            .drop("mean", "deviation")
        )

    def _clip(
        self, readings_df: DataFrame, write_temp_table: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Run the clipping passes. A single range defines a sensor's inliers, so each pass only updates its bounds."""
        inlier_value = when(
            col("x").between(col("keep_from"), col("keep_to")), col("x")
        )
        half_width = col("deviation") * self.deviations + ROUNDING_TOLERANCE
        low = col("mean") - half_width
        high = col("mean") + half_width
        has_outliers = (col("lowest") < low) | (col("highest") > high)

        def compute_stats(df: DataFrame) -> DataFrame:
            return write_temp_table(
                df.groupBy(*SERIES_KEYS, "keep_from", "keep_to", "n_rounds").agg(
                    count("*").alias("n_readings"),
                    count(inlier_value).alias("n_kept"),
                    avg(inlier_value).alias("mean"),
                    stddev_pop(inlier_value).alias("deviation"),
                    F.min(inlier_value).alias("lowest"),
                    F.max(inlier_value).alias("highest"),
                )
            )

        initial_state = {
            "keep_from": lit(-math.inf),
            "keep_to": lit(math.inf),
            "n_rounds": lit(0),
        }
        stats_df = compute_stats(readings_df.withColumns(initial_state))
        for _ in range(self.max_passes):
            if stats_df.filter(has_outliers).isEmpty():
                break
            bounds_df = stats_df.select(
                *SERIES_KEYS,
                greatest("keep_from", low).alias("keep_from"),
                least("keep_to", high).alias("keep_to"),
                (col("n_rounds") + has_outliers.cast("int")).alias("n_rounds"),
            )
            stats_df = compute_stats(
                join_groups_null_safe(readings_df, bounds_df, SERIES_KEYS)
            )
        return stats_df.drop("keep_from", "keep_to", "lowest", "highest")
