"""Jobs that calibrate band thresholds from historical data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import calibration, reports
from gaugeflow.sources.tables import read_table


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    lows: Sequence[int] = range(16, 23),
    highs: Sequence[int] = range(23, 31),
) -> DataFrame:
    """Count the alerts and alerting sensors that each pair of low and high thresholds would have produced."""
    return calibration.sweep_thresholds(
        read_table(spark, data_dir, "point_data"), lows, highs
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles for each topic."""
    return reports.estimate_reading_quantiles(read_table(spark, data_dir, "point_data"))


def self_calibrated_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's normal band as three standard deviations around its mean, after removing outliers."""
    return calibration.SigmaClipping().bands(read_table(spark, data_dir, "point_data"))
