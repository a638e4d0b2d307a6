"""Jobs for alerts based on multiple points, and for alert reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeflow.ml.logs import with_asset_id
from gaugeflow.operators import alerts, reports, smoothing
from gaugeflow.operators.classifiers import filter_outside_band
from gaugeflow.plans import shipped
from gaugeflow.plans.tasks import Task
from gaugeflow.schemas import SERIES_KEYS
from gaugeflow.sources.tables import read_table
from gaugeflow.streaming.run import run_replayed

_TEMPERATURE_COLUMNS = ("seq", "point_time", *SERIES_KEYS, "temperature")


def alert_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored points at which a sensor enters or leaves the normal band, evaluated in event-time order."""
    return alerts.level_changes(_read_temperatures(spark, data_dir))


def alert_state_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit streaming alerts only when a sensor's level changes, evaluating points in arrival order."""
    return _stream_temperatures(spark, data_dir, shipped.LEVEL_CHANGES_TASK)


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored temperature with its sensor's ten-point moving average, computed in event-time order."""
    return smoothing.moving_average(_read_temperatures(spark, data_dir))


def moving_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a streaming moving average of each sensor's last ten temperatures, in arrival order."""
    return _stream_temperatures(spark, data_dir, shipped.MOVING_AVERAGE_TASK)


def smoothed_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level changes in the ten-point moving average, so a single noisy reading rarely triggers an alert."""
    return alerts.detect_smoothed_level_changes(
        _read_temperatures(spark, data_dir)
    ).drop("temperature", "n_used", "previous_level")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's consecutive band alerts into episodes, with their span, extreme values and end time."""
    return alerts.find_alert_episodes(_read_temperatures(spark, data_dir))


def alert_log_context(
    spark: SparkSession, data_dir: str, within: str = "60s"
) -> DataFrame:
    """As-of join each band alert to its gateway's latest machine log, looking back one minute by default."""
    band_alerts = filter_outside_band(_read_temperatures(spark, data_dir)).drop("topic")
    logs = with_asset_id(read_table(spark, data_dir, "ts_data")).select(
        "seq", "point_time", "host", "asset_id"
    )
    return alerts.join_asof(band_alerts, logs, ["host"], within, "log").select(
        *band_alerts.columns,
        col("log.seq").alias("log_seq"),
        col("log.point_time").alias("log_time"),
        "log.asset_id"
    )


def hourly_classifier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points matched by each built-in classifier, and their overlap, per gateway and hour."""
    return reports.compute_classifier_overlap(read_table(spark, data_dir, "point_data"))


def top_alerting_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sensors with the most band alerts in each hour."""
    return reports.get_top_alerting_sensors(_read_temperatures(spark, data_dir))


def _read_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_data").select(*_TEMPERATURE_COLUMNS)


def _stream_temperatures(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    run = run_replayed(
        _read_temperatures(spark, data_dir),
        lambda run, source: task.start(run, run.read(source)),
    )
    return task.sink.table(run.outputs).read().drop("measurement")
