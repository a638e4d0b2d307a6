"""Built-in streaming tasks for sensor points: classifiers, profiling, logging and replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name

from gaugeflow.functions.limits import NORMAL_BAND, Band
from gaugeflow.operators import classifiers, profiling
from gaugeflow.plans import shipped
from gaugeflow.plans.launch import run_tasks
from gaugeflow.plans.tasks import Task
from gaugeflow.schemas import READINGS_SCHEMA
from gaugeflow.scratch import create_run_dirs
from gaugeflow.sinks import log
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sources.inputs import MeasurementInput
from gaugeflow.sources.tables import Source, table_path, table_source
from gaugeflow.streaming.run import UNTIL_CAUGHT_UP, Pace, StreamRun

# Candidate limits that a replay compares against the live limits.
CANDIDATE_BAND = Band(19.0, 24.0)


def sensor_input(path: str) -> MeasurementInput:
    return MeasurementInput(Source(path, READINGS_SCHEMA), "point_data")


def run_band_classifier(
    spark: SparkSession,
    input_path: str,
    output: str,
    state: str,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> Outputs:
    """Append the sensor points whose temperature is outside the normal band to `point_classifier_results`."""
    return run_tasks(
        spark, [shipped.BAND], [sensor_input(input_path)], output, state, pace
    )


def run_on_sensor_points(spark: SparkSession, data_dir: str, *tasks: Task) -> Outputs:
    """Stream the sensor points in `data_dir` through `tasks`, using fresh output and state folders."""
    return run_tasks(
        spark,
        tasks,
        [sensor_input(table_path(data_dir, "point_data"))],
        *create_run_dirs(spark),
    )


def band_classifier_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the points below 20 or above 25 degrees, including those with a missing temperature (treated as zero)."""
    outputs = run_band_classifier(
        spark, table_path(data_dir, "point_data"), *create_run_dirs(spark)
    )
    return shipped.ALERTS.table(outputs).read()


def band_classifier_filled_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store band alerts with missing temperatures filled with zero, the value used to classify them."""
    return shipped.ALERTS.table(
        run_on_sensor_points(spark, data_dir, shipped.FILLED_BAND_TASK)
    ).read()


def chained_classifiers_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the points above both the temperature and humidity thresholds by chaining two classifiers in one task."""
    return shipped.ALERTS.table(
        run_on_sensor_points(spark, data_dir, shipped.TEMPERATURE_AND_HUMIDITY_TASK)
    ).read()


def fanout_classifier_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the temperature and humidity classifiers as independent tasks and return the union of their result tables."""
    outputs = run_on_sensor_points(
        spark, data_dir, shipped.TEMPERATURE_TASK, shipped.HUMIDITY_TASK
    )
    return (
        shipped.ALERTS.table(outputs)
        .read()
        .unionByName(shipped.HUMIDITY_ALERTS.table(outputs).read())
    )


def profiling_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every point with its wall-clock processing start and end times."""
    return shipped.ALERTS.table(
        run_on_sensor_points(spark, data_dir, shipped.PROFILING_TASK)
    ).read()


def profiling_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling task and report latencies, points per second and cores needed, per gateway and in total."""
    # Each Spark task in the stream writes one file, so the file name identifies the task.
    return profiling.build_latency_report(
        profiling_task(spark, data_dir), task=input_file_name()
    )


def point_logging_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sensor point to the text log, and return the log lines with their parsed values."""
    lines = run_on_sensor_points(spark, data_dir, shipped.LOGGING_TASK).log.read()
    return log.parse_log_lines(lines, f"measurement string, {READINGS_SCHEMA}").drop(
        "seq"
    )


def recording_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the sensor stream, and return the recorded points that the candidate band would classify differently."""
    with StreamRun(spark, *create_run_dirs(spark)) as run:
        recording = run.outputs.recording("sensor_points")
        run.append(
            "recorder", run.read(table_source(data_dir, "point_data")), recording
        )
    return classifiers.compare_bands(recording.read(), NORMAL_BAND, CANDIDATE_BAND)
