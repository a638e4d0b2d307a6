"""Jobs that call a user-defined function (UDF) by name, one per UDF type. See `gaugeflow.udfs.examples`."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.functions.numbers import is_finite
from gaugeflow.operators.windows import WINDOW_BOUND_COLUMNS
from gaugeflow.plans.nodes import call
from gaugeflow.plans.shipped import SENSOR_POINTS
from gaugeflow.plans.standard_nodes import STANDARD_REGISTRY
from gaugeflow.plans.tasks import Task, TableSink
from gaugeflow.schemas import SERIES_KEYS
from gaugeflow.sources.tables import read_table
from gaugeflow.streaming.run import run_replayed

_SENSOR_MINUTE_WINDOW = call("window", period="1m", by=SERIES_KEYS)
LEVEL_SHIFTS_TASK = Task(
    "level_shifts",
    SENSOR_POINTS,
    [_SENSOR_MINUTE_WINDOW, call("batch_medians"), call("level_shifts", jump=1.0)],
    TableSink("level_shifts"),
)


def point_udf_dew_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a configurable per-point UDF that adds the dew point to each reading in the formula's valid range."""
    chain = STANDARD_REGISTRY.chain(call("dew_point", b=17.62, c=243.12))
    return chain.apply(read_table(spark, data_dir, "point_data"))


def window_udf_outliers(
    spark: SparkSession, data_dir: str, node: str = "batch_outliers"
) -> DataFrame:
    """Apply a batch UDF that finds readings far from the median of their sensor's one-minute window.

    If a window is too large for one Spark task, set `node` to `large_batch_outliers`, the DataFrame equivalent.
    """
    chain = STANDARD_REGISTRY.chain(
        _SENSOR_MINUTE_WINDOW, call(node, spreads=5, min_points=10)
    )
    readings = (
        read_table(spark, data_dir, "point_data")
        .filter(is_finite("temperature"))
        .drop("humidity", "ts")
    )
    return chain.apply(readings).drop(*WINDOW_BOUND_COLUMNS)


def custom_udf_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a configurable stateful UDF as a streaming task to detect outliers relative to each sensor's history."""
    detector_call = call("running_outliers", deviations=4.0, warm_up=30)
    task = Task(
        "running_outliers", SENSOR_POINTS, [detector_call], TableSink("anomalies")
    )
    return _replay_through_task(task, read_table(spark, data_dir, "point_data"), "seq")


def minute_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stateful batch UDF to detect shifts of over one degree between a sensor's consecutive one-minute medians.

    The medians are exact and are computed across the cluster before the UDF runs, regardless of the sensor's data rate.
    """
    readings = read_table(spark, data_dir, "point_data").drop("humidity", "ts")
    shifts = _replay_through_task(LEVEL_SHIFTS_TASK, readings, "point_time")
    return shifts.select(
        *SERIES_KEYS, "window_start", "batch_median", "previous_median"
    )


def _replay_through_task(task: Task, points: DataFrame, order: str) -> DataFrame:
    run = run_replayed(
        points, lambda run, source: task.start(run, run.read(source)), order
    )
    return task.sink.table(run.outputs).read()
