"""Built-in tasks. A configuration can reference any of them by name as its script."""

from gaugeflow.plans.nodes import call
from gaugeflow.plans.tasks import Task, BusSink, LogSink, TableSink
from gaugeflow.schemas import DEFAULT_DB, SENSOR_DB
from gaugeflow.sources.scan import Selection

SENSOR_POINTS = Selection(SENSOR_DB, measurement="point_data")
MACHINE_LOGS = Selection(SENSOR_DB, measurement="ts_data")
BUS_POINTS = Selection(DEFAULT_DB)
BUS_SENSOR_POINTS = Selection(DEFAULT_DB, measurement="point_data")
BUS_MACHINE_LOGS = Selection(DEFAULT_DB, measurement="ts_data")

ALERTS = TableSink("point_classifier_results")
HUMIDITY_ALERTS = TableSink("humidity_classifier_results")
PREDICTIONS = TableSink("rfc_results")
SAMPLE_TOPIC = BusSink("sample_topic")
POINT_LOG = LogSink("POINT_LOG")

BAND = Task("point_classifier", SENSOR_POINTS, [call("band")], ALERTS)
FILLED_BAND_TASK = Task(
    "filled_point_classifier", SENSOR_POINTS, [call("band", fill_missing=True)], ALERTS
)
TEMPERATURE_TASK = Task(
    "temperature_classifier", SENSOR_POINTS, [call("temperature")], ALERTS
)
HUMIDITY_TASK = Task(
    "humidity_classifier", SENSOR_POINTS, [call("humidity")], HUMIDITY_ALERTS
)
TEMPERATURE_AND_HUMIDITY_TASK = Task(
    "chained_classifiers",
    SENSOR_POINTS,
    [call("temperature"), call("humidity")],
    ALERTS,
)
PROFILING_TASK = Task("profiling", SENSOR_POINTS, [call("profiling")], ALERTS)
LOGGING_TASK = Task("point_logging", SENSOR_POINTS, [], POINT_LOG)
BAND_PUBLISHING_TASK = Task(
    "band_publishing", SENSOR_POINTS, [call("band")], BusSink("publish_test")
)
LEVEL_CHANGES_TASK = Task(
    "level_changes", SENSOR_POINTS, [call("level_changes")], TableSink("level_changes")
)
MOVING_AVERAGE_TASK = Task(
    "moving_average",
    SENSOR_POINTS,
    [call("moving_average")],
    TableSink("smoothed_points"),
)
FOREST_TASK = Task(
    "forest", MACHINE_LOGS, [call("window", period="1s"), call("rfc")], PREDICTIONS
)

BUS_LOGGING_TASK = Task("bus_logging", BUS_POINTS, [], POINT_LOG)
BUS_PROFILING_TASK = Task(
    "bus_profiling", BUS_SENSOR_POINTS, [call("profiling")], SAMPLE_TOPIC
)
BUS_BAND_TASK = Task("bus_band", BUS_SENSOR_POINTS, [call("band")], SAMPLE_TOPIC)
BUS_FOREST_TASK = Task(
    "bus_forest",
    BUS_MACHINE_LOGS,
    [call("window", period="3s", every="4s"), call("rfc", log_field="value")],
    SAMPLE_TOPIC,
)

BUILTIN_TASKS = {
    task.name: task
    for task in (
        BAND,
        FILLED_BAND_TASK,
        TEMPERATURE_TASK,
        HUMIDITY_TASK,
        TEMPERATURE_AND_HUMIDITY_TASK,
        PROFILING_TASK,
        LOGGING_TASK,
        BAND_PUBLISHING_TASK,
        LEVEL_CHANGES_TASK,
        MOVING_AVERAGE_TASK,
        FOREST_TASK,
        BUS_LOGGING_TASK,
        BUS_PROFILING_TASK,
        BUS_BAND_TASK,
        BUS_FOREST_TASK,
    )
}
