"""Jobs that emit task results as bus messages or log lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    map_values,
    size,
    transform,
    when,
)

from gaugeflow.functions import strict_json
from gaugeflow.functions.fields import FIELD_MAPS, drop_null_entries
from gaugeflow.jobs.classify import run_on_sensor_points
from gaugeflow.operators import profiling
from gaugeflow.plans import shipped
from gaugeflow.plans.launch import run_tasks
from gaugeflow.plans.tasks import Task
from gaugeflow.schemas import MIXED_POINTS, SENSOR_FIELDS
from gaugeflow.scratch import create_run_dirs
from gaugeflow.sinks import log
from gaugeflow.sinks.bus import SAMPLE_PUBLISHER
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sources.inputs import BusInput
from gaugeflow.sources.tables import table_source
from gaugeflow.streaming.run import StreamRun


def band_publish_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fields of the out-of-band sensor points, and return the messages as a subscriber would read them."""
    messages = read_published_messages(
        run_on_sensor_points(spark, data_dir, shipped.BAND_PUBLISHING_TASK)
    )
    return messages.select(
        "seq", "out_topic", "out_payload", parse_published_sensor_fields()
    )


def bus_band_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish out-of-band sensor messages from the bus without a database. Only doubles count as temperatures."""
    messages = _with_json_members(
        read_published_messages(_run_on_bus(spark, data_dir, shipped.BUS_BAND_TASK))
    )
    reading = coalesce(
        _cast_if_type_matches(col("members")["temperature"], "double"), lit(0.0)
    )
    return messages.select(
        "seq", "out_topic", reading.alias("reading"), "n_fields", "out_payload"
    )


def bus_profiling_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish each sensor message from the bus with its processing entry and exit timestamps."""
    messages = _with_json_members(
        read_published_messages(
            _run_on_bus(spark, data_dir, shipped.BUS_PROFILING_TASK)
        )
    )
    timestamps = (
        _cast_if_type_matches(col("members")[name], "bigint").alias(name)
        for name in (profiling.ENTRY_TIME_FIELD, profiling.EXIT_TIME_FIELD)
    )
    return messages.select("seq", "out_topic", "out_payload", "n_fields", *timestamps)


def bus_logging_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every valid bus message regardless of topic and fields, and return the parsed log lines."""
    lines = log.parse_log_lines(
        _run_on_bus(spark, data_dir, shipped.BUS_LOGGING_TASK).log.read(), MIXED_POINTS
    )
    n_fields = sum(size(drop_null_entries(name)) for name in FIELD_MAPS.values())
    return lines.select(
        "seq",
        "prefix",
        "measurement",
        "point_time",
        n_fields.alias("n_fields"),
        "log_line",
    )


def mixed_points_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fields of points from any measurement. `max_int` shows that integers round-trip losslessly."""
    sink = shipped.SAMPLE_TOPIC
    with StreamRun(spark, *create_run_dirs(spark)) as run:
        points = run.read(table_source(data_dir, "point_writes"))
        run.append("publishing", sink.to_rows(points), sink.table(run.outputs))
    max_int = array_max(
        transform(
            map_values("members"),
            lambda member: _cast_if_type_matches(member, "bigint"),
        )
    )
    messages = _with_json_members(read_published_messages(run.outputs))
    return messages.select(
        "seq", "out_topic", "out_payload", "n_fields", max_int.alias("max_int")
    )


def read_published_messages(
    outputs: Outputs, publisher: str = SAMPLE_PUBLISHER
) -> DataFrame:
    """Read a publisher's messages, using `out_topic` and `out_payload` to avoid clashing with the input columns."""
    return (
        outputs.outbox(publisher)
        .read()
        .withColumnsRenamed({"topic": "out_topic", "payload": "out_payload"})
    )


def parse_published_sensor_fields() -> Column:
    """Parse `out_payload` into one column per sensor field."""
    return inline(
        array(
            from_json(
                "out_payload", ", ".join(f"{name} double" for name in SENSOR_FIELDS)
            )
        )
    )


def _run_on_bus(spark: SparkSession, data_dir: str, task: Task) -> Outputs:
    return run_tasks(
        spark,
        [task],
        [BusInput(table_source(data_dir, "bus_messages"))],
        *create_run_dirs(spark),
    )


def _with_json_members(messages: DataFrame) -> DataFrame:
    members = strict_json.members(messages.sparkSession, col("out_payload"))
    return messages.withColumn("members", members).withColumn(
        "n_fields", size("members")
    )


def _cast_if_type_matches(member: Column, data_type: str) -> Column:
    return when(strict_json.scalar_type(member) == data_type, member.cast(data_type))
