"""Jobs that ingest messages and points into tables and report ingestion metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, size

from gaugeflow.functions.fields import FIELD_MAPS
from gaugeflow.functions.times import floor_time, duration_to_micros, shift_time
from gaugeflow.operators import inventory
from gaugeflow.operators.layouts import unpivot_fields
from gaugeflow.plans import shipped
from gaugeflow.plans.bus_input import (
    BUS_STREAM,
    STATS_FIELDS,
    STATS_INTERVAL,
    BusIngest,
    read_stats,
    start_ingest_stats,
)
from gaugeflow.plans.launch import run_tasks
from gaugeflow.plans.tasks import Task, TableSink
from gaugeflow.schemas import SENSOR_MESSAGES
from gaugeflow.scratch import create_run_dirs
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sinks.store import PointStore
from gaugeflow.sources import bus
from gaugeflow.sources.collector import Collector
from gaugeflow.sources.inputs import CollectorInput
from gaugeflow.sources.subscriptions import route_to_subscribers
from gaugeflow.sources.tables import Source, read_table, table_path, table_source
from gaugeflow.streaming.micro_batch import Pass
from gaugeflow.streaming.run import UNTIL_CAUGHT_UP, Pace, StreamRun, run_replayed


def build_collector_task(collector: Collector) -> Task:
    """Build the task that stores the points a collector parses from raw sensor messages."""
    sink = TableSink(collector.measurement)
    return Task("collector", sink.selection, [], sink)


def run_sensor_flow(
    spark: SparkSession,
    input_path: str,
    output: str,
    state: str,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> Outputs:
    """Run two streams: one stores raw sensor messages as points, and the other classifies the stored points."""
    source = CollectorInput(Source(input_path, SENSOR_MESSAGES))
    return run_tasks(
        spark,
        [build_collector_task(source.collector), shipped.BAND],
        [source],
        output,
        state,
        pace,
    )


def start_quarantine(run: StreamRun, messages: Source) -> None:
    """Parse each bus message once and route it to the `valid_messages` table or the `bus_messages` quarantine."""

    def route_messages(parsed: DataFrame, batch: Pass) -> DataFrame:
        batch.set_aside(bus.refused(batch.reuse(parsed)))
        return bus.filter_valid_messages(parsed)

    run.append_each(
        "bus_messages",
        bus.with_rejection_reason(run.read(messages)),
        route_messages,
        run.outputs.table("valid_messages"),
    )


def start_point_store(run: StreamRun, points: Source) -> None:
    """Append mixed points to the point store, filling in the default names."""
    run.append(
        "point_writes", PointStore.arrange(run.read(points)), run.outputs.store.table
    )


def collector_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid messages from the temperature and climate topics as points in `point_data`."""
    source = CollectorInput(table_source(data_dir, "sensor_messages"))
    task = build_collector_task(source.collector)
    return task.sink.table(
        run_tasks(spark, [task], [source], *create_run_dirs(spark))
    ).read()


def sensor_to_alert_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store raw sensor messages as points, run the band classifier on them, and return the stored alerts."""
    outputs = run_sensor_flow(
        spark, table_path(data_dir, "sensor_messages"), *create_run_dirs(spark)
    )
    return shipped.ALERTS.table(outputs).read()


def bus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bus messages as typed points timestamped on arrival, and return one row per stored field."""
    run = BusIngest().run(
        spark, table_path(data_dir, "bus_messages"), *create_run_dirs(spark)
    )
    return unpivot_fields(
        run.outputs.store.read(), "seq", "point_time", "db", "rp", "measurement"
    )


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bus input and return its six counters. The count of written points comes from the store itself."""
    counters = (
        BusIngest()
        .run(spark, table_path(data_dir, "bus_messages"), *create_run_dirs(spark))
        .counters(BUS_STREAM)
    )
    return spark.range(1).select(
        *(lit(counters[name]).cast("bigint").alias(name) for name in STATS_FIELDS)
    )


def ingest_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bus input's cumulative counters at the end of each ten-second interval."""
    run = run_replayed(
        read_table(spark, data_dir, "bus_messages"),
        start_ingest_stats,
        order="received_at",
    )
    return read_stats(run.outputs).select("stats_time", *bus.COUNTERS)


def bus_input_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full bus input: store the subscribers' messages and record all six counters as statistics points."""
    service = BusIngest(
        interfaces=read_table(spark, data_dir, "bus_interfaces"),
        stats_interval=STATS_INTERVAL,
    )
    run = run_replayed(
        read_table(spark, data_dir, "bus_messages"), service.start, order="received_at"
    )
    return join_stats_with_stored_counts(run.outputs)


def join_stats_with_stored_counts(outputs: Outputs) -> DataFrame:
    """Join each statistics point with the counts of points and fields stored for its interval."""
    interval_end = shift_time(
        floor_time("point_time", STATS_INTERVAL), duration_to_micros(STATS_INTERVAL)
    ).alias("stats_time")
    n_fields = F.sum(sum(size(name) for name in FIELD_MAPS.values())).alias("n_fields")
    stored_counts = (
        outputs.store.read()
        .groupBy(interval_end)
        .agg(count("*").alias("n_stored"), n_fields)
    )
    joined = (
        read_stats(outputs)
        .join(stored_counts, "stats_time", "left")
        .fillna({"n_stored": 0, "n_fields": 0})
    )
    return joined.select(*stored_counts.columns, *STATS_FIELDS)


def invalid_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bus messages and return them with their rejection reasons. Valid messages pass through."""
    with StreamRun(spark, *create_run_dirs(spark)) as run:
        start_quarantine(run, table_source(data_dir, "bus_messages"))
    return run.outputs.quarantine("bus_messages").read().drop("publisher")


def bus_subscription_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all subscribers' messages into one stream, showing duplicate deliveries from overlapping topic lists."""
    with StreamRun(spark, *create_run_dirs(spark)) as run:
        messages = run.read(table_source(data_dir, "bus_messages"))
        routed = route_to_subscribers(
            messages, read_table(spark, data_dir, "bus_interfaces")
        )
        deliveries = run.outputs.table("deliveries")
        run.append("subscriptions", routed, deliveries)
    return deliveries.read().select("interface_id", "seq", "topic", "n_deliveries")


def point_store_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store mixed points by database, retention policy and measurement, and summarize the store's contents."""
    with StreamRun(spark, *create_run_dirs(spark)) as run:
        start_point_store(run, table_source(data_dir, "point_writes"))
    return inventory.contents(run.outputs.store.read())
