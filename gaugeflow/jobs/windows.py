"""Streaming time-window jobs. All of them assign late points to windows by event time."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeflow.functions.limits import NORMAL_BAND
from gaugeflow.jobs.publish import (
    read_published_messages,
    parse_published_sensor_fields,
)
from gaugeflow.operators import summaries
from gaugeflow.operators.summaries import WindowedSummary
from gaugeflow.operators.windows import (
    TimeWindow,
    first_points,
    last_points,
    replace_tags,
)
from gaugeflow.plans import shipped
from gaugeflow.plans.tasks import BusSink
from gaugeflow.schemas import SENSOR_FIELDS, SERIES_KEYS
from gaugeflow.scratch import create_run_dirs, create_scratch_dir
from gaugeflow.sinks.merge_table import partition_by_time
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sources.replay import Replay
from gaugeflow.sources.tables import Source, read_table, table_source
from gaugeflow.streaming.rollups import Rollup, start_summary
from gaugeflow.streaming.run import StreamRun, run_replayed

ONE_SECOND_WINDOW = TimeWindow.tumbling("1s")
ONE_MINUTE_WINDOW = TimeWindow.tumbling("1m")
SLIDING_MINUTE_WINDOW = TimeWindow("60s", "10s")
GAPPED_WINDOW = TimeWindow("3s", "4s")

_WINDOW_KEY = ("window_start",)


def tumbling_window_batches(
    spark: SparkSession, data_dir: str, window: TimeWindow = ONE_SECOND_WINDOW
) -> DataFrame:
    """Compute the point count, first and last `seq`, and temperature statistics per window (default: one second)."""
    measures = {
        "n_points": summaries.count(),
        "first_seq": summaries.first_seq(),
        "last_seq": summaries.last_seq(),
        "min_temperature": summaries.minimum("temperature"),
        "max_temperature": summaries.maximum("temperature"),
        "mean_temperature": summaries.mean("temperature"),
    }
    return _aggregate_stream(
        spark, data_dir, WindowedSummary(window, (), measures), ["temperature"]
    )


def sliding_window_stats(
    spark: SparkSession, data_dir: str, window: TimeWindow = SLIDING_MINUTE_WINDOW
) -> DataFrame:
    """Compute per-sensor statistics over a sliding window (default: one minute, sliding every ten seconds)."""
    measures = {
        "n_points": summaries.count(),
        "mean_temperature": summaries.mean("temperature"),
        "max_temperature": summaries.maximum("temperature"),
        "mean_humidity": summaries.mean("humidity"),
    }
    return _aggregate_stream(
        spark,
        data_dir,
        WindowedSummary(window, SERIES_KEYS, measures),
        ["temperature", "humidity"],
    )


def gapped_window_stats(
    spark: SparkSession, data_dir: str, window: TimeWindow = GAPPED_WINDOW
) -> DataFrame:
    """Aggregate over gapped windows (default: the last three seconds of every four), excluding points in the gaps."""
    measures = {
        "n_points": summaries.count(),
        "first_time": summaries.first_time(),
        "last_time": summaries.last_time(),
        "mean_temperature": summaries.mean("temperature"),
    }
    return _aggregate_stream(
        spark, data_dir, WindowedSummary(window, (), measures), ["temperature"]
    )


def _aggregate_stream(
    spark: SparkSession, data_dir: str, summary: WindowedSummary, fields: Sequence[str]
) -> DataFrame:
    with StreamRun(spark, *create_run_dirs(spark)) as run:
        points = run.read(table_source(data_dir, "point_data"))
        rollup = Rollup(run.outputs, "windows", summary)
        rollup.start(run, points.select("seq", "point_time", *summary.by, *fields))
    return rollup.read()


def minute_rollup_merge(
    spark: SparkSession, data_dir: str, n_increments: int = 3
) -> DataFrame:
    """Incrementally load per-minute sensor rollups for dashboards, merging late points into the stored aggregates."""
    measures = {
        "n_points": summaries.count(),
        "n_readings": summaries.count_finite("temperature"),
        "min_temperature": summaries.minimum("temperature"),
        "max_temperature": summaries.maximum("temperature"),
        "mean_temperature": summaries.mean("temperature"),
        "mean_humidity": summaries.mean("humidity"),
    }
    outputs = Outputs(spark, create_scratch_dir(spark, "output"))
    rollup = Rollup(
        outputs,
        "sensor_minutes",
        WindowedSummary(ONE_MINUTE_WINDOW, SERIES_KEYS, measures),
    )
    points = read_table(spark, data_dir, "point_data").drop("ts")
    for index, increment in enumerate(Replay.in_parts(points, n_increments).parts()):
        rollup.add(increment, key=f"increment_{index}")
    return (
        rollup.read()
        .withColumnRenamed("window_start", "minute_start")
        .drop("window_end")
    )


def window_stream_resume(
    spark: SparkSession, data_dir: str, n_starts: int = 2
) -> DataFrame:
    """Count band alerts per gateway and minute, stopping the stream with windows open and resuming from its state.

    The stored points are replayed in arrival order, and each run processes only those added since the previous run.
    """
    points = read_table(spark, data_dir, "point_data").select(
        "seq", "point_time", "host", "temperature"
    )
    output_dir, state_dir = create_run_dirs(spark)
    for source in Replay.in_parts(points, n_starts).deliveries():
        with StreamRun(spark, output_dir, state_dir) as run:
            rollup = Rollup(run.outputs, "alerts_per_minute", _alerts_per_minute())
            rollup.start(run, run.read(source))
    return rollup.read().drop("window_end")


def watermarked_minute_alerts(
    spark: SparkSession, data_dir: str, lateness: str = "2h"
) -> DataFrame:
    """Count band alerts per gateway and minute in a streaming aggregation, bounding state with a `lateness` watermark.

    Use this variant for short micro-batches. Points are replayed in event-time order, so none is dropped as late.
    """

    def start_query(run: StreamRun, source: Source) -> None:
        start_summary(
            run, "alerts_per_minute", run.read(source), _alerts_per_minute(), lateness
        )

    points = read_table(spark, data_dir, "point_data").select(
        "seq", "point_time", "host", "temperature"
    )
    return (
        run_replayed(points, start_query, order="point_time")
        .outputs.merged("alerts_per_minute")
        .read()
        .drop("window_end")
    )


def _alerts_per_minute() -> WindowedSummary:
    alert_count = summaries.count(NORMAL_BAND.alerts(col("temperature")))
    return WindowedSummary(
        ONE_MINUTE_WINDOW,
        ("host",),
        {"n_points": summaries.count(), "n_alerts": alert_count},
    )


def start_first_points(
    run: StreamRun, points: Source, window: TimeWindow = ONE_SECOND_WINDOW
) -> None:
    """Upsert each window's first point seen so far into the `first_points` table."""
    candidates = window.cut(
        run.read(points).select("seq", "point_time", *SENSOR_FIELDS)
    ).points
    table = run.outputs.merged("first_points", partition_by_time("window_start"))
    run.merge(
        "first_points", candidates, partial(first_points, keys=_WINDOW_KEY), table
    )


def publish_first_points(
    outputs: Outputs, sink: BusSink, through: datetime | None = None
) -> None:
    """Publish the first point of each unpublished window, limited to windows ending by `through` if it is given.

    Messages cannot be retracted, so call this only after the windows' late points have arrived.
    """
    outbox = sink.table(outputs)
    pending = outputs.merged("first_points").read()
    if through is not None:
        pending = pending.filter(col("window_end") <= through)
    if outbox.exists() and "window_start" in (published := outbox.read()).columns:
        pending = pending.join(
            published.filter(col("topic") == sink.topic), "window_start", "left_anti"
        ).select(pending.columns)
    outbox.append("first_points", uuid4().hex, sink.to_rows(pending))


def window_first_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one bus message per one-second window, containing the fields of its first sensor point."""
    with StreamRun(spark, *create_run_dirs(spark)) as run:
        start_first_points(run, table_source(data_dir, "point_data"))
    publish_first_points(run.outputs, shipped.SAMPLE_TOPIC)
    return read_published_messages(run.outputs).select(
        "window_start", "seq", "out_payload", parse_published_sensor_fields()
    )


def start_last_tags(
    run: StreamRun, points: Source, window: TimeWindow = ONE_SECOND_WINDOW
) -> None:
    """Append the windowed points and upsert each window's last point seen so far, for use by `with_last_tags`."""
    windowed = window.cut(run.read(points)).points.select(
        "seq", "point_time", "window_start", *SERIES_KEYS
    )
    run.append("windowed_points", windowed, run.outputs.table("windowed_points"))
    table = run.outputs.merged("last_points", partition_by_time("window_start"))
    run.merge("last_points", windowed, partial(last_points, keys=_WINDOW_KEY), table)


def with_last_tags(outputs: Outputs) -> DataFrame:
    """Apply the tags of each window's last point at read time, so a late point retags its window without a rewrite."""
    return replace_tags(
        outputs.table("windowed_points").read(),
        outputs.merged("last_points").read(),
        _WINDOW_KEY,
        SERIES_KEYS,
    )


def window_last_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retag each machine log with the tags of the last log in its one-second window, and flag whether they changed."""
    with StreamRun(spark, *create_run_dirs(spark)) as run:
        start_last_tags(run, table_source(data_dir, "ts_data"))
    return with_last_tags(run.outputs)
