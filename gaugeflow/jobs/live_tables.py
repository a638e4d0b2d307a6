"""Jobs that maintain tables with streaming upserts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeflow.functions.limits import NORMAL_BAND
from gaugeflow.operators import upserts
from gaugeflow.operators.windows import last_points
from gaugeflow.schemas import SENSOR_FIELDS, SERIES_KEYS
from gaugeflow.scratch import create_run_dirs
from gaugeflow.sinks.merge_table import partition_by_time_and_series
from gaugeflow.sources.tables import Source, table_source
from gaugeflow.streaming.run import StreamRun


def start_point_upsert(
    run: StreamRun, points: Source, span: str = "20m", n_buckets: int = 4
) -> None:
    """Upsert sensor points into the `points` table, partitioned into `n_buckets` series buckets per `span` interval.

    A batch rewrites only the partitions it touches. Choose `span` and `n_buckets` so that a partition is quick to
    rewrite, and do not change them across restarts.
    """
    table = run.outputs.merged(
        "points",
        partition_by_time_and_series("point_time", span, SERIES_KEYS, n_buckets),
    )
    run.merge(
        "point_upsert",
        upserts.with_field_versions(run.read(points)),
        upserts.merge_writes,
        table,
    )


def start_latest_readings(run: StreamRun, points: Source) -> None:
    """Upsert each sensor's latest point into the `latest_readings` table."""
    in_alert = NORMAL_BAND.alerts(col("temperature")).alias("in_alert")
    readings = run.read(points).select(
        *SERIES_KEYS, "seq", "point_time", "temperature", "humidity", in_alert
    )
    run.merge(
        "latest_readings",
        readings,
        partial(last_points, keys=SERIES_KEYS),
        run.outputs.merged("latest_readings"),
    )


def point_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert points by sensor and timestamp. A later write overwrites only the fields it contains."""
    with StreamRun(spark, *create_run_dirs(spark)) as run:
        start_point_upsert(run, table_source(data_dir, "point_data"))
    return (
        run.outputs.merged("points")
        .read()
        .select(*SERIES_KEYS, "point_time", *SENSOR_FIELDS, "last_seq")
    )


def latest_reading_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest point and alert status. A late-arriving point never overwrites a newer one."""
    with StreamRun(spark, *create_run_dirs(spark)) as run:
        start_latest_readings(run, table_source(data_dir, "point_data"))
    return run.outputs.merged("latest_readings").read()
