"""Jobs that monitor source health: outages, late data, clock lag and counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeflow.functions.times import duration_to_micros, shift_time
from gaugeflow.operators import liveness, reports
from gaugeflow.operators.liveness import DEADMAN_INTERVAL, DEADMAN_THRESHOLD
from gaugeflow.plans import shipped
from gaugeflow.plans.bus_input import INGEST_STATS
from gaugeflow.schemas import SERIES_KEYS
from gaugeflow.sources.tables import Source, read_table
from gaugeflow.streaming.carried import DeadmanMonitor
from gaugeflow.streaming.micro_batch import Pass
from gaugeflow.streaming.run import StreamRun, run_replayed

GATEWAY_DEADMAN = DeadmanMonitor(by=("host",))
_LIVENESS_MONITOR_NAME = "gateway_liveness"


def deadman_check(
    spark: SparkSession,
    data_dir: str,
    interval: str = DEADMAN_INTERVAL,
    threshold: float = DEADMAN_THRESHOLD,
) -> DataFrame:
    """Report the liveness of the band task's input for each interval (ten seconds by default)."""
    points = read_table(spark, data_dir, "point_data")
    return liveness.deadman(
        points, shipped.BAND.name, interval=interval, threshold=threshold
    )


def start_gateway_watch(
    run: StreamRun,
    messages: Source,
    watch: DeadmanMonitor = GATEWAY_DEADMAN,
    grace: str | None = None,
) -> None:
    """Append an alert to the `gateway_liveness` table whenever a gateway stops or resumes sending.

    If `grace` is set, wall-clock time minus `grace` also advances the monitor, so it alerts even if all gateways stop.
    This suits inputs without a backlog. The setting must not change across restarts.
    """
    heartbeats = run.read(messages).select(
        "host", col("received_at").alias("point_time")
    )
    if grace is not None:
        ticks = run.spark.readStream.format("rate").load(numPartitions=1)
        delayed_ticks = ticks.select(
            shift_time("timestamp", -duration_to_micros(grace)).alias("point_time")
        )
        heartbeats = heartbeats.unionByName(delayed_ticks, allowMissingColumns=True)

    def detect_liveness_changes(df: DataFrame, batch: Pass) -> DataFrame:
        has_host = col("host").isNotNull()
        changes = watch(df.filter(has_host), batch, ticks=df.filter(~has_host)).filter(
            has_host
        )
        return changes.selectExpr(
            "host", "point_time AS interval_start", "liveness", "collected"
        )

    run.append_each(
        _LIVENESS_MONITOR_NAME,
        heartbeats,
        detect_liveness_changes,
        run.outputs.table(_LIVENESS_MONITOR_NAME),
    )


def deadman_stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor gateway liveness in the stream, alerting only when a gateway stops or resumes sending."""
    messages = read_table(spark, data_dir, "sensor_messages").select(
        "host", "received_at"
    )
    return (
        run_replayed(messages, start_gateway_watch, order="received_at")
        .outputs.table(_LIVENESS_MONITOR_NAME)
        .read()
    )


def series_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's outages and whether they are ongoing."""
    return liveness.find_outages(read_table(spark, data_dir, "point_data"), SERIES_KEYS)


def late_point_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize point lateness per gateway, which determines the allowed lateness that windows need."""
    return reports.summarize_late_points(read_table(spark, data_dir, "point_data"))


def approx_sensor_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-gateway percentiles of the lag between sensor and collector timestamps."""
    return reports.estimate_clock_lag(read_table(spark, data_dir, "point_data"))


def stats_counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly increases of the engines' cumulative counters, which reset to zero on restart."""
    return reports.compute_counter_increases(
        INGEST_STATS.selection.scan(read_table(spark, data_dir, "point_writes"))
    )
