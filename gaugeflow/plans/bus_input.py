"""Bus ingestion service that stores subscribed messages as points and maintains running counters."""

import uuid
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence
from pyspark.sql.types import StructType

from gaugeflow.files import Location
from gaugeflow.functions.times import floor_time
from gaugeflow.operators.layouts import to_mixed
from gaugeflow.plans.tasks import TableSink
from gaugeflow.schemas import BUS_MESSAGES, MIXED_POINTS, STATS_DB
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sinks.store import PointStore
from gaugeflow.sources import bus
from gaugeflow.sources.inputs import BusInput
from gaugeflow.sources.scan import Selection
from gaugeflow.sources.subscriptions import route_to_subscribers
from gaugeflow.sources.tables import Source
from gaugeflow.streaming import carried
from gaugeflow.streaming.micro_batch import MicroBatch, Pass
from gaugeflow.streaming.run import UNTIL_CAUGHT_UP, StreamRun

BUS_STREAM = "bus_input"

# Sink, reporting interval and integer field names for the running counters.
INGEST_STATS = TableSink("ingest", STATS_DB)
STATS_INTERVAL = "10s"
STATS_FIELDS = {
    "points_rx": "pointsRx",
    "read_fail": "readFail",
    "dropped_points_invalid": "droppedPointsInvalid",
    "points_tx": "pointsTx",
    "batches_tx": "batchesTx",
    "batches_tx_fail": "batchesTxFail",
}

_POLL_INTERVAL = "1s"


@dataclass(frozen=True)
class BusIngest:
    """Bus ingestion settings. Empty `db` and `rp` fall back to the defaults.

    Messages are buffered in checkpoint state until `batch_size` is reached or `batch_timeout` expires, then written as
    one batch. A backlog produces larger batches, capped in bytes by the run's pace. Each task writes its input split
    to one file per measurement, so `spark.sql.files.maxPartitionBytes` controls the file size.

    If `interfaces` is set, a message is stored once per subscription that delivers it; otherwise each is stored once.
    If `stats_interval` is set, all six counters are stored in `INGEST_STATS`, and messages should arrive in time order.
    """

    db: str = ""
    rp: str = ""
    batch_size: int = 5_000
    batch_timeout: str = "10s"
    interfaces: DataFrame | None = None
    stats_interval: str | None = None

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError("the batch size must be above 0")

    def start(self, run: StreamRun, messages: Source) -> None:
        """Create the store and start the `BUS_STREAM` stream. Its counters are exposed through `run.counters`."""
        stream = run.read(messages)
        target = BusInput(messages, self.db, self.rp).everything
        run.outputs.store.table.declare(
            BUS_STREAM, _to_store_rows(bus.parse_messages(stream), target).schema
        )
        if self.stats_interval:
            INGEST_STATS.table(run.outputs).declare(
                BUS_STREAM, StructType.fromDDL(MIXED_POINTS)
            )
        batch_handler = partial(self._handle, run, target)
        run.each_batch(
            BUS_STREAM,
            stream,
            batch_handler,
            holds_back=True,
            timeout=self.batch_timeout,
        )

    def run(
        self,
        spark: SparkSession,
        input_path: str,
        output: str,
        state_path: str,
        keep_running: bool = False,
        more_to_come: bool = False,
    ) -> StreamRun:
        """Store each valid delivery as a point in the measurement named by its topic."""
        pace = replace(
            UNTIL_CAUGHT_UP,
            interval=_POLL_INTERVAL if keep_running else None,
            more_to_come=more_to_come,
        )
        with StreamRun(spark, output, state_path, pace) as run:
            self.start(run, Source(input_path, BUS_MESSAGES))
        return run

    def _handle(
        self, run: StreamRun, target: Selection, batch_df: DataFrame, batch: MicroBatch
    ) -> None:
        messages, n_messages = carried.buffer_until_size(
            batch_df, batch, self.batch_size
        )
        counts_df = (
            self._store(run, target, messages, batch)
            if n_messages
            else _create_empty_counts(run.spark)
        )
        if self.stats_interval:
            points = _build_stats_points(counts_df, batch, self.stats_interval)
            INGEST_STATS.table(run.outputs).append(BUS_STREAM, batch.key, points)

    def _store(
        self, run: StreamRun, target: Selection, messages: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        """Write one batch and return its counter increments per interval."""
        parsed_df = batch.reuse(
            bus.parse_messages(self._deliveries(messages)).drop("payload", "publisher")
        )
        failures_dir = run.folder_of(BUS_STREAM) / "failed_writes" / batch.key
        written_df = _write(
            run.outputs.store,
            batch.key,
            _to_store_rows(parsed_df, target),
            failures_dir,
        )

        interval = self.stats_interval or STATS_INTERVAL
        tx_counts_df = written_df.groupBy(
            _floor_to_interval("point_time", interval)
        ).agg(count("*").alias("points_tx"))
        counts_df = _union_counts(_count_received(parsed_df, interval), tx_counts_df)
        totals = (
            counts_df.agg(*(F.sum(name).alias(name) for name in counts_df.columns[1:]))
            .fillna(0)
            .first()
            .asDict()
        )
        n_batches = min(totals["points_tx"], 1)
        run.count(BUS_STREAM, **totals, batches_tx=n_batches)

        # Messages with no subscriber still advance event time for the statistics.
        intervals_df = messages.select(
            _floor_to_interval("received_at", interval)
        ).distinct()
        batch_count_cols = lit(n_batches).alias("batches_tx"), lit(
            len(failures_dir.names())
        ).alias("batches_tx_fail")
        return _union_counts(
            counts_df,
            intervals_df,
            intervals_df.agg(
                F.max("interval_start").alias("interval_start"), *batch_count_cols
            ),
        )

    def _deliveries(self, messages: DataFrame) -> DataFrame:
        if self.interfaces is None:
            return messages
        routed_df = route_to_subscribers(messages, self.interfaces)
        return routed_df.withColumn(
            "delivery", explode(sequence(lit(1), "n_deliveries"))
        ).select(messages.columns)


def start_ingest_stats(
    run: StreamRun, messages: Source, interval: str = STATS_INTERVAL
) -> None:
    """Write only the three received-message counters to `INGEST_STATS`, without storing the messages' points."""

    def compute_stats(validated_df: DataFrame, batch: Pass) -> DataFrame:
        return _build_stats_points(
            _count_received(validated_df, interval), batch, interval
        )

    validated_df = bus.with_rejection_reason(run.read(messages)).select(
        "received_at", "reason"
    )
    run.append_each(
        "ingest_stats", validated_df, compute_stats, INGEST_STATS.table(run.outputs)
    )


def read_stats(outputs: Outputs) -> DataFrame:
    """Read the stored statistics as one row per interval, with `stats_time` and one column per counter."""
    counter_cols = (
        col("fields_int")[field].alias(name) for name, field in STATS_FIELDS.items()
    )
    return (
        INGEST_STATS.table(outputs)
        .read()
        .select(col("point_time").alias("stats_time"), *counter_cols)
    )


def _to_store_rows(parsed_df: DataFrame, target: Selection) -> DataFrame:
    return PointStore.arrange(bus.to_points(parsed_df, target.db, target.rp))


def _write(
    store: PointStore, batch_key: str, points: DataFrame, failures_dir: Location
) -> DataFrame:
    """Append points and return them as stored. On failure, write a marker file for the retrying run to count."""
    try:
        store.table.append(BUS_STREAM, batch_key, points)
    except Exception as exc:
        (failures_dir / uuid.uuid4().hex).write_json(type(exc).__name__)
        raise
    return store.table.appended(BUS_STREAM, batch_key)


def _create_empty_counts(spark: SparkSession) -> DataFrame:
    return spark.range(0).selectExpr(
        "timestamp(NULL) AS interval_start", *(f"id AS {name}" for name in STATS_FIELDS)
    )


def _union_counts(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _floor_to_interval(time_col: str, interval: str) -> Column:
    return floor_time(time_col, interval).alias("interval_start")


def _count_received(parsed_df: DataFrame, interval: str) -> DataFrame:
    return parsed_df.groupBy(_floor_to_interval("received_at", interval)).agg(
        *bus.counters()
    )


def _build_stats_points(counts_df: DataFrame, batch: Pass, interval: str) -> DataFrame:
    totals_df = carried.compute_running_totals(counts_df, batch, interval)
    return INGEST_STATS.to_rows(
        to_mixed(totals_df.withColumnsRenamed(STATS_FIELDS))
    ).to(StructType.fromDDL(MIXED_POINTS))
