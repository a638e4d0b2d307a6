"""Manage a group of streaming queries that share an output directory and a state directory for recovery."""

import logging
import math
import time
import uuid
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeflow.files import Location, safe_folder_name
from gaugeflow.functions.times import duration_to_micros, to_spark_interval
from gaugeflow.scratch import create_run_dirs
from gaugeflow.session import temporary_defaults
from gaugeflow.sinks.append_table import AppendTable
from gaugeflow.sinks.bus import Publisher
from gaugeflow.sinks.merge_table import MergeTable
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sources.replay import Replay
from gaugeflow.sources.tables import Source
from gaugeflow.streaming.counters import ProgressTotals
from gaugeflow.streaming.micro_batch import (
    CHECKPOINT,
    BatchHandler,
    MicroBatch,
    Pass,
    BatchPhase,
)

_log = logging.getLogger(__name__)

_POLL_SECONDS = 0.02

# RocksDB keeps operator state off-heap, and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted file system, Spark's default checkpoint file manager spawns several processes per file rename.
_MOUNTED_STATE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for streams.

    With an `interval`, streams poll for new files at that interval indefinitely. Without one, they process the
    available files and stop. Either `max_files` or `max_bytes` limits the batch size.

    Streams that stop this way flush any open windows and intervals. Set `more_to_come` to keep them open for the
    next run instead.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int | None = None
    more_to_come: bool = False

    def read_options(self) -> dict[str, str]:
        limits = {
            "maxFilesPerTrigger": self.max_files,
            "maxBytesPerTrigger": self.max_bytes,
        }
        return {
            option: str(limit) for option, limit in limits.items() if limit is not None
        }

    def set_trigger(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=to_spark_interval(self.interval))


# Process a backlog in bounded batches so that caches stay small and a failure costs only one batch.
UNTIL_CAUGHT_UP = Pace(max_bytes=256 * 2**30)


@dataclass
class _BufferingStream:
    """A stream that may buffer rows for up to `timeout` seconds after its last flush time, `released`."""

    handler: BatchHandler
    timeout: float
    released: float = field(default_factory=time.monotonic)


class StreamRun:
    """Context manager that starts named streams and awaits their termination on exit.

    A later run with the same output and state directories resumes each stream without writing any row twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state_dir: str,
        pace: Pace = UNTIL_CAUGHT_UP,
        publishers: Mapping[str, Publisher] | None = None,
    ) -> None:
        self.spark = spark
        self.outputs = Outputs(spark, output, publishers)
        self._state = Location(spark, state_dir)
        self._pace = pace
        self._reaches_end = pace.interval is None and not pace.more_to_come
        self._id = uuid.uuid4().hex[:8]
        self._queries: dict[str, StreamingQuery] = {}
        self._totals = ProgressTotals()
        self._holding: dict[str, _BufferingStream] = {}

    def __enter__(self) -> Self:
        self.spark.streams.addListener(self._totals)
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        try:
            if exc_type is None:
                self._wait()
        finally:
            self.stop()
            self.spark.streams.removeListener(self._totals)

    def read(self, source: Source) -> DataFrame:
        return source.read_stream(self.spark, self._pace.read_options())

    def follow(self, table: AppendTable) -> DataFrame:
        """Stream from a table written by this run. Waits for finite streams to finish first so no rows are missed."""
        if self._pace.interval is None:
            self._wait()
        return table.read_stream(self._pace.read_options())

    def append(self, name: str, stream: DataFrame, table: AppendTable) -> None:
        """Start a stream that appends to a table."""
        self._start(name, table.stream_writer(name, stream))

    def append_each(
        self,
        name: str,
        stream: DataFrame,
        transform: Callable[[DataFrame, Pass], DataFrame],
        table: AppendTable,
    ) -> None:
        """Start a stream that applies `transform` to each micro-batch and appends the result to `table`."""
        # A dry run on an empty DataFrame catches errors early and provides the schemas for creating the tables.
        dry_run = Pass()
        quarantine = self.outputs.quarantine(name)
        table.declare(name, transform(self._no_rows(stream), dry_run).schema)
        for index, rejected_df in enumerate(dry_run.rejected):
            quarantine.declare(f"step_{index}", rejected_df.schema)

        def append_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
            table.append(name, batch.key, transform(batch_df, batch))

        self.each_batch(name, stream, append_batch, holds_back=dry_run.holds_back)

    def merge(
        self,
        name: str,
        stream: DataFrame,
        reduce: Callable[[DataFrame], DataFrame],
        table: MergeTable,
    ) -> None:
        """Start a stream that merges each batch into `table` using `reduce`, which must be unaffected by duplicates."""

        def merge_batch(batch_df: DataFrame, _: MicroBatch) -> None:
            table.merge(
                batch_df,
                lambda existing_df, new_df: reduce(existing_df.unionByName(new_df)),
            )

        table.create(stream.schema)
        self.each_batch(name, stream, merge_batch)

    def each_batch(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, MicroBatch], None],
        output_mode: str = "append",
        holds_back: bool = False,
        timeout: str | None = None,
    ) -> None:
        """Start a stream that calls `process_batch` on each micro-batch, then quarantines and counts rejected rows.

        With `holds_back`, the stream gets a flush batch at the end of input and every `timeout` while the run waits.
        """
        quarantine = self.outputs.quarantine(name)

        def process_and_quarantine(batch_df: DataFrame, batch: MicroBatch) -> None:
            process_batch(batch_df, batch)
            for index, rejected_df in enumerate(batch.rejected):
                quarantine.append(f"step_{index}", batch.key, rejected_df)
                self.count(
                    name,
                    quarantined=quarantine.appended(f"step_{index}", batch.key).count(),
                )

        handler = BatchHandler(
            process_and_quarantine, self._no_rows(stream), self.folder_of(name)
        )
        if holds_back:
            handler.resume()
        self._start(
            name, stream.writeStream.outputMode(output_mode).foreachBatch(handler)
        )
        if holds_back:
            self._holding[name] = _BufferingStream(
                handler, duration_to_micros(timeout) / 1e6 if timeout else math.inf
            )

    def folder_of(self, name: str) -> Location:
        """Return the directory that holds a stream's recovery state."""
        return self._state / safe_folder_name(name)

    def count(self, name: str, **counts: int) -> None:
        """Increment a stream's `counters`."""
        self._totals.count(self._query_name(name), counts)

    def counters(self, name: str) -> Counter[str]:
        """Return a stream's counters for this run as of its latest batch. Safe to call while the stream is running."""
        query = self._queries[name]
        for progress in query.recentProgress:
            self._totals.add(progress)
        totals = self._totals.of(query.name)
        # A failed batch terminates its stream and is retried by the next run.
        totals.update(batches_tx_fail=int(query.exception() is not None))
        return totals

    def catch_up(self) -> None:
        """Block until every stream has processed all available input."""
        for query in self._queries.values():
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all streams without flushing. Buffered rows remain in their state."""
        self._reaches_end = False
        for query in self._queries.values():
            query.stop()

    def _no_rows(self, stream: DataFrame) -> DataFrame:
        return self.spark.createDataFrame([], stream.schema).limit(0)

    def _query_name(self, name: str) -> str:
        return f"{name} ({self._id})"

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        if name in self._queries:
            raise ValueError(f"this run already has a stream named {name!r}")
        checkpoint = self.folder_of(name) / CHECKPOINT
        writer = writer.queryName(self._query_name(name)).option(
            "checkpointLocation", checkpoint.path
        )
        settings = _STATE_STORE_SETTINGS | (
            _MOUNTED_STATE_SETTINGS if self._state.scheme() == "file" else {}
        )
        with temporary_defaults(self.spark, settings):
            self._queries[name] = self._pace.set_trigger(writer).start()

    def _wait(self) -> None:
        """Poll all streams until they terminate and raise the first failure. Fail fast if they run indefinitely."""
        running, failures = dict(self._queries), []
        while running and not (failures and self._pace.interval):
            time.sleep(_POLL_SECONDS)
            for name, query in list(running.items()):
                buffering = self._holding.get(name)
                if query.isActive:
                    if (
                        buffering
                        and time.monotonic() - buffering.released >= buffering.timeout
                        and query.lastProgress
                    ):
                        buffering.released = time.monotonic()
                        buffering.handler.release(BatchPhase.TIMEOUT)
                    continue
                del running[name]
                if failure := query.exception():
                    _log.error("stream %r failed", name)
                    failures.append(failure)
                elif buffering and self._reaches_end:
                    buffering.handler.release(BatchPhase.END)
                if _log.isEnabledFor(logging.INFO):
                    _log.info(
                        "stream %r ended with %s", name, dict(self.counters(name))
                    )
        if failures:
            raise failures[0]


def run_replayed(
    points: DataFrame,
    start_streams: Callable[[StreamRun, Source], None],
    order: str = "seq",
) -> StreamRun:
    """Run order-sensitive streams over static `points`, whose files may be in any order.

    The points are replayed by the `order` column in parts of bounded size. Each part is one micro-batch, for which
    `start_streams` resumes the streams from their saved state. Returns the last run.
    """
    run_dirs = create_run_dirs(points.sparkSession)
    replay = Replay.in_parts(points, 2, order)
    for part_number, source in enumerate(replay.deliveries(), start=1):
        with StreamRun(
            points.sparkSession,
            *run_dirs,
            Pace(more_to_come=part_number < replay.n_parts),
        ) as run:
            start_streams(run, source)
    return run
