"""Two strategies for incrementally maintaining a table of windowed aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugeflow.files import Location, safe_folder_name
from gaugeflow.functions.times import floor_time
from gaugeflow.operators.frames import deduplicate
from gaugeflow.operators.summaries import WindowedSummary
from gaugeflow.operators.upserts import upsert_rows
from gaugeflow.sinks.merge_table import partition_by_time
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.streaming.micro_batch import MicroBatch
from gaugeflow.streaming.run import StreamRun

_SPAN_COLUMN = "span"


def start_summary(
    run: StreamRun,
    name: str,
    points: DataFrame,
    summary: WindowedSummary,
    lateness: str,
) -> None:
    """Start a streaming aggregation that upserts one row per window into the merge table `name`.

    Open windows and their points' `seq` values are kept in Spark's state store. This suits short batches, but points
    more than `lateness` behind the stream are dropped and reported as `dropped_late` in `run.counters`.
    """
    summary_df = summary.of_stream(points, lateness)
    keys = (*summary.by, "window_start")
    table = run.outputs.merged(name, partition_by_time("window_start"))
    table.create(summary_df.schema)

    def upsert_batch(updates_df: DataFrame, batch: MicroBatch) -> None:
        # Spark 4.1 fails to read back a cached batch that is marked as sorted. The shuffle clears that ordering.
        updates_df = batch.reuse(updates_df.repartition(*keys))
        table.merge(
            updates_df,
            lambda existing_df, new_df: upsert_rows(existing_df, new_df, keys),
        )

    run.each_batch(name, summary_df, upsert_batch, output_mode="update")


class Rollup:
    """A persisted `WindowedSummary` that aggregates each point exactly once, even if it is late or duplicated.

    No watermark is needed because the state is on disk: the panes and a ledger of every processed `seq`. Both are
    partitioned by event time into intervals of `span`. An increment reads and writes only the partitions that its
    points fall in, regardless of the size of the history.
    """

    def __init__(
        self, outputs: Outputs, name: str, summary: WindowedSummary, span: str = "1h"
    ) -> None:
        partition_expr = partition_by_time(floor_time("point_time", summary.pane), span)
        self._name = name
        self._summary = summary
        self._panes = outputs.merged(name, partition_expr)
        self._ledger = _Ledger(outputs.ledger(name), partition_expr)

    def start(self, run: StreamRun, points: DataFrame) -> None:
        """Start a stream that merges each micro-batch into the rollup."""
        self._panes.create(self._summary.panes(points).schema)
        covered_df = self._summary.window.covered(points)
        run.each_batch(
            self._name,
            covered_df,
            lambda batch_df, batch: self.add(batch.reuse(batch_df), batch.key),
        )

    def add(self, points: DataFrame, key: str) -> None:
        """Idempotently merge the increment identified by `key`. Retrying an interrupted increment completes it."""
        self._panes.create(self._summary.panes(points).schema)
        if self._ledger.holds(key):
            return
        last_key = self._panes.last_key()
        if key != last_key:
            if last_key is not None and not self._ledger.holds(last_key):
                raise RuntimeError(
                    f"the increment {last_key!r} was cut short and must be added again before {key!r}"
                )
            self._panes.merge(
                points,
                lambda existing_df, new_df: self._summary.panes(
                    self._ledger.unseen(new_df), existing_df
                ),
                key,
            )
        self._ledger.record(key, points)

    def read(self) -> DataFrame:
        return self._summary.from_panes(self._panes.read())


class _Ledger:
    """Tracks processed `seq` values, with one directory per time partition and one subdirectory per increment."""

    def __init__(self, location: Location, partition_expr: Column) -> None:
        self._location = location
        self._stretch = partition_expr.alias(_SPAN_COLUMN)

    def holds(self, key: str) -> bool:
        return self._receipt(key).exists()

    def unseen(self, points: DataFrame) -> DataFrame:
        """Return the unrecorded points, deduplicated. Duplicates share an event time and therefore a partition."""
        deduped_df = deduplicate(points)
        if not self._location.exists():
            return deduped_df
        seq_ranges = (
            points.groupBy(self._stretch)
            .agg(F.min("seq").alias("low"), F.max("seq").alias("high"))
            .collect()
        )
        lookup_ranges = [
            row
            for row in seq_ranges
            if (self._location / str(row[_SPAN_COLUMN])).exists()
        ]
        if not lookup_ranges:
            return deduped_df
        paths = [
            (self._location / str(row[_SPAN_COLUMN])).path for row in lookup_ranges
        ]
        processed_df = points.sparkSession.read.schema("seq bigint").parquet(
            *paths, recursiveFileLookup=True
        )
        in_range = col("seq").between(
            min(row.low for row in lookup_ranges),
            max(row.high for row in lookup_ranges),
        )
        return deduped_df.join(
            processed_df.filter(in_range).distinct(), "seq", "left_anti"
        )

    def record(self, key: str, points: DataFrame) -> None:
        with self._location.drafts(
            points.select("seq", self._stretch), _SPAN_COLUMN
        ) as staging_dirs:
            for partition, staging_dir in staging_dirs.items():
                target_dir = self._location / partition / safe_folder_name(key)
                if not target_dir.exists():
                    target_dir.adopt(staging_dir)
        self._receipt(key).write_json(key)

    def _receipt(self, key: str) -> Location:
        return self._location / "_recorded" / safe_folder_name(key)
