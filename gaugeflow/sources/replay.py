"""Replays stored points to streaming jobs, one part at a time, in their original arrival order."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size, unix_micros

from gaugeflow.files import Location
from gaugeflow.scratch import create_scratch_dir
from gaugeflow.sources.tables import Source

# Session config key for the target number of rows per replay part.
PART_ROWS_SETTING = "spark.gaugeflow.replayPartRows"
_DEFAULT_PART_ROWS = 1_000_000_000
_PART_COLUMN = "replay_part"


def _position(points: DataFrame, order: str) -> Column:
    return unix_micros(order) if (order, "timestamp") in points.dtypes else col(order)


def compute_replay_boundaries(
    points: DataFrame, n_parts: int, order: str = "seq"
) -> list[int]:
    """Return inclusive upper bounds for roughly equal parts, omitting the last. Small inputs yield fewer parts."""
    if n_parts < 2:
        return []
    quantiles = [part / n_parts for part in range(1, n_parts)]
    position = _position(points, order)
    boundaries, max_position = points.agg(
        percentile_approx(position, quantiles, 100 * n_parts), F.max(position)
    ).first()
    return sorted({min(boundary, max_position - 1) for boundary in boundaries or ()})


class Replay:
    """Stored points split at `cuts`, the inclusive upper bounds on the `order` column (microseconds for timestamps)."""

    def __init__(self, points: DataFrame, cuts: list[int], order: str = "seq") -> None:
        self._points = points
        self._part = size(
            F.filter(
                lit(cuts).cast("array<bigint>"),
                lambda boundary: boundary < _position(points, order),
            )
        )
        self.n_parts = len(cuts) + 1

    @classmethod
    def in_parts(
        cls, points: DataFrame, min_parts: int, order: str = "seq"
    ) -> "Replay":
        """Create a replay targeting `min_parts` parts, or more if needed to meet the `PART_ROWS_SETTING` size."""
        rows_per_part = int(
            points.sparkSession.conf.get(PART_ROWS_SETTING, str(_DEFAULT_PART_ROWS))
        )
        return cls(
            points,
            compute_replay_boundaries(
                points, max(min_parts, -(-points.count() // rows_per_part)), order
            ),
            order,
        )

    def parts(self) -> Iterator[DataFrame]:
        for folder in self._staged():
            yield self._source(folder.path).read(folder.spark)

    def deliveries(self) -> Iterator[Source]:
        """Move one complete part at a time into a new source directory, yielding the source after each move."""
        source_dir = Location(
            self._points.sparkSession,
            create_scratch_dir(self._points.sparkSession, "replay"),
        )
        for part_index, folder in enumerate(self._staged()):
            (source_dir / str(part_index)).adopt(folder)
            yield self._source((source_dir / "*").path)

    def _source(self, path: str) -> Source:
        return Source(path, self._points.schema.toDDL())

    def _staged(self) -> Iterator[Location]:
        """Stage the points in a single pass, without sorting, and yield each part's partition directory."""
        staging_dir = Location(
            self._points.sparkSession,
            create_scratch_dir(self._points.sparkSession, "parts"),
        )
        self._points.withColumn(_PART_COLUMN, self._part).write.partitionBy(
            _PART_COLUMN
        ).parquet(staging_dir.path)
        for part_index in range(self.n_parts):
            folder = staging_dir / f"{_PART_COLUMN}={part_index}"
            if not folder.exists():
                folder.write_once(self._points.limit(0))
            yield folder
