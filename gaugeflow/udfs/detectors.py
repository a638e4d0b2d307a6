"""A host for anomaly detectors that remember something about each series, across batches and restarts."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lag, lit, max_by, row_number
from pyspark.sql.pandas.types import to_arrow_schema

from gaugeflow.operators.series import SLICE, SeriesOrder, Slices
from gaugeflow.operators.windows import Batches
from gaugeflow.schemas import SERIES_KEYS
from gaugeflow.streaming.carried import HIGH_WATER_MARK, filter_unprocessed
from gaugeflow.streaming.micro_batch import MicroBatchStep, Pass
from gaugeflow.udfs.transfer import (
    GROUP_START_COLUMN,
    extend_schema,
    coalesce_batches,
    iter_groups,
)

_STATE_COLUMN = "_state"
_STATE_SCHEMA_FIELDS = (
    (SLICE, "int"),
    (HIGH_WATER_MARK, "bigint"),
    (_STATE_COLUMN, "string"),
)
_POINTS_PER_CALL = 10_000
# The slice number that puts a state from the batch before ahead of all slices.
_PREVIOUS_BATCH_SLICE = -1


class Detector(ABC):
    """A user's detector. Its options are its attributes; `adds` declares its new columns, as in `"score double"`."""

    adds = ""

    @abstractmethod
    def inspect(
        self, points: pa.RecordBatch, state: Any
    ) -> tuple[pa.RecordBatch | None, Any]:
        """Judge the next points of one series, given the state after its earlier ones, at first None.

        Returns the points to emit, followed by the `adds` columns, and the new state, which must be fit for JSON.
        """


class MergeableDetector(Detector):
    """A detector whose states can be put together, so that many tasks can share one fast series.

    Any other detector is sequential by nature: one task works through all of a series' points in a micro-batch.
    """

    @abstractmethod
    def merge(self, earlier: Any, later: Any) -> Any:
        """The state after two stretches of a series, from the state that each would have led to on its own."""


def hosted(detector: Detector, by: Sequence[str] = SERIES_KEYS) -> MicroBatchStep:
    """Make `detector` a step of a task. It never sees copies of a point.

    On a stream of points it gets those of each value of `by` in arrival order, some thousands at a time. After a
    window it gets whole batches, in time order for each value of the window's own `by`.
    """

    def step(flow: DataFrame | Batches, batch: Pass) -> DataFrame:
        windowed = isinstance(flow, Batches)
        points, keys = (flow.points, flow.by) if windowed else (flow, tuple(by))
        state = batch.state()
        before = (
            None if state.previous is None else _get_latest_states(state.previous, keys)
        )
        if windowed:
            by_window = Slices.of(points, SeriesOrder(keys, ("window_start",)))
            slices = replace(
                by_window,
                series=SeriesOrder(keys, ("window_start", "point_time", "seq")),
            )
        else:
            slices = Slices.of(
                batch.reuse(filter_unprocessed(points, batch, before, keys)),
                SeriesOrder(keys, ("seq",)),
            )
        # The emitted points and the new states come from one computation, so they are saved together.
        results = state.save(_DetectorRunner(detector, slices, windowed).run(before))
        return results.where(isnull(_STATE_COLUMN)).drop(
            SLICE, HIGH_WATER_MARK, _STATE_COLUMN
        )

    return MicroBatchStep(step)


def _get_latest_states(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    states = results.where(isnotnull(_STATE_COLUMN)).groupBy(*keys)
    latest = states.agg(
        F.max(HIGH_WATER_MARK).alias(HIGH_WATER_MARK),
        max_by(_STATE_COLUMN, SLICE).alias(_STATE_COLUMN),
    )
    return latest.where(isnotnull(_STATE_COLUMN))


@dataclass(frozen=True)
class _DetectorRunner:
    """States travel as rows among the points: one before the points of a slice, and one after its results."""

    detector: Detector
    slices: Slices
    windowed: bool

    def run(self, before: DataFrame | None) -> DataFrame:
        points = self.slices.rows
        is_cut = self.slices.is_cut
        keys = self.slices.series.keys
        blanks = {
            HIGH_WATER_MARK: lit(None).cast("bigint"),
            _STATE_COLUMN: lit(None).cast("string"),
        }
        no_states = points.select(*keys).limit(0).withColumns(blanks)
        before = no_states if before is None else before
        if is_cut is None or not isinstance(self.detector, MergeableDetector):
            return self._inspect(
                points.withColumn(SLICE, lit(0)), before.withColumn(SLICE, lit(0))
            )

        # Each slice of a long series is first run on its own. Merging those states gives the one it really starts from.
        alone = (
            self._inspect(points.where(is_cut), no_states)
            .where(isnotnull(_STATE_COLUMN))
            .select(*before.columns, SLICE)
        )
        per_slice = alone.unionByName(
            before.where(is_cut).withColumn(SLICE, lit(_PREVIOUS_BATCH_SLICE))
        )
        detector = self.detector
        starts = per_slice.groupBy(*keys).applyInArrow(
            lambda series: _compute_initial_states(detector, series), per_slice.schema
        )
        return self._inspect(
            points, starts.unionByName(before.where(~is_cut).withColumn(SLICE, lit(0)))
        )

    def _inspect(self, points: DataFrame, states: DataFrame) -> DataFrame:
        window = self.slices.window
        if self.windowed:
            starts_call = ~(
                lag("window_start").over(window) == col("window_start")
            ).eqNullSafe(True)
        else:
            starts_call = lag("seq").over(window).isNull() | (
                row_number().over(window) % _POINTS_PER_CALL == 0
            )
        rows = self.slices.without_copies(
            points.unionByName(states, allowMissingColumns=True), window
        )

        shown = points.drop(SLICE)
        schema = extend_schema(
            shown,
            ", ".join(
                filter(None, [self.detector.adds, *map(" ".join, _STATE_SCHEMA_FIELDS)])
            ),
        )
        place = (*self.slices.series.keys, SLICE)
        calls = _DetectorWorker(
            self.detector, place, tuple(shown.columns), to_arrow_schema(schema)
        )
        marked = rows.withColumn(GROUP_START_COLUMN, starts_call)
        return marked.mapInArrow(
            lambda chunks: coalesce_batches(calls.results(chunks)), schema
        )


@dataclass(frozen=True)
class _DetectorWorker:
    """The part that runs inside a task. The `place` columns tell one slice from the next."""

    detector: Detector
    place: tuple[str, ...]
    point_columns: tuple[str, ...]
    schema: pa.Schema

    def results(self, chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, groups in groupby(iter_groups(chunks), key=self._place_of):
            state = last_seq = None
            for rows in groups:
                if rows[_STATE_COLUMN][0].is_valid:
                    state = json.loads(rows[_STATE_COLUMN][0].as_py())
                    last_seq = rows[HIGH_WATER_MARK][0].as_py()
                    continue
                emitted, state = self.detector.inspect(
                    rows.select(self.point_columns), state
                )
                last_seq = rows["seq"][-1].as_py()
                if emitted:
                    blanks = [pa.nulls(len(emitted))] * len(_STATE_SCHEMA_FIELDS)
                    yield pa.record_batch(
                        emitted.columns + blanks, self.schema.names
                    ).cast(self.schema)
            saved = place | {
                HIGH_WATER_MARK: last_seq,
                _STATE_COLUMN: json.dumps(state),
            }
            yield pa.RecordBatch.from_pylist([saved], self.schema)

    def _place_of(self, rows: pa.RecordBatch) -> dict[str, Any]:
        return {name: rows[name][0].as_py() for name in self.place}


def _compute_initial_states(detector: MergeableDetector, series: pa.Table) -> pa.Table:
    """Give each slice of a series, which is one row here, the merged states of those before it."""
    starts, so_far = [], None
    for row in series.sort_by(SLICE).to_pylist():
        starts.append(
            row
            if row[SLICE] == _PREVIOUS_BATCH_SLICE
            else row | {_STATE_COLUMN: json.dumps(so_far)}
        )
        if (own := json.loads(row[_STATE_COLUMN])) is not None:
            so_far = own if so_far is None else detector.merge(so_far, own)
    return pa.Table.from_pylist(starts, series.schema)
