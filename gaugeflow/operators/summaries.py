"""Time window statistics, kept as partial aggregates so that later points can be merged incrementally."""

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from gaugeflow.functions.numbers import finite
from gaugeflow.functions.times import floor_time, duration_to_micros, to_spark_interval
from gaugeflow.operators.frames import deduplicate
from gaugeflow.operators.windows import (
    WINDOW_BOUND_COLUMNS,
    WINDOW,
    TimeWindow,
    point_order,
)


@dataclass(frozen=True)
class Measure:
    """A statistic computed from partial aggregates.

    Each entry in `parts` pairs a per-point expression with an aggregate function that can merge its own results.
    """

    parts: tuple[tuple[Column, Callable[[Column], Column]], ...]
    finish: Callable[..., Column] = lambda value: value


def count(condition: Column | None = None) -> Measure:
    """Count all points, or only those matching `condition`, which must never evaluate to null."""
    return Measure(
        (((lit(1) if condition is None else condition).cast("bigint"), F.sum),)
    )


def count_finite(field: str) -> Measure:
    return count(finite(field).isNotNull())


def minimum(field: str) -> Measure:
    """Return a measure for the minimum finite value."""
    return Measure(((finite(field), F.min),))


def maximum(field: str) -> Measure:
    """Return a measure for the maximum finite value."""
    return Measure(((finite(field), F.max),))


def mean(field: str) -> Measure:
    """Return a measure for the mean of the finite values."""
    return Measure(((finite(field), F.sum), *count_finite(field).parts), try_divide)


def first_time() -> Measure:
    return Measure(((col("point_time"), F.min),))


def last_time() -> Measure:
    return Measure(((col("point_time"), F.max),))


def first_seq() -> Measure:
    return Measure(((point_order(), F.min),), lambda point: point["seq"])


def last_seq() -> Measure:
    return Measure(((point_order(), F.max),), lambda point: point["seq"])


@dataclass(frozen=True)
class WindowedSummary:
    """Named measures grouped by window and the `by` columns. Duplicate points count once.

    Points are first pre-aggregated into panes, the longest intervals that never cross a window boundary. Overlapping
    windows are then built by merging panes, so each point is aggregated once no matter how many windows contain it.
    """

    window: TimeWindow
    by: tuple[str, ...]
    measures: Mapping[str, Measure]

    @property
    def pane(self) -> str:
        return f"{math.gcd(duration_to_micros(self.window.period), duration_to_micros(self.window.every))}us"

    def of(self, points: DataFrame) -> DataFrame:
        """Compute the summary for a batch DataFrame."""
        return self.from_panes(self.panes(deduplicate(points)))

    def of_stream(self, points: DataFrame, lateness: str) -> DataFrame:
        """Compute the summary as a streaming aggregation, with state bounded by the watermark delay `lateness`."""
        deduped_df = points.withWatermark(
            "point_time", to_spark_interval(lateness)
        ).dropDuplicates(["seq", "point_time"])
        return self._finish(
            self.window.assign(deduped_df)
            .groupBy(*self.by, WINDOW)
            .agg(*self._of_points())
        )

    def panes(
        self, points: DataFrame, previous_panes: DataFrame | None = None
    ) -> DataFrame:
        """Compute partial aggregates per pane, merging in `previous_panes` if given.

        `points` must already be deduplicated. In the result, `point_time` is the pane's start time.
        """
        pane_start = floor_time("point_time", self.pane).alias("point_time")
        partials_df = self.window.covered(points).select(
            *self.by, pane_start, *(expr.alias(name) for name, expr, _ in self._parts())
        )
        partials_df = (
            partials_df
            if previous_panes is None
            else partials_df.unionByName(previous_panes)
        )
        return partials_df.groupBy(*self.by, "point_time").agg(*self._of_parts())

    def from_panes(self, panes: DataFrame) -> DataFrame:
        """Compute the summary from partial aggregates with one row per pane."""
        windowed_df = self.window.assign(panes)
        if duration_to_micros(self.window.period) != duration_to_micros(
            self.window.every
        ):
            windowed_df = windowed_df.groupBy(*self.by, WINDOW).agg(*self._of_parts())
        return self._finish(windowed_df)

    def _parts(self) -> Iterable[tuple[str, Column, Callable[[Column], Column]]]:
        for name, measure in self.measures.items():
            for index, (expr, agg_fn) in enumerate(measure.parts):
                yield f"{name}_{index}", expr, agg_fn

    def _of_points(self) -> list[Column]:
        return [agg_fn(expr).alias(name) for name, expr, agg_fn in self._parts()]

    def _of_parts(self) -> list[Column]:
        return [agg_fn(col(name)).alias(name) for name, _, agg_fn in self._parts()]

    def _finish(self, windowed_df: DataFrame) -> DataFrame:
        measure_cols = [
            measure.finish(
                *(col(f"{name}_{index}") for index in range(len(measure.parts)))
            ).alias(name)
            for name, measure in self.measures.items()
        ]
        return self.window.with_bounds(windowed_df).select(
            *self.by, *WINDOW_BOUND_COLUMNS, *measure_cols
        )
