"""Time windows that group a stream of points into batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    to_json,
    unix_micros,
)

from gaugeflow.functions.fields import column
from gaugeflow.functions.times import duration_to_micros, shift_time, to_spark_interval
from gaugeflow.operators.frames import join_groups_null_safe

WINDOW = "window"
WINDOW_BOUND_COLUMNS = ("window_start", "window_end")
DEFAULT_LATENESS = "10s"


@dataclass(frozen=True)
class TimeWindow:
    """Epoch-aligned windows of length `period` that slide by `every`, with an inclusive start and an exclusive end.

    Windows are tumbling if the two are equal and overlap if `every` is shorter. If `every` is longer, each window
    covers the last `period` of its slide interval, and earlier points in that interval belong to no window.
    """

    period: str
    every: str

    def __post_init__(self) -> None:
        duration_to_micros(self.period)
        duration_to_micros(self.every)

    @classmethod
    def tumbling(cls, period: str) -> "TimeWindow":
        return cls(period, period)

    @property
    def overlaps(self) -> bool:
        return duration_to_micros(self.every) < duration_to_micros(self.period)

    def covered(self, points: DataFrame) -> DataFrame:
        """Return the points that fall within at least one window."""
        slide_us = duration_to_micros(self.every)
        gap_us = slide_us - duration_to_micros(self.period)
        return (
            points.filter(pmod(unix_micros("point_time"), lit(slide_us)) >= gap_us)
            if gap_us > 0
            else points
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Return one row per point and window, with a `window` grouping column that inherits the watermark."""
        # Spark rejects a slide longer than the window duration, so key such windows by the full slide interval.
        duration = self.period if self.overlaps else self.every
        window_col = F.window(
            "point_time", to_spark_interval(duration), to_spark_interval(self.every)
        )
        return self.covered(points).select("*", window_col)

    def with_bounds(self, df: DataFrame) -> DataFrame:
        """Replace the `window` column with `window_start` and `window_end`."""
        end = col(WINDOW)["end"]
        return df.withColumns(
            {
                "window_start": shift_time(end, -duration_to_micros(self.period)),
                "window_end": end,
            }
        ).drop(WINDOW)

    def cut(
        self,
        points: DataFrame,
        by: Sequence[str] = (),
        lateness: str = DEFAULT_LATENESS,
    ) -> "Batches":
        return Batches(self.with_bounds(self.assign(points)), self, tuple(by), lateness)


@dataclass(frozen=True)
class Batches:
    """`points` with their window bounds, forming one batch per window and `by` group.

    In streaming, a step that needs complete batches receives each one once the latest event time is `lateness` past
    its window end.
    """

    points: DataFrame
    window: TimeWindow
    by: tuple[str, ...]
    lateness: str

    @property
    def keys(self) -> tuple[str, ...]:
        return ("window_start", *self.by)


def point_order() -> Column:
    """Return the sort key for points: event time, then arrival order."""
    return struct("point_time", "seq")


def first_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first point per `keys` group. Can be reapplied to partial results to get the overall first."""
    return _select_point_per_group(points, keys, min_by)


def last_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last point per `keys` group. Can be reapplied to partial results to get the overall last."""
    return _select_point_per_group(points, keys, max_by)


def _select_point_per_group(
    points: DataFrame, keys: Sequence[str], agg_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    point = struct(*(column(name) for name in points.columns if name not in keys))
    selected_df = (
        points.groupBy(*keys)
        .agg(agg_fn(point, point_order()).alias("point"))
        .select(*keys, "point.*")
    )
    return selected_df.select(*map(column, points.columns))


def replace_tags(
    points: DataFrame, lookup_df: DataFrame, keys: Sequence[str], tags: Sequence[str]
) -> DataFrame:
    """Overwrite each point's `tags` from `lookup_df`, joined on `keys`, and flag changed points in `retagged`.

    `lookup_df` must have one row per key. Using the last points as the lookup gives every batch its last point's tags
    without ever collecting a whole batch in one place.
    """
    new_tags = col("_given")
    joined_df = join_groups_null_safe(
        points, lookup_df.select(*keys, struct(*tags).alias("_given")), keys
    )
    updates = {tag: new_tags[tag] for tag in tags} | {
        "retagged": to_json(struct(*tags)) != to_json(new_tags)
    }
    return joined_df.withColumns(updates).drop("_given")
