"""User functions of each kind, to run as they are or to start from. Each checks its options when it is made."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, unix_micros, when

from gaugeflow.functions.limits import ROUNDING_TOLERANCE
from gaugeflow.functions.numbers import is_finite
from gaugeflow.operators.frames import join_groups_null_safe
from gaugeflow.operators.medians import medians
from gaugeflow.operators.windows import WINDOW_BOUND_COLUMNS, Batches
from gaugeflow.scratch import materialize
from gaugeflow.udfs.detectors import MergeableDetector


@dataclass(frozen=True)
class DewPoint:
    """Per point: add `dew_point` by the Magnus formula, and drop the points for which that formula does not hold."""

    b: float = 17.62
    c: float = 243.12

    def __post_init__(self) -> None:
        if not (0 < self.b < math.inf and 45 < self.c < math.inf):
            raise ValueError("b must be above 0 and c above 45")

    def __call__(self, point: Column) -> Column:
        temperature = point["temperature"]
        humidity = point["humidity"]
        gamma = log(humidity / 100) + self.b * temperature / (self.c + temperature)
        holds = temperature.between(-45, 60) & (humidity > 0) & (humidity <= 100)
        return when(
            holds, point.withField("dew_point", self.c * gamma / (self.b - gamma))
        )


@dataclass(frozen=True)
class BatchOutliers:
    """Per batch: emit the readings further from its median than `spreads` times their median distance from it."""

    field: str = "temperature"
    spreads: float = 5.0
    min_points: int = 10

    def __post_init__(self) -> None:
        if not (self.spreads > 0 and self.min_points > 0):
            raise ValueError("spreads and min_points must be above 0")

    @property
    def adds(self) -> str:
        return f"`median_{self.field}` double, n_points bigint"

    def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch | None:
        rows, values = _get_finite_readings(batch, self.field)
        if len(values) < self.min_points:
            return None
        middle = _median(values)
        distances = np.abs(values - middle)
        outliers = rows[
            distances > self.spreads * _median(distances) + ROUNDING_TOLERANCE
        ]
        return _build_output_batch(
            batch, outliers, {f"median_{self.field}": middle, "n_points": len(values)}
        )

    def with_data_frames(self, batches: Batches) -> DataFrame:
        """The same rule for `hosts.over_batches`, which also suits batches that no task can hold."""
        keys = batches.keys
        median = f"median_{self.field}"
        readings = materialize(batches.points.filter(is_finite(self.field)))
        middles = medians(readings, keys, col(self.field)).withColumnsRenamed(
            {"median": median, "size": "n_points"}
        )
        centred = join_groups_null_safe(
            readings, middles.filter(col("n_points") >= self.min_points), keys
        )
        distance = F.abs(col(self.field) - col(median))
        measured = join_groups_null_safe(
            centred, medians(centred, keys, distance), keys
        )
        return measured.filter(
            distance > self.spreads * col("median") + ROUNDING_TOLERANCE
        ).drop("median", "size")


@dataclass(frozen=True)
class BatchMedians:
    """Over batches: reduce each to one point at its start, whose `field` is the exact median of its finite readings."""

    field: str = "temperature"

    def __call__(self, batches: Batches) -> Batches:
        found = medians(
            batches.points.filter(is_finite(self.field)),
            (*WINDOW_BOUND_COLUMNS, *batches.by),
            col(self.field),
        )
        stamps = unix_micros("window_start").alias("seq"), col("window_start").alias(
            "point_time"
        )
        return replace(
            batches,
            points=found.select(
                *stamps,
                *batches.by,
                col("median").alias(self.field),
                *WINDOW_BOUND_COLUMNS,
            ),
        )


@dataclass(frozen=True)
class RunningOutliers(MergeableDetector):
    """Per point, with state: emit the readings beyond `deviations` standard deviations of their sensor's past.

    It learns each sensor's normal level instead of being told a band, and is silent for the first `warm_up` readings.
    Its state is their number, their mean and the sum of their squared distances from it.
    """

    field: str = "temperature"
    deviations: float = 4.0
    warm_up: int = 30

    adds = "n_earlier bigint, earlier_mean double, earlier_deviation double"

    def __post_init__(self) -> None:
        if not (self.deviations > 0 and self.warm_up > 0):
            raise ValueError("deviations and warm_up must be above 0")

    def inspect(
        self, points: pa.RecordBatch, state: list | None
    ) -> tuple[pa.RecordBatch | None, list | None]:
        rows, values = _get_finite_readings(points, self.field)
        if len(values) == 0:
            return None, state
        n_known, origin, known_squares = state or (0, values[0], 0.0)
        # Element i describes the readings before values[i]; the last element describes them all.
        counts = n_known + np.arange(len(values) + 1)
        drift = np.cumulative_sum(values - origin, include_initial=True) / np.maximum(
            counts, 1
        )
        squares = (
            known_squares
            + np.cumulative_sum((values - origin) ** 2, include_initial=True)
            - counts * drift**2
        )
        means = origin + drift
        deviations = np.sqrt(np.maximum(squares, 0) / np.maximum(counts, 1))

        is_far = (
            np.abs(values - means[:-1])
            > self.deviations * deviations[:-1] + ROUNDING_TOLERANCE
        )
        found = np.flatnonzero(is_far & (counts[:-1] >= self.warm_up))
        added = {
            "n_earlier": counts[found],
            "earlier_mean": means[found],
            "earlier_deviation": deviations[found],
        }
        return _build_output_batch(points, rows[found], added), [
            int(counts[-1]),
            float(means[-1]),
            float(squares[-1]),
        ]

    def merge(self, earlier: list, later: list) -> list:
        (n_earlier, earlier_mean, earlier_squares), (
            n_later,
            later_mean,
            later_squares,
        ) = (earlier, later)
        n = n_earlier + n_later
        gap = later_mean - earlier_mean
        squares = earlier_squares + later_squares + gap * gap * n_earlier * n_later / n
        return [n, earlier_mean + gap * n_later / n, squares]


@dataclass(frozen=True)
class LevelShifts(MergeableDetector):
    """Per batch, with state: emit a batch's first reading if its median is over `jump` away from the previous one."""

    field: str = "temperature"
    jump: float = 1.0

    adds = "batch_median double, previous_median double"

    def __post_init__(self) -> None:
        if not self.jump >= 0:
            raise ValueError("jump must not be negative")

    def inspect(
        self, points: pa.RecordBatch, state: float | None
    ) -> tuple[pa.RecordBatch | None, float | None]:
        rows, values = _get_finite_readings(points, self.field)
        if len(values) == 0:
            return None, state
        median = _median(values)
        if state is None or abs(median - state) <= self.jump + ROUNDING_TOLERANCE:
            return None, median
        return (
            _build_output_batch(
                points, rows[:1], {"batch_median": median, "previous_median": state}
            ),
            median,
        )

    def merge(self, earlier: float, later: float) -> float:
        return later


def _get_finite_readings(
    points: pa.RecordBatch, field: str
) -> tuple[np.ndarray, np.ndarray]:
    """The row numbers and the values of the finite readings."""
    values = points[field].to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(np.isfinite(values))
    return rows, values[rows]


def _median(values: np.ndarray) -> float:
    """Several times as fast as `np.median` on a few dozen values."""
    in_order = np.sort(values)
    return float(in_order[(len(values) - 1) // 2] + in_order[len(values) // 2]) / 2


def _build_output_batch(
    points: pa.RecordBatch, rows: np.ndarray, added: dict[str, np.ndarray | float]
) -> pa.RecordBatch | None:
    if len(rows) == 0:
        return None
    emitted = points.take(rows)
    for name, values in added.items():
        emitted = emitted.append_column(name, pa.array(np.full(len(rows), values)))
    return emitted
