"""Stateful streaming operators that persist a small state table between micro-batches.

`applyInPandasWithState` sends all new points of a series to one task. These operators instead prepend the state rows
to the micro-batch and apply the batch operators, which run in the JVM and split high-volume series into slices.
Run them with `StreamRun.append_each`, or as task steps.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    row_number,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    xxhash64,
)

from gaugeflow.functions.limits import NORMAL_BAND, Band
from gaugeflow.functions.numbers import is_finite
from gaugeflow.functions.times import duration_to_micros, shift_time
from gaugeflow.operators import liveness
from gaugeflow.operators.alerts import LEVEL_CHANGED, with_alert_levels
from gaugeflow.operators.frames import join_groups_null_safe
from gaugeflow.operators.series import BY_ARRIVAL, WindowTransform, SeriesOrder, Slices
from gaugeflow.operators.smoothing import MOVING_AVERAGE_SIZE, with_moving_average
from gaugeflow.operators.windows import Batches
from gaugeflow.streaming.micro_batch import Pass, BatchPhase, StepState

# State column holding the highest `seq` processed for each series.
HIGH_WATER_MARK = "_handled_through"
_POSITION_FROM_END = "_from_series_end"


def level_changes(
    points: DataFrame, batch: Pass, band: Band = NORMAL_BAND, field: str = "temperature"
) -> DataFrame:
    """Compute `alerts.level_changes` in arrival order, keeping each series' last point in state."""
    levels_df = _apply_lookback(
        points, batch, 1, lambda df, window: with_alert_levels(df, window, band, field)
    )
    return levels_df.where(LEVEL_CHANGED)


def moving_average(
    points: DataFrame,
    batch: Pass,
    field: str = "temperature",
    size: int = MOVING_AVERAGE_SIZE,
    output: str = "m_average",
) -> DataFrame:
    """Compute `smoothing.moving_average` in arrival order. State holds each series' last `size - 1` finite readings."""
    readings = points.where(is_finite(field))
    return _apply_lookback(
        readings,
        batch,
        size - 1,
        lambda df, window: with_moving_average(df, window, field, size, output),
    )


def _apply_lookback(
    points: DataFrame, batch: Pass, lookback_rows: int, transform: WindowTransform
) -> DataFrame:
    state = batch.state()
    high_water_marks = None
    if state.previous is not None:
        high_water_marks = state.previous.where(
            col(_POSITION_FROM_END) == 1
        ).withColumnRenamed("seq", HIGH_WATER_MARK)
    input_df = filter_unprocessed(
        points, batch, high_water_marks, BY_ARRIVAL.keys
    ).withColumn(_POSITION_FROM_END, lit(None).cast("int"))
    if state.previous is not None:
        input_df = state.previous.unionByName(input_df)
    slices = Slices.of(batch.reuse(input_df), BY_ARRIVAL)
    state.save(slices.last_rows(max(lookback_rows, 1), _POSITION_FROM_END))
    return (
        slices.look_back(lookback_rows, transform)
        .where(isnull(_POSITION_FROM_END))
        .drop(_POSITION_FROM_END)
    )


def filter_unprocessed(
    points: DataFrame,
    batch: Pass,
    high_water_marks: DataFrame | None,
    keys: Sequence[str],
) -> DataFrame:
    """Drop points whose `seq` is at or below their series' `HIGH_WATER_MARK`.

    A point at the mark is a duplicate. A point below it may be a duplicate or a late arrival; either way, its series
    has already advanced past it, so it is quarantined as `out_of_order`.
    """
    if high_water_marks is None:
        batch.set_aside(_with_reason("out_of_order", points.limit(0)))
        return points
    joined_df = join_groups_null_safe(
        points, high_water_marks.select(*keys, HIGH_WATER_MARK), keys, "left"
    )
    batch.set_aside(
        _with_reason(
            "out_of_order",
            joined_df.where(f"seq < {HIGH_WATER_MARK}").drop(HIGH_WATER_MARK),
        )
    )
    return joined_df.where(
        f"{HIGH_WATER_MARK} IS NULL OR seq > {HIGH_WATER_MARK}"
    ).drop(HIGH_WATER_MARK)


def whole_windows(batches: Batches, batch: Pass) -> Batches:
    """Buffer each window's points until the latest event time is `lateness` past the window end, or the input ends.

    Points whose window has already been emitted are quarantined as `late`. See `streaming.rollups` for results that
    are updated by late data.
    """
    buffer_state = batch.state()
    watermark_state = batch.note()
    window_end = unix_micros("window_end")
    points = batch.reuse(batches.points)
    is_late = (
        lit(False)
        if watermark_state.previous is None
        else window_end <= watermark_state.previous
    )
    batch.set_aside(_with_reason("late", points.where(is_late)))
    buffered_df = _union_with_previous(buffer_state.previous, points.where(~is_late))
    candidate_watermark = (
        F.max(window_end)
        if batch.ends_input()
        else F.max(unix_micros("point_time")) - duration_to_micros(batches.lateness)
    )
    watermark = watermark_state.save(
        buffered_df.agg(
            greatest(candidate_watermark, lit(watermark_state.previous))
        ).first()[0]
    )
    buffer_state.save(buffered_df.where(window_end > watermark))
    return replace(batches, points=buffered_df.where(window_end <= watermark))


def buffer_until_size(df: DataFrame, batch: Pass, size: int) -> tuple[DataFrame, int]:
    """Buffer rows until the buffer reaches `size`, times out or the input ends.

    Return the flushed rows and their count, capped at `size`. No state is saved until rows first need buffering.
    """
    buffer_state = batch.state()
    buffered_df = _union_with_previous(buffer_state.previous, df)
    n_buffered = len(buffered_df.select().take(size))
    if n_buffered >= size or batch.phase != BatchPhase.INPUT:
        if buffer_state.previous is not None:
            buffer_state.save(buffered_df.limit(0))
        return buffered_df, n_buffered
    buffer_state.save(buffered_df.repartition(1))
    return buffered_df.limit(0), 0


@dataclass(frozen=True)
class DeadmanMonitor:
    """Runs `liveness.detect_liveness_changes` on a time-ordered stream. State holds each sender's last two intervals.

    Event time advances with the latest point from any sender, so an inactive sender is reported without sending again.
    A late point for an already reported interval shows that its sender is currently alive, so it is counted in the
    open interval and also recorded in the quarantine as `counted_late`.
    """

    by: Sequence[str] = ()
    interval: str = liveness.DEADMAN_INTERVAL
    threshold: float = liveness.DEADMAN_THRESHOLD

    def __post_init__(self) -> None:
        duration_to_micros(self.interval)
        if not self.threshold >= 0:
            raise ValueError("the threshold must not be negative")

    def __call__(
        self, points: DataFrame, batch: Pass, ticks: DataFrame | None = None
    ) -> DataFrame:
        """Return liveness changes in the intervals closed by this batch, as points timestamped at the interval start.

        `ticks` are clock points, treated as coming from an additional sender, and are never considered late.
        """
        state = batch.state()
        watermark_state = batch.note()
        batch.set_aside(
            _with_reason(
                "counted_late",
                points.where(
                    col("point_time") < _timestamp_literal(watermark_state.previous)
                ),
            )
        )
        counts = liveness.count_activity(
            _union_with_previous(ticks, points), self.by, self.interval
        )
        activity_df = batch.reuse(
            _merge_counts(state.previous, counts, self.by, watermark_state.previous)
        )
        position_from_end = row_number().over(
            Window.partitionBy(*self.by).orderBy(desc("interval_start"))
        )
        state.save(
            activity_df.withColumn(_POSITION_FROM_END, position_from_end)
            .where(col(_POSITION_FROM_END) <= 2)
            .drop(_POSITION_FROM_END)
        )
        return self._changes(activity_df).where(
            _is_newly_closed(
                "point_time", activity_df, self.interval, batch, watermark_state
            )
        )

    def _changes(self, activity_df: DataFrame) -> DataFrame:
        changes = liveness.detect_liveness_changes(
            activity_df, self.by, self.interval, self.threshold
        )
        seq = xxhash64("interval_start", to_json(struct(lit(0), *self.by))).alias("seq")
        return changes.select(
            seq,
            col("interval_start").alias("point_time"),
            *self.by,
            "liveness",
            "collected",
        )


def compute_running_totals(counts: DataFrame, batch: Pass, interval: str) -> DataFrame:
    """Convert counts per `interval_start` to running totals, emitting one point at the end of each closed interval.

    Empty intervals also emit a point. Late counts for an already emitted interval are added to the open interval.
    """
    state = batch.state()
    watermark_state = batch.note()
    count_columns = counts.drop("interval_start").columns
    counts = batch.reuse(
        _merge_counts(state.previous, counts, (), watermark_state.previous)
    )
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns]
    state.save(
        counts.agg(F.max("interval_start").alias("interval_start"), *sums).where(
            "interval_start IS NOT NULL"
        )
    )

    all_intervals = liveness.generate_intervals(counts, "interval_start", interval)
    interval_counts = (
        counts.unionByName(all_intervals, allowMissingColumns=True)
        .groupBy("interval_start")
        .agg(*sums)
    )
    totals = Slices.of(
        interval_counts, SeriesOrder((), ("interval_start",))
    ).accumulate(dict.fromkeys(count_columns, F.sum))
    return totals.where(
        _is_newly_closed("interval_start", counts, interval, batch, watermark_state)
    ).select(
        expr(f"unix_micros(interval_start) div {duration_to_micros(interval)}").alias(
            "seq"
        ),
        shift_time("interval_start", duration_to_micros(interval)).alias("point_time"),
        *count_columns,
    )


def _merge_counts(
    previous_counts: DataFrame | None,
    counts: DataFrame,
    keys: Sequence[str],
    watermark: int | None,
) -> DataFrame:
    clamped_df = counts.withColumn(
        "interval_start", greatest("interval_start", _timestamp_literal(watermark))
    )
    sums = (
        F.sum(name).alias(name) for name in counts.drop(*keys, "interval_start").columns
    )
    return (
        _union_with_previous(previous_counts, clamped_df)
        .groupBy(*keys, "interval_start")
        .agg(*sums)
    )


def _is_newly_closed(
    start_column: str,
    counts: DataFrame,
    interval: str,
    batch: Pass,
    watermark_state: StepState,
) -> Column:
    """Advance the watermark and match newly closed intervals. The latest interval stays open until the input ends."""
    candidate_watermark = unix_micros(F.max("interval_start")) + (
        duration_to_micros(interval) if batch.ends_input() else 0
    )
    watermark = watermark_state.save(
        counts.agg(
            greatest(candidate_watermark, lit(watermark_state.previous))
        ).first()[0]
    )
    is_closed = col(start_column) < _timestamp_literal(watermark)
    return (
        is_closed
        if watermark_state.previous is None
        else is_closed
        & (col(start_column) >= _timestamp_literal(watermark_state.previous))
    )


def _timestamp_literal(epoch_micros: int | None) -> Column:
    return timestamp_micros(lit(epoch_micros).cast("bigint"))


def _union_with_previous(previous_df: DataFrame | None, df: DataFrame) -> DataFrame:
    return df if previous_df is None else df.unionByName(previous_df)


def _with_reason(reason: str, df: DataFrame) -> DataFrame:
    return df.withColumn("reason", lit(reason))
