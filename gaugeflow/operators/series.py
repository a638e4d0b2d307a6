"""Skew-safe window functions that never process a large series in a single task.

`Window.partitionBy(series)` sorts each series in a single task, and one high-rate sensor can send a third of all
points. This module uses a bounded sample to find the large series and the boundaries that split them into slices of
roughly equal size. Each slice is extended with what it needs from the preceding slices, either a few overlap rows or a
running total, and is then an ordinary window partition. Boundaries only affect how the work is distributed; results
are exact wherever they fall.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import and_, itemgetter

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    desc,
    from_json,
    inline,
    lag,
    lit,
    struct,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from gaugeflow.operators.frames import deduplicate
from gaugeflow.schemas import SERIES_KEYS

# Session config key for the approximate minimum number of rows per slice.
MIN_SLICE_ROWS_SETTING = "spark.gaugeflow.minSliceRows"
_MIN_SLICE_ROWS = 10_000
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 8
# Target number of slices per shuffle partition. A series is split only if it would fill a partition on its own.
_SLICES_PER_PARTITION = 4

# Helper columns: the slice ID, which increases along a series, and a flag for overlap rows, which are added to a slice
# only as lookback context.
SLICE = "_slice"
IS_OVERLAP = "_borrowed"
_IS_DUPLICATE = "_is_copy"
_POSITION = "_position"

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


@dataclass(frozen=True)
class SeriesOrder:
    """The partition columns (`keys`) and sort columns (`order`) that define a series.

    Sort values must be non-null finite numbers or timestamps. Rows that match on both are duplicates and count once.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]


BY_TIME = SeriesOrder(SERIES_KEYS, ("point_time", "seq"))
BY_ARRIVAL = SeriesOrder(SERIES_KEYS, ("seq",))


@dataclass(frozen=True)
class Slices:
    """`rows` with a `SLICE` column. `is_cut` matches the rows of split series, and is None if no series was split."""

    rows: DataFrame
    series: SeriesOrder
    is_cut: Column | None

    @classmethod
    def of(cls, df: DataFrame, series: SeriesOrder) -> "Slices":
        """Count and sample a batch DataFrame, then split its large series into slices."""
        series_hash = xxhash64(lit(0), *series.keys)
        dtypes = dict(df.dtypes)
        order_cols = (
            unix_micros(name).alias(name) if dtypes[name] == "timestamp" else name
            for name in series.order
        )
        position = struct(series_hash.alias("_series"), *order_cols)
        sample = _sample_positions(df, position)
        if hot_keys := [
            pos[-1]
            for pos, n_samples in Counter(sample).items()
            if n_samples >= _SAMPLES_PER_SLICE
        ]:
            # Duplicates of one row cannot be split across slices. If they would fill a slice, deduplicate them before
            # the shuffle.
            is_hot_key = position[series.order[-1]].isin(hot_keys)
            df = df.filter(~is_hot_key).unionByName(deduplicate(df.filter(is_hot_key)))

        samples_by_series = (
            list(positions) for _, positions in groupby(sample, key=itemgetter(0))
        )
        boundaries = [
            boundary
            for positions in samples_by_series
            if len(positions) > _SAMPLES_PER_SLICE * _SLICES_PER_PARTITION
            for boundary in positions[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
        ]
        if not boundaries:
            return cls(df.withColumn(SLICE, lit(0)), series, None)
        is_split = series_hash.isin(sorted({boundary[0] for boundary in boundaries}))
        return cls(
            _assign_slices(
                df.withColumn(_POSITION, when(is_split, position)), boundaries
            ),
            series,
            is_split,
        )

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.series.keys, SLICE).orderBy(*self.series.order)

    def look_back(self, n_preceding: int, transform: WindowTransform) -> DataFrame:
        """Apply `transform(df, window)`, which adds columns using at most `n_preceding` earlier rows of `window`."""
        needs_overlap = self.is_cut is not None and n_preceding > 0
        return self._compute(
            transform,
            self._rows_before_slices(n_preceding) if needs_overlap else None,
            copies_disturb=n_preceding > 1,
        )

    def accumulate(
        self, aggregations: Mapping[str, Callable[[str], Column]]
    ) -> DataFrame:
        """Replace each column named in `aggregations` with its running aggregate from the start of the series.

        Each function must be able to merge its own partial results, like `F.max` and `F.sum`. Sums require
        deduplicated input.
        """

        def with_running_aggregates(df: DataFrame, window: WindowSpec) -> DataFrame:
            cumulative_window = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            return df.withColumns(
                {
                    name: agg_fn(name).over(cumulative_window)
                    for name, agg_fn in aggregations.items()
                }
            )

        return self._compute(
            with_running_aggregates,
            None if self.is_cut is None else self._totals_before_slices(aggregations),
        )

    def last_rows(self, n: int, rank_col: str) -> DataFrame:
        """Return the last `n` rows of each series, with their 1-based rank from the end in `rank_col`."""
        return self._ends(self.rows.drop(SLICE), self.series.keys, n, rank_col)

    def without_copies(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        """Drop duplicates. Sorting by `window` makes them adjacent, which avoids an extra shuffle."""
        return _drop_flagged_duplicates(self._mark_copies(df, window))

    def _mark_copies(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        matches_previous = (
            lag(name).over(window) == col(name) for name in self.series.order
        )
        return df.withColumn(_IS_DUPLICATE, reduce(and_, matches_previous))

    def _compute(
        self,
        transform: WindowTransform,
        overlap_df: DataFrame | None,
        copies_disturb: bool = False,
    ) -> DataFrame:
        """Apply `transform` to each slice and deduplicate.

        Duplicates that do not affect `transform` are dropped after it, so Spark needs only one pass for both.
        """
        df = self.rows.withColumn(IS_OVERLAP, lit(False))
        window = self.window
        if overlap_df is not None:
            df = df.unionByName(
                overlap_df.withColumn(IS_OVERLAP, lit(True)), allowMissingColumns=True
            )
        if copies_disturb:
            result_df = transform(self.without_copies(df, window), window)
        else:
            result_df = _drop_flagged_duplicates(
                transform(self._mark_copies(df, window), window)
            )
        return result_df.filter(~col(IS_OVERLAP)).drop(SLICE, IS_OVERLAP)

    def _ends(
        self, df: DataFrame, keys: tuple[str, ...], n: int, rank_col: str
    ) -> DataFrame:
        """Return the last `n` rows per group. Each task selects its local last rows before the shuffle."""
        desc_window = Window.partitionBy(*keys).orderBy(*map(desc, self.series.order))
        tail_df = df.withColumn(rank_col, dense_rank().over(desc_window)).filter(
            col(rank_col) <= n
        )
        return self.without_copies(tail_df, desc_window)

    def _rows_before_slices(self, n_preceding: int) -> DataFrame:
        """Return the `n_preceding` rows before each slice in its series. Only each slice's last rows are shuffled."""
        row_struct = struct(*(name for name in self.rows.columns if name != SLICE))
        tail_df = self._ends(
            self.rows.filter(self.is_cut),
            (*self.series.keys, SLICE),
            n_preceding,
            "_from_end",
        )
        series_window = Window.partitionBy(*self.series.keys).orderBy(
            *self.series.order
        )
        is_new_slice = (lag(SLICE).over(series_window) != col(SLICE)).alias(
            "follows_cut"
        )
        preceding = (
            collect_list(row_struct)
            .over(series_window.rowsBetween(-n_preceding, -1))
            .alias("before")
        )
        return (
            tail_df.select(SLICE, is_new_slice, preceding)
            .filter("follows_cut")
            .select(inline("before"), SLICE)
        )

    def _totals_before_slices(
        self, aggregations: Mapping[str, Callable[[str], Column]]
    ) -> DataFrame:
        """Return one row per slice that aggregates all preceding slices. It has no sort values, so it sorts first."""
        preceding = (
            Window.partitionBy(*self.series.keys)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            self.rows.filter(self.is_cut)
            .groupBy(*self.series.keys, SLICE)
            .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
            .withColumns(
                {
                    name: agg_fn(name).over(preceding)
                    for name, agg_fn in aggregations.items()
                }
            )
        )


def _drop_flagged_duplicates(df: DataFrame) -> DataFrame:
    return df.filter(f"{_IS_DUPLICATE} IS NOT TRUE").drop(_IS_DUPLICATE)


def _sample_positions(df: DataFrame, position: Column) -> list[Row]:
    """Collect a sorted sample of about `_SAMPLES_PER_SLICE` positions per slice, regardless of the row count."""
    conf = df.sparkSession.conf
    n_rows = df.count()
    n_slices = min(
        n_rows // int(conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS))),
        int(conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION,
        _MAX_SLICES,
    )
    if n_slices <= _SLICES_PER_PARTITION:
        return []
    fraction = min(1.0, n_slices * _SAMPLES_PER_SLICE / n_rows)
    return sorted(
        row[0]
        for row in df.sample(fraction=fraction, seed=0).select(position).collect()
    )


def _assign_slices(df: DataFrame, boundaries: list[Row]) -> DataFrame:
    """Set `SLICE` to the number of sorted `boundaries` at or before each row's position, using binary search."""
    bounds_array = from_json(
        lit(json.dumps([row.asDict() for row in boundaries])),
        ArrayType(df.schema[_POSITION].dataType),
    )
    slice_id = col(SLICE)
    position = col(_POSITION)
    df = df.withColumn(SLICE, lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        probe = slice_id + (1 << bit)
        df = df.withColumn(
            SLICE,
            when(try_element_at(bounds_array, probe) <= position, probe).otherwise(
                slice_id
            ),
        )
    return df.drop(_POSITION)
