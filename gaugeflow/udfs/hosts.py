"""Hosts that turn a user's stateless function into a step of a task, from the cheapest to the most general."""

from collections.abc import Callable, Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnull, lag, struct

from gaugeflow.functions.fields import column
from gaugeflow.operators.frames import deduplicate
from gaugeflow.operators.windows import Batches
from gaugeflow.streaming.micro_batch import MicroBatchStep, Pass
from gaugeflow.udfs.transfer import (
    GROUP_START_COLUMN,
    extend_schema,
    coalesce_batches,
    iter_groups,
)


def per_point(function: Callable[[Column], Column]) -> Callable[[DataFrame], DataFrame]:
    """Host a function that gets one point, as a struct column, and returns it changed, or null to drop it.

    The function only builds an expression, so it runs inside the JVM at the speed of the built-in classifiers.
    """

    def step(points: DataFrame) -> DataFrame:
        returned = function(struct(*map(column, points.columns)))
        return (
            points.select(returned.alias("point"))
            .filter("point IS NOT NULL")
            .select("point.*")
        )

    return step


def per_chunk(
    function: Callable[[pa.RecordBatch], pa.RecordBatch], adds: str = ""
) -> Callable[[DataFrame], DataFrame]:
    """Host a Python function that judges points one by one but is handed some thousands at a time.

    It returns the points to emit, followed by the columns declared in `adds`, such as `"score double"`.
    """
    return lambda points: points.mapInArrow(
        lambda chunks: map(function, chunks), extend_schema(points, adds)
    )


def per_batch(
    function: Callable[[pa.RecordBatch], pa.RecordBatch | None], adds: str = ""
) -> MicroBatchStep:
    """Host a Python function that gets each batch whole, in time order and without copies.

    It returns the points to emit, followed by the columns declared in `adds`, or None. A batch must fit in a task's
    memory; if yours may not, write the function for `over_batches`.
    """

    def call_per_batch(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return coalesce_batches(map(function, iter_groups(chunks)))

    def step(batches: Batches, _: Pass) -> DataFrame:
        before = lag("seq").over(
            Window.partitionBy(*batches.keys).orderBy("point_time", "seq")
        )
        distinct = batches.points.withColumn(GROUP_START_COLUMN, before).filter(
            ~col(GROUP_START_COLUMN).eqNullSafe(col("seq"))
        )
        in_order = distinct.withColumn(GROUP_START_COLUMN, isnull(GROUP_START_COLUMN))
        return in_order.mapInArrow(call_per_batch, extend_schema(batches.points, adds))

    return MicroBatchStep(step)


def over_batches(function: Callable[[Batches], DataFrame | Batches]) -> MicroBatchStep:
    """Host a function that gets many whole batches at once as a DataFrame, without copies. They may be of any size."""
    return MicroBatchStep(
        lambda batches, _: function(
            replace(batches, points=deduplicate(batches.points))
        )
    )
