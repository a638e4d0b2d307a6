"""Batch many small groups together to reduce Arrow transfer overhead between Spark and Python.

`applyInArrow` incurs one transfer per group, and a one-minute window holds only about twenty points per sensor.
Here, sorted rows are transferred in regular-sized record batches, and each group is a view into one of them.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Boolean column that flags the first row of each group.
GROUP_START_COLUMN = "_starts_group"

_ARROW_BATCH_ROWS = 10_000
_MAX_BUFFERED_BATCHES = 500


def extend_schema(points: DataFrame, extra_ddl: str) -> StructType:
    """Return the schema of `points` with the columns in `extra_ddl` appended and all fields nullable."""
    return StructType(
        points.schema.fields
        + (StructType.fromDDL(extra_ddl).fields if extra_ddl else [])
    ).toNullable()


def iter_groups(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each group delimited by `GROUP_START_COLUMN`, without that column. Groups may span chunk boundaries."""
    buffer: list[pa.RecordBatch] = []
    for chunk in chunks:
        group_offsets = np.flatnonzero(
            chunk[GROUP_START_COLUMN].to_numpy(zero_copy_only=False)
        ).tolist()
        rows = chunk.drop_columns(GROUP_START_COLUMN)
        for index, (start, stop) in enumerate(pairwise([0, *group_offsets, len(rows)])):
            if index > 0 and buffer:
                yield _concat_batches(buffer)
                buffer = []
            if stop > start:
                buffer.append(rows.slice(start, stop - start))
    if buffer:
        yield _concat_batches(buffer)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch | None],
) -> Iterator[pa.RecordBatch]:
    """Combine small record batches into regular-sized ones, skipping any that are None or empty."""
    buffer, n_rows = [], 0
    for batch in filter(None, batches):
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _ARROW_BATCH_ROWS or len(buffer) >= _MAX_BUFFERED_BATCHES:
            yield _concat_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
