"""Shuffle billions of small fixed-width records in packed blocks to avoid Spark's per-row overhead."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx

from gaugeflow.llm.arrays import hash_range_index, release_memory, runs, sort_with_order

# The average number of records a task holds in memory at once, and the maximum number of shards it processes.
RECORDS_PER_SHARD = 1_500_000
_MAX_SHARDS_PER_TASK = 128

Columns = dict[str, np.ndarray]
TaskFunction = Callable[[int, Iterator[Columns]], Iterator[pa.RecordBatch]]


def task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the task count needed to stay within `max_per_task`, but at least the session's shuffle partitions."""
    return max(
        -(-total_size // max_per_task),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@dataclass(frozen=True)
class Sharding:
    """A partitioning of the hash space into equal ranges (shards), with `per_task` consecutive shards per task."""

    n_tasks: int
    per_task: int

    @classmethod
    def for_records(cls, spark: SparkSession, n_records: int) -> "Sharding":
        n_tasks = task_count(spark, n_records, RECORDS_PER_SHARD * _MAX_SHARDS_PER_TASK)
        return cls(n_tasks, max(-(-n_records // (n_tasks * RECORDS_PER_SHARD)), 1))

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return hash_range_index(hashes, self.n_tasks * self.per_task)


def compute_range_bounds(df: DataFrame, column: Column, n_partitions: int) -> list[int]:
    """Return ascending bounds that split the rows into at most `n_partitions` ranges of roughly equal size."""
    quantiles = [i / n_partitions for i in range(1, n_partitions)]
    return (
        sorted(
            set(
                df.agg(percentile_approx(column, quantiles, 20 * n_partitions)).first()[
                    0
                ]
                or ()
            )
        )
        if quantiles
        else []
    )


class BlockLayout:
    """A record layout. A block is one Spark row holding an input chunk's records for one shard in columnar form."""

    def __init__(self, **dtypes: str) -> None:
        self.dtypes = dtypes
        self.schema = ", ".join(["shard long", *(f"{name} binary" for name in dtypes)])

    def pack(self, shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into one block per shard, preserving their order within each shard."""
        order = slice(None)
        if (shards[1:] < shards[:-1]).any():
            order = sort_with_order(shards)[1]
        shards = shards[order]
        starts, _ = runs(shards)
        blocks = {"shard": pa.array(shards[starts], pa.int64())}
        for name, dtype in self.dtypes.items():
            values = np.ascontiguousarray(columns[name][order], dtype)
            offsets = (np.append(starts, len(shards)) * values.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
            blocks[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        return pa.record_batch(blocks)

    def unpack(self, blocks: Iterable[pa.RecordBatch]) -> Columns:
        buffers = {name: bytearray() for name in self.dtypes}
        for batch in blocks:
            for name, buffer in buffers.items():
                buffer += b"".join(batch[name].to_pylist())
        return {
            name: np.frombuffer(buffers[name], dtype)
            for name, dtype in self.dtypes.items()
        }

    def by_shard(
        self,
        blocks: DataFrame,
        sharding: Sharding,
        shard_fn: Callable[[Columns], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply `shard_fn` to the records of each non-empty shard."""

        def process_shards(
            _: int, shards: Iterator[Columns]
        ) -> Iterator[pa.RecordBatch]:
            yield from (
                shard_fn(records)
                for records in shards
                if any(map(len, records.values()))
            )
            release_memory()

        return self.by_task(blocks, sharding, process_shards, schema)

    def by_task(
        self, blocks: DataFrame, sharding: Sharding, task_fn: TaskFunction, schema: str
    ) -> DataFrame:
        """Call `task_fn` once per non-empty task, with the task index and an iterator over all its shards in order."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = next(batches, None)

            def iter_shard_blocks(shard: int) -> Iterator[pa.RecordBatch]:
                nonlocal pending
                while pending is not None and (
                    n := np.searchsorted(
                        pending["shard"].to_numpy(), shard, side="right"
                    )
                ):
                    yield pending[:n]
                    pending = pending[n:] if n < len(pending) else next(batches, None)

            if pending is not None:
                task_index = pending["shard"][0].as_py() // sharding.per_task
                task_shards = range(
                    task_index * sharding.per_task, (task_index + 1) * sharding.per_task
                )
                yield from task_fn(
                    task_index,
                    (self.unpack(iter_shard_blocks(shard)) for shard in task_shards),
                )

        partitioned = blocks.repartitionById(
            sharding.n_tasks, expr(f"int(shard div {sharding.per_task})")
        )
        return partitioned.sortWithinPartitions("shard").mapInArrow(
            process_partition, schema
        )
