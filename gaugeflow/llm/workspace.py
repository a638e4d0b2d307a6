"""Intermediate tables and array files, kept in shared storage so that they survive executor loss."""

import posixpath
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from gaugeflow.files import Location
from gaugeflow.scratch import create_scratch_dir
from gaugeflow.session import temporary_defaults

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise `df` as Parquet and read it back. Upstream shuffle files are cleaned up immediately."""
    spark = df.sparkSession
    path = path or create_scratch_dir(spark, "result")
    with temporary_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """A temporary directory for an operator's intermediate data."""

    def __init__(self, spark: SparkSession) -> None:
        self.path = Location(spark, create_scratch_dir(spark, "work")).qualified()

    def new_path(self) -> str:
        return posixpath.join(self.path, uuid.uuid4().hex)

    def table(self, df: DataFrame) -> DataFrame:
        return stored(df, self.new_path())


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Create a workspace and delete it on exit."""
    work_dir = Workspace(spark)
    try:
        yield work_dir
    finally:
        Location(spark, work_dir.path).delete()


def is_mounted(path: str) -> bool:
    return urlsplit(path).scheme in ("", "file")


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    if is_mounted(path):
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix(
            "file:"
        ).removeprefix("//")
    return fs.FileSystem.from_uri(path)


def create_file(path: str) -> pa.NativeFile:
    """Open a new file from within a task. Use a unique name per task attempt, and return it in the task's result."""
    file_system, path = _resolve_file_system(path)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None)


def memory_map_file(path: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped on a mounted file system and read in full otherwise."""
    file_system, path = _resolve_file_system(path)
    with file_system.open_input_file(path) as file:
        return file.read_buffer()


def save_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named 1-D arrays to one uncompressed Arrow file."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
    )
    with create_file(path) as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write_batch(batch)


def load_arrays(path: str) -> dict[str, np.ndarray]:
    """Return read-only views of the arrays written by `save_arrays`."""
    batch = pa.ipc.open_file(memory_map_file(path)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def iter_column_values(batches: Iterable[pa.RecordBatch], column: str) -> Iterator:
    return (value for batch in batches for value in batch[column].to_pylist())
