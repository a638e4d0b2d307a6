"""Working folders in the shared place that the cluster names in `spark.checkpoint.dir`."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.files import Location


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique directory path that every executor can access."""
    return posixpath.join(
        _get_scratch_root(spark), f"gaugeflow-{label}-{uuid.uuid4().hex}"
    )


def create_run_dirs(spark: SparkSession) -> tuple[str, str]:
    """Return the output and checkpoint state directories for a fresh run."""
    return create_scratch_dir(spark, "output"), create_scratch_dir(spark, "state")


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to shared storage and read it back, so it is computed once and survives executor loss."""
    return _write_and_read_back(
        df, create_scratch_dir(df.sparkSession, "table"), partition_by
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a variant of `materialize` that writes to a dedicated temporary directory, which is deleted on exit."""
    temp_dir = Location(spark, create_scratch_dir(spark, "working"))

    def materialize_temp_table(
        df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        return _write_and_read_back(
            df, (temp_dir / uuid.uuid4().hex).path, partition_by
        )

    try:
        yield materialize_temp_table
    finally:
        temp_dir.delete()


def _write_and_read_back(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeflow-"))
    return sc.getCheckpointDir()
