"""A Parquet table that supports upserts, for clusters without a table format that provides MERGE."""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit, pmod, unix_micros, xxhash64
from pyspark.sql.types import StructType

from gaugeflow.files import MAX_RETAINED_VERSIONS, Location, VersionCleaner
from gaugeflow.functions.times import floor_time
from gaugeflow.session import temporary_defaults
from gaugeflow.sinks.labels import write_measurement_metadata
from gaugeflow.sources.scan import Selection

_PARTITION_COLUMN = "part"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def partition_by_time(time_col: Column | str, interval: str = "1h") -> Column:
    """Return a partition expression that floors `time_col` to `interval`, in epoch microseconds."""
    return unix_micros(floor_time(time_col, interval))


def partition_by_time_and_series(
    time_col: Column | str, interval: str, keys: Sequence[str], n_buckets: int
) -> Column:
    """Partition by time interval and a hash bucket of the series keys, so that a late point rewrites less data."""
    return concat_ws(
        "_",
        partition_by_time(time_col, interval),
        pmod(xxhash64(*keys), lit(n_buckets)),
    )


class MergeTable:
    """A copy-on-write table. A commit rewrites only the affected partitions to a new directory, then adds a version file.

    The latest version file maps every partition to its directory. Commits are therefore atomic for readers,
    and an interrupted write leaves only orphaned files. Concurrent writers are not supported.

    `partition` must evaluate to an integer or a path-safe string, and must be equal for rows with equal keys.
    """

    def __init__(
        self,
        location: Location,
        partition: Column | None = None,
        kept_versions: int = MAX_RETAINED_VERSIONS,
        label: Selection | None = None,
    ) -> None:
        self._location = location
        self._label = label
        self._partition = lit(0) if partition is None else partition
        self._own_files = VersionCleaner(kept_versions)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not (self._location / "versions").names():
            write_measurement_metadata(self._location, self._label)
            self._version_file(0).write_json(
                {"number": 0, "key": None, "schema": schema.jsonValue(), "folders": {}}
            )

    def read(self) -> DataFrame:
        version = self._latest()
        return self._read(version, version["folders"])

    def last_key(self) -> str | None:
        """Return the batch key of the latest commit."""
        return self._latest()["key"]

    def merge(
        self, updates: DataFrame, merge_fn: MergeFunction, batch_key: str | None = None
    ) -> None:
        """Write `merge_fn(existing rows, updates)` for the partitions affected by `updates`."""
        version = self._latest()
        existing_dirs = version["folders"]
        affected_partitions = (
            existing_dirs.keys() & self._partitions_of(updates) if existing_dirs else ()
        )
        self._write(
            version,
            merge_fn(self._read(version, affected_partitions), updates),
            existing_dirs,
            batch_key,
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.create(df.schema)
        self._write(self._latest(), df, {}, None)

    def _partitions_of(self, df: DataFrame) -> set[str]:
        return {
            f"{_PARTITION_COLUMN}={row[0]}"
            for row in df.select(self._partition).distinct().collect()
        }

    def _read(
        self, version: Mapping[str, Any], partitions: Collection[str]
    ) -> DataFrame:
        paths = [
            (self._location / version["folders"][partition]).path
            for partition in partitions
        ]
        spark = self._location.spark
        # Cap listing parallelism: by default, Spark launches a task per directory just to list a few files.
        with temporary_defaults(
            spark,
            {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
        ):
            df = spark.read.schema(StructType.fromJson(version["schema"])).parquet(
                *paths
            )
        return df if paths else df.limit(0)

    def _write(
        self,
        previous_version: Mapping[str, Any],
        df: DataFrame,
        base_dirs: dict[str, str],
        batch_key: str | None,
    ) -> None:
        version_number = previous_version["number"] + 1
        data_dir = f"data/{version_number}-{uuid.uuid4().hex}"
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, self._partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            (self._location / data_dir).path
        )
        new_dirs = {
            partition: f"{data_dir}/{partition}"
            for partition in (self._location / data_dir).names()
        }
        partition_dirs = base_dirs | new_dirs
        version = {
            "number": version_number,
            "key": batch_key,
            "schema": df.schema.jsonValue(),
            "folders": partition_dirs,
        }
        self._version_file(version_number).write_json(version)

        replaced_dirs = set(previous_version["folders"].values()) - set(
            partition_dirs.values()
        )
        self._own_files.note_change(
            made=[
                self._version_file(version_number),
                *(self._location / path for path in new_dirs.values()),
            ],
            replaced=[
                self._version_file(version_number - 1),
                *(self._location / path for path in replaced_dirs),
            ],
        )

    def _version_file(self, version_number: int) -> Location:
        return self._location / "versions" / f"{version_number:012d}.json"

    def _latest(self) -> dict[str, Any]:
        versions_dir = self._location / "versions"
        file_names = versions_dir.names()
        if not file_names:
            raise FileNotFoundError(f"there is no table at {self._location.path}")
        return (versions_dir / file_names[-1]).read_json()
