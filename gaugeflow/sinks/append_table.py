"""An append-only table with exactly-once streaming writes."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from gaugeflow.files import Location, safe_folder_name
from gaugeflow.sinks.labels import write_measurement_metadata
from gaugeflow.sources.scan import Selection

_SCHEMA_FILE = "_schema.json"
_BATCH_KEY_COLUMN = "batch_key"


@dataclass(frozen=True)
class AppendTable:
    """A table stored under `location` with one directory per writer, because Spark file sinks cannot share one.

    Each directory stores its schema, so the table supports batch and streaming reads even while it is empty.
    The `partition_by` columns must be strings. Single-measurement tables set `label`; see `write_measurement_metadata`.
    """

    location: Location
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    label: Selection | None = None

    def stream_writer(self, writer_name: str, stream: DataFrame) -> DataStreamWriter:
        """Return a file sink writer that targets the directory for `writer_name`."""
        writer_dir = self._create(writer_name, stream.schema, self.partition_by)
        return (
            stream.writeStream.format(self.file_format)
            .partitionBy(*self.partition_by)
            .option("path", writer_dir.path)
        )

    def declare(self, writer_name: str, schema: StructType) -> None:
        """Register a writer that will call `append`, creating the table if it does not exist."""
        self._create(writer_name, schema, (_BATCH_KEY_COLUMN, *self.partition_by))

    def append(self, writer_name: str, batch_key: str, df: DataFrame) -> None:
        """Append `df` atomically, unless this writer has already committed `batch_key`."""
        self.declare(writer_name, df.schema)
        if self._batch_folder(writer_name, batch_key).exists():
            # Force evaluation with a no-op write: Spark only commits streaming state for a batch that was computed.
            df.write.format("noop").mode("append").save()
        self._batch_folder(writer_name, batch_key).write_once(
            df, self.file_format, self.partition_by
        )

    def adopt(self, writer_name: str, batch_key: str, staging_dir: Location) -> None:
        """Commit staged files for a declared writer, unless it has already committed `batch_key`."""
        if not self._batch_folder(writer_name, batch_key).exists():
            self._batch_folder(writer_name, batch_key).adopt(staging_dir)

    def appended(self, writer_name: str, batch_key: str) -> DataFrame:
        """Read the rows written by a single `append` call."""
        stored_schema = _read_stored_schema(
            self.location / safe_folder_name(writer_name)
        )
        schema = StructType(
            [field for field in stored_schema if field.name != _BATCH_KEY_COLUMN]
        )
        return self.location.spark.read.load(
            self._batch_folder(writer_name, batch_key).path, self.file_format, schema
        )

    def exists(self) -> bool:
        return bool(self._folders())

    def read(self) -> DataFrame:
        return self._union(
            lambda schema, path: self.location.spark.read.load(
                path, self.file_format, schema
            )
        )

    def read_stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        """Read the table as a stream. Writers added after this call are not included."""
        spark = self.location.spark
        return self._union(
            lambda schema, path: spark.readStream.load(
                path, self.file_format, schema, **options or {}
            )
        )

    def _batch_folder(self, writer_name: str, batch_key: str) -> Location:
        return (
            self.location
            / safe_folder_name(writer_name)
            / f"{_BATCH_KEY_COLUMN}={safe_folder_name(batch_key)}"
        )

    def _folders(self) -> list[Location]:
        entries = (self.location / name for name in self.location.names())
        return [entry for entry in entries if (entry / _SCHEMA_FILE).exists()]

    def _union(self, load: Callable[[StructType, str], DataFrame]) -> DataFrame:
        dfs = [
            load(_read_stored_schema(writer_dir), writer_dir.path).drop(
                _BATCH_KEY_COLUMN
            )
            for writer_dir in self._folders()
        ]
        if not dfs:
            raise FileNotFoundError(f"there is no table at {self.location.path}")
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )

    def _create(
        self, writer_name: str, schema: StructType, partition_by: tuple[str, ...]
    ) -> Location:
        writer_dir = self.location / safe_folder_name(writer_name)
        data_fields = [
            field for field in schema.toNullable() if field.name not in partition_by
        ]
        new_schema = StructType(
            data_fields + [StructField(name, StringType()) for name in partition_by]
        )
        if not (writer_dir / _SCHEMA_FILE).exists():
            write_measurement_metadata(self.location, self.label)
            (writer_dir / _SCHEMA_FILE).write_json(new_schema.jsonValue())
        elif (
            stored_schema := _read_stored_schema(writer_dir).simpleString()
        ) != new_schema.simpleString():
            raise ValueError(
                f"{writer_name!r} wrote {stored_schema} to {writer_dir.path} before and would now write {new_schema.simpleString()}; "
                "run it under a new name"
            )
        return writer_dir


def _read_stored_schema(writer_dir: Location) -> StructType:
    return StructType.fromJson((writer_dir / _SCHEMA_FILE).read_json())
