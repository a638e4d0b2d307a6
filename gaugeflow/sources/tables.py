"""File-based tables with explicit schemas, for batch or streaming reads."""

import posixpath
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import schemas
from gaugeflow.files import Location
from gaugeflow.session import set_defaults

# Schemas of the tables in a data directory. Each table is stored as `<name>.parquet`.
TABLE_SCHEMAS = {
    "point_data": schemas.READINGS_SCHEMA,
    "ts_data": schemas.MACHINE_LOGS,
    "point_writes": schemas.MIXED_POINTS,
    "bus_messages": schemas.BUS_MESSAGES,
    "sensor_messages": schemas.SENSOR_MESSAGES,
    "training_set": schemas.TRAINING_SET,
    "training_lines": schemas.TRAINING_LINES,
    "task_specs": schemas.TASK_LIST,
    "subscription_rules": schemas.SUBSCRIPTION_RULES,
    "bus_interfaces": schemas.BUS_INTERFACES,
}

# Telemetry compresses well and is expensive to parse, so even a batch of a few megabytes is worth parallelizing.
_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "512k"}


@dataclass(frozen=True)
class Source:
    """A file source: either a single file or a directory that receives new files."""

    path: str
    schema: str
    file_format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        set_defaults(spark, _SCAN_SETTINGS)
        return spark.read.load(self.path, self.file_format, self.schema)

    def read_stream(
        self, spark: SparkSession, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        set_defaults(spark, _SCAN_SETTINGS)
        path = self.path
        if Location(spark, path).is_file():
            # Streaming file sources require a directory or a glob, so express a single file as a glob.
            folder, name = (
                re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", part)
                for part in posixpath.split(path)
            )
            path = posixpath.join(folder, f"{{{name}}}")
        return spark.readStream.load(
            path, self.file_format, self.schema, **options or {}
        )


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def table_source(data_dir: str, name: str) -> Source:
    return Source(table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return table_source(data_dir, name).read(spark)
