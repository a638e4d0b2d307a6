"""File utilities for any Hadoop-compatible file system."""

import hashlib
import json
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, regexp_replace, sha2, substring, when

# Names matching this pattern are used as folder names unchanged. Others may be too long, be hidden from Spark or
# differ only by case, so they are converted to a readable stem plus a digest.
_SAFE_NAME_PATTERN = "[a-z0-9][a-z0-9_]{0,63}"
_NON_ALPHANUMERIC_PATTERN = "[^A-Za-z0-9]"
_STEM_LENGTH = 32
_DIGEST_LENGTH = 16

# Retain replaced files for this many further versions so that in-flight reads can finish.
MAX_RETAINED_VERSIONS = 100


def safe_folder_name(name: str) -> str:
    """Convert any string to a folder name that is safe on every file system."""
    if re.fullmatch(_SAFE_NAME_PATTERN, name):
        return name
    digest = hashlib.sha256(name.encode()).hexdigest()[:_DIGEST_LENGTH]
    return f"{re.sub(_NON_ALPHANUMERIC_PATTERN, '', name)[:_STEM_LENGTH]}-{digest}"


def safe_folder_name_expr(name: Column) -> Column:
    """Build the column equivalent of `safe_folder_name`, for names read from the data."""
    stem = substring(
        regexp_replace(name, _NON_ALPHANUMERIC_PATTERN, ""), 1, _STEM_LENGTH
    )
    digest = substring(sha2(name, 256), 1, _DIGEST_LENGTH)
    return when(name.rlike(rf"^{_SAFE_NAME_PATTERN}\z"), name).otherwise(
        concat(stem, lit("-"), digest)
    )


def _generate_staging_name() -> str:
    return f"_draft-{uuid.uuid4().hex}"


class Location:
    """A file or folder accessed with the session's Hadoop configuration. `location / name` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, posixpath.join(self.path, name))

    def scheme(self) -> str:
        return self._hadoop()[0].getUri().getScheme()

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, which resolves identically on every machine."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._hadoop()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's non-hidden entries, or an empty list if it does not exist."""
        fs, path = self._hadoop()
        entries = fs.listStatus(path) if fs.exists(path) else []
        entry_names = (
            entries[index].getPath().getName() for index in range(len(entries))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read_json(self) -> Any:
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Create a JSON file atomically."""
        staging = self._draft()
        fs, path = staging._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.adopt(staging)

    def write_once(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write `df` to this folder atomically. Do nothing if the folder already exists."""
        if not self.exists():
            staging = self._draft()
            df.write.format(file_format).partitionBy(*partition_by).save(staging.path)
            self.adopt(staging)

    @contextmanager
    def drafts(self, df: DataFrame, by: str) -> Iterator[dict[str, "Location"]]:
        """Stage `df` in a hidden folder in one pass, partitioned by `by`, and yield each partition's location.

        Partition values must not need path escaping. Partitions not published with `adopt` are deleted on exit.
        """
        staging = self / _generate_staging_name()
        df.write.partitionBy(by).parquet(staging.path)
        try:
            yield {
                entry.partition("=")[2]: staging / entry for entry in staging.names()
            }
        finally:
            staging.delete()

    def adopt(self, staging: "Location") -> None:
        """Publish a staged file or folder by renaming it to this path, which must not exist."""
        fs, path = self._hadoop()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path.getParent())
        if not fs.rename(staging._hadoop()[1], path):
            raise OSError(f"could not rename {staging.path} to {self.path}")

    def delete(self) -> None:
        """Delete the file or folder recursively. Only use this on paths created by the current run."""
        fs, path = self._hadoop()
        fs.delete(path, True)

    def _draft(self) -> "Location":
        return (
            Location(self.spark, posixpath.dirname(self.path))
            / _generate_staging_name()
        )

    def _hadoop(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class VersionCleaner:
    """Deletes expired versions during a long run. Only paths whose creation it recorded are ever deleted."""

    def __init__(self, kept_versions: int = MAX_RETAINED_VERSIONS) -> None:
        self._kept_versions = kept_versions
        self._made: set[str] = set()
        self._replaced: deque[list[Location]] = deque()

    def note_change(
        self, made: Iterable[Location], replaced: Iterable[Location]
    ) -> None:
        tracked_replaced = [
            location for location in replaced if location.path in self._made
        ]
        self._made.difference_update(location.path for location in tracked_replaced)
        self._made.update(location.path for location in made)
        self._replaced.append(tracked_replaced)
        if len(self._replaced) > self._kept_versions:
            for location in self._replaced.popleft():
                location.delete()
