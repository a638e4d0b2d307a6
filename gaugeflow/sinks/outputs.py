"""Output directory layout: resolves every job output by name."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, SparkSession

from gaugeflow.files import Location, safe_folder_name
from gaugeflow.schemas import DEFAULT_RP, SENSOR_DB
from gaugeflow.sinks.append_table import AppendTable
from gaugeflow.sinks.bus import SAMPLE_PUBLISHER, Publisher
from gaugeflow.sinks.labels import read_measurement_metadata
from gaugeflow.sinks.merge_table import MergeTable
from gaugeflow.sinks.store import PointStore
from gaugeflow.sources.scan import Selection


class Outputs:
    """The sinks in an output directory, each created on first write. `publishers` defaults to the sample publisher."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        publishers: Mapping[str, Publisher] | None = None,
    ) -> None:
        self._root = Location(spark, folder)
        self.publishers = (
            {SAMPLE_PUBLISHER: Publisher()} if publishers is None else publishers
        )
        self.store = PointStore(self._root / "store")
        self.log = AppendTable(self._root / "log", file_format="text")
        self.models = self._root / "models"

    def table(
        self, name: str, db: str = SENSOR_DB, rp: str = DEFAULT_RP
    ) -> AppendTable:
        """Return the results table for a measurement."""
        folder = (
            self._root
            / "tables"
            / safe_folder_name(db)
            / safe_folder_name(rp)
            / safe_folder_name(name)
        )
        return AppendTable(folder, label=Selection(db, rp, name))

    def merged(
        self, name: str, partition: Column | None = None, measurement: str | None = None
    ) -> MergeTable:
        """Return a table that supports upserts. Only writers need to pass `partition` or override `measurement`."""
        label = Selection(SENSOR_DB, DEFAULT_RP, measurement or name)
        return MergeTable(
            self._root / "merged" / safe_folder_name(name), partition, label=label
        )

    def ledger(self, name: str) -> Location:
        """Return the directory that tracks which points the named merge table has ingested."""
        return self._root / "merged" / safe_folder_name(name) / "ledger"

    def outbox(self, publisher: str) -> AppendTable:
        """Return a publisher's outbox table. Unknown publishers raise an error to prevent silent message loss."""
        if publisher not in self.publishers:
            raise LookupError(
                f"there is no publisher named {publisher!r}; known are {sorted(self.publishers)}"
            )
        settings = self.publishers[publisher]
        folder = (
            settings.folder
            or (self._root / "outbox" / safe_folder_name(publisher)).path
        )
        return AppendTable(Location(self._root.spark, folder), settings.file_format)

    def quarantine(self, name: str) -> AppendTable:
        """Return the table of quarantined input rows and their reasons."""
        return AppendTable(self._root / "quarantine" / safe_folder_name(name))

    def recording(self, name: str) -> AppendTable:
        return AppendTable(self._root / "recordings" / safe_folder_name(name))

    def labelled_tables(self) -> Iterator[tuple[Selection, AppendTable | MergeTable]]:
        """Yield all results tables, then all merge tables, each with its exact measurement identifier."""
        for table_cls, subdir, depth in (
            (AppendTable, "tables", 3),
            (MergeTable, "merged", 1),
        ):
            folders = [self._root / subdir]
            for _ in range(depth):
                folders = [
                    folder / name for folder in folders for name in folder.names()
                ]
            yield from (
                (label, table_cls(folder))
                for folder in folders
                if (label := read_measurement_metadata(folder))
            )
