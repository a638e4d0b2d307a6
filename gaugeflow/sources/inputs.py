"""Task input types. Each converts the batch or streaming rows of a `Source` to points."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gaugeflow.schemas import DEFAULT_DB, DEFAULT_RP, SENSOR_DB
from gaugeflow.sources import bus
from gaugeflow.sources.collector import Collector
from gaugeflow.sources.scan import Selection
from gaugeflow.sources.subscriptions import ALL_TOPICS
from gaugeflow.sources.tables import Source


class Input(Protocol):
    source: Source

    def offers(self, selection: Selection) -> bool:
        """Return whether this input can contain points matching the selection."""

    def points(self, df: DataFrame, selection: Selection) -> DataFrame:
        """Return the points for a selection accepted by `offers`."""


@dataclass(frozen=True)
class MeasurementInput:
    """Input for wide points of a single measurement."""

    source: Source
    measurement: str
    db: str = SENSOR_DB
    rp: str = DEFAULT_RP

    def offers(self, selection: Selection) -> bool:
        return selection.overlaps(Selection(self.db, self.rp, self.measurement))

    def points(self, df: DataFrame, selection: Selection) -> DataFrame:
        return df.select(
            lit(self.measurement).alias("measurement"), *df.drop("measurement").columns
        )


@dataclass(frozen=True)
class MixedInput:
    """Input for mixed points from a subscription. `include` and `exclude` list (database, retention policy) pairs.

    If `include` is non-empty, only those pairs are read. Otherwise, all pairs not in `exclude` are read.
    """

    source: Source
    include: Collection[Collection[str]] = ()
    exclude: Collection[Collection[str]] = ()

    def offers(self, selection: Selection) -> bool:
        is_listed = (selection.db, selection.rp) in map(
            tuple, self.include or self.exclude
        )
        return is_listed == bool(self.include)

    def points(self, df: DataFrame, selection: Selection) -> DataFrame:
        return selection.scan(df)


@dataclass(frozen=True)
class BusInput:
    """Input for bus messages on the subscribed `topics`. Blank `db` and `rp` use the defaults; see `bus.to_points`."""

    source: Source
    db: str = ""
    rp: str = ""
    topics: Collection[str] = (ALL_TOPICS,)
    time_field: str | None = None

    @property
    def everything(self) -> Selection:
        return Selection(
            self.db if self.db.strip() else DEFAULT_DB,
            self.rp if self.rp.strip() else DEFAULT_RP,
        )

    def offers(self, selection: Selection) -> bool:
        is_subscribed = ALL_TOPICS in self.topics or selection.measurement in (
            None,
            *self.topics,
        )
        return is_subscribed and selection.overlaps(self.everything)

    def points(self, df: DataFrame, selection: Selection) -> DataFrame:
        """Convert messages to points. Invalid messages are dropped and counted in the streaming query's progress."""
        return bus.to_points(
            bus.parse_messages_with_metrics(self._heard(df, selection)),
            selection.db,
            selection.rp,
            self.time_field,
        )

    def refused(self, df: DataFrame, selection: Selection) -> DataFrame:
        """Return the invalid messages that `points` drops, with their rejection reasons."""
        return bus.refused(bus.with_rejection_reason(self._heard(df, selection)))

    def _heard(self, df: DataFrame, selection: Selection) -> DataFrame:
        """Filter messages by topic before any payload is parsed."""
        if ALL_TOPICS not in self.topics:
            df = df.filter(col("topic").isin(*self.topics))
        return (
            df
            if selection.measurement is None
            else df.filter(col("topic") == selection.measurement)
        )


@dataclass(frozen=True)
class CollectorInput:
    """Input for raw sensor messages."""

    source: Source
    collector: Collector = Collector()

    def offers(self, selection: Selection) -> bool:
        return selection.overlaps(
            Selection(SENSOR_DB, measurement=self.collector.measurement)
        )

    def points(self, df: DataFrame, selection: Selection) -> DataFrame:
        return self.collector.to_points(df)
