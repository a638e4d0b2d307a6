"""A task reads one selection of points, passes them through named nodes and writes them to a sink."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gaugeflow.functions.fields import is_mixed
from gaugeflow.operators.windows import WINDOW_BOUND_COLUMNS, first_points
from gaugeflow.plans.nodes import Call, Chain, Edge, Registry, Step
from gaugeflow.plans.standard_nodes import STANDARD_REGISTRY
from gaugeflow.schemas import DEFAULT_RP, SENSOR_DB
from gaugeflow.sinks import bus, log
from gaugeflow.sinks.append_table import AppendTable
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sources.scan import Selection
from gaugeflow.streaming.micro_batch import MicroBatchStep
from gaugeflow.streaming.run import StreamRun


class Sink(ABC):
    @abstractmethod
    def table(self, outputs: Outputs) -> AppendTable:
        """Return the sink's target table."""

    @abstractmethod
    def to_rows(self, points: DataFrame) -> DataFrame:
        """Convert points to the rows to append to the target table."""

    def from_batches(self) -> Step:
        """Return the step that selects the points to write when the sink's input is windowed."""
        return lambda batches: batches.points


@dataclass(frozen=True)
class TableSink(Sink):
    """Store points under a new measurement name, preserving their timestamps, tags and fields."""

    measurement: str
    db: str = SENSOR_DB
    rp: str = DEFAULT_RP

    @property
    def selection(self) -> Selection:
        return Selection(self.db, self.rp, self.measurement)

    def table(self, outputs: Outputs) -> AppendTable:
        return outputs.table(self.measurement, self.db, self.rp)

    def to_rows(self, points: DataFrame) -> DataFrame:
        column_names = (
            ("db", "rp", "measurement") if is_mixed(points) else ("measurement",)
        )
        return points.withColumns(
            {name: lit(getattr(self, name)) for name in column_names}
        )


@dataclass(frozen=True)
class BusSink(Sink):
    """Publish each point's fields to `topic`. For windowed input, only the first point of each batch is published."""

    topic: str
    publisher: str = bus.SAMPLE_PUBLISHER

    def table(self, outputs: Outputs) -> AppendTable:
        return outputs.outbox(self.publisher)

    def to_rows(self, points: DataFrame) -> DataFrame:
        window_columns = [
            name for name in WINDOW_BOUND_COLUMNS if name in points.columns
        ]
        return bus.to_messages(
            points, self.publisher, lit(self.topic), keep=window_columns
        )

    def from_batches(self) -> Step:
        return MicroBatchStep(
            lambda batches, _: first_points(batches.points, batches.keys)
        )


@dataclass(frozen=True)
class LogSink(Sink):
    """Write one line per point to the text log."""

    prefix: str

    def table(self, outputs: Outputs) -> AppendTable:
        return outputs.log

    def to_rows(self, points: DataFrame) -> DataFrame:
        return log.format_log_lines(points, lit(self.prefix))


@dataclass(frozen=True)
class Task:
    """A pipeline definition.

    `name` also identifies its checkpoint state. `scope` lists the (database, retention policy) pairs it may read.
    """

    name: str
    reads: Selection
    calls: Sequence[Call]
    sink: Sink
    scope: Collection[tuple[str, str]] | None = None

    def __post_init__(self) -> None:
        if self.scope is not None:
            self.reads.within(self.scope)

    def chain(self, registry: Registry = STANDARD_REGISTRY) -> Chain:
        """Build the full chain from input points to sink rows, for either batch or streaming input."""
        chain = registry.chain(*self.calls)
        if chain.gives == Edge.BATCHES:
            chain = chain.then(self.sink.from_batches())
        return chain.then(self.sink.to_rows)

    def start(
        self, run: StreamRun, points: DataFrame, registry: Registry = STANDARD_REGISTRY
    ) -> None:
        self.chain(registry).start(run, self.name, points, self.sink.table(run.outputs))
