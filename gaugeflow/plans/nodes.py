"""Named pipeline nodes and step chains that are validated before any data is read."""

import inspect
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import StrEnum
from functools import partial
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame

from gaugeflow.operators.windows import Batches
from gaugeflow.sinks.append_table import AppendTable
from gaugeflow.streaming.carried import whole_windows
from gaugeflow.streaming.micro_batch import MicroBatchStep, Pass
from gaugeflow.streaming.run import StreamRun

Flow = DataFrame | Batches
Step = Callable[[Any], Flow] | MicroBatchStep


class WiringError(ValueError):
    """Raised when a task references an unknown node, or passes a node invalid options or the wrong input type."""


class Edge(StrEnum):
    """The type of data passed between steps: a DataFrame of individual points, or `Batches`."""

    STREAM = "a stream"
    BATCHES = "batches"


@dataclass(frozen=True)
class Node:
    """A node definition. `make` takes the node's options as keyword arguments and returns its step."""

    make: Callable[..., Step]
    wants: Edge = Edge.STREAM
    gives: Edge = Edge.STREAM


@dataclass(frozen=True)
class Call:
    """A task's reference to a registered node, with the options to pass to it."""

    name: str
    options: Mapping[str, Any] = field(default_factory=dict)


def call(name: str, /, **options: Any) -> Call:
    return Call(name, options)


class Registry(Mapping[str, Node]):
    """The nodes available to tasks, keyed by name."""

    def __init__(self) -> None:
        self._nodes: dict[str, Node] = {}

    def __getitem__(self, name: str) -> Node:
        return self._nodes[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._nodes)

    def __len__(self) -> int:
        return len(self._nodes)

    def register(
        self,
        name: str,
        factory: Callable[..., Step],
        wants: Edge = Edge.STREAM,
        gives: Edge = Edge.STREAM,
    ) -> None:
        if name in self:
            raise ValueError(f"there is a node named {name!r} already")
        self._nodes[name] = Node(factory, wants, gives)

    def chain(self, *calls: Call) -> "Chain":
        chain = Chain()
        for node_call in calls:
            if node_call.name not in self:
                raise WiringError(
                    f"there is no node named {node_call.name!r}; known are {', '.join(self)}"
                )
            node = self[node_call.name]
            if node.wants != chain.gives:
                raise WiringError(
                    f"node {node_call.name!r} takes {node.wants} but gets {chain.gives}"
                )
            try:
                _validate_options(node.make, node_call.options)
                chain = chain.then(node.make(**node_call.options), node.gives)
            except (TypeError, ValueError) as exc:
                raise WiringError(
                    f"bad options for node {node_call.name!r}: {exc}"
                ) from exc
        return chain


def _validate_options(factory: Callable[..., Step], options: Mapping[str, Any]) -> None:
    accepted_types = {float: (float, int), int: (int,), bool: (bool,), str: (str,)}
    signature = inspect.signature(factory)
    for name, value in signature.bind(**options).arguments.items():
        declared_type = signature.parameters[name].annotation
        if (
            declared_type in accepted_types
            and type(value) not in accepted_types[declared_type]
        ):
            raise TypeError(
                f"{name} must be of type {declared_type.__name__}, not {value!r}"
            )


@dataclass(frozen=True)
class Chain:
    """A sequence of steps. `edges` holds each step's input type, followed by the last step's output type."""

    steps: tuple[Step, ...] = ()
    edges: tuple[Edge, ...] = (Edge.STREAM,)

    @property
    def gives(self) -> Edge:
        return self.edges[-1]

    def then(self, step: Step, gives: Edge = Edge.STREAM) -> "Chain":
        return Chain((*self.steps, step), (*self.edges, gives))

    def apply(self, points: DataFrame, batch: Pass | None = None) -> Flow:
        """Apply the chain to a static DataFrame of points."""
        return _apply(self.steps, points, batch or Pass())

    def start(
        self, run: StreamRun, name: str, stream: DataFrame, table: AppendTable
    ) -> None:
        """Start a streaming query that appends the chain's output to `table`.

        Steps before the first `MicroBatchStep` become part of the streaming plan. The rest run on each micro-batch.
        """
        steps = list(self._with_waits())
        streaming_steps = list(
            takewhile(lambda step: not isinstance(step, MicroBatchStep), steps)
        )
        flow = _apply(streaming_steps, stream, Pass())
        micro_batch_steps = steps[len(streaming_steps) :]
        if not micro_batch_steps:
            run.append(name, flow, table)
        elif isinstance(flow, DataFrame):
            run.append_each(name, flow, partial(_apply, micro_batch_steps), table)
        else:
            micro_batch_steps.insert(0, lambda df: replace(flow, points=df))
            run.append_each(
                name, flow.points, partial(_apply, micro_batch_steps), table
            )

    def _with_waits(self) -> Iterator[Step]:
        """Yield the steps, inserting a buffering step before the first that needs complete windows in each windowed section."""
        windows_complete = False
        for step, edge in zip(self.steps, self.edges, strict=False):
            if edge == Edge.STREAM:
                windows_complete = False
            elif (
                isinstance(step, MicroBatchStep)
                and step.whole_windows
                and not windows_complete
            ):
                windows_complete = True
                yield MicroBatchStep(whole_windows)
            yield step


def _apply(steps: Sequence[Step], flow: Flow, batch: Pass) -> Flow:
    for step in steps:
        flow = (
            step.apply(flow, batch) if isinstance(step, MicroBatchStep) else step(flow)
        )
    return flow
