"""Micro-batch execution context: state from the previous batch, caching and quarantine of rejected rows."""

import threading
from collections.abc import Callable
from dataclasses import dataclass
from enum import IntEnum
from itertools import count
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame

from gaugeflow.files import Location, VersionCleaner

# Subdirectory of a stream's state directory that holds its Spark checkpoint.
CHECKPOINT = "checkpoint"


class BatchPhase(IntEnum):
    """Phase of a batch. An `INPUT` batch may be followed by two empty ones: on timeout and at the end of input."""

    INPUT = 0
    TIMEOUT = 1
    END = 2


class Turn(NamedTuple):
    """A (batch ID, phase) pair that defines the execution order of a stream's batches."""

    batch_id: int
    phase: int = BatchPhase.INPUT

    def __str__(self) -> str:
        return f"{self.batch_id}_{self.phase}" if self.phase else str(self.batch_id)

    def predecessors(self) -> list["Turn"]:
        """Return the turns that could immediately precede this one, latest first."""
        batch_id = self.batch_id if self.phase else self.batch_id - 1
        return [
            Turn(batch_id, phase)
            for phase in reversed(range(self.phase or len(BatchPhase)))
        ]


@dataclass(frozen=True)
class StepState[Saved]:
    """A step's state from the `previous` batch, if any. `save` persists the new state and reads it back."""

    previous: Saved | None
    save: Callable[[Saved], Saved]


class StepStateStore:
    """Persists the state of a stream's stateful steps between batches, as one small table or value per step and turn.

    A batch reads only the previous turn's state, so a batch retried after a restart starts from the same state.
    """

    def __init__(self, location: Location) -> None:
        self._location = location
        self._own_files = VersionCleaner()

    def last_turn(self) -> Turn | None:
        names = (
            name
            for step in self._location.names()
            for name in (self._location / step).names()
        )
        return max((Turn(*map(int, name.split("_"))) for name in names), default=None)

    def table(self, step: int, turn: Turn) -> StepState[DataFrame]:
        spark = self._location.spark
        return self._state(
            step,
            turn,
            lambda location: spark.read.parquet(location.path),
            Location.write_once,
        )

    def value(self, step: int, turn: Turn) -> StepState[Any]:
        return self._state(step, turn, Location.read_json, Location.write_json)

    def _state(
        self, step: int, turn: Turn, read: Callable, write: Callable
    ) -> StepState:
        current, *candidates = (
            self._location / str(step) / str(version)
            for version in (turn, *turn.predecessors())
        )
        previous = next(filter(Location.exists, candidates), None)

        def save(content: Any) -> Any:
            if not current.exists():
                write(current, content)
                self._own_files.note_change(
                    [current], replaced=[previous] if previous else []
                )
            return read(current)

        return StepState(previous and read(previous), save)


class Pass:
    """Execution context for a single pass over static data, with no previous or next batch."""

    phase = BatchPhase.END

    def __init__(self) -> None:
        self.rejected: list[DataFrame] = []
        self.holds_back = False

    def state(self) -> StepState[DataFrame]:
        """Return the state table for the next stateful step. Each stateful step calls this once."""
        return StepState(None, lambda rows: rows)

    def note(self) -> StepState[Any]:
        """Like `state`, but for a small JSON-serializable value."""
        return StepState(None, lambda value: value)

    def ends_input(self) -> bool:
        """Return whether a step must flush its buffered rows now. Calling this requests a final flush batch."""
        self.holds_back = True
        return self.phase == BatchPhase.END

    def reuse(self, rows: DataFrame) -> DataFrame:
        """Hint that `rows` will be read more than once."""
        return rows

    def set_aside(self, rows: DataFrame) -> None:
        """Register rows to quarantine. A step that calls this must call it in every batch."""
        self.rejected.append(rows)


class MicroBatch(Pass):
    """Execution context for one micro-batch. An interrupted batch is retried with the same rows and the same `key`."""

    def __init__(self, stream_id: str, turn: Turn, state_store: StepStateStore) -> None:
        super().__init__()
        self.key = f"{stream_id.replace('-', '')}_{turn}"
        self.phase = turn.phase
        self._turn = turn
        self._states = state_store
        self._steps = count()
        self._cached: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for cached_df in reversed(self._cached):
            cached_df.unpersist()

    def state(self) -> StepState[DataFrame]:
        return self._states.table(next(self._steps), self._turn)

    def note(self) -> StepState[Any]:
        return self._states.value(next(self._steps), self._turn)

    def reuse(self, rows: DataFrame) -> DataFrame:
        """Cache `rows` until the batch ends. Cached blocks are recomputed if an executor is lost."""
        self._cached.append(rows)
        return rows.persist()


@dataclass(frozen=True)
class MicroBatchStep:
    """A step that cannot run in a streaming plan and is instead applied to each micro-batch as static data.

    After a window step, it receives all points of each window together unless `whole_windows` is False.
    """

    apply: Callable[[Any, Pass], Any]
    whole_windows: bool = True


class BatchHandler:
    """Calls `process_batch` on one batch at a time, including the empty batches described in `BatchPhase`."""

    def __init__(
        self,
        process_batch: Callable[[DataFrame, MicroBatch], None],
        empty_df: DataFrame,
        folder: Location,
    ) -> None:
        self._handle = process_batch
        self._no_rows = empty_df
        self._folder = folder
        self._states = StepStateStore(folder / "carried")
        self._lock = threading.RLock()
        self._is_cut_short = False

    def __call__(
        self, rows: DataFrame, batch_id: int, phase: int = BatchPhase.INPUT
    ) -> None:
        stream_id = (self._folder / CHECKPOINT / "metadata").read_json()["id"]
        with (
            self._lock,
            MicroBatch(stream_id, Turn(batch_id, phase), self._states) as batch,
        ):
            self._is_cut_short = True
            self._handle(rows, batch)
            self._is_cut_short = False

    def release(self, phase: BatchPhase) -> None:
        """Run an empty flush batch for `phase` after the latest input batch, unless it has already run."""
        with self._lock:
            last_turn = self._states.last_turn()
            if (
                last_turn is not None
                and last_turn.phase < phase
                and not self._is_cut_short
            ):
                self(self._no_rows, last_turn.batch_id, phase)

    def resume(self) -> None:
        """Rerun the last batch if it was a flush, in case it was interrupted. Spark retries only input batches."""
        last_turn = self._states.last_turn()
        if last_turn is not None and last_turn.phase != BatchPhase.INPUT:
            self(self._no_rows, *last_turn)
