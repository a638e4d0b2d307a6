"""Built-in nodes. Each step factory takes a node's options and returns its step."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial, wraps
from typing import Any

from gaugeflow.functions.fields import FIELD_MAPS
from gaugeflow.functions.limits import (
    DEFAULT_BAND_HIGH,
    DEFAULT_BAND_LOW,
    DEFAULT_THRESHOLD,
    Band,
)
from gaugeflow.functions.times import duration_to_micros
from gaugeflow.ml.forest import Forest
from gaugeflow.ml.scoring import Scoring
from gaugeflow.operators import classifiers, profiling
from gaugeflow.operators.layouts import to_wide
from gaugeflow.operators.smoothing import MOVING_AVERAGE_SIZE
from gaugeflow.operators.windows import DEFAULT_LATENESS, TimeWindow
from gaugeflow.plans.nodes import Edge, Registry, Step
from gaugeflow.schemas import SERIES_KEYS
from gaugeflow.streaming import carried
from gaugeflow.streaming.micro_batch import MicroBatchStep
from gaugeflow.udfs import detectors, examples, hosts


def build_core_registry(forest: Callable[[], Forest] | None = None) -> Registry:
    """Build the node registry for task lists. `forest` is called once, when the first task that needs it starts."""
    registry = Registry()
    registry.register("band", _make_band_step)
    registry.register("temperature", partial(_make_threshold_step, "temperature"))
    registry.register("humidity", partial(_make_threshold_step, "humidity"))
    registry.register("profiling", _make_profiling_step)
    registry.register("window", _make_window_step, gives=Edge.BATCHES)
    registry.register(
        "rfc",
        make_step_factory(
            Scoring, partial(_make_scoring_step, forest and cache(forest))
        ),
        wants=Edge.BATCHES,
    )
    return registry


def build_standard_registry(forest: Callable[[], Forest] | None = None) -> Registry:
    """Build a registry of the core nodes, stateful steps and example UDFs. Custom nodes can be added to the result.

    Core nodes accept either point layout. The others need the wide layout; the `columns` node converts mixed to wide.
    """
    registry = build_core_registry(forest)
    registry.register("columns", _columns)
    registry.register("moving_average", _make_moving_average_step)
    registry.register("level_changes", _make_level_changes_step)
    registry.register(
        "deadman", make_step_factory(carried.DeadmanMonitor, MicroBatchStep)
    )
    registry.register(
        "dew_point", make_step_factory(examples.DewPoint, hosts.per_point)
    )
    registry.register(
        "batch_outliers",
        make_step_factory(examples.BatchOutliers, _make_batch_outliers_step),
        wants=Edge.BATCHES,
    )
    large_outliers_factory = make_step_factory(
        examples.BatchOutliers,
        lambda detector: hosts.over_batches(detector.with_data_frames),
    )
    registry.register(
        "large_batch_outliers", large_outliers_factory, wants=Edge.BATCHES
    )
    registry.register(
        "batch_medians",
        make_step_factory(examples.BatchMedians, hosts.over_batches),
        Edge.BATCHES,
        Edge.BATCHES,
    )
    registry.register(
        "running_outliers",
        make_step_factory(examples.RunningOutliers, detectors.hosted),
    )
    registry.register(
        "level_shifts",
        make_step_factory(examples.LevelShifts, detectors.hosted),
        wants=Edge.BATCHES,
    )
    return registry


def make_step_factory(
    function_class: type, adapter: Callable[[Any], Step]
) -> Callable[..., Step]:
    """Return a factory that instantiates `function_class` from node options and wraps it as a step with `adapter`."""

    @wraps(function_class, updated=())
    def make_step(**options: Any) -> Step:
        return adapter(function_class(**options))

    return make_step


def _make_band_step(
    low: float = DEFAULT_BAND_LOW,
    high: float = DEFAULT_BAND_HIGH,
    field: str = "temperature",
    fill_missing: bool = False,
    strict_double: bool = True,
) -> Step:
    band = Band(low, high)
    return lambda points: classifiers.filter_outside_band(
        points, band, field, fill_missing, strict_double
    )


def _make_threshold_step(
    field: str, limit: float = DEFAULT_THRESHOLD, strict_double: bool = True
) -> Step:
    return lambda points: classifiers.filter_above_threshold(
        points, field, limit, strict_double
    )


def _make_profiling_step(
    entry_field: str = profiling.ENTRY_TIME_FIELD,
    exit_field: str = profiling.EXIT_TIME_FIELD,
) -> Step:
    return partial(profiling.stamped, entry=entry_field, leave=exit_field)


def _make_window_step(
    period: str = "1s",
    every: str | None = None,
    by: Sequence[str] = (),
    lateness: str = DEFAULT_LATENESS,
) -> Step:
    if isinstance(by, str):
        raise TypeError("by must be a list of column names")
    duration_to_micros(lateness)
    return partial(TimeWindow(period, every or period).cut, by=by, lateness=lateness)


def _make_scoring_step(forest: Callable[[], Forest] | None, scoring: Scoring) -> Step:
    if forest is None:
        raise ValueError("no forest is configured")
    return MicroBatchStep(
        lambda batches, batch: scoring.score(batches, batch, forest()),
        scoring.needs_whole_windows,
    )


def _columns(fields: Mapping[str, str], tags: Sequence[str] = SERIES_KEYS) -> Step:
    if not set(dict(fields).values()) <= FIELD_MAPS.keys():
        raise ValueError(
            f"each field must have one of the types {', '.join(FIELD_MAPS)}"
        )
    return partial(to_wide, tags=tags, fields=fields)


def _make_moving_average_step(
    field: str = "temperature",
    size: int = MOVING_AVERAGE_SIZE,
    output: str = "m_average",
) -> Step:
    if size < 1:
        raise ValueError("size must be at least 1")
    return MicroBatchStep(
        partial(carried.moving_average, field=field, size=size, output=output)
    )


def _make_level_changes_step(
    low: float = DEFAULT_BAND_LOW,
    high: float = DEFAULT_BAND_HIGH,
    field: str = "temperature",
) -> Step:
    return MicroBatchStep(
        partial(carried.level_changes, band=Band(low, high), field=field)
    )


def _make_batch_outliers_step(outliers: examples.BatchOutliers) -> Step:
    return hosts.per_batch(outliers, outliers.adds)


# Default registry for tasks. It has no random forest model configured.
STANDARD_REGISTRY = build_standard_registry()
