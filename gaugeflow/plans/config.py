"""Service configuration: tasks, inputs, publishers and the forest model.

See the README for the JSON format.
"""

import importlib
import logging
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from gaugeflow import schemas
from gaugeflow.files import Location
from gaugeflow.ml import examples
from gaugeflow.ml.forest import Forest
from gaugeflow.ml.training import DEFAULT_FOREST, ForestSettings, train_next_version
from gaugeflow.plans.checks import MISSING_KEY_ERRORS
from gaugeflow.plans.nodes import Call, Registry
from gaugeflow.plans.shipped import BUILTIN_TASKS
from gaugeflow.plans.standard_nodes import build_standard_registry
from gaugeflow.plans.tasks import Task, BusSink, LogSink, TableSink
from gaugeflow.scratch import materialize
from gaugeflow.sinks.bus import Publisher
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sources import training_csv
from gaugeflow.sources.collector import Collector
from gaugeflow.sources.inputs import (
    BusInput,
    CollectorInput,
    Input,
    MeasurementInput,
    MixedInput,
)
from gaugeflow.sources.scan import Selection
from gaugeflow.sources.tables import Source

_log = logging.getLogger(__name__)

_SINKS = {"table": TableSink, "bus": BusSink, "log": LogSink}

# Factory and default file schema for each input kind. The configuration can override the schema.
_INPUTS = {
    "points": (MeasurementInput, schemas.READINGS_SCHEMA),
    "logs": (MeasurementInput, schemas.MACHINE_LOGS),
    "mixed": (MixedInput, schemas.MIXED_POINTS),
    "bus": (BusInput, schemas.BUS_MESSAGES),
    "collector": (
        lambda source, **settings: CollectorInput(source, Collector(**settings)),
        schemas.SENSOR_MESSAGES,
    ),
}


class ConfigError(ValueError):
    """Raised when the configuration is missing a key or references an unknown name."""


@dataclass(frozen=True)
class ForestSource:
    """The source of a forest: either a saved `model`, or labelled logs to retrain on at every startup.

    Training data can come from any combination of a `training_table`, a directory of `training_csv` files and a
    `training_lines` table of raw CSV lines.
    """

    model: str | None = None
    training_table: str | None = None
    training_csv: str | None = None
    training_lines: str | None = None
    settings: ForestSettings = DEFAULT_FOREST

    def __post_init__(self) -> None:
        if bool(self.model) == any(
            (self.training_table, self.training_csv, self.training_lines)
        ):
            raise ConfigError(
                "a forest needs either a saved model or something to train on"
            )

    def obtain(self, models_dir: Location) -> Forest:
        if self.model:
            return Forest.load(models_dir.spark, self.model)
        return train_next_version(
            self._examples(models_dir.spark), models_dir, self.settings
        )

    def _examples(self, spark: SparkSession) -> DataFrame:
        example_dfs, parsed_dfs = [], []
        if self.training_table:
            example_dfs.append(
                examples.from_table(
                    Source(self.training_table, schemas.TRAINING_SET).read(spark)
                )
            )
        if self.training_csv:
            parsed_dfs.append(training_csv.read_files(spark, self.training_csv))
        if self.training_lines:
            parsed_dfs.append(
                training_csv.parse_lines(
                    Source(self.training_lines, schemas.TRAINING_LINES).read(spark)
                )
            )
        example_dfs += [
            materialize(examples.from_lines(parsed_df)) for parsed_df in parsed_dfs
        ]
        return (
            example_dfs[0]
            if len(example_dfs) == 1
            else examples.union_examples(*example_dfs)
        )


@dataclass(frozen=True)
class Config:
    """Service configuration.

    `modules` lists user Python modules, each defining a `register(nodes)` function that registers its custom nodes.
    """

    tasks: Sequence[Task]
    inputs: Sequence[Input]
    forest: ForestSource | None = None
    publishers: Mapping[str, Publisher] | None = None
    modules: Sequence[str] = ()

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Config":
        """Load a JSON config file. Script paths are resolved relative to its directory."""
        return cls.parse(
            Location(spark, path).read_json(), Location(spark, posixpath.dirname(path))
        )

    @classmethod
    def parse(
        cls, raw_config: Mapping[str, Any], scripts_dir: Location | None = None
    ) -> "Config":
        if not isinstance(raw_config.get("task"), list):
            raise ConfigError("the configuration has no list named 'task'")
        try:
            modules = [
                name
                for entry in raw_config["task"]
                for name in _get_task_modules(entry)
            ]
            tasks = [_task(entry, scripts_dir) for entry in raw_config["task"]]
            inputs = [_build_input(**entry) for entry in raw_config.get("inputs", ())]
            forest = (
                _build_forest_source(**raw_config["forest"])
                if "forest" in raw_config
                else None
            )
            publishers = {
                name: Publisher(**entry)
                for name, entry in raw_config.get("publishers", {}).items()
            }
        except TypeError as exc:
            raise ConfigError(
                f"the configuration has a missing or unknown key: {exc}"
            ) from exc
        return cls(
            tasks, inputs, forest, publishers or None, tuple(dict.fromkeys(modules))
        )

    def nodes(self, outputs: Outputs) -> Registry:
        registry = build_standard_registry(
            self.forest and (lambda: self.forest.obtain(outputs.models))
        )
        for module in map(importlib.import_module, self.modules):
            # Pickle user modules by value, like the library itself, so they need not be installed on executors.
            cloudpickle.register_pickle_by_value(module)
            module.register(registry)
        return registry


def _get_required(entry: Mapping[str, Any] | None, key: str, error_code: str) -> Any:
    if (entry or {}).get(key) is None:
        raise ConfigError(f"{MISSING_KEY_ERRORS[error_code]}: {entry}")
    return entry[key]


def _get_task_modules(task: Mapping[str, Any]) -> list[str]:
    modules = []
    for udf in task.get("udfs") or ():
        kind = _get_required(udf, "type", "udf_type_missing")
        name = _get_required(udf, "name", "udf_name_missing")
        if kind.lower() == "python":
            modules.append(name)
        else:
            _log.warning(
                "user function %r is of type %r and is not loaded; only Python modules are",
                name,
                kind,
            )
    return modules


def _task(entry: Mapping[str, Any], scripts_dir: Location | None) -> Task:
    script = _get_required(entry, "script", "script_missing")
    name = _get_required(entry, "task_name", "task_name_missing")
    if isinstance(script, Mapping):
        return _build_scripted_task(name, **script)
    if script in BUILTIN_TASKS:
        return replace(BUILTIN_TASKS[script], name=name)
    if scripts_dir is None or not (scripts_dir / script).is_file():
        raise ConfigError(
            f"script {script!r} is neither a file nor one of {', '.join(BUILTIN_TASKS)}"
        )
    return _build_scripted_task(name, **(scripts_dir / script).read_json())


def _build_scripted_task(
    name: str,
    reads: Mapping[str, str],
    sink: Mapping[str, str],
    calls: Sequence[Mapping[str, Any]] = (),
    scope: Sequence[Sequence[str]] | None = None,
) -> Task:
    settings = dict(sink)
    sink_cls = _resolve_kind(_SINKS, settings.pop("kind", None))
    declared_scope = None if scope is None else [(db, rp) for db, rp in scope]
    return Task(
        name,
        Selection(**reads),
        [Call(**call) for call in calls],
        sink_cls(**settings),
        declared_scope,
    )


def _build_input(
    kind: str,
    path: str,
    schema: str | None = None,
    file_format: str = "parquet",
    **settings: Any,
) -> Input:
    input_factory, default_schema = _resolve_kind(_INPUTS, kind)
    return input_factory(
        Source(path, schema or default_schema, file_format), **settings
    )


def _build_forest_source(
    settings: Mapping[str, int] | None = None, **origin: str
) -> ForestSource:
    return ForestSource(**origin, settings=ForestSettings(**settings or {}))


def _resolve_kind(kinds: Mapping[str, Any], kind: str | None) -> Any:
    if kind not in kinds:
        raise ConfigError(f"kind must be one of {', '.join(kinds)}, not {kind!r}")
    return kinds[kind]
