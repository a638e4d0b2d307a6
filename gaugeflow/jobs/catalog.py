"""Discover jobs by name and load the SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.jobs import (
    alerts,
    classify,
    ingest,
    limits,
    live_tables,
    monitoring,
    publish,
    scans,
    scoring,
    task_lists,
    training,
    user_functions,
    windows,
)

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    classify,
    ingest,
    publish,
    scans,
    windows,
    live_tables,
    alerts,
    monitoring,
    limits,
    user_functions,
    task_lists,
    training,
    scoring,
)
_SQL_DIR = resources.files(__package__) / "sql"


def discover_jobs() -> dict[str, Job]:
    """Return this package's public functions that take `spark` and `data_dir` and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )


def load_expected_sql() -> dict[str, str]:
    """Load the DuckDB SQL that reproduces each deterministic job's result from views of the same tables.

    A `-- include NAME` line expands to the common table expressions in `sql/shared/NAME.sql`.
    """
    files = sorted(
        (entry for entry in _SQL_DIR.iterdir() if entry.is_file()),
        key=lambda entry: entry.name,
    )
    return {
        entry.name.removesuffix(".sql"): _expand_includes(entry.read_text())
        for entry in files
    }


def _expand_includes(sql: str) -> str:
    def load_include(match: re.Match) -> str:
        return _expand_includes((_SQL_DIR / "shared" / f"{match[1]}.sql").read_text())

    return re.sub(r"^-- include (\w+)$", load_include, sql, flags=re.MULTILINE)
