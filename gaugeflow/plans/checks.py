"""Validation of a stored task list, run before any points are read. Each check reports one row per task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    concat,
    expr,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    size,
    transform,
    when,
)

from gaugeflow.plans.nodes import Edge, Registry

SINK_KINDS = ("table", "bus", "log")

# UDF languages that a task list can declare without triggering a warning.
UDF_TYPES = ("go", "python")

MISSING_KEY_ERRORS = {
    "udf_type_missing": "a user function has no type",
    "udf_name_missing": "a user function has no name",
    "script_missing": "the task has no script",
    "task_name_missing": "the task has no name",
}

WIRING_ERRORS = {
    "out_of_scope": "it reads outside the database and retention policy that it declares",
    "unknown_node": "it calls a node that does not exist",
    "edge_mismatch": "a node that takes a stream gets batches, or one that takes batches gets a stream",
    "unknown_sink": "its sink has no name, is of an unknown kind or names no publisher",
}

_MAX_ERRORS_SHOWN = 20


class TaskListError(ValueError):
    """Raised when tasks fail validation. The message lists the first few errors; `report` covers every task."""

    def __init__(self, message: str, report: DataFrame) -> None:
        super().__init__(message)
        self.report = report


def require_valid_tasks(report: DataFrame) -> DataFrame:
    """Return the report if every task is `ok`; otherwise raise `TaskListError` with the report attached."""
    errors = (
        report.filter("status != 'ok'")
        .orderBy("task_id")
        .select("message")
        .take(_MAX_ERRORS_SHOWN)
    )
    if errors:
        raise TaskListError("; ".join(row.message for row in errors), report)
    return report


def validate_required_keys(tasks: DataFrame) -> DataFrame:
    """Report each task's first missing key as `status`, along with its total and unsupported UDF counts."""
    udfs = coalesce("udfs", array())
    unsupported_udfs = F.filter(
        udfs, lambda udf: ~udf["udf_type"].rlike(rf"(?i)^(?:{'|'.join(UDF_TYPES)})\z")
    )
    report = tasks.select(
        "task_id",
        coalesce(find_missing_key(), lit("ok")).alias("status"),
        size(udfs).alias("n_udfs"),
        size(unsupported_udfs).alias("n_unsupported"),
    )
    return with_error_message(report, MISSING_KEY_ERRORS)


def validate_wiring(
    tasks: DataFrame, interfaces: DataFrame, registry: Registry
) -> DataFrame:
    """Report each task's first scope, node, edge type or sink error as `status`."""
    publishers_df = interfaces.filter("direction = 'publisher'").select(
        col("interface_name").alias("publisher")
    )
    is_publisher_missing = (col("sink_kind") == "bus") & isnull("publisher")
    status = (
        when(~reads_in_scope(), "out_of_scope")
        .when(~calls_only(registry), "unknown_node")
        .when(~_edges_match(registry), "edge_mismatch")
        .when(~has_sink() | is_publisher_missing, "unknown_sink")
        .otherwise("ok")
    )
    joined_df = tasks.join(
        publishers_df.distinct(), col("sink_name") == col("publisher"), "left"
    )
    return with_error_message(
        joined_df.select("task_id", status.alias("status")), WIRING_ERRORS
    )


def find_missing_key() -> Column:
    """Return the first `MISSING_KEY_ERRORS` code that applies to a task, or null."""
    udf_errors = transform(
        "udfs",
        lambda udf: when(udf["udf_type"].isNull(), "udf_type_missing").when(
            udf["udf_name"].isNull(), "udf_name_missing"
        ),
    )
    task_error = when(isnull("script"), "script_missing").when(
        isnull("task_name"), "task_name_missing"
    )
    return coalesce(get(array_compact(udf_errors), 0), task_error)


def reads_in_scope() -> Column:
    return expr("(from_db = scope_db AND from_rp = scope_rp) IS TRUE")


def has_sink() -> Column:
    return isnotnull("sink_name") & col("sink_kind").isin(*SINK_KINDS).eqNullSafe(True)


def get_called_nodes() -> Column:
    return coalesce("nodes", array())


def calls_only(allowed_nodes: Mapping[str, object] | tuple[str, ...]) -> Column:
    return forall(
        get_called_nodes(), lambda name: name.isin(*allowed_nodes).eqNullSafe(True)
    )


def _edges_match(registry: Registry) -> Column:
    def get_edge_types(attr: str) -> Column:
        type_by_node = map_from_arrays(
            lit(list(registry)),
            lit([getattr(node, attr).name for node in registry.values()]),
        )
        return transform(get_called_nodes(), lambda name: type_by_node[name])

    input_types = F.slice(
        array_prepend(get_edge_types("gives"), Edge.STREAM.name),
        1,
        size(get_called_nodes()),
    )
    return input_types == get_edge_types("wants")


def with_error_message(report: DataFrame, errors: Mapping[str, str]) -> DataFrame:
    """Add a human-readable `message` to rows whose `status` is a key in `errors`."""
    error_message = map_from_arrays(lit(list(errors)), lit(list(errors.values())))[
        col("status")
    ]
    return report.withColumn(
        "message", concat(lit("task "), "task_id", lit(": "), error_message)
    )
