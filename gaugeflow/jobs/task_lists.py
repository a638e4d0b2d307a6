"""Jobs that validate and run a stored task list."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.plans import checks, task_list
from gaugeflow.plans.standard_nodes import build_core_registry
from gaugeflow.schemas import SENSOR_DB
from gaugeflow.scratch import create_run_dirs, create_scratch_dir
from gaugeflow.sinks import log
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sources.scan import Selection
from gaugeflow.sources.tables import read_table, table_source

_log = logging.getLogger(__name__)


def task_config_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report tasks with missing required keys. Log any issues or, if `strict`, raise an error containing the report."""
    return _report_issues(
        checks.validate_required_keys(read_table(spark, data_dir, "task_specs")), strict
    )


def task_wiring_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report tasks that read out of scope, call unknown or misordered nodes, or write to an unknown sink."""
    tasks, interfaces = (
        read_table(spark, data_dir, name) for name in ("task_specs", "bus_interfaces")
    )
    return _report_issues(
        checks.validate_wiring(tasks, interfaces, build_core_registry()), strict
    )


def _report_issues(report: DataFrame, strict: bool) -> DataFrame:
    try:
        checks.require_valid_tasks(report)
    except checks.TaskListError as error:
        if strict:
            raise
        _log.warning("the task list has problems: %s", error)
    return report.drop("message")


def configured_tasks_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all per-point tasks over the mixed stream, and return their deliveries to tables, publishers and the log."""
    tasks = read_table(spark, data_dir, "task_specs")
    outputs = task_list.run_task_list(
        spark, tasks, table_source(data_dir, "point_writes"), *create_run_dirs(spark)
    )
    return deliveries(outputs, tasks)


def deliveries(outputs: Outputs, tasks: DataFrame) -> DataFrame:
    """Read the sinks and return the task, point and sink of each delivery."""
    sinks = [
        outputs.store.read(),
        log.parse_log_lines(outputs.log.read(), "task_id bigint, seq bigint"),
    ]
    sinks += [outputs.outbox(publisher).read() for publisher in outputs.publishers]
    delivered = reduce(
        DataFrame.unionByName, (sink.select("task_id", "seq") for sink in sinks)
    )
    return delivered.join(tasks.select("task_id", "sink_kind", "sink_name"), "task_id")


def cascaded_tasks_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run tasks that read each other's output, allowing cycles, and store each point once per destination reached."""
    points, tasks = (
        read_table(spark, data_dir, name) for name in ("point_writes", "task_specs")
    )
    store = Outputs(spark, create_scratch_dir(spark, "output")).store
    store.table.append(
        "cascade",
        "all",
        store.arrange(task_list.cascade(points, tasks, Selection(SENSOR_DB))),
    )
    return store.read().select("seq", "measurement", "hops")
