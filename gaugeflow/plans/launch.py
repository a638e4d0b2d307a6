"""Launch tasks on their inputs, given the output and checkpoint state locations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugeflow.functions.fields import is_mixed
from gaugeflow.operators.layouts import to_mixed
from gaugeflow.plans.config import Config
from gaugeflow.plans.nodes import WiringError
from gaugeflow.plans.tasks import Task, TableSink
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sources.inputs import Input
from gaugeflow.streaming.run import UNTIL_CAUGHT_UP, Pace, StreamRun


def launch(
    spark: SparkSession,
    config: Config,
    output: str,
    state_path: str,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> Outputs:
    """Run the configured tasks concurrently. Relaunching with the same directories resumes each task."""
    with StreamRun(spark, output, state_path, pace, config.publishers) as run:
        start_tasks(run, config)
    return run.outputs


def run_tasks(
    spark: SparkSession,
    tasks: Sequence[Task],
    inputs: Sequence[Input],
    output: str,
    state_path: str,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> Outputs:
    """Call `launch` for tasks that need no forest model, custom publishers or user modules."""
    return launch(spark, Config(tasks, inputs), output, state_path, pace)


def start_tasks(run: StreamRun, config: Config) -> None:
    """Validate all tasks, then start one stream per task.

    A task reads every input that provides its selection, plus the output tables of earlier tasks that write the
    selected measurement. Once a task writes the same measurement that it reads, later tasks read only from the table.
    """
    registry = config.nodes(run.outputs)
    sources_by_task = {}
    for index, task in enumerate(config.tasks):
        if task.name in sources_by_task:
            raise WiringError(f"there are two tasks named {task.name!r}")
        sources_by_task[task.name] = _resolve_task_sources(
            task, config.tasks[:index], config.inputs
        )
        task.chain(registry)
        task.sink.table(run.outputs)

    for task in config.tasks:
        inputs, upstream_sinks = sources_by_task[task.name]
        streams = [
            task_input.points(run.read(task_input.source), task.reads)
            for task_input in inputs
        ]
        streams += [run.follow(sink.table(run.outputs)) for sink in upstream_sinks]
        task.start(run, _union_streams(streams, task), registry)


def _resolve_task_sources(
    task: Task, prior_tasks: Sequence[Task], inputs: Sequence[Input]
) -> tuple[list[Input], set[TableSink]]:
    writers = [
        other
        for other in prior_tasks
        if isinstance(other.sink, TableSink) and other.sink.selection == task.reads
    ]
    is_materialized = any(writer.reads == task.reads for writer in writers)
    matching_inputs = [
        task_input
        for task_input in inputs
        if task_input.offers(task.reads) and not is_materialized
    ]
    if not matching_inputs and not writers:
        raise WiringError(
            f"task {task.name!r} reads {task.reads}, which no input and no earlier task provides"
        )
    return matching_inputs, {writer.sink for writer in writers}


def _union_streams(streams: Sequence[DataFrame], task: Task) -> DataFrame:
    """Union the streams, converting them to the mixed layout if their schemas differ."""
    if len({tuple(stream.dtypes) for stream in streams}) > 1:
        db_rp_cols = {"db": lit(task.reads.db), "rp": lit(task.reads.rp)}
        streams = [
            (stream if is_mixed(stream) else to_mixed(stream)).withColumns(db_rp_cols)
            for stream in streams
        ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )
