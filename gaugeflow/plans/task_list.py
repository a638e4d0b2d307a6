"""Run the per-point tasks of a stored task list over mixed-layout points in a single pass.

The task list is joined to the points instead of starting one stream per task, so the input is read only once.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    expr,
    lit,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gaugeflow.files import safe_folder_name, safe_folder_name_expr
from gaugeflow.operators.classifiers import build_classifier_predicates
from gaugeflow.operators.frames import broadcast_if_small, collect_settings, deduplicate
from gaugeflow.operators.profiling import add_timestamps_where
from gaugeflow.plans import checks
from gaugeflow.scratch import materialize
from gaugeflow.session import side_by_side
from gaugeflow.sinks import bus, log
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sinks.store import PointStore
from gaugeflow.sources.scan import Selection, with_default_names
from gaugeflow.sources.tables import Source
from gaugeflow.streaming.micro_batch import MicroBatch
from gaugeflow.streaming.run import UNTIL_CAUGHT_UP, Pace, StreamRun

# Bit flags for encoding the classifiers that a task calls, or that a point passes, as a bitmask.
_CLASSIFIER_BITS = {"band": 1, "temperature": 2, "humidity": 4}
_PER_POINT_NODES = (*_CLASSIFIER_BITS, "profiling")

_ROUTES_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "passed": pa.int32(),
        "reached": pa.string(),
        "hops": pa.int32(),
    }
)

_STREAM_NAME = "task_list"
_SINK_COLUMNS = ("sink_kind", "sink_name")
_ERROR_MESSAGES = (
    checks.MISSING_KEY_ERRORS
    | checks.WIRING_ERRORS
    | {"not_per_point": "it calls a node that is not per point"}
)


def validate_task_list(tasks: DataFrame) -> DataFrame:
    """Add `status` and `message` columns. The status is `ok` if `run_task_list` can run the task, else an error code."""
    wiring_error = (
        when(~checks.reads_in_scope(), "out_of_scope")
        .when(~checks.calls_only(_PER_POINT_NODES), "not_per_point")
        .when(~checks.has_sink(), "unknown_sink")
    )
    status = coalesce(checks.find_missing_key(), wiring_error, lit("ok"))
    return checks.with_error_message(
        tasks.withColumn("status", status), _ERROR_MESSAGES
    )


def run_task_list(
    spark: SparkSession,
    tasks: DataFrame,
    source: Source,
    output: str,
    state_dir: str,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> Outputs:
    """Stream mixed-layout points through every per-point task and write its output, with `task_id`, to its sink.

    Table sinks write to measurements in the point store. Bus sinks use the point's measurement as the topic.
    Rejected tasks are recorded, with the reason, in the merge table `tasks_not_run`.
    """
    validated_tasks = validate_task_list(tasks)
    runnable_tasks = validated_tasks.where("status = 'ok'")
    rejected_tasks = validated_tasks.where("status != 'ok'")
    bus_sinks = collect_settings(
        runnable_tasks.where("sink_kind = 'bus'").select("sink_name").distinct()
    )

    with StreamRun(
        spark,
        output,
        state_dir,
        pace,
        {sink.sink_name: bus.Publisher() for sink in bus_sinks},
    ) as run:

        def write_batch(emitted: DataFrame, batch: MicroBatch) -> None:
            emitted = batch.reuse(emitted)
            side_by_side(
                emitted.sparkSession,
                lambda write: write(emitted, run.outputs, batch.key),
                _WRITERS,
            )

        emitted = route_points(
            with_default_names(run.read(source)),
            broadcast_if_small(runnable_tasks, size_of=tasks),
        )
        run.each_batch(_STREAM_NAME, emitted, write_batch)
        run.outputs.merged("tasks_not_run").replace(
            rejected_tasks.select("task_id", "task_name", "status", "message")
        )
    return run.outputs


def route_points(points: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return one row per mixed-layout point and matching task, with its `task_id`, `sink_kind` and `sink_name`."""
    routing_rules = tasks.select(
        "from_db",
        "from_rp",
        "from_measurement",
        _build_called_classifier_mask().alias("called"),
        array_contains(checks.get_called_nodes(), "profiling").alias("profiles"),
        "task_id",
        "sink_kind",
        "sink_name",
    )
    # A null `from_measurement` is a wildcard, so explode each point into two join keys: its measurement and null.
    emitted = (
        points.withColumn("passed", _build_passed_classifier_mask(points))
        .withColumn("offered", explode(array("measurement", lit(None))))
        .join(
            routing_rules,
            expr("db = from_db AND rp = from_rp AND offered <=> from_measurement"),
        )
        .where("(called & passed) = called")
    )
    return add_timestamps_where(emitted, col("profiles")).select(
        *points.columns, "task_id", *_SINK_COLUMNS
    )


def _store(emitted: DataFrame, outputs: Outputs, key: str) -> None:
    table_points = (
        emitted.where("sink_kind = 'table'")
        .withColumn("measurement", col("sink_name"))
        .drop(*_SINK_COLUMNS)
    )
    outputs.store.table.append(_STREAM_NAME, key, PointStore.arrange(table_points))


def _write_logs(emitted: DataFrame, outputs: Outputs, key: str) -> None:
    outputs.log.append(
        _STREAM_NAME,
        key,
        log.format_log_lines(
            emitted.where("sink_kind = 'log'"), col("sink_name"), hide=_SINK_COLUMNS
        ),
    )


def _publish(emitted: DataFrame, outputs: Outputs, key: str) -> None:
    """Write the messages for all publishers in a single pass."""
    outboxes = {
        safe_folder_name(publisher): outputs.outbox(publisher)
        for publisher in outputs.publishers
    }
    if not outboxes:
        return
    messages = bus.to_messages(
        emitted.where("sink_kind = 'bus'"),
        col("sink_name"),
        col("measurement"),
        ["task_id"],
    )
    routed_messages = messages.withColumn(
        "outbox", safe_folder_name_expr(col("publisher"))
    )
    with next(iter(outboxes.values())).location.drafts(
        routed_messages, "outbox"
    ) as staging_dirs:
        for name, outbox in outboxes.items():
            outbox.declare(_STREAM_NAME, messages.schema)
            if name in staging_dirs:
                outbox.adopt(_STREAM_NAME, key, staging_dirs[name])


_WRITERS = (_store, _write_logs, _publish)


def cascade(points: DataFrame, tasks: DataFrame, selection: Selection) -> DataFrame:
    """Return each selected point once per other measurement reachable via table tasks, with the minimum `hops`.

    Tasks copy points unchanged, so a point's destinations depend only on its measurement and the classifiers it
    passes. Routes for these few combinations are precomputed from the task graph, which may contain cycles, so the
    points are joined once instead of once per hop.
    """
    is_active = (
        checks.reads_in_scope()
        & (col("from_db") == selection.db)
        & (col("from_rp") == selection.rp)
        & (col("sink_kind") == "table")
        & checks.calls_only(_PER_POINT_NODES)
    )
    active_tasks = tasks.dropna(subset=["task_name", "script", "sink_name"]).where(
        is_active
    )
    edges = collect_settings(
        active_tasks.select(
            "from_measurement",
            _build_called_classifier_mask().alias("called"),
            "sink_name",
        )
    )
    source_measurements = {edge.from_measurement for edge in edges} - {None}
    routes = _compute_routes(points.sparkSession, edges, [None, *source_measurements])

    source_points = deduplicate(selection.scan(points))
    origin = when(col("measurement").isin(*source_measurements), col("measurement"))
    join_condition = origin.eqNullSafe(routes["origin"]) & (
        _build_passed_classifier_mask(source_points) == routes["passed"]
    )
    return (
        source_points.join(broadcast_if_small(routes), join_condition)
        .where("reached != measurement")
        .withColumn("measurement", col("reached"))
        .select(*points.columns, "hops")
    )


def _compute_routes(
    spark: SparkSession, edges: Sequence[Row], origins: Sequence[str | None]
) -> DataFrame:
    """Find the reachable measurements for each origin and classifier mask, by breadth-first search on the executors.

    As an edge's source, None matches any measurement. As an origin, it represents those that no task reads by name.
    """
    adjacency = defaultdict(list)
    for edge in edges:
        adjacency[edge.from_measurement].append((edge.called, edge.sink_name))

    def find_routes(origin: str | None, passed_mask: int) -> Iterator[dict]:
        def get_successors(names: set) -> set:
            return {
                sink
                for name in names
                for called_mask, sink in adjacency[name]
                if called_mask & passed_mask == called_mask
            }

        visited, frontier, hops = {origin}, {origin, None}, 0
        while frontier := get_successors(frontier) - visited:
            visited.update(frontier)
            hops += 1
            yield from (
                {"origin": origin, "passed": passed_mask, "reached": name, "hops": hops}
                for name in frontier
            )

    def find_partition_routes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for search_id in (
            search_id for batch in batches for search_id in batch["id"].to_pylist()
        ):
            passed_mask, origin_index = divmod(search_id, len(origins))
            yield pa.RecordBatch.from_pylist(
                list(find_routes(origins[origin_index], passed_mask)), _ROUTES_SCHEMA
            )

    search_ids = spark.range(len(origins) << len(_CLASSIFIER_BITS))
    return materialize(
        search_ids.mapInArrow(find_partition_routes, from_arrow_schema(_ROUTES_SCHEMA))
    )


def _build_called_classifier_mask() -> Column:
    nodes = checks.get_called_nodes()
    return sum(
        array_contains(nodes, name).cast("int") * bit
        for name, bit in _CLASSIFIER_BITS.items()
    )


def _build_passed_classifier_mask(points: DataFrame) -> Column:
    predicates = build_classifier_predicates(points)
    return sum(
        predicates[name].cast("int") * bit for name, bit in _CLASSIFIER_BITS.items()
    )
