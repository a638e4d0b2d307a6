import statistics
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeflow.jobs.classify import run_on_sensor_points
from gaugeflow.jobs.user_functions import window_udf_outliers
from gaugeflow.plans.nodes import Edge, WiringError, call
from gaugeflow.plans.shipped import SENSOR_POINTS
from gaugeflow.plans.standard_nodes import (
    STANDARD_REGISTRY,
    build_standard_registry,
    make_step_factory,
)
from gaugeflow.plans.tasks import Task, TableSink
from gaugeflow.schemas import SERIES_KEYS
from gaugeflow.streaming.run import Pace, StreamRun
from gaugeflow.udfs import detectors, hosts
from gaugeflow.udfs.transfer import GROUP_START_COLUMN, iter_groups
from tests.support import (
    StreamInputDir,
    assert_same_rows,
    make_df,
    reading,
    collect_records,
    collect_seqs,
    run_reference_sql,
)


def make_udf_task(*calls):
    return Task("own", SENSOR_POINTS, calls, TableSink("results"))


def run_with_restarts(spark, base_dir, task, batches, registry=STANDARD_REGISTRY):
    input_dir = StreamInputDir(base_dir / "inbox")
    for run_num, batch in enumerate(batches, start=1):
        with StreamRun(
            spark,
            base_dir / "output",
            base_dir / "state",
            Pace(more_to_come=run_num < len(batches)),
        ) as run:
            task.start(run, run.read(input_dir.deliver(batch)), registry)
    return task.sink.table(run.outputs).read()


@pytest.mark.parametrize(
    ("calls", "complaint"),
    [
        ([call("Dew_Point")], "no node named 'Dew_Point'"),
        ([call("dew_point", d=1)], "unexpected keyword argument 'd'"),
        ([call("dew_point", b="17")], "b must be of type float"),
        ([call("dew_point", b=True)], "b must be of type float"),
        ([call("dew_point", c=0)], "c above 45"),
        ([call("window", period="soon")], "not a duration"),
        ([call("window", by="host")], "list of column names"),
        ([call("moving_average", size=0)], "at least 1"),
        ([call("window"), call("dew_point")], "takes a stream but gets batches"),
        ([call("batch_outliers")], "takes batches but gets a stream"),
        ([call("window"), call("rfc")], "no forest is configured"),
    ],
)
def test_rejects_invalid_calls_before_reading_data(calls, complaint):
    with pytest.raises(WiringError, match=complaint):
        STANDARD_REGISTRY.chain(*calls)


def test_registry_rejects_duplicate_node_name():
    with pytest.raises(ValueError, match="already"):
        build_standard_registry().register("band", lambda: None)


def test_streaming_point_udf_matches_reference_sql(spark, awkward_dir):
    task = make_udf_task(call("dew_point"))
    streamed_df = task.sink.table(run_on_sensor_points(spark, awkward_dir, task)).read()
    assert_same_rows(
        streamed_df.drop("measurement"),
        run_reference_sql("point_udf_dew_point", awkward_dir),
    )


def test_python_udf_receives_points_in_chunks(spark, tmp_path):
    def make_excess_step(over: float = 0.0):
        def compute_excess(points):
            above_threshold = points.filter(pc.greater(points["temperature"], over))
            return above_threshold.append_column(
                "excess", pc.subtract(above_threshold["temperature"], over)
            )

        return hosts.per_chunk(compute_excess, adds="excess double")

    registry = build_standard_registry()
    registry.register("excess", make_excess_step)
    points = [reading(1, 31.5), reading(2, 3.0), reading(3, None)]
    result_df = run_with_restarts(
        spark, tmp_path, make_udf_task(call("excess", over=30)), [points], registry
    )
    assert result_df.select("seq", "excess").collect() == [(1, 1.5)]


@settings(database=None)
@given(sizes=st.lists(st.integers(1, 6), max_size=8), chunk_rows=st.integers(1, 9))
def test_iter_groups_reassembles_groups_across_chunk_boundaries(sizes, chunk_rows):
    groups = [[group_id] * size for group_id, size in enumerate(sizes)]
    rows = [
        {"group": group_id, GROUP_START_COLUMN: i == 0}
        for group in groups
        for i, group_id in enumerate(group)
    ]
    chunks = pa.Table.from_pylist(rows).to_batches(chunk_rows)
    assert [group["group"].to_pylist() for group in iter_groups(chunks)] == groups


def test_window_spanning_arrow_batches_arrives_complete_and_in_time_order(spark):
    def get_last_row_with_size(batch):
        return batch.slice(len(batch) - 1).append_column("size", pa.array([len(batch)]))

    registry = build_standard_registry()
    registry.register(
        "last",
        lambda: hosts.per_batch(get_last_row_with_size, "size bigint"),
        wants=Edge.BATCHES,
    )
    points_df = spark.range(25_001).selectExpr(
        "id AS seq", "timestamp_millis(25000 - id) AS point_time"
    )
    result_df = registry.chain(call("window", period="25s"), call("last")).apply(
        points_df.union(points_df)
    )
    assert sorted(result_df.select("seq", "size").collect()) == [(0, 1), (1, 25_000)]


def test_streaming_batch_udf_receives_complete_window_across_restart(spark, tmp_path):
    points = [reading(seq, 40.0 if seq == 3 else 22 + seq / 100) for seq in range(12)]
    task = make_udf_task(
        call("window", period="1m", by=SERIES_KEYS), call("batch_outliers")
    )
    result_df = run_with_restarts(
        spark,
        tmp_path,
        task,
        [points[:7], [*points[5:], reading(99, 22.0, seconds=200)]],
    )
    assert result_df.select("seq", "n_points").collect() == [(3, 12)]


def test_sequential_detector_keeps_state_when_series_is_absent_from_batch(
    spark, tmp_path, tiny_limits
):
    @dataclass
    class EveryNth(detectors.Detector):
        n: int

        def inspect(self, points, state):
            offset = state or 0
            return points.filter(
                [(offset + i + 1) % self.n == 0 for i in range(len(points))]
            ), offset + len(points)

    registry = build_standard_registry()
    registry.register("every_nth", make_step_factory(EveryNth, detectors.hosted))
    points = [reading(seq, 1.0, host=None) for seq in range(1, 301)]
    batches = [points[:170], [reading(171, 1.0)], points[160:]]
    result_df = run_with_restarts(
        spark, tmp_path, make_udf_task(call("every_nth", n=100)), batches, registry
    )
    assert collect_seqs(result_df) == [100, 200, 300]


@pytest.mark.parametrize("by", [SERIES_KEYS, ()])
def test_stateful_batch_detector_matches_brute_force(spark, tmp_path, tiny_limits, by):
    values = [float(seq // 10 * 7 % 5 + seq % 3) for seq in range(400)]
    points = [reading(seq, value) for seq, value in enumerate(values)]
    medians = {
        start: statistics.median(values[start : start + 10])
        for start in range(0, 400, 10)
    }
    expected = [
        {
            "seq": start,
            "batch_median": medians[start],
            "previous_median": medians[prev_start],
        }
        for prev_start, start in pairwise(medians)
        if abs(medians[start] - medians[prev_start]) > 2.5
    ]
    task = make_udf_task(
        call("window", period="10s", by=by), call("level_shifts", jump=2.5)
    )
    batch_df = task.chain().apply(make_df(spark, points))
    streamed_df = run_with_restarts(
        spark, tmp_path, task, [points[:205], [*points[205:], reading(999, None)]]
    )
    for result_df in (batch_df, streamed_df):
        assert_same_rows(collect_records(result_df.select(*expected[0])), expected)


def test_window_udf_can_follow_stateful_step(spark, tmp_path):
    points = [reading(seq, 40.0 if seq == 11 else 22 + seq / 100) for seq in range(12)]
    calls = (
        call("moving_average", size=2),
        call("window", period="1m"),
        call("batch_outliers", field="m_average"),
    )
    assert collect_seqs(
        run_with_restarts(
            spark, tmp_path, make_udf_task(*calls), [points[:7], points[7:]]
        )
    ) == [11]


def test_dataframe_batch_function_matches_reference_sql_on_skewed_batches(
    spark, awkward_dir, tiny_limits
):
    outliers_df = window_udf_outliers(spark, awkward_dir, node="large_batch_outliers")
    assert_same_rows(outliers_df, run_reference_sql("window_udf_outliers", awkward_dir))
