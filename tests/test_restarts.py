"""Streaming job output is unaffected by batch boundaries, restarts and mid-batch failures."""

import threading
import time
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col

from gaugeflow import schemas
from gaugeflow.jobs import (
    classify,
    ingest,
    live_tables,
    monitoring,
    task_lists,
    user_functions,
    windows,
)
from gaugeflow.operators import inventory, reports
from gaugeflow.operators.layouts import unpivot_fields
from gaugeflow.plans import bus_input, shipped, task_list
from gaugeflow.plans.launch import run_tasks
from gaugeflow.plans.nodes import call
from gaugeflow.plans.tasks import Task, TableSink
from gaugeflow.sinks import log
from gaugeflow.sinks.append_table import AppendTable
from gaugeflow.sources.tables import TABLE_SCHEMAS, read_table
from gaugeflow.streaming.run import Pace, StreamRun
from tests.support import (
    StreamInputDir,
    alerts,
    assert_same_rows,
    at,
    parse_message_fields,
    reading,
    collect_records,
    collect_seqs,
    run_reference_sql,
    read_records,
)

ONE_FILE_PER_TRIGGER = Pace(max_files=1)


class RestartHarness:
    """Delivers an edge-case table as three files in arrival order, running a job before and after the last file."""

    def __init__(self, spark, folder: Path, data_dir: str) -> None:
        self.spark = spark
        self._folder = folder
        self._data_dir = data_dir
        self.folders = str(folder / "output"), str(folder / "state")

    def starts(self, table_name: str, backwards: bool = False):
        rows = sorted(
            read_records(self._data_dir, table_name),
            key=lambda row: row["seq"],
            reverse=backwards,
        )
        first_split = len(rows) * 3 // 10
        second_split = len(rows) * 6 // 10
        input_dir = StreamInputDir(self._folder / "inbox", TABLE_SCHEMAS[table_name])
        input_dir.deliver(rows[:first_split])
        yield input_dir.deliver(rows[first_split:second_split])
        self._forget_last_commits()
        yield input_dir.deliver(rows[second_split:])

    def runs(self, table_name: str, start_job, backwards: bool = False) -> StreamRun:
        for source, more_to_come in zip(
            self.starts(table_name, backwards), (True, False), strict=True
        ):
            with StreamRun(
                self.spark,
                *self.folders,
                replace(ONE_FILE_PER_TRIGGER, more_to_come=more_to_come),
            ) as run:
                start_job(run, source)
        return run

    def assert_result_of(self, job_name: str, df) -> None:
        expected = run_reference_sql(job_name, self._data_dir)
        assert_same_rows(df.select(*expected[0]), expected)

    def _forget_last_commits(self) -> None:
        """Delete each stream's latest checkpoint commit to simulate a crash between writing and committing a batch."""
        for commits_dir in (self._folder / "state").glob("*/checkpoint/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def drill(spark, tmp_path, awkward_dir, tiny_limits):
    return RestartHarness(spark, tmp_path, awkward_dir)


def test_table_bus_and_log_sinks_write_each_point_exactly_once(drill, awkward_dir):
    tasks = [shipped.BAND, shipped.BAND_PUBLISHING_TASK, shipped.LOGGING_TASK]
    for source in drill.starts("point_data"):
        outputs = run_tasks(
            drill.spark,
            tasks,
            [classify.sensor_input(source.path)],
            *drill.folders,
            ONE_FILE_PER_TRIGGER,
        )
    points = read_records(awkward_dir, "point_data")
    drill.assert_result_of("band_classifier_task", shipped.ALERTS.table(outputs).read())
    alert_seqs = sorted(
        point["seq"] for point in points if alerts(point["temperature"])
    )
    assert collect_seqs(outputs.outbox("sample_publisher").read()) == alert_seqs
    assert collect_seqs(
        log.parse_log_lines(outputs.log.read(), "seq bigint")
    ) == sorted(point["seq"] for point in points)


def test_both_sensor_flow_stages_resume_after_restart(drill):
    for source in drill.starts("sensor_messages"):
        outputs = ingest.run_sensor_flow(
            drill.spark, source.path, *drill.folders, ONE_FILE_PER_TRIGGER
        )
    drill.assert_result_of("collector_ingest", outputs.table("point_data").read())
    drill.assert_result_of("sensor_to_alert_flow", shipped.ALERTS.table(outputs).read())


def test_bus_ingest_quarantine_and_stats_resume_after_restart(drill):
    def start_streams(run, source):
        bus_input.BusIngest().start(run, source)
        ingest.start_quarantine(run, source)
        bus_input.start_ingest_stats(run, source)

    outputs = drill.runs("bus_messages", start_streams).outputs
    quarantined_df = outputs.quarantine("bus_messages").read()
    valid_df = outputs.table("valid_messages").read()
    drill.assert_result_of("bus_ingest", unpivot_fields(outputs.store.read(), "*"))
    drill.assert_result_of("invalid_message_quarantine", quarantined_df)
    drill.assert_result_of("ingest_stats_stream", bus_input.read_stats(outputs))
    assert collect_seqs(valid_df) == collect_seqs(outputs.store.read())

    stats_table = bus_input.INGEST_STATS.table(outputs)
    with StreamRun(drill.spark, *drill.folders) as run:
        run.append("reader", run.follow(stats_table), outputs.table("copy"))
    assert_same_rows(outputs.table("copy").read(), collect_records(stats_table.read()))


def test_point_store_resumes_after_restart(drill):
    outputs = drill.runs("point_writes", ingest.start_point_store).outputs
    drill.assert_result_of(
        "point_store_write", inventory.contents(outputs.store.read())
    )


def test_task_list_resumes_after_restart(drill, awkward_dir):
    tasks_df = read_table(drill.spark, awkward_dir, "task_specs")
    for source in drill.starts("point_writes"):
        outputs = task_list.run_task_list(
            drill.spark, tasks_df, source, *drill.folders, ONE_FILE_PER_TRIGGER
        )
    drill.assert_result_of(
        "configured_tasks_run", task_lists.deliveries(outputs, tasks_df)
    )


def test_gateway_monitoring_resumes_after_restart(drill):
    run = drill.runs("sensor_messages", monitoring.start_gateway_watch)
    drill.assert_result_of(
        "deadman_stream_alerts", run.outputs.table("gateway_liveness").read()
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_upserts_are_independent_of_batch_order(drill, backwards):
    def start_streams(run, source):
        live_tables.start_point_upsert(run, source)
        live_tables.start_latest_readings(run, source)

    outputs = drill.runs("point_data", start_streams, backwards).outputs
    drill.assert_result_of("point_upsert", outputs.merged("points").read())
    drill.assert_result_of(
        "latest_reading_upsert", outputs.merged("latest_readings").read()
    )


def test_late_logs_update_window_tags(drill):
    run = drill.runs("ts_data", windows.start_last_tags)
    drill.assert_result_of("window_last_tags", windows.with_last_tags(run.outputs))


def test_redelivered_point_does_not_update_state_twice(spark, tmp_path):
    input_dir = StreamInputDir(tmp_path / "inbox")
    input_dir.deliver([reading(1, 10.0), reading(2, 22.0), reading(3, 30.0)])
    input_dir.deliver(
        [
            reading(1, 10.0),
            reading(3, 30.0),
            reading(2, 22.0, topic="other"),
            reading(4, 16.0),
        ]
    )
    calls = [call("moving_average", size=2), call("level_changes", field="m_average")]
    task = Task("smoothed", shipped.SENSOR_POINTS, calls, TableSink("smoothed"))
    with StreamRun(
        spark, tmp_path / "output", tmp_path / "state", ONE_FILE_PER_TRIGGER
    ) as run:
        task.start(run, run.read(input_dir.source))
    changes = (
        task.sink.table(run.outputs)
        .read()
        .select("topic", "seq", "m_average")
        .collect()
    )
    assert sorted(changes) == [("hall", 1, 10.0), ("hall", 4, 23.0), ("other", 2, 22.0)]


def test_every_row_of_interleaved_files_is_processed_or_quarantined(spark, tmp_path):
    points = [reading(seq, 1.0, topic=f"sensor {seq % 2}") for seq in range(30)]
    input_dir = StreamInputDir(tmp_path / "inbox")
    for offset in range(3):
        input_dir.deliver(points[offset::3])
    task = shipped.MOVING_AVERAGE_TASK
    with StreamRun(
        spark, tmp_path / "output", tmp_path / "state", ONE_FILE_PER_TRIGGER
    ) as run:
        task.start(run, run.read(input_dir.source))
    out_of_order_df = (
        run.outputs.quarantine(task.name).read().filter("reason = 'out_of_order'")
    )
    assert sorted(
        collect_seqs(task.sink.table(run.outputs).read())
        + collect_seqs(out_of_order_df)
    ) == list(range(30))
    assert run.counters(task.name)["quarantined"] == out_of_order_df.count() > 0


def test_level_shifts_use_exact_medians_for_windows_spanning_a_restart(spark, tmp_path):
    first_window = [20.0, 20.0, 90.0, 20.0, 20.0, 90.0]
    second_window = [20.0, 20.0, 23.0, 23.0, 23.0, 23.0]
    points = [
        reading(seq, value, seconds=seq // 6 * 60 + seq % 6 / 3)
        for seq, value in enumerate(first_window + second_window)
    ]
    input_dir = StreamInputDir(tmp_path / "inbox")
    task = user_functions.LEVEL_SHIFTS_TASK
    for batch, more_to_come in (
        ([*points[:8], reading(99, None, seconds=100)], True),
        (points[7:], False),
    ):
        with StreamRun(
            spark,
            tmp_path / "output",
            tmp_path / "state",
            Pace(more_to_come=more_to_come),
        ) as run:
            task.start(run, run.read(input_dir.deliver(batch)))
    assert task.sink.table(run.outputs).read().select(
        "batch_median", "previous_median"
    ).collect() == [(23.0, 20.0)]


def test_interrupted_final_batch_is_completed_by_next_run(spark, tmp_path, monkeypatch):
    task = Task("first", shipped.SENSOR_POINTS, [call("window")], shipped.SAMPLE_TOPIC)
    input_dir = StreamInputDir(tmp_path / "inbox")

    def run_task(pace):
        with StreamRun(spark, tmp_path / "output", tmp_path / "state", pace) as run:
            task.start(run, run.read(input_dir.source))
        return collect_seqs(task.sink.table(run.outputs).read())

    input_dir.deliver([reading(1, 1.0)])
    assert run_task(Pace(more_to_come=True)) == []
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(AppendTable, "append", lambda *_: 1 / 0)
        run_task(Pace())
    input_dir.deliver([reading(2, 1.0)])
    assert run_task(Pace()) == [1, 2]


def test_inactive_gateway_is_reported_before_it_recovers(spark, tmp_path):
    def make_message(host, seconds):
        return {"seq": seconds, "received_at": at(seconds), "host": host, "topic": "t"}

    input_dir = StreamInputDir(tmp_path / "inbox", schemas.SENSOR_MESSAGES)
    input_dir.deliver([make_message("quiet", 1), make_message("busy", 2)])
    input_dir.deliver([make_message("busy", 12), make_message("busy", 22)])
    with StreamRun(
        spark, tmp_path / "output", tmp_path / "state", ONE_FILE_PER_TRIGGER
    ) as run:
        monitoring.start_gateway_watch(run, input_dir.source)
    [dead_row] = collect_records(
        run.outputs.table("gateway_liveness").read().filter("liveness = 'dead'")
    )
    assert (dead_row["host"], dead_row["interval_start"]) == ("quiet", at(10))


def test_wall_clock_timeout_detects_when_all_gateways_are_inactive(spark, tmp_path):
    message = {"seq": 1, "received_at": at(1), "host": "gw", "topic": "t"}
    source = StreamInputDir(tmp_path / "inbox", schemas.SENSOR_MESSAGES).deliver(
        [message]
    )
    with StreamRun(
        spark, tmp_path / "output", tmp_path / "state", Pace("200ms")
    ) as run:
        monitoring.start_gateway_watch(run, source, grace="1m")
        table = run.outputs.table("gateway_liveness")
        deadline = time.monotonic() + 120
        while table.read().count() < 2 and time.monotonic() < deadline:
            time.sleep(0.2)
        run.stop()
    assert [
        (row["interval_start"], row["liveness"])
        for row in collect_records(table.read().orderBy("interval_start"))
    ] == [
        (at(0), "alive"),
        (at(10), "dead"),
    ]


def test_deadman_task_checks_throughput_against_threshold(spark, tmp_path):
    counts = [1, 3, 4, 2, 0, 1, 3, 0, 0, 5, 1]
    times = [second for second, count in enumerate(counts) for _ in range(count)]
    points = [reading(seq, 1.0, seconds) for seq, seconds in enumerate(times)]
    input_dir = StreamInputDir(tmp_path / "inbox")
    for offset in range(0, len(points), 6):
        input_dir.deliver(points[offset : offset + 6])
    task = Task(
        "watch",
        shipped.SENSOR_POINTS,
        [call("deadman", interval="1s", threshold=2)],
        TableSink("liveness"),
    )
    with StreamRun(
        spark, tmp_path / "output", tmp_path / "state", ONE_FILE_PER_TRIGGER
    ) as run:
        task.start(run, run.read(input_dir.source))
    changes = collect_records(task.sink.table(run.outputs).read().orderBy("point_time"))
    expected = [
        (0, "dead"),
        (1, "alive"),
        (3, "dead"),
        (6, "alive"),
        (7, "dead"),
        (9, "alive"),
        (10, "dead"),
    ]
    assert [
        (row["point_time"], row["liveness"], row["collected"]) for row in changes
    ] == [(at(second), liveness, counts[second]) for second, liveness in expected]


def test_counters_are_readable_while_bus_ingest_runs(spark, tmp_path):
    input_dir = StreamInputDir(tmp_path / "inbox", schemas.BUS_MESSAGES)
    payloads = ['{"n":1}', '{"n":2}', '{"n":3}', None, "{}"]
    messages = [
        {"seq": n, "received_at": at(n), "topic": "t", "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    with StreamRun(
        spark, tmp_path / "output", tmp_path / "state", Pace("100ms")
    ) as run:
        bus_input.BusIngest(db="plant", batch_size=2).start(run, input_dir.source)
        assert run.outputs.store.read().count() == 0
        for n in (1, 2):
            input_dir.deliver(messages)
            run.catch_up()
            read_counters = {
                "points_rx": 3 * n,
                "read_fail": n,
                "dropped_points_invalid": n,
            }
            write_counters = {"points_tx": 3 * n, "batches_tx": n, "batches_tx_fail": 0}
            assert run.counters(bus_input.BUS_STREAM) == read_counters | write_counters
        run.stop()
    assert (
        len(list((tmp_path / "output").glob("store/*/*/db_folder=plant/*/*/*.parquet")))
        == 2
    )


def test_messages_are_buffered_until_batch_is_full_or_times_out(spark, tmp_path):
    input_dir = StreamInputDir(tmp_path / "inbox", schemas.BUS_MESSAGES)
    with StreamRun(
        spark, tmp_path / "output", tmp_path / "state", Pace("100ms")
    ) as run:
        bus_input.BusIngest(batch_size=3).start(run, input_dir.source)
        for seq, n_stored in enumerate([0, 0, 3, 3]):
            input_dir.deliver(
                [
                    {
                        "seq": seq,
                        "received_at": at(seq),
                        "topic": "t",
                        "payload": '{"n":1}',
                    }
                ]
            )
            run.catch_up()
            assert run.outputs.store.read().count() == n_stored
        run.stop()

    def stop_after_first_write():
        deadline = time.monotonic() + 120
        while (
            not run.counters(bus_input.BUS_STREAM)["batches_tx"]
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        run.stop()

    with StreamRun(
        spark, tmp_path / "output", tmp_path / "state", Pace("100ms")
    ) as run:
        bus_input.BusIngest(batch_size=3, batch_timeout="1s").start(
            run, input_dir.source
        )
        threading.Thread(target=stop_after_first_write).start()
    assert collect_seqs(run.outputs.store.read()) == [0, 1, 2, 3]


def assert_valid_statistics(stats_df, data_dir):
    messages_by_seq = {
        message["seq"]: message for message in read_records(data_dir, "bus_messages")
    }
    delivery_counts = run_reference_sql("bus_subscription_merge", data_dir)
    delivered = [
        messages_by_seq[row["seq"]]
        for row in delivery_counts
        for _ in range(row["n_deliveries"])
    ]
    delivered = [
        (msg["received_at"], len(parse_message_fields(msg)), msg["payload"] is None)
        for msg in delivered
    ]
    rows = collect_records(stats_df.orderBy("stats_time"))
    previous_valid = []
    expected_times = sorted(
        row["stats_time"] for row in run_reference_sql("ingest_stats_stream", data_dir)
    )
    assert [row["stats_time"] for row in rows] == expected_times
    for row in rows:
        received = [
            (n_fields, failed)
            for received_at, n_fields, failed in delivered
            if received_at < row["stats_time"]
        ]
        valid = [n_fields for n_fields, _ in received if n_fields]
        n_failed = sum(failed for _, failed in received)
        assert (row["n_stored"], row["n_fields"]) == (
            len(valid) - len(previous_valid),
            sum(valid) - sum(previous_valid),
        )
        assert row["batches_tx"] <= row["points_tx"] == row["points_rx"] == len(valid)
        assert (row["read_fail"], row["dropped_points_invalid"]) == (
            n_failed,
            len(received) - len(valid) - n_failed,
        )
        previous_valid = valid
    assert all(
        prev[name] <= curr[name]
        for prev, curr in pairwise(rows)
        for name in bus_input.STATS_FIELDS
    )
    assert not previous_valid or rows[-1]["batches_tx"] > 0
    return rows


def test_bus_service_stores_messages_received_by_subscribers(spark, data_dir):
    assert_valid_statistics(ingest.bus_input_service(spark, data_dir), data_dir)


def test_bus_service_counts_failed_write_and_recovers(drill, awkward_dir, monkeypatch):
    interfaces_df = read_table(drill.spark, awkward_dir, "bus_interfaces")
    service = bus_input.BusIngest("", "", 1, "10s", interfaces_df, "10s")
    sources = drill.starts("bus_messages")
    messages_path = next(sources).path
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", lambda *_: 1 / 0)
        service.run(drill.spark, messages_path, *drill.folders)
    service.run(drill.spark, messages_path, *drill.folders, more_to_come=True)
    outputs = service.run(drill.spark, next(sources).path, *drill.folders).outputs
    final_stats = assert_valid_statistics(
        ingest.join_stats_with_stored_counts(outputs), awkward_dir
    )[-1]
    assert (final_stats["batches_tx"], final_stats["batches_tx_fail"]) == (2, 1)
    increases_df = reports.compute_counter_increases(
        bus_input.INGEST_STATS.table(outputs).read()
    )
    assert {row.counter_name for row in increases_df.collect()} == set(
        bus_input.STATS_FIELDS.values()
    )


def test_task_failure_propagates_without_stopping_other_task(spark, tmp_path):
    source = StreamInputDir(tmp_path / "inbox").deliver([reading(1, 30.0)])
    with pytest.raises(StreamingQueryException), StreamRun(
        spark, tmp_path / "output", tmp_path / "state"
    ) as run:
        failing_df = run.read(source).filter(assert_true(col("seq") < 0).isNull())
        run.append("failing", failing_df, run.outputs.table("never"))
        shipped.BAND.start(run, run.read(source))
    assert collect_seqs(shipped.ALERTS.table(run.outputs).read()) == [1]
    assert run.counters("failing")["batches_tx_fail"] == 1


def test_live_task_failure_propagates_while_earlier_task_is_running(spark, tmp_path):
    source = StreamInputDir(tmp_path / "inbox").deliver([reading(1, 30.0)])
    run_dirs = (tmp_path / "output", tmp_path / "state")
    with pytest.raises(StreamingQueryException), StreamRun(
        spark, *run_dirs, Pace("100ms")
    ) as run:
        shipped.BAND.start(run, run.read(source))
        run.append(
            "failing",
            run.read(source).filter("assert_true(seq < 0) IS NULL"),
            run.outputs.table("never"),
        )
