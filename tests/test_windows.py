from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from gaugeflow.functions.times import duration_to_micros
from gaugeflow.jobs import windows
from gaugeflow.operators import liveness, summaries
from gaugeflow.operators.summaries import WindowedSummary
from gaugeflow.operators.windows import TimeWindow
from gaugeflow.plans import shipped
from gaugeflow.plans.nodes import call
from gaugeflow.plans.tasks import Task
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sources.replay import Replay
from gaugeflow.streaming.rollups import Rollup, start_summary
from gaugeflow.streaming.run import Pace, StreamRun
from tests.support import (
    START,
    StreamInputDir,
    assert_same_rows,
    at,
    make_df,
    reading,
    collect_records,
    collect_seqs,
)

WINDOW_SPECS = [("1s", "1s"), ("6s", "2s"), ("5s", "2s"), ("3s", "4s")]


def make_summary(period, every):
    measures = {
        "n": summaries.count(),
        "mean": summaries.mean("temperature"),
        "last": summaries.last_seq(),
    }
    return WindowedSummary(TimeWindow(period, every), ("host",), measures)


def make_out_of_order_points():
    """Return 60 points spanning 20 seconds, most of them out of event-time order."""
    return [
        reading(seq, float(seq), seconds=seq * 7 % 40 / 2, host=[None, "gw"][seq % 2])
        for seq in range(60)
    ]


def test_converts_durations_to_micros():
    expected = {
        "250ms": 250_000,
        "10s": 10_000_000,
        "1m0s": 60_000_000,
        "1h5us": 3_600_000_005,
    }
    assert {text: duration_to_micros(text) for text in expected} == expected


@pytest.mark.parametrize("text", ["", "10", "0s", "-1s", "1 s", "1.5s"])
def test_rejects_invalid_durations(text):
    with pytest.raises(ValueError, match="duration"):
        TimeWindow(text, "1s")


@pytest.mark.parametrize(("period", "every"), WINDOW_SPECS)
def test_windows_are_half_open_and_epoch_aligned_before_and_after_1970(
    spark, period, every
):
    length = int(period[:-1])
    slide = int(every[:-1])
    times = [n / 2 for n in range(-20, 20)]
    points_df = make_df(
        spark,
        [
            reading(n, 1.0, seconds=time - START.timestamp())
            for n, time in enumerate(times)
        ],
    )
    windowed_rows = collect_records(TimeWindow(period, every).cut(points_df).points)
    starts = [n * slide + max(slide - length, 0) for n in range(-20, 20)]
    expected = [
        (n, s, s + length)
        for n, time in enumerate(times)
        for s in starts
        if s <= time < s + length
    ]
    actual = [
        (row["seq"], row["window_start"].timestamp(), row["window_end"].timestamp())
        for row in windowed_rows
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(("period", "every"), WINDOW_SPECS[2:])
def test_streaming_rollup_and_watermarked_summary_match_batch_summary(
    spark, tmp_path, period, every
):
    points = make_out_of_order_points()
    summary = make_summary(period, every)
    input_dir = StreamInputDir(tmp_path / "inbox")
    for batch in (points[:25], points[15:]):
        with StreamRun(spark, tmp_path / "output", tmp_path / "state") as run:
            rollup = Rollup(run.outputs, "on_disk", summary, span="7s")
            rollup.start(run, run.read(input_dir.deliver(batch)))
            start_summary(
                run, "in_state", run.read(input_dir.source), summary, lateness="1m"
            )
    expected = collect_records(summary.of(make_df(spark, points)))
    assert_same_rows(rollup.read(), expected)
    assert_same_rows(run.outputs.merged("in_state").read(), expected)


def test_incremental_load_is_idempotent(spark, tmp_path):
    points_df = make_df(spark, make_out_of_order_points())
    summary = make_summary("5s", "5s")
    rollup = Rollup(Outputs(spark, tmp_path), "summary", summary)
    for key, condition in [
        ("a", "seq < 30"),
        ("b", "seq >= 30"),
        ("a", "seq < 30"),
        ("c", "true"),
        ("d", "false"),
    ]:
        rollup.add(points_df.filter(condition), key)
    assert_same_rows(rollup.read(), collect_records(summary.of(points_df)))


def test_interrupted_incremental_load_must_be_retried_before_next_load(
    spark, tmp_path, monkeypatch
):
    points_df = make_df(spark, make_out_of_order_points())
    summary = make_summary("5s", "5s")
    rollup = Rollup(Outputs(spark, tmp_path), "summary", summary)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("gaugeflow.streaming.rollups._Ledger.record", lambda *_: 1 / 0)
        rollup.add(points_df.filter("seq < 30"), "first")
    with pytest.raises(RuntimeError, match="'first' was cut short"):
        rollup.add(points_df, "second")
    rollup.add(points_df.filter("seq < 30"), "first")
    rollup.add(points_df, "second")
    assert_same_rows(rollup.read(), collect_records(summary.of(points_df)))


def test_streaming_window_publishes_first_point_after_closing(spark, tmp_path):
    input_dir = StreamInputDir(tmp_path / "inbox")
    input_dir.deliver(
        [
            reading(1, 1.0, seconds=0.5),
            reading(2, 2.0, seconds=3.5),
            reading(3, 3.0, seconds=6),
        ]
    )
    input_dir.deliver([reading(4, 4.0, seconds=1), reading(5, 5.0, seconds=30)])
    input_dir.deliver([reading(6, 6.0, seconds=5)])
    task = Task(
        "first",
        shipped.SENSOR_POINTS,
        [call("window", period="3s", every="4s")],
        shipped.SAMPLE_TOPIC,
    )
    with StreamRun(
        spark, tmp_path / "output", tmp_path / "state", Pace(max_files=1)
    ) as run:
        task.start(run, run.read(input_dir.source))
    published_df = task.sink.table(run.outputs).read()
    assert sorted(published_df.select("seq", "payload").collect()) == [
        (n, f'{{"temperature":{n}.0}}') for n in (3, 4, 5)
    ]
    assert run.outputs.quarantine("first").read().select("seq", "reason").collect() == [
        (6, "late")
    ]


def test_watermarked_summary_counts_dropped_late_points(spark, tmp_path):
    input_dir = StreamInputDir(tmp_path / "inbox")
    for seq, seconds in enumerate([500, 501, 0]):
        input_dir.deliver([reading(seq, 1.0, seconds)])
    with StreamRun(
        spark, tmp_path / "output", tmp_path / "state", Pace(max_files=1)
    ) as run:
        start_summary(
            run,
            "summary",
            run.read(input_dir.source),
            make_summary("1s", "1s"),
            lateness="1m",
        )
    assert run.counters("summary")["dropped_late"] == 1


def test_incremental_load_with_old_duplicate_touches_only_affected_partitions(
    spark, tmp_path
):
    history = [reading(seq, 1.0) for seq in range(100)]
    summary = make_summary("5s", "5s")
    rollup = Rollup(Outputs(spark, tmp_path), "summary", summary, span="10s")
    rollup.add(make_df(spark, history), "history")
    affected_partitions = [
        str(int(at(seconds).timestamp()) * 10**6) for seconds in (0, 90)
    ]
    other_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if not any(p in str(path) for p in affected_partitions)
    ]
    other_files = {path: path.read_bytes() for path in other_files}
    for path in other_files:
        path.write_bytes(b"unreadable for the length of this test")
    rollup.add(make_df(spark, [history[3], reading(100, 3.0, seconds=99)]), "small")
    for path, content in other_files.items():
        path.write_bytes(content)
    assert {path.as_uri() for path in other_files if "ledger" not in path.parts} < {
        Path(file.removeprefix("file://")).as_uri()
        for file in rollup.read().inputFiles()
    }
    assert_same_rows(
        rollup.read(),
        collect_records(
            summary.of(make_df(spark, [*history, reading(100, 3.0, seconds=99)]))
        ),
    )


def test_stored_first_points_include_late_arrivals_and_are_published_once(
    spark, tmp_path
):
    input_dir = StreamInputDir(tmp_path / "inbox")
    batches = [
        [reading(1, 1.0, 0.5), reading(2, 2.0, 5.5)],
        [reading(3, 3.0, 0.25), reading(4, 4.0, 5.25)],
    ]
    for batch, cutoff in zip(batches, (at(1), None), strict=True):
        with StreamRun(spark, tmp_path / "output", tmp_path / "state") as run:
            windows.start_first_points(run, input_dir.deliver(batch))
        windows.publish_first_points(run.outputs, shipped.SAMPLE_TOPIC, cutoff)
    assert collect_seqs(shipped.SAMPLE_TOPIC.table(run.outputs).read()) == [1, 4]


def test_replay_delivers_each_point_once_in_arrival_order(spark):
    rows = [
        reading(1, 1.0, 100),
        reading(2, 1.0, 0),
        reading(3, 1.0, 58),
        reading(3, 1.0, 58),
        reading(4, 1.0, 200),
    ]
    replay = Replay(make_df(spark, rows), cuts=[2, 3])
    assert [collect_seqs(source.read(spark)) for source in replay.deliveries()] == [
        [1, 2],
        [1, 2, 3, 3],
        [1, 2, 3, 3, 4],
    ]


def test_deadman_check_uses_custom_interval_and_threshold(spark):
    points_df = make_df(
        spark,
        [
            reading(seq, None, seconds)
            for seq, seconds in enumerate([0, 59, 60, 180, 181])
        ],
    )
    results = collect_records(
        liveness.deadman(points_df, "hall", interval="1m", threshold=1).orderBy(
            "interval_start"
        )
    )
    assert Counter(row["liveness"] for row in results) == {"alive": 2, "dead": 2}
    assert results[1]["interval_start"] == datetime(2025, 3, 3, 18, 1, tzinfo=UTC)
    assert (
        results[1]["message"] == "node 'from' in task 'hall' is dead: 1.000 points/1m."
    )
