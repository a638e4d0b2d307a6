"""Tests for config parsing, the launcher, task list validation and the CLI."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from gaugeflow import cli, schemas
from gaugeflow.jobs import catalog, ingest, task_lists
from gaugeflow.operators.layouts import to_wide
from gaugeflow.plans import checks, shipped, task_list
from gaugeflow.plans.config import Config, ConfigError
from gaugeflow.plans.launch import launch, run_tasks, start_tasks
from gaugeflow.plans.nodes import WiringError, call
from gaugeflow.plans.tasks import Task, BusSink
from gaugeflow.sinks.bus import Publisher
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sources.inputs import (
    BusInput,
    CollectorInput,
    MeasurementInput,
    MixedInput,
)
from gaugeflow.sources.scan import ScopeError, Selection
from gaugeflow.sources.tables import table_path, table_source
from gaugeflow.streaming.run import Pace, StreamRun
from tests.support import (
    StreamInputDir,
    assert_same_rows,
    at,
    make_df,
    collect_records,
    collect_seqs,
    run_reference_sql,
    read_records,
)

EXAMPLES = Path(__file__).parent.parent / "examples"
BAND_TASK = {"task_name": "band", "script": "point_classifier"}
LOG_SCRIPT = {"reads": {"db": "bus"}, "sink": {"kind": "log", "prefix": "P"}}


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ({}, "no list named 'task'"),
        ({"task": [{"task_name": "band"}]}, "no script"),
        ({"task": [{"script": "point_classifier"}]}, "task has no name"),
        ({"task": [BAND_TASK | {"udfs": [{"name": "f"}]}]}, "no type"),
        (
            {"task": [BAND_TASK | {"udfs": [{"type": "python"}]}]},
            "function has no name",
        ),
        ({"task": [BAND_TASK | {"script": "unknown.json"}]}, "neither a file nor"),
        (
            {"task": [BAND_TASK | {"script": LOG_SCRIPT | {"sink": {"kind": "mail"}}}]},
            "not 'mail'",
        ),
        ({"task": [BAND_TASK | {"script": LOG_SCRIPT | {"steps": []}}]}, "unknown key"),
        (
            {"task": [], "inputs": [{"kind": "points", "path": "somewhere"}]},
            "measurement",
        ),
        ({"task": [], "forest": {}}, "saved model or something to train on"),
    ],
)
def test_invalid_config_is_rejected(content, complaint):
    with pytest.raises(ConfigError, match=complaint):
        Config.parse(content)


def test_read_outside_declared_scope_is_rejected():
    with pytest.raises(ScopeError, match="bus.autogen is outside"):
        Config.parse(
            {
                "task": [
                    BAND_TASK
                    | {"script": LOG_SCRIPT | {"scope": [["datain", "autogen"]]}}
                ]
            }
        )


@pytest.mark.parametrize(
    ("second", "error"),
    [
        (shipped.BAND, WiringError),
        (shipped.BUS_LOGGING_TASK, WiringError),
        (
            Task("typo", shipped.SENSOR_POINTS, [call("bnad")], shipped.ALERTS),
            WiringError,
        ),
        (
            Task(
                "unbound",
                shipped.SENSOR_POINTS,
                [],
                BusSink("alarms", publisher="nobody"),
            ),
            LookupError,
        ),
    ],
)
def test_no_task_starts_if_any_is_invalid(spark, tmp_path, awkward_dir, second, error):
    points_input = MeasurementInput(
        table_source(awkward_dir, "point_data"), "point_data"
    )
    with pytest.raises(error):
        run_tasks(
            spark,
            [shipped.BAND, second],
            [points_input],
            tmp_path / "output",
            tmp_path / "state",
        )
    assert list(tmp_path.iterdir()) == []


def test_include_list_overrides_exclude_list():
    plant = ["plant", "autogen"]
    annex = ["annex", "autogen"]

    def get_available_dbs(**filters):
        return [
            db
            for db in ("plant", "annex")
            if MixedInput(None, **filters).offers(Selection(db))
        ]

    assert get_available_dbs() == ["plant", "annex"]
    assert get_available_dbs(exclude=[annex]) == ["plant"]
    assert get_available_dbs(include=[annex], exclude=[annex, plant]) == ["annex"]


def test_task_reads_all_inputs_providing_its_measurement(spark, tmp_path, awkward_dir):
    inputs = [
        {
            "kind": "points",
            "path": table_path(awkward_dir, "point_data"),
            "measurement": "point_data",
        },
        {"kind": "mixed", "path": table_path(awkward_dir, "point_writes")},
        {"kind": "collector", "path": table_path(awkward_dir, "sensor_messages")},
        {"kind": "bus", "path": table_path(awkward_dir, "bus_messages")},
    ]
    config = Config.parse({"task": [BAND_TASK], "inputs": inputs})
    outputs = launch(spark, config, tmp_path / "output", tmp_path / "state")
    single_input_jobs = (
        "band_classifier_task",
        "typed_field_band_filter",
        "sensor_to_alert_flow",
    )
    expected = sorted(
        row["seq"]
        for job in single_input_jobs
        for row in run_reference_sql(job, awkward_dir)
    )
    assert collect_seqs(shipped.ALERTS.table(outputs).read()) == expected


def test_live_tasks_stream_from_upstream_task_tables(spark, tmp_path):
    input_dir = StreamInputDir(tmp_path / "inbox", schemas.SENSOR_MESSAGES)
    collector_input = CollectorInput(input_dir.source)
    smoothed_band_task = replace(
        shipped.BAND, reads=shipped.MOVING_AVERAGE_TASK.sink.selection
    )
    tasks = [
        ingest.build_collector_task(collector_input.collector),
        shipped.MOVING_AVERAGE_TASK,
        smoothed_band_task,
    ]
    with StreamRun(
        spark, tmp_path / "output", tmp_path / "state", Pace("100ms")
    ) as run:
        start_tasks(run, Config(tasks, [collector_input]))
        for seq, temperature, averages in [(1, 30, [30]), (2, 40, [30, 35])]:
            payload = json.dumps({"temperature": temperature})
            input_dir.deliver(
                [
                    {
                        "seq": seq,
                        "received_at": at(seq),
                        "topic": "climate/a",
                        "payload": payload,
                    }
                ]
            )
            run.catch_up()
            assert (
                sorted(
                    row["m_average"]
                    for row in collect_records(shipped.ALERTS.table(run.outputs).read())
                )
                == averages
            )
        run.stop()


def test_bus_points_can_be_smoothed_after_extracting_columns(spark, tmp_path):
    messages = [
        {
            "seq": n,
            "received_at": at(n),
            "topic": "flow",
            "payload": f'{{"litres":{n}}}',
        }
        for n in (1, 2, 6)
    ]
    source = BusInput(
        StreamInputDir(tmp_path / "inbox", schemas.BUS_MESSAGES).deliver(messages)
    )
    calls = [
        call("columns", fields={"litres": "double"}),
        call("moving_average", field="litres", size=2),
    ]
    task = Task(
        "smooth_flow", Selection("bus", measurement="flow"), calls, shipped.SAMPLE_TOPIC
    )
    published_df = task.sink.table(
        run_tasks(spark, [task], [source], tmp_path / "output", tmp_path / "state")
    ).read()
    assert [
        json.loads(row.payload)["m_average"]
        for row in published_df.orderBy("seq").collect()
    ] == [1, 1.5, 4]


def test_streaming_measurement_scan_matches_batch_reference(
    spark, tmp_path, awkward_dir
):
    with StreamRun(spark, tmp_path / "output", tmp_path / "state") as run:
        points_df = shipped.SENSOR_POINTS.scan(
            run.read(table_source(awkward_dir, "point_writes"))
        )
        wide_df = to_wide(
            points_df,
            schemas.SERIES_KEYS,
            dict.fromkeys(schemas.SENSOR_FIELDS, "double"),
        )
        run.append("scan", wide_df, run.outputs.table("wide"))
    assert_same_rows(
        run.outputs.table("wide").read(),
        run_reference_sql("measurement_scan", awkward_dir),
    )


def make_task_row(task_id, source_measurement, sink_name, nodes=(), kind="table"):
    scope_fields = {
        "scope_db": "datain",
        "scope_rp": "autogen",
        "from_db": "datain",
        "from_rp": "autogen",
    }
    pipeline_fields = {
        "from_measurement": source_measurement,
        "nodes": list(nodes),
        "sink_kind": kind,
        "sink_name": sink_name,
    }
    return (
        {"task_id": task_id, "task_name": "task", "script": "task.json"}
        | scope_fields
        | pipeline_fields
    )


def make_mixed_point(measurement):
    alerting_fields = {"fields_double": {"temperature": 30.0}}
    return {
        "seq": 1,
        "point_time": at(0),
        "db": "datain",
        "measurement": measurement,
    } | alerting_fields


def test_task_list_writes_to_each_sink_kind_and_reports_skipped_tasks(spark, tmp_path):
    tasks = [
        make_task_row(1, "m", "plain"),
        make_task_row(2, "m", "stamped", ["profiling"]),
        make_task_row(3, None, "feed", ["band"], "bus"),
        make_task_row(4, "m", "PREFIX", kind="log"),
        make_task_row(5, "m", "never", ["window"]),
    ]
    source = StreamInputDir(tmp_path / "inbox", schemas.MIXED_POINTS).deliver(
        [make_mixed_point("m")]
    )
    tasks_df = make_df(spark, tasks, schemas.TASK_LIST)
    outputs = task_list.run_task_list(
        spark, tasks_df, source, tmp_path / "output", tmp_path / "state"
    )
    [skipped_task] = collect_records(outputs.merged("tasks_not_run").read())
    assert skipped_task["message"] == "task 5: it calls a node that is not per point"
    profiling_fields = {
        point["measurement"]: sorted(point["fields_int"] or {})
        for point in collect_records(outputs.store.read())
    }
    assert profiling_fields == {"plain": [], "stamped": ["ts_udf_entry", "ts_udf_exit"]}
    assert outputs.outbox("feed").read().select("topic", "payload").collect() == [
        ("m", '{"temperature":30.0}')
    ]
    assert outputs.log.read().first().value.startswith('PREFIX {"seq":1,')


def test_cascade_terminates_on_long_task_cycle(spark):
    cyclic_tasks_df = make_df(
        spark,
        [make_task_row(n, f"m{n}", f"m{(n + 1) % 60}", ["band"]) for n in range(60)],
        schemas.TASK_LIST,
    )
    points_df = make_df(spark, [make_mixed_point("m0")] * 2, schemas.MIXED_POINTS)
    result_df = task_list.cascade(points_df, cyclic_tasks_df, Selection("datain"))
    assert sorted(result_df.select("hops", "measurement").collect()) == [
        (n, f"m{n}") for n in range(1, 60)
    ]


@pytest.mark.parametrize(
    "check", [task_lists.task_config_check, task_lists.task_wiring_check]
)
def test_strict_check_raises_with_report_attached(spark, awkward_dir, check):
    with pytest.raises(checks.TaskListError, match=r"task \d+: ") as exc_info:
        check(spark, awkward_dir, strict=True)
    report = collect_records(exc_info.value.report)
    assert len(report) == 120
    assert all((row["status"] == "ok") == (row["message"] is None) for row in report)


def test_example_config_runs_and_resumes(spark, tmp_path, sample_dir, monkeypatch):
    monkeypatch.syspath_prepend(EXAMPLES)
    for name in ("plant.json", "hot_alerts.json"):
        (tmp_path / name).write_text(
            (EXAMPLES / name).read_text().replace('"data/', f'"{sample_dir}/')
        )
    for _ in range(2):
        assert (
            cli.main(
                [
                    "launch",
                    *(
                        str(tmp_path / name)
                        for name in ("plant.json", "output", "state")
                    ),
                ]
            )
            == 0
        )

    outputs = Outputs(
        spark, tmp_path / "output", {"alarm_feed": Publisher(file_format="json")}
    )
    expected_alerts = run_reference_sql("band_classifier_task", sample_dir)
    assert_same_rows(shipped.ALERTS.table(outputs).read(), expected_alerts)
    scorable_seqs = sorted(
        row["seq"] for row in run_reference_sql("log_feature_extract", sample_dir)
    )
    assert collect_seqs(shipped.PREDICTIONS.table(outputs).read()) == scorable_seqs
    alarms_df = outputs.outbox("alarm_feed").read()
    assert collect_seqs(alarms_df) == sorted(
        row["seq"] for row in expected_alerts if (row["temperature"] or 0) > 28
    )
    assert any("fahrenheit" in json.loads(row.payload) for row in alarms_df.collect())
    assert outputs.table("stuck_sensors").read().count() > 0
    assert outputs.models.names() == ["1", "2"]


def test_readme_python_example_runs(spark, tmp_path, awkward_dir):
    example = (
        (EXAMPLES.parent / "README.md")
        .read_text()
        .split("```python")[1]
        .split("```")[0]
    )
    folders = {
        "output_folder": str(tmp_path / "output"),
        "state_folder": str(tmp_path / "state"),
    }
    exec(
        example,
        {"spark": spark, "points_path": table_path(awkward_dir, "point_data")}
        | folders,
    )
    assert Outputs(spark, tmp_path / "output").table("quiet_alerts").read().count() > 0


def test_sql_command_queries_results_by_name(spark, tmp_path, awkward_dir):
    output_dir, state_dir, save_dir = (
        str(tmp_path / name) for name in ("output", "state", "saved")
    )
    assert (
        cli.main(
            [
                "band",
                table_path(awkward_dir, "point_data"),
                output_dir,
                state_dir,
                "--max-files",
                "2",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "sql",
                output_dir,
                "SELECT * FROM point_classifier_results",
                "--save",
                save_dir,
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(save_dir),
        run_reference_sql("band_classifier_task", awkward_dir),
    )


def test_ingest_commands_populate_output_tables(spark, tmp_path, awkward_dir):
    def run_command(command, *tables, options=()):
        paths = [table_path(awkward_dir, table) for table in tables]
        assert (
            cli.main(
                [
                    command,
                    *paths,
                    str(tmp_path / command),
                    str(tmp_path / "state"),
                    *options,
                ]
            )
            == 0
        )
        return Outputs(spark, tmp_path / command)

    alerts_df = shipped.ALERTS.table(
        run_command("sensor-flow", "sensor_messages", options=["--max-bytes", "1"])
    ).read()
    assert_same_rows(alerts_df, run_reference_sql("sensor_to_alert_flow", awkward_dir))
    stored_df = run_command(
        "bus-ingest", "bus_messages", options=["--rp", "weekly"]
    ).store.read(Selection("bus", "weekly"))
    assert collect_seqs(stored_df) == sorted(
        {row["seq"] for row in run_reference_sql("bus_ingest", awkward_dir)}
    )
    table_sink_seqs = [
        row["seq"]
        for row in run_reference_sql("configured_tasks_run", awkward_dir)
        if row["sink_kind"] == "table"
    ]
    assert collect_seqs(
        run_command("task-list", "task_specs", "point_writes").store.read()
    ) == sorted(table_sink_seqs)


def test_forest_commands_train_from_csv_and_score(spark, tmp_path, awkward_dir):
    (tmp_path / "csv").mkdir()
    lines = (line["line_text"] for line in read_records(awkward_dir, "training_lines"))
    (tmp_path / "csv" / "upload.csv").write_bytes("\r\n".join(lines).encode())
    csv_dir, model_dir, output_dir, state_dir = (
        str(tmp_path / name) for name in ("csv", "model", "output", "state")
    )
    logs_path = table_path(awkward_dir, "ts_data")
    assert cli.main(["train", csv_dir, model_dir]) == 0
    assert cli.main(["backfill", model_dir, logs_path, output_dir]) == 0
    assert (
        cli.main(
            [
                "forest",
                logs_path,
                output_dir,
                state_dir,
                "--training-csv",
                csv_dir,
                "--on-bad",
                "drop",
            ]
        )
        == 0
    )
    scorable_seqs = sorted(
        row["seq"] for row in run_reference_sql("log_feature_extract", awkward_dir)
    )
    assert (
        collect_seqs(Outputs(spark, output_dir).table("rfc_results").read())
        == scorable_seqs
    )
    assert collect_seqs(
        Outputs(spark, output_dir).merged("rfc_results").read()
    ) == sorted(set(scorable_seqs))


def test_check_command_prints_report_and_exits_nonzero_on_errors(
    spark, awkward_dir, empty_dir, capsys
):
    assert cli.main(["check", table_path(empty_dir, "task_specs")]) == 0
    assert (
        cli.main(["check", table_path(awkward_dir, "task_specs"), "--rows", "120"]) == 1
    )
    captured = capsys.readouterr()
    assert "script_missing" in captured.out
    assert "error: task " in captured.err


def test_jobs_are_listed_with_descriptions_and_run_by_name(spark, awkward_dir, capsys):
    assert cli.main(["jobs"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(catalog.discover_jobs())
    assert cli.main(["job", "list_measurements", awkward_dir]) == 0
    assert "Point_Data" in capsys.readouterr().out
