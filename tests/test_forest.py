"""Random forest tests. Training is randomized, so they check row coverage, accuracy and parity with Spark ML."""

import json
import math
import statistics
import time
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import col, desc, transform

from gaugeflow import schemas
from gaugeflow.jobs import scoring, training
from gaugeflow.ml import evaluation, examples, logs
from gaugeflow.ml.forest import Forest
from gaugeflow.ml.scoring import Scoring
from gaugeflow.ml.training import ForestSettings, grow
from gaugeflow.plans import shipped
from gaugeflow.plans.config import ForestSource
from gaugeflow.plans.nodes import call
from gaugeflow.plans.standard_nodes import build_standard_registry
from gaugeflow.plans.tasks import Task, BusSink
from gaugeflow.schemas import FEATURE_COLUMNS
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sources.measurements import Measurements
from gaugeflow.sources.tables import read_table
from gaugeflow.streaming.run import StreamRun
from tests import awkward
from tests.support import (
    StreamInputDir,
    assert_same_rows,
    at,
    make_df,
    parse_message_fields,
    parse_machine_log,
    select_fields,
    collect_records,
    collect_seqs,
    run_reference_sql,
    read_records,
    without_copies,
)

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=20)


@cache
def usable_rows(data_dir):
    rows = read_records(data_dir, "training_set")
    rows = (
        select_fields(row, "row_id", "label")
        | {"features": tuple(row[name] for name in FEATURE_COLUMNS)}
        for row in rows
    )
    complete_rows = (
        row for row in rows if row["label"] in (0, 1) and None not in row["features"]
    )
    return [row for row in complete_rows if all(map(math.isfinite, row["features"]))]


@cache
def scorable_logs(data_dir):
    parsed = (
        (point, parse_machine_log(point["payload"]))
        for point in read_records(data_dir, "ts_data")
    )
    return [
        point | {"asset_id": log[0], "features": log[1]} for point, log in parsed if log
    ]


def expected_holdout_sizes(rows):
    return {
        label: math.ceil(n / 5)
        for label, n in Counter(row["label"] for row in rows).items()
    }


def assert_valid_predictions(actual, expected, data_dir):
    """Assert that rows match `expected`, equal features get equal predictions, and most match the training label."""
    common_columns = [name for name in actual[0] if name in expected[0]]
    assert_same_rows(
        [select_fields(row, *common_columns) for row in actual],
        [select_fields(row, *common_columns) for row in expected],
    )
    features = {row["seq"]: row["features"] for row in expected}
    labels = {row["features"]: row["label"] for row in usable_rows(data_dir)}
    predictions = defaultdict(set)
    for row in actual:
        predictions[features[row["seq"]], row.get("model_version")].add(
            (row["prediction"], row.get("vote_share"))
        )
    assert all(len(distinct_values) == 1 for distinct_values in predictions.values())
    is_correct = [
        row["prediction"] == labels[features[row["seq"]]]
        for row in actual
        if features[row["seq"]] in labels
    ]
    assert statistics.mean(is_correct) >= 0.85


@pytest.fixture(scope="module")
def model_path(spark, awkward_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "forest")
    training.train_from_table(
        read_table(spark, awkward_dir, "training_set"),
        path,
        ForestSettings(n_trees=160),
    )
    return path


def test_stratified_split_holds_out_20_percent_per_label(spark, data_dir):
    split_rows = collect_records(training.stratified_split(spark, data_dir))
    expected = usable_rows(data_dir)
    assert_same_rows(
        [select_fields(row, "row_id", "label") for row in split_rows],
        [select_fields(row, "row_id", "label") for row in expected],
    )
    assert Counter(
        row["label"] for row in split_rows if row["split_side"] == "test"
    ) == expected_holdout_sizes(expected)


def test_stratified_split_is_random_and_independent_of_partitioning(spark):
    df = spark.range(300_001).selectExpr("id AS row_id", "int(id % 3 > 0) AS label")

    def get_holdout_ids(input_df, seed=20):
        split_df = examples.stratified_split(input_df, seed=seed)
        return set(
            examples.select_split(split_df, "test").toArrow()["row_id"].to_pylist()
        )

    holdout_ids = get_holdout_ids(df)
    assert Counter(row_id % 3 > 0 for row_id in holdout_ids) == {
        False: 20_001,
        True: 40_000,
    }
    assert sum(row_id < 150_000 for row_id in holdout_ids) == pytest.approx(
        30_000, rel=0.03
    )
    assert (
        get_holdout_ids(df.repartition(5))
        == holdout_ids
        != get_holdout_ids(df, seed=21)
    )


def test_vote_shares_match_saved_spark_ml_models(spark, awkward_dir, model_path):
    df = examples.from_table(read_table(spark, awkward_dir, "training_set"))
    # Move the features midway between the two classes, where the trees disagree and each one affects the result.
    df = df.withColumn("features", transform("features", lambda value: value * 0.5))
    expected = Counter()
    for sub_forest_dir in ("grove_0", "grove_1"):
        model = RandomForestClassificationModel.load(f"{model_path}/{sub_forest_dir}")
        scored_df = model.transform(
            df.withColumn("features", array_to_vector("features"))
        )
        expected.update(
            dict(
                scored_df.select(
                    "row_id", vector_to_array(col("probability"))[1] / 2
                ).collect()
            )
        )
    actual = dict(
        Forest.load(spark, model_path)
        .predict(df)
        .select("row_id", "vote_share")
        .collect()
    )
    assert actual == pytest.approx(dict(expected), abs=1e-12)
    assert any(0.2 < vote_share < 0.8 for vote_share in actual.values())


@pytest.mark.parametrize("label", [0, 1])
def test_forest_trained_on_single_label_predicts_that_label(spark, tmp_path, label):
    df = spark.range(3).selectExpr(
        "id AS row_id", f"{label} AS label", "array(double(id), 1.0D) AS features"
    )
    model = grow(df, SMALL_FOREST_SETTINGS, paths=["a", "b"])
    assert model.importances() == [0, 0]
    assert {
        row.prediction for row in model.save(spark, str(tmp_path)).predict(df).collect()
    } == {label}


def test_training_is_deterministic_for_same_rows_and_seed(spark, awkward_dir):
    df = examples.from_table(read_table(spark, awkward_dir, "training_set"))
    reordered_df = df.repartition(5).sortWithinPartitions(desc("row_id"))
    importances = grow(df, SMALL_FOREST_SETTINGS).importances()
    assert (
        grow(reordered_df, SMALL_FOREST_SETTINGS).importances()
        == importances
        != grow(df, replace(SMALL_FOREST_SETTINGS, seed=21)).importances()
    )


def test_sharded_training_preserves_tree_count_and_stays_accurate(
    spark, sample_dir, tmp_path
):
    settings = ForestSettings(n_trees=61, share_rows=400)
    split_df, forest = training.train_from_table(
        read_table(spark, sample_dir, "training_set"), str(tmp_path), settings
    )
    holdout_rows = collect_records(
        forest.predict(examples.select_split(split_df, "test"))
    )
    assert (len(forest.trees.roots), len(list(tmp_path.glob("grove_*")))) == (61, 3)
    assert (
        statistics.mean(row["prediction"] == row["label"] for row in holdout_rows)
        >= 0.85
    )


def test_save_fails_if_nodes_do_not_round_trip(
    spark, sample_dir, tmp_path, monkeypatch
):
    def load_corrupted(*args):
        forest = original_load(*args)
        return replace(
            forest, trees=replace(forest.trees, support=forest.trees.support / 2)
        )

    model = grow(
        examples.from_table(read_table(spark, sample_dir, "training_set")),
        SMALL_FOREST_SETTINGS,
    )
    original_load = Forest.load
    monkeypatch.setattr(Forest, "load", load_corrupted)
    with pytest.raises(RuntimeError, match="layout"):
        model.save(spark, str(tmp_path))


def test_training_rejects_empty_input_and_oversized_model(
    spark, empty_dir, awkward_dir, monkeypatch
):
    with pytest.raises(ValueError, match="no usable rows"):
        training.forest_train(spark, empty_dir)
    monkeypatch.setattr("gaugeflow.ml.training.MAX_NODES", 10)
    with pytest.raises(ValueError, match="more than 10 nodes"):
        grow(
            examples.from_table(read_table(spark, awkward_dir, "training_set")),
            SMALL_FOREST_SETTINGS,
        )


def test_600_trees_can_grow_to_pure_leaves(spark, tmp_path):
    rows = [
        {"row_id": n, "label": n % 2, "features": [float(n)] * 39} for n in range(9)
    ]
    df = make_df(spark, rows, "row_id bigint, label int, features array<double>")
    forest = grow(df, ForestSettings(max_depth=30)).save(
        spark, str(tmp_path / "forest")
    )
    assert forest.predict(df).filter("prediction = label").count() == 9


def test_trained_forest_is_accurate_on_holdout_set(spark, sample_dir):
    rows = collect_records(training.forest_train(spark, sample_dir))
    assert len(rows) == len(usable_rows(sample_dir))
    assert (
        statistics.mean(
            row["prediction"] == row["label"]
            for row in rows
            if row["split_side"] == "test"
        )
        >= 0.85
    )


def test_evaluation_reports_metrics_per_label(spark, sample_dir):
    metrics = collect_records(training.forest_evaluation(spark, sample_dir))
    assert {row["label"]: row["support"] for row in metrics} == expected_holdout_sizes(
        usable_rows(sample_dir)
    )
    assert min(row["recall_score"] for row in metrics) >= 0.7


def test_label_metrics_for_known_predictions(spark):
    rows = [{"label": label, "prediction": 1.0} for label in (0, 1, 1, 1)]
    metrics = (
        evaluation.compute_label_metrics(
            make_df(spark, rows, "label int, prediction double")
        )
        .orderBy("label")
        .collect()
    )
    assert metrics == [
        (0, 1, 0, 0, 0, 0, 0),
        (1, 3, 4, 3, 0.75, 1, pytest.approx(6 / 7)),
    ]


def test_feature_importance_ranks_informative_features_first(spark, awkward_dir):
    ranking = collect_records(
        training.forest_feature_importance(spark, awkward_dir).orderBy(
            "importance_rank"
        )
    )
    assert {row["feature_name"] for row in ranking[:13]} == set(FEATURE_COLUMNS[::3])
    assert sum(row["importance"] for row in ranking) == pytest.approx(1)
    [constant_feature] = (row for row in ranking if row["feature_name"] == "name2")
    assert (constant_feature["importance"], constant_feature["feature_position"]) == (
        0,
        2,
    )
    assert ranking == sorted(
        ranking, key=lambda row: (-row["importance"], row["feature_position"])
    )


def test_size_selection_saves_smallest_forest_within_accuracy_tolerance(
    spark, sample_dir, tmp_path
):
    report = collect_records(
        training.forest_size_selection(spark, sample_dir, model_path=str(tmp_path))
    )
    max_correct = max(row["n_correct"] for row in report)
    n_test = sum(expected_holdout_sizes(usable_rows(sample_dir)).values())
    min_trees = min(
        row["n_trees"]
        for row in report
        if 100 * (max_correct - row["n_correct"]) <= n_test
    )
    expected = [(size, n_test, size == min_trees) for size in (20, 100, 600)]
    assert [
        (row["n_trees"], row["n_test"], row["chosen"]) for row in report
    ] == expected
    assert min(row["accuracy"] for row in report) >= 0.85
    assert len(Forest.load(spark, str(tmp_path)).trees.roots) == min_trees


def test_training_from_csv_directory(spark, awkward_dir, tmp_path):
    lines = [row["line_text"] for row in read_records(awkward_dir, "training_lines")]
    csv_dir = tmp_path / "uploads"
    csv_dir.mkdir()
    for file_index in range(2):
        (csv_dir / f"{file_index}.csv").write_bytes(
            "\n".join(lines[file_index::2]).encode()
        )
    summary = collect_records(
        training.train_from_csv(
            spark, str(csv_dir), str(tmp_path / "model"), SMALL_FOREST_SETTINGS
        )
    )
    valid_rows = [
        row
        for row in run_reference_sql("training_csv_import", awkward_dir)
        if row["status"] == "ok"
    ]
    assert {row["label"]: row["n_train"] + row["n_test"] for row in summary} == Counter(
        row["label"] for row in valid_rows
    )
    assert {
        row["label"]: row["n_correct"] for row in summary
    } == expected_holdout_sizes(valid_rows)
    assert (
        Forest.load(spark, str(tmp_path / "model")).feature_paths
        == schemas.FEATURE_PATHS
    )


def test_import_routes_lines_to_training_table_or_quarantine(
    spark, awkward_dir, tmp_path
):
    outputs = Outputs(spark, tmp_path)
    lines = run_reference_sql("training_csv_import", awkward_dir)
    for _ in range(2):
        training.import_training_lines(
            read_table(spark, awkward_dir, "training_lines"), outputs, "monday"
        )
    valid_rows = [
        {"row_id": row["line_id"]} | select_fields(row, "label", "features")
        for row in lines
        if row["status"] == "ok"
    ]
    assert_same_rows(
        examples.from_table(outputs.table("training_set").read()), valid_rows
    )
    assert outputs.quarantine("training_lines").read().count() == len(lines) - len(
        valid_rows
    )


def test_scoring_task_scores_every_scorable_log(spark, sample_dir):
    expected = [
        log | {"window_start": log["point_time"].replace(microsecond=0)}
        for log in scorable_logs(sample_dir)
    ]
    assert_valid_predictions(
        collect_records(scoring.forest_scoring_task(spark, sample_dir)),
        expected,
        sample_dir,
    )


def test_profiling_adds_udf_and_sender_timestamps(spark, awkward_dir):
    start_ms = time.time() * 1000
    actual = collect_records(scoring.forest_profiling_task(spark, awkward_dir))
    assert all(
        start_ms <= row["ts_udf_entry"] <= row["ts_udf_exit"] <= time.time() * 1000
        for row in actual
    )
    assert any(row["ts_udf_entry"] < row["ts_udf_exit"] for row in actual)
    assert_valid_predictions(
        actual,
        [log | {"ts": log["ts"] or 0.0} for log in scorable_logs(awkward_dir)],
        awkward_dir,
    )


def test_restart_retrains_and_scores_only_unprocessed_logs(spark, awkward_dir):
    actual = collect_records(scoring.forest_retrain_on_restart(spark, awkward_dir))
    assert {row["model_version"] for row in actual} == {1, 2}
    assert_valid_predictions(actual, scorable_logs(awkward_dir), awkward_dir)


def test_bus_task_publishes_only_prediction(spark, awkward_dir):
    expected = []
    for message in read_records(awkward_dir, "bus_messages"):
        text = parse_message_fields(message).get("value")
        seconds = (message["received_at"] - at(0)).total_seconds()
        if (
            message["topic"] == "ts_data"
            and seconds % 4 >= 1
            and (log := parse_machine_log(text))
        ):
            output_fields = {
                "window_end": at(seconds // 4 * 4 + 4),
                "out_topic": "sample_topic",
            }
            expected.append({"seq": message["seq"], "features": log[1]} | output_fields)
    actual = collect_records(scoring.forest_bus_task(spark, awkward_dir))
    assert all(
        row["out_payload"] == f'{{"prediction":{row["prediction"]}}}' for row in actual
    )
    assert_valid_predictions(actual, expected, awkward_dir)


def test_default_launch_populates_both_result_tables(spark, awkward_dir):
    def summarize(measurement, rows):
        timestamps = [row["point_time"] for row in rows]
        return {
            "measurement": measurement,
            "n_points": len(rows),
            "first_time": min(timestamps),
            "last_time": max(timestamps),
        }

    expected = [
        summarize(
            "point_classifier_results",
            run_reference_sql("band_classifier_task", awkward_dir),
        ),
        summarize("rfc_results", scorable_logs(awkward_dir)),
    ]
    assert_same_rows(scoring.default_tasks_launch(spark, awkward_dir), expected)


def test_backfill_scores_each_log_once(spark, awkward_dir):
    actual = collect_records(scoring.forest_backfill_votes(spark, awkward_dir))
    assert all(
        0 <= row["vote_share"] <= 1 and row["prediction"] == (row["vote_share"] > 0.5)
        for row in actual
    )
    assert_valid_predictions(
        actual, without_copies(scorable_logs(awkward_dir)), awkward_dir
    )


def test_backfill_overwrites_previous_results(spark, awkward_dir, model_path, tmp_path):
    forest = Forest.load(spark, model_path)
    history_df = read_table(spark, awkward_dir, "ts_data")
    first_seqs = collect_seqs(
        scoring.backfill(history_df, forest, Outputs(spark, tmp_path))
    )
    second_seqs = collect_seqs(
        scoring.backfill(
            history_df.filter("seq > 500"), forest, Outputs(spark, tmp_path)
        )
    )
    assert second_seqs == [seq for seq in first_seqs if seq > 500]


def test_prediction_changes_are_tracked_per_asset(spark, awkward_dir, tiny_limits):
    actual = collect_records(
        scoring.asset_prediction_changes(spark, awkward_dir).orderBy(
            "point_time", "seq"
        )
    )
    assert_valid_predictions(
        actual, without_copies(scorable_logs(awkward_dir)), awkward_dir
    )
    latest_by_asset = defaultdict(dict)
    for row in actual:
        previous, latest_by_asset[row["asset_id"]] = (
            latest_by_asset[row["asset_id"]],
            row,
        )
        assert row["previous_seq"] == previous.get("seq")
        assert row["changed"] == (row["prediction"] != previous.get("prediction"))


def test_only_changed_predictions_become_alerts(
    spark, awkward_dir, model_path, tmp_path
):
    outputs = Outputs(spark, tmp_path)
    history_df = read_table(spark, awkward_dir, "ts_data")
    predictions_df = scoring.store_prediction_changes(
        history_df, Forest.load(spark, model_path), outputs
    )
    assert (
        collect_seqs(outputs.merged("asset_alerts").read())
        == collect_seqs(predictions_df.filter("changed"))
        != collect_seqs(predictions_df)
    )


def test_predictions_use_tags_of_last_scorable_log_including_late_data(
    spark, model_path, tmp_path
):
    valid_log = awkward.make_log_text([1.0] * 39)
    # The second payload is deliberately truncated.
    events = [
        (0.2, "first", valid_log),
        (0.9, "cut", valid_log[:40]),
        (1.5, None, valid_log),
        (60, "open", valid_log),
    ]
    events.append((0.7, "last", valid_log))
    points = [
        {"seq": n, "point_time": at(t), "host": host, "payload": text}
        for n, (t, host, text) in enumerate(events)
    ]
    input_dir = StreamInputDir(tmp_path / "inbox", schemas.MACHINE_LOGS)
    run_dirs = (tmp_path / "output", tmp_path / "state")
    for batch in (points[:4], [points[4], points[0]]):
        source = input_dir.deliver(batch)
        outputs = scoring.run_forest_task(
            spark,
            source.path,
            *run_dirs,
            ForestSource(model_path),
            Scoring(tags="last"),
        )
    predictions_df = Measurements(spark, run_dirs[0]).sql(
        "SELECT * FROM rfc_results ORDER BY seq"
    )
    expected = [(0, "last"), (0, "last"), (2, None), (3, "open"), (4, "last")]
    assert predictions_df.select("seq", "host").collect() == expected
    assert not {"payload", "ts", "ts_udf_entry", "ts_udf_exit"} & set(
        predictions_df.columns
    )
    assert outputs.quarantine("forest").read().select(
        "payload", "reason"
    ).collect() == [(valid_log[:40], "malformed")]


def test_last_tags_job_scores_every_log(spark, awkward_dir):
    actual = collect_records(scoring.forest_last_tags_task(spark, awkward_dir))
    expected = scorable_logs(awkward_dir)
    sorted_logs = sorted(expected, key=lambda log: (log["point_time"], log["seq"]))
    last_tags_by_window = {
        log["point_time"].replace(microsecond=0): select_fields(log, "host", "topic")
        for log in sorted_logs
    }
    assert_valid_predictions(
        [select_fields(row, "seq", "asset_id", "prediction") for row in actual],
        expected,
        awkward_dir,
    )
    assert all(
        select_fields(row, "host", "topic") == last_tags_by_window[row["window_start"]]
        for row in actual
    )


def test_custom_tags_are_kept_on_predictions_and_excluded_from_payloads(
    spark, model_path, tmp_path
):
    fields = {
        "fields_string": {"payload": awkward.make_log_text([1.0] * 39)},
        "fields_double": {"temperature": 1.0},
    }
    points = [
        {"seq": n, "point_time": at(n / 10), "tags": {"lot": f"L{n}", "shift": "B"}}
        | fields
        for n in range(2)
    ]
    source = StreamInputDir(tmp_path / "inbox", schemas.MIXED_POINTS).deliver(points)
    columns_call = call(
        "columns",
        fields={"payload": "string", "temperature": "double"},
        tags=["lot", "shift"],
    )
    scoring_calls = [columns_call, call("window"), call("rfc", tags="last")]
    tasks = {
        "stored": (scoring_calls, shipped.PREDICTIONS),
        "sent": (scoring_calls, BusSink("sent")),
    }
    tasks["first"] = scoring_calls[:2], BusSink("first")
    registry = build_standard_registry(lambda: Forest.load(spark, model_path))
    with StreamRun(spark, tmp_path / "output", tmp_path / "state") as run:
        for name, (calls, sink) in tasks.items():
            Task(name, shipped.MACHINE_LOGS, calls, sink).start(
                run, run.read(source), registry
            )
    assert (
        shipped.PREDICTIONS.table(run.outputs).read().select("lot", "shift").collect()
        == [("L1", "B")] * 2
    )
    messages = BusSink("sent").table(run.outputs).read().collect()
    assert {row.topic: [*json.loads(row.payload)] for row in messages} == {
        "sent": ["prediction"],
        "first": ["payload", "temperature"],
    }


def test_feature_paths_and_invalid_log_handling_are_configurable(spark, awkward_dir):
    payloads = ['{"NameOFLog":"a","x":{"y":"2"},"z":3}', '{"NameOFLog":"a","z":3}']
    rows = [
        {"seq": seq, "payload": payload}
        for seq, payload in enumerate(payloads, start=1)
    ]
    logs_df = make_df(spark, rows, schemas.MACHINE_LOGS)
    paths = ["z", "x.y"]
    assert logs.extract_features(logs_df, paths, "drop").select(
        "seq", "features"
    ).collect() == [(1, [3.0, 2.0])]
    assert collect_seqs(
        logs.filter_unscorable(logs.extract_features(logs_df, paths, "quarantine"))
    ) == [2]
    with pytest.raises(PySparkException, match="cannot score log 2: missing_feature y"):
        logs.filter_scorable(logs.extract_features(logs_df, paths, "fail")).collect()
    features_df = scoring.log_feature_extract(spark, awkward_dir, on_bad="quarantine")
    assert features_df.count() == len(scorable_logs(awkward_dir))
