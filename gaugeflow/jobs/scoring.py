"""Streaming and batch jobs that parse machine logs and score them with the random forest."""

import itertools
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, from_json, lit

from gaugeflow.jobs.publish import read_published_messages
from gaugeflow.jobs.training import train_from_table
from gaugeflow.ml import evaluation, examples, logs
from gaugeflow.ml.forest import Forest
from gaugeflow.ml.scoring import Scoring, with_last_tags
from gaugeflow.operators import alerts, inventory, profiling
from gaugeflow.operators.frames import deduplicate
from gaugeflow.operators.series import SeriesOrder
from gaugeflow.plans import shipped
from gaugeflow.plans.config import Config, ForestSource
from gaugeflow.plans.launch import launch, start_tasks
from gaugeflow.plans.nodes import call
from gaugeflow.plans.tasks import Task
from gaugeflow.schemas import FEATURE_PATHS, MACHINE_LOGS, SERIES_KEYS
from gaugeflow.scratch import create_run_dirs, materialize, create_scratch_dir
from gaugeflow.sinks.merge_table import MergeTable, partition_by_time
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sources.inputs import BusInput, MeasurementInput
from gaugeflow.sources.replay import Replay
from gaugeflow.sources.tables import Source, read_table, table_path, table_source
from gaugeflow.streaming.micro_batch import MicroBatch
from gaugeflow.streaming.run import UNTIL_CAUGHT_UP, Pace, StreamRun

DEFAULT_SCORING = Scoring()
_PREDICTION_COLUMNS = (
    "seq",
    "point_time",
    "window_start",
    *SERIES_KEYS,
    "asset_id",
    "prediction",
)


def run_forest_task(
    spark: SparkSession,
    input_path: str,
    output: str,
    state: str,
    forest: ForestSource,
    scoring: Scoring = DEFAULT_SCORING,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> Outputs:
    """Train or load the forest, then store a prediction for each streamed machine log in `rfc_results`.

    With `tags="own"`, predictions are appended. With `tags="last"`, they are merged into `retagged_predictions`.
    """
    machine_logs = MeasurementInput(Source(input_path, MACHINE_LOGS), "ts_data")
    with StreamRun(spark, output, state, pace) as run:
        if scoring.tags == "last":
            _start_retagging(run, machine_logs, forest, scoring)
        else:
            start_tasks(
                run, Config([_build_forest_task(scoring)], [machine_logs], forest)
            )
    return run.outputs


def retagged_predictions(outputs: Outputs) -> MergeTable:
    """Return the mutable part of `rfc_results`, where an arbitrarily late log can still update its window's tags."""
    return outputs.merged(
        "retagged_predictions",
        partition_by_time("window_start", "20m"),
        shipped.PREDICTIONS.measurement,
    )


def _build_forest_task(scoring: Scoring) -> Task:
    return replace(
        shipped.FOREST_TASK,
        calls=[call("window", period="1s"), call("rfc", **asdict(scoring))],
    )


def _start_retagging(
    run: StreamRun,
    machine_logs: MeasurementInput,
    forest: ForestSource,
    scoring: Scoring,
) -> None:
    """Score logs on arrival, so none is buffered or dropped as late, and retag the affected stored windows."""
    task = _build_forest_task(replace(scoring, tags="own"))
    table = retagged_predictions(run.outputs)
    chain = task.chain(Config([task], [machine_logs], forest).nodes(run.outputs))

    def merge_and_retag(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return with_last_tags(existing.unionByName(updates), ["window_start"])

    def process_batch(points: DataFrame, batch: MicroBatch) -> None:
        predictions = batch.reuse(chain.apply(points, batch))
        if table.last_key() != batch.key:
            table.merge(predictions, merge_and_retag, batch.key)

    stream = machine_logs.points(run.read(machine_logs.source), task.reads)
    table.create(chain.apply(stream).schema)
    run.each_batch(task.name, stream, process_batch)


def start_bus_forest(run: StreamRun, messages: Source, forest: ForestSource) -> None:
    """Score machine logs from the bus and publish the predictions. Unscorable messages are quarantined."""
    task = shipped.BUS_FOREST_TASK
    source = BusInput(messages)
    invalid = source.refused(run.read(messages), task.reads)
    run.append("invalid_messages", invalid, run.outputs.quarantine("bus_messages"))
    start_tasks(run, Config([task], [source], forest))


def backfill(machine_logs: DataFrame, forest: Forest, outputs: Outputs) -> DataFrame:
    """Score stored logs into the `rfc_results` merge table, overwriting any previous backfill."""
    results = outputs.merged(shipped.PREDICTIONS.measurement)
    results.replace(deduplicate(_score_logs(machine_logs, forest)))
    return results.read()


def store_prediction_changes(
    machine_logs: DataFrame, forest: Forest, outputs: Outputs
) -> DataFrame:
    """Score stored logs and overwrite the `asset_alerts` merge table with those where an asset's prediction changes."""
    scored = materialize(_score_logs(machine_logs, forest).drop("vote_share"))
    by_asset = SeriesOrder(("asset_id",), ("point_time", "seq"))
    flagged = materialize(alerts.flag_value_changes(scored, "prediction", by_asset))
    outputs.merged("asset_alerts").replace(flagged.filter("changed").drop("changed"))
    return flagged


def forest_scoring_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest at startup, score streamed machine logs in one-second windows and store the predictions."""
    return _stream_predictions(spark, data_dir, DEFAULT_SCORING).select(
        *_PREDICTION_COLUMNS
    )


def forest_last_tags_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forest task, giving each prediction the tags of the last scorable log in its one-second window."""
    input_path = table_path(data_dir, "ts_data")
    forest = _training_forest_source(data_dir)
    outputs = run_forest_task(
        spark, input_path, *create_run_dirs(spark), forest, Scoring(tags="last")
    )
    return retagged_predictions(outputs).read().select(*_PREDICTION_COLUMNS)


def forest_profiling_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forest task with profiling, adding the sender, entry and exit timestamps to each prediction."""
    predictions = _stream_predictions(spark, data_dir, Scoring(profiling=True))
    return predictions.select(
        "seq",
        "point_time",
        "asset_id",
        "prediction",
        "ts",
        profiling.ENTRY_TIME_FIELD,
        profiling.EXIT_TIME_FIELD,
    )


def forest_retrain_on_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the forest task halfway, then restart it to retrain with the uploaded lines added and score the rest."""
    initial_source = _training_forest_source(data_dir)
    extended_source = replace(
        initial_source, training_lines=table_path(data_dir, "training_lines")
    )
    output, state = create_run_dirs(spark)
    halves = Replay.in_parts(read_table(spark, data_dir, "ts_data"), 2).deliveries()
    for log_source, forest in zip(
        halves,
        itertools.chain([initial_source], itertools.repeat(extended_source)),
        strict=False,
    ):
        run_forest_task(spark, log_source.path, output, state, forest)
    predictions = shipped.PREDICTIONS.table(Outputs(spark, output)).read()
    return predictions.select("seq", "asset_id", "model_version", "prediction")


def forest_bus_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score machine logs from the bus in the last three of every four seconds, and publish the predictions."""
    with StreamRun(spark, *create_run_dirs(spark)) as run:
        start_bus_forest(
            run,
            table_source(data_dir, "bus_messages"),
            _training_forest_source(data_dir),
        )
    prediction = from_json("out_payload", "prediction double")["prediction"].alias(
        "prediction"
    )
    return read_published_messages(run.outputs).select(
        "seq", "window_end", "out_topic", "out_payload", prediction
    )


def default_tasks_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch the band and forest tasks concurrently from one configuration, and summarize their stored output."""
    config = Config.parse(
        {
            "inputs": [
                {
                    "kind": "points",
                    "path": table_path(data_dir, "point_data"),
                    "measurement": "point_data",
                },
                {
                    "kind": "logs",
                    "path": table_path(data_dir, "ts_data"),
                    "measurement": "ts_data",
                },
            ],
            "forest": {"training_table": table_path(data_dir, "training_set")},
            "task": [
                {"task_name": "point_classifier", "script": "point_classifier"},
                {"task_name": "forest", "script": "forest"},
            ],
        }
    )
    outputs = launch(spark, config, *create_run_dirs(spark))
    aggs = (count("*").alias("n_points"), *inventory.build_time_range_aggs())
    summaries = (
        task.sink.table(outputs)
        .read()
        .agg(lit(task.sink.measurement).alias("measurement"), *aggs)
        for task in config.tasks
    )
    return reduce(DataFrame.unionByName, summaries)


def forest_backfill_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill predictions for all stored logs with a saved forest, including the trees' vote share for each log."""
    return backfill(
        read_table(spark, data_dir, "ts_data"),
        _train_and_save_forest(spark, data_dir),
        _create_temp_outputs(spark),
    )


def asset_prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's consecutive predictions in time order, flagging changes and storing them as alerts."""
    forest = _train_and_save_forest(spark, data_dir)
    flagged = store_prediction_changes(
        read_table(spark, data_dir, "ts_data"), forest, _create_temp_outputs(spark)
    )
    return flagged.select(
        "seq", "point_time", "asset_id", "previous_seq", "prediction", "changed"
    )


def log_feature_extract(
    spark: SparkSession,
    data_dir: str,
    paths: Sequence[str] = FEATURE_PATHS,
    on_bad: str = "drop",
) -> DataFrame:
    """Extract the asset ID and model features from each scorable machine log."""
    parsed = logs.extract_features(
        read_table(spark, data_dir, "ts_data"), paths, on_bad
    )
    if on_bad == "quarantine":
        parsed = materialize(parsed)
        _quarantine_logs(logs.filter_unscorable(parsed))
    return logs.filter_scorable(parsed).select(
        "seq", "point_time", "asset_id", "features"
    )


def log_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unscorable machine logs with their payloads, and return the rejection reason for each."""
    unscorable = deduplicate(
        logs.filter_unscorable(logs.parse_logs(read_table(spark, data_dir, "ts_data")))
    )
    return _quarantine_logs(unscorable).select(
        "seq", "point_time", "host", "reason", "feature_name"
    )


def feature_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's live values outside its training range, a sign of drift that calls for retraining."""
    live_features = logs.filter_scorable(
        logs.parse_logs(read_table(spark, data_dir, "ts_data"))
    ).select("seq", "features")
    return evaluation.check_feature_ranges(
        examples.from_table(read_table(spark, data_dir, "training_set")),
        deduplicate(live_features),
    )


def _score_logs(machine_logs: DataFrame, forest: Forest) -> DataFrame:
    scored = forest.predict(
        logs.filter_scorable(logs.parse_logs(machine_logs, forest.feature_paths))
    )
    return scored.select("seq", "point_time", "asset_id", "vote_share", "prediction")


def _stream_predictions(
    spark: SparkSession, data_dir: str, scoring: Scoring
) -> DataFrame:
    input_path = table_path(data_dir, "ts_data")
    outputs = run_forest_task(
        spark,
        input_path,
        *create_run_dirs(spark),
        _training_forest_source(data_dir),
        scoring
    )
    return shipped.PREDICTIONS.table(outputs).read()


def _training_forest_source(data_dir: str) -> ForestSource:
    return ForestSource(training_table=table_path(data_dir, "training_set"))


def _train_and_save_forest(spark: SparkSession, data_dir: str) -> Forest:
    return train_from_table(
        read_table(spark, data_dir, "training_set"), create_scratch_dir(spark, "forest")
    )[1]


def _quarantine_logs(unscorable: DataFrame) -> DataFrame:
    quarantine = _create_temp_outputs(unscorable.sparkSession).quarantine(
        "machine_logs"
    )
    quarantine.append("audit", "all", unscorable)
    return quarantine.read()


def _create_temp_outputs(spark: SparkSession) -> Outputs:
    return Outputs(spark, create_scratch_dir(spark, "output"))
