"""Jobs that prepare labeled machine logs, then train and evaluate the random forest."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.ml import evaluation, examples
from gaugeflow.ml.examples import select_split
from gaugeflow.ml.forest import Forest
from gaugeflow.ml.training import DEFAULT_FOREST, ForestSettings, grow
from gaugeflow.scratch import materialize, create_scratch_dir
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sources import training_csv
from gaugeflow.sources.tables import read_table

_log = logging.getLogger(__name__)


def import_training_lines(
    lines: DataFrame, outputs: Outputs, upload_id: str
) -> DataFrame:
    """Append an upload's valid lines to the `training_set` table and the rest to the `training_lines` quarantine.

    Returns every line with its status. The import is idempotent for a given `upload_id`.
    """
    parsed = materialize(training_csv.parse_lines(lines))
    outputs.table("training_set").append(
        "uploads", upload_id, examples.to_table(examples.from_lines(parsed))
    )
    rejected = parsed.filter("status != 'ok'").drop("features", "label")
    outputs.quarantine("training_lines").append("uploads", upload_id, rejected)
    return parsed


def train_from_csv(
    spark: SparkSession,
    csv_folder: str,
    model_path: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Train on 80% of the records in a folder of CSV files, save the forest, and evaluate it on the other 20%."""
    parsed = materialize(training_csv.read_files(spark, csv_folder).drop("line_text"))
    _log.info("lines by status: %s", dict(parsed.groupBy("status").count().collect()))
    split = examples.stratified_split(examples.from_lines(parsed), seed=settings.seed)
    return evaluation.summarize_split(
        split, grow(select_split(split, "train"), settings).save(spark, model_path)
    )


def train_from_table(
    training_set: DataFrame, model_path: str, settings: ForestSettings = DEFAULT_FOREST
) -> tuple[DataFrame, Forest]:
    """Train on 80% of the valid rows and save the forest. Returns the train/test split and the loaded forest."""

    def log_dropped_rows(n_valid: int) -> None:
        _log.info(
            "%d training rows are left out as unusable", training_set.count() - n_valid
        )

    split = examples.stratified_split(
        examples.from_table(training_set), seed=settings.seed, on_count=log_dropped_rows
    )
    return split, grow(select_split(split, "train"), settings).save(
        training_set.sparkSession, model_path
    )


def training_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the uploaded CSV lines and return each with its status and, if valid, its features and label."""
    outputs = Outputs(spark, create_scratch_dir(spark, "output"))
    return import_training_lines(
        read_table(spark, data_dir, "training_lines"), outputs, "all"
    ).drop("line_text")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the valid training rows, holding out a reproducible random 20% of each label."""
    return _split_training_set(spark, data_dir).drop("features")


def forest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the 600-tree forest, and return the saved model's prediction for every valid row."""
    split, forest = train_from_table(
        read_table(spark, data_dir, "training_set"), create_scratch_dir(spark, "forest")
    )
    return forest.predict(split).drop("features", "vote_share")


def forest_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per label on the held-out test set."""
    split, forest = train_from_table(
        read_table(spark, data_dir, "training_set"), create_scratch_dir(spark, "forest")
    )
    return evaluation.compute_label_metrics(forest.predict(select_split(split, "test")))


def forest_size_selection(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (20, 100, 600),
    model_path: str | None = None,
) -> DataFrame:
    """Compare forests of several sizes on the same held-out rows, and save the smallest with an acceptable score."""
    selection = evaluation.select_forest_size(
        _split_training_set(spark, data_dir), sizes
    )
    selection.chosen.save(spark, model_path or create_scratch_dir(spark, "forest"))
    return selection.report


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the log features by their importance in the trained forest."""
    return evaluation.rank_features(
        spark, grow(select_split(_split_training_set(spark, data_dir), "train"))
    )


def _split_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.stratified_split(
        examples.from_table(read_table(spark, data_dir, "training_set"))
    )
