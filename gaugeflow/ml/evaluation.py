"""Random forest evaluation: classification metrics, model selection, feature importance and drift in live logs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    try_divide,
)

from gaugeflow.ml.examples import select_split
from gaugeflow.ml.forest import Forest
from gaugeflow.ml.training import DEFAULT_FOREST, ForestSettings, TrainedForest, grow
from gaugeflow.schemas import FEATURE_COLUMNS
from gaugeflow.scratch import create_scratch_dir
from gaugeflow.session import side_by_side


def compute_label_metrics(predictions: DataFrame) -> DataFrame:
    """Compute support, precision, recall and F1 for each actual label. A metric is 0 if its denominator is zero."""

    def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    confusion = (
        predictions.selectExpr("label AS actual", "int(prediction) AS guess")
        .groupBy("actual", "guess")
        .count()
    )
    is_actual = col("label") == col("actual")
    is_predicted = col("label") == col("guess")
    conditions = {
        "support": is_actual,
        "n_predicted": is_predicted,
        "n_correct": is_actual & is_predicted,
    }
    return (
        confusion.withColumn("label", explode(array_distinct(array("actual", "guess"))))
        .groupBy("label")
        .agg(
            *(
                F.sum(col("count") * condition.cast("int")).alias(name)
                for name, condition in conditions.items()
            )
        )
        .filter("support > 0")
        .withColumns(
            {
                "precision_score": safe_divide("n_correct", "n_predicted"),
                "recall_score": safe_divide("n_correct", "support"),
                "f1_score": safe_divide(
                    col("n_correct") * 2, col("n_predicted") + col("support")
                ),
            }
        )
    )


def summarize_split(split_df: DataFrame, forest: Forest) -> DataFrame:
    """Count each label's total, train and test rows, and the test rows that `forest` classifies correctly."""
    df = select_split(split_df, "train").unionByName(
        forest.predict(select_split(split_df, "test")), allowMissingColumns=True
    )
    return df.groupBy("label").agg(
        count("*").alias("n_rows"),
        count_if(col("split_side") == "train").alias("n_train"),
        count_if(col("split_side") == "test").alias("n_test"),
        count_if(col("prediction") == col("label")).alias("n_correct"),
    )


@dataclass(frozen=True)
class ForestSizeSelection:
    chosen: TrainedForest
    report: DataFrame


def select_forest_size(
    split_df: DataFrame,
    sizes: Sequence[int],
    tolerance: Fraction = Fraction(1, 100),
    settings: ForestSettings = DEFAULT_FOREST,
) -> ForestSizeSelection:
    """Train a forest of each size, and choose the smallest whose accuracy is within `tolerance` of the best."""
    spark, forests = split_df.sparkSession, {}
    counts = dict(split_df.groupBy("split_side").count().collect())

    def train_and_evaluate(size: int) -> int:
        forests[size] = grow(
            select_split(split_df, "train"), replace(settings, n_trees=size)
        )
        candidate = forests[size].save(spark, create_scratch_dir(spark, "forest"))
        return (
            candidate.predict(select_split(split_df, "test"))
            .filter("prediction = label")
            .count()
        )

    n_correct = dict(
        zip(sizes, side_by_side(spark, train_and_evaluate, sizes), strict=True)
    )
    chosen_size = min(
        size
        for size in sizes
        if max(n_correct.values()) - n_correct[size] <= tolerance * counts["test"]
    )
    report = pa.Table.from_pylist(
        [
            {
                "n_trees": size,
                "n_train": counts["train"],
                "n_test": counts["test"],
                "n_correct": n_correct[size],
                "accuracy": n_correct[size] / counts["test"],
                "chosen": size == chosen_size,
            }
            for size in sizes
        ]
    )
    schema = "n_trees int, n_train bigint, n_test bigint, n_correct bigint, accuracy double, chosen boolean"
    return ForestSizeSelection(
        forests[chosen_size], spark.createDataFrame(report, schema)
    )


def rank_features(
    spark: SparkSession, forest: TrainedForest, names: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Return each feature's position, importance and rank. Ties are broken by position."""
    importances = forest.importances()
    ranked_indices = sorted(range(len(names)), key=lambda index: -importances[index])
    ranking = pa.table(
        {
            "feature_name": names,
            "feature_position": [index + 1 for index in range(len(names))],
            "importance": importances,
            "importance_rank": [
                ranked_indices.index(index) + 1 for index in range(len(names))
            ],
        }
    )
    return spark.createDataFrame(
        ranking,
        "feature_name string, feature_position int, importance double, importance_rank int",
    )


def check_feature_ranges(
    examples: DataFrame, live_df: DataFrame, names: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Report each feature's training range and mean, its live mean, and counts of out-of-range live values."""
    exploded_features = posexplode("features").alias("position", "value")
    train_stats = (
        examples.select(exploded_features)
        .groupBy("position")
        .agg(
            F.min("value").alias("train_min"),
            F.max("value").alias("train_max"),
            avg("value").alias("train_mean"),
        )
    )
    # Both summaries have one row per feature regardless of data size, so they are safe to broadcast.
    live_stats = (
        live_df.select(exploded_features)
        .join(broadcast(train_stats), "position", "left")
        .groupBy("position")
        .agg(
            count("*").alias("n_live"),
            avg("value").alias("live_mean"),
            count_if(col("value") < col("train_min")).alias("n_below"),
            count_if(col("value") > col("train_max")).alias("n_above"),
        )
    )
    features = live_df.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(list(names))).alias("position", "feature_name")
    )
    return (
        features.join(broadcast(train_stats), "position", "left")
        .join(broadcast(live_stats), "position", "left")
        .fillna(0, ["n_live", "n_below", "n_above"])
        .drop("position")
    )
