"""Training and saving the random forest.

Spark ML's trainer stores a sample count and a node for every row and tree, and processes them one at a time. This one
uses a byte per feature per row and aggregates whole blocks at once; the algorithm and model format match Spark ML.
"""

import logging
import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, rand

from gaugeflow.files import Location
from gaugeflow.ml.bins import (
    compute_bin_edges,
    bin_examples,
    compute_bin_edges_and_count,
)
from gaugeflow.ml.examples import SEED, select_split, stratified_split
from gaugeflow.ml.forest import DESCRIPTION_FILE, Forest
from gaugeflow.ml.groves import SubForest, train_sub_forest
from gaugeflow.schemas import FEATURE_PATHS
from gaugeflow.scratch import working_tables
from gaugeflow.session import side_by_side

_log = logging.getLogger(__name__)

# Every scoring task holds the whole forest in memory, so forests with more nodes than this are rejected.
MAX_NODES = 10_000_000

# Maximum tree depth supported by Spark ML models.
MAX_DEPTH = 30

# Trees are independent, so several sub-forests are trained concurrently. This keeps the cluster busy with one
# sub-forest while the splits of another are being collected.
_TREES_PER_SUB_FOREST = 100

# Each task emits a full set of histograms, which favours large tasks, but holds a byte per feature per row in memory.
_MIN_ROWS_PER_TASK = 300_000
_MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class ForestSettings:
    """Training settings. A tree is split until its leaves are pure or it reaches `max_depth` (at most 30).

    `histogram_megabytes` is a task's memory budget for split statistics in one pass. Nodes that do not fit need extra
    passes over the rows, so deep trees benefit from a larger budget. It does not affect the resulting trees.

    Training cost scales with rows times trees. A training set larger than `share_rows` is therefore randomly split into
    subsets of about that size, each of which trains a portion of the trees. Every row is still used, and the cost
    levels off.
    """

    n_trees: int = 600
    max_depth: int = 8
    share_rows: int = 10_000_000
    seed: int = SEED
    histogram_megabytes: int = 8

    def __post_init__(self) -> None:
        if min(self.n_trees, self.share_rows, self.histogram_megabytes) < 1:
            raise ValueError(
                "n_trees, share_rows and histogram_megabytes must be above 0"
            )
        if not 0 < self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must be from 1 to {MAX_DEPTH}")


DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class TrainedForest:
    """The result of training: a set of sub-forests whose trees all have equal voting weight."""

    groves: tuple[SubForest, ...]
    settings: ForestSettings
    feature_paths: tuple[str, ...]

    def save(self, spark: SparkSession, path: str, version: int = 1) -> Forest:
        """Save the forest and its feature order, then reload it for scoring. `path` must not already hold a forest."""
        model_dir = Location(spark, path)
        sub_forests = {
            f"grove_{index}": sub_forest for index, sub_forest in enumerate(self.groves)
        }
        side_by_side(
            spark, lambda name: sub_forests[name].save(model_dir / name), sub_forests
        )
        metadata = {
            "groves": list(sub_forests),
            "feature_paths": self.feature_paths,
            "version": version,
        }
        (model_dir / DESCRIPTION_FILE).write_json(metadata | vars(self.settings))
        forest = Forest.load(spark, path)
        self._check_votes(forest)
        return forest

    def _check_votes(self, loaded_forest: Forest) -> None:
        """Verify that the loaded trees and the trained trees give the same votes for a probe row."""
        trees = loaded_forest.trees
        probe = np.zeros(len(self.feature_paths))
        probe[trees.feature[trees.roots]] = trees.threshold[trees.roots]
        expected_votes = [
            vote for sub_forest in self.groves for vote in sub_forest.supports(probe)
        ]
        loaded_vote_sum = len(trees.roots) and trees.vote_shares(pa.array([probe]))[
            0
        ].as_py() * len(trees.roots)
        if not np.allclose(
            [len(expected_votes), sum(expected_votes)],
            [len(trees.roots), loaded_vote_sum],
        ):
            raise RuntimeError(
                "the trees were saved in a layout that scoring does not read back"
            )

    def importances(self) -> list[float]:
        """Return each feature's fraction of the total impurity reduction, in feature order."""
        total = np.sum([sub_forest.importances() for sub_forest in self.groves], axis=0)
        return (total / (total.sum() or 1.0)).tolist()


def grow(
    examples: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST,
    paths: Sequence[str] = FEATURE_PATHS,
) -> TrainedForest:
    """Train a random forest on all of `examples`, whose features correspond to `paths`."""
    edges, n_rows = compute_bin_edges_and_count(examples, len(paths), settings.seed)
    if n_rows > settings.share_rows:
        # The number of subsets affects the resulting trees, so derive it from an exact count.
        n_rows = examples.count()
    if n_rows == 0:
        raise ValueError("there are no usable rows to train on")
    n_subsets = min(math.ceil(n_rows / settings.share_rows), settings.n_trees)
    subsets = _iter_random_subsets(examples, n_subsets, settings.seed)

    rng, sub_forests = random.Random(settings.seed), []
    for subset_df, n_trees in zip(
        subsets, _split_evenly(settings.n_trees, n_subsets), strict=True
    ):
        sub_forest_sizes = _split_evenly(
            n_trees, math.ceil(n_trees / _TREES_PER_SUB_FOREST)
        )
        plans = [(size, rng.getrandbits(31)) for size in sub_forest_sizes]
        subset_edges = (
            edges
            if n_subsets == 1
            else compute_bin_edges(subset_df, len(paths), settings.seed)
        )
        sub_forests += _grow_groves(
            subset_df, n_rows // n_subsets, subset_edges, plans, settings
        )
        if sum(len(sub_forest.nodes) for sub_forest in sub_forests) > MAX_NODES:
            raise ValueError(
                f"the forest has grown more than {MAX_NODES} nodes; lower max_depth or n_trees"
            )
    return TrainedForest(tuple(sub_forests), settings, tuple(paths))


def _grow_groves(
    examples: DataFrame,
    n_rows: int,
    edges: np.ndarray,
    plans: list[tuple[int, int]],
    settings: ForestSettings,
) -> list[SubForest]:
    """Train a sub-forest per (tree count, seed) pair in `plans`, sharing one cached, binned copy of the examples."""
    spark = examples.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = max(
        2,
        min(n_cores, math.ceil(n_rows / _MIN_ROWS_PER_TASK)),
        math.ceil(n_rows / _MAX_ROWS_PER_TASK),
    )
    binned_df = (
        bin_examples(examples, edges, settings.seed).repartition(n_tasks).persist()
    )

    def train_from_plan(plan: tuple[int, int]) -> SubForest:
        return train_sub_forest(
            binned_df,
            edges,
            *plan,
            settings.max_depth,
            settings.histogram_megabytes << 20,
        )

    try:
        binned_df.count()
        return side_by_side(spark, train_from_plan, plans)
    finally:
        binned_df.unpersist()


def _iter_random_subsets(
    examples: DataFrame, n_subsets: int, seed: int
) -> Iterator[DataFrame]:
    """Yield disjoint random subsets of the examples. Their temporary table is removed when iteration ends."""
    if n_subsets == 1:
        yield examples
        return
    with working_tables(examples.sparkSession) as write_temp_table:
        partitioned_df = write_temp_table(
            examples.withColumn("share", floor(rand(seed) * n_subsets)),
            partition_by=["share"],
        )
        yield from (
            partitioned_df.filter(col("share") == index) for index in range(n_subsets)
        )


def _split_evenly(total: int, n_parts: int) -> list[int]:
    return [len(range(part, total, n_parts)) for part in range(n_parts)]


def train_next_version(
    examples: DataFrame, models_dir: Location, settings: ForestSettings = DEFAULT_FOREST
) -> Forest:
    """Hold out 20% of each label, train on the rest, and save the forest as the next version in `models_dir`."""
    version = 1 + max(map(int, models_dir.names()), default=0)
    _log.info("training version %d of the forest", version)
    trained_forest = grow(
        select_split(stratified_split(examples, seed=settings.seed), "train"), settings
    )
    return trained_forest.save(
        examples.sparkSession, (models_dir / str(version)).path, version
    )
