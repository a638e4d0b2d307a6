"""Scoring with a saved random forest.

The trees are saved as Spark ML models; see `training`. Their `transform` follows pointers through all 600 trees for
each row, so it is dominated by memory latency. This module loads the nodes into flat arrays that fit in the CPU cache
and traverses the trees for whole blocks of rows at once, which produces the same votes many times faster.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gaugeflow.files import Location
from gaugeflow.ml.descent import TreeTraversal, RowTraversal

# A saved forest is a folder with this metadata file and one Spark ML model per sub-forest listed under "groves".
DESCRIPTION_FILE = "forest.json"

# The fields needed from the node table that Spark ML saves with a forest.
_SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id:int, impurityStats:array<double>, leftChild:int, rightChild:int, "
    "split:struct<featureIndex:int, leftCategoriesOrThreshold:array<double>>>"
)


@dataclass(frozen=True)
class _Trees:
    """Flat node arrays for all trees. Node i points to `children[2 * i]` and `children[2 * i + 1]`, a leaf to itself."""

    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    support: np.ndarray
    depth: int

    @classmethod
    def read(
        cls, spark: SparkSession, node_table_paths: list[str], depth: int
    ) -> "_Trees":
        nodes_df = spark.read.schema(_SAVED_NODES_SCHEMA).parquet(*node_table_paths)
        flattened_df = nodes_df.selectExpr(
            "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 1) AS grove",
            "treeID",
            "nodeData.id",
            "nodeData.leftChild",
            "nodeData.rightChild",
            "greatest(nodeData.split.featureIndex, 0) AS feature",
            "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "try_divide(nodeData.impurityStats[1], nodeData.impurityStats[0] + nodeData.impurityStats[1]) AS support",
        )
        # With very few training rows, a tree's sample can be empty. Such a tree is a single node and does not vote.
        table = flattened_df.filter("support IS NOT NULL").toArrow()
        table = table.sort_by(
            [(name, "ascending") for name in ("grove", "treeID", "id")]
        ).drop_columns("grove")
        nodes = {name: table[name].to_numpy() for name in table.column_names}
        node_idx = np.arange(len(table))
        root_idx = node_idx - nodes["id"]
        child_idx = [
            np.where(nodes[col] < 0, node_idx, root_idx + nodes[col])
            for col in ("leftChild", "rightChild")
        ]
        children = np.column_stack(child_idx).ravel()
        return cls(
            np.unique(root_idx),
            children,
            nodes["feature"],
            nodes["threshold"],
            nodes["support"],
            depth,
        )

    def vote_shares(self, features: pa.Array) -> pa.Array:
        """Return each feature vector's probability of label 1, averaged over the trees, or null for null input."""
        is_valid = features.is_valid().to_numpy(zero_copy_only=False)
        probabilities = np.zeros(len(features))
        if is_valid.any():
            probabilities[is_valid] = self._mean_support(
                features.flatten().to_numpy().reshape(is_valid.sum(), -1)
            )
        return pa.array(probabilities, mask=~is_valid)

    @cached_property
    def _descent(self) -> TreeTraversal:
        return TreeTraversal(
            self.roots, self.children, self.feature, self.threshold, self.depth
        )

    def _mean_support(self, rows: np.ndarray) -> np.ndarray:
        traversal = RowTraversal(self._descent, np.ascontiguousarray(rows.T))
        total = np.zeros(len(rows))
        for tree in range(len(self.roots)):
            total += traversal.look_up(self.support, tree)
        return total / len(self.roots)


@dataclass(frozen=True)
class Forest:
    """A forest loaded for scoring. `feature_paths` lists its features in order, as field paths in a machine log."""

    trees: _Trees
    feature_paths: tuple[str, ...]
    version: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a saved forest onto the driver. Its size is bounded by the settings it was trained with."""
        folder = Location(spark, path)
        meta = (folder / DESCRIPTION_FILE).read_json()
        trees = _Trees.read(
            spark,
            [(folder / subdir / "data").path for subdir in meta["groves"]],
            meta["max_depth"],
        )
        return cls(trees, tuple(meta["feature_paths"]), meta["version"])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `vote_share` (the mean probability of label 1) and `prediction`. Both are null if `features` is null."""
        trees = self.trees

        @arrow_udf("double")
        def vote_share(features: pa.Array) -> pa.Array:
            return trees.vote_shares(features)

        # Mark the UDF non-deterministic so that the optimizer does not re-evaluate it for a filter on its result.
        scored_df = df.withColumn(
            "vote_share", vote_share.asNondeterministic()("features")
        )
        return scored_df.withColumn(
            "prediction", (F.col("vote_share") > 0.5).cast("double")
        )
