"""Train a sub-forest: a group of trees grown together, one level per pass over the training data."""

import json
import math
import time
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit

from gaugeflow.files import Location
from gaugeflow.ml.large_nodes import LargeNodeSplitter
from gaugeflow.ml.splits import TreeLevel

# `counts` holds the sampled row count per label. The right child is at index `left + 1`; `left` is 0 for a leaf.
_NODE_DTYPE = np.dtype(
    [
        ("tree", "i4"),
        ("left", "i8"),
        ("feature", "i8"),
        ("bin", "u1"),
        ("gain", "f8"),
        ("counts", "i8", 2),
    ]
)

# Nodes are passed to Spark in arrays of this length to avoid row-by-row conversion during query planning.
_NODES_PER_TASK = 100_000

_SPARK_ML_NODE_EXPR = """struct(
    int(id) AS id,
    double(count_1 > count_0) AS prediction,
    coalesce(try_divide(2D * count_0 * count_1, pow(count_0 + count_1, 2)), 0) AS impurity,
    array(double(count_0), double(count_1)) AS impurityStats,
    count_0 + count_1 AS rawCount,
    if(leftChild < 0, -1, gain) AS gain,
    int(leftChild) AS leftChild,
    int(rightChild) AS rightChild,
    struct(
        if(leftChild < 0, -1, int(feature)) AS featureIndex,
        if(leftChild < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""


@dataclass(frozen=True)
class SubForest:
    """Trained trees, one row per node in `nodes`, sorted by `treeID` and `id`. Roots have id 0; leaves have child ids -1."""

    nodes: pa.Table
    n_trees: int
    n_features: int

    def importances(self) -> np.ndarray:
        """Return each feature's impurity reduction, normalized per tree and summed across trees."""
        nodes = {name: self.nodes[name].to_numpy() for name in self.nodes.column_names}
        reductions = np.zeros((self.n_trees, self.n_features))
        np.add.at(
            reductions,
            (nodes["treeID"], nodes["feature"]),
            nodes["gain"] * (nodes["count_0"] + nodes["count_1"]),
        )
        reductions = reductions[reductions.any(axis=1)]
        return (reductions / reductions.sum(axis=1, keepdims=True)).sum(axis=0)

    def supports(self, features: np.ndarray) -> list[float]:
        """Return each tree's probability of label 1 for one row, skipping trees with an empty bootstrap sample."""
        nodes = {name: self.nodes[name].to_numpy() for name in self.nodes.column_names}
        probabilities = []
        for root in np.flatnonzero(nodes["id"] == 0):
            node = root
            while nodes["leftChild"][node] >= 0:
                goes_right = features[nodes["feature"][node]] > nodes["threshold"][node]
                node = root + nodes["rightChild" if goes_right else "leftChild"][node]
            if n_rows := nodes["count_0"][node] + nodes["count_1"][node]:
                probabilities.append(nodes["count_1"][node] / n_rows)
        return probabilities

    def save(self, model_dir: Location) -> None:
        """Save as a model that Spark ML's `RandomForestClassificationModel` can load."""
        spark = model_dir.spark

        def build_metadata_json(class_name: str, **dimensions: int) -> str:
            metadata = {
                "class": f"org.apache.spark.ml.classification.{class_name}",
                "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
            }
            metadata |= {
                "timestamp": int(time.time() * 1000),
                "sparkVersion": spark.version,
            }
            params = {"impurity": "gini"} | (
                {"numTrees": self.n_trees} if dimensions else {}
            )
            return json.dumps(
                metadata | {"paramMap": params, "defaultParamMap": {}} | dimensions
            )

        dimensions = {
            "numFeatures": self.n_features,
            "numClasses": 2,
            "numTrees": self.n_trees,
        }
        forest_metadata = lit(
            build_metadata_json("RandomForestClassificationModel", **dimensions)
        )
        spark.range(1, numPartitions=1).select(forest_metadata).write.text(
            (model_dir / "metadata").path
        )
        trees_df = spark.range(self.n_trees, numPartitions=1).select(
            col("id").cast("int").alias("treeID"),
            lit(build_metadata_json("DecisionTreeClassificationModel")).alias(
                "metadata"
            ),
            lit(1.0).alias("weights"),
        )
        trees_df.write.parquet((model_dir / "treesMetadata").path)
        offsets = [*range(0, len(self.nodes), _NODES_PER_TASK), len(self.nodes)]
        node_chunks = pa.ListArray.from_arrays(
            offsets, self.nodes.to_struct_array().combine_chunks()
        )
        nodes_df = spark.createDataFrame(pa.table({"nodes": node_chunks})).select(
            inline("nodes")
        )
        nodes_df.selectExpr("treeID", _SPARK_ML_NODE_EXPR).write.parquet(
            (model_dir / "data").path
        )


def train_sub_forest(
    binned_df: DataFrame,
    bin_edges: np.ndarray,
    n_trees: int,
    seed: int,
    max_depth: int,
    histogram_bytes: int,
) -> SubForest:
    """Train each tree on a bootstrap sample of all rows, considering a random sqrt(n) of the n features per node."""
    rng = np.random.default_rng(seed)
    n_features = len(bin_edges)
    salts = rng.integers(1 << 32, size=n_trees, dtype=np.uint32)
    nodes, open_nodes, parents_by_level = (
        np.zeros(n_trees, _NODE_DTYPE),
        np.arange(n_trees),
        [],
    )
    nodes["tree"], splitter = open_nodes, LargeNodeSplitter(n_trees, n_features)
    while len(open_nodes) and len(parents_by_level) < max_depth:
        child_indices = [
            np.where(nodes["left"] > 0, nodes["left"] + side, np.arange(len(nodes)))
            for side in (0, 1)
        ]
        level = TreeLevel(
            depth=len(parents_by_level),
            salts=salts,
            children=np.column_stack(child_indices).ravel(),
            feature=nodes["feature"].copy(),
            limit=2 * nodes["bin"] + 1,
            open_nodes=open_nodes,
            open_trees=nodes["tree"][open_nodes],
            candidates=_sample_candidate_features(rng, len(open_nodes), n_features),
        )
        first_new_node = len(nodes)
        nodes, parents = _apply_splits(
            nodes,
            splitter.best_splits(level, nodes["tree"], binned_df, histogram_bytes),
        )
        splitter.follow(nodes, parents)
        open_nodes = first_new_node + np.flatnonzero(
            nodes["counts"][first_new_node:].all(axis=1)
        )
        parents_by_level.append(parents)
    return SubForest(
        _build_node_table(nodes, _prune(nodes, parents_by_level), bin_edges),
        n_trees,
        n_features,
    )


def _sample_candidate_features(
    rng: np.random.Generator, n_nodes: int, n_features: int
) -> np.ndarray:
    """Reservoir-sample candidate features for each node. Sample order breaks ties in gain, as in Spark ML."""
    n_candidates = math.ceil(math.sqrt(n_features))
    reservoir = np.tile(
        np.arange(n_candidates, dtype=np.min_scalar_type(n_features)), (n_nodes, 1)
    )
    for feature in range(n_candidates, n_features):
        slots = rng.integers(feature + 1, size=n_nodes)
        reservoir[slots < n_candidates, slots[slots < n_candidates]] = feature
    return reservoir


def _apply_splits(
    nodes: np.ndarray, splits: dict[str, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the splits with positive gain. Return all nodes and the indices of those that were split."""
    child_counts = np.column_stack(
        [splits[name] for name in ("left_0", "left_1", "right_0", "right_1")]
    ).reshape(-1, 2, 2)
    nodes["counts"][splits["node"]] = child_counts.sum(axis=1)
    has_gain = splits["gain"] > 0
    parents = splits["node"][has_gain]
    nodes["left"][parents] = len(nodes) + 2 * np.arange(len(parents))
    for name in ("feature", "bin", "gain"):
        nodes[name][parents] = splits[name][has_gain]
    children = np.zeros(2 * len(parents), _NODE_DTYPE)
    children["tree"], children["counts"] = nodes["tree"][parents].repeat(
        2
    ), child_counts[has_gain].reshape(-1, 2)
    return np.concatenate([nodes, children]), parents


def _prune(nodes: np.ndarray, parents_by_level: list[np.ndarray]) -> np.ndarray:
    """Collapse sibling leaves that predict the same label into their parent. Return the retained node indices."""
    is_retained = np.ones(len(nodes), bool)
    labels = nodes["counts"].argmax(axis=1)
    for parents in reversed(parents_by_level):
        left = nodes["left"][parents]
        is_prunable = (
            (nodes["left"][left] == 0)
            & (nodes["left"][left + 1] == 0)
            & (labels[left] == labels[left + 1])
        )
        nodes["left"][parents[is_prunable]] = nodes["gain"][parents[is_prunable]] = 0
        is_retained[left[is_prunable]] = is_retained[left[is_prunable] + 1] = False
    return np.flatnonzero(is_retained)


def _build_node_table(
    nodes: np.ndarray, retained_indices: np.ndarray, bin_edges: np.ndarray
) -> pa.Table:
    order = retained_indices[np.argsort(nodes["tree"][retained_indices], kind="stable")]
    sorted_nodes = nodes[order]
    ids = np.zeros(len(nodes) + 1, np.int64)
    ids[order] = np.arange(len(order)) - np.searchsorted(
        sorted_nodes["tree"], sorted_nodes["tree"]
    )
    columns = {
        "treeID": sorted_nodes["tree"],
        "id": ids[order],
        "leftChild": np.where(sorted_nodes["left"] > 0, ids[sorted_nodes["left"]], -1),
        "rightChild": np.where(
            sorted_nodes["left"] > 0, ids[sorted_nodes["left"] + 1], -1
        ),
        "feature": sorted_nodes["feature"],
        "threshold": bin_edges[sorted_nodes["feature"], sorted_nodes["bin"]],
        "gain": sorted_nodes["gain"],
        "count_0": sorted_nodes["counts"][:, 0],
        "count_1": sorted_nodes["counts"][:, 1],
    }
    return pa.table({name: column.copy() for name, column in columns.items()})
