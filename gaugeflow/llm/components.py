"""Distributed connected components over an edge table, without collecting the graph on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, when

from gaugeflow.llm.workspace import Workspace

_STAR_SCHEMA = "node long, root long"
_EDGE_BATCH_SIZE = 1_000_000


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node id in its connected component.

    `edges` has two columns of node ids. Each task contracts its edges into stars rooted at their smallest nodes. Pointer
    jumping then links each node to its smallest neighbour's smallest neighbour. Both steps repeat until the graph is a
    star forest. Tree depth halves per iteration, and a high-degree node's edges are split across tasks like other rows.
    """
    edges = edges.toDF("node", "root")
    while True:
        stars = workspace.table(
            edges.hint("rebalance", "root").mapInArrow(_contract_edges, _STAR_SCHEMA)
        )
        if _is_star_forest(stars):
            return stars
        edges = _shortcut_edges(stars)


def _is_star_forest(edges: DataFrame) -> bool:
    children = edges.select("node", lit(1).alias("below"), lit(0).alias("above"))
    parents = edges.select("root", lit(0), lit(1))
    role_counts = (
        children.union(parents)
        .groupBy("node")
        .agg((F.sum("below") + F.max("above")).alias("n_roles"))
    )
    return not role_counts.filter(col("n_roles") > 1).count()


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours to the smallest of them, then apply one step of pointer jumping."""
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    siblings = edges.join(parents, "node").select(
        when(col("root") == col("parent"), col("node"))
        .otherwise(col("root"))
        .alias("node"),
        "parent",
    )
    # Use an expression as the join key to reshuffle both sides, which Spark needs to split a skewed parent key.
    grandparents = parents.select(
        bitwise_not("node").alias("key"), col("parent").alias("grandparent")
    )
    joined = siblings.join(grandparents, bitwise_not("parent") == col("key"), "left")
    return joined.select("node", coalesce("grandparent", "parent").alias("root"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer: list[np.ndarray] = []
    for batch in batches:
        edge_buffer.append(np.column_stack([batch["node"], batch["root"]]))
        if sum(map(len, edge_buffer)) >= _EDGE_BATCH_SIZE:
            yield _edges_to_stars(np.concatenate(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _edges_to_stars(np.concatenate(edge_buffer))


def _edges_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while (root != (grandparent := root[root])).any():
            root = grandparent
        endpoints = root[endpoints]
    is_child = nodes != nodes[root]
    return pa.record_batch({"node": nodes[is_child], "root": nodes[root][is_child]})
