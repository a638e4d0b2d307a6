"""Find the best splits for many nodes at once. Tasks build partial histograms, and Spark aggregates them by node."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeflow.ml.bins import N_BINS, N_CODES, BinnedBlock, unpack_blocks
from gaugeflow.ml.descent import TreeTraversal, RowTraversal, gather
from gaugeflow.ml.histograms import (
    MAX_SAMPLES_PER_PASS,
    build_sample_histograms,
    build_candidate_histograms,
    build_node_histogram,
    packed,
    unpacked,
)

_NODES_PER_ROW = 256
_SPLIT_SCHEMA = (
    "position long, counts binary, "
    "node long, feature long, bin long, gain double, left_0 long, left_1 long, right_0 long, right_1 long"
)

# Lookup table from a 16-bit random number to a row's bootstrap weight, which is Poisson-distributed with mean 1.
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])
_BOOTSTRAP_WEIGHTS = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
_IN_BAG_THRESHOLD = int(np.searchsorted(_BOOTSTRAP_WEIGHTS, 1)) << 16


def bootstrap(keys: np.ndarray, salt: np.uint32) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-bag row indices and their bootstrap weights (draw counts) for the tree with this `salt`."""
    hashes = keys * (salt | 1)
    rows = np.flatnonzero(hashes >= _IN_BAG_THRESHOLD)
    return rows, gather(_BOOTSTRAP_WEIGHTS, gather(hashes, rows) >> 16)


@dataclass(frozen=True)
class TreeLevel:
    """Trees grown to `depth` and the `open_nodes` still to be split, sorted by their tree index in `open_trees`.

    Node t is the root of tree t. `children`, `feature` and `limit` route a row by its codes, as in `TreeTraversal`.
    `candidates` lists the features each open node may split on. Bootstrap samples and decision paths are recomputed at
    each level to avoid storing state per row and tree.

    Nodes in `whole` get histograms for all features at once. They may appear multiple times with different candidates,
    and their aggregated `counts` are returned with the splits. Each may map to a sibling whose rows are skipped.
    """

    depth: int
    salts: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    open_nodes: np.ndarray
    open_trees: np.ndarray
    candidates: np.ndarray
    whole: Mapping[int, int | None] = field(default_factory=dict)

    def best_splits(
        self, binned_df: DataFrame, histogram_bytes: int
    ) -> dict[str, np.ndarray]:
        """Return each open node's best split by Gini `gain`: its `feature`, last left `bin` and label counts per side."""
        histograms_df = binned_df.mapInArrow(
            lambda batches: self._histograms(batches, histogram_bytes),
            "first long, counts binary",
        )
        n_cores = binned_df.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(
            n_cores, math.ceil(len(self.open_nodes) / self._nodes_in(histogram_bytes))
        )
        grouped_histograms = histograms_df.repartition(n_partitions, "first").groupBy(
            "first"
        )
        splits = (
            grouped_histograms.applyInArrow(
                lambda parts: self._choose(parts), _SPLIT_SCHEMA
            )
            .toArrow()
            .sort_by("position")
        )
        return {
            name: splits[name].to_numpy()
            for name in splits.column_names
            if name != "position"
        }

    def _nodes_in(self, histogram_bytes: int) -> int:
        return max(
            1,
            histogram_bytes // (self.candidates.shape[1] * N_CODES * np.int32().nbytes),
        )

    def _histograms(
        self, batches: Iterator[pa.RecordBatch], histogram_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's counts by candidate, node and code, one row per range of open nodes starting at `first`."""
        blocks = unpack_blocks(batches)
        n_nodes = self._nodes_in(histogram_bytes)
        for start in range(0, len(self.open_nodes) if blocks else 0, n_nodes):
            counts = self._count(blocks, slice(start, start + n_nodes))
            for offset in range(0, counts.shape[1], _NODES_PER_ROW):
                chunk = counts[:, offset : offset + _NODES_PER_ROW]
                yield pa.record_batch(
                    {"first": [start + offset], "counts": [packed(chunk)]}
                )

    def _count(self, blocks: list[BinnedBlock], node_slice: slice) -> np.ndarray:
        nodes = self.open_nodes[node_slice]
        candidates = self.candidates[node_slice]
        trees, starts, sizes = np.unique(
            self.open_trees[node_slice], return_index=True, return_counts=True
        )
        if self.whole and self.depth == 0:
            root_histograms = sum(
                _build_root_histograms(block, self.salts[trees]) for block in blocks
            )
            return root_histograms[np.arange(len(trees)).repeat(sizes), candidates.T]
        counts = np.zeros((candidates.shape[1], len(nodes), N_CODES), np.int32)
        tree_traversal = TreeTraversal(
            trees, self.children, self.feature, self.limit, self.depth
        )
        for block in blocks:
            row_traversal = RowTraversal(tree_traversal, block.codes)
            for tree, (salt, tree_slice) in enumerate(
                zip(self.salts[trees], map(slice, starts, starts + sizes), strict=True)
            ):
                counts[:, tree_slice] += self._count_tree(
                    block,
                    row_traversal,
                    tree,
                    salt,
                    nodes[tree_slice],
                    candidates[tree_slice],
                )
        return counts

    def _count_tree(
        self,
        block: BinnedBlock,
        row_traversal: RowTraversal,
        tree: int,
        salt: np.uint32,
        nodes: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        full_histogram_nodes = {
            node: position
            for position, node in enumerate(nodes.tolist())
            if node in self.whole
        }
        siblings = np.array(
            [
                self.whole[node]
                for node in full_histogram_nodes
                if self.whole[node] is not None
            ],
            np.intp,
        )
        node_markers, row_markers = row_traversal.marks(
            tree, np.concatenate([nodes, siblings])
        )
        node_markers, sibling_markers = (
            node_markers[: len(nodes)],
            node_markers[len(nodes) :],
        )

        rows = _find_indices_not_in(row_markers, sibling_markers)
        in_bag_indices, weights = bootstrap(gather(block.keys, rows), salt)
        rows = gather(rows, in_bag_indices)
        row_markers = gather(row_markers, rows)

        candidate_only_indices = _find_indices_not_in(
            row_markers, node_markers[list(full_histogram_nodes.values())]
        )
        candidates_by_marker = np.zeros(
            (int(row_markers.max(initial=node_markers.max())) + 1, candidates.shape[1]),
            candidates.dtype,
        )
        candidates_by_marker[node_markers] = candidates
        counts = build_candidate_histograms(
            block,
            candidates_by_marker,
            *(
                gather(column, candidate_only_indices)
                for column in (row_markers, rows, weights)
            ),
        )[:, node_markers]
        for marker in node_markers[list(full_histogram_nodes.values())]:
            row_positions = np.flatnonzero(row_markers == marker)
            node_positions = np.flatnonzero(node_markers == marker)
            counts[:, node_positions] = build_node_histogram(
                block, gather(rows, row_positions), gather(weights, row_positions)
            )[candidates[node_positions].T]
        return counts

    def _choose(self, parts: pa.Table) -> pa.Table:
        total_counts = sum(
            unpacked(part.as_py()).astype(np.int64) for part in parts["counts"]
        )
        total_counts = total_counts.reshape(self.candidates.shape[1], -1, N_CODES)
        positions = parts["first"][0].as_py() + np.arange(total_counts.shape[1])
        nodes = self.open_nodes[positions]
        packed_counts = [
            packed(total_counts[:, index]) if node in self.whole else None
            for index, node in enumerate(nodes.tolist())
        ]
        splits = select_best_splits(nodes, self.candidates[positions], total_counts)
        return pa.table(
            {
                "position": positions,
                "counts": pa.array(packed_counts, pa.binary()),
                **splits,
            }
        )


def _build_root_histograms(block: BinnedBlock, salts: np.ndarray) -> np.ndarray:
    """Return counts by tree, feature and code over each tree's full bootstrap sample of the block."""
    counts = []
    for salt_batch in batched(salts, MAX_SAMPLES_PER_PASS):
        counts += build_sample_histograms(
            block, [bootstrap(block.keys, salt) for salt in salt_batch]
        )
    return np.array(counts)


def _find_indices_not_in(values: np.ndarray, excluded_values: np.ndarray) -> np.ndarray:
    """Return the indices of `values` that are not in `excluded_values`, which is expected to be small."""
    is_included = np.ones(len(values), bool)
    for excluded in excluded_values:
        is_included &= values != excluded
    return np.flatnonzero(is_included)


def select_best_splits(
    nodes: np.ndarray, candidates: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Select the best split for each of `nodes` from the aggregated `counts` by candidate, node and code."""
    # Axes: label, node, candidate, bin.
    left = (
        counts.reshape(*counts.shape[:2], N_BINS, 2)
        .transpose(3, 1, 0, 2)
        .cumsum(axis=-1, dtype=np.int64)
    )
    left, right = (
        side.reshape(*left.shape[:2], -1) for side in (left, left[..., -1:] - left)
    )
    n_left = left[0] + left[1]
    n_right = right[0] + right[1]
    # This formulation gives a gain of exactly 0 if one side is empty or both have the same label distribution.
    contrast = (left[0] * right[1] - left[1] * right[0]) / np.maximum(
        n_left + n_right, 1
    )
    gains = 2 * contrast**2 / np.maximum(n_left * n_right, 1)
    node_indices = np.arange(len(gains))
    best_indices = gains.argmax(axis=1)
    return {
        "node": nodes,
        "feature": candidates[node_indices, best_indices // N_BINS].astype(np.int64),
        "bin": best_indices % N_BINS,
        "gain": gains[node_indices, best_indices],
        **{
            f"left_{label}": side[node_indices, best_indices]
            for label, side in enumerate(left)
        },
        **{
            f"right_{label}": side[node_indices, best_indices]
            for label, side in enumerate(right)
        },
    }
