"""Split a sub-forest's large nodes using histogram subtraction, which avoids counting most of their rows.

Splits are usually skewed, so a few nodes hold most of the rows even deep in a tree. Their histograms are cached for all
features. Only the smaller child is then counted; the larger child's histograms are the parent's minus the smaller's.
"""

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from gaugeflow.ml.bins import N_CODES
from gaugeflow.ml.histograms import unpacked
from gaugeflow.ml.splits import TreeLevel, select_best_splits

# A large node holds at least this fraction of its tree's sample, which caps the cache at 25 nodes per tree regardless of
# data size. It must also have enough rows to justify the cost of transferring its histograms.
_LARGE_NODE_FRACTION = 0.04
_LARGE_NODE_ROWS = 20_000

# Far above this limit, counting all features for the smaller child costs more than counting a few candidates for both.
_MAX_FEATURES = 64


class LargeNodeSplitter:
    """Finds splits level by level. For each level, call `best_splits`, apply the splits, then call `follow`."""

    def __init__(self, n_trees: int, n_features: int) -> None:
        self._n_features = n_features
        self._whole: dict[int, int | None] = (
            dict.fromkeys(range(n_trees)) if n_features <= _MAX_FEATURES else {}
        )
        # Indexed by feature and code. A larger child holds its parent's histograms until its sibling has been counted.
        self._histograms: dict[int, np.ndarray] = {}

    def best_splits(
        self,
        level: TreeLevel,
        tree_by_node: np.ndarray,
        binned_df: DataFrame,
        histogram_bytes: int,
    ) -> dict[str, np.ndarray]:
        """Return the same splits as `level.best_splits`, using histogram subtraction where possible."""
        splits = self._to_count(level, tree_by_node).best_splits(
            binned_df, histogram_bytes
        )
        has_full_histogram = np.isin(splits["node"], list(self._whole))
        counts = splits.pop("counts")[has_full_histogram]
        if not self._whole:
            return splits
        for (node, sibling), chunks in zip(
            self._whole.items(), counts.reshape(len(self._whole), -1), strict=True
        ):
            histogram = np.concatenate(list(map(unpacked, chunks))).reshape(
                -1, N_CODES
            )[: self._n_features]
            self._histograms[node] = histogram
            if sibling is not None:
                self._histograms[sibling] = self._histograms[sibling] - histogram

        is_cached = np.isin(level.open_nodes, list(self._histograms))
        nodes = level.open_nodes[is_cached]
        candidates = level.candidates[is_cached]
        cached_counts = np.stack(
            [
                self._histograms[node][features]
                for node, features in zip(nodes, candidates, strict=True)
            ],
            axis=1,
        )
        merged_splits = {
            name: np.r_[splits[name][~has_full_histogram], column]
            for name, column in select_best_splits(
                nodes, candidates, cached_counts
            ).items()
        }
        order = merged_splits["node"].argsort()
        return {name: column[order] for name, column in merged_splits.items()}

    def follow(self, nodes: np.ndarray, parents: np.ndarray) -> None:
        """Advance to the next level, setting up histogram subtraction for the children of large `parents`."""
        parent_histograms, self._histograms, self._whole = self._histograms, {}, {}
        row_counts = nodes["counts"].sum(axis=1)
        is_large = row_counts[parents] >= np.maximum(
            _LARGE_NODE_FRACTION * row_counts[nodes["tree"][parents]], _LARGE_NODE_ROWS
        )
        for parent in parents[is_large].tolist():
            left = int(nodes["left"][parent])
            smaller, larger = sorted((left, left + 1), key=row_counts.item)
            if parent in parent_histograms and nodes["counts"][larger].all():
                self._whole[smaller], self._histograms[larger] = (
                    larger,
                    parent_histograms[parent],
                )

    def _to_count(self, level: TreeLevel, tree_by_node: np.ndarray) -> TreeLevel:
        """Return `level` without the larger children, repeating each smaller child enough times to cover all features."""
        n_candidates = level.candidates.shape[1]
        shape = math.ceil(self._n_features / n_candidates), n_candidates
        all_features = np.resize(
            np.arange(self._n_features, dtype=level.candidates.dtype), shape
        )
        is_small = ~np.isin(level.open_nodes, [*self._whole, *self._histograms])
        nodes = np.r_[
            level.open_nodes[is_small],
            np.fromiter(self._whole, np.intp).repeat(len(all_features)),
        ]
        candidates = np.vstack(
            [level.candidates[is_small], np.tile(all_features, (len(self._whole), 1))]
        )
        order = nodes.argsort(kind="stable")
        nodes = nodes[order]
        candidates = candidates[order]
        return replace(
            level,
            open_nodes=nodes,
            open_trees=tree_by_node[nodes],
            candidates=candidates,
            whole=self._whole,
        )
