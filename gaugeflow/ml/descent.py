"""Vectorised decision tree traversal for blocks of rows, used in training and scoring."""

import numpy as np

# A row's path through the top levels fits in a byte, at one bit per level.
_TOP_LEVELS = 8


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[indices]` using the fastest method for indices that are known to be in bounds."""
    return values.take(indices, axis=0, mode="clip")


class TreeTraversal:
    """Precomputed lookup tables for traversing `depth` levels from `roots`.

    Node i routes a row to `children[2 * i + 1]` if its `feature` exceeds `threshold`, else to `children[2 * i]`; a
    leaf points to itself. The top levels have few nodes, so each node tracks its rows in a bitset, which lets the CPU
    split hundreds of rows at a time. Deeper levels use per-row node lookups.
    """

    def __init__(
        self,
        roots: np.ndarray,
        children: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        depth: int,
    ) -> None:
        self.children = children
        self.feature = feature.astype(np.intp)
        self.threshold = threshold
        self.depth = depth
        self.n_top = min(depth, _TOP_LEVELS)
        top_nodes = np.empty((len(roots), 0), np.intp)
        self.ends = roots[:, None]
        for _ in range(self.n_top):
            top_nodes = np.hstack([top_nodes, self.ends])
            self.ends = np.hstack(
                [children[2 * self.ends], children[2 * self.ends + 1]]
            )
        # Many nodes share a (feature, threshold) split, so deduplicate the splits to evaluate each only once.
        cutoffs, cutoff_idx = np.unique(threshold[top_nodes], return_inverse=True)
        splits, self.question_of = np.unique(
            self.feature[top_nodes] * len(cutoffs) + cutoff_idx, return_inverse=True
        )
        self.questions = [
            (split // len(cutoffs), cutoffs[split % len(cutoffs)])
            for split in splits.tolist()
        ]


class RowTraversal:
    """Applies a `traversal` to the rows of `values[feature, row]`. Trees are identified by their index in `roots`."""

    def __init__(self, traversal: TreeTraversal, values: np.ndarray) -> None:
        self._descent = traversal
        self._n_rows = values.shape[1]
        self._values = values.ravel()
        self._members = np.empty(
            (1 << traversal.n_top, -(-self._n_rows // 8)), np.uint8
        )
        self._answers = np.empty(
            (len(traversal.questions), self._members.shape[1]), np.uint8
        )
        for split_mask, (feature, threshold) in zip(
            self._answers, traversal.questions, strict=True
        ):
            split_mask[:] = np.packbits(values[feature] > threshold)

    def _turns(self, tree: int) -> np.ndarray:
        """Return each row's path through the top levels as an index into `ends[tree]`. Bit n is its level-n branch."""
        bitsets = self._members
        split_indices = self._descent.question_of[tree]
        n_top = self._descent.n_top
        bitsets[0], paths = 0xFF, np.zeros(self._n_rows, np.uint8)
        for level in range(n_top):
            width = 1 << level
            left = bitsets[:width]
            right = bitsets[width : 2 * width]
            self._answers.take(
                split_indices[width - 1 : 2 * width - 1], axis=0, out=right, mode="clip"
            )
            right &= left
            if level + 1 < n_top:
                left ^= right
            paths += (
                np.unpackbits(np.bitwise_or.reduce(right), count=self._n_rows) * width
            )
        return paths

    def marks(self, tree: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return compact ids for the last-level `nodes` and for the rows. A row shares a node's id if it reaches it."""
        traversal = self._descent
        if traversal.depth == traversal.n_top:
            return (traversal.ends[tree] == nodes[:, None]).argmax(axis=1).astype(
                np.uint8
            ), self._turns(tree)
        lower_bound = nodes.min() - 1
        upper_bound = nodes.max() + 1
        return (
            nodes - lower_bound,
            self._below_top(tree).clip(lower_bound, upper_bound) - lower_bound,
        )

    def look_up(self, node_values: np.ndarray, tree: int) -> np.ndarray:
        """Return the entry in `node_values` for the node that each row reaches."""
        traversal = self._descent
        if traversal.depth == traversal.n_top:
            return gather(node_values[traversal.ends[tree]], self._turns(tree))
        return gather(node_values, self._below_top(tree))

    def _below_top(self, tree: int) -> np.ndarray:
        """Return the node that each row reaches, using per-row lookups below the top levels."""
        traversal = self._descent
        nodes = gather(traversal.ends[tree], self._turns(tree))
        row_indices = np.arange(self._n_rows)
        for _ in range(traversal.n_top, traversal.depth):
            values = gather(
                self._values,
                gather(traversal.feature, nodes) * self._n_rows + row_indices,
            )
            nodes = gather(
                traversal.children,
                2 * nodes + (values > gather(traversal.threshold, nodes)),
            )
        return nodes
