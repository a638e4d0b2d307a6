import numpy as np
import pyarrow as pa
import pytest

from gaugeflow.ml.forest import _Trees


class ReadCountingArray(np.ndarray):
    n_values = 0

    def take(self, indices, **options):
        self.n_values += np.size(indices)
        return np.asarray(self).take(indices, **options)


@pytest.mark.parametrize("depth", [1, 8, 11])
def test_votes_match_naive_traversal_without_per_row_lookups_in_top_levels(depth):
    rng = np.random.default_rng(depth)
    roots = np.arange(5)
    children = rng.integers(300, size=600)
    feature = rng.integers(4, size=300)
    children[500:] = np.arange(250, 300).repeat(2)
    threshold = rng.integers(9, size=300) / 2
    node_votes = rng.random(300)
    rows = rng.integers(9, size=(203, 4)) / 2

    def traverse_tree(node, row):
        for _ in range(depth):
            node = children[2 * node + (row[feature[node]] > threshold[node])]
        return node_votes[node]

    trees = _Trees(
        roots, children.view(ReadCountingArray), feature, threshold, node_votes, depth
    )
    expected = [
        sum(traverse_tree(root, row) for root in roots) / len(roots) for row in rows
    ]
    assert trees.vote_shares(pa.array([None, *rows])).to_pylist() == [None, *expected]
    assert trees.children.n_values <= len(rows) * len(roots) * max(depth - 8, 0)
