import numpy as np
import pyarrow as pa
import pytest

from gaugeflow.ml import splits
from gaugeflow.ml.bins import N_BINS, unpack_blocks
from gaugeflow.ml.splits import TreeLevel, bootstrap

N_TREES = 2


def random_rows(rng, n_rows):
    codes = (
        2 * rng.integers(N_BINS, size=(9, n_rows)) + rng.integers(2, size=n_rows)
    ).astype(np.uint8)
    keys = rng.integers(1 << 32, size=n_rows, dtype=np.uint32)
    return (
        codes,
        keys,
        unpack_blocks(
            [pa.record_batch({"codes": [codes.tobytes()], "keys": [keys.tobytes()]})]
        ),
    )


def random_level(rng, depth, n_candidates):
    """Build the deepest level of random perfect binary trees, with every third node closed to further splits."""
    n_internal = N_TREES * (2**depth - 1)
    nodes = np.arange(2 * n_internal + N_TREES)
    children = np.r_[nodes[N_TREES:], nodes[n_internal:].repeat(2)]
    thresholds = (2 * rng.integers(N_BINS, size=len(nodes)) + 1).astype(np.uint8)
    open_indices = np.flatnonzero(np.arange(N_TREES << depth) % 3 < 2)
    salts = rng.integers(1 << 32, size=N_TREES, dtype=np.uint32)
    split_features = rng.integers(9, size=len(nodes))
    candidates = rng.integers(9, size=(len(open_indices), n_candidates), dtype=np.uint8)
    return TreeLevel(
        depth,
        salts,
        children,
        split_features,
        thresholds,
        n_internal + open_indices,
        open_indices >> depth,
        candidates,
    )


@pytest.mark.parametrize("depth", [0, 1, 2, 3, 8, 12])
@pytest.mark.parametrize(
    ("n_rows", "n_candidates", "skipped"), [(1, 1, 0), (999, 2, 1), (170_000, 7, 0)]
)
def test_histograms_match_brute_force_counts(depth, n_rows, n_candidates, skipped):
    rng = np.random.default_rng(depth)
    (codes, keys, blocks), level = random_rows(rng, n_rows), random_level(
        rng, depth, n_candidates
    )
    expected = np.zeros((len(codes), len(level.feature), 2 * N_BINS), int)
    for root, salt in enumerate(level.salts):
        row_indices, weights = bootstrap(keys, salt)
        node_ids = np.full(len(row_indices), root)
        for _ in range(depth):
            node_ids = level.children[
                2 * node_ids
                + (codes[level.feature[node_ids], row_indices] > level.limit[node_ids])
            ]
        for counts, feature_codes in zip(expected, codes, strict=True):
            np.add.at(counts, (node_ids, feature_codes[row_indices]), weights)
    actual = level._count(blocks, slice(skipped, None))
    assert np.array_equal(
        actual, expected[level.candidates.T, level.open_nodes][:, skipped:]
    )


def test_each_tree_processes_rows_in_large_batches(monkeypatch):
    def record_batch_size(keys, salt):
        batch_sizes.append(len(keys))
        return bootstrap(keys, salt)

    rng, batch_sizes = np.random.default_rng(0), []
    monkeypatch.setattr(splits, "bootstrap", record_batch_size)
    random_level(rng, 3, 3)._count(random_rows(rng, 300_000)[2], slice(None))
    assert sum(batch_sizes) == 300_000 * N_TREES and min(batch_sizes) > 100_000
