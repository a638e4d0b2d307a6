"""Test that histogram subtraction for large nodes scans fewer rows without changing the trained trees."""

import numpy as np
import pyarrow as pa
import pytest

from gaugeflow.ml import splits
from gaugeflow.ml.bins import N_BINS
from gaugeflow.ml.groves import train_sub_forest
from gaugeflow.ml.splits import TreeLevel


def make_binned_rows(n_rows, n_features, noise):
    """Return binned rows and bin edges.

    Label 1 correlates with the highest bins of the first features, so most splits are unbalanced.
    """
    rng = np.random.default_rng(0)
    bins = rng.integers(N_BINS, size=(n_features, n_rows), dtype=np.uint8)
    labels = (bins[:20] > 30).any(axis=0) ^ (rng.random(n_rows) < noise)
    keys = rng.integers(1 << 32, size=n_rows, dtype=np.uint32)
    blocks_by_column = {
        "codes": np.array_split(2 * bins + labels, 2, axis=1),
        "keys": np.array_split(keys, 2),
    }
    table = pa.table(
        {
            name: [block.tobytes() for block in blocks]
            for name, blocks in blocks_by_column.items()
        }
    )
    return table, np.tile(np.arange(N_BINS) + 0.5, (n_features, 1))


@pytest.fixture
def in_this_process(monkeypatch):
    def find_best_splits_locally(level, rows, histogram_bytes):
        histograms = level._histograms(rows.to_batches(), histogram_bytes)
        best_splits = pa.concat_tables(
            level._choose(pa.table(batch)) for batch in histograms
        )
        return {name: best_splits[name].to_numpy() for name in best_splits.column_names}

    monkeypatch.setattr(TreeLevel, "best_splits", find_best_splits_locally)


def test_histogram_subtraction_skips_most_rows_below_root_level(
    in_this_process, monkeypatch
):
    def record_batch_size(keys, salt):
        batch_sizes.append(len(keys))
        return original_bootstrap(keys, salt)

    original_bootstrap = splits.bootstrap
    batch_sizes = []
    monkeypatch.setattr(splits, "bootstrap", record_batch_size)
    train_sub_forest(
        *make_binned_rows(100_000, 39, 0.1),
        n_trees=4,
        seed=1,
        max_depth=6,
        histogram_bytes=1 << 20,
    )
    assert 4 * 100_000 < sum(batch_sizes) < 2 * 4 * 100_000


@pytest.mark.parametrize(
    ("n_rows", "n_features", "noise", "max_depth", "histogram_bytes"),
    [
        (170_000, 39, 0.1, 11, 1 << 20),
        (60_000, 39, 0.5, 4, 9000),
        (50_000, 4, 0, 8, 1),
        (50_000, 1, 0.2, 5, 1 << 20),
    ]
    + [(3000, 64, 0.1, 3, 1 << 20), (2, 39, 0.5, 3, 1 << 20)],
)
def test_trees_match_with_and_without_histogram_subtraction(
    in_this_process, monkeypatch, n_rows, n_features, noise, max_depth, histogram_bytes
):
    args = (
        *make_binned_rows(n_rows, n_features, noise),
        4,
        1,
        max_depth,
        histogram_bytes,
    )
    sub_forest = train_sub_forest(*args)
    monkeypatch.setattr("gaugeflow.ml.large_nodes._MAX_FEATURES", 0)
    assert sub_forest == train_sub_forest(*args)


def test_trees_match_when_histograms_are_merged_across_tasks(spark, monkeypatch):
    table, edges = make_binned_rows(40_000, 39, 0.1)
    args = spark.createDataFrame(table), edges, 50, 1, 3, 200_000
    sub_forest = train_sub_forest(*args)
    monkeypatch.setattr("gaugeflow.ml.large_nodes._MAX_FEATURES", 0)
    assert sub_forest == train_sub_forest(*args)
