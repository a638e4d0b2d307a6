"""Tree training tests: parity with Spark ML, parity with brute-force counts, and memory usage."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors

from gaugeflow.files import Location
from gaugeflow.ml import training
from gaugeflow.ml.bins import N_BINS, compute_bin_edges, bin_examples, unpack_blocks
from gaugeflow.ml.groves import train_sub_forest
from gaugeflow.ml.splits import TreeLevel, bootstrap
from gaugeflow.ml.training import ForestSettings, grow


def make_training_df(spark, features, labels):
    table = pa.table(
        {
            "row_id": np.arange(len(labels)),
            "label": labels.astype("i4"),
            "features": features.tolist(),
        }
    )
    return spark.createDataFrame(table)


def noise(spark, n_rows):
    features = ", ".join(f"rand({seed})" for seed in range(39))
    df = spark.range(n_rows, numPartitions=2)
    return df.selectExpr(
        "id AS row_id", "int(id % 2) AS label", f"array({features}) AS features"
    )


def test_training_caches_about_one_byte_per_value(spark, monkeypatch):
    def get_cached_rdd_sizes():
        return {
            info.id(): info.memSize() + info.diskSize()
            for info in spark._jsc.sc().getRDDStorageInfo()
        }

    def record_cache_size(*args):
        sub_forests = original_side_by_side(*args)
        cache_sizes.append(
            sum(
                size
                for rdd_id, size in get_cached_rdd_sizes().items()
                if rdd_id not in baseline
            )
        )
        return sub_forests

    baseline = get_cached_rdd_sizes()
    cache_sizes = []
    original_side_by_side = training.side_by_side
    monkeypatch.setattr(training, "side_by_side", record_cache_size)
    grow(noise(spark, 20_000), ForestSettings(n_trees=3, max_depth=2))
    assert 20_000 * 20 < max(cache_sizes) < 20_000 * 50


@pytest.mark.parametrize("n_rows", [300, 12_000])
def test_training_scans_input_twice_and_computes_row_count(spark, monkeypatch, n_rows):
    n_reads = spark.sparkContext.accumulator(0)
    row_counts = []
    original_grow_groves = training._grow_groves

    def count_reads(batches):
        for batch in batches:
            n_reads.add(len(batch))
            yield batch

    def record_row_count(examples, n_examples, *args):
        row_counts.append(n_examples)
        return original_grow_groves(examples, n_examples, *args)

    monkeypatch.setattr(training, "_grow_groves", record_row_count)
    df = noise(spark, n_rows)
    grow(df.mapInArrow(count_reads, df.schema), ForestSettings(n_trees=1, max_depth=1))
    assert (n_reads.value, row_counts) == (2 * n_rows, [n_rows])


def test_tree_matches_spark_ml_on_same_bootstrap_sample(spark, tmp_path):
    rng = np.random.default_rng(0)
    features = rng.integers(20, size=(60_000, 2)).astype(float)
    labels = rng.random(len(features)) < 0.5 + 0.4 * np.sin(
        features[:, 0] / 2
    ) * np.cos(features[:, 1] / 3)
    df = make_training_df(spark, features, labels)
    edges = compute_bin_edges(df, 2, seed=1)
    binned_df = bin_examples(df, edges, seed=1).repartition(2)
    sub_forest = train_sub_forest(
        binned_df, edges, n_trees=1, seed=7, max_depth=5, histogram_bytes=3000
    )

    blocks = unpack_blocks(binned_df.toArrow().to_batches())
    codes = np.hstack([block.codes for block in blocks])
    keys = np.hstack([block.keys for block in blocks])
    assert sorted(codes.T.tolist()) == sorted((2 * features + labels[:, None]).tolist())
    salt = np.random.default_rng(7).integers(1 << 32, dtype=np.uint32)
    sampled_codes = codes[:, np.repeat(*bootstrap(keys, salt))].T
    sample_df = make_training_df(
        spark, sampled_codes // 2.0, sampled_codes[:, 0] % 2
    ).withColumn("features", array_to_vector("features"))
    expected = DecisionTreeClassifier(maxDepth=5).fit(sample_df)

    assert len(sub_forest.nodes) == expected.numNodes > 15
    assert sub_forest.importances() == pytest.approx(
        expected.featureImportances.toArray(), abs=1e-12
    )
    for point in features[:60]:
        assert sub_forest.supports(point) == pytest.approx(
            [expected.predictProbability(Vectors.dense(point))[1]], abs=1e-12
        )
    sub_forest.save(Location(spark, tmp_path))
    saved_model = RandomForestClassificationModel.load(str(tmp_path))
    assert saved_model.featureImportances.toArray() == pytest.approx(
        sub_forest.importances(), abs=1e-12
    )


def test_bootstrap_samples_each_tree_independently_with_replacement():
    rng = np.random.default_rng(0)
    keys, salts = (
        rng.integers(1 << 32, size=size, dtype=np.uint32) for size in (100_000, 30)
    )
    weights = np.array(
        [np.bincount(*bootstrap(keys, salt), minlength=len(keys)) for salt in salts]
    )
    assert np.bincount(weights.ravel().astype(int))[:4] / weights.size == pytest.approx(
        1 / np.e / np.r_[1, 1, 2, 6], 0.01
    )
    assert np.corrcoef(weights) == pytest.approx(np.eye(len(salts)), abs=0.02)
    assert weights.any(axis=0).all()


def test_each_node_selects_best_split_among_its_candidate_features(spark):
    def compute_weighted_gini(labels, weights):
        return (
            2 * weights[labels].sum() * weights[~labels].sum() / max(weights.sum(), 1)
        )

    df = noise(spark, 500)
    rng = np.random.default_rng(0)
    roots = np.arange(300)
    binned_df = bin_examples(df, compute_bin_edges(df, 39, seed=1), seed=1)
    salts = rng.integers(1 << 32, size=300, dtype=np.uint32)
    candidates = rng.integers(39, size=(300, 3))
    best = TreeLevel(
        0, salts, roots, 0 * roots, 0 * roots, roots, roots, candidates
    ).best_splits(binned_df, 1 << 20)
    [block] = unpack_blocks(binned_df.toArrow().to_batches())
    for tree in roots:
        row_indices, weights = bootstrap(block.keys, salts[tree])
        bins, labels = (
            block.codes[:, row_indices] // 2,
            block.codes[0, row_indices] % 2 == 1,
        )
        left_masks = {
            (feature, threshold): bins[feature] <= threshold
            for feature in candidates[tree]
            for threshold in range(N_BINS)
        }
        impurities = {
            split: sum(
                compute_weighted_gini(labels[mask], weights[mask])
                for mask in (left, ~left)
            )
            for split, left in left_masks.items()
        }
        min_impurity = min(impurities.values())
        assert impurities[best["feature"][tree], best["bin"][tree]] == pytest.approx(
            min_impurity
        )
        assert best["gain"][tree] == pytest.approx(
            (compute_weighted_gini(labels, weights) - min_impurity) / weights.sum()
        )


def test_skewed_features_do_not_waste_bins(spark):
    values = np.arange(3200.0)
    features = np.column_stack(
        [values, values.clip(min=3000), values.clip(max=200), values % 3, 0 * values]
    )
    edges = compute_bin_edges(make_training_df(spark, features, values % 2), 5, seed=1)
    assert edges[0, :-1].tolist() == [100 * step - 0.5 for step in range(1, N_BINS)]
    assert [len(np.unique(feature_edges)) for feature_edges in edges] == [
        N_BINS,
        N_BINS,
        N_BINS,
        3,
        1,
    ]


@pytest.mark.parametrize(
    ("label", "features"),
    [(2, "1D, 2D"), (1, "1D"), (1, "1D, double('nan')"), (1, "1D, null")],
)
def test_training_rejects_invalid_rows(spark, label, features):
    df = spark.range(1, numPartitions=1).selectExpr(
        "id row_id", f"{label} label", f"array({features}) features"
    )
    with pytest.raises(
        (ValueError, PySparkException), match="every training row needs"
    ):
        grow(df, ForestSettings(n_trees=1), paths=["a", "b"])


def test_child_counts_sum_to_parent_counts_in_deep_trees(spark):
    [sub_forest] = grow(
        noise(spark, 2001), ForestSettings(n_trees=1, max_depth=12)
    ).groves
    nodes = sub_forest.nodes.to_pylist()
    depths = {0: 0}
    for node in (node for node in nodes if node["leftChild"] >= 0):
        left, right = nodes[node["leftChild"]], nodes[node["rightChild"]]
        assert all(
            node[name] == left[name] + right[name] for name in ("count_0", "count_1")
        )
        depths[left["id"]] = depths[right["id"]] = depths[node["id"]] + 1
    assert max(depths.values()) == 12


def test_small_sub_forest_saves_all_nodes_to_single_file(spark, tmp_path):
    [sub_forest] = grow(
        noise(spark, 500), ForestSettings(n_trees=5, max_depth=3)
    ).groves
    sub_forest.save(Location(spark, tmp_path))
    [parquet_file] = (tmp_path / "data").glob("*.parquet")
    saved_df = spark.read.parquet(str(parquet_file)).select(
        "treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild"
    )
    assert (
        saved_df.toArrow().to_pylist()
        == sub_forest.nodes.select(saved_df.columns).to_pylist()
    )
