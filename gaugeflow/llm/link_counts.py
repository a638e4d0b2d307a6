"""Compute exact Jaccard link counts without materialising a row per link.

Links only occur within a connected component, so each component is partitioned into blocks of sets and each block pair
is compared in one task. To reduce shuffle size, a set is encoded as its symmetric difference from the component's
centre, which is small for near-duplicates. This encoding preserves the symmetric difference between any two sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from gaugeflow.llm.workspace import Workspace

_SHINGLE_BATCH_SIZE = 1024
_SET_BATCH_SIZE = 256


def count_linked_copies(
    sets: DataFrame, threshold_pct: int, block_size: int, workspace: Workspace
) -> DataFrame:
    """Return `n_linked`, the sum of `n_copies` over a set's neighbours, for each `set_id` that has links.

    `sets` must contain `set_id`, `n_shingles`, `n_copies`, `root` (the component id) and `shared` (the shingles that
    also occur in another set).
    """
    centre_id = F.max(struct(size("shared") / col("n_shingles"), "set_id"))[
        "set_id"
    ].alias("set_id")
    components = (
        sets.groupBy("root").agg(centre_id, count("*").alias("n")).filter(col("n") > 1)
    )
    centres = components.join(
        sets.select("set_id", col("shared").alias("centre")), "set_id"
    )
    centres = workspace.table(
        centres.select("root", "centre", ceil(col("n") / block_size).alias("n_blocks"))
    )
    differences = sets.join(centres, "root").select(
        *("root", "set_id", "n_shingles", "n_copies", "n_blocks"),
        pmod(xxhash64("set_id"), col("n_blocks")).alias("block"),
        (col("n_shingles") - size("shared")).alias("n_own"),
        concat(
            array_except("shared", "centre"), array_except("centre", "shared")
        ).alias("difference"),
    )
    paired = workspace.table(differences).withColumn(
        "other", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    paired = paired.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )

    def count_links(key, rows):
        return _count_block_links(rows, key[1].as_py(), key[2].as_py(), threshold_pct)

    counts = paired.groupBy("root", "low", "high").applyInArrow(
        count_links, "set_id long, n_linked long"
    )
    return counts.groupBy("set_id").agg(F.sum("n_linked").alias("n_linked"))


def _count_block_links(
    sets: pa.Table, low_block: int, high_block: int, threshold_pct: int
) -> pa.Table:
    """Count each set's links to the other block of a block pair, weighted by `n_copies`."""
    block, n_shingles, n_own, copies = (
        sets[name].to_numpy() for name in ("block", "n_shingles", "n_own", "n_copies")
    )
    diffs = sets["difference"].combine_chunks()
    left = np.flatnonzero(block == low_block)
    right = np.flatnonzero(block == high_block)
    overlap = _intersection_sizes(diffs.take(left), diffs.take(right))
    # Two sets are linked if (100 + threshold_pct) * |A ^ B| <= (100 - threshold_pct) * (|A| + |B|).
    excess = (100 + threshold_pct) * (n_own + diffs.value_lengths().to_numpy()) - (
        100 - threshold_pct
    ) * n_shingles
    counts = np.zeros_like(copies)
    for start in range(0, len(left), _SET_BATCH_SIZE):
        batch = slice(start, start + _SET_BATCH_SIZE)
        linked = (
            2 * (100 + threshold_pct) * overlap[batch].astype(np.int64)
            >= excess[left[batch], None] + excess[right]
        )
        linked &= left[batch, None] != right
        counts[left[batch]] += linked @ copies[right]
        if low_block != high_block:
            counts[right] += copies[left[batch]] @ linked
    return pa.table({"set_id": sets["set_id"], "n_linked": counts})


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the pairwise intersection sizes of the shingle lists in `left` and `right`."""
    common = np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())

    def iter_indicator_matrices(lists: pa.ListArray) -> Iterator[np.ndarray]:
        shingles = lists.flatten().to_numpy()
        common_indices = np.flatnonzero(np.isin(shingles, common))
        common_indices = common_indices[np.argsort(shingles[common_indices])]
        rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())[
            common_indices
        ]
        columns = np.searchsorted(common, shingles[common_indices])
        for start in range(0, len(common), _SHINGLE_BATCH_SIZE):
            batch = slice(
                *np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE])
            )
            matrix = np.zeros(
                (len(lists), min(_SHINGLE_BATCH_SIZE, len(common) - start)), np.float32
            )
            matrix[rows[batch], columns[batch] - start] = 1
            yield matrix

    sizes = np.zeros((len(left), len(right)), np.int32)
    for left_matrix, right_matrix in zip(
        iter_indicator_matrices(left), iter_indicator_matrices(right)
    ):
        np.add(sizes, left_matrix @ right_matrix.T, out=sizes, casting="unsafe")
    return sizes
