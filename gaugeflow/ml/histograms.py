"""Build histograms by node, feature and code from a tree's bootstrap sample of a block."""

import numpy as np

from gaugeflow.ml.bins import N_BINS, N_CODES, BinnedBlock
from gaugeflow.ml.descent import gather

# Fetch codes in chunks of this many rows so that the codes and their indices stay in the CPU cache.
_ROWS_PER_FETCH = 4096

# Counts for this many samples are bit-packed into one 64-bit integer. Each field can hold all draws from a block.
MAX_SAMPLES_PER_PASS = 3
_COUNT_BITS = 21


def build_sample_histograms(
    block: BinnedBlock, samples: list[tuple[np.ndarray, np.ndarray]]
) -> list[np.ndarray]:
    """Count by feature and code for up to `MAX_SAMPLES_PER_PASS` samples, each a (row indices, weights) pair."""
    packed_weights = np.zeros(len(block.keys), np.int64)
    shifts = _COUNT_BITS * np.arange(len(samples))
    for shift, (rows, weights) in zip(shifts, samples, strict=True):
        np.add.at(packed_weights, rows, weights << shift)
    joint_counts = np.zeros(len(block.pairs) * N_CODES * N_BINS, np.int64)
    for chunk in _parts(len(packed_weights), 4 * _ROWS_PER_FETCH):
        for cell_indices in block.pairs[:, chunk]:
            np.add.at(joint_counts, cell_indices.astype(np.intp), packed_weights[chunk])
    return [
        _compute_marginals(
            (joint_counts >> shift) & ((1 << _COUNT_BITS) - 1), len(block.codes)
        )
        for shift in shifts
    ]


def build_node_histogram(
    block: BinnedBlock, rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Count one node's `rows` by feature and code, applying their bootstrap `weights`."""
    n_pairs = len(block.pairs)
    has_unit_weight = weights == 1
    unit_rows = rows.compress(has_unit_weight)
    repeated_rows = rows.compress(~has_unit_weight)
    repeated_weights = weights.compress(~has_unit_weight).astype(np.int32)
    joint_counts = np.zeros(n_pairs * N_CODES * N_BINS, np.int32)

    def get_cell_indices(chunk_rows: np.ndarray) -> np.ndarray:
        return gather(block.pairs_by_row, chunk_rows).ravel().astype(np.intp)

    for chunk in _parts(len(unit_rows), _ROWS_PER_FETCH // 2):
        np.add.at(joint_counts, get_cell_indices(unit_rows[chunk]), np.int32(1))
    for chunk in _parts(len(repeated_rows), _ROWS_PER_FETCH // 2):
        np.add.at(
            joint_counts,
            get_cell_indices(repeated_rows[chunk]),
            repeated_weights[chunk].repeat(n_pairs),
        )
    return _compute_marginals(joint_counts, len(block.codes))


def _compute_marginals(joint_counts: np.ndarray, n_features: int) -> np.ndarray:
    """Marginalize joint histograms, which count each row once per feature pair, into per-feature histograms."""
    # Axes: feature pair, first feature's bin, label, second feature's bin.
    joint_counts = joint_counts.reshape(-1, N_BINS, 2, N_BINS)
    counts = np.stack(
        [
            np.einsum("pfls->pfl", joint_counts),
            np.einsum("pfls->pls", joint_counts).swapaxes(1, 2),
        ],
        axis=1,
    )
    return counts.reshape(-1, N_CODES)[:n_features]


def build_candidate_histograms(
    block: BinnedBlock,
    candidates: np.ndarray,
    node_indices: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Count by candidate feature, node and code for any number of nodes. `node_indices` maps `rows` to their nodes."""
    (n_nodes, n_candidates), n_features = candidates.shape, len(block.codes)
    # Pad to a word boundary so that all candidates for a row's node can be fetched in one step.
    padded_candidates = np.zeros(
        (n_nodes, n_candidates + -n_candidates % 8), np.min_scalar_type(n_features)
    )
    padded_candidates[:, :n_candidates] = candidates
    candidate_codes = np.empty((n_candidates, len(rows)), np.uint8)
    for chunk in _parts(len(rows), _ROWS_PER_FETCH):
        flat_indices = (
            gather(padded_candidates, node_indices[chunk])
            .T[:n_candidates]
            .astype(np.intp, order="C")
        )
        flat_indices += rows[chunk] * n_features
        candidate_codes[:, chunk] = gather(block.by_row.ravel(), flat_indices)
    counts = np.zeros((n_candidates, n_nodes * N_CODES), np.int32)
    int32_weights = weights.astype(np.int32)
    node_offsets = node_indices.astype(np.min_scalar_type(counts.shape[1])) * N_CODES
    for histogram, codes in zip(counts, candidate_codes, strict=True):
        np.add.at(histogram, (node_offsets + codes).astype(np.intp), int32_weights)
    return counts.reshape(n_candidates, n_nodes, N_CODES)


def packed(counts: np.ndarray) -> bytes:
    """Serialize counts using the smallest dtype that fits. The last byte stores the item size."""
    downcast_counts = counts.astype(np.min_scalar_type(counts.max()), order="C")
    return downcast_counts.tobytes() + bytes([downcast_counts.itemsize])


def unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(memoryview(counts)[:-1], f"u{counts[-1]}")


def _parts(n_rows: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, n_rows, size)]
