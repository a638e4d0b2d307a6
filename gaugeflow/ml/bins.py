"""Feature binning for tree training: examples are encoded as one byte per feature and grouped into blocks of rows."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, lit, xxhash64

from gaugeflow.schemas import LABELS

# Trees split features at bin edges. As in Spark ML, the edges are quantiles of a random sample of rows.
N_BINS = 32
_QUANTILE_SAMPLE_ROWS = 10_000

N_CODES = 2 * N_BINS

# Computing a block's histograms takes dozens of numpy calls per tree, so blocks must be large to amortise the overhead.
_BLOCK_ROWS = 160_000


@dataclass(frozen=True)
class BinnedBlock:
    """A block of binned rows. `codes[feature, row]` is `2 * bin + label`, and `keys` holds a random key per row."""

    codes: np.ndarray
    keys: np.ndarray

    @cached_property
    def by_row(self) -> np.ndarray:
        """The codes in row-major order, for callers that read different features from each row."""
        return np.ascontiguousarray(self.codes.T)

    @cached_property
    def pairs(self) -> np.ndarray:
        """A cell index per feature pair and row, combining the pair, its first feature's code and its second's bin."""
        n_pairs = -(-len(self.codes) // 2)
        n_cells = N_CODES * N_BINS
        cells = self.codes[::2].astype(np.min_scalar_type(n_pairs * n_cells - 1))
        cells *= N_BINS
        cells[: len(self.codes) // 2] += self.codes[1::2] // 2
        cells += np.arange(n_pairs, dtype=cells.dtype)[:, None] * n_cells
        return cells

    @cached_property
    def pairs_by_row(self) -> np.ndarray:
        return np.ascontiguousarray(self.pairs.T)


def compute_bin_edges(examples: DataFrame, n_features: int, seed: int) -> np.ndarray:
    """Return each bin's inclusive upper edge, by feature. A feature's last bin and unused bins have infinite edges."""
    return compute_bin_edges_and_count(examples, n_features, seed)[0]


def compute_bin_edges_and_count(
    examples: DataFrame, n_features: int, seed: int
) -> tuple[np.ndarray, int]:
    """Compute the bin edges and the row count in one pass. The count can be too high if Spark reruns a stage."""
    observation = Observation()
    keyed_df = _with_random_key(examples, seed).observe(
        observation, count("*").alias("n_rows")
    )
    sample = keyed_df.orderBy("key").limit(_QUANTILE_SAMPLE_ROWS).toArrow()
    edges = np.full((n_features, N_BINS), np.inf)
    for col_edges, col in zip(
        edges,
        _to_feature_major(sample["features"].combine_chunks(), n_features),
        strict=True,
    ):
        values, counts = np.unique(col, return_counts=True)
        bin_ids = np.arange(min(len(values), N_BINS) - 1)
        quantile_idx = np.searchsorted(
            counts.cumsum(), (bin_ids + 1) * len(col) / N_BINS
        )
        # Shift quantiles that fall on the same frequent value to neighbouring values, so that no bin is wasted.
        lower_idx = bin_ids + np.maximum.accumulate(quantile_idx - bin_ids).clip(
            max=len(values) - 1 - len(bin_ids)
        )
        col_edges[bin_ids] = values[lower_idx] / 2 + values[lower_idx + 1] / 2
    return edges, (
        len(sample)
        if len(sample) < _QUANTILE_SAMPLE_ROWS
        else observation.get["n_rows"]
    )


def bin_examples(examples: DataFrame, edges: np.ndarray, seed: int) -> DataFrame:
    """Bin the examples and pack each Arrow batch into a single row. Use `unpack_blocks` to decode the result."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            if not np.isin(labels, LABELS).all():
                raise ValueError(f"every training row needs one of the labels {LABELS}")
            bins = np.array(
                list(
                    map(
                        np.searchsorted,
                        edges,
                        _to_feature_major(batch["features"], len(edges)),
                    )
                ),
                np.uint8,
            )
            codes = 2 * bins + labels.astype(np.uint8)
            keys = batch["key"].to_numpy().astype(np.uint32)
            yield pa.record_batch(
                {"codes": [codes.tobytes()], "keys": [keys.tobytes()]}
            )

    return _with_random_key(examples, seed).mapInArrow(
        pack_batches, "codes binary, keys binary"
    )


def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> list[BinnedBlock]:
    """Unpack one partition of `bin_examples` output into evenly sized blocks."""
    codes, keys = [], []
    for batch in batches:
        for packed_codes, packed_keys in zip(
            batch["codes"], batch["keys"], strict=True
        ):
            keys.append(np.frombuffer(packed_keys.as_buffer(), np.uint32))
            codes.append(
                np.frombuffer(packed_codes.as_buffer(), np.uint8).reshape(
                    -1, len(keys[-1])
                )
            )
    if not keys:
        return []
    codes = np.hstack(codes)
    keys = np.concatenate(keys)
    n_blocks = -(-len(keys) // _BLOCK_ROWS)
    blocks = zip(
        np.array_split(codes, n_blocks, axis=1),
        np.array_split(keys, n_blocks),
        strict=True,
    )
    return [
        BinnedBlock(np.ascontiguousarray(block_codes), block_keys)
        for block_codes, block_keys in blocks
    ]


def _with_random_key(examples: DataFrame, seed: int) -> DataFrame:
    """Add a seeded hash of each row as its random `key`, so that trees do not depend on row order or the cluster."""
    return examples.select(
        "label",
        "features",
        xxhash64(lit(seed), "row_id", "label", "features").alias("key"),
    )


def _to_feature_major(features: pa.Array, n_features: int) -> np.ndarray:
    values, lengths = (
        arr.to_numpy(zero_copy_only=False)
        for arr in (features.flatten(), features.value_lengths())
    )
    if (lengths != n_features).any() or not np.isfinite(values).all():
        raise ValueError(f"every training row needs {n_features} finite features")
    return values.reshape(-1, n_features).T
