"""Counts keyed by 64-bit hash, aggregated in Spark and stored as sorted arrays that tasks memory-map.

A hash's high bits select its shard, and its low 48 bits identify it within the shard: 16 for the bucket and 32 for the
stored key. Each task writes consecutive shards as one part, so lookups only access a few large arrays:

- `NAME.directory`: the start offset of each shard's buckets in the keys array;
- `NAME.keys`: the keys, sorted within each bucket;
- `NAME.codes`: each key's index into its shard's dictionary of count combinations, at the minimum byte width;
- `NAME.arrow`: those dictionaries, which are small, and each shard's base offsets for codes and combinations.
"""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeflow.llm.arrays import (
    iter_cache_sized_slices,
    chain,
    distinct,
    examples,
    read_uint64_at,
    lengths_to_offsets,
    hash_range_index,
    runs,
)
from gaugeflow.llm.blocks import BlockLayout, Columns, Sharding
from gaugeflow.llm.workspace import (
    create_file,
    is_mounted,
    load_arrays,
    memory_map_file,
    save_arrays,
    stored,
)

_N_BUCKETS = 1 << 16
_FILE_DTYPES = {"directory": "<u4", "keys": "<u4", "codes": "u1"}
_MAX_MAPPED_PARTS = 2000
_N_HISTOGRAM_BINS = 5


@dataclass(frozen=True)
class HashTable:
    """A hash table stored in parts. `parts` holds each part's base name in `folder`, or None for an empty part."""

    folder: str
    parts: Sequence[str | None]
    shards_per_part: int
    columns: Sequence[str]

    def lookup(self, hashes: np.ndarray) -> tuple[Columns, np.ndarray]:
        """Return the counts per distinct hash (zero if missing) and the inverse indices mapping each input to them."""
        hashes, inverse = distinct(hashes)
        shards = hash_range_index(hashes, len(self.parts) * self.shards_per_part)
        counts = np.zeros((len(self.columns), len(hashes)))
        for start, length in zip(*runs(shards // self.shards_per_part)):
            part_index = shards[start] // self.shards_per_part
            if part_name := self.parts[part_index]:
                part = self._arrays_of(part_name)
                for row_slice in iter_cache_sized_slices(start, start + length):
                    counts[:, row_slice] = _search(
                        part,
                        shards[row_slice] - part_index * self.shards_per_part,
                        hashes[row_slice],
                    ).T
        return dict(zip(self.columns, counts)), inverse

    @cached_property
    def _mapped(self) -> dict[str, Columns]:
        return {}

    def _arrays_of(self, part_name: str) -> Columns:
        """Load a part's arrays. Only memory-mapped parts are cached across chunks, capped to respect system limits."""
        if part_name in self._mapped:
            return self._mapped[part_name]
        path = posixpath.join(self.folder, part_name)
        arrays = load_arrays(f"{path}.arrow")
        arrays |= {
            name: np.frombuffer(memory_map_file(f"{path}.{name}"), dtype)
            for name, dtype in _FILE_DTYPES.items()
        }
        arrays["combinations"] = arrays["combinations"].reshape(-1, len(self.columns))
        if is_mounted(path) and len(self._mapped) < _MAX_MAPPED_PARTS:
            self._mapped[part_name] = arrays
        return arrays


@dataclass(frozen=True)
class ColumnSummary:
    """Column statistics: `total` is the sum, and `tally` is a histogram of entries with counts 1, 2, 3, 4 and 5+."""

    total: int
    tally: list[int]


class TableBuilder:
    """Builds a `HashTable` by summing weights per hash. Weights may be fractional as long as each sum is an integer.

    Partial sums are shuffled as float32. Sums of integer weights are exact; others are exact up to several million.
    """

    def __init__(self, folder: str, columns: Sequence[str], sharding: Sharding) -> None:
        self._folder = folder
        self._columns = list(columns)
        self._sharding = sharding
        self._blocks = BlockLayout(
            bucket="u2", key="u4", **dict.fromkeys(columns, "f4")
        )
        self.schema = self._blocks.schema

    def packed(self, hashes: np.ndarray, sums: Columns) -> pa.RecordBatch:
        """Pack a chunk's sums per distinct hash into rows for `write`. Pre-aggregation avoids skew from hot hashes."""
        bucket, key = _bucket_and_key(hashes)
        return self._blocks.pack(
            self._sharding.of(hashes), bucket=bucket, key=key, **sums
        )

    def write(
        self, partial_sums: DataFrame
    ) -> tuple[HashTable, dict[str, ColumnSummary]]:
        schema = "part long, name string, summaries array<array<long>>"
        part_metadata = self._blocks.by_task(
            partial_sums, self._sharding, self._write_part, schema
        )
        parts, summaries = [None] * self._sharding.n_tasks, np.zeros(
            (len(self._columns), 1 + _N_HISTOGRAM_BINS), int
        )
        for row in stored(
            part_metadata, posixpath.join(self._folder, "parts")
        ).collect():
            parts[row["part"]] = row["name"]
            summaries += row["summaries"]
        column_summaries = (
            ColumnSummary(total, histogram) for total, *histogram in summaries.tolist()
        )
        table = HashTable(self._folder, parts, self._sharding.per_task, self._columns)
        return table, dict(zip(self._columns, column_summaries))

    def _write_part(
        self, part_index: int, shards: Iterator[Columns]
    ) -> Iterator[pa.RecordBatch]:
        part_name = f"{part_index}-{uuid.uuid4().hex[:12]}"
        code_layouts = []
        dictionaries = []
        summaries = 0
        path = posixpath.join(self._folder, part_name)
        with ExitStack() as stack:
            directory_file, keys_file, codes_file = (
                stack.enter_context(create_file(f"{path}.{ext}"))
                for ext in _FILE_DTYPES
            )
            directory_file.write(np.zeros(1, "<u4"))
            for records in shards:
                buckets, keys, sums = _sum_by_key(records)
                codes, dictionary = _dictionary_encode(sums)
                directory_file.write(
                    (
                        keys_file.tell() // 4
                        + np.bincount(buckets, minlength=_N_BUCKETS).cumsum()
                    ).astype("<u4")
                )
                code_layouts.append(
                    (
                        codes_file.tell() - keys_file.tell() // 4 * codes.itemsize,
                        codes.itemsize,
                    )
                )
                keys_file.write(keys)
                codes_file.write(codes)
                dictionaries.append(dictionary)
                summaries = summaries + _summarise_columns(
                    dictionary, np.bincount(codes)
                )
            codes_file.write(bytes(8))
        code_bases, code_widths = np.array(code_layouts).T
        shard_arrays = {"code_bases": code_bases, "code_widths": code_widths}
        shard_arrays["combination_bases"] = 1 + lengths_to_offsets(
            [dictionary.shape[1] for dictionary in dictionaries]
        )
        padded_combinations = np.hstack(
            [np.zeros((len(self._columns), 1)), *dictionaries]
        )
        save_arrays(
            f"{path}.arrow",
            shard_arrays | {"combinations": padded_combinations.T.ravel()},
        )
        yield pa.record_batch(
            {
                "part": [part_index],
                "name": [part_name],
                "summaries": [summaries.tolist()],
            }
        )


def _bucket_and_key(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> 32).astype(np.uint16), hashes.astype("<u4")


def _sum_by_key(records: Columns) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Group a shard's records by bucket and key, returning the sorted buckets and keys and each value column's sums."""
    composite_keys, inverse = distinct(
        (records.pop("bucket").astype(np.uint64) << 32 | records.pop("key")) << 16
    )
    sums = [
        np.rint(np.bincount(inverse, records.pop(name))).astype(np.int64)
        for name in list(records)
    ]
    return *_bucket_and_key(composite_keys >> 16), sums


def _dictionary_encode(sums: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's code and the dictionary of distinct count combinations, with one row per count column."""
    hashes = np.uint64([0])
    for column in sums:
        hashes = chain(hashes, column.view(np.uint64))
    unique_hashes, codes = distinct(hashes)
    unique_indices = examples(codes, len(unique_hashes))
    return codes.astype(np.min_scalar_type(len(unique_hashes))), np.array(
        [column[unique_indices] for column in sums]
    )


def _summarise_columns(combinations: np.ndarray, n_entries: np.ndarray) -> np.ndarray:
    bin_masks = (
        np.minimum(combinations, _N_HISTOGRAM_BINS) == count
        for count in range(1, _N_HISTOGRAM_BINS + 1)
    )
    return np.column_stack(
        [values @ n_entries for values in (combinations, *bin_masks)]
    )


def _search(part: Columns, shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Look up each hash's row of counts in a part, using binary search within its bucket."""
    bucket, key = _bucket_and_key(hashes)
    bucket = shards * _N_BUCKETS + bucket
    low = part["directory"][bucket].astype(np.int64)
    width = part["directory"][1:][bucket] - low
    for _ in range(int(width.max() - 1).bit_length()):
        half = width >> 1
        low += half * (part["keys"].take(low + half, mode="clip") <= key)
        width -= half
    is_found = (width > 0) & (part["keys"].take(low, mode="clip") == key)
    n_bytes = part["code_widths"][shards]
    codes = read_uint64_at(
        part["codes"], part["code_bases"][shards] + low * n_bytes, n_bytes
    ).view(np.int64)
    return part["combinations"].take(
        (part["combination_bases"][shards] + codes) * is_found, axis=0
    )
