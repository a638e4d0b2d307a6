"""Numpy helpers for the work inside a task."""

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_CACHE_SLICE_SIZE = 1 << 14


def iter_cache_sized_slices(start: int, end: int) -> Iterator[slice]:
    """The range in slices so short that the intermediate results of work on one stay in the processor's cache."""
    return (
        slice(first, min(first + _CACHE_SLICE_SIZE, end))
        for first in range(start, end, _CACHE_SLICE_SIZE)
    )


def hash_in_slices(
    hash_rows: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """`hash_rows(*columns)`, computed in `cached_slices`."""
    columns = np.broadcast_arrays(*columns)
    hashes = np.empty(len(columns[0]), np.uint64)
    for rows in iter_cache_sized_slices(0, len(hashes)):
        hashes[rows] = hash_rows(*(column[rows] for column in columns))
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit values."""
    mixed = values ^ (values >> 32)
    for multiplier in _MIX_MULTIPLIERS:
        mixed *= multiplier
        mixed ^= mixed >> 29
    return mixed


def chain(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of sequences, from those of their beginnings and of what follows."""
    return hash_in_slices(
        lambda before, after: mix64(before * _GOLDEN_GAMMA + after), hashes, following
    )


def hash_range_index(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Which of `n_ranges` equal, ascending ranges each hash falls into."""
    return ((hashes >> 32) * np.uint64(n_ranges) >> 32).view(np.int64)


def read_uint64_at(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The little-endian numbers in up to eight bytes from each start. `data` must end in eight spare bytes."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def index_bits(length: int) -> int:
    return max(length - 1, 1).bit_length()


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys and their stable order. Keys must leave `index_bits(len(keys))` of 64 bits free.

    Sorting keys that carry their own index is several times faster than `argsort`.
    """
    bits = index_bits(len(keys))
    packed = keys.astype(np.uint64)
    packed <<= bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & ((1 << bits) - 1)).view(np.int64)
    packed >>= bits
    return packed, order


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The stable order of 64-bit hashes."""
    return _sort_hashes(hashes)[1]


def _sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`sort_with_order` for hashes. Their high bits nearly always settle the order, and else it is mended."""
    low_bits = np.uint64((1 << index_bits(len(hashes))) - 1)
    packed = hashes & ~low_bits
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= low_bits
    order = packed.view(np.int64)
    ordered = hashes.take(order)
    if (ordered[1:] < ordered[:-1]).any():
        mended = np.argsort(ordered, kind="stable")
        return ordered[mended], order[mended]
    return ordered, order


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes in ascending order, and where among them each given one is."""
    ordered, order = _sort_hashes(hashes)
    starts = is_run_start(ordered)
    # Narrow numbers make the scattered writes miss the cache less often.
    ranks = np.empty(len(hashes), np.min_scalar_type(len(hashes)))
    ranks[order] = np.cumsum(starts, dtype=ranks.dtype)
    return ordered.compress(starts), np.subtract(ranks, 1, dtype=np.int64)


def examples(inverse: np.ndarray, n_distinct: int) -> np.ndarray:
    """For each value that `distinct` found, one place where it was."""
    places = np.empty(n_distinct, np.int64)
    places[inverse] = np.arange(len(inverse))
    return places


def find_in_sorted(haystack: np.ndarray, needles: np.ndarray) -> np.ndarray:
    """The index of each needle in a sorted array, or -1."""
    if not len(haystack):
        return np.full(len(needles), -1)
    at = np.minimum(np.searchsorted(haystack, needles), len(haystack) - 1)
    return np.where(haystack[at] == needles, at, -1)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Zero, followed by the running sums of `lengths`."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the given spans, one span after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The maximal half-open intervals that the given ones cover, in order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def release_memory() -> None:
    """Hand freed arrays back to the system. Workers outlive their tasks, and would else keep their peak for good."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)
