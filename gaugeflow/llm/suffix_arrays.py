"""Suffix array construction, longest common prefix (LCP) arrays and substring search for one shard of text."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gaugeflow.llm.arrays import index_bits, is_run_start, sort_with_order

# Two ranks and an index must fit into 64 bits.
MAX_TEXT_BYTES = (1 << 21) - 1
_LANE_LENGTH = 128
# A common prefix that grows by more than this many bytes is measured with one vectorized comparison.
_SINGLE_STEPS = 6


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions sorted by their first `depth` bytes, breaking ties by position.

    Uses Larsson-Sadakane prefix doubling. A suffix's rank is the start of its group. Each pass sorts the unsorted
    groups by the rank at an offset up to twice as large as before, and skips suffixes that are already in place.
    """
    n, bits = len(text), index_bits(len(text) + 1)
    if n > MAX_TEXT_BYTES:
        raise ValueError(f"a shard may have at most {MAX_TEXT_BYTES} bytes")
    sorted_depth = min(depth, (64 - bits) // 9)
    symbols = np.concatenate(
        [text.astype(np.int64) + 1, np.zeros(sorted_depth, np.int64)]
    )
    keys = symbols[:n].copy()
    for shift in range(1, sorted_depth):
        keys <<= 9
        keys |= symbols[shift : shift + n]

    suffix_array = np.empty(n, np.int32)
    rank = np.zeros(n + depth, np.int32)
    slots, suffixes = np.arange(n), np.arange(n)
    while True:
        keys, permutation = sort_with_order(keys)
        suffixes = suffixes[permutation]
        if sorted_depth == depth or not len(suffixes):
            suffix_array[slots] = suffixes
            return suffix_array
        is_group_start = is_run_start(keys)
        keys = np.maximum.accumulate(slots * is_group_start) + 1
        rank[suffixes] = keys
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        suffix_array[slots[is_singleton]] = suffixes[is_singleton]
        unsorted = np.flatnonzero(~is_singleton)
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = keys[unsorted]
        step = min(sorted_depth, depth - sorted_depth)
        keys <<= bits
        keys |= rank[step:][suffixes]
        sorted_depth += step


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor in `suffix_array`, capped at `depth` bytes.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one byte from one suffix to the next, so the
    comparison resumes from there. The text is split into lanes that are processed in lockstep.
    """
    n = len(text)
    predecessors = np.empty(n, np.int64)
    predecessors[suffix_array] = np.append(n, suffix_array[:-1])[:n]
    symbols = np.concatenate([text, np.full(depth + _SINGLE_STEPS, -1, np.int16)])
    windows = sliding_window_view(symbols, depth)
    lcp_by_position = np.empty(n, np.int32)
    lcp = np.zeros(-(-n // _LANE_LENGTH), np.int64)
    for step in range(min(_LANE_LENGTH, n)):
        current = np.arange(step, n, _LANE_LENGTH)
        previous = predecessors[step::_LANE_LENGTH].copy()
        lcp = lcp[: len(current)]
        active = np.arange(len(current))
        for _ in range(_SINGLE_STEPS):
            active = active[
                symbols[current[active] + lcp[active]]
                == symbols[previous[active] + lcp[active]]
            ]
            lcp[active] += 1
        mismatches = windows[current[active]] != windows[previous[active]]
        lcp[active] = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
        lcp_by_position[step::_LANE_LENGTH] = lcp = np.minimum(lcp, depth)
        # Suffixes that tie at `depth` may be misordered beyond it, in which case their LCP does not bound the next one.
        misordered = (lcp == depth) & (
            symbols[previous + depth] > symbols[current + depth]
        )
        lcp = np.where(misordered, 0, np.maximum(lcp - 1, 0))
    return lcp_by_position[suffix_array]


def get_sliding_windows(text: np.ndarray, length: int) -> np.ndarray:
    """Return a view of `text` holding the substring of `length` bytes at each position."""
    return np.ndarray(max(len(text) - length + 1, 0), f"S{length}", text, strides=(1,))


def contains(
    text: np.ndarray, suffix_array: np.ndarray, patterns: np.ndarray
) -> np.ndarray:
    """Check by binary search whether each of the equal-length `patterns` is a prefix of a suffix in `suffix_array`."""
    windows = get_sliding_windows(text, patterns.itemsize)
    low = np.zeros(len(patterns), np.int64)
    width = len(suffix_array)
    while width > 1:
        half = width // 2
        low += half * (windows[suffix_array[low + half]] <= patterns)
        width -= half
    return windows[suffix_array[low]] == patterns
