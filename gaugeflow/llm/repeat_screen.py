"""Prefilter a corpus to the segments that could contain a duplicate byte window.

A window's anchor is the minimum hash of its half-length substrings (winnowing; Schleimer et al., SIGMOD 2003).
Identical windows always share an anchor and adjacent windows usually do, so a few anchors per thousand bytes prune most
text with no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from gaugeflow.llm.arrays import (
    is_run_start,
    merge_intervals,
    mix64,
    lengths_to_offsets,
)
from gaugeflow.llm.texts import chunks

ANCHOR_SCHEMA = "doc_id long, n_bytes long, digest binary, anchors array<struct<anchor: long, start: int, end: int>>"
SEGMENT_SCHEMA = "locality long, doc_id long, start long, text binary"

_CHUNK_BYTES = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15


class RollingHash:
    """Compute polynomial hashes of all fixed-length substrings using prefix sums."""

    def __init__(self, length: int, base: int = _HASH_BASE) -> None:
        self._length = length
        self._powers = np.cumprod(np.full(_CHUNK_BYTES + length, base, np.uint64))
        self._inverses = np.cumprod(
            np.full(_CHUNK_BYTES, pow(base, -1, 1 << 64), np.uint64)
        )

    def __call__(self, text: np.ndarray) -> np.ndarray:
        hashes = np.empty(max(len(text) - self._length + 1, 0), np.uint64)
        for start in range(0, len(hashes), _CHUNK_BYTES):
            chunk = text[start : start + _CHUNK_BYTES + self._length - 1]
            sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * self._powers[: len(chunk)], out=sums[1:])
            sums = sums[self._length :] - sums[: -self._length]
            hashes[start : start + len(sums)] = mix64(
                sums * self._inverses[: len(sums)]
            )
        return hashes


def compute_anchors(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's size, digest and anchors. An anchor covers the windows starting in [`start`, `end`)."""
    rolling_hash = RollingHash((window_size + 1) // 2)
    for chunk in chunks(batches):
        texts = chunk["text"].to_pylist()
        offsets = lengths_to_offsets([len(text) for text in texts])
        starts, anchors = _anchor_runs(
            np.frombuffer(b"".join(texts), np.uint8),
            offsets[:-1],
            rolling_hash,
            window_size,
        )
        doc_idx = np.searchsorted(offsets, starts, side="right") - 1
        ends = np.minimum(
            np.append(starts[1:], offsets[-1]), offsets[doc_idx + 1] - window_size + 1
        )
        in_bounds = starts < ends
        anchors, starts, ends, doc_idx = (
            anchors[in_bounds],
            starts[in_bounds],
            ends[in_bounds],
            doc_idx[in_bounds],
        )
        relative_bounds = [
            (bound - offsets[doc_idx]).astype(np.int32) for bound in (starts, ends)
        ]
        fields = pa.StructArray.from_arrays(
            [anchors.view(np.int64), *relative_bounds], ["anchor", "start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "digest": [xxhash.xxh3_128_digest(text) for text in texts],
                "anchors": pa.ListArray.from_arrays(
                    np.searchsorted(doc_idx, np.arange(len(offsets))), fields
                ),
            }
        )


def _anchor_runs(
    data: np.ndarray,
    text_starts: np.ndarray,
    rolling_hash: RollingHash,
    window_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of consecutive windows that share an anchor.

    A run also ends when another occurrence of its anchor enters the window. This ensures that identical windows never
    share a run, so periodic text produces duplicate anchors like any other repeated text.
    """
    starts, anchors = [], []
    for offset in range(0, len(data) - window_size + 1, _CHUNK_BYTES // 2):
        overlap = min(offset, 1)
        chunk = data[offset - overlap : offset + _CHUNK_BYTES // 2 + window_size - 1]
        min_hashes = hashes = rolling_hash(chunk)
        n_windows = len(chunk) - window_size + 1
        covered = 1
        while len(min_hashes) > n_windows:
            step = min(covered, len(min_hashes) - n_windows)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        is_start = (is_run_start(min_hashes) | (hashes[-n_windows:] == min_hashes))[
            overlap:
        ]
        is_start[
            text_starts[
                slice(*np.searchsorted(text_starts, [offset, offset + len(is_start)]))
            ]
            - offset
        ] = True
        run_starts = np.flatnonzero(is_start)
        starts.append(run_starts + offset)
        anchors.append(min_hashes[run_starts + overlap])
    return np.concatenate(starts), np.concatenate(anchors)


def extract_candidate_segments(
    texts: DataFrame, candidates: DataFrame, window_size: int, max_bytes: int
) -> DataFrame:
    """Extract the text covered by candidate anchors as segments of at most `max_bytes` that share no window.

    `locality` is a segment's minimum anchor, which similar segments tend to share.
    """
    doc_anchors = candidates.groupBy("doc_id").agg(
        collect_list(struct("anchor", "start", "end")).alias("anchors")
    )
    max_windows = max_bytes - window_size + 1

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows = []
            for doc_id, text, runs in zip(
                chunk["doc_id"].to_pylist(), chunk["text"].to_pylist(), chunk["anchors"]
            ):
                anchors, starts, ends = (
                    field.to_numpy() for field in runs.values.sort(by="start").flatten()
                )
                for span_start, span_end in zip(
                    *(bounds.tolist() for bounds in merge_intervals(starts, ends))
                ):
                    for start in range(span_start, span_end, max_windows):
                        end = min(start + max_windows, span_end)
                        segment_anchors = anchors[
                            np.searchsorted(
                                ends, start, side="right"
                            ) : np.searchsorted(starts, end)
                        ]
                        rows.append(
                            (
                                int(segment_anchors.min()),
                                doc_id,
                                start,
                                text[start : end + window_size - 1],
                            )
                        )
            yield pa.record_batch(
                dict(
                    zip(("locality", "doc_id", "start", "text"), map(list, zip(*rows)))
                )
            )

    return texts.join(doc_anchors.hint("shuffle_hash"), "doc_id").mapInArrow(
        extract_segments, SEGMENT_SCHEMA
    )
