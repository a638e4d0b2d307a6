"""Find the word shingles that each document shares with others, globally ordered with the rarest first."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, shiftleft

from gaugeflow.llm.arrays import (
    chain,
    find_in_sorted,
    argsort_hashes,
    is_run_start,
    mix64,
    lengths_to_offsets,
    hash_range_index,
    runs,
)
from gaugeflow.llm.blocks import BlockLayout, Columns, Sharding
from gaugeflow.llm.texts import (
    chunks,
    hash_ngrams,
    select_id_and_bytes,
    split_lowercase_words,
)
from gaugeflow.llm.workspace import Workspace

# A shingle's global sort key is its frequency class followed by this many bits of its hash. Up to a limit, the class
# is the exact number of rows containing the shingle; above it, each class covers twice the range of the previous one.
_HASH_BITS = 57
_EXACT_FREQUENCY_CLASSES = 32

# Shingles that occur at least this often in a chunk are pre-counted, and the most frequent are salted across all tasks.
# This only mitigates skew: every other shingle is counted by the task it hashes to.
_MIN_HOT_COUNT_PER_CHUNK = 8
_MAX_HOT_SHINGLES = 200_000
_HOT_FILTER_BITS = 22

_POSTINGS = BlockLayout(shingle="u8", doc_id="i8")
_SHINGLE_STATS_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, shingle long, n_docs long"
)


@dataclass(frozen=True)
class ShingleSets:
    """`members` has one row per input row: `doc_id`, `n_shingles` and `set_id`, the smallest id with the same set.

    `shared` has one row per set whose shingles may also occur in other sets: `set_id`, `n_shingles` and `shared`, the
    global sort keys of those shingles in ascending order.
    """

    members: DataFrame
    shared: DataFrame


def build_shingle_sets(docs: DataFrame, size: int, work: Workspace) -> ShingleSets:
    """Find identical shingle sets and shared shingles in two passes, without shuffling the texts."""
    texts = select_id_and_bytes(docs)
    stats = work.table(
        texts.mapInArrow(
            lambda batches: _compute_shingle_stats(batches, size), _SHINGLE_STATS_SCHEMA
        )
    )
    doc_stats = stats.filter(col("digest").isNotNull()).select(
        "doc_id", "n_shingles", "digest"
    )
    eligible = doc_stats.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
    by_set = eligible.groupBy("digest", "n_shingles")
    sets = work.table(
        by_set.agg(F.min("doc_id").alias("set_id"), count("*").alias("n"))
    )
    members = doc_stats.join(sets.select("digest", "set_id"), "digest", "left").drop(
        "digest"
    )

    n_postings, n_frequent = (
        total or 0 for total in stats.agg(F.sum("n_shingles"), F.sum("n_docs")).first()
    )
    sharding = Sharding.for_records(docs.sparkSession, n_postings)
    hot_shingles = docs.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(stats, n_frequent)
    )
    postings = texts.filter(col("doc_id").isNotNull()).mapInArrow(
        lambda batches: _build_postings(batches, size, hot_shingles.value[0], sharding),
        _POSTINGS.schema,
    )
    ranked = _POSTINGS.by_shard(
        postings,
        sharding,
        lambda shard: _rank_shared_shingles(shard, *hot_shingles.value, sharding),
        _POSTINGS.schema,
    )
    shared = _POSTINGS.by_shard(
        work.table(ranked),
        sharding,
        _group_postings_by_set,
        "set_id long, shared array<long>",
    )
    min_cross_set_key = shiftleft(
        least("n", lit(_EXACT_FREQUENCY_CLASSES)) + 1, _HASH_BITS
    )
    cross_set_keys = F.filter(
        "shared", lambda sort_key: sort_key >= min_cross_set_key
    ).alias("shared")
    return ShingleSets(
        members,
        sets.join(shared, "set_id").select("set_id", "n_shingles", cross_set_keys),
    )


def compute_shingle_hashes(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order. A text with too few words is one shingle."""
    words = split_lowercase_words(texts)
    hashes = words.hashes()
    ngram_hashes = hash_ngrams(hashes, size)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < size:
            sets.append(hash_ngrams(hashes[start:end], end - start)[:1])
        else:
            sorted_hashes = np.sort(ngram_hashes[start : end - size + 1])
            sets.append(sorted_hashes[is_run_start(sorted_hashes)])
    return sets


def _compute_shingle_stats(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document with its set size and digest, and one row per frequent shingle in each chunk."""
    for chunk in chunks(batches):
        sets = compute_shingle_hashes(chunk["text"].to_pylist(), size)
        nulls = pa.nulls(len(sets), pa.int64())
        sizes = [len(hashes) for hashes in sets]
        digests = [xxhash.xxh3_128_digest(hashes) for hashes in sets]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "digest": digests,
                "shingle": nulls,
                "n_docs": nulls,
            }
        )
        shingles = np.sort(np.concatenate(sets))
        starts, counts = runs(shingles)
        starts = starts[counts >= _MIN_HOT_COUNT_PER_CHUNK]
        counts = counts[counts >= _MIN_HOT_COUNT_PER_CHUNK]
        nulls = pa.nulls(len(starts), pa.int64())
        null_digests = pa.nulls(len(starts), pa.binary())
        yield pa.record_batch(
            {
                "doc_id": nulls,
                "n_shingles": nulls,
                "digest": null_digests,
                "shingle": shingles[starts].view(np.int64),
            }
            | {"n_docs": counts}
        )


def _find_hot_shingles(
    stats: DataFrame, n_frequent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hot shingles and their counts. The count threshold caps the result at `_MAX_HOT_SHINGLES`."""
    totals = (
        stats.filter(col("digest").isNull())
        .groupBy("shingle")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    hot_totals = totals.filter(
        col("n_docs") > n_frequent // _MAX_HOT_SHINGLES
    ).toArrow()
    shingles = hot_totals["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], hot_totals["n_docs"].to_numpy()[order]


def _lookup_hot_shingles(
    hot_shingles: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in `shingles` and in `hot_shingles`. A hash prefix filter skips most searches."""
    prefixes = np.zeros(1 << _HOT_FILTER_BITS, bool)
    prefixes[hash_range_index(hot_shingles, len(prefixes))] = True
    candidates = np.flatnonzero(prefixes[hash_range_index(shingles, len(prefixes))])
    hot_indices = find_in_sorted(hot_shingles, shingles[candidates])
    return candidates[hot_indices >= 0], hot_indices[hot_indices >= 0]


def _build_postings(
    batches: Iterator[pa.RecordBatch],
    size: int,
    hot_shingles: np.ndarray,
    sharding: Sharding,
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        sets = compute_shingle_hashes(chunk["text"].to_pylist(), size)
        shingles = np.concatenate(sets)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), [len(s) for s in sets])
        shards = sharding.of(shingles)
        salted, _ = _lookup_hot_shingles(hot_shingles, shingles)
        shards[salted] = sharding.of(
            chain(shingles[salted], doc_ids[salted].view(np.uint64))
        )
        yield _POSTINGS.pack(shards, shingle=shingles, doc_id=doc_ids)


def _rank_shared_shingles(
    postings: Columns,
    hot_shingles: np.ndarray,
    hot_counts: np.ndarray,
    sharding: Sharding,
) -> pa.RecordBatch:
    """Convert shingles that occur more than once to global sort keys and reshard them by document."""
    shingles = postings["shingle"]
    order = argsort_hashes(shingles)
    _, lengths = runs(shingles[order])
    counts = np.empty(len(shingles), np.int64)
    counts[order] = np.repeat(lengths, lengths)
    salted, hot_indices = _lookup_hot_shingles(hot_shingles, shingles)
    # Hot shingles were counted only in chunks where they are frequent, so they must not get an exact frequency class.
    counts[salted] = hot_counts[hot_indices] + _EXACT_FREQUENCY_CLASSES
    shared = counts > 1
    log_bucket = np.clip(
        np.ceil(np.log2(counts[shared] / _EXACT_FREQUENCY_CLASSES)),
        0,
        63 - _EXACT_FREQUENCY_CLASSES,
    )
    frequency_class = (
        np.minimum(counts[shared], _EXACT_FREQUENCY_CLASSES) + log_bucket
    ).astype(np.uint64)
    sort_keys = frequency_class << _HASH_BITS | shingles[shared] & (
        (1 << _HASH_BITS) - 1
    )
    doc_ids = postings["doc_id"][shared]
    return _POSTINGS.pack(
        sharding.of(mix64(doc_ids.view(np.uint64))), shingle=sort_keys, doc_id=doc_ids
    )


def _group_postings_by_set(postings: Columns) -> pa.RecordBatch:
    order = np.argsort(postings["doc_id"], kind="stable")
    doc_ids = postings["doc_id"][order]
    starts, _ = runs(doc_ids)
    sorted_groups = map(
        np.sort, np.split(postings["shingle"][order].view(np.int64), starts[1:])
    )
    sets = [keys[is_run_start(keys)] for keys in sorted_groups]
    shared = pa.ListArray.from_arrays(
        lengths_to_offsets([len(keys) for keys in sets]), np.concatenate(sets)
    )
    return pa.record_batch({"set_id": doc_ids[starts], "shared": shared})
