"""Remove all long duplicate substrings from a corpus using suffix arrays (Lee et al., ACL 2022).

1. Deduplicate identical texts, then use anchors to filter out text that cannot contain a duplicate.
2. Partition the remaining segments into shards. Each shard's suffix array and LCP array identify its local duplicates.
3. To avoid comparing all pairs of shards, each shard emits a hash of every distinct window it contains. A window that
   is unique within its shard is routed to another shard with the same hash and looked up there by binary search.

Hashes only select candidates. Every match between different texts is verified by comparing bytes.
"""

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    length,
    lit,
    shiftright,
    struct,
)

from gaugeflow.llm import repeat_screen
from gaugeflow.llm.arrays import (
    argsort_hashes,
    merge_intervals,
    lengths_to_offsets,
    runs,
    spans,
)
from gaugeflow.llm.blocks import BlockLayout, Columns, Sharding, task_count
from gaugeflow.llm.suffix_arrays import (
    MAX_TEXT_BYTES,
    build_lcp_array,
    contains,
    build_suffix_array,
    get_sliding_windows,
)
from gaugeflow.llm.texts import chunks, select_id_and_bytes
from gaugeflow.llm.workspace import (
    Workspace,
    load_arrays,
    save_arrays,
    stored,
    iter_column_values,
    workspace,
)

_SPAN_SCHEMA = "doc_id long, start long, end long"
_REQUEST_SCHEMA = "shard long, doc_id long, start long, text binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_WINDOW_POSTINGS = BlockLayout(window_hash="u8", home="i8", position="u4")
_SHARD_LOOKUPS = BlockLayout(position="u4", target="i8")

_SHARDS_PER_TASK = 256
_SHARD_NUMBER_BITS = 24
_ROUTING_HASH_BASE = 0xD6E8FEB86659FD93
_QUERY_BYTES = 1 << 18


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 400, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a substring of `window` bytes that occurs more than once in the corpus.

    Returns one row per input row: `doc_id`, `n_bytes`, `removed` (maximal spans, as `start` and exclusive `end`) and
    `kept`, the remaining UTF-8 bytes. A span boundary may split a character. All occurrences are removed, even if they
    overlap or are in the same text, and matches never cross text boundaries. Nothing is removed from null or short
    texts. Repeated rows count as duplicates. Rows with a null id, or an id shared with a different text, are excluded
    from matching and left intact.
    """
    if not 4 <= 2 * window <= shard_bytes <= MAX_TEXT_BYTES:
        raise ValueError(
            f"a shard must hold two windows of two or more bytes, and at most {MAX_TEXT_BYTES} bytes"
        )
    texts = select_id_and_bytes(docs)
    with workspace(docs.sparkSession) as work:
        eligible = texts.filter(col("doc_id").isNotNull() & (length("text") >= window))
        copies, segments = _find_duplicate_candidates(
            eligible, window, shard_bytes // 2, work
        )
        duplicate_spans = copies.union(
            _SuffixArrayShards(work.new_path(), window, shard_bytes).repeats(
                segments, work
            )
        )
        removed = stored(
            duplicate_spans.groupBy("doc_id").agg(
                collect_set(struct("start", "end")).alias("spans")
            )
        )
    return texts.join(removed.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _find_duplicate_candidates(
    texts: DataFrame, window: int, segment_bytes: int, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the full spans of exact duplicate texts, and the candidate segments of each distinct text."""
    with workspace(texts.sparkSession) as screening:
        anchored = texts.mapInArrow(
            lambda rows: repeat_screen.compute_anchors(rows, window),
            repeat_screen.ANCHOR_SCHEMA,
        )
        anchored = screening.table(anchored)
        texts_per_id = anchored.groupBy("doc_id").agg(
            count_distinct("digest").alias("n_texts")
        )
        anchored = anchored.join(
            screening.table(texts_per_id.filter(col("n_texts") > 1)),
            "doc_id",
            "left_anti",
        )
        digests = anchored.groupBy("digest").agg(
            F.min("doc_id").alias("first"), count("*").alias("n_rows")
        )
        digests = screening.table(digests.filter(col("n_rows") > 1))
        copies = (
            anchored.join(digests, "digest")
            .groupBy("doc_id", "n_bytes", "first")
            .agg(count("*").alias("n_rows"))
        )
        copies = work.table(copies)

        canonical_docs = anchored.join(
            copies.filter(col("doc_id") != col("first")), "doc_id", "left_anti"
        )
        anchors = canonical_docs.select("doc_id", inline("anchors"))
        repeated = screening.table(
            anchors.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
        )
        candidates = screening.table(
            anchors.join(repeated.hint("shuffle_hash"), "anchor", "left_semi")
        )
        segments = work.table(
            repeat_screen.extract_candidate_segments(
                texts, candidates, window, segment_bytes
            )
        )
    return (
        copies.select(
            "doc_id", lit(0).cast("long").alias("start"), col("n_bytes").alias("end")
        ),
        segments,
    )


@dataclass(frozen=True)
class _SuffixArrayShards:
    """Suffix array shards stored in a shared folder. Each shard id is unique to the task attempt that built it."""

    folder: str
    window: int
    shard_bytes: int

    def repeats(self, segments: DataFrame, work: Workspace) -> DataFrame:
        """Return the byte spans of all windows that occur more than once in `segments`."""
        spark = segments.sparkSession
        n_bytes = segments.agg(F.sum(length("text"))).first()[0] or 0
        n_tasks = task_count(spark, n_bytes, _SHARDS_PER_TASK * self.shard_bytes)
        sort_cols = ["locality", "doc_id", "start"]
        partitioned = segments.repartitionByRange(
            n_tasks, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        shard_results = work.table(
            partitioned.mapInArrow(self._build, f"shard long, {_SPAN_SCHEMA}")
        )

        sharding = Sharding.for_records(spark, n_bytes)
        shards = (
            shard_results.filter(col("doc_id").isNull())
            .select("shard")
            .repartition(n_tasks)
        )
        postings = shards.mapInArrow(
            lambda rows: self._announce(rows, sharding), _WINDOW_POSTINGS.schema
        )
        lookups = _WINDOW_POSTINGS.by_shard(
            postings, sharding, _route_shard_lookups, _SHARD_LOOKUPS.schema
        )
        requests = _group_by_shard(lookups, n_tasks).applyInArrow(
            lambda blocks: self._requests(blocks), _REQUEST_SCHEMA
        )
        cross_shard = _group_by_shard(requests, n_tasks).applyInArrow(
            lambda group: self._search(group), _SPAN_SCHEMA
        )
        return (
            shard_results.filter(col("doc_id").isNotNull())
            .drop("shard")
            .union(cross_shard)
        )

    def _path(self, shard_id: int) -> str:
        return posixpath.join(self.folder, f"{shard_id}.arrow")

    def _build(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build and save each shard, yielding a row with only its id followed by its local duplicate spans."""
        first_id = TaskContext.get().taskAttemptId() << _SHARD_NUMBER_BITS
        for shard_id, segments in enumerate(self._filled(batches), first_id):
            shard, repeated = self._indexed(segments)
            save_arrays(self._path(shard_id), shard)
            starts, lengths = runs(repeated - np.arange(len(repeated)))
            doc_ids, doc_offsets = _map_to_doc_offsets(shard, repeated[starts])
            columns = {
                "doc_id": doc_ids,
                "start": doc_offsets,
                "end": doc_offsets + lengths + self.window - 1,
            }
            yield pa.record_batch(
                {"shard": [shard_id]} | dict.fromkeys(columns, pa.nulls(1, pa.int64()))
            )
            yield pa.record_batch({"shard": np.full(len(doc_ids), shard_id)} | columns)

    def _filled(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        buffer, n_bytes = [], 0
        for segment in (row for batch in batches for row in batch.to_pylist()):
            if n_bytes + len(segment["text"]) > self.shard_bytes:
                yield buffer
                buffer, n_bytes = [], 0
            buffer.append(segment)
            n_bytes += len(segment["text"])
        if buffer:
            yield buffer

    def _indexed(self, segments: list[dict]) -> tuple[Columns, np.ndarray]:
        """Return a shard's index arrays and the sorted positions of its duplicate windows.

        `order` keeps one suffix per distinct window that fits inside a segment; `alone` flags those that occur once.
        """
        text = np.frombuffer(
            b"".join(segment["text"] for segment in segments), np.uint8
        )
        offsets = lengths_to_offsets([len(segment["text"]) for segment in segments])
        order = build_suffix_array(text, self.window)
        window_ids = np.cumsum(build_lcp_array(text, order, self.window) < self.window)
        in_segment = np.zeros(len(text), bool)
        in_segment[spans(offsets[:-1], np.diff(offsets) - self.window + 1)] = True
        order, window_ids = order[in_segment[order]], window_ids[in_segment[order]]
        starts, sizes = runs(window_ids)
        shard = {
            "text": text,
            "order": order[starts],
            "alone": np.packbits(sizes == 1),
            "offsets": offsets,
        }
        shard |= {
            name: np.array([segment[name] for segment in segments])
            for name in ("doc_id", "start")
        }
        return shard, np.sort(order[np.repeat(sizes > 1, sizes)])

    def _announce(
        self, batches: Iterator[pa.RecordBatch], sharding: Sharding
    ) -> Iterator[pa.RecordBatch]:
        """Emit a posting per distinct window, using one hash as its fingerprint and another as its partition key."""
        fingerprint = repeat_screen.RollingHash(self.window)
        routing_hash = repeat_screen.RollingHash(self.window, _ROUTING_HASH_BASE)
        for shard_id in iter_column_values(batches, "shard"):
            shard = load_arrays(self._path(shard_id))
            order = shard["order"]
            is_unique = np.unpackbits(shard["alone"], count=len(order))
            yield _WINDOW_POSTINGS.pack(
                sharding.of(routing_hash(shard["text"])[order]),
                window_hash=fingerprint(shard["text"])[order],
                home=np.full(len(order), shard_id),
                position=np.where(is_unique, order + 1, 0),
            )

    def _requests(self, blocks: pa.Table) -> pa.Table:
        """Merge a shard's consecutive window lookups into text ranges to search for in other shards."""
        shard = load_arrays(self._path(blocks["shard"][0].as_py()))
        lookups = _SHARD_LOOKUPS.unpack(blocks.to_batches())
        order = np.argsort(lookups["position"])
        positions = lookups["position"][order].astype(np.int64)
        targets = lookups["target"][order]
        starts, lengths = runs(positions - np.arange(len(positions)), targets)
        doc_ids, doc_offsets = _map_to_doc_offsets(shard, positions[starts])
        texts = [
            shard["text"][pos : pos + n + self.window - 1].tobytes()
            for pos, n in zip(positions[starts], lengths)
        ]
        return pa.table(
            {
                "shard": targets[starts],
                "doc_id": doc_ids,
                "start": doc_offsets,
                "text": texts,
            }
        )

    def _search(self, requests: pa.Table) -> pa.Table:
        """Return the spans of the requested windows that exist in this shard."""
        shard = load_arrays(self._path(requests["shard"][0].as_py()))
        texts = requests["text"].to_pylist()
        queries = {name: requests[name].to_numpy() for name in ("doc_id", "start")}
        queries["offsets"] = lengths_to_offsets([len(text) for text in texts])
        windows = get_sliding_windows(
            np.frombuffer(b"".join(texts), np.uint8), self.window
        )
        positions = spans(
            queries["offsets"][:-1], np.diff(queries["offsets"]) - self.window + 1
        )

        def is_in_shard(window_starts: np.ndarray) -> np.ndarray:
            parts = np.array_split(
                window_starts, 1 + len(window_starts) * self.window // _QUERY_BYTES
            )
            return np.concatenate(
                [
                    contains(shard["text"], shard["order"], windows[part])
                    for part in parts
                ]
            )

        # Probe the windows that tile each request first. The rest only need checking if a probe misses.
        query_idx = np.searchsorted(queries["offsets"], positions, side="right") - 1
        is_last = positions + self.window == queries["offsets"][query_idx + 1]
        is_probe = is_last | (
            (positions - queries["offsets"][query_idx]) % self.window == 0
        )
        needs_check = np.isin(
            query_idx, query_idx[is_probe][~is_in_shard(positions[is_probe])]
        )
        found = ~needs_check
        found[needs_check] = is_in_shard(positions[needs_check])
        starts, lengths = runs(
            positions[found] - np.arange(found.sum()), query_idx[found]
        )
        doc_ids, doc_offsets = _map_to_doc_offsets(queries, positions[found][starts])
        return pa.table(
            {
                "doc_id": doc_ids,
                "start": doc_offsets,
                "end": doc_offsets + lengths + self.window - 1,
            }
        )


def _group_by_shard(df: DataFrame, n_tasks: int) -> GroupedData:
    """Group rows by shard, partitioning by the task that built each shard to preserve the load balance."""
    task = (shiftright("shard", _SHARD_NUMBER_BITS) % n_tasks).cast("int")
    return (
        df.withColumn("task", task)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "shard")
    )


def _route_shard_lookups(announced: Columns) -> pa.RecordBatch:
    """Route each window that is unique in its shard to the next shard with the same hash, to avoid hot shards."""
    order = argsort_hashes(announced["window_hash"])
    _, sizes = runs(announced["window_hash"][order])
    order = order[np.repeat(sizes > 1, sizes)]
    order = order[
        np.lexsort((announced["home"][order], announced["window_hash"][order]))
    ]
    shards = announced["home"][order]
    positions = announced["position"][order]
    starts, sizes = runs(announced["window_hash"][order])
    next_idx = np.arange(1, len(order) + 1)
    next_idx[starts + sizes - 1] = starts
    is_unique = positions > 0
    return _SHARD_LOOKUPS.pack(
        shards[is_unique],
        position=positions[is_unique] - 1,
        target=shards[next_idx][is_unique],
    )


def _map_to_doc_offsets(
    segments: Columns, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map positions in the concatenated segments to document ids and offsets within those documents."""
    idx = np.searchsorted(segments["offsets"], positions, side="right") - 1
    return (
        segments["doc_id"][idx],
        segments["start"][idx] + positions - segments["offsets"][idx],
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for chunk in chunks(batches):
        texts, removed, kept = chunk["text"].to_pylist(), [], []
        for text, doc_spans in zip(texts, chunk["spans"]):
            starts, ends = [], []
            if doc_spans.is_valid:
                starts, ends = (
                    arr.tolist()
                    for arr in merge_intervals(
                        *map(np.asarray, doc_spans.values.flatten())
                    )
                )
            removed.append(list(zip(starts, ends)))
            kept.append(
                b"".join(
                    text[lo:hi] for lo, hi in zip([0, *ends], [*starts, len(text)])
                )
            )
        sizes = [len(text) for text in texts]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": sizes,
                "removed": pa.array(removed, span_type),
                "kept": kept,
            }
        )
