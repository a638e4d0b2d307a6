"""Pack tokenised documents into training sequences, splitting only documents that exceed the sequence capacity."""

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from gaugeflow.llm.arrays import spans
from gaugeflow.llm.blocks import task_count
from gaugeflow.llm.packing_plan import PackingPattern, plan_packing
from gaugeflow.llm.texts import select_id_and_bytes
from gaugeflow.llm.tokenizing import Encoding, to_binary_array
from gaugeflow.llm.workspace import stored

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_slots",
    "first_sequence",
    "first_offset",
    "per_sequence",
)
_MAX_BROADCAST_SLOTS = 500_000
_PIECES_PER_BUCKET = 1_000_000


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    capacity: int = 2048,
    n_groups: int = 256,
    small_fraction: float = 0.25,
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id`, `offset` and `ids`.

    Each document is encoded as its token ids plus the end token, so a null or blank document yields one piece of length
    1. Documents longer than `capacity` are split into full-length pieces and a remainder. `ids` holds integers of the
    encoding's `dtype`, while the checksum is computed over the same ids as little-endian 32-bit integers. Duplicate
    rows and rows with a null id are packed like any other row.

    A single plan is built for the whole corpus from the histogram of piece lengths; see `plan_packing`. Each piece is
    assigned a slot by its rank among pieces of the same length.
    """
    if capacity < 1 or n_groups < 1:
        raise ValueError("capacity and n_groups must be positive")
    pieces = stored(
        select_id_and_bytes(docs).mapInArrow(
            lambda batches: _split_into_pieces(batches, encoding, capacity),
            _PIECE_SCHEMA,
        )
    )
    length_counts = dict(pieces.groupBy("length").count().collect())
    slots = _build_slot_table(
        docs.sparkSession,
        plan_packing(length_counts, capacity, n_groups, small_fraction),
    )
    ranked = _rank_pieces(
        pieces,
        task_count(docs.sparkSession, sum(length_counts.values()), _PIECES_PER_BUCKET),
    )
    candidate_slots = ranked.join(slots, "length").withColumn(
        "slot", col("rank") - col("first_rank")
    )
    return candidate_slots.filter("0 <= slot AND slot < n_slots").select(
        *pieces.drop("ids").columns,
        expr("first_sequence + slot div per_sequence").alias("sequence_id"),
        expr("first_offset + slot % per_sequence * length").alias("offset"),
        "ids",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return the ordered `doc_ids` and `lengths` and the concatenated, unpadded `ids` for each `sequence_id`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(parts)
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        ids.alias("ids"),
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], encoding: Encoding, capacity: int
) -> Iterator[pa.RecordBatch]:
    for doc_ids, token_ids, offsets in encoding.encoded(batches):
        n_pieces = -(-np.diff(offsets) // capacity)
        doc_idx = np.repeat(np.arange(len(doc_ids)), n_pieces)
        piece_idx = spans(np.zeros_like(n_pieces), n_pieces)
        bounds = np.append(offsets[doc_idx] + piece_idx * capacity, len(token_ids))
        checksums = [
            zlib.crc32(piece.astype("<u4"))
            for piece in np.split(token_ids, bounds[1:-1])
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": np.diff(bounds),
                "ids_crc32": checksums,
                "ids": to_binary_array(token_ids, bounds),
            }
        )


def _rank_pieces(pieces: DataFrame, n_buckets: int) -> DataFrame:
    """Add a zero-based `rank` within each length. Uses hash buckets because lengths can be heavily skewed."""
    bucketed = pieces.withColumn(
        "bucket", pmod(xxhash64("doc_id", "piece", "ids_crc32"), lit(n_buckets))
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", n_preceding.alias("base"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    )
    return bucketed.join(bucket_offsets, ["length", "bucket"]).withColumn(
        "rank", col("base") + rank_in_bucket - 1
    )


def _build_slot_table(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Map each length's rank ranges to sequences and offsets. The table's size depends only on the capacity."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for n_sequences, contents in patterns:
        offset = 0
        for length, per_sequence in contents:
            rows.append(
                (
                    length,
                    next_rank[length],
                    n_sequences * per_sequence,
                    first_sequence,
                    offset,
                    per_sequence,
                )
            )
            next_rank[length] += n_sequences * per_sequence
            offset += per_sequence * length
        first_sequence += n_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    slots = spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
    return broadcast(slots) if len(rows) <= _MAX_BROADCAST_SLOTS else slots
