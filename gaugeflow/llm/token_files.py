"""Store a tokenised corpus as flat files that a training job can memory-map.

A folder contains `index.json` and three little-endian files per part:

- `NAME.tokens`: the concatenated token ids of its documents, as unsigned integers of the index's `dtype`;
- `NAME.offsets`: unsigned 64-bit token offsets into that file, one for each document's start and one for the end;
- `NAME.documents`: the signed 64-bit document ids.

The index lists the parts in order. A part's `base` is the number of tokens in the preceding parts, so the parts form
one logical array sorted by document id, even though each task only sees its own part.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit

from gaugeflow.files import Location
from gaugeflow.llm.arrays import lengths_to_offsets, runs
from gaugeflow.llm.blocks import compute_range_bounds, task_count
from gaugeflow.llm.texts import select_id_and_bytes
from gaugeflow.llm.tokenizing import Encoding, to_binary_array
from gaugeflow.llm.workspace import create_file, memory_map_file, iter_column_values

_INDEX_FILE = "index.json"
_SUFFIXES = (".tokens", ".offsets", ".documents")
_NULL_ID_SENTINEL = -(2**63)
_TOKENS_PER_BATCH = 1 << 21


def write_token_files(
    docs: DataFrame, folder: str, encoding: Encoding, part_bytes: int = 128 << 20
) -> None:
    """Tokenise `docs` and write the token ids to a new shared `folder`, in parts of about `part_bytes` of text.

    Null or blank text produces only the end-of-document id. Duplicate rows are kept, and rows with a null id sort
    first. The index is written last and lists only files from successful task attempts, so losing an executor cannot
    corrupt the output.
    """
    spark = docs.sparkSession
    location = Location(spark, folder)
    if (location / _INDEX_FILE).exists():
        raise FileExistsError(folder)
    folder = location.qualified()
    texts = select_id_and_bytes(docs).withColumn(
        "doc_id", coalesce("doc_id", lit(_NULL_ID_SENTINEL))
    )
    n_parts = task_count(
        spark, texts.agg(F.sum(length("text") + 1)).first()[0] or 0, part_bytes
    )
    range_bounds = np.array(
        compute_range_bounds(texts, col("doc_id"), n_parts), np.int64
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in encoding.encoded(batches):
            part_ids = np.searchsorted(range_bounds, doc_ids.to_numpy()).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "part": part_ids,
                    "doc_id": doc_ids,
                    "ids": to_binary_array(token_ids, offsets),
                }
            )

    itemsize = np.dtype(encoding.dtype).itemsize
    encoded_df = texts.mapInArrow(encode_batches, "part int, doc_id long, ids binary")
    sorted_df = encoded_df.repartitionById(n_parts, "part").sortWithinPartitions(
        "doc_id", "ids"
    )
    schema = "part long, name string, n_documents long, n_tokens long"
    parts = sorted(
        sorted_df.mapInArrow(
            lambda batches: _write_part(batches, folder, itemsize), schema
        ).collect()
    )
    base_offsets = lengths_to_offsets([part["n_tokens"] for part in parts]).tolist()
    entries = [
        part.asDict() | {"base": base} for part, base in zip(parts, base_offsets)
    ]
    (location / _INDEX_FILE).write_json(
        {"dtype": encoding.dtype, "n_tokens": base_offsets[-1], "parts": entries}
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens`, and `ids` as little-endian uint32."""
    location = Location(spark, folder)
    index, folder = (location / _INDEX_FILE).read_json(), location.qualified()

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (
            index["parts"][part_index]
            for part_index in iter_column_values(batches, "id")
        ):
            tokens, offsets, doc_ids = (
                np.frombuffer(
                    memory_map_file(posixpath.join(folder, part["name"] + suffix)),
                    dtype,
                )
                for suffix, dtype in zip(_SUFFIXES, (index["dtype"], "<i8", "<i8"))
            )
            for start, n_docs in zip(*runs(offsets[:-1] // _TOKENS_PER_BATCH)):
                bounds = offsets[start : start + n_docs + 1]
                batch_doc_ids = doc_ids[start : start + n_docs]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            batch_doc_ids, mask=batch_doc_ids == _NULL_ID_SENTINEL
                        ),
                        "start": part["base"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(
                            tokens[bounds[0] : bounds[-1]].astype("<u4"),
                            bounds - bounds[0],
                        ),
                    }
                )

    n_parts = len(index["parts"])
    part_indices = spark.range(0, n_parts, numPartitions=max(n_parts, 1))
    return part_indices.mapInArrow(
        read_parts, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_part(
    batches: Iterator[pa.RecordBatch], folder: str, itemsize: int
) -> Iterator[pa.RecordBatch]:
    batch = next(batches, None)
    if batch is None:
        return
    part_id = batch["part"][0].as_py()
    n_documents = 0
    n_tokens = 0
    name = f"part-{part_id:06d}-{uuid.uuid4().hex[:12]}"
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(create_file(posixpath.join(folder, name + suffix)))
            for suffix in _SUFFIXES
        )
        offsets_file.write(np.zeros(1, "<u8"))
        while batch is not None:
            encoded_docs = batch["ids"].to_pylist()
            end_offsets = n_tokens + np.cumsum(
                [len(doc) // itemsize for doc in encoded_docs]
            )
            tokens_file.write(b"".join(encoded_docs))
            offsets_file.write(end_offsets.astype("<u8"))
            doc_ids_file.write(batch["doc_id"].to_numpy().astype("<i8"))
            n_documents, n_tokens, batch = (
                n_documents + len(encoded_docs),
                int(end_offsets[-1]),
                next(batches, None),
            )
    yield pa.record_batch(
        {
            "part": [part_id],
            "name": [name],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )
