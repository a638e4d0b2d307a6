"""Text processing for Spark tasks: size-bounded chunking, word tokenization and hashing."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from gaugeflow.llm.arrays import (
    chain,
    hash_in_slices,
    mix64,
    read_uint64_at,
    lengths_to_offsets,
    release_memory,
    runs,
)
from gaugeflow.session import set_defaults

# Per-chunk aggregation benefits from large chunks; per-text processing is faster with small ones.
CHUNK_BYTES = 6 << 20
_SMALL_CHUNK_BYTES = 1 << 20

# Several off-heap copies of a batch exist during transfer to Python, so Spark's 64 MB default is too large.
_ARROW_TRANSFER_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "12000000"}

_LONG_WORD_BYTES = 48


def encode_text_column() -> Column:
    """Encode `text` as non-null UTF-8 bytes for Python. Caps the session's Arrow batch size unless already set."""
    set_defaults(SparkSession.active(), _ARROW_TRANSFER_SETTINGS)
    return coalesce("text", lit("")).cast("binary").alias("text")


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), encode_text_column())


def chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    release: bool = True,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices holding at most `chunk_bytes` of `text`, plus one additional text.

    If `release` is false, the worker keeps the memory for its next task, avoiding the cost of allocating new pages.
    """
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, length in zip(*runs(offsets // chunk_bytes)):
            yield batch.slice(start, length)
    if release:
        release_memory()


def apply_text_udf(
    func: Callable[[list[bytes]], dict],
    schema: str,
    chunk_bytes: int = _SMALL_CHUNK_BYTES,
    release: bool = True,
) -> Column:
    """Compute a struct column from `text`. `func` takes a chunk of texts and returns one column per field."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(
            (pa.record_batch({"text": texts}) for texts in batches),
            chunk_bytes,
            release,
        ):
            yield pa.record_batch(func(chunk["text"].to_pylist())).to_struct_array()

    # Mark the UDF as nondeterministic so that the optimizer does not re-evaluate it for a filter on its result.
    return arrow_udf(apply, schema).asNondeterministic()(encode_text_column())


class Words:
    """A batch of texts tokenized into words on ASCII whitespace.

    `data` holds the concatenated texts, each preceded by a newline, and `starts` and `ends` are byte offsets into it.
    The words of text `i` have indices from `offsets[i]` up to, but excluding, `offsets[i + 1]`.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self.data = np.frombuffer(b"\n".join([b"", *texts, b" " * 8]), np.uint8)
        is_whitespace = (self.data == 0x20) | (self.data - np.uint8(0x09) < 5)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_values)[self.offsets])

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. `data` must end with eight bytes of padding."""
    return hash_in_slices(partial(_hash_spans_impl, data), starts, lengths)


def _hash_spans_impl(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    hashes = chain(lengths.view(np.uint64), read_uint64_at(data, starts, lengths))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending] ^ read_uint64_at(data, starts[pending] + offset, remaining)
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] :][: lengths[span]])
    return hashes


def split_lowercase_words(texts: list[bytes]) -> Words:
    """Split the texts into words, lowercasing ASCII letters only."""
    return Words([text.lower() for text in texts])


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word. N-grams near the end wrap around, so callers must mask them."""
    ngram_hashes = word_hashes
    for shift in range(1, n):
        ngram_hashes = chain(ngram_hashes, np.roll(word_hashes, -shift))
    return ngram_hashes
