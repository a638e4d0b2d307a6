"""Tokenise texts with a `tokenizers` file, caching token ids so each distinct word is encoded once per worker."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gaugeflow.llm.arrays import (
    find_in_sorted,
    argsort_hashes,
    lengths_to_offsets,
    spans,
)
from gaugeflow.llm.texts import chunks, hash_spans

_MAX_KNOWN_ID_BYTES = 20 << 20
_WORDS_PER_CALL = 500
_TRAILING_MARKS = "!#$%&*,.:;?"
_PROBE_WORDS = (
    "The",
    "it",
    "'s",
    "3",
    "14",
    "?",
    "!",
    "é",
    "NEW",
    "York,",
    "x.!",
    "it's.",
    "",
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoding:
    """A tokenizer and its end-of-document id. `dtype` is uint16 if all token ids fit, and uint32 otherwise."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int) -> None:
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
        self.end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encoded(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the document ids, flat token ids and document offsets of each chunk of rows. Runs inside a task."""
        # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves the word cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = _Encoder(worker_state["definition"], self.dtype)
        for chunk in chunks(batches):
            ids, offsets = worker_state["encoder"].encode(
                chunk["text"].view(pa.string())
            )
            yield chunk["doc_id"], np.insert(
                ids, offsets[1:], self.end_id
            ), offsets + np.arange(len(offsets))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary array with one element per span of `values`, without copying the data."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class _Encoder:
    """Encodes word by word if a probe shows that the tokenizer ignores whitespace and case, otherwise text by text.

    The cache has two levels: one keyed by raw word, backed by a smaller one keyed by its `_normalize_words` form.
    """

    def __init__(self, definition: str, dtype: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._dtype = dtype
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

        pieces = " ".join(_normalize_words(pa.array(_PROBE_WORDS)).to_pylist()).split()
        per_word_ids = [token_id for piece in pieces for token_id in self._ids(piece)]
        self._encode = self._each_alone
        if all(
            self._ids(separator.join(_PROBE_WORDS)) == per_word_ids
            for separator in (*" \t\n\v\f\r", " \n ")
        ):
            normalized_cache = _WordTokenCache(self._new_words, dtype)
            self._encode = _WordTokenCache(
                lambda words: normalized_cache(_normalize_words(words)), dtype
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self._encode(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _each_alone(self, texts: pa.Array) -> pa.ListArray:
        ids = [np.array(self._ids(text), self._dtype) for text in texts.to_pylist()]
        return pa.array(ids, _get_id_list_type(self._dtype))

    def _new_words(self, words: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_words = words.filter(is_alpha)
        batch_starts = range(0, len(alpha_words), _WORDS_PER_CALL)
        encoded_batches = (
            self._together(alpha_words[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        )
        ids = pa.concat_arrays(
            [self._each_alone(words.filter(~is_alpha)), *encoded_batches]
        )
        return ids.take(np.argsort(np.argsort(is_alpha, kind="stable"), kind="stable"))

    def _together(self, words: pa.Array) -> pa.ListArray:
        """Encode `words` in one call and split at end-of-word tokens. Encode them separately if the counts differ."""
        ids = np.array(self._ids(" ".join(words.to_pylist())), self._dtype)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            pa.ListArray.from_arrays(np.append(0, ends), ids)
            if len(ends) == len(words)
            else self._each_alone(words)
        )


class _WordTokenCache:
    """Encodes texts from cached per-word token ids, calling `encode_words` only for cache misses."""

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.ListArray], dtype: str
    ) -> None:
        self._learn = encode_words
        self._hashes = np.empty(0, np.uint64)
        self._numbers = np.empty(0, np.int32)
        self._ids = pa.array([], _get_id_list_type(dtype))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        self._make_room()
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = pc.dictionary_encode(words.values)
        slots = self._numbers_of(dict_encoded.dictionary)
        ids = self._ids.take(slots).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache slot of each of the distinct `words`, encoding and inserting any that are missing."""
        data, offsets = _get_padded_bytes_and_offsets(words)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
        order = argsort_hashes(hashes)
        pos = find_in_sorted(self._hashes, hashes[order])
        misses = order[pos < 0]
        slots = np.empty(len(words), np.int32)
        slots[order[pos >= 0]], slots[misses] = self._numbers[pos[pos >= 0]], len(
            self._ids
        ) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, self._learn(words.take(misses))])
        insert_positions = np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[misses])
        self._numbers = np.insert(self._numbers, insert_positions, slots[misses])
        return slots

    def _make_room(self) -> None:
        while self._ids.nbytes > _MAX_KNOWN_ID_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            self._ids = self._ids[: len(self._ids) // 2]
            is_retained = self._numbers < len(self._ids)
            self._hashes, self._numbers = (
                self._hashes[is_retained],
                self._numbers[is_retained],
            )


def _get_padded_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of `strings` padded with eight zero bytes, and the string offsets into it."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data.to_pybytes() + bytes(8), np.uint8), offsets.astype(
        np.int64
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Separate trailing punctuation from alphabetic words and lowercase the ASCII ones. Other words are unchanged."""
    stems = pc.ascii_rtrim(words, _TRAILING_MARKS)
    data, offsets = _get_padded_bytes_and_offsets(words)
    n_punct = np.diff(offsets) - pc.binary_length(stems).to_numpy()
    punct = to_binary_array(
        data[spans(offsets[1:] - n_punct, n_punct)], lengths_to_offsets(n_punct)
    ).view(pa.string())
    lowercased = pc.if_else(pc.string_is_ascii(stems), pc.ascii_lower(stems), stems)
    normalized = pc.binary_join_element_wise(lowercased, punct, " ")
    # Outside Latin-1, normalising a letter may add a combining mark, which would merge with the trailing punctuation.
    last_byte_pos = offsets[1:] - n_punct - 1
    ends_in_latin_1 = (data[last_byte_pos] < 0x80) | (data[last_byte_pos - 1] == 0xC3)
    return pc.if_else(
        pc.and_(pc.utf8_is_alpha(stems), ends_in_latin_1), normalized, words
    )


def _get_id_list_type(dtype: str) -> pa.DataType:
    return pa.list_(pa.from_numpy_dtype(dtype))
