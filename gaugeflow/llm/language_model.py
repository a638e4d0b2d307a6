"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model is unpruned. Orders are counted from highest to lowest, with one corpus pass each. Lower orders need counts of
distinct higher-order n-grams, so each occurrence of an n-gram seen c times contributes 1/c. This makes every statistic
a sum that can be pre-aggregated per chunk before the shuffle, and avoids collecting all n-grams of a word or context in
a single task.

Each text is padded with `order - 1` start markers and one end marker. The end marker counts as a token.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from gaugeflow.files import Location
from gaugeflow.llm.arrays import (
    distinct,
    examples,
    mix64,
    lengths_to_offsets,
    runs,
    spans,
)
from gaugeflow.llm.blocks import Columns, Sharding
from gaugeflow.llm.hash_tables import ColumnSummary, HashTable, TableBuilder
from gaugeflow.llm.texts import (
    chunks,
    hash_ngrams,
    split_lowercase_words,
    apply_text_udf,
    encode_text_column,
)
from gaugeflow.scratch import create_scratch_dir

_START, _END = mix64(np.array([1, 2], np.uint64))
_METADATA_FILE = "model.json"
_CHUNK_BYTES = 4 << 20
_BYTES_PER_NGRAM = 8
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Lower-order tables store these columns in addition to `count`. `preceded` is the number of distinct words that precede
# the n-gram. The others describe the n-gram as a context: the total count of its continuations, and the number of
# continuations with a count of 1, 2 and 3+.
_CONTEXT_COLUMNS = ("total", "once", "twice", "often")
_LOWER_ORDER_COLUMNS = ("count", "preceded", *_CONTEXT_COLUMNS)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with an n-gram table and discounts (for counts of 1, 2 and 3+) per order, unigrams first."""

    tables: Sequence[HashTable]
    discounts: Sequence[Sequence[float]]
    n_tokens: int
    empty_context: dict[str, int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        location = Location(spark, folder)
        meta = (location / _METADATA_FILE).read_json()
        tables = [
            HashTable(**spec | {"folder": _ngram_folder(location, n)})
            for n, spec in enumerate(meta["tables"], 1)
        ]
        return cls(**meta | {"tables": tables})

    @property
    def vocabulary_size(self) -> int:
        return sum(self.empty_context[name] for name in _CONTEXT_COLUMNS[1:])

    def token_probabilities(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token count per text, the probability per token, and the training count per token.

        Out-of-vocabulary words are treated as one extra word, which gets only its share of the uniform base
        distribution.
        """
        tokens = _TokenBatch(texts, len(self.tables))
        probability, contexts, context_idx = (
            1 / (self.vocabulary_size + 1),
            self.empty_context,
            (),
        )
        for n, (table, discounts) in enumerate(zip(self.tables, self.discounts), 1):
            ngrams, ngram_idx = table.lookup(tokens.grams(n))
            count = _kneser_ney_count(ngrams)
            target_idx = ngram_idx[tokens.predicted]
            if n == 1:
                word_counts = ngrams["count"][target_idx]
            discounted = (
                count - np.array([0, *discounts])[np.minimum(count, 3).astype(np.int64)]
            )
            # An unseen context backs off to the lower-order probability with a weight of 1.
            backoff = sum(
                discount * contexts[name]
                for discount, name in zip(discounts, _CONTEXT_COLUMNS[1:])
            )
            backoff = np.where(contexts["total"] > 0, backoff, 1)
            total = np.maximum(contexts["total"], 1)
            probability = (
                discounted[target_idx] + backoff[context_idx] * probability
            ) / total[context_idx]
            contexts, context_idx = ngrams, ngram_idx[tokens.predicted - 1]
        return tokens.counts, probability, word_counts


def train_language_model(
    docs: DataFrame, folder: str | None = None, order: int = 3
) -> LanguageModel:
    """Count all n-grams in the ASCII-lowercased texts and save the model to a new `folder` on shared storage.

    Only `text` is read. A null or blank text contributes just an end marker, and rows are not deduplicated. A model
    trained on an empty table has an empty vocabulary and assigns probability 1 to every token.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = docs.sparkSession
    location = Location(spark, folder or create_scratch_dir(spark, "language-model"))
    texts = docs.select(encode_text_column())
    n_bytes = texts.agg(F.sum(length("text") + 1)).first()[0] or 0
    sharding = Sharding.for_records(spark, n_bytes // _BYTES_PER_NGRAM)
    tables, discounts = [], []
    for n in range(order, 0, -1):
        builder = TableBuilder(
            _ngram_folder(location, n),
            _LOWER_ORDER_COLUMNS if tables else ["count"],
            sharding,
        )
        table, summaries = _count(
            texts, builder, n, order, tables[0] if tables else None
        )
        stats = _kneser_ney_count(summaries)
        tables.insert(0, table)
        discounts.insert(0, _estimate_discounts(stats.tally))
    empty_context = dict(
        zip(_CONTEXT_COLUMNS, (stats.total, *stats.tally[:2], sum(stats.tally[2:])))
    )
    model = LanguageModel(tables, discounts, summaries["count"].total, empty_context)
    (location / _METADATA_FILE).write_json(asdict(model))
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `unigram_score`, `score` and `perplexity` per row, regardless of id.

    `score` is the text's log10 probability, and `unigram_score` is the equivalent under a unigram model with add-0.5
    smoothing. `n_known` counts tokens seen in training. A null or blank text has one token, the end marker. Scoring
    does not shuffle the texts.
    """

    def score_batch(texts: list[bytes]) -> Columns:
        n_tokens, probabilities, word_counts = model.token_probabilities(texts)
        start_offsets = lengths_to_offsets(n_tokens)[:-1]
        unigram_probs = (word_counts + 0.5) / (
            model.n_tokens + 0.5 * (model.vocabulary_size + 1)
        )
        return {
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(word_counts > 0, start_offsets, dtype=np.int64),
            "unigram_score": np.add.reduceat(np.log10(unigram_probs), start_offsets),
            "score": np.add.reduceat(np.log10(probabilities), start_offsets),
        }

    schema = "n_tokens long, n_known long, unigram_score double, score double"
    scores = apply_text_udf(score_batch, schema, _CHUNK_BYTES, release=False)
    scored = docs.select("doc_id", scores.alias("scores")).select("doc_id", "scores.*")
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


class _TokenBatch:
    """A batch of texts flattened into an array of word hashes and markers. `predicted` indexes all non-start tokens."""

    def __init__(self, texts: list[bytes], order: int) -> None:
        words = split_lowercase_words(texts)
        offsets = lengths_to_offsets(words.counts + order)
        self.counts = words.counts + 1
        self.predicted = spans(offsets[:-1] + order - 1, self.counts)
        self._hashes = np.full(offsets[-1], _START)
        self._hashes[spans(offsets[:-1] + order - 1, words.counts)] = words.hashes()
        self._hashes[offsets[1:] - 1] = _END

    def grams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position."""
        return np.roll(hash_ngrams(self._hashes, n), n - 1)


def _ngram_folder(model_dir: Location, n: int) -> str:
    return (model_dir / f"{n}-grams").qualified()


def _kneser_ney_count[Value](columns: dict[str, Value]) -> Value:
    return columns.get("preceded", columns["count"])


def _count(
    texts: DataFrame,
    builder: TableBuilder,
    n: int,
    order: int,
    higher_order_table: HashTable | None,
) -> tuple[HashTable, dict[str, ColumnSummary]]:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _CHUNK_BYTES, release=False):
            tokens = _TokenBatch(chunk["text"].to_pylist(), order)
            if higher_order_table:
                higher, higher_idx = higher_order_table.lookup(
                    tokens.grams(n + 1)[tokens.predicted]
                )
                hashes, ngram_idx = distinct(tokens.grams(n))
                yield builder.packed(
                    hashes,
                    _lower_order_sums(higher, higher_idx, tokens.predicted, ngram_idx),
                )
            else:
                hashes = np.sort(tokens.grams(n)[tokens.predicted])
                starts, counts = runs(hashes)
                yield builder.packed(hashes[starts], {"count": counts})

    return builder.write(texts.mapInArrow(count_ngrams, builder.schema))


def _lower_order_sums(
    higher: Columns,
    higher_idx: np.ndarray,
    predicted: np.ndarray,
    ngram_idx: np.ndarray,
) -> Columns:
    """Aggregate a chunk's higher-order n-grams by suffix (same position) and by context (previous position)."""
    chunk_counts = np.bincount(higher_idx)
    count = _kneser_ney_count(higher)
    weights = chunk_counts / higher["count"]
    positions = predicted[examples(higher_idx, len(chunk_counts))]
    suffixes = ngram_idx[positions]
    contexts = ngram_idx[positions - 1]
    n_grams = ngram_idx.max() + 1
    count_buckets = np.bincount(
        3 * contexts + np.minimum(count, 3).astype(np.int64) - 1, weights, 3 * n_grams
    )
    sums = (
        np.bincount(idx, values, n_grams)
        for idx, values in ((suffixes, chunk_counts), (suffixes, weights))
    )
    total = np.bincount(contexts, weights * count, n_grams)
    return dict(
        zip(_LOWER_ORDER_COLUMNS, (*sums, total, *count_buckets.reshape(-1, 3).T))
    )


def _estimate_discounts(counts_of_counts: list[int]) -> list[float]:
    """Estimate Chen and Goodman's discounts from counts-of-counts 1 to 4; use defaults if no valid estimate exists."""
    if all(counts_of_counts[:4]):
        base = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        discounts = [
            k - (k + 1) * base * counts_of_counts[k] / counts_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(_FALLBACK_DISCOUNTS)
