"""Filter out documents whose character or common-word distributions diverge from every language in the corpus."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    median,
    octet_length,
    row_number,
)

from gaugeflow.llm.arrays import chain, distinct, examples, find_in_sorted, runs, spans
from gaugeflow.llm.blocks import BlockLayout, Columns, Sharding
from gaugeflow.llm.text_statistics import (
    BLANK,
    CHARACTER_CLASSES,
    DIGIT,
    SYMBOL,
    count_character_classes,
    count_lines,
    repeated_words,
)
from gaugeflow.llm.texts import Words, chunks, apply_text_udf, encode_text_column

_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, nearest_lang string, character_distance double, word_distance double"
)
_WORD_COUNT_LAYOUT = BlockLayout(word="u8", language="u2", n="u4")
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_TOTAL_WORDS_KEY = 0
_BYTES_PER_WORD_COUNT = 16


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, maximum Jensen-Shannon distances, and the minimum text lengths for the distance checks.

    Short texts deviate from any distribution due to sampling noise, so the squared distance may exceed the squared
    limit by the slack divided by the character or word count. The first `free_digits` digits of a text are ignored,
    since a single key or telephone number would dominate a short text.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.13
    min_characters_compared: int = 200
    character_slack: float = 10.0
    free_digits: int = 64
    max_word_distance: float = 0.21
    min_words_compared: int = 40
    word_slack: float = 5.0

    def limits(
        self, n_characters: np.ndarray, n_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            _distance_threshold(
                self.max_character_distance,
                self.character_slack,
                self.min_characters_compared,
                n_characters,
            ),
            _distance_threshold(
                self.max_word_distance,
                self.word_slack,
                self.min_words_compared,
                n_words,
            ),
        )


@dataclass(frozen=True)
class LanguageReference:
    """A language's character class and common-word distributions. The last word bin covers all other words."""

    lang: str
    class_shares: np.ndarray
    word_hashes: np.ndarray
    word_shares: np.ndarray


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the base-2 distance from each row of `counts` to `expected`: 0 if identical, 1 if disjoint."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    mixture = np.maximum((observed + expected) / 2, np.finfo(float).tiny)
    kl_terms = (
        probs * np.log2(np.where(probs > 0, probs / mixture, 1))
        for probs in (observed, expected)
    )
    return np.sqrt(np.maximum(sum(kl_terms).sum(axis=1) / 2, 0))


def fit_references(
    docs: DataFrame,
    n_common_words: int = 16,
    min_documents: int = 5,
    max_languages: int = 1000,
) -> list[LanguageReference]:
    """Fit a reference for each `lang` with at least `min_documents` non-empty documents, using all of them.

    Null is treated as a regular language. Character class frequencies are medians across documents, so they are robust
    to a minority of low-quality ones. Raises `ValueError` if more than `max_languages` qualify, because every task
    holds all references in memory.
    """
    labelled = docs.filter(length("text") > 0).select(
        coalesce("lang", lit("")).alias("lang"), "text"
    )

    def compute_class_shares(texts: list[bytes]) -> Columns:
        counts = count_character_classes(texts)
        # Round to thousandths so the exact median only holds about a thousand distinct values per class in memory.
        return dict(
            zip(
                CHARACTER_CLASSES,
                (1000 * counts / counts.sum(axis=1, keepdims=True)).round().T,
            )
        )

    shares = apply_text_udf(
        compute_class_shares, ", ".join(f"{name} double" for name in CHARACTER_CLASSES)
    )
    doc_stats = labelled.select(
        "lang", octet_length("text").alias("n_bytes"), shares.alias("shares")
    )
    medians = array(*(median(col("shares")[name]) for name in CHARACTER_CLASSES)).alias(
        "medians"
    )
    languages = doc_stats.groupBy("lang").agg(
        medians, F.sum("n_bytes").alias("n_bytes"), count("*").alias("n")
    )
    languages = (
        languages.filter(col("n") >= min_documents)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    if not languages:
        return []
    n_bytes = sum(row["n_bytes"] for row in languages)
    sharding = Sharding.for_records(docs.sparkSession, n_bytes // _BYTES_PER_WORD_COUNT)
    top_words = _count_common_words(
        labelled, [row["lang"] for row in languages], n_common_words, sharding
    )
    return [
        _build_reference(row["lang"], np.array(row["medians"]), counts)
        for row, counts in zip(languages, top_words)
    ]


def evaluate_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return `doc_id`, counts, distances and the quality verdict for every input row, regardless of its id.

    `base_failed` flags texts with too few words (including null and blank texts) or too many words in repeated
    trigrams. `kept` also requires both distances from a single language to be within the limits. The document's `lang`
    is ignored, and ties go to the first reference. Without references, only the base rules apply and distances are 0.
    """
    return docs.select(
        "doc_id", _verdict_column(references, rules).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Filter to the rows that `evaluate_quality` marks as `kept`. Preserves all columns and requires no shuffle."""
    return docs.filter(_verdict_column(references, rules)["kept"])


def _normalize_and_tokenize(texts: list[bytes]) -> Words:
    return Words([text.translate(_NORMALIZATION_TABLE) for text in texts])


def _build_reference(
    lang: str, class_medians: np.ndarray, word_counts: dict[int, int]
) -> LanguageReference:
    n_words = word_counts.pop(_TOTAL_WORDS_KEY, 0)
    hashes = sorted(word_counts)
    counts = np.array(
        [*map(word_counts.get, hashes), max(n_words - sum(word_counts.values()), 1)]
    )
    class_shares = (class_medians + 1e-6) / (class_medians + 1e-6).sum()
    return LanguageReference(
        lang, class_shares, np.array(hashes, np.uint64), counts / counts.sum()
    )


def _count_common_words(
    labelled: DataFrame, languages: list[str], top_k: int, sharding: Sharding
) -> list[dict[int, int]]:
    """Return exact counts of each language's `top_k` words by hash, with its total under `_TOTAL_WORDS_KEY`."""

    def sum_counts(
        word: np.ndarray, language: np.ndarray, n: np.ndarray
    ) -> tuple[np.ndarray, Columns]:
        keys, inverse = distinct(chain(word, language.astype(np.uint64)))
        unique_idx = examples(inverse, len(keys))
        return keys, {
            "word": word[unique_idx],
            "language": language[unique_idx],
            "n": np.bincount(inverse, n),
        }

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = _normalize_and_tokenize(chunk["text"].to_pylist())
            language = chunk["language"].to_numpy()
            keys, sums = sum_counts(
                np.append(
                    words.hashes(), np.full(len(chunk), _TOTAL_WORDS_KEY, np.uint64)
                ),
                np.append(np.repeat(language, words.counts), language),
                np.append(np.ones(len(words.starts)), words.counts),
            )
            yield _WORD_COUNT_LAYOUT.pack(sharding.of(keys), **sums)

    def select_top_words(records: Columns) -> pa.RecordBatch:
        sums = {
            name: column.astype(np.int64)
            for name, column in sum_counts(**records)[1].items()
        }
        order = np.lexsort((sums["word"], -sums["n"], sums["language"]))
        starts, lengths = runs(sums["language"][order])
        return pa.record_batch(sums).take(
            order[spans(starts, np.minimum(lengths, top_k + 1))]
        )

    language_idx = (
        (array_position(lit(languages), col("lang")) - 1)
        .cast("short")
        .alias("language")
    )
    texts = labelled.select(language_idx, encode_text_column()).filter("language >= 0")
    counts = texts.mapInArrow(count_words, _WORD_COUNT_LAYOUT.schema)
    shard_top_words = _WORD_COUNT_LAYOUT.by_shard(
        counts, sharding, select_top_words, "word long, language long, n long"
    )
    rank = row_number().over(Window.partitionBy("language").orderBy(desc("n"), "word"))
    counts_by_language: list[dict[int, int]] = [{} for _ in languages]
    for row in (
        shard_top_words.withColumn("rank", rank)
        .filter(col("rank") <= top_k + 1)
        .collect()
    ):
        counts_by_language[row["language"]][row["word"] % 2**64] = row["n"]
    return counts_by_language


def _verdict_column(references: list[LanguageReference], rules: QualityRules) -> Column:
    def evaluate_batch(texts: list[bytes]) -> dict[str, object]:
        words = Words(texts)
        class_counts = count_character_classes(texts)
        n_repeat_words = repeated_words(words)
        failed = (words.counts < rules.min_words) | (
            100 * n_repeat_words > rules.max_repeat_percent * words.counts
        )
        diverges, distances = _divergence(texts, class_counts, references, rules)
        return {
            "n_words": words.counts,
            "word_chars": class_counts.sum(axis=1) - class_counts[:, BLANK],
            "n_symbols": class_counts[:, SYMBOL],
            "n_dup_lines": count_lines(texts)[1],
            "n_repeat_words": n_repeat_words,
            "base_failed": failed,
            "kept": ~failed & ~diverges,
        } | distances

    return apply_text_udf(evaluate_batch, _VERDICT_SCHEMA)


def _divergence(
    texts: list[bytes],
    class_counts: np.ndarray,
    references: list[LanguageReference],
    rules: QualityRules,
) -> tuple[np.ndarray, dict[str, object]]:
    """Return whether each text diverges from every language, plus its best-matching language and distances to it."""
    words = _normalize_and_tokenize(texts)
    vocabulary, word_ids = distinct(words.hashes())
    doc_idx = words.owners()
    class_counts = class_counts.copy()
    class_counts[:, DIGIT] = np.maximum(class_counts[:, DIGIT] - rules.free_digits, 0)
    character_limit, word_limit = rules.limits(class_counts.sum(axis=1), words.counts)

    best_cost = np.full(len(texts), np.inf)
    nearest = np.full(len(texts), None)
    distances = np.zeros((2, len(texts)))
    for reference in references:
        n_bins = len(reference.word_shares)
        bins = np.full(len(vocabulary), n_bins - 1)
        vocab_idx = find_in_sorted(vocabulary, reference.word_hashes)
        bins[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        histograms = np.bincount(
            doc_idx * n_bins + bins[word_ids], minlength=len(texts) * n_bins
        )
        character_distance = jensen_shannon_distance(
            class_counts, reference.class_shares
        )
        word_distance = jensen_shannon_distance(
            histograms.reshape(-1, n_bins), reference.word_shares
        )
        cost = np.maximum(
            character_distance / character_limit, word_distance / word_limit
        )
        # Among languages within both limits, prefer the one with the smallest word distance.
        cost = np.where(cost > 1, cost, word_distance)
        is_better = cost < best_cost
        best_cost[is_better], nearest[is_better] = cost[is_better], reference.lang
        distances[:, is_better] = (
            character_distance[is_better],
            word_distance[is_better],
        )
    columns = {
        "nearest_lang": pa.array(nearest, pa.string()),
        "character_distance": distances[0],
    }
    return (best_cost > 1) & bool(references), columns | {"word_distance": distances[1]}


def _distance_threshold(
    max_distance: float, slack: float, min_length: int, lengths: np.ndarray
) -> np.ndarray:
    return np.where(
        lengths < min_length,
        np.inf,
        np.sqrt(max_distance**2 + slack / np.maximum(lengths, 1)),
    )
