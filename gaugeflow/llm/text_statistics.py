"""Per-text statistics used by the quality rules and the quality ranker."""

import unicodedata

import numpy as np

from gaugeflow.llm.arrays import chain, distinct
from gaugeflow.llm.texts import Words, hash_ngrams

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "blank",
    "punctuation",
    "emphasis",
    "symbol",
    "other",
)
BLANK, DIGIT, SYMBOL = map(CHARACTER_CLASSES.index, ("blank", "digit", "symbol"))

_CLASS_BY_CHARACTERS = {" \t\n\v\f\r": "blank", "!?": "emphasis", "#*$%&|<>": "symbol"}
_CLASS_BY_UNICODE_CATEGORY = {
    "Lu": "capital",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
}
_REPEAT_WINDOW = 3


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    fallback = _CLASS_BY_UNICODE_CATEGORY.get(
        category
    ) or _CLASS_BY_UNICODE_CATEGORY.get(category[0], "other")
    return CHARACTER_CLASSES.index(
        next(
            (
                name
                for chars, name in _CLASS_BY_CHARACTERS.items()
                if character in chars
            ),
            fallback,
        )
    )


def count_character_classes(texts: list[bytes]) -> np.ndarray:
    """Count the code points in each of `CHARACTER_CLASSES` per text."""
    decoded = [text.decode(errors="replace") for text in texts]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    classes = np.bincount(codes)
    distinct_codes = np.flatnonzero(classes)
    classes[distinct_codes] = [
        _classify_character(chr(code)) for code in distinct_codes
    ]
    n_bins = len(texts) * len(CHARACTER_CLASSES)
    bins = np.repeat(
        np.arange(0, n_bins, len(CHARACTER_CLASSES)), [len(text) for text in decoded]
    )
    bins += classes[codes]
    return np.bincount(bins, minlength=n_bins).reshape(len(texts), -1)


def count_lines(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    n_lines, n_distinct = np.array(
        [(len(lines), len(set(lines))) for lines in non_blank_lines]
    ).T
    return n_lines, n_lines - n_distinct


def repeated_words(words: Words, window: int = _REPEAT_WINDOW) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram of `window` words repeated within that text."""
    text_ids = words.owners()
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + window <= words.offsets[text_ids + 1]
    )
    _, ngram_ids = distinct(
        chain(hash_ngrams(words.hashes(), window), text_ids.view(np.uint64))[starts]
    )
    starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(text_ids), bool)
    for shift in range(window):
        covered[starts + shift] = True
    return words.sum_per_text(covered)
