"""Detect benchmark contamination in documents using approximate string matching.

An item allowed k errors is split into k + 1 pieces, so by the pigeonhole principle one must match exactly. An
Aho-Corasick automaton finds all pieces in one pass over a text. By the same principle, some group of g adjacent pieces
has fewer than g errors, so hits are first filtered against their short groups in vectorized batches. The few remaining
candidates are verified against the full item. Both checks use Myers' bit-parallel edit distance (JACM 1999), and
neither produces false negatives.
"""

import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, size

from gaugeflow.llm.arrays import merge_intervals, lengths_to_offsets, spans
from gaugeflow.llm.texts import apply_text_udf
from gaugeflow.llm.workspace import stored

_MATCH_SCHEMA = "matches array<struct<item_id: long, distance: int, item_length: int>>"
_MATCH_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "distance": pa.int32(), "item_length": pa.int32()}
    )
)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

_PIECES_PER_GROUP = 4
_GROUP_BITS = 62
_GROUP_ALPHABET = 128
_HIT_BATCH_SIZE = 1 << 14

# Unicode character name prefixes for scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)

BenchmarkItem = tuple[int | None, str]


@dataclass(frozen=True)
class MatchSettings:
    """Fuzzy match settings. An item matches with up to `error_percent` of its characters inserted, deleted or replaced.

    Items shorter than `min_length` characters are weaker evidence of a leak. If `exact_short` is set they must match
    exactly on word boundaries; otherwise they are ignored. A task holds a block of items totalling about `block_length`
    characters; a larger benchmark requires one extra pass over the documents per additional block.
    """

    error_percent: int = 10
    min_length: int = 20
    block_length: int = 2_000_000
    exact_short: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 100 or self.min_length < 1:
            raise ValueError(
                "error_percent must be from 0 to 99, and min_length positive"
            )


def normalize_text(text: bytes) -> str:
    """Lowercase and trim the text, collapsing each run of ASCII punctuation and whitespace into one space."""
    return (
        b" ".join(text.translate(_PUNCTUATION_TO_SPACE).split())
        .decode(errors="replace")
        .lower()
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return `doc_id`, `item_id`, minimum edit `distance` and `item_length` for each document row and matching item.

    `items` has `item_id` and `text`. Both sides are compared after `normalize_text`. Null and blank texts never match,
    items are deduplicated, and duplicate or null document ids are passed through unchanged.
    """
    match_dfs = (
        docs.select("doc_id", _matches(block, settings).alias("matches"))
        for block in _blocks(items, settings)
    )
    return reduce(DataFrame.union, match_dfs).select("doc_id", inline("matches"))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns and without shuffling `docs`."""
    for block_index, block in enumerate(_blocks(items, settings)):
        docs = (stored(docs) if block_index else docs).filter(
            size(_matches(block, settings)) == 0
        )
    return docs


def edit_distances[Bits: (int, np.ndarray)](
    pattern_length: Bits, match_masks: Iterable[Bits]
) -> Iterator[Bits]:
    """Yield a pattern's minimum edit distance to a substring ending at each text position, using Myers' algorithm.

    Each mask marks the pattern positions that match the current text character. Pass arrays to vectorize many searches.
    """
    pattern_mask = (1 << pattern_length) - 1
    distance = pattern_length
    v_pos, v_neg = pattern_mask, 0
    for match_mask in match_masks:
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance = (
            distance
            + (h_pos >> (pattern_length - 1) & 1)
            - (h_neg >> (pattern_length - 1) & 1)
        )
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & pattern_mask
        v_neg = diag_zero & h_pos << 1 & pattern_mask
        yield distance


def _blocks(items: DataFrame, settings: MatchSettings) -> Iterator[list[BenchmarkItem]]:
    """Yield the eligible items, normalized, in size-bounded blocks. Always yields at least one block."""
    block, block_length = [], 0
    distinct_items = (
        items.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    for item_id, text in distinct_items.toLocalIterator():
        text = normalize_text(text.encode())
        if text and (settings.exact_short or len(text) >= settings.min_length):
            if block and block_length + len(text) > settings.block_length:
                yield block
                block, block_length = [], 0
            block.append((item_id, text))
            block_length += len(text)
    yield block


def _matches(block: list[BenchmarkItem], settings: MatchSettings) -> Column:
    cached_indexes: list[_ItemIndex | _ShortItemIndex] = []

    def search_batch(texts: list[bytes]) -> dict[str, pa.Array]:
        if not cached_indexes:
            long_items = [item for item in block if len(item[1]) >= settings.min_length]
            short_items = [item for item in block if len(item[1]) < settings.min_length]
            cached_indexes.extend(
                [
                    _ItemIndex(long_items, settings.error_percent),
                    _ShortItemIndex(short_items),
                ]
            )
        normalized_texts = [normalize_text(text) for text in texts]
        matches = [
            fuzzy + exact
            for fuzzy, exact in zip(
                *(index.search(normalized_texts) for index in cached_indexes)
            )
        ]
        return {"matches": pa.array(matches, _MATCH_TYPE)}

    return apply_text_udf(search_batch, _MATCH_SCHEMA)["matches"]


def _is_word_boundary(text: str, position: int) -> bool:
    """Return whether there is a word boundary before `position`. In scripts without spaces, every position is one."""

    def is_word_char(char: str) -> bool:
        return unicodedata.category(char)[0] in "LMN" and not unicodedata.name(
            char, ""
        ).startswith(_UNSPACED_SCRIPTS)

    return not (
        0 < position < len(text)
        and is_word_char(text[position - 1])
        and is_word_char(text[position])
    )


class _ShortItemIndex:
    """An index of short items that must match exactly, on word boundaries."""

    def __init__(self, items: list[BenchmarkItem]) -> None:
        self._ids = defaultdict(list)
        self._automaton = ahocorasick.Automaton()
        for item_id, text in items:
            self._ids[text].append(item_id)
            self._automaton.add_word(text, text)
        self._automaton.make_automaton()

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """Return the `(item_id, distance, item_length)` matches for each text."""
        return [
            [
                (item_id, 0, len(item))
                for item in self._found_in(text)
                for item_id in self._ids[item]
            ]
            for text in texts
        ]

    def _found_in(self, text: str) -> list[str]:
        hits = (
            ((last_index + 1, item) for last_index, item in self._automaton.iter(text))
            if self._ids
            else ()
        )
        return sorted(
            {
                item
                for end, item in hits
                if _is_word_boundary(text, end - len(item))
                and _is_word_boundary(text, end)
            }
        )


def _encode_chars(text: str) -> np.ndarray:
    """Map characters to a reduced alphabet. Collisions can only lower an edit distance."""
    return (
        np.frombuffer(text.encode("utf-32-le"), np.uint32) % _GROUP_ALPHABET
    ).astype(np.uint8)


class _ItemIndex:
    """An inverted index of item pieces. Each posting holds the piece's group and its offsets in the group and item."""

    def __init__(self, items: list[BenchmarkItem], error_percent: int) -> None:
        self._items = items
        self._budgets = [len(text) * error_percent // 100 for _, text in items]
        postings = defaultdict(list)
        groups = []
        masks = []
        for item_index, ((_, text), max_edits) in enumerate(zip(items, self._budgets)):
            pieces = list(
                pairwise(len(text) * i // (max_edits + 1) for i in range(max_edits + 2))
            )
            for group in np.array_split(pieces, -(-len(pieces) // _PIECES_PER_GROUP)):
                pattern = _encode_chars(text[group[0, 0] : group[-1, 1]][:_GROUP_BITS])
                for start, end in group.tolist():
                    postings[text[start:end]].append(
                        (len(groups), start - group[0, 0], start)
                    )
                groups.append((item_index, len(pattern), len(group) - 1))
                masks.append(np.zeros(_GROUP_ALPHABET, np.int64))
                np.bitwise_or.at(masks[-1], pattern, 1 << np.arange(len(pattern)))
        self._groups = np.array(groups)
        self._masks = np.array(masks)
        self._uses = np.array(list(chain.from_iterable(postings.values())))
        self._use_offsets = lengths_to_offsets(
            [len(posting_list) for posting_list in postings.values()]
        )
        self._automaton = ahocorasick.Automaton()
        for piece_index, piece in enumerate(postings):
            self._automaton.add_word(piece, piece_index)
        self._automaton.make_automaton()
        self._piece_lengths = np.array([len(piece) for piece in postings])

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """Return the `(item_id, distance, item_length)` matches for each text."""
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        candidates = defaultdict(set)
        for positions, item_indices, starts in self._likely_hits("\n".join(texts)):
            text_indices = np.searchsorted(offsets, positions, side="right") - 1
            for text_index, item_index, start in zip(
                text_indices.tolist(),
                item_indices.tolist(),
                (starts - offsets[text_indices]).tolist(),
            ):
                candidates[text_index, item_index].add(start)
        matches: list[list[tuple]] = [[] for _ in texts]
        for (text_index, item_index), starts in sorted(candidates.items()):
            (item_id, pattern), max_edits = (
                self._items[item_index],
                self._budgets[item_index],
            )
            distance = _min_edit_distance(
                pattern, texts[text_index], np.array(list(starts)), max_edits
            )
            if distance <= max_edits:
                matches[text_index].append((item_id, distance, len(pattern)))
        return matches

    def _likely_hits(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the positions, item indices and implied item start offsets of piece hits that pass the group filter."""
        hits = self._automaton.iter(text) if self._items else iter(())
        codes = _encode_chars(text)
        while hit_batch := list(islice(hits, _HIT_BATCH_SIZE)):
            ends, pieces = (
                np.fromiter(chain.from_iterable(hit_batch), np.int64).reshape(-1, 2).T
            )
            n_postings = self._use_offsets[pieces + 1] - self._use_offsets[pieces]
            positions = np.repeat(ends + 1 - self._piece_lengths[pieces], n_postings)
            groups, offsets_in_group, offsets_in_item = self._uses[
                spans(self._use_offsets[pieces], n_postings)
            ].T
            item_indices, lengths, max_edits = self._groups[groups].T
            scan_starts = positions - offsets_in_group - max_edits
            steps = range((lengths + 2 * max_edits).max())
            masks = (
                self._masks[groups, codes.take(scan_starts + step, mode="clip")]
                for step in steps
            )
            is_candidate = (
                reduce(np.minimum, edit_distances(lengths, masks)) <= max_edits
            )
            yield positions[is_candidate], item_indices[is_candidate], (
                positions - offsets_in_item
            )[is_candidate]


def _min_edit_distance(
    pattern: str, text: str, starts: np.ndarray, max_edits: int
) -> int:
    """Return the minimum edit distance from `pattern` to a substring of `text` beginning within `max_edits` of a start."""
    masks: dict[str, int] = defaultdict(int)
    for position, char in enumerate(pattern):
        masks[char] |= 1 << position
    regions = zip(
        *merge_intervals(
            np.maximum(starts - max_edits, 0), starts + len(pattern) + max_edits
        )
    )
    return min(
        min(edit_distances(len(pattern), map(masks.__getitem__, text[start:end])))
        for start, end in regions
    )
