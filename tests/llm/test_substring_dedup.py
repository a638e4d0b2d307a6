import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeflow.llm.substring_dedup import remove_duplicate_substrings
from gaugeflow.llm.suffix_arrays import build_lcp_array, contains, build_suffix_array
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_text

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11]), max_size=90
).map(b"".join)


@settings(deadline=None, max_examples=80, database=None)
@given(REPETITIVE_BYTES, st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_naive_sort(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset : offset + depth]
    )
    prefixes = [text[offset : offset + depth] for offset in suffix_array]
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


def test_binary_search_matches_python_substring_search():
    text = bytes(random.Random(0).choices(b"\0a\xff", k=60))
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, 4)
    needles = [
        bytes(random.Random(seed).choices(b"\0a\xff", k=4)) for seed in range(200)
    ]
    actual = contains(
        data, suffix_array[suffix_array <= len(text) - 4], np.array(needles, "S4")
    )
    assert actual.tolist() == [needle in text for needle in needles]


def brute_force_deduplicate(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[offset : offset + window]
        for doc_id, text in texts
        if doc_id is not None
        for offset in range(len(text) - window + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - window + 1):
            duplicate_mask[offset : offset + window] |= (
                doc_id is not None and window_counts[text[offset : offset + window]] > 1
            )
        removed_spans = [
            list(positions)
            for is_duplicate, positions in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        remaining_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(text), tuple(
            (positions[0], positions[-1] + 1) for positions in removed_spans
        ), remaining_bytes


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(400, 1 << 19), (400, 1500), (25, 300), (2, 5000)]
)
def test_deduplication_matches_brute_force(spark, window, shard_bytes):
    rng = random.Random(window)
    source = generate_text(1, 900)
    texts = [*EDGE_CASE_TEXTS, *[generate_text(2, 90)] * 40, generate_text(2, 120)]
    texts += ["z" * (window + 1), "q" * window, "é€" * 300, "abc" * 134 + "a"]
    texts += [
        generate_text(3, 80) + " and then " + generate_text(3, 80),
        generate_text(4, 15_000) + source[:700],
    ]
    texts += [
        source[: window - 1] + "#",
        "%" + source[1000 : 1000 + window] + "%",
        generate_text(5, 50),
        generate_text(5, 50),
    ]
    for seed in range(60):
        start = rng.randrange(len(source))
        texts.append(
            generate_text(10 + seed, seed)
            + source[start : start + rng.randrange(900)]
            + generate_text(90 + seed, 30)
        )
    rows = [
        *enumerate(texts),
        (500, generate_text(6, 100)),
        (500, generate_text(6, 100)),
        (None, source),
    ]
    results = remove_duplicate_substrings(
        make_corpus(spark, rows), window, shard_bytes
    ).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), row.kept)
        for row in results
    ) == Counter(brute_force_deduplicate(rows, window))


def test_empty_corpus_returns_empty_result(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).isEmpty()


def test_distinct_texts_with_same_doc_id_are_unchanged(spark):
    rows = [
        (1, generate_text(1, 300)),
        (1, generate_text(2, 80)),
        (2, generate_text(1, 400)),
    ]
    results = remove_duplicate_substrings(make_corpus(spark, rows)).collect()
    assert sorted((row.doc_id, row.kept.decode()) for row in results) == sorted(rows)
