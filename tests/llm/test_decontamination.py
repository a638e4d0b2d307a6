import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from gaugeflow.llm import jobs
from gaugeflow.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    edit_distances,
    find_contamination,
    normalize_text,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_text

BENCHMARK_ITEMS = [
    (1, generate_text(1, 30)),
    (2, generate_text(2, 6)),
    (3, "Ünï 😀 " + generate_text(3, 15)),
    (4, "ab" * 20),
    (None, generate_text(5, 12)),
]
EDGE_CASE_ITEMS = [(6, None), (7, ""), (8, "the"), BENCHMARK_ITEMS[0]]


def least_distance(pattern, text):
    """Return the minimum edit distance to any substring of the text, using one DP row per pattern character."""
    code_points = np.array([ord(character) for character in text])
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        row = np.append(
            row[0] + 1,
            np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character))),
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", min_size=1, max_size=90))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    masks = [
        sum(
            1 << i
            for i, pattern_char in enumerate(pattern)
            if pattern_char == text_char
        )
        for text_char in text
    ]
    assert min(edit_distances(len(pattern), masks)) == least_distance(pattern, text)


def corrupt_text(text, error_rate, rng):
    """Apply random character deletions, substitutions and insertions at the given rate."""
    characters = list(text)
    for _ in range(int(error_rate * len(text))):
        i = rng.randrange(len(characters))
        characters[i : i + 1] = rng.choice([[], ["x"], ["x", characters[i]]])
    return "".join(characters)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        BENCHMARK_ITEMS[0][1].upper().replace(" ", " ,\n"),
        "ab" * 3000,
        generate_text(9, 20_000) + BENCHMARK_ITEMS[1][1],
    ]
    texts += [
        BENCHMARK_ITEMS[0][1][:90],
        BENCHMARK_ITEMS[0][1][90:],
        BENCHMARK_ITEMS[0][1] + BENCHMARK_ITEMS[2][1] + BENCHMARK_ITEMS[0][1],
    ]
    for seed in range(120):
        item = corrupt_text(BENCHMARK_ITEMS[seed % 5][1], rng.uniform(0, 0.25), rng)
        texts.append(
            generate_text(100 + seed, seed % 3 * 10)
            + item
            + generate_text(300 + seed, seed % 2 * 10)
        )
    return [*enumerate(texts), (6, texts[6]), (None, BENCHMARK_ITEMS[1][1])]


@pytest.mark.parametrize(
    "options", [MatchSettings(), MatchSettings(22, block_length=150), MatchSettings(1)]
)
def test_contamination_matches_brute_force(spark, rows, options):
    expected = Counter()
    for item_id, item in BENCHMARK_ITEMS:
        pattern = normalize_text(item.encode())
        for doc_id, text in rows:
            distance = least_distance(pattern, normalize_text((text or "").encode()))
            expected[doc_id, item_id, distance, len(pattern)] += (
                distance <= len(pattern) * options.error_percent // 100
            )
    docs_df = make_corpus(spark, rows)
    items_df = spark.createDataFrame(
        BENCHMARK_ITEMS + EDGE_CASE_ITEMS, "item_id long, text string"
    )
    assert (
        Counter(map(tuple, find_contamination(docs_df, items_df, options).collect()))
        == expected
    )

    clean_df = drop_contaminated(docs_df, items_df, options)
    contaminated_ids = {match[0] for match in +expected}
    assert clean_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in clean_df.collect()) == Counter(
        doc_id for doc_id, _ in rows if doc_id not in contaminated_ids
    )


def test_short_items_match_whole_words_and_are_reported_separately(spark, tmp_path):
    # The questions are synthetic.
    items = [
        BENCHMARK_ITEMS[0],
        (2, "Who is Ada?"),
        (3, "水的沸点是多少？"),
        (4, "who is ada"),
        (5, "?!"),
        (6, None),
    ]
    texts = [
        "“WHO is Ada”",
        "请问水的沸点是多少？一百度。",
        f"Who is Adam, who is Ada? {BENCHMARK_ITEMS[0][1]}",
    ]
    texts += [
        "Who is Adam?",
        "Éwho is Ada",
        "Who is Ida?",
        "水的冰点是多少？",
        "?!",
        None,
    ]
    docs_df = make_corpus(spark, enumerate(texts))
    input_dir = str(tmp_path)
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )

    assert sorted(
        row.doc_id
        for row in corpus_pipeline.decontaminate(spark, docs_df, input_dir).collect()
    ) == [*range(3, 9)]
    assert sorted(
        map(tuple, jobs.benchmark_decontamination(spark, input_dir).collect())
    ) == [
        (0, False, 0, [], None, [2, 4]),
        (1, False, 0, [], None, [3]),
        (2, True, 1, [1], 0, [2, 4]),
        *((doc_id, False, 0, [], None, []) for doc_id in range(3, 9)),
    ]


def test_empty_tables_produce_no_matches(spark, rows):
    items_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    assert find_contamination(make_corpus(spark, []), items_df).isEmpty()
    assert drop_contaminated(
        make_corpus(spark, rows), items_df.limit(0)
    ).count() == len(rows)
