import random
from collections import Counter
from itertools import combinations

import pytest

from gaugeflow.llm.components import connected_components
from gaugeflow.llm.jaccard_join import (
    JaccardSettings,
    classes_with_link_counts,
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
)
from gaugeflow.llm.workspace import workspace
from gaugeflow.session import temporary_defaults
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    split_lowercase_words,
    generate_text,
)

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def shingles(text, size):
    words = split_lowercase_words(text)
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, threshold_percent):
    return {
        (right, left): (len(sets[left] & sets[right]), len(sets[left] | sets[right]))
        for left, right in combinations(sorted(sets), 2)
        if sets[left]
        and 100 * len(sets[left] & sets[right])
        >= threshold_percent * len(sets[left] | sets[right])
    }


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 2)] = [f"edit{rng.randrange(40)}"][
            : rng.randint(0, 1)
        ]
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Return edge cases, a large exact-duplicate group, near duplicates, a similarity chain and shared boilerplate."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c",
        "A  b\nc",
        "a b c d",
        "éa",
        "Éa",
        *[generate_text(1, 30)] * 150,
    ]
    texts += [
        apply_random_edits(generate_text(2, 120), rng.randint(1, 5), rng)
        for _ in range(300)
    ]
    texts += [
        " ".join(generate_text(3, 400).split()[offset : offset + 100])
        for offset in range(0, 300, 9)
    ]
    texts += [
        f"{generate_text(100 + seed, seed % 25)} {generate_text(4, 60)}"
        for seed in range(60)
    ]
    texts += [
        generate_text(5, 44),
        generate_text(5, 54),
        generate_text(6, 43),
        generate_text(6, 53),
    ]
    texts += [
        generate_text(7, 30_000),
        apply_random_edits(generate_text(7, 30_000), 9, rng),
    ]
    doc_ids = rng.sample(range(-500, 5000), len(texts))
    return list(zip(doc_ids, texts))


@pytest.mark.parametrize(
    "settings", [JaccardSettings(), JaccardSettings(size=2, percent=93, n_fragments=3)]
)
def test_clusters_match_brute_force(spark, rows, settings):
    shingle_sets = {doc_id: shingles(text, settings.size) for doc_id, text in rows}
    roots = reference_connected_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets, settings.percent)
    )
    expected = Counter(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id])
        for doc_id, _ in rows + rows[-5:]
    )
    expected[None, 1, None] = 1
    clusters_df = near_duplicate_classes(
        make_corpus(spark, [*rows, *rows[-5:], (None, "one")]), settings
    )
    assert Counter(map(tuple, clusters_df.collect())) == expected


def test_link_counts_match_brute_force(spark, rows):
    rows_with_duplicates = rows + rows[-5:]
    pairs = brute_force_similar_pairs(
        {i: shingles(text, 5) for i, (_, text) in enumerate(rows_with_duplicates)}, 80
    )
    link_counts = Counter(i for pair in pairs for i in pair)
    expected = Counter(
        [
            (None, 0),
            *(
                (doc_id, link_counts[i])
                for i, (doc_id, _) in enumerate(rows_with_duplicates)
            ),
        ]
    )
    clusters_df = classes_with_link_counts(
        make_corpus(spark, [*rows_with_duplicates, (None, "one")]), block_sets=16
    )
    assert (
        Counter((row.doc_id, row.n_links) for row in clusters_df.collect()) == expected
    )
    assert classes_with_link_counts(make_corpus(spark, [])).isEmpty()


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows):
    set_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        set_ids.setdefault(shingles(text, 5), doc_id)
    set_ids[frozenset()] = None
    pairs_df, members_df = similar_pairs(make_corpus(spark, rows))
    expected = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in set_ids.items() if shingle_set},
        80,
    )
    assert {row[:2]: row[2:] for row in map(tuple, pairs_df.collect())} == expected
    assert dict(members_df.select("doc_id", "set_id").collect()) == {
        doc_id: set_ids[shingles(text, 5)] for doc_id, text in rows
    }


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, generate_text(1, 99)),
        (2, generate_text(1, 100)),
        (2, generate_text(1, 100)),
        (4, None),
        (5, None),
        (None, generate_text(1, 100)),
    ]
    docs_df = make_corpus(spark, rows).select(
        "lang", "text", "doc_id", "root", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, 4, 5, None]
    )


def test_drop_near_duplicates_handles_empty_table(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    path = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(path[:150], path[1:150]),
        *zip(path[150:], path[151:]),
        *((999, node) for node in range(400, 700)),
    ]
    with temporary_defaults(spark, FORCE_SHUFFLE_SETTINGS), workspace(
        spark
    ) as temp_workspace:
        actual = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), temp_workspace
            ).collect()
        )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}
