import math
import re
from collections import Counter

import numpy as np
import pytest

from gaugeflow.llm import quality_ranker
from gaugeflow.llm.quality_rules import (
    QualityRules,
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
    drop_low_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    generate_text,
    split_words,
)

CLEAN_TEXTS = [generate_text(seed, 60 + 9 * seed) for seed in range(60)]

# Synthetic corruptions used to generate low-quality test documents.
CORRUPTIONS = {
    "symbols": lambda text: " ".join(word + "###" for word in text.split()),
    "shouting": lambda text: " ".join(word.upper() + "!!" for word in text.split()),
    "keywords": lambda text: " ".join(word for word in text.split() if len(word) > 4),
}


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def test_base_counts_match_python_and_determine_result_without_references(spark):
    unique_prefix = " ".join(f"w{i}" for i in range(30))
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b",
        "c a b c",
        "x <y>\n\nx <y>\n \n \nx <y>\r\nx y",
        generate_text(1, 200_000),
    ]
    texts += [
        unique_prefix + " go" * 30,
        unique_prefix + " go" * 31,
        generate_text(2, 49),
        generate_text(2, 50),
        CORRUPTIONS["symbols"](CLEAN_TEXTS[9]),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, CLEAN_TEXTS[0])]
    results = evaluate_quality(make_corpus(spark, rows), []).collect()
    assert Counter(row[:7] for row in results) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert all(row.kept != row.base_failed for row in results)


def test_corrupted_texts_are_rejected_by_character_or_word_distance(spark):
    corrupted_texts = {
        100 + i: corrupt(generate_text(100 + i, 600))
        for i, corrupt in enumerate(CORRUPTIONS.values())
    }
    docs = make_corpus(
        spark, [*enumerate(CLEAN_TEXTS), *corrupted_texts.items(), (200, None)]
    )
    references = fit_references(docs)
    results = collect_by_doc_id(evaluate_quality(docs, references))
    assert {doc_id for doc_id, row in results.items() if row.kept} == set(
        range(len(CLEAN_TEXTS))
    )
    assert (
        min(
            results[100].character_distance,
            results[101].character_distance,
            results[102].word_distance,
        )
        > 0.35
    )
    assert results[102].character_distance < 0.13 and results[0].nearest_lang == "en"

    relaxed_rules = QualityRules(min_words_compared=1000)
    filtered_df = drop_low_quality(docs, references, relaxed_rules)
    assert filtered_df.columns == docs.columns and collect_by_doc_id(
        filtered_df
    ).keys() == {*range(len(CLEAN_TEXTS)), 102}


def test_references_handle_null_language_and_empty_corpus(spark):
    null_lang_df = make_corpus(spark, enumerate(CLEAN_TEXTS)).selectExpr(
        "doc_id", "text", "source AS lang"
    )
    assert [reference.lang for reference in fit_references(null_lang_df)] == [""]
    assert fit_references(make_corpus(spark, [])) == []
    assert evaluate_quality(make_corpus(spark, []), []).isEmpty()


def test_jensen_shannon_distance_of_known_distributions():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 9], [1, 1]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def fit_and_rank(spark, rows, labels):
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    metrics_df = quality_ranker.compute_text_metrics(make_corpus(spark, rows))
    return (
        quality_ranker.fit_ranker(
            metrics_df, quality_ranker.preferences_from_labels(labels)
        ).rank(metrics_df),
        labels,
    )


def test_ranker_classifies_documents_with_held_out_labels(spark):
    corrupted_texts = [
        corrupt(generate_text(300 + seed, 100 + 20 * seed))
        for seed in range(12)
        for corrupt in CORRUPTIONS.values()
    ]
    true_labels = [1] * len(CLEAN_TEXTS) + [0] * len(corrupted_texts)
    rows = [
        *enumerate(CLEAN_TEXTS + corrupted_texts + EDGE_CASE_TEXTS),
        (0, CLEAN_TEXTS[0]),
        (None, CLEAN_TEXTS[0]),
    ]
    ranked_df, labels = fit_and_rank(
        spark,
        rows,
        [*list(enumerate(true_labels))[::2], (1, None), (None, 0), (9999, 0), (0, 1)],
    )
    scored_df = quality_ranker.threshold(
        ranked_df,
        quality_ranker.find_best_drop_fraction(ranked_df, labels),
        pass_mark=0.3,
    )
    results = collect_by_doc_id(scored_df)
    assert [
        results[doc_id].predicted for doc_id in range(len(true_labels))
    ] == true_labels
    assert scored_df.count() == len(rows) and results[None].score == results[0].score
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in results.values()
    )


@pytest.mark.parametrize(
    ("drop_share", "n_passed"), [(0, 10), (0.2, 8), (0.4, 7), (0.6, 4), (1, 0)]
)
def test_quantile_threshold_keeps_ties(spark, drop_share, n_passed):
    ranked_df = spark.createDataFrame(
        enumerate(map(float, "1234445678")), "doc_id long, strength double"
    )
    assert (
        quality_ranker.threshold(ranked_df, drop_share).filter("predicted = 1").count()
        == n_passed
    )


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, None)]])
def test_all_documents_pass_when_a_label_class_is_missing(spark, rows):
    ranked_df, labels = fit_and_rank(spark, rows, [(1, 1)])
    scored_df = quality_ranker.threshold(
        ranked_df, quality_ranker.find_best_drop_fraction(ranked_df, labels)
    )
    assert [row.predicted for row in scored_df.collect()] == [1] * len(rows)
