import math
from collections import Counter, defaultdict

import pytest

from gaugeflow.llm.language_model import (
    LanguageModel,
    score_texts,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    split_lowercase_words,
    generate_text,
)

TRAINING = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 150) for seed in range(40)),
    *[generate_text(1, 20)] * 30,
    generate_text(77, 20_000),
]


def extract_ngrams(text, order):
    tokens = [" start"] * (order - 1) + split_lowercase_words(text) + [" end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            count_of_counts = Counter(counts.values())
            self.discounts[n] = [0, 0.5, 1.0, 1.5]
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                base_discount = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimates = [
                    k
                    - (k + 1)
                    * base_discount
                    * count_of_counts[k + 1]
                    / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[n]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.after[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        counts = self.after.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not counts:
            return lower_order_prob
        discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            counts[ngram[-1]]
            - discounts[min(counts[ngram[-1]], 3)]
            + discount_mass * lower_order_prob
        ) / counts.total()

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram))
            for ngram in extract_ngrams(text, self.order)
        )


@pytest.mark.parametrize(("order", "shard_records"), [(1, 10**6), (3, 10**6), (4, 500)])
def test_scores_match_reference_model(spark, monkeypatch, order, shard_records):
    monkeypatch.setattr("gaugeflow.llm.blocks.RECORDS_PER_SHARD", shard_records)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 150),
        generate_text(1, 150).upper(),
        generate_text(900, 80),
        "never seen words",
    ]
    model = train_language_model(make_corpus(spark, enumerate(TRAINING)), order=order)
    results = collect_by_doc_id(
        score_texts(make_corpus(spark, enumerate(texts)), model)
    )
    reference_model = ReferenceKneserNey(TRAINING, order)
    counts = Counter(token for text in TRAINING for token in extract_ngrams(text, 1))
    assert (model.n_tokens, model.vocabulary_size) == (counts.total(), len(counts))
    for doc_id, text in enumerate(texts):
        row, token_counts = results[doc_id], [
            counts[token] for token in extract_ngrams(text, 1)
        ]
        unigram_score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert (row.score, row.unigram_score) == pytest.approx(
            (reference_model.score(text), unigram_score), rel=1e-9
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_reloaded_model_probabilities_sum_to_one(spark, tmp_path):
    texts = [generate_text(seed, 60) for seed in range(10)]
    train_language_model(
        make_corpus(spark, enumerate(texts)), str(tmp_path / "a model")
    )
    model = LanguageModel.load(spark, str(tmp_path / "a model"))
    context = " ".join(texts[0].split()[:2])
    next_words = [*{word for text in texts for word in text.split()}, "unknown", ""]
    n_tokens, probabilities, _ = model.token_probabilities(
        [f"{context} {word}".encode() for word in next_words]
    )
    assert probabilities[n_tokens.cumsum() - n_tokens + 2].sum() == pytest.approx(1)


def test_handles_empty_tables_duplicate_rows_and_null_ids(spark):
    model = train_language_model(make_corpus(spark, []))
    assert score_texts(make_corpus(spark, []), model).isEmpty()
    scored_rows = score_texts(
        make_corpus(spark, [(1, "a b"), (1, "a b"), (None, "a b")]), model
    ).collect()
    assert [(row.n_tokens, row.n_known, row.score) for row in scored_rows] == [
        (3, 0, 0.0)
    ] * 3
