"""Secret scanner tests. All keys, tokens and passwords in this module are fake."""

import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from gaugeflow.llm.secret_model import generate_labelled_samples, train_randomness_model
from gaugeflow.llm.secret_scan import SecretScanner
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    generate_text,
)

RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
FRAGMENTS = [
    *"token PassWord api_key ſecret = 😀é abc AKIA".split(),
    ": ",
    '"',
    " ",
    "\n",
    "Q7ZP" * 2,
    "0f1e" * 3,
]


@pytest.fixture(scope="module")
def scanner(spark):
    docs = make_corpus(
        spark,
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, 100) for seed in range(50))]
        ),
    )
    return SecretScanner(train_randomness_model(generate_labelled_samples(docs)))


def find_secrets_by_regex(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def test_pattern_spans_match_python_regex(spark, scanner):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefg",
        "é token=abcdef " * 20_000,
        "f" * 300_000,
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=200)) for _ in range(150)]
    rows = [*enumerate(texts), (9, texts[9]), (None, texts[10])]
    scanned_rows = scanner.scan(make_corpus(spark, rows)).collect()
    actual = Counter(
        (
            row.doc_id,
            tuple(tuple(secret) for secret in row.secrets if secret.kind != "random"),
        )
        for row in scanned_rows
    )
    assert actual == Counter(
        (doc_id, find_secrets_by_regex(text)) for doc_id, text in rows
    )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, scanner):
    rng = random.Random(1)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789abcdef",
    )
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 44)))
        for alphabet in alphabets
        for _ in range(100)
    ]
    identifiers = [
        "calculateMonthlyInvoiceTotals",
        "MAXIMUM_RETRY_INTERVAL_SECONDS",
        "docs/getting-started/installation",
    ]
    identifiers += [
        "internationalization",
        "quarterly_report_2019_final",
        "Donaudampfschifffahrtsgesellschaft",
    ]
    identifiers += [
        "_".join(re.findall("[a-z]+", generate_text(seed, 6)))
        for seed in range(500, 600)
    ]
    results = collect_by_doc_id(
        scanner.scan(
            make_corpus(
                spark, enumerate(f"see {token}, here" for token in identifiers + keys)
            )
        )
    )
    flagged = [
        any(secret.kind == "random" for secret in results[doc_id].secrets)
        for doc_id in range(len(results))
    ]
    assert not any(flagged[: len(identifiers)]) and sum(flagged) >= 0.95 * len(keys)


def test_model_scores_reflect_training_labels(spark):
    rows = [
        ("abababab", True),
        ("cdcdcdcd", False),
        (None, True),
        ("", False),
        ("cdcdcd", None),
    ]
    model = train_randomness_model(
        spark.createDataFrame(rows, "sample string, is_random boolean")
    )
    random_score, non_random_score = (
        spark.range(1)
        .select(model.score(lit("abab")), model.score(lit("cdcd")))
        .first()
    )
    assert random_score > 1 and non_random_score < -1


def test_redaction_replaces_only_merged_secret_spans(spark, scanner):
    hex_key = "0f1e2d3c" * 4
    cases = {
        1: (f'😀 token = "{hex_key}" and {hex_key}', '😀 [REDACTED]" and [REDACTED]'),
        2: ("Zk3qP9vLx2Rt8WmYb7NcQ4hJ first", "[REDACTED] first"),
        3: (f"secret={hex_key}-{hex_key}-tail!", "[REDACTED]!"),
        4: ("passwd=abcdef\n" * 3000, "[REDACTED]\n" * 3000),
        None: (hex_key, "[REDACTED]"),
    } | {
        10 + i: (text, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS[:5], generate_text(1, 300)])
    }
    docs = make_corpus(
        spark, ((doc_id, original) for doc_id, (original, _) in cases.items())
    )
    redacted_df = scanner.redact(docs)
    assert redacted_df.columns == docs.columns
    assert {row.doc_id: row.text for row in redacted_df.collect()} == {
        doc_id: expected for doc_id, (_, expected) in cases.items()
    }


def test_training_and_scanning_handle_empty_corpus(spark):
    empty_df = make_corpus(spark, [])
    assert (
        SecretScanner(train_randomness_model(generate_labelled_samples(empty_df)))
        .scan(empty_df)
        .isEmpty()
    )
