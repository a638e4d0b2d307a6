"""Test the corpus jobs on the sample tables against SQL, Python reference implementations and held-out labels."""

import hashlib
import re
import statistics
import zlib
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from gaugeflow.llm import jobs
from gaugeflow.llm.decontamination import normalize_text
from gaugeflow.llm.statements import NEAR_DUPLICATE_CLUSTERS_SQL
from gaugeflow.llm.token_files import read_token_files
from gaugeflow.llm.tokenizing import get_tokenizer_path
from gaugeflow.sources.tables import table_path
from tests.llm.support import collect_by_doc_id, make_corpus, generate_text
from tests.llm.test_quality import reference_counts
from tests.llm.test_secret_scan import find_secrets_by_regex
from tests.llm.test_substring_dedup import brute_force_deduplicate
from tests.llm.test_tokens import WORD_BPE, reference_token_ids
from tests.support import read_records


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_records(sample_dir, "documents")
        )
    )


@pytest.fixture(scope="module")
def labels(sample_dir):
    return {row["doc_id"]: row["quality"] for row in read_records(sample_dir, "labels")}


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


def test_near_duplicate_clusters_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(table_path(sample_dir, "documents"))
        )
        expected = connection.sql(NEAR_DUPLICATE_CLUSTERS_SQL).fetchall()
    assert sorted(jobs.jaccard_join(spark, sample_dir).collect()) == sorted(expected)


def test_quality_rules_keep_good_documents_and_reject_bad_ones(
    spark, sample_dir, texts, labels
):
    results = collect_by_doc_id(jobs.quality_rules(spark, sample_dir))
    assert {doc_id: row[1:7] for doc_id, row in results.items()} == {
        doc_id: reference_counts(text) for doc_id, text in texts.items()
    }
    assert all(
        results[doc_id].kept != results[doc_id].base_failed
        for doc_id, label in labels.items()
        if label == 1
    )
    assert (
        statistics.mean(
            results[doc_id].kept for doc_id, label in labels.items() if label == 0
        )
        < 0.05
    )


def test_ranker_is_accurate_on_held_out_labels(spark, sample_dir, texts, labels):
    results = collect_by_doc_id(jobs.quality_ranking(spark, sample_dir))
    assert {doc_id: row.held_out for doc_id, row in results.items()} == {
        doc_id: assign_fold(doc_id) == 0 for doc_id in texts
    }
    assert (
        statistics.mean(
            results[doc_id].predicted == label
            for doc_id, label in labels.items()
            if assign_fold(doc_id) == 0
        )
        > 0.97
    )


def test_substring_dedup_matches_brute_force(spark, sample_dir, texts):
    assert sorted(jobs.substring_dedup(spark, sample_dir).collect()) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, retained_bytes in brute_force_deduplicate(
            texts.items(), 400
        )
    ]


def test_token_files_and_packed_sequences_match_reference_token_ids(
    spark, sample_dir, texts
):
    token_ids = {
        doc_id: reference_token_ids(WORD_BPE, text, 2) for doc_id, text in texts.items()
    }
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (doc_id, offset, len(doc_tokens), checksum(doc_tokens))
        for (doc_id, doc_tokens), offset in zip(token_ids.items(), offsets)
    ]
    assert sorted(jobs.token_files(spark, sample_dir).collect()) == expected

    chunks = jobs.sequence_packing(spark, sample_dir).collect()
    n_tokens = sum(map(len, token_ids.values()))
    assert all(
        row.ids_crc32
        == checksum([*token_ids[row.doc_id][:-1], 0][row.start : row.start + 2048])
        for row in chunks
    )
    assert sum(row.length for row in chunks) == n_tokens
    assert len({row.sequence_id for row in chunks}) < 1.01 * n_tokens / 2048


def test_documents_containing_benchmark_items_are_flagged_as_contaminated(
    spark, sample_dir, texts
):
    items = {
        row["item_id"]: normalize_text(row["text"].encode())
        for row in read_records(sample_dir, "benchmark")
    }
    results = collect_by_doc_id(jobs.benchmark_decontamination(spark, sample_dir))
    for doc_id, text in texts.items():
        normalized_text = normalize_text((text or "").encode())
        matched_ids = sorted(
            item_id for item_id, item in items.items() if item in normalized_text
        )
        assert (results[doc_id].contaminated, results[doc_id].item_ids) == (
            bool(matched_ids),
            matched_ids,
        )


def test_secret_spans_include_all_regex_matches(spark, sample_dir, texts):
    results = collect_by_doc_id(jobs.secret_scan(spark, sample_dir))
    for doc_id, text in texts.items():
        spans = [":".join(map(str, span)) for span in find_secrets_by_regex(text)]
        row = results[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and set(
            spans
        ) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(spans)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    results = collect_by_doc_id(jobs.language_model_scores(spark, sample_dir))
    assert {doc_id: row.held_out for doc_id, row in results.items()} == {
        doc_id: assign_fold(doc_id) == 1 for doc_id in texts
    }
    n_tokens = sum(row.n_known for row in results.values() if not row.held_out)
    assert {row.train_tokens for row in results.values()} == {n_tokens}
    assert (
        sum(row.score - row.base_score for row in results.values() if row.held_out) > 0
    )


def test_readme_example_runs(spark, tmp_path):
    example = re.search(
        r"```python\n(.*?)```",
        Path(jobs.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )[1]
    docs_df = make_corpus(
        spark,
        enumerate(
            [generate_text(1, 99), generate_text(1, 100), generate_text(2, 99), None]
        ),
    )
    example_globals = {
        "docs": docs_df,
        "output_folder": str(tmp_path),
        "tokenizer_path": get_tokenizer_path(WORD_BPE),
    }
    exec(example, {"spark": spark} | example_globals)
    assert sorted(collect_by_doc_id(read_token_files(spark, str(tmp_path)))) == [0, 2]
