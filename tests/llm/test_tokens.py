import json
import random
import zlib
from collections import Counter
from functools import cache
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugeflow.llm.packing import assemble_sequences, pack_documents
from gaugeflow.llm.packing_plan import plan_packing
from gaugeflow.llm.token_files import read_token_files, write_token_files
from gaugeflow.llm.tokenizing import Encoding, get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_text

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
TOKENIZER_EDGE_CASES = [
    "it 's It's <|endoftext|>x",
    "J̌ é ́a ΟΔΟΣ Σ",
    "a b c\x1cd\x85e",
    "3.14!? 中文",
    "z" * 5000,
]
FRAGMENT = st.characters(codec="utf-8") | st.sampled_from(
    [*" \n.,!'sAÉİΣ\u0301\u0958", "<|endoftext|>"]
)
ROWS = [
    *(
        (37 * i % 101 - 20, text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES, generate_text(1, 30_000)]
        )
    ),
    *((200 + seed, generate_text(seed, 3 * seed)) for seed in range(80)),
    *[(2**62, "twice")] * 2,
    (None, "no id"),
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name, text, end_id):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.mark.parametrize(
    ("name", "end_id", "dtype"), [(WORD_BPE, 2, "<u2"), (BYTE_BPE, 70_000, "<u4")]
)
def test_token_files_contain_all_tokens_in_doc_id_order(
    spark, tmp_path, name, end_id, dtype
):
    write_token_files(
        make_corpus(spark, ROWS),
        str(tmp_path),
        Encoding(spark, get_tokenizer_path(name), end_id),
    )
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0]))
    expected, all_ids = [], []
    for doc_id, text in sorted_rows:
        ids = reference_token_ids(name, text, end_id)
        expected.append(
            (doc_id, len(all_ids), len(ids), np.array(ids, "<u4").tobytes())
        )
        all_ids += ids
    assert [
        tuple(row)
        for row in read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    ] == expected

    index = json.loads((tmp_path / "index.json").read_text())
    assert index["dtype"] == dtype and len(index["parts"]) > 1
    memmaps = [
        np.memmap(tmp_path / f"{part['name']}.tokens", dtype, "r")
        for part in index["parts"]
    ]
    assert np.concatenate(memmaps).tolist() == all_ids


@pytest.fixture(scope="module")
def word_encoding(spark):
    return Encoding(spark, get_tokenizer_path(WORD_BPE), 0)


@settings(deadline=None, max_examples=300, database=None)
@given(fragments=st.lists(st.lists(FRAGMENT), min_size=1))
@example(fragments=[["İ", "."], ["\u0958", "!"]])
def test_cached_word_encoding_matches_full_text_tokenization(word_encoding, fragments):
    texts = ["".join(doc_fragments) for doc_fragments in fragments]
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": [text.encode() for text in texts]}
    )
    with mock.patch("gaugeflow.llm.tokenizing._MAX_KNOWN_ID_BYTES", 300):
        [(_, ids, offsets)] = word_encoding.encoded(iter([batch]))
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(WORD_BPE, text, 0) for text in texts
    ]


def test_empty_corpus_yields_no_tokens_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    empty_df = make_corpus(spark, [])
    encoding = Encoding(spark, get_tokenizer_path(WORD_BPE), 0)
    write_token_files(empty_df, str(tmp_path), encoding)
    assert (
        read_token_files(spark, str(tmp_path)).isEmpty()
        and pack_documents(empty_df, encoding).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, str(tmp_path), encoding)


def test_packed_sequences_contain_each_chunk_once_without_gaps(spark):
    packed_df = pack_documents(
        make_corpus(spark, ROWS),
        Encoding(spark, get_tokenizer_path(WORD_BPE), 0),
        capacity=256,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u2")
        for row in assemble_sequences(packed_df).collect()
    }
    expected, actual = Counter(), Counter()
    for doc_id, text in ROWS:
        ids = reference_token_ids(WORD_BPE, text, 0)
        expected.update(
            (doc_id, start // 256, start, tuple(ids[start : start + 256]))
            for start in range(0, len(ids), 256)
        )
    for row in packed_df.collect():
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert zlib.crc32(ids.astype("<u4")) == row.ids_crc32
        actual[row.doc_id, row.piece, row.start, tuple(ids.tolist())] += 1
    n_tokens = sum(map(len, sequences.values()))
    assert (
        actual == expected
        and max(map(len, sequences.values())) == 256
        and len(sequences) <= n_tokens / 256 + 3
    )


def validate_packing_plan(length_counts, capacity, *options):
    plan = plan_packing(length_counts, capacity, *options)
    packed_counts = Counter()
    for n_sequences, contents in plan:
        assert (
            n_sequences > 0
            and 0 < sum(length * n for length, n in contents) <= capacity
        )
        for length, n in contents:
            packed_counts[length] += n * n_sequences
    assert packed_counts == Counter(length_counts)
    return sum(pattern.n_sequences for pattern in plan)


@settings(deadline=None, max_examples=100, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.sampled_from([1, 2, 7, 10**11])),
    st.integers(1, 20),
    st.floats(0, 1),
)
def test_packing_plan_covers_any_length_histogram_exactly(
    length_counts, n_groups, small_fraction
):
    validate_packing_plan(length_counts, 60, n_groups, small_fraction)


def test_configuration_packing_finds_optimum_missed_by_best_fit():
    length_counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        validate_packing_plan(length_counts, 100, 5, 0.2),
        validate_packing_plan(length_counts, 100, 5, 1.0),
    ) == (900, 1100)


def test_packing_overhead_is_below_half_a_percent_for_typical_lengths():
    rng = random.Random(0)
    lengths = [min(2048, 1 + int(rng.lognormvariate(6.3, 0.9))) for _ in range(50_000)]
    assert (
        validate_packing_plan(Counter(lengths), 2048, 256, 0.25)
        < 1.005 * sum(lengths) / 2048
    )
