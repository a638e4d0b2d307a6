import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from gaugeflow.llm.tokenizing import get_tokenizer_path
from gaugeflow.llm.workspace import stored
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_text

BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_TEXTS = {seed: generate_text(seed, 150) for seed in range(20)} | {
    20: generate_text(20, 20_000),
    None: generate_text(21, 150),
}
# Fake password, used only for testing.
TEXT_WITH_SECRET = (
    f"{generate_text(60, 90)} password=k3Jq8vLx2Rt {generate_text(61, 90)}"
)
ROWS = [
    *CLEAN_TEXTS.items(),
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            " ".join(f"{word}$$$" for word in generate_text(30, 200).split()),
        ],
        30,
    ),
    *[(3, CLEAN_TEXTS[3]), (40, CLEAN_TEXTS[1]), (41, CLEAN_TEXTS[2] + " more")],
    (50, f"{generate_text(50, 90)} {BENCHMARK_ITEM} {generate_text(51, 90)}"),
    (60, TEXT_WITH_SECRET),
]


def write_input_data(spark, data_dir, rows):
    make_corpus(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    data_dir, docs = write_input_data(spark, tmp_path, ROWS), make_corpus(spark, ROWS)
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), extra_ids in zip(
        cleaning_stages, ([3, 40, 41, 50, 60], [50, 60], [60], [60]), strict=True
    ):
        input_docs, docs = docs, stored(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            [*CLEAN_TEXTS, *extra_ids], key=str
        )
    expected_texts = CLEAN_TEXTS | {
        60: TEXT_WITH_SECRET.replace("password=k3Jq8vLx2Rt", "[REDACTED]")
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }

    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    packed_ids = {doc_id: [] for doc_id in expected_texts}
    for row in pack(spark, docs, data_dir).orderBy("piece").collect():
        packed_ids[row.doc_id] += np.frombuffer(row.ids, "<u2").tolist()
    assert packed_ids == {
        doc_id: [*tokenizer.encode(text).ids, 0]
        for doc_id, text in expected_texts.items()
    }


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS[:5]), (None, None)]
    data_dir, docs = write_input_data(spark, tmp_path, rows), make_corpus(spark, rows)
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stored(stage(spark, docs, data_dir))
    assert {row.doc_id: row.length == 1 for row in docs.collect()} == {
        doc_id: doc_id not in (3, 4) for doc_id, _ in rows
    }


def test_output_is_empty_when_all_rows_are_filtered_out(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_data(spark, tmp_path, enumerate(EDGE_CASE_TEXTS))
    ).isEmpty()
