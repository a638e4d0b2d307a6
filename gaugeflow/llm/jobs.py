"""Jobs that run each operator on a data directory's corpus tables, returning one summary row per document or chunk."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from gaugeflow.llm import quality_ranker
from gaugeflow.llm.decontamination import MatchSettings, find_contamination
from gaugeflow.llm.jaccard_join import classes_with_link_counts
from gaugeflow.llm.language_model import score_texts, train_language_model
from gaugeflow.llm.packing import pack_documents
from gaugeflow.llm.quality_rules import fit_references, evaluate_quality
from gaugeflow.llm.secret_model import generate_labelled_samples, train_randomness_model
from gaugeflow.llm.secret_scan import MODEL_KIND, SecretScanner
from gaugeflow.llm.substring_dedup import remove_duplicate_substrings
from gaugeflow.llm.token_files import read_token_files, write_token_files
from gaugeflow.llm.tokenizing import Encoding, get_tokenizer_path
from gaugeflow.scratch import create_scratch_dir
from gaugeflow.sources.tables import table_path

_N_FOLDS = 5
_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % _N_FOLDS == fold


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (5-word shingles, Jaccard threshold of 0.8)."""
    return classes_with_link_counts(read_corpus_table(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings with a 400-byte window; report bytes removed and a hash of each remaining text."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir), window=400
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on four of the five corpus folds."""
    docs = read_corpus_table(spark, data_dir)
    model = train_language_model(docs.filter(~_in_fold(1)))
    return score_texts(docs, model).select(
        "doc_id",
        _in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances to the nearest corpus language, and quality filter decision."""
    docs = read_corpus_table(spark, data_dir)
    return evaluate_quality(docs, fit_references(docs))


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a ranker trained on preferences from four of the five labelled folds."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(0))
    labels = labels.select("doc_id", col("quality").alias("label"))
    metrics = quality_ranker.compute_text_metrics(read_corpus_table(spark, data_dir))
    ranked = quality_ranker.fit_ranker(
        metrics, quality_ranker.preferences_from_labels(labels)
    ).rank(metrics)
    scored = quality_ranker.threshold(
        ranked, quality_ranker.find_best_drop_fraction(ranked, labels), pass_mark=0.3
    )
    return scored.select(
        "doc_id", _in_fold(0).alias("held_out"), "score", "predicted", "strength"
    )


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 2,048-token sequences, using id 0 as the end-of-document token."""
    return pack_documents(
        docs,
        Encoding(docs.sparkSession, get_tokenizer_path(_TOKENIZER), end_id=0),
        capacity=2048,
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    return pack_training_documents(read_corpus_table(spark, data_dir)).drop("ids")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to flat token files, then read them back and return each document's offset and checksum."""
    output_dir = create_scratch_dir(spark, "tokens")
    encoding = Encoding(spark, get_tokenizer_path(_TOKENIZER), end_id=2)
    write_token_files(read_corpus_table(spark, data_dir), output_dir, encoding)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and minimum match distance.

    Short items can match by chance, so they are reported only in `short_item_ids` and excluded from other columns.
    """
    docs = read_corpus_table(spark, data_dir)
    settings = MatchSettings(exact_short=True)
    matches = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark"), settings
    )
    is_short = col("item_length") < settings.min_length
    matches = matches.groupBy("doc_id").agg(
        sort_array(collect_set(when(~is_short, col("item_id")))).alias("item_ids"),
        F.min(when(~is_short, col("distance"))).alias("distance"),
        sort_array(collect_set(when(is_short, col("item_id")))).alias("short_item_ids"),
    )
    item_ids = coalesce("item_ids", array())
    joined = docs.select("doc_id").join(matches, "doc_id", "left")
    return joined.select(
        "doc_id",
        col("distance").isNotNull().alias("contaminated"),
        size(item_ids).cast("long").alias("n_items"),
        item_ids.alias("item_ids"),
        col("distance").alias("least_distance"),
        coalesce("short_item_ids", array()).alias("short_item_ids"),
    )


def build_corpus_scanner(docs: DataFrame) -> SecretScanner:
    """Build a secret scanner whose randomness model is trained to recognise the ordinary words in `docs`."""
    return SecretScanner(train_randomness_model(generate_labelled_samples(docs)))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets; return counts and a hash of the regex matches, plus the spans of all secrets."""
    docs = read_corpus_table(spark, data_dir)

    def count(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    regex_hits = F.filter("secrets", lambda secret: secret["kind"] != MODEL_KIND)
    digest = sha2(serialize(regex_hits), 256).alias("base_sha256")
    spans = serialize(col("secrets")).alias("spans")
    return (
        build_corpus_scanner(docs)
        .scan(docs)
        .select("doc_id", *map(count, ("assign", "access", "hex")), digest, spans)
    )
