"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes a session, the previous stage's output and the data directory. Its result is checkpointed to shared
storage, so losing an executor recomputes at most the current stage.

Every stage accepts arbitrary rows. Empty input yields empty output, and extra columns pass through unchanged until
packing, regardless of their names. The first stage drops null and blank texts; later stages keep them, and they are
packed as just the end token id. Only the second stage removes duplicate rows. Rows are never dropped for having a null
id, language or source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gaugeflow.llm.decontamination import MatchSettings, drop_contaminated
from gaugeflow.llm.jaccard_join import drop_near_duplicates
from gaugeflow.llm.jobs import (
    build_corpus_scanner,
    read_corpus_table,
    pack_training_documents,
)
from gaugeflow.llm.quality_rules import fit_references, drop_low_quality
from gaugeflow.llm.workspace import stored, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short or repetitive, or that match none of the corpus languages."""
    return drop_low_quality(docs, fit_references(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Short items require an exact, whole-word match."""
    return drop_contaminated(
        docs,
        read_corpus_table(spark, sf_dir, "benchmark"),
        MatchSettings(exact_short=True),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. No documents are dropped."""
    return (
        build_corpus_scanner(docs)
        .redact(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    return pack_training_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. The result is empty if the input is empty or fully filtered out."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with workspace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return stored(last_stage(spark, docs, sf_dir))
