"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Zwölf  ÉCLAIRS 😀 \x00x",
    "y" * 70 + " " + "y" * 71,
]

# Column names that the operators also use, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "anchor component_id count digest end findings held_out kept label length n_shingles n_words node offset passage "
    "piece position quality root score scores secrets set_id shard shingle spans start verdict"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with a few English stop words."""
    rng = random.Random(seed)
    syllables = "ta ren mo li sun ke bor da vi nel ur so".split()
    stop_words = "the the the of of and to in a is".split()
    words = (
        (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.08) for word in words)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame with many extra columns that no operator reads."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        3
    )
    metadata_columns = {
        "lang": lit("en"),
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    return docs_df.withColumns(
        metadata_columns | {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.collect()}
