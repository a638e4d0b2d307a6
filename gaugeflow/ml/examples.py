"""Training examples: rows with a unique `row_id`, a `label` and an array of `features`."""

from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    expr,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from gaugeflow.functions.numbers import is_finite
from gaugeflow.operators.frames import collect_settings
from gaugeflow.schemas import FEATURE_COLUMNS, LABELS

# The fraction of each label that is held out for testing, and the sampling seed.
TEST_FRACTION = 0.2
SEED = 20

_BUCKET_BITS = 16


def from_table(
    training_set: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Build examples from a table with one column per feature, keeping rows with finite features and a known label."""
    features = expr(f"array({', '.join(f'`{name}`' for name in columns)})").alias(
        "features"
    )
    # Filtering on the array would make Spark build it twice more per row, even when only ids and labels are selected.
    is_valid = reduce(
        and_, (is_finite(f"`{name}`") for name in columns), col("label").isin(*LABELS)
    )
    return training_set.filter(is_valid).select("row_id", "label", features)


def from_lines(parsed_lines: DataFrame) -> DataFrame:
    """Build examples from the valid lines of parsed training files."""
    return parsed_lines.filter("status = 'ok'").select(
        col("line_id").alias("row_id"), "label", "features"
    )


def to_table(
    examples: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Expand the `features` array into one column per feature."""
    return examples.selectExpr(
        "row_id",
        *(f"features[{i}] AS `{name}`" for i, name in enumerate(columns)),
        "label",
    )


def union_examples(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union examples from several sources, prefixing each `row_id` with its source index to keep ids unique."""
    combined = first.withColumn("row_id", concat(lit("0:"), "row_id"))
    for source_index, other in enumerate(others, start=1):
        combined = combined.unionByName(
            other.withColumn("row_id", concat(lit(f"{source_index}:"), "row_id"))
        )
    return combined


def stratified_split(
    examples: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    on_count: Callable[[int], None] | None = None,
) -> DataFrame:
    """Add `split_side`: `test` for a random `test_fraction` of each label, rounded up, and `train` for the rest.

    Rows are sampled by a seeded hash of their id, so the split is independent of row order and file layout. Labels can
    be heavily skewed, so none is fully sorted: a histogram of the hashes locates the bucket containing the cutoff,
    only that bucket is ranked, and the last held-out hash becomes the threshold in a simple per-row predicate.

    `on_count` is called with the number of examples, without rescanning the input.
    """
    if not 0 < test_fraction < 1:
        raise ValueError("the test share must lie between 0 and 1")
    # Validating a row reads all its features, so cache the ids for the two passes over them.
    ids = examples.select("row_id", "label").persist()
    try:
        is_test = _is_test_row(ids, test_fraction, seed)
        if on_count:
            on_count(ids.count())
    finally:
        ids.unpersist()
    return examples.withColumn("split_side", when(is_test, "test").otherwise("train"))


def _is_test_row(examples: DataFrame, test_fraction: float, seed: int) -> Column:
    id_hash = xxhash64(lit(seed), "row_id")
    bucket = shiftright(id_hash, 64 - _BUCKET_BITS)
    sort_key = struct(id_hash.alias("draw"), "row_id")
    label_window = Window.partitionBy("label")

    n_test = ceil(F.sum("count").over(label_window) * lit(Decimal(str(test_fraction))))
    n_preceding = F.sum("count").over(label_window.orderBy("bucket")) - col("count")
    histogram = examples.groupBy("label", bucket.alias("bucket")).count()
    cutoff_buckets = histogram.withColumn("wanted", n_test - n_preceding).filter(
        "wanted BETWEEN 1 AND count"
    )

    n_needed = lit(None).cast("bigint")
    for row in collect_settings(cutoff_buckets):
        n_needed = when(
            (col("label") == row.label) & (bucket == row.bucket), int(row.wanted)
        ).otherwise(n_needed)
    candidates = examples.select(
        "label", sort_key.alias("ticket"), n_needed.alias("wanted")
    ).filter("wanted IS NOT NULL")
    cutoffs = candidates.withColumn(
        "rank", row_number().over(label_window.orderBy("ticket"))
    ).filter("rank = wanted")

    is_test = lit(False)
    for row in collect_settings(cutoffs):
        in_range = (id_hash < row.ticket.draw) | (
            (id_hash == row.ticket.draw) & (col("row_id") <= row.ticket.row_id)
        )
        is_test |= (col("label") == row.label) & in_range
    return is_test


def select_split(split_df: DataFrame, name: str) -> DataFrame:
    """Return the `train` or `test` rows of a split."""
    return split_df.filter(col("split_side") == name)
