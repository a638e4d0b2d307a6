"""An exact Jaccard similarity join of word shingle sets using vertical partitioning (Rong et al., ICDE 2017).

The global shingle order is range-partitioned into fragments, and each set is split into one segment per fragment. The
overlap of a pair is computed per fragment and then summed. Candidate pairs are pruned by filters with no false
negatives: a prefix filter, a size filter, and a parity sketch that bounds the symmetric difference.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from gaugeflow.functions.fields import column
from gaugeflow.llm.blocks import compute_range_bounds
from gaugeflow.llm.components import connected_components
from gaugeflow.llm.link_counts import count_linked_copies
from gaugeflow.llm.shingles import build_shingle_sets
from gaugeflow.llm.workspace import Workspace, stored, workspace

_SKETCH_WORDS = 16
# To limit join skew, each prefix shingle's posting list is salted into slices of about this many sets.
_SETS_PER_SLICE = 256


@dataclass(frozen=True)
class JaccardSettings:
    """Documents are linked when their `size`-word shingle sets have a Jaccard similarity of at least `percent`%."""

    size: int = 5
    percent: int = 80
    n_fragments: int = 8

    def __post_init__(self) -> None:
        if self.size < 1 or self.n_fragments < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "size and n_fragments must be positive, and percent from 1 to 100"
            )


def near_duplicate_classes(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the minimum id in the connected component) per input row.

    Only ASCII letters are lowercased. A text shorter than the shingle size yields one shingle; a null or blank text
    yields none and has no links. Duplicate rows are treated as copies of each other. A row with a null id has no links
    and a null component.

    Duplicate groups are never expanded into all pairs. Identical sets are deduplicated before the join. Each set is
    first compared with one centre set per prefix shingle, which connects near duplicates with a few links each. A
    second pass verifies only the pairs that are still in different components.
    """
    with workspace(docs.sparkSession) as work:
        join = _PrefixFilterJoin(docs, settings, work)
        return stored(
            join.classes(join.roots()).select("doc_id", "n_shingles", "component_id")
        )


def classes_with_link_counts(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    block_sets: int = 2048,
) -> DataFrame:
    """Return `near_duplicate_classes` plus `n_links`, the exact count of other linked rows, including duplicates.

    All distinct sets within a class are compared pairwise, in blocks of about `block_sets` sets.
    """
    with workspace(docs.sparkSession) as work:
        join = _PrefixFilterJoin(docs, settings, work)
        classes = work.table(join.classes(join.roots()))
        is_linkable = col("doc_id").isNotNull() & col("set_id").isNotNull()
        by_set = classes.filter(is_linkable).groupBy("set_id")
        copy_counts = work.table(
            by_set.agg(
                F.min("component_id").alias("root"), count("*").alias("n_copies")
            )
        )
        link_counts = count_linked_copies(
            join.sets.join(copy_counts, "set_id"), settings.percent, block_sets, work
        )
        total = (col("n_copies") - 1 + coalesce("n_linked", lit(0))).alias("total")
        totals = work.table(
            copy_counts.join(link_counts, "set_id", "left").select(
                col("set_id").alias("node"), total
            )
        )
        n_links = when(is_linkable, col("total")).otherwise(0).alias("n_links")
        return stored(
            classes.join(totals, "node", "left").select(
                "doc_id", "n_shingles", "component_id", n_links
            )
        )


def similar_pairs(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct sets and the row-to-set mapping. See `near_duplicate_classes` for edge cases.

    The links have `left_id` > `right_id`, `n_common` and `n_union`. The mapping has `doc_id`, `n_shingles` and
    `set_id`, which is the minimum id with the same set, or null for an empty set.
    """
    with workspace(docs.sparkSession) as work:
        join = _PrefixFilterJoin(docs, settings, work)
        empty_roots = docs.sparkSession.range(0).select(
            col("id").alias("node"), col("id").alias("root")
        )
        return stored(join.links(join.pairs_across(empty_roots))), stored(join.members)


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep only the document with the minimum id in each near-duplicate class, preserving all columns.

    Duplicate rows are reduced to one. Rows with a null id have no links, so all of them are kept.
    """
    classes = near_duplicate_classes(docs, settings).filter(col("doc_id").isNotNull())
    id_stats = classes.groupBy("doc_id").agg(
        F.min("component_id").alias("first"), count("*").alias("n_rows")
    )
    duplicate_ids = stored(
        id_stats.filter((col("first") != col("doc_id")) | (col("n_rows") > 1))
    )
    repeated_root_ids = duplicate_ids.filter(col("first") == col("doc_id"))
    deduped = docs.join(duplicate_ids, "doc_id", "left_anti")
    if not repeated_root_ids.isEmpty():
        deduped = deduped.union(
            docs.join(repeated_root_ids, "doc_id", "left_semi").dropDuplicates(
                ["doc_id"]
            )
        )
    return deduped.select(*map(column, docs.columns))


class _PrefixFilterJoin:
    """A similarity self-join over candidate sets, which are split into segments and indexed by prefix."""

    def __init__(
        self, docs: DataFrame, settings: JaccardSettings, work: Workspace
    ) -> None:
        self._percent, self._work = settings.percent, work
        shingled = build_shingle_sets(docs, settings.size, work)
        self.members = shingled.members
        linkable = shingled.shared.filter(
            100 * F.size("shared").cast("long") >= self._percent * col("n_shingles")
        )
        sets = work.table(
            linkable.mapInArrow(
                _with_sketches, f"{linkable.schema.toDDL()}, sketch array<long>"
            )
        )
        self.sets = sets.drop("sketch")
        self._segments = _segments(sets, settings.n_fragments)
        n_unshared = (col("n_shingles") - F.size("shared")).alias("n_own")
        self._outlines = sets.select(
            "set_id", struct("n_shingles", n_unshared, "sketch").alias("outline")
        )
        self._prefixes = self._prefix_postings(sets)

    def _prefix_postings(self, sets: DataFrame) -> DataFrame:
        """Build the inverted index of prefix shingles.

        Linked sets always share a shingle that is in both prefixes and in the smaller set's shorter `early` prefix.
        """

        def prefix_length(numerator: int, denominator: int) -> Column:
            min_overlap = expr(
                f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
            )
            return (F.size("shared") - min_overlap + 1).cast("int")

        prefixes = sets.select(
            "set_id",
            (F.size("shared") / col("n_shingles")).alias("shared_part"),
            col("shared")[0].alias("rarest"),
            prefix_length(2 * self._percent, 100 + self._percent).alias("n_early"),
            F.slice("shared", 1, prefix_length(self._percent, 100)).alias("prefix"),
        )
        postings = prefixes.select("*", posexplode("prefix").alias("rank", "shingle"))
        return postings.select(
            "shingle",
            "set_id",
            "shared_part",
            "rarest",
            expr("rank < n_early AS early"),
        )

    def roots(self) -> DataFrame:
        """Return the component `root` of each `node` that is connected to a node with a smaller id."""
        work = self._work
        roots = connected_components(
            self.links(self.pairs_with_centres()).select("left_id", "right_id"), work
        )
        cross_links = work.table(
            self.links(self.pairs_across(roots)).select("left_id", "right_id")
        )
        return (
            roots
            if cross_links.isEmpty()
            else connected_components(roots.union(cross_links), work)
        )

    def classes(self, roots: DataFrame) -> DataFrame:
        """Return `members` with `node` and `component_id` columns added."""
        # Fall back to `doc_id` for rows without a set, to avoid skew on a null join key.
        members = self.members.withColumn("node", coalesce("set_id", "doc_id"))
        component = when(col("doc_id").isNotNull(), coalesce("root", "node"))
        return (
            members.join(roots, "node", "left")
            .withColumn("component_id", component)
            .drop("root")
        )

    def pairs_with_centres(self) -> DataFrame:
        """Pair each set with the centre of each of its prefix shingles: the set with the highest shared fraction."""
        centre = F.max(struct("shared_part", "rarest", "set_id"))["set_id"].alias(
            "centre"
        )
        buckets = self._prefixes.groupBy("shingle").agg(
            centre, count("*").alias("n"), F.max("early").alias("useful")
        )
        centres = self._work.table(
            buckets.filter((col("n") > 1) & col("useful")).select("shingle", "centre")
        )
        pairs = self._prefixes.join(centres, "shingle").filter(
            col("set_id") != col("centre")
        )
        pairs = _distinct_pairs(pairs, "set_id", "centre")
        pairs = pairs.join(self._outlines.toDF("left_id", "left"), "left_id")
        pairs = pairs.join(self._outlines.toDF("right_id", "right"), "right_id")
        return pairs.filter(self._may_link(col("left"), col("right"))).select(
            "left_id", "right_id"
        )

    def pairs_across(self, roots: DataFrame) -> DataFrame:
        """Return all candidate pairs that pass the filters and are in different components according to `roots`.

        For each prefix shingle, only the sets outside its largest component probe the index.
        """
        labels = self._outlines.join(roots.toDF("set_id", "root"), "set_id", "left")
        labels = labels.withColumn("root", coalesce("root", "set_id"))
        postings = self._prefixes.select("shingle", "set_id", "early").join(
            labels.select("set_id", "root"), "set_id"
        )
        sizes = postings.groupBy("shingle", "root").agg(
            count("*").alias("n"), F.max("early").alias("early")
        )
        buckets = sizes.groupBy("shingle").agg(
            F.max(struct("n", "root"))["root"].alias("largest"),
            ceil(F.sum("n") / _SETS_PER_SLICE).alias("n_slices"),
            ((count("*") > 1) & F.max("early")).alias("open"),
        )
        candidate_buckets = self._work.table(buckets.filter("open").drop("open"))
        postings = self._prefixes.select("shingle", "set_id", "early").join(
            candidate_buckets, "shingle"
        )
        postings = self._work.table(postings.join(labels, "set_id"))

        probes = postings.filter(col("root") != col("largest"))
        probes = probes.withColumn(
            "slice", explode(sequence(lit(0), col("n_slices") - 1))
        ).alias("a")
        index = postings.withColumn(
            "slice", pmod(xxhash64("set_id"), col("n_slices"))
        ).alias("b")
        join_cond = expr(
            "a.shingle = b.shingle AND a.slice = b.slice AND (a.early OR b.early)"
        )
        dedup_cond = expr("b.root = b.largest OR b.root < a.root")
        pairs = probes.join(
            index,
            join_cond & dedup_cond & self._may_link(col("a.outline"), col("b.outline")),
        )
        return _distinct_pairs(pairs, "a.set_id", "b.set_id")

    def _may_link(self, left: Column, right: Column) -> Column:
        """Check whether two sets can meet the threshold, given a lower bound on their symmetric difference."""
        hamming = sum(
            bit_count(left["sketch"][i].bitwiseXOR(right["sketch"][i]))
            for i in range(_SKETCH_WORDS)
        )
        size_diff = F.abs(
            left["n_shingles"] - left["n_own"] - right["n_shingles"] + right["n_own"]
        )
        min_diff = left["n_own"] + right["n_own"] + greatest(hamming, size_diff)
        return (100 + self._percent) * min_diff <= (100 - self._percent) * (
            left["n_shingles"] + right["n_shingles"]
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the similarity threshold."""
        left = self._segments.toDF("left_id", "left_size", "fragment", "left")
        right = self._segments.toDF("right_id", "right_size", "fragment", "right")
        segment_pairs = pairs.join(left, "left_id").join(
            right, ["right_id", "fragment"]
        )
        overlaps = segment_pairs.groupBy(
            "left_id", "right_id", "left_size", "right_size"
        ).agg(F.sum(F.size(array_intersect("left", "right"))).alias("n_common"))
        n_union = (col("left_size") + col("right_size") - col("n_common")).alias(
            "n_union"
        )
        overlaps = overlaps.select("left_id", "right_id", "n_common", n_union)
        return overlaps.filter(100 * col("n_common") >= self._percent * col("n_union"))


def _segments(sets: DataFrame, n_fragments: int) -> DataFrame:
    """Split sets into `set_id`, `n_shingles`, `fragment` and `segment` rows, balancing fragments by median shingle."""
    split_points = compute_range_bounds(
        sets, col("shared")[shiftright(F.size("shared"), 1)], n_fragments
    )
    ranges = zip([-1, *split_points], [*split_points, 2**63 - 1])

    def extract_segment(lower: int, upper: int) -> Column:
        return F.filter(
            "shared", lambda shingle: (shingle > lower) & (shingle <= upper)
        )

    segments = posexplode(
        array(*(extract_segment(*bounds) for bounds in ranges))
    ).alias("fragment", "segment")
    return sets.select("set_id", "n_shingles", segments).filter(F.size("segment") > 0)


def _distinct_pairs(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    return df.select(
        greatest(col_a, col_b).alias("left_id"), least(col_a, col_b).alias("right_id")
    ).distinct()


def _with_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append a parity `sketch` column to each batch.

    Each shared shingle flips one bit, so the Hamming distance is a lower bound on the size of the symmetric difference.
    """
    n_bits = 64 * _SKETCH_WORDS
    for batch in batches:
        row_indices = np.repeat(
            np.arange(len(batch)), batch["shared"].value_lengths().to_numpy()
        )
        bits = batch["shared"].flatten().to_numpy() % n_bits
        words = np.zeros(len(batch) * _SKETCH_WORDS, np.int64)
        np.bitwise_xor.at(
            words, row_indices * _SKETCH_WORDS + bits // 64, 1 << bits % 64
        )
        yield batch.append_column(
            "sketch",
            pa.ListArray.from_arrays(np.arange(len(batch) + 1) * _SKETCH_WORDS, words),
        )
