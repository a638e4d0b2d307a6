"""Detect and redact secrets using regex patterns and a randomness model, in Spark SQL and without a shuffle."""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from gaugeflow.llm.secret_model import TOKEN_CHAR_PATTERN, RandomnessModel

MODEL_KIND = "random"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"

_SCAN_BLOCK_SIZE = 128


@dataclass(frozen=True)
class SecretScanner:
    """Detects four kinds of secrets. Spans of the same kind are matched left to right and never overlap.

    - `assign`: a name such as password or token with a value of six or more characters (the span includes the name);
    - `access`: a cloud access key id;
    - `hex`: 24 or more lowercase hexadecimal digits;
    - `random`: a token of `min_length` or more characters whose mean log-likelihood ratio is at least `min_score`.
    """

    model: RandomnessModel
    min_length: int = 20
    min_score: float = 0.3

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `secrets` (empty for null or clean text) for every input row, regardless of its id.

        Each secret has a `kind`, a `start` and an exclusive `end`, with offsets in code points. Secrets are sorted by
        start, then by kind in the order listed in the class docstring.
        """
        # Wrap in a generator so that the optimizer does not re-evaluate the scan for each use of its result.
        return docs.select("doc_id", explode(array(self._secrets())).alias("secrets"))

    def redact(self, docs: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
        """Replace each run of overlapping secrets in `text` with one `marker`. Keeps all rows, columns and nulls."""

        def replace_spans(
            secrets: Column, max_ends: Column, characters: Column
        ) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                return array_join(F.slice(characters, start + 1, end - start), "")

            def build_segment(secret: Column, index: Column) -> Column:
                starts_run = (index == 0) | (secret["start"] > max_ends[index])
                return when(
                    starts_run,
                    concat(slice_text(max_ends[index], secret["start"]), lit(marker)),
                )

            tail = slice_text(element_at(max_ends, -1), size(characters))
            return concat(array_join(transform(secrets, build_segment), ""), tail)

        def redact_text(secrets: Column) -> Column:
            max_ends = array_prepend(_prefix_scan(secrets["end"], greatest), 0)
            redacted = _let(replace_spans, secrets, max_ends, split("text", ""))
            return when(size(secrets) > 0, redacted).otherwise(col("text"))

        return docs.withColumn("text", _let(redact_text, self._secrets()))

    def _secrets(self) -> Column:
        rules = {
            "assign": (
                _ASSIGNMENT_PATTERN,
                lambda match: length(_extract_assigned_value(match))
                >= _MIN_ASSIGNED_LENGTH,
            ),
            "access": (_ACCESS_KEY_PATTERN, lambda _: lit(True)),
            "hex": (_HEX_PATTERN, lambda _: lit(True)),
            MODEL_KIND: (
                f"(?<!{TOKEN_CHAR_PATTERN}){TOKEN_CHAR_PATTERN}{{{max(self.min_length, 2)},}}",
                lambda match: self.model.score(match) >= self.min_score,
            ),
        }
        spans = sort_array(
            concat(
                *(_find_spans(rank, *rule) for rank, rule in enumerate(rules.values()))
            )
        )
        return transform(
            spans,
            lambda span: struct(
                lit(list(rules))[span["rank"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )


def _extract_assigned_value(assignment: Column) -> Column:
    return regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2)


def _find_spans(
    rank: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Find spans of `text` that match `pattern` and satisfy `predicate`. Offsets come from match and gap lengths."""
    text = coalesce("text", lit(""))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )

        def to_span(match: Column, end: Column) -> Column:
            fields = (
                (end - length(match)).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
            )
            return when(predicate(match), struct(*fields))

        return when(
            size(matches) > 0, array_compact(zip_with(matches, ends, to_span))
        ).otherwise(array())

    return _let(locate_matches, regexp_extract_all(text, lit(pattern), 0))


def _let(func: Callable[..., Column], *values: Column) -> Column:
    """Return `func(*values)`, evaluating each value only once no matter how often it is referenced."""
    bindings = struct(*(value.alias(f"value_{i}") for i, value in enumerate(values)))
    return transform(
        array(bindings),
        lambda bound: func(*(bound[f"value_{i}"] for i in range(len(values)))),
    )[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of a non-empty array. Works in blocks because each append copies the array."""

    def scan_from_zero(numbers: Column) -> Column:
        def accumulate(acc: Column, number: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), number))

        return aggregate(numbers, array(lit(0)), accumulate)

    def merge_blocks(blocks: Column) -> Column:
        bases = F.slice(
            scan_from_zero(transform(blocks, lambda block: element_at(block, -1))),
            1,
            size(blocks),
        )

        def apply_base(block: Column, base: Column) -> Column:
            return transform(
                F.slice(block, 2, _SCAN_BLOCK_SIZE),
                lambda number: combine(base, number),
            )

        return flatten(zip_with(blocks, bases, apply_base))

    def scan_blocks(numbers: Column) -> Column:
        starts = sequence(lit(1), size(numbers), lit(_SCAN_BLOCK_SIZE))
        return _let(
            merge_blocks,
            transform(
                starts, lambda i: scan_from_zero(F.slice(numbers, i, _SCAN_BLOCK_SIZE))
            ),
        )

    return _let(scan_blocks, values)
