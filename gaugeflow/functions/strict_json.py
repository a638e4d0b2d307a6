"""Strict JSON object parsing in the JVM. For duplicate keys, the last value is used.

Spark's parsers reject NaN, single quotes and comments, or can be configured to. This module works around their other
deviations from strict JSON: they parse oversized numbers as infinity, drop the sign of `-0.0`, and ignore trailing
content after the first value. To detect trailing content, each input's hash is appended as a sentinel, which a parser
that stops early never reaches. An escaped lone surrogate, which UTF-8 cannot encode, is parsed as a question mark.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    concat,
    expr,
    from_json,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructField, StructType

from gaugeflow.session import set_defaults

NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
# Spark only exposes duplicate key handling as a session setting.
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_CLOSING_BRACE_PATTERN = r"\}[ \t\r\n]*+\z"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# A number can only overflow a double if its exponent has at least three digits or it has over 200 digits itself.
# That many digits must fill an aligned 100-character block of the text, which is much faster to search for.
_LONG_EXPONENT_PATTERN = r"[eE]\+?[0-9]{3}"
_LONG_NUMBER_PATTERN = r"(?s)^(?:.{100})*?[0-9]{100}"
_NEGATIVE_ZERO_PATTERN = r"-0\.0++(?![0-9eE])"
_UP_TO_NEGATIVE_ZERO_PATTERN = rf'\G(?:{_STRING_PATTERN}|[^"-]++|(?!{_NEGATIVE_ZERO_PATTERN})-)*+{_NEGATIVE_ZERO_PATTERN}'


def members(spark: SparkSession, text: Column) -> Column:
    """Parse the top-level members into a map of variants. Return null unless `text` is exactly one JSON object."""
    return _parse_via_variant(spark, text, "map<string,variant>")


def as_struct(
    spark: SparkSession, text: Column, types: Mapping[str, DataType]
) -> Column:
    """Extract dotted, case-sensitive paths into nested structs. Return null unless `text` is exactly one JSON object.

    `types` maps each path to variant, or to string to read any value as text. Missing values are null.
    """
    schema = build_nested_schema(types)
    sentinel = xxhash64(text)
    # `from_json` is three times as fast as variant parsing. Use its result if it reports no error and finds the
    # sentinel, appended as the last member, in the top-level object.
    text_with_sentinel = regexp_replace(
        text,
        _CLOSING_BRACE_PATTERN,
        concat(lit(',"_seal":'), sentinel.cast("string"), lit("}")),
    )
    fast_path = from_json(
        text_with_sentinel,
        StructType(list(schema)).add("_seal", "long").add("_error", "string"),
        _STRICT_JSON_OPTIONS,
    )
    fallback = _parse_via_variant(spark, text, f"struct<{schema.toDDL()}>")

    def validate_or_fall_back(parsed: Column) -> Column:
        is_valid = (
            (parsed["_seal"] == sentinel)
            & parsed["_error"].isNull()
            & ~_has_oversized_number(text)
        )
        return when(is_valid, parsed.dropFields("_seal", "_error")).otherwise(fallback)

    return transform(array(fast_path), validate_or_fall_back)[0]


def build_nested_schema(types: Mapping[str, DataType]) -> StructType:
    """Build a nested struct schema from a mapping of dotted paths to data types."""
    children: dict[str, dict[str, DataType]] = {}
    for path, data_type in types.items():
        key, _, subpath = path.partition(".")
        children.setdefault(key, {})[subpath] = data_type
    return StructType(
        [
            StructField(key, child_types.get("") or build_nested_schema(child_types))
            for key, child_types in children.items()
        ]
    )


def _parse_via_variant(spark: SparkSession, text: Column, data_type: str) -> Column:
    set_defaults(spark, {_ALLOW_DUPLICATE_KEYS_CONF: "true"})
    if spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF).lower() != "true":
        raise ValueError(
            f"the session has turned off {_ALLOW_DUPLICATE_KEYS_CONF}, so sound payloads would count as malformed"
        )
    sentinel = xxhash64(text)
    pair = try_parse_json(
        concat(
            lit("["),
            _preserve_negative_zeros(text),
            lit(","),
            sentinel.cast("string"),
            lit("]"),
        )
    )

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = (
            try_variant_get(parsed, "$[1]", "bigint") == sentinel
        ) & ~_has_oversized_number(text)
        return when(is_valid, try_variant_get(parsed, "$[0]", data_type))

    return transform(array(pair), extract_if_valid)[0]


def _has_oversized_number(text: Column) -> Column:
    magnitudes = regexp_extract_all(
        text, lit(rf"{_STRING_PATTERN}|([0-9][0-9.eE+-]*+)"), 1
    )
    max_magnitude = array_max(array_remove(magnitudes, "").try_cast("array<double>"))
    return (
        text.rlike(_LONG_EXPONENT_PATTERN) | text.rlike(_LONG_NUMBER_PATTERN)
    ) & max_magnitude.eqNullSafe(math.inf)


def _preserve_negative_zeros(text: Column) -> Column:
    """Append an exponent to each `-0.0` outside strings so that it is parsed as a double instead of a decimal."""
    has_negative_zero = text.contains("-0.0") & text.rlike(_NEGATIVE_ZERO_PATTERN)
    return when(
        has_negative_zero, regexp_replace(text, _UP_TO_NEGATIVE_ZERO_PATTERN, "$0e0")
    ).otherwise(text)


def scalar_type(value: Column) -> Column:
    """Return a variant's type: `bigint`, `double`, `string` or `boolean`, or null for null, nested or missing values.

    A number is a `bigint` if it is written without a fraction or exponent and fits in 64 bits.
    """
    types = "map('BIGINT', 'bigint', 'DECIMAL', 'double', 'DOUBLE', 'double', 'STRING', 'string', 'BOOLEAN', 'boolean')"
    return expr(types)[substring_index(schema_of_variant(value), "(", 1)]


def is_number(value: Column) -> Column:
    return scalar_type(value).isin("bigint", "double")


def as_string(value: Column) -> Column:
    """Return the unescaped value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))
