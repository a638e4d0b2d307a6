"""Fast path for extracting the asset ID and features from valid logs.

To distinguish numbers from other text, Spark's JSON reader must re-serialize each value for a regex match and a cast.
That is many times more expensive than Arrow's reader, so it is only the fallback for logs this module cannot validate.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import json as arrow_json
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StringType

from gaugeflow.functions import strict_json
from gaugeflow.ml.log_layouts import Layout

# JSON parsers disagree on oversized numbers, the integer -0 and surrogates, and have different size and depth limits.
_AMBIGUOUS_JSON = r"[:,\[]\s*-?[0-9.]+[eE]\+?[0-9]{3}|[0-9]{100}|:\s*-0[^.eE]|\\u[dD]"
_MAX_BYTES = 50_000
_MAX_DEPTH = 4

# Arrow's regex engine never backtracks and does not support possessive quantifiers.
_NUMBER = re.sub(r"(?<=[*+])\+", "", strict_json.NUMBER_PATTERN)
_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
_WHITESPACE = r"[ \t\r\n]*"

# Arrow rejects an entire group if one log has a duplicate key. A rejected group is bisected down to a few logs.
_LOGS_PER_GROUP = 512
_SMALL_GROUP_SIZE = 16

# In batches larger than one group, sample this many logs to infer layouts. A regex only pays off if several share one.
_LAYOUT_SAMPLE_SIZE = 24
_MIN_LOGS_PER_LAYOUT = 3

# Row indices, asset IDs and features for a set of valid logs.
_ParsedLogs = tuple[np.ndarray, pa.Array, np.ndarray]


def sound_log(payload: Column, paths: Sequence[str], asset_path: str) -> Column:
    """Parse `payload` into a struct of `asset_id` and `features`. Both are null unless the log is definitely scorable."""

    @arrow_udf("struct<asset_id: string, features: array<double>>")
    def read(payloads: pa.Array) -> pa.Array:
        return parse_valid_logs(payloads, paths, asset_path)

    return read(payload)


def parse_valid_logs(
    payloads: pa.Array, paths: Sequence[str], asset_path: str
) -> pa.Array:
    """Compute the `sound_log` struct for each payload in an Arrow batch."""
    rows, asset_ids, features = zip(
        *_parse_by_layout(payloads.cast(pa.large_binary()), paths, asset_path),
        strict=True,
    )
    rows = np.concatenate(rows)
    asset_ids = pa.concat_arrays(asset_ids)
    features = np.concatenate(features)
    feature_lists = pa.FixedSizeListArray.from_arrays(
        features.ravel(), len(paths)
    ).cast(pa.list_(pa.float64()))
    result_indices = np.full(len(payloads), -1)
    result_indices[rows] = np.arange(len(rows))
    result_indices = pa.array(result_indices, mask=result_indices < 0)
    return pa.StructArray.from_arrays(
        [asset_ids.take(result_indices), feature_lists.take(result_indices)],
        ["asset_id", "features"],
    )


def _parse_by_layout(
    payloads: pa.Array, paths: Sequence[str], asset_path: str
) -> Iterator[_ParsedLogs]:
    """Yield the valid logs for each common layout, then those found by parsing the remaining payloads as JSON."""
    is_pending = pc.binary_length(payloads).fill_null(0).to_numpy() <= _MAX_BYTES
    for layout in _infer_common_layouts(payloads, paths, asset_path):
        if len(rows := np.flatnonzero(is_pending & _matches(payloads, layout.pattern))):
            is_pending[rows] = False
            yield rows, *layout.read(payloads.take(rows))
    unmatched_rows = np.flatnonzero(is_pending)
    rows, asset_ids, features = _parse_as_json(
        payloads.take(unmatched_rows), paths, asset_path
    )
    yield unmatched_rows[rows], asset_ids, features


def _infer_common_layouts(
    payloads: pa.Array, paths: Sequence[str], asset_path: str
) -> list[Layout]:
    if len(payloads) <= _LOGS_PER_GROUP:
        return []
    sample = payloads.take(
        np.linspace(0, len(payloads) - 1, _LAYOUT_SAMPLE_SIZE, dtype=np.intp)
    )
    layout_counts = Counter(
        Layout.of(payload, paths, asset_path)
        for payload in sample.drop_null().to_pylist()
    )
    return [
        layout
        for layout, n_logs in layout_counts.items()
        if layout and n_logs >= _MIN_LOGS_PER_LAYOUT
    ]


def _parse_as_json(
    payloads: pa.Array, paths: Sequence[str], asset_path: str
) -> _ParsedLogs:
    """Parse payloads of any layout with Arrow's JSON reader and return the valid logs."""
    rows, texts = _filter_and_normalize_logs(payloads, paths, asset_path)
    schema = to_arrow_schema(
        strict_json.build_nested_schema(
            {asset_path: StringType()} | dict.fromkeys(paths, DoubleType())
        )
    )
    groups = (
        texts[start : start + _LOGS_PER_GROUP]
        for start in range(0, len(texts), _LOGS_PER_GROUP)
    )
    chunks = [chunk for group in groups for chunk in _documents(group, schema)]
    documents = pa.chunked_array(chunks, pa.struct(schema)).combine_chunks()
    asset_ids, *feature_columns = (
        pc.struct_field(documents, path.split(".")) for path in (asset_path, *paths)
    )
    features = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in feature_columns]
    )
    is_valid = np.isfinite(features).all(axis=1) & asset_ids.is_valid().to_numpy(
        zero_copy_only=False
    )
    return rows[is_valid], asset_ids.filter(is_valid), features[is_valid]


def _filter_and_normalize_logs(
    payloads: pa.Array, paths: Sequence[str], asset_path: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and text of payloads that are a single unambiguous JSON object, unquoting numeric features."""
    is_within_limit = pc.binary_length(payloads).fill_null(0).to_numpy() <= _MAX_BYTES
    is_object = is_within_limit & _matches(
        payloads, f"^{_WHITESPACE}{_build_object_pattern(_MAX_DEPTH)}{_WHITESPACE}$"
    )
    asset_keys, *feature_keys = (path.split(".") for path in (asset_path, *paths))
    feature_prefix = _build_key_pattern(keys[-1] for keys in feature_keys)
    asset_prefix = _build_key_pattern(asset_keys[-1:])
    parent_prefix = _build_key_pattern(
        key for keys in (asset_keys, *feature_keys) for key in keys[:-1]
    )
    wrong_type_pattern = (
        rf'{feature_prefix}[^-0-9\s]|{asset_prefix}[^"\s]|{parent_prefix}[^{{\s]'
    )

    reject_pattern = f"{_AMBIGUOUS_JSON}|{wrong_type_pattern}"
    may_be_quoted = _matches(payloads, reject_pattern)
    clean_rows = np.flatnonzero(is_object & ~may_be_quoted)
    quoted_rows = np.flatnonzero(is_object & may_be_quoted)
    unquoted = pc.replace_substring_regex(
        payloads.take(quoted_rows), f'({feature_prefix})"({_NUMBER})"', r"\1\2"
    )
    is_clean = ~_matches(unquoted, reject_pattern)
    texts = [
        array.to_numpy(zero_copy_only=False)
        for array in (payloads.take(clean_rows), unquoted.filter(is_clean))
    ]
    return np.concatenate([clean_rows, quoted_rows[is_clean]]), np.concatenate(texts)


def _build_key_pattern(keys: Iterable[str]) -> str:
    """Build a regex matching any of `keys` in a JSON object, up to the start of its value."""
    return f'[{{,]{_WHITESPACE}"(?:{"|".join(map(re.escape, sorted(set(keys))))})"{_WHITESPACE}:{_WHITESPACE}'


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _build_object_pattern(depth: int) -> str:
    """Build a regex matching a strict JSON object nested at most `depth` levels deep."""

    def comma_separated(item: str) -> str:
        return f"{_WHITESPACE}(?:{item}{_WHITESPACE}(?:,{_WHITESPACE}{item}{_WHITESPACE})*)?"

    def object_of(value: str) -> str:
        return (
            r"\{"
            + comma_separated(f"{_STRING}{_WHITESPACE}:{_WHITESPACE}{value}")
            + r"\}"
        )

    value = scalar = f"(?:{_NUMBER}|{_STRING}|true|false|null)"
    for _ in range(depth - 1):
        value = rf"(?:{scalar}|{object_of(value)}|\[{comma_separated(value)}\])"
    return object_of(value)


def _documents(texts: np.ndarray, schema: pa.Schema) -> Iterator[pa.Array]:
    """Parse `texts` into struct arrays in input order. Bisect on failure and yield nulls for small groups that fail."""
    json_lines = b"\n".join([*texts, b""])
    read_options = arrow_json.ReadOptions(
        use_threads=False, block_size=len(json_lines) + 1
    )
    parse_options = arrow_json.ParseOptions(
        explicit_schema=schema, unexpected_field_behavior="ignore"
    )
    try:
        table = arrow_json.read_json(
            pa.BufferReader(json_lines), read_options, parse_options
        )
        table.validate(full=True)
    except pa.ArrowInvalid:
        if len(texts) <= _SMALL_GROUP_SIZE:
            yield pa.nulls(len(texts), pa.struct(schema))
        else:
            for half in np.array_split(texts, 2):
                yield from _documents(half, schema)
    else:
        yield from table.to_struct_array().chunks
