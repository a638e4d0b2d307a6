"""Parse logs that share a layout and differ only in their values.

A producer always writes its keys in the same order, so a log with a known layout needs no JSON parser. A single regex
match validates it, and each value is at a fixed offset from the surrounding quotes.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import getitem

import numpy as np
import pyarrow as pa

_KEY_OR_VALUE = re.compile(rb'"[^"]*"\s*:|("[^"]*"|[-0-9][-+.0-9eE]*)')

# Larger layouts would produce a regex that is slow to match.
_MAX_BYTES = 4000
_MAX_VALUES = 128

# Values that all parsers read identically: moderately sized numbers (except the integer -0) and UTF-8 without escapes.
_FRACTION = r"\.[0-9]{1,24}"
_NUMBER = rf"(?:-?[1-9][0-9]{{0,18}}(?:{_FRACTION})?|-?0{_FRACTION}|0)(?:[eE][+-]?[0-9]{{1,2}})?"
_TEXT = r"(?:[\x20\x21\x23-\x5b\x5d-\x7f]|[\xc2-\xdf][\x80-\xbf]|[\xe1-\xec][\x80-\xbf]{2})*"

# A position in a log as (quote index, byte offset from that quote). The end of the log counts as the last quote.
_ValueBoundary = tuple[int, int]


@dataclass(frozen=True)
class Layout:
    """A byte-level regex `pattern`, plus the boundaries of the `asset` and `features` values in matching logs."""

    pattern: str
    asset: tuple[_ValueBoundary, _ValueBoundary]
    features: tuple[tuple[_ValueBoundary, _ValueBoundary], ...]

    @classmethod
    def of(
        cls, payload: bytes, paths: Sequence[str], asset_path: str
    ) -> "Layout | None":
        """Infer the layout of a short JSON object with an asset ID, all features, and no escapes or duplicate keys."""
        if len(payload) > _MAX_BYTES or b"\\" in payload:
            return None
        value_spans = [
            match.span(1) for match in _KEY_OR_VALUE.finditer(payload) if match[1]
        ]
        if (
            not value_spans
            or len(value_spans) + payload.count(b"{") + payload.count(b"[")
            > _MAX_VALUES
        ):
            return None
        # Replace each value with its index, so that resolving a path yields the index of its value.
        *prefixes, suffix = _get_text_between_spans(payload, value_spans)
        indexed_json = (
            b"".join(
                b"%b %d " % (prefix, index) for index, prefix in enumerate(prefixes)
            )
            + suffix
        )
        try:
            document = json.loads(
                indexed_json.decode(),
                object_pairs_hook=_reject_duplicate_keys,
                parse_constant=_reject_non_json_constant,
            )
            asset_index, *feature_indices = (
                reduce(getitem, path.split("."), document)
                for path in (asset_path, *paths)
            )
        except (ValueError, KeyError, TypeError):
            return None
        is_quoted = [payload.startswith(b'"', start) for start, _ in value_spans]
        if (
            any(type(index) is not int for index in (asset_index, *feature_indices))
            or not is_quoted[asset_index]
        ):
            return None

        value_spans = [
            (start + quoted, end - quoted)
            for (start, end), quoted in zip(value_spans, is_quoted, strict=True)
        ]
        value_patterns = [
            _TEXT if quoted and index not in feature_indices else _NUMBER
            for index, quoted in enumerate(is_quoted)
        ]
        literals = [
            r"\x" + segment.hex(" ").replace(" ", r"\x")
            for segment in _get_text_between_spans(payload, value_spans)
        ]
        pattern = "^" + "".join(
            literal + value_pattern
            for literal, value_pattern in zip(
                literals, [*value_patterns, "$"], strict=True
            )
        )
        return cls(
            pattern,
            _locate_value_boundaries(payload, *value_spans[asset_index]),
            tuple(
                _locate_value_boundaries(payload, *value_spans[index])
                for index in feature_indices
            ),
        )

    def read(self, payloads: pa.LargeBinaryArray) -> tuple[pa.Array, np.ndarray]:
        """Extract each log's asset ID and features. `payloads` must be non-empty and all match the pattern."""
        _, offsets, data = payloads.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(payloads) + 1, 8 * payloads.offset
        )
        quote_positions = offsets[0] + np.flatnonzero(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] == ord('"')
        )
        anchors = np.column_stack(
            [quote_positions.reshape(len(payloads), -1), offsets[1:]]
        )

        def extract_values(
            spans: Sequence[tuple[_ValueBoundary, _ValueBoundary]],
        ) -> pa.Array:
            anchor_indices, relative_offsets = np.reshape(spans, (-1, 2)).T
            bounds = (anchors.take(anchor_indices, axis=1) + relative_offsets).ravel()
            values_and_gaps = pa.LargeStringArray.from_buffers(
                len(bounds) - 1, pa.py_buffer(bounds), data
            )
            return values_and_gaps.take(np.arange(0, len(bounds), 2))

        sorted_spans = sorted(set(self.features))
        feature_values = (
            extract_values(sorted_spans)
            .cast(pa.float64())
            .to_numpy()
            .reshape(len(payloads), -1)
        )
        return extract_values([self.asset]).cast(pa.string()), feature_values.take(
            list(map(sorted_spans.index, self.features)), axis=1
        )


def _get_text_between_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    starts, ends = zip(*spans, strict=True)
    return [
        text[gap_start:gap_end]
        for gap_start, gap_end in zip((0, *ends), (*starts, len(text)), strict=True)
    ]


def _locate_value_boundaries(
    text: bytes, start: int, end: int
) -> tuple[_ValueBoundary, _ValueBoundary]:
    """Locate a member's value relative to the nearest quote on each side. No other value can lie between those quotes."""
    n_quotes_before = text.count(b'"', 0, start)
    next_quote_position = (text + b'"').index(b'"', end)
    return (n_quotes_before - 1, start - text.rindex(b'"', 0, start)), (
        n_quotes_before,
        end - next_quote_position,
    )


def _reject_duplicate_keys(members: list[tuple[str, object]]) -> dict[str, object]:
    if len(values_by_key := dict(members)) < len(members):
        raise ValueError("a key is repeated")
    return values_by_key


def _reject_non_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
