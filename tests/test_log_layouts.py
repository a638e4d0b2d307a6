"""Tests for layout-based log parsing. All logs are synthetic, and many are deliberately corrupted."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from gaugeflow.ml import logs, sound_logs
from gaugeflow.ml.log_layouts import Layout
from gaugeflow.ml.sound_logs import parse_valid_logs
from tests.test_sound_logs import LAYOUT, PATHS, VALUES, parse_log_texts


def make_layout_variants(asset, value):
    reordered = {
        "c": "3",
        "notes": [{"x": None}, 7, "}{:,"],
        "asset": asset,
        "log": {"b": 2.5, "a": value},
    }
    indented = json.dumps(reordered, indent=1, ensure_ascii=False) + "\r\n"
    return [
        LAYOUT % (f'"{asset}"', value, 0),
        LAYOUT % (f'"{asset}"', f'"{value}"', '"12:00"'),
        indented,
    ]


def test_common_layouts_bypass_json_parser(monkeypatch):
    def record_batch_size(texts, schema):
        batch_sizes.append(len(texts))
        return original_documents(texts, schema)

    original_documents = sound_logs._documents
    batch_sizes = []
    rng = random.Random(0)
    monkeypatch.setattr(sound_logs, "_documents", record_batch_size)
    readings = [
        ("é機"[: n % 3] * (n % 5), rng.uniform(-1, 1) * 10.0 ** rng.randint(-90, 90))
        for n in range(900)
    ]
    texts = [
        make_layout_variants(*reading)[n // 300] for n, reading in enumerate(readings)
    ]
    texts[5] = LAYOUT % (f'"{readings[5][0]}"', readings[5][1], "[true]")
    actual = parse_valid_logs(
        pa.array(["cut off", None, *texts])[1:], PATHS, "asset"
    ).to_pylist()
    assert actual[0] == {"asset_id": None, "features": None}
    assert actual[1:] == [
        {"asset_id": asset, "features": [value, 2.5, 3]} for asset, value in readings
    ]
    assert batch_sizes == [1]


def test_layout_parser_matches_fallback_parser_on_accepted_logs(spark, monkeypatch):
    texts = [
        LAYOUT % parts
        for value in VALUES
        for parts in ((value, 1, 0), ('"x"', value, 0), ('"x"', 1, value))
    ]
    texts += [
        "",
        "{}",
        "[1]",
        "1",
        "\ufeff" + LAYOUT % ('"x"', 1, 0),
        LAYOUT % ('"x"', 1, "[" * 1100 + "]" * 1100),
    ]
    for text in make_layout_variants("x", -10.5):
        edits = [
            (pos, n_deleted, token)
            for pos in range(len(text))
            for n_deleted in (0, 1)
            for token in ("", *'"\\{}[,:0-e \n\f')
        ]
        texts += [
            text[:pos] + token + text[pos + n_deleted :]
            for pos, n_deleted, token in edits
        ]
    null_struct = lit(None).cast("struct<asset_id: string, features: array<double>>")
    monkeypatch.setattr(logs, "sound_log", lambda *_: null_struct)
    fallback_rows = parse_log_texts(spark, texts)
    payloads = pa.array(texts, pa.large_binary())
    accepted_indices = set()

    for layout in {Layout.of(text.encode(), PATHS, "asset") for text in texts} - {None}:
        if (
            indices := sound_logs._matches(payloads, layout.pattern)
            .nonzero()[0]
            .tolist()
        ):
            assets, features = layout.read(payloads.take(indices))
            expected = [
                (fallback_rows[i]["asset_id"], fallback_rows[i]["features"])
                for i in indices
            ]
            assert repr(
                list(zip(assets.to_pylist(), features.tolist(), strict=True))
            ) == repr(expected)
            accepted_indices.update(indices)
    assert len(accepted_indices) > 500


@pytest.mark.parametrize("asset", [b"\xff", b"\xc0\x80", b"\xed\xa0\x80", b"\xe1\x80"])
def test_invalid_utf8_is_rejected_in_common_layout(asset):
    texts = [
        LAYOUT.encode() % (b'"%b"' % asset_id, b"1", b"0")
        for asset_id in [b"x"] * 600 + [asset]
    ]
    actual = parse_valid_logs(pa.array(texts), PATHS, "asset")
    assert actual.field("asset_id").to_pylist() == ["x"] * 600 + [None]
