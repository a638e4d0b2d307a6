"""Tests for fast-path parsing of valid logs. All logs here are synthetic, and many are deliberately malformed."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, raise_error

from gaugeflow.functions import strict_json
from gaugeflow.ml import logs, sound_logs
from gaugeflow.ml.sound_logs import parse_valid_logs

PATHS = ("log.a", "log.b", "c")
LAYOUT = '{"asset":%s,"log":{"a":%s,"b":2.5},"c":3,"other":%s}'
VALUES = [
    *(
        "0",
        "-0",
        "-0.0",
        "-0e0",
        "1E2",
        "1e-999",
        "4.9e-324",
        "1e308",
        "1e999",
        "9007199254740993",
        "9" * 99,
    ),
    *(
        "9" * 400,
        "0." + "3" * 60,
        "01",
        "1.",
        "+1",
        "NaN",
        "-Infinity",
        "true",
        "null",
        "[1]",
        '{"a":"1"}',
        "{}",
    ),
    *(
        '"1"',
        '"-0"',
        '" 1"',
        '"1e999"',
        '"NaN"',
        '"1,2"',
        '""',
        '"é"',
        r'"\u0031"',
        r'"\u0000"',
        r'"\ud800"',
        '"\t"',
    ),
    *(r'"\ud83d\ude00"', '1,"a":7', '1,"a":null', r'1,"\u0061":7', '1,"log":{"a":7}'),
    *("[" * 9 + "]" * 9, "1}{"),
]


def parse_log_texts(spark, payloads):
    df = spark.createDataFrame(
        pa.table({"seq": range(len(payloads)), "payload": payloads})
    )
    return logs.parse_logs(df, PATHS, "asset").toArrow().sort_by("seq").to_pylist()


def test_valid_logs_of_any_layout_skip_slow_path(spark, monkeypatch):
    def failing_as_struct(session, json_col, types):
        return original_as_struct(session, raise_error(json_col).cast("string"), types)

    original_as_struct = strict_json.as_struct
    monkeypatch.setattr(strict_json, "as_struct", failing_as_struct)
    reordered_log = {
        "c": "3",
        "notes": [{"x": None}, "}{"],
        "log": {"b": 2.5, "B": 0, "a": "1e0"},
        "asset": "é",
    }
    payloads = [
        LAYOUT % ('"é"', 1, 0),
        json.dumps(reordered_log),
        json.dumps(reordered_log, indent=1) + "\r\n",
    ] * 300
    actual = [
        (row["asset_id"], row["features"], row["reason"])
        for row in parse_log_texts(spark, payloads)
    ]
    assert actual == [("é", [1.0, 2.5, 3.0], None)] * 900


def test_fast_path_matches_slow_path_values_and_rejection_reasons(spark, monkeypatch):
    payloads = [
        LAYOUT % parts
        for value in VALUES
        for parts in ((value, 1, 0), ('"x"', value, 0), ('"x"', 1, value))
    ]
    payloads += [
        None,
        "",
        "{}",
        "[]",
        "null",
        payloads[1] * 2,
        f"{payloads[1]}\n{payloads[1]}",
        "\ufeff" + payloads[1],
    ]
    unbatched_results = [
        parse_valid_logs(pa.array([payload], pa.string()), PATHS, "asset")[0].as_py()
        for payload in payloads
    ]
    rng = random.Random(0)
    payloads += [
        LAYOUT % (f'"{n}"', rng.random() * 10.0 ** rng.randint(-90, 90), n)
        for n in range(3000)
    ]
    fast_path_rows = parse_log_texts(spark, payloads)

    null_struct = lit(None).cast("struct<asset_id: string, features: array<double>>")
    monkeypatch.setattr(logs, "sound_log", lambda *_: null_struct)
    slow_path_rows = parse_log_texts(spark, payloads)
    assert list(map(repr, fast_path_rows)) == list(map(repr, slow_path_rows))
    for result, row in zip(unbatched_results, slow_path_rows, strict=False):
        assert result["asset_id"] is None or repr(result) == repr(
            {name: row[name] for name in result}
        )


def test_duplicate_key_sends_only_a_few_logs_to_slow_path():
    payloads = [LAYOUT % ('"x"', n, 0) for n in range(1000)]
    payloads[300] = LAYOUT % ('"x"', '1,"a":300', 0)
    features = (
        parse_valid_logs(pa.array(payloads), PATHS, "asset")
        .field("features")
        .to_pylist()
    )
    assert features[300] is None and features.count(None) <= 16
    assert all(vector in (None, [n, 2.5, 3]) for n, vector in enumerate(features))


@pytest.mark.parametrize(
    "texts", [[], [None], [(LAYOUT % ('"\xff"', 1, 0)).encode("latin-1")]]
)
def test_batch_without_valid_logs_returns_nulls(texts):
    parsed = parse_valid_logs(pa.array(texts, pa.binary()), PATHS, "asset")
    assert parsed.to_pylist() == [{"asset_id": None, "features": None}] * len(texts)


def test_only_logs_with_quoted_features_need_third_regex_pass(monkeypatch):
    def spy_matches(payloads, pattern):
        batch_sizes.append(len(payloads))
        return original_matches(payloads, pattern)

    original_matches = sound_logs._matches
    batch_sizes = []
    monkeypatch.setattr(sound_logs, "_matches", spy_matches)
    payloads = [LAYOUT % ('"x"', n if n % 10 else f'"{n}"', 0) for n in range(100)]
    features = (
        parse_valid_logs(pa.array(payloads), PATHS, "asset")
        .field("features")
        .to_pylist()
    )
    assert features == [[n, 2.5, 3] for n in range(100)]
    assert sum(batch_sizes) == 2 * 100 + 10
