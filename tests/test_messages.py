"""Tests for message parsing, publishing and logging, using Python's JSON parser as the reference."""

import json
import math
import random
import time
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from gaugeflow import schemas
from gaugeflow.functions import strict_json
from gaugeflow.functions.fields import FIELD_MAPS
from gaugeflow.jobs import classify, ingest, publish, windows
from gaugeflow.ml.logs import parse_logs
from gaugeflow.sources import bus
from gaugeflow.sources.collector import Collector
from gaugeflow.sources.inputs import BusInput
from gaugeflow.sources.scan import Selection
from tests import awkward
from tests.support import (
    alerts,
    assert_same_rows,
    at,
    make_df,
    parse_message_fields,
    parse_machine_log,
    select_fields,
    collect_records,
    collect_seqs,
    read_records,
    parse_strict_json_object,
)

UDF_TIMESTAMP_FIELDS = ("ts_udf_entry", "ts_udf_exit")


def collect_with_parsed_payloads(df):
    return [
        row | {"out_payload": parse_strict_json_object(row["out_payload"])}
        for row in collect_records(df)
    ]


def filter_serializable_fields(fields):
    return {
        k: v
        for k, v in fields.items()
        if v is not None and (not isinstance(v, float) or math.isfinite(v))
    }


def expected_sensor_message(point):
    fields = filter_serializable_fields(select_fields(point, *schemas.SENSOR_FIELDS))
    return (
        {"seq": point["seq"], "out_payload": fields}
        | dict.fromkeys(schemas.SENSOR_FIELDS)
        | fields
    )


def valid_messages(data_dir, topic=None):
    messages = (
        row
        for row in read_records(data_dir, "bus_messages")
        if topic in (None, row["topic"])
    )
    return [
        (message, fields)
        for message in messages
        if (fields := parse_message_fields(message))
    ]


def corrupt_texts(texts, n):
    """Yield `n` fuzzed samples of `texts`, each with one or two random edits."""
    rng = random.Random(3)
    tokens = [
        *'{}[]",:\\ \n.-+e0',
        "",
        "",
        "null",
        "true",
        "1e400",
        '"temperature":',
        "\\u0000",
    ]
    for text in rng.choices(
        [text for text in texts if text and len(text) < 1_000], k=n
    ):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = text[:pos] + rng.choice(tokens) + text[pos + rng.randrange(2) :]
        yield text


def test_fuzzed_message_parsing_matches_python(spark):
    messages = [
        {"seq": n, "topic": "t", "payload": text}
        for n, text in enumerate(corrupt_texts(awkward.PAYLOADS, 20_000))
    ]
    parsed = collect_records(
        bus.parse_messages(make_df(spark, messages, schemas.BUS_MESSAGES))
    )
    actual = [
        select_fields(row, "payload")
        | {
            "fields": {
                k: v
                for name in FIELD_MAPS.values()
                for k, v in (row[name] or {}).items()
            }
        }
        for row in parsed
    ]
    assert_same_rows(
        actual,
        [
            select_fields(message, "payload")
            | {"fields": parse_message_fields(message)}
            for message in messages
        ],
    )
    assert all(
        (row["reason"] == "malformed")
        == (parse_strict_json_object(row["payload"]) is None)
        for row in parsed
    )


def test_multi_megabyte_payloads_are_fully_parsed(spark):
    prefix = json.dumps({"note": '"\\-0.0 e999 ' * 300_000, "list": [-0.0] * 50_000})[
        :-1
    ]
    prefix += ',"deep":' + "[" * 500 + "]" * 500
    # The last two suffixes are deliberately invalid.
    texts = [
        prefix + suffix for suffix in (',"last":-0.0}', ',"last":1e999}', "} and more")
    ]
    messages = [
        {"seq": n, "topic": "t", "payload": text} for n, text in enumerate(texts)
    ]
    valid_row, *invalid_rows = collect_records(
        bus.parse_messages(make_df(spark, messages, schemas.BUS_MESSAGES)).orderBy(
            "seq"
        )
    )
    assert repr(valid_row["fields_string"] | valid_row["fields_double"]) == repr(
        parse_message_fields(messages[0])
    )
    assert [row["reason"] for row in invalid_rows] == ["malformed", "malformed"]

    logs = [
        {"seq": n, "payload": awkward.make_log_text([1] * 39)[:-1] + "," + text[1:]}
        for n, text in enumerate(texts)
    ]
    parsed_df = parse_logs(make_df(spark, logs, schemas.MACHINE_LOGS)).orderBy("seq")
    assert [row.reason for row in parsed_df.select("reason").collect()] == [
        None,
        "malformed",
        "malformed",
    ]


def test_fuzzed_log_parsing_matches_python(spark):
    valid_log = awkward.make_log_text(
        [f'"{n}.5"' if n % 2 else n * 1.25 for n in range(39)]
    )
    logs_df = make_df(
        spark,
        [{"payload": text} for text in corrupt_texts([valid_log], 10_000)],
        schemas.MACHINE_LOGS,
    )
    for row in collect_records(parse_logs(logs_df)):
        assert parse_machine_log(row["payload"]) == (
            None if row["reason"] else (row["asset_id"], tuple(row["features"]))
        ), row


def test_band_task_publishes_only_finite_fields(spark, data_dir):
    alert_points = [
        point
        for point in read_records(data_dir, "point_data")
        if alerts(point["temperature"])
    ]
    expected = [
        expected_sensor_message(point) | {"out_topic": "publish_test"}
        for point in alert_points
    ]
    assert_same_rows(
        collect_with_parsed_payloads(publish.band_publish_task(spark, data_dir)),
        expected,
    )


def test_publishes_first_point_per_window(spark, data_dir):
    first_by_window = {}
    for point in sorted(
        read_records(data_dir, "point_data"),
        key=lambda row: (row["point_time"], row["seq"]),
    ):
        first_by_window.setdefault(point["point_time"].replace(microsecond=0), point)
    expected = [
        expected_sensor_message(point) | {"window_start": start}
        for start, point in first_by_window.items()
    ]
    assert_same_rows(
        collect_with_parsed_payloads(windows.window_first_publish(spark, data_dir)),
        expected,
    )


def test_relay_preserves_types_and_reads_only_doubles(spark, data_dir):
    expected = []
    for message, fields in valid_messages(data_dir, "point_data"):
        temperature = (
            fields["temperature"]
            if isinstance(fields.get("temperature"), float)
            else 0.0
        )
        if alerts(temperature):
            output_fields = {
                "out_topic": "sample_topic",
                "out_payload": fields,
                "n_fields": len(fields),
            }
            expected.append(
                {"seq": message["seq"], "reading": temperature} | output_fields
            )
    assert_same_rows(
        collect_with_parsed_payloads(publish.bus_band_relay(spark, data_dir)), expected
    )


def test_bus_profiling_adds_udf_timestamps_to_fields(spark, data_dir):
    start_ms = time.time() * 1000
    published_by_seq = {
        row["seq"]: row
        for row in collect_with_parsed_payloads(
            publish.bus_profiling_task(spark, data_dir)
        )
    }
    assert all(
        start_ms <= row["ts_udf_entry"] <= row["ts_udf_exit"] <= time.time() * 1000
        for row in published_by_seq.values()
    )
    expected = []
    for message, fields in valid_messages(data_dir, "point_data"):
        timestamps = select_fields(
            published_by_seq[message["seq"]], *UDF_TIMESTAMP_FIELDS
        )
        output_fields = {
            "out_payload": fields | timestamps,
            "n_fields": len(fields | timestamps),
        }
        expected.append(
            {"seq": message["seq"], "out_topic": "sample_topic"}
            | output_fields
            | timestamps
        )
    assert_same_rows(list(published_by_seq.values()), expected)


def test_publishing_mixed_points_preserves_field_types(spark, data_dir):
    expected = []
    for point in read_records(data_dir, "point_writes"):
        fields = {
            k: v
            for name in reversed(FIELD_MAPS.values())
            for k, v in filter_serializable_fields(point[name] or {}).items()
        }
        max_int = max(
            (value for value in fields.values() if type(value) is int), default=None
        )
        output_fields = {
            "out_payload": fields,
            "n_fields": len(fields),
            "max_int": max_int,
        }
        expected.append(
            {"seq": point["seq"], "out_topic": "sample_topic"} | output_fields
        )
    assert_same_rows(
        collect_with_parsed_payloads(publish.mixed_points_publish(spark, data_dir)),
        expected,
    )


def parse_log_line(line):
    assert line.splitlines() == [line]
    return json.loads(line.removeprefix("POINT_LOG "))


def test_point_logging_includes_all_sensor_values(spark, data_dir):
    rows = collect_records(classify.point_logging_task(spark, data_dir))
    for row in rows:
        log_entry = parse_log_line(row.pop("log_line"))
        assert datetime.fromisoformat(log_entry["point_time"]) == row["point_time"]
        assert log_entry.keys() - {"seq"} == {
            name for name, value in row.items() if value is not None
        } - {"prefix"}
    columns = ("point_time", *schemas.SERIES_KEYS, *schemas.SENSOR_FIELDS)
    constant_fields = {"prefix": "POINT_LOG", "measurement": "point_data"}
    assert_same_rows(
        rows,
        [
            select_fields(point, *columns) | constant_fields
            for point in read_records(data_dir, "point_data")
        ],
    )


def test_bus_logging_preserves_all_fields(spark, data_dir):
    rows = collect_records(publish.bus_logging_task(spark, data_dir))
    for row in rows:
        log_entry = parse_log_line(row.pop("log_line"))
        row["fields"] = {
            key: value
            for name in FIELD_MAPS.values()
            for key, value in log_entry.get(name, {}).items()
        }
    expected = [
        {
            "seq": message["seq"],
            "measurement": message["topic"],
            "point_time": message["received_at"],
        }
        | {"prefix": "POINT_LOG", "n_fields": len(fields), "fields": fields}
        for message, fields in valid_messages(data_dir)
    ]
    assert_same_rows(rows, expected)


def test_ingest_counters_account_for_every_message(spark, data_dir):
    messages = read_records(data_dir, "bus_messages")
    n_valid = len(valid_messages(data_dir))
    n_failed = sum(message["payload"] is None for message in messages)
    n_invalid = len(messages) - n_valid - n_failed
    read_counters = {
        "points_rx": n_valid,
        "read_fail": n_failed,
        "dropped_points_invalid": n_invalid,
    }
    write_counters = {
        "points_tx": n_valid,
        "batches_tx": min(n_valid, 1),
        "batches_tx_fail": 0,
    }
    assert collect_records(ingest.ingest_counters(spark, data_dir)) == [
        read_counters | write_counters
    ]


def test_profiling_preserves_points_and_records_processing_timestamps(
    spark, sample_dir
):
    start_ms = time.time() * 1000
    actual = collect_records(classify.profiling_task(spark, sample_dir))
    timestamps = [(row.pop("ts_udf_entry"), row.pop("ts_udf_exit")) for row in actual]
    assert all(
        start_ms <= entry_ms <= exit_ms <= time.time() * 1000
        for entry_ms, exit_ms in timestamps
    )
    assert len(set(timestamps)) > 5
    expected = [
        point | {"measurement": "point_classifier_results"}
        for point in read_records(sample_dir, "point_data")
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("time_field", "seconds"), [(None, [1, 2, 3]), ("ts", [60, 61.5, 3])]
)
def test_bus_point_uses_arrival_time_unless_time_field_is_set(
    spark, time_field, seconds
):
    payloads = [
        json.dumps({"ts": timestamp})
        for timestamp in (int(at(60).timestamp()), at(61.5).timestamp(), 1e300)
    ]
    rows = [
        {"seq": n, "received_at": at(n), "topic": "t", "payload": text}
        for n, text in enumerate(payloads, 1)
    ]
    source = BusInput(None, db=" ", time_field=time_field)
    points = collect_records(
        source.points(
            make_df(spark, rows, schemas.BUS_MESSAGES), source.everything
        ).orderBy("seq")
    )
    assert [point["point_time"] for point in points] == [
        at(second) for second in seconds
    ]
    assert {(point["db"], point["rp"], len(point["tags"])) for point in points} == {
        ("bus", "autogen", 0)
    }


def test_inputs_filter_by_subscribed_topics(spark):
    topics = ["a", "a/1", "A", "b"]
    rows = [
        {"seq": n, "received_at": at(n), "topic": topic, "payload": '{"n":1}'}
        for n, topic in enumerate(topics)
    ]
    source = BusInput(None, topics=["a", "b"])
    assert collect_seqs(
        source.points(make_df(spark, rows, schemas.BUS_MESSAGES), source.everything)
    ) == [0, 3]
    assert not source.offers(Selection("bus", measurement="A"))

    points_df = Collector(("a/#", "b"), "counts", ("n",)).to_points(
        make_df(spark, rows, schemas.SENSOR_MESSAGES)
    )
    assert [
        select_fields(row, "seq", "measurement", "n")
        for row in collect_records(points_df.orderBy("seq"))
    ] == [
        {"seq": 1, "measurement": "counts", "n": 1.0},
        {"seq": 3, "measurement": "counts", "n": 1.0},
    ]


def test_strict_json_raises_and_preserves_config_when_duplicate_keys_are_disabled(
    spark,
):
    config_key = "spark.sql.variant.allowDuplicateKeys"
    spark.conf.set(config_key, "false")
    try:
        with pytest.raises(ValueError, match=config_key):
            strict_json.members(spark, lit("{}"))
        assert spark.conf.get(config_key) == "false"
    finally:
        spark.conf.unset(config_key)
