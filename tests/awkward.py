"""Small edge-case tables. All rows and malformed texts are synthetic.

The data includes a skewed series with a third of the points, a point duplicated hundreds of times, tied and late
timestamps, and every irregular form of tag, field and payload that the library handles.
"""

import json
import math
import random
from collections.abc import Callable

from gaugeflow.schemas import FEATURE_COLUMNS, FEATURE_KEYS, FEATURE_PATHS
from tests.support import Record, at

EDGE_CASE_READINGS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    20.0,
    25.0,
    19.0,
    24.0,
    -999.0,
    6553.5,
    -45.0,
    60.0,
    100.0,
    0.0,
]

SERIES = [
    ("gw", "climate/a"),
    ("gw", "climate/A"),
    ("gw", "climate/a "),
    ("GW", "climate/a"),
    ("gw", None),
    (None, "gw"),
    (None, None),
    ("", ""),
    ("gw\n2", 'temperature/kühl "raum"\u2028'),
    ("\U0001f321", "temperature/x"),
    ("\uffee", "status/x"),
    ("gw-3", "Climate/b"),
]

PAYLOADS = [
    None,
    "",
    " ",
    "{}",
    "null",
    "7",
    '"text"',
    '[{"temperature":30.5}]',
    '{"temperature":30.5',
    '{"temperature":30.5} x',
    '{"temperature":30.5}{"temperature":31.5}',
    '{"temperature":30.5},1]',
    '{"temperature":30.5}]',
    '{"temperature":30.5,}',
    "{'temperature':30.5}",
    "{temperature:30.5}",
    '{"temperature":NaN}',
    '{"temperature":-Infinity}',
    '{"temperature":030}',
    '{"temperature":+30}',
    '{"temperature":.5}',
    '{"temperature":30.}',
    '{"temperature":1e999}',
    '{"temperature":30.5,"deep":[{"n":-2E+400}]}',
    '{"temperature":' + "9" * 320 + "}",
    '{"note":"raw\nbreak"}',
    '{"note":"bad \\x escape"}',
    '{"temperature":30.5 /* remark */}',
    '\ufeff{"temperature":30.5}',
    '{"temperature":null,"nested":{"temperature":30.5},"list":[1]}',
    ' \r\n\t{ "temperature" : 30.5 }\n ',
    '{"temperature":22}',
    '{"temperature":22.0}',
    '{"temperature":2.2e1}',
    '{"temperature":22E0,"humidity":1e-320}',
    '{"temperature":"22.5"}',
    '{"temperature":"22.5","other":1}',
    '{"temperature":true,"humidity":50}',
    '{"Temperature":22.5}',
    '{"Temperature":22.5,"temperature":19.999999999999996}',
    '{"temperature":20.0}',
    '{"temperature":25.0}',
    '{"temperature":25.000000000000004}',
    '{"temperature":-0.0,"note":"-0.0"}',
    '{"temperature":22.5,"temperature":30}',
    '{"temperature":30.5,"temperature":null}',
    '{"temperature":null,"t\\u0065mperature":30.5,"n":{"a":1,"a":2}}',
    '{"temperature":0.1234567890123456789012345678901234567890123,"ts":1.7976931348623157e308}',
    '{"note":"1e999 NaN","code":"' + "9" * 320 + '","n":1}',
    '{"count":9223372036854775807,"least":-9223372036854775808,"odd":9007199254740993}',
    '{"count":9223372036854775808,"least":-9223372036854775809,"long":123456789012345678901234567890}',
    '{"":1,"a.b":2.5,"a b":false,"`":"","seq":4,"ts_udf_entry":"early","ts_udf_exit":1.5}',
    '{"note":"line\\nbreak \\"quoted\\" \\\\ \\/ \\u00e9 \\ud83c\\udf21 \u2028 \x85 {\\"seq\\":1}"}',
    json.dumps({"note": "long " * 5_000, "temperature": 18.25}),
]

EDGE_CASE_FEATURES = [
    *(
        "null",
        "true",
        "false",
        "[1]",
        '{"n":1}',
        "NaN",
        "1e999",
        "1E2",
        "-0",
        "123456789012345678901234567890",
    ),
    *map(
        json.dumps,
        [
            "7.5",
            "-1e-2",
            " 7.5",
            "7.5 ",
            "7.5\n",
            "+7",
            "07",
            ".5",
            "5.",
            "1d",
            "0x1p3",
            "1,5",
            "",
        ],
    ),
    *map(json.dumps, ["NaN", "Infinity", "-inf", "1e999", "high", "\u0667"]),
    '"\\u0037"',
]

EDGE_CASE_CELLS = [
    "",
    " ",
    " 7\t",
    "\r7",
    "+7",
    "-.5",
    "5.",
    "1E+2",
    "1e999",
    "NaN",
    "inf",
    "1d",
    "0x10",
    '"7"',
]
EDGE_CASE_CELLS += ["1 2", "\x0b7"]


def tables() -> dict[str, list[Record]]:
    rng = random.Random(7)
    training_rows = [_random_training_row(rng, number) for number in range(400)]
    logs = _generate_log_texts(rng, training_rows)
    return {
        "point_data": _add_duplicates(
            rng, _generate_points(rng, 2_000, _random_sensor_point), n_hot=600
        ),
        "ts_data": _add_duplicates(
            rng,
            _generate_points(
                rng, len(logs), lambda rng, i: _random_log_point(rng, logs[i])
            ),
            n_hot=60,
        ),
        "point_writes": _add_duplicates(
            rng, _generate_points(rng, 900, _random_mixed_point), n_hot=200
        ),
        "bus_messages": _generate_messages(rng, lambda: _random_bus_sender(rng), logs),
        "sensor_messages": _generate_messages(
            rng, lambda: _random_sensor_sender(rng), []
        ),
        "training_set": training_rows,
        "training_lines": _generate_training_lines(rng),
        "task_specs": [_task(rng, number) for number in range(120)],
        "subscription_rules": [
            _random_subscription_rule(rng, number) for number in range(40)
        ],
        "bus_interfaces": [_random_bus_interface(rng, number) for number in range(25)],
    }


def make_log_text(features: list[float | str], asset: str = '"press"') -> str:
    """Build a JSON machine log from JSON-encoded feature values and an asset name."""
    members = ",".join(
        f'"{key}":{value}' for key, value in zip(FEATURE_KEYS, features, strict=True)
    )
    return f'{{"NameOFLog":{asset},"Message":{{"Log":{{{members}}}}}}}'


def _generate_points(
    rng: random.Random,
    n_points: int,
    make_point: Callable[[random.Random, int], Record],
) -> list[Record]:
    """Generate points spanning a few minutes around an hour boundary, with a gap in the middle."""
    rows = []
    for number in range(n_points):
        seconds = (
            3_400
            + 400 * number / n_points
            + (45 if number > n_points / 2 else 0)
            - rng.choice([0] * 12 + [1, 15, 90, 4_000])
        )
        point_time = at(rng.choice([seconds, seconds, math.floor(seconds)]))
        rows.append(
            {"seq": 7 * number - 100, "point_time": point_time}
            | make_point(rng, number)
        )
    return rows


def _add_duplicates(rng: random.Random, rows: list[Record], n_hot: int) -> list[Record]:
    rows_with_duplicates = rows + rng.sample(rows, len(rows) // 10) + [rows[-3]] * n_hot
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _series(rng: random.Random) -> Record:
    return dict(
        zip(
            ("host", "topic"),
            SERIES[0] if rng.random() < 0.4 else rng.choice(SERIES),
            strict=True,
        )
    )


def _random_reading(rng: random.Random) -> float | None:
    return (
        rng.choice(EDGE_CASE_READINGS)
        if rng.random() < 0.12
        else round(rng.gauss(23.5, 2), 2)
    )


def _random_sensor_point(rng: random.Random, number: int) -> Record:
    series = _series(rng)
    # Give the high-frequency sensor one long episode that crosses a slice boundary however its series is split.
    temperature = (
        30 + rng.random()
        if series["topic"] == "climate/a" and 600 < number < 1_300
        else _random_reading(rng)
    )
    sensor_ts = rng.choice(
        [at(3_400 + number / 5).timestamp()] * 9 + [None, 0.0, math.nan, -1.0]
    )
    return series | {
        "temperature": temperature,
        "humidity": _random_reading(rng),
        "ts": sensor_ts,
    }


def _random_log_point(rng: random.Random, payload: str | None) -> Record:
    return _series(rng) | {"payload": payload, "ts": rng.choice([None, 1.5, math.nan])}


def _random_mixed_point(rng: random.Random, number: int) -> Record:
    def random_map(keys: list[str], make_value: Callable[[], object]) -> Record | None:
        entries = {
            key: make_value() if rng.random() < 0.9 else None
            for key in rng.sample(keys, rng.randint(0, len(keys)))
        }
        return None if rng.random() < 0.1 else entries

    keys = ["temperature", "humidity", "ts", "Temperature", "a.b", ""]
    destination = {
        "db": rng.choice(["datain"] * 6 + ["bus", "", None, "DataIn", "a/b", " "]),
        "rp": rng.choice(["autogen"] * 4 + ["", None, "weekly"]),
        "measurement": rng.choice(
            ["point_data"] * 6 + ["Point_Data", "m1", "m2", "", "../x=1%", "é" * 300]
        ),
    }
    integers = [22, 0, -5, 2**53 + 1, 2**63 - 1, -(2**63)]
    if number % 3 == 2:
        destination, integers = destination | {
            "db": "_stats",
            "measurement": "ingest",
        }, [number % 200, number % 200 + 3]
    return destination | {
        "tags": random_map(
            ["host", "topic", "lot"],
            lambda: rng.choice(["gw"] * 4 + ["GW", "", 'a","b']),
        ),
        "fields_double": random_map(
            keys, lambda: rng.choice([_random_reading(rng)] * 5 + [1e22, 1e-7])
        ),
        "fields_int": random_map(keys[:3], lambda: rng.choice(integers)),
        "fields_string": random_map(
            keys, lambda: rng.choice(["22.5", "", "}{", 'two\nlines "quoted"'])
        ),
        "fields_bool": random_map(keys, lambda: rng.random() < 0.5),
    }


def _generate_messages(
    rng: random.Random, make_sender: Callable[[], Record], logs: list[str | None]
) -> list[Record]:
    valid_payloads = [
        json.dumps({"temperature": round(rng.gauss(23, 3), 2), "humidity": 40})
        for _ in range(100)
    ]
    messages = [
        make_sender() | {"payload": payload}
        for payload in PAYLOADS * 5 + valid_payloads
    ]
    log_payloads = (json.dumps({"value": log, "on": True}) for log in logs)
    messages += [
        {"publisher": "plc", "topic": "ts_data", "payload": payload}
        for payload in log_payloads
    ]
    rng.shuffle(messages)
    rows, seconds = [], 3.0
    for number, message in enumerate(messages):
        seconds += rng.choice([0, 0.25, 0.25, 1] * 15 + [10, 35])
        rows.append({"seq": 3 * number, "received_at": at(seconds)} | message)
    return rows


def _random_bus_sender(rng: random.Random) -> Record:
    topic = rng.choice(
        ["point_data"] * 9 + ["ts_data", "Point_Data", " ", "", None, "a/b"]
    )
    return {"publisher": rng.choice(["plc", "plc", "rig", "PLC", None]), "topic": topic}


def _random_sensor_sender(rng: random.Random) -> Record:
    return {tag: value or "" for tag, value in _series(rng).items()}


def _random_features(rng: random.Random, label: int) -> list[float]:
    """Generate a feature vector where every third feature predicts the label and the second is constant."""
    return [
        1.0 if i == 1 else round(rng.gauss(4 * label * (i % 3 == 0), 1), 3)
        for i in range(len(FEATURE_KEYS))
    ]


def _random_training_row(rng: random.Random, number: int) -> Record:
    label = int(rng.random() < 0.65)
    row = {"row_id": 5 * number - 9, "label": label} | dict(
        zip(FEATURE_COLUMNS, _random_features(rng, label), strict=True)
    )
    if number % 10 == 9:
        row[rng.choice(FEATURE_COLUMNS)] = rng.choice(
            [None, math.nan, math.inf, -math.inf]
        )
    return row | {"label": rng.choice([None, -1, 2])} if number % 25 == 24 else row


def _generate_log_texts(
    rng: random.Random, training_rows: list[Record]
) -> list[str | None]:
    assets = ['"press"'] * 4 + ['"Press"', '""', '"m\\u00fchle \\"2\\""']
    texts = [
        make_log_text([row[name] for name in FEATURE_COLUMNS], rng.choice(assets))
        for row in training_rows[:150]
    ]
    texts += [
        make_log_text(_random_features(rng, 2), rng.choice(assets)) for _ in range(20)
    ]
    for edge_case_value in EDGE_CASE_FEATURES:
        for second_value in ("1", "null", '"high"'):
            features = _random_features(rng, 1)
            features[rng.randrange(20)], features[rng.randrange(20, 39)] = (
                edge_case_value,
                second_value,
            )
            texts.append(make_log_text(features))
    valid_log = make_log_text(_random_features(rng, 0))
    texts += [
        make_log_text(_random_features(rng, 0), asset)
        for asset in ("7", "null", "true", '["press"]')
    ]
    texts += [
        valid_log.replace("Name7", "name7"),
        valid_log.replace("NameOFLog", "NameOfLog"),
        valid_log.replace('"Name1":', '"Name1":null,"Name1":'),
        valid_log.replace('"Name2":', '"Name1":null,"Name2":'),
        valid_log.replace('"Message":', '"Message":7,"flag":true,"Message":'),
        valid_log[:-1] + ',"Message":7}',
        valid_log[:-2] + ',"Log":[]}}',
        valid_log[:-1] + ',"NameOFLog":7}',
        valid_log + "}",
        valid_log[:-1],
        json.dumps(json.loads(valid_log), indent=2, sort_keys=True),
        json.dumps(
            {
                "NameOFLog": "press",
                "Message": json.dumps(json.loads(valid_log)["Message"]),
            }
        ),
        *PAYLOADS[:9],
    ]
    return rng.sample(texts, len(texts)) + [valid_log] * 3


def _generate_training_lines(rng: random.Random) -> list[Record]:
    def make_csv_line(label: int, /, **overrides: str) -> str:
        values = (
            dict(zip(FEATURE_COLUMNS, _random_features(rng, label), strict=True))
            | {"label": label}
            | overrides
        )
        return ",".join(map(str, values.values()))

    header = ",".join([*FEATURE_PATHS, "label"])
    lines = [header, *(make_csv_line(number % 2) for number in range(150))]
    lines += [
        make_csv_line(1, **{rng.choice(FEATURE_COLUMNS): cell})
        for cell in EDGE_CASE_CELLS
    ]
    lines += [
        make_csv_line(1, label=label)
        for label in [
            *EDGE_CASE_CELLS,
            "1.0",
            " 1\r",
            "10e-1",
            "-0",
            "2",
            "0.5",
            "1f",
            "\x0b1",
        ]
    ]
    lines += [
        "",
        " \t\r",
        ",",
        f" {header}\r",
        "Message.Log.Name1",
        make_csv_line(1) + ",",
        make_csv_line(1)[:-2],
        lines[1],
    ]
    lines += [make_csv_line(1).replace(",", ";")]
    return [
        {"line_id": i, "file_name": f"upload {i % 3}/x.csv", "line_text": line}
        for i, line in enumerate(lines)
    ]


def _task(rng: random.Random, number: int) -> Record:
    def maybe_corrupt(value: object, *edge_cases: object) -> object:
        return value if rng.random() < 0.93 else rng.choice([None, *edge_cases])

    def random_udf() -> Record | None:
        return maybe_corrupt(
            {
                "udf_type": maybe_corrupt(
                    rng.choice(["go", "Python", " go", "lua", ""])
                ),
                "udf_name": maybe_corrupt("f"),
            }
        )

    db = rng.choice(["datain"] * 3 + ["bus"])
    measurements = ["point_data", "m1", "m2", "m3", "m4", "m5", "m6", "m7", "M1", ""]
    node_names = ["band", "temperature", "humidity", "profiling"] * 2 + [
        "window",
        "window",
        "rfc",
    ]
    sink_kind = maybe_corrupt(rng.choice(["table"] * 4 + ["bus", "log"]), "Table")
    sink_names = {"bus": ["feed", "Feed", "plc"], "log": ["LOG", "two\nlines"]}.get(
        sink_kind, measurements
    )
    return {
        "task_id": number,
        "task_name": maybe_corrupt("task", ""),
        "script": maybe_corrupt("task.json", ""),
        "udfs": maybe_corrupt([random_udf() for _ in range(rng.randrange(3))]),
        "scope_db": maybe_corrupt(db, "other"),
        "scope_rp": maybe_corrupt("autogen", ""),
        "from_db": db,
        "from_rp": maybe_corrupt("autogen"),
        "from_measurement": maybe_corrupt(
            rng.choice(measurements[1:] if number % 4 else measurements)
        ),
        "nodes": maybe_corrupt(
            [
                maybe_corrupt(rng.choice(node_names), "Band")
                for _ in range(rng.randrange(3))
            ],
            ["window", "rfc"],
        ),
        "sink_kind": sink_kind,
        "sink_name": maybe_corrupt(rng.choice(sink_names)),
    }


def _random_subscription_rule(rng: random.Random, number: int) -> Record:
    return {
        "rule_id": number,
        "engine_name": f"engine {rng.randrange(12)}",
        "rule_kind": rng.choice(["include", "exclude", "exclude", "Include", None]),
        "db": rng.choice(["datain", "datain", "bus", "_stats", "unused", "", None]),
        "rp": rng.choice(["autogen"] * 4 + ["weekly", "", None]),
    }


def _random_bus_interface(rng: random.Random, number: int) -> Record:
    topics = rng.choices(
        ["*", "point_data", "Point_Data", "point", "", " ", None], k=rng.randrange(4)
    )
    return {
        "interface_id": number,
        "direction": rng.choice(["subscriber"] * 3 + ["publisher", "Publisher"]),
        "interface_name": rng.choice(["feed", "feed", "other", None]),
        "publisher": rng.choice(["plc", "plc", "rig", None]),
        "topics": rng.choice([topics] * 5 + [None]),
    }
