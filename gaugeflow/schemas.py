"""Input schemas and constants shared across the library.

A point has a timestamp, string tags and typed fields; a null tag or field is treated as missing. `seq` numbers the
rows of an input in arrival order, and rows with the same `seq` are duplicates of one delivery.
"""

# The default database and retention policy, and the databases for sensor points and statistics.
DEFAULT_DB = "bus"
DEFAULT_RP = "autogen"
SENSOR_DB = "datain"
STATS_DB = "_stats"

# The tags that uniquely identify a sensor.
SERIES_KEYS = ("host", "topic")

# The fields that a sensor sends. `ts` is the sensor's clock in epoch seconds, not the point's timestamp.
SENSOR_FIELDS = ("temperature", "humidity", "ts")

# The machine log keys used as random forest features, in training order.
FEATURE_KEYS = (
    *(f"Name{n}" for n in range(1, 6)),
    "ilsts1",
    *(f"Name{n}" for n in range(6, 39)),
)
FEATURE_PATHS = tuple(f"Message.Log.{key}" for key in FEATURE_KEYS)
FEATURE_COLUMNS = tuple(key.lower() for key in FEATURE_KEYS)
ASSET_PATH = "NameOFLog"
LABELS = (0, 1)

READINGS_SCHEMA = "seq bigint, point_time timestamp, host string, topic string, temperature double, humidity double, ts double"

MACHINE_LOGS = "seq bigint, point_time timestamp, host string, topic string, payload string, ts double"

MIXED_POINTS = (
    "seq bigint, point_time timestamp, db string, rp string, measurement string, tags map<string,string>, "
    "fields_double map<string,double>, fields_int map<string,bigint>, "
    "fields_string map<string,string>, fields_bool map<string,boolean>"
)

BUS_MESSAGES = (
    "seq bigint, received_at timestamp, publisher string, topic string, payload string"
)

SENSOR_MESSAGES = (
    "seq bigint, received_at timestamp, host string, topic string, payload string"
)

TRAINING_SET = f"row_id bigint, {', '.join(f'{name} double' for name in FEATURE_COLUMNS)}, label int"

TRAINING_LINES = "line_id bigint, file_name string, line_text string"

TASK_LIST = (
    "task_id bigint, task_name string, script string, udfs array<struct<udf_type:string,udf_name:string>>, "
    "scope_db string, scope_rp string, from_db string, from_rp string, from_measurement string, "
    "nodes array<string>, sink_kind string, sink_name string"
)

SUBSCRIPTION_RULES = (
    "rule_id bigint, engine_name string, rule_kind string, db string, rp string"
)

BUS_INTERFACES = "interface_id bigint, direction string, interface_name string, publisher string, topics array<string>"
