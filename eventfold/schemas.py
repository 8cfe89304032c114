"""Record schemas of the feeds, in Spark DDL."""

# The broker envelope every topic log is stored in (the Kafka source's columns).
ENVELOPE = ("key BINARY, value BINARY, topic STRING, partition INT, "
            "offset BIGINT, timestamp TIMESTAMP")

# Columns that identify one record; redelivered copies share them.
RECORD_ID = ["topic", "partition", "offset"]

# Total order of records across topics and partitions.
LOG_ORDER = ["timestamp", "topic", "partition", "offset"]

# Customer risk feed.
CHANGE_EVENT = "key STRING, existType STRING, ch BOOLEAN, incr BOOLEAN, zSetEntries ARRAY<STRUCT<element: STRING, score: DOUBLE>>"
CUSTOMER = "customerName STRING, email STRING, phone STRING, birthDay STRING"
RISK_EVENT = "customer STRING, score DOUBLE, riskDate STRING"

# Application topics.
PURCHASE = "username STRING, currency STRING, amount INT"
USER = "username STRING, email STRING, phone_number STRING, address STRING"
PAGE = "uri STRING, description STRING, created STRING"
VISIT = "uri STRING, timestamp STRING, email STRING, user_email STRING"
DETAILED_VISIT = ("email STRING, timestamp STRING, uri STRING, number INT, "
                  "attributes MAP<STRING, STRUCT<element: STRING, content: STRING>>")
WEATHER_BATCH = ("value_schema STRING, "
                 "records ARRAY<STRUCT<value: STRUCT<temperature: DOUBLE, status: STRING>>>")

# Avro writer schemas of the transit topics, by registry id.  Each is a list
# of (field, type) with types int, long, float, string or ["null", T].
TURNSTILE_KEY_ID, TURNSTILE_VALUE_ID = 1, 2
ARRIVAL_KEY_ID, ARRIVAL_VALUE_ID = 3, 4
WEATHER_KEY_ID, WEATHER_VALUE_ID = 5, 6

EVENT_TIME_KEY = [("timestamp", "long")]
TURNSTILE_VALUE = [("station_id", "int"), ("station_name", "string"), ("line", "string")]
ARRIVAL_VALUE = [
    ("station_id", "int"),
    ("train_id", "string"),
    ("direction", "string"),
    ("line", "string"),
    ("train_status", "string"),
    ("prev_station_id", ["null", "int"]),
    ("prev_direction", ["null", "string"]),
]
WEATHER_KEY: list = []
WEATHER_VALUE = [("temperature", "float"), ("status", "string")]

# Avro schema text of a weather reading, as sent with record batches.
WEATHER_VALUE_SCHEMA_JSON = (
    '{"type": "record", "name": "weather", "fields": '
    '[{"name": "temperature", "type": "float"}, {"name": "status", "type": "string"}]}'
)
