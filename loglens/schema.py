"""Schemas of log records, raw messages and the analytics report."""

from pyspark.sql import types as T

# The nine fields of a log record, in the order clients send them.
LOG_COLUMNS = [
    "type",
    "session_id",
    "event_name",
    "event_time",
    "page",
    "country",
    "region",
    "city",
    "user_id",
]

TEXT_COLUMNS = [c for c in LOG_COLUMNS if c != "event_time"]

LOG_SCHEMA = T.StructType(
    [
        T.StructField(c, T.TimestampType() if c == "event_time" else T.StringType(), True)
        for c in LOG_COLUMNS
    ]
)

# The log table as stored: the record plus its UTC day, the partition column.
LOG_TABLE_SCHEMA = T.StructType(LOG_SCHEMA.fields + [T.StructField("date", T.DateType(), True)])

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

REJECT_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField("reason", T.StringType(), True)])

DAILY_STATS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("average_session_duration", T.LongType(), True),
        T.StructField("active_user_count", T.LongType(), True),
        T.StructField("new_user_count", T.LongType(), True),
    ]
)

DAILY_STATS_COLUMNS = [f.name for f in DAILY_STATS_SCHEMA.fields]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("total_users", T.LongType(), False),
        T.StructField("daily_stats", T.ArrayType(DAILY_STATS_SCHEMA, False), False),
    ]
)

# Marker types and the sign-up event name, matched exactly (case and spaces matter).
SESSION_START = "session_start"
SESSION_END = "session_end"
SIGN_UP = "sign_up"

# Largest accepted event_time: 9999-12-31 23:59:59 UTC in epoch seconds.
MAX_EVENT_SECONDS = 253402300799
