"""Declared schemas of the raw exports and of the clean tables.

Raw exports keep times (and, for users, age) as text; nothing is parsed until a
cleaner does it.  Clean tables use BIGINT keys, TIMESTAMP_NTZ times (zone-less
local time) and DOUBLE measures.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


RAW_USERS = _schema(
    ("user_id", LongType()),
    ("signup_date", StringType()),
    ("country", StringType()),
    ("device", StringType()),
    ("traffic_source", StringType()),
    ("age", StringType()),
    ("plan_type", StringType()),
    ("load_seq", LongType()),
)

RAW_EVENTS = _schema(
    ("event_id", LongType()),
    ("user_id", LongType()),
    ("event_type", StringType()),
    ("event_time", StringType()),
    ("event_value", DoubleType()),
)

RAW_SESSIONS = _schema(
    ("session_id", LongType()),
    ("user_id", LongType()),
    ("session_start", StringType()),
    ("duration_seconds", DoubleType()),
    ("pages_viewed", DoubleType()),
)

RAW_PAYMENTS = _schema(
    ("payment_id", LongType()),
    ("user_id", LongType()),
    ("amount", DoubleType()),
    ("status", StringType()),
    ("payment_date", StringType()),
)

# Sessions staged from another store: every column is text.
STAGED_SESSIONS = _schema(
    ("session_id", StringType()),
    ("user_id", StringType()),
    ("session_start", StringType()),
    ("session_duration_sec", StringType()),
    ("pages_viewed", StringType()),
)

CLEAN_USERS = _schema(
    ("user_id", LongType()),
    ("signup_date", TimestampNTZType()),
    ("country", StringType()),
    ("device", StringType()),
    ("traffic_source", StringType()),
    ("age", DoubleType()),
    ("plan_type", StringType()),
)

CLEAN_EVENTS = _schema(
    ("event_id", LongType()),
    ("user_id", LongType()),
    ("event_type", StringType()),
    ("event_time", TimestampNTZType()),
    ("event_value", DoubleType()),
)

CLEAN_SESSIONS = _schema(
    ("session_id", LongType()),
    ("user_id", LongType()),
    ("session_start", TimestampNTZType()),
    ("session_duration_sec", DoubleType()),
    ("pages_viewed", DoubleType()),
)

CLEAN_PAYMENTS = _schema(
    ("payment_id", LongType()),
    ("user_id", LongType()),
    ("amount", DoubleType()),
    ("payment_status", StringType()),
    ("payment_date", TimestampNTZType()),
)

# Typed form of the staged sessions: measures rounded to whole numbers.
TYPED_SESSIONS = _schema(
    ("session_id", LongType()),
    ("user_id", LongType()),
    ("session_start", TimestampNTZType()),
    ("session_duration_sec", IntegerType()),
    ("pages_viewed", IntegerType()),
)

# Names of the raw exports as they are stored, and their schemas.
RAW_TABLES = {
    "app_users": RAW_USERS,
    "app_events": RAW_EVENTS,
    "app_sessions": RAW_SESSIONS,
    "app_payments": RAW_PAYMENTS,
    "session_import": STAGED_SESSIONS,
}

CLEAN_TABLES = {
    "users": CLEAN_USERS,
    "events": CLEAN_EVENTS,
    "sessions": CLEAN_SESSIONS,
    "payments": CLEAN_PAYMENTS,
}
