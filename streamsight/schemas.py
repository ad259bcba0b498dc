"""Typed record layouts of the inputs and outputs."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Behavior event as landed from the behavior topic.
USER_BEHAVIOR = StructType([
    StructField("event_id", LongType()),
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("category_id", IntegerType()),
    StructField("behavior", StringType()),
    StructField("ts", TimestampType()),
])

# A raw text line with its position and origin (file name or server).
RAW_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("source", StringType()),
    StructField("value", StringType()),
])

LOGIN_EVENTS = StructType([
    StructField("event_id", LongType()),
    StructField("user_id", LongType()),
    StructField("ip", StringType()),
    StructField("event_type", StringType()),
    StructField("ts", TimestampType()),
])

ORDER_EVENTS = StructType([
    StructField("event_id", LongType()),
    StructField("order_id", LongType()),
    StructField("event_type", StringType()),
    StructField("ts", TimestampType()),
])

# Parsed behavior line.
BEHAVIORS = StructType([
    StructField("line_id", LongType()),
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("category_id", IntegerType()),
    StructField("behavior", StringType()),
    StructField("ts", TimestampType()),
])

# Parsed access-log line.
REQUESTS = StructType([
    StructField("line_id", LongType()),
    StructField("ip", StringType()),
    StructField("user_id", StringType()),
    StructField("ts", TimestampType()),
    StructField("method", StringType()),
    StructField("url", StringType()),
])

REJECTS = StructType([
    StructField("line_id", LongType()),
    StructField("source", StringType()),
    StructField("value", StringType()),
    StructField("reason", StringType()),
])

TABLE_SCHEMAS = {
    "user_behavior": USER_BEHAVIOR,
    "behavior_lines": RAW_LINES,
    "access_log": RAW_LINES,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
}
