"""Explicit schemas of every input, table and result.

Nothing in eventkeel infers a schema: inputs are read with these types so that
a malformed file fails loudly instead of silently changing a column type.
"""

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    DateType,
)

# Unsigned 64-bit values (duration_ms, unit_price_cents) need 20 digits.
U64 = DecimalType(20, 0)
# Sums of u64 * u32 products never overflow 38 digits over realistic volumes.
SUM38 = DecimalType(38, 0)

EVENT_RECORDS = StructType([
    StructField("topic", StringType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

INGEST_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("route", StringType()),
    StructField("content_type", StringType()),
    StructField("body", StringType()),
])

REQUEST_LOG = StructType([
    StructField("log_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("service", StringType()),
    StructField("method", StringType()),
    StructField("path", StringType()),
    StructField("status", IntegerType()),
    StructField("seconds", DoubleType()),
])

METRIC_SAMPLES = StructType([
    StructField("scraped_at", TimestampType()),
    StructField("job", StringType()),
    StructField("instance", StringType()),
    StructField("metric", StringType()),
    StructField("labels", StringType()),
    StructField("value", DoubleType()),
])

# Columns shared by the three event tables, in stored order.
CONTEXT_COLUMNS = ["event_id", "user_id", "product_id", "session_id", "timestamp"]
CLICK_COLUMNS = ["source", "position", "category"]
VIEW_COLUMNS = ["duration_ms", "referrer"]
PURCHASE_COLUMNS = ["order_id", "quantity", "unit_price_cents", "currency", "payment_method"]
KIND_COLUMNS = {"click": CLICK_COLUMNS, "view": VIEW_COLUMNS, "purchase": PURCHASE_COLUMNS}

# One stored event: the union of the three kinds, foreign kinds' columns null.
EVENT_FIELDS = [
    StructField("event_type", StringType()),
    StructField("event_id", StringType()),
    StructField("user_id", StringType()),
    StructField("product_id", StringType()),
    StructField("session_id", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("month", IntegerType()),
    StructField("source", StringType()),
    StructField("position", LongType()),
    StructField("category", StringType()),
    StructField("duration_ms", U64),
    StructField("referrer", StringType()),
    StructField("order_id", StringType()),
    StructField("quantity", LongType()),
    StructField("unit_price_cents", U64),
    StructField("currency", StringType()),
    StructField("payment_method", StringType()),
    StructField("arrival", TimestampType()),
]
EVENT_COLUMNS = [f.name for f in EVENT_FIELDS]

# Record coordinates on the message stream.
COORDINATES = ["topic", "partition", "offset"]
STORED_RECORD = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
] + EVENT_FIELDS)
STORED_COLUMNS = [f.name for f in STORED_RECORD.fields]

# Read-time deduplication key and the last-write order among copies.
DEDUP_KEY = ["event_type", "user_id", "timestamp", "event_id"]

QUARANTINE = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("raw", StringType()),
    StructField("arrival", TimestampType()),
    StructField("reason", StringType()),
])

HOURLY_PARTIAL = StructType([
    StructField("hour", TimestampType()),
    StructField("product_id", StringType()),
    StructField("clicks", LongType()),
])

REVENUE_PARTIAL = StructType([
    StructField("product_id", StringType()),
    StructField("currency", StringType()),
    StructField("revenue_cents", SUM38),
])

GROUP_VALUES = ArrayType(StringType())

__all__ = [n for n in dir() if n.isupper()] + ["DateType"]
