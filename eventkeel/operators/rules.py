"""Ordered business rules of event ingestion; only the first failure is reported.

Order: user_id, product_id, session_id (not the nil UUID); timestamp (at most
five minutes after the reference time ``now``, inclusive); then per kind --
clicks: metadata.source, metadata.category (not blank after trimming Unicode
white space, at most 64 characters); views: referrer (at most 2048
characters); purchases: quantity (at least 1), currency (exactly three ASCII
capitals).  A price of 0 passes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeel.functions.uuids import NIL_UUID

MAX_LABEL_CHARS = 64
MAX_REFERRER_CHARS = 2048
FUTURE_TOLERANCE = "INTERVAL 5 MINUTES"

# Reason texts returned to clients, by rule.
NIL_REASON = "must not be the nil UUID"
FUTURE_REASON = "must not be more than 5 minutes in the future"
EMPTY_REASON = "must not be empty"
LABEL_REASON = f"must be at most {MAX_LABEL_CHARS} characters"
REFERRER_REASON = f"must be at most {MAX_REFERRER_CHARS} characters"
QUANTITY_REASON = "must be >= 1"
CURRENCY_REASON = "must be 3 uppercase ASCII letters (e.g. USD)"

_BLANK = r"(?U)\A\s*\z"
_CURRENCY = r"\A[A-Z]{3}\z"


def _rules(kind: Column, timestamp: Column, now: Column) -> list[tuple[Column, str, str]]:
    """(failing condition, field, reason) in reporting order."""
    def label(name: str, column: str) -> list:
        value = F.col(column)
        return [
            ((kind == "click") & value.rlike(_BLANK), name, EMPTY_REASON),
            ((kind == "click") & (F.length(value) > MAX_LABEL_CHARS), name, LABEL_REASON),
        ]

    return [
        (F.col("user_id") == NIL_UUID, "user_id", NIL_REASON),
        (F.col("product_id") == NIL_UUID, "product_id", NIL_REASON),
        (F.col("session_id") == NIL_UUID, "session_id", NIL_REASON),
        (timestamp > now + F.expr(FUTURE_TOLERANCE), "timestamp", FUTURE_REASON),
        *label("metadata.source", "source"),
        *label("metadata.category", "category"),
        ((kind == "view") & (F.length(F.col("referrer")) > MAX_REFERRER_CHARS), "referrer", REFERRER_REASON),
        ((kind == "purchase") & (F.col("quantity") < 1), "quantity", QUANTITY_REASON),
        ((kind == "purchase") & ~F.col("currency").rlike(_CURRENCY), "currency", CURRENCY_REASON),
    ]


def with_first_failure(events: DataFrame, kind: Column, timestamp: Column, now: Column) -> DataFrame:
    """Add ``field`` and ``reason`` of the first failing rule (both null when all pass)."""
    rules = _rules(kind, timestamp, now)
    failure = F.coalesce(*[F.when(F.coalesce(bad, F.lit(False)),
                                  F.struct(F.lit(field).alias("field"), F.lit(reason).alias("reason")))
                           for bad, field, reason in rules])
    return (events.withColumn("_failure", failure)
            .withColumn("field", F.col("_failure.field"))
            .withColumn("reason", F.col("_failure.reason"))
            .drop("_failure"))


def error_text(field: Column, reason: Column) -> Column:
    """The client-facing error of a rule failure."""
    return F.concat(F.lit("invalid event: "), field, F.lit(": "), reason)
