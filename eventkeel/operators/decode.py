"""Strict decoding of event payloads into typed event rows.

A payload is stored iff it is exactly one JSON object carrying every field of
its kind with the exact JSON type.  Decoding never throws: each row gets either
its typed columns or a ``decode_error`` text, so bad records can be routed to a
quarantine table in the same pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeel import schemas
from eventkeel.functions.json_strict import (
    U32_MAX, U64_MAX, Field, is_single_object, json_type, member, parse_document)
from eventkeel.functions.timestamps import fraction_digits, month_of, parse_rfc3339, to_millis
from eventkeel.functions.uuids import canonical_uuid, uuid_from_key

# Message topics and the event kind each one carries; other topics are skipped.
TOPIC_KINDS = {
    "events.clicks": "click",
    "events.views": "view",
    "events.purchases": "purchase",
}
KIND_TOPICS = {kind: topic for topic, kind in TOPIC_KINDS.items()}

# Accepted payment methods and the stored name of each (pay_pal is stored as paypal).
PAYMENT_METHODS = {
    "card": "card",
    "paypal": "paypal",
    "pay_pal": "paypal",
    "apple_pay": "apple_pay",
    "google_pay": "google_pay",
}


def topic_kind(topic: Column) -> Column:
    """Event kind of a topic name, null for topics that carry no events."""
    expr = None
    for name, kind in TOPIC_KINDS.items():
        expr = (F.when(topic == name, F.lit(kind)) if expr is None
                else expr.when(topic == name, F.lit(kind)))
    return expr


def _payment(name: Column) -> Column:
    expr = None
    for wire, stored in PAYMENT_METHODS.items():
        expr = (F.when(name == wire, F.lit(stored)) if expr is None
                else expr.when(name == wire, F.lit(stored)))
    return expr


# JSON members read from every payload, by output name and JSON path.
_MEMBERS = {
    "event_id": "$[0].event_id",
    "user_id": "$[0].user_id",
    "product_id": "$[0].product_id",
    "session_id": "$[0].session_id",
    "timestamp": "$[0].timestamp",
    "metadata": "$[0].metadata",
    "metadata.source": "$[0].metadata.source",
    "metadata.position": "$[0].metadata.position",
    "metadata.category": "$[0].metadata.category",
    "duration_ms": "$[0].duration_ms",
    "referrer": "$[0].referrer",
    "order_id": "$[0].order_id",
    "quantity": "$[0].quantity",
    "unit_price_cents": "$[0].unit_price_cents",
    "currency": "$[0].currency",
    "payment_method": "$[0].payment_method",
}
_UUID_MEMBERS = ["event_id", "user_id", "product_id", "session_id", "order_id"]


def _slot(name: str) -> str:
    return "_j_" + name.replace(".", "_")


def decode_frame(df: DataFrame, kind: Column, text: Column, id_seed: list[Column]) -> DataFrame:
    """Add decoded event columns to ``df`` for payload ``text`` of event ``kind``.

    Added columns: every column of ``schemas.EVENT_COLUMNS`` except
    ``event_type``, ``month`` and ``arrival``; ``timestamp_exact``
    (microseconds, before truncation); ``timestamp_digits`` (fraction digits as
    written); and ``decode_error`` (null when the payload is valid).
    ``id_seed`` names the payload when it carries no event_id, so that the
    generated id is stable across re-runs.

    The work is split over projections -- parse once, extract members, type
    them, check them -- so that every stage stays small enough for whole-stage
    code generation and the parse is not repeated per member.
    """
    keep = df.columns
    seeds = [c.alias(f"_seed{i}") for i, c in enumerate(id_seed)]
    parsed = df.select(*keep, kind.alias("_kind"), text.alias("_text"),
                       parse_document(text).alias("_doc"), *seeds)
    seed_cols = [F.col(f"_seed{i}") for i in range(len(id_seed))]
    members = parsed.select(
        *keep, "_kind", "_text", *seed_cols,
        is_single_object(F.col("_doc"), F.col("_text")).alias("_single"),
        *[member(F.col("_doc"), path).alias(_slot(n)) for n, path in _MEMBERS.items()])
    typed = members.select(
        "*", *[json_type(F.col(_slot(n))).alias(_slot(n) + "_t") for n in _MEMBERS])
    f = {n: Field(n, F.col(_slot(n)), F.col(_slot(n) + "_t")) for n in _MEMBERS}

    ts_text = f["timestamp"].string
    values = typed.select(
        *keep, "_kind", "_single", *seed_cols,
        *[F.col(_slot(n)).isNull().alias(_slot(n) + "_missing") for n in _MEMBERS],
        *[f[n].is_null.alias(_slot(n) + "_null") for n in ("event_id", "referrer")],
        f["metadata"].is_object.alias("_metadata_object"),
        *[canonical_uuid(f[n].string).alias(n) for n in _UUID_MEMBERS],
        parse_rfc3339(ts_text).alias("timestamp_exact"),
        fraction_digits(ts_text).alias("timestamp_digits"),
        f["metadata.source"].string.alias("source"),
        f["metadata.position"].unsigned(U32_MAX).alias("position"),
        f["metadata.category"].string.alias("category"),
        f["duration_ms"].unsigned(U64_MAX, F.col("_text")).alias("duration_ms"),
        f["referrer"].string.alias("referrer"),
        f["quantity"].unsigned(U32_MAX).alias("quantity"),
        f["unit_price_cents"].unsigned(U64_MAX, F.col("_text")).alias("unit_price_cents"),
        f["currency"].string.alias("currency"),
        _payment(f["payment_method"].string).alias("payment_method"),
    )

    def missing(n: str) -> Column:
        return F.col(_slot(n) + "_missing")

    def need(n: str, value: str, what: str) -> list:
        return [(missing(n), f"missing field {n}"),
                (F.col(value).isNull(), f"invalid {what} in {n}")]

    common = [
        (~F.col("_single"), "payload is not exactly one JSON object"),
        (F.col("_j_event_id_null"), "event_id is null"),
        (~missing("event_id") & F.col("event_id").isNull(), "invalid UUID in event_id"),
        *need("user_id", "user_id", "UUID"),
        *need("product_id", "product_id", "UUID"),
        *need("session_id", "session_id", "UUID"),
        *need("timestamp", "timestamp_exact", "RFC 3339 timestamp"),
    ]
    per_kind = {
        "click": [
            (~F.col("_metadata_object"), "metadata is not an object"),
            *need("metadata.source", "source", "string"),
            *need("metadata.position", "position", "unsigned 32-bit integer"),
            *need("metadata.category", "category", "string"),
        ],
        "view": [
            *need("duration_ms", "duration_ms", "unsigned 64-bit integer"),
            (~missing("referrer") & ~F.col("_j_referrer_null") & F.col("referrer").isNull(),
             "invalid string in referrer"),
        ],
        "purchase": [
            *need("order_id", "order_id", "UUID"),
            *need("quantity", "quantity", "unsigned 32-bit integer"),
            *need("unit_price_cents", "unit_price_cents", "unsigned 64-bit integer"),
            *need("currency", "currency", "string"),
            (missing("payment_method"), "missing field payment_method"),
            (F.col("payment_method").isNull(), "unknown payment_method"),
        ],
    }
    k = F.col("_kind")
    checks = [F.when(bad, F.lit(reason)) for bad, reason in common]
    for kind_name, rules in per_kind.items():
        checks += [F.when((k == kind_name) & bad, F.lit(reason)) for bad, reason in rules]

    def only(kind_name: str, name: str) -> Column:
        return F.when(k == kind_name, F.col(name)).alias(name)

    decoded = F.struct(
        *[F.col(c) for c in keep],
        F.when(missing("event_id"), uuid_from_key(*seed_cols))
        .otherwise(F.col("event_id")).alias("event_id"),
        F.col("user_id"), F.col("product_id"), F.col("session_id"),
        to_millis(F.col("timestamp_exact")).alias("timestamp"),
        F.col("timestamp_exact"), F.col("timestamp_digits"),
        *[only("click", c) for c in ("source", "position", "category")],
        *[only("view", c) for c in ("duration_ms", "referrer")],
        *[only("purchase", c) for c in schemas.PURCHASE_COLUMNS],
        F.coalesce(*checks).alias("decode_error"),
    )
    # The one-row generator ends the decode: filters on its output (valid
    # rows, quarantined rows) stay above it instead of being rewritten into
    # the member expressions, so each payload is parsed and checked once.
    return values.select(F.inline(F.array(decoded)))


def classify_records(records: DataFrame) -> DataFrame:
    """Decode every record of the event topics in one pass.

    Output columns: the record coordinates and key, ``raw`` (the value text),
    ``arrival`` (the record timestamp), ``event_type`` (null for topics that
    carry no events), the decoded event columns and ``decode_error``.
    Copies of a record (equal coordinates) are not removed here.
    """
    base = records.select(
        "topic", "partition", "offset", "key",
        F.col("value").alias("raw"),
        F.col("timestamp").alias("arrival"),
        topic_kind(F.col("topic")).alias("event_type"),
    )
    return decode_frame(base, F.col("event_type"), F.col("raw"),
                        [F.col("topic"), F.col("partition"), F.col("offset")])


def stored_rows(classified: DataFrame) -> DataFrame:
    """Rows the ingestion stores: decodable records of event topics, in stored form."""
    return (classified
            .where(F.col("event_type").isNotNull() & F.col("decode_error").isNull())
            .withColumn("month", month_of(F.col("timestamp")))
            .select(*schemas.STORED_COLUMNS))


def routed_rows(classified: DataFrame) -> DataFrame:
    """Every record as a row of the table it belongs to, named by ``table``.

    Decodable events go to clicks, views or purchases; undecodable ones, with
    their reason, to quarantine; records of other topics to skipped.  The latter
    two keep their text.
    """
    is_event, failed = F.col("event_type").isNotNull(), F.col("decode_error").isNotNull()
    good = is_event & ~failed
    bad = is_event & failed
    own = ["topic", "partition", "offset", "arrival", "key"]
    decoded = [F.when(good, F.col(name)).alias(name) for name in schemas.STORED_COLUMNS if name not in own + ["month"]]
    return classified.select(
        *own, *decoded,
        F.when(~good, F.col("raw")).alias("raw"), F.when(bad, F.col("decode_error")).alias("reason"),
        F.when(good, F.concat("event_type", F.lit("s"))).when(bad, F.lit("quarantine")).otherwise(F.lit("skipped")).alias("table"),
        F.when(good, month_of(F.col("timestamp"))).otherwise(F.lit(0)).cast("int").alias("month"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: copies share (topic, partition, offset)."""
    return records.dropDuplicates(schemas.COORDINATES)


def event_topic_records(records: DataFrame) -> DataFrame:
    """Records of the event topics only (a filter the Parquet scan can push down)."""
    return records.where(F.col("topic").isin(*TOPIC_KINDS))


def decode_records(records: DataFrame) -> DataFrame:
    """Stored event rows of a batch of records (copies of a record removed)."""
    return stored_rows(classify_records(distinct_records(event_topic_records(records))))
