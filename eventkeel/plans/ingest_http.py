"""HTTP event ingestion: decode, validate and publish request bodies.

Requests on the three event routes are decoded with the same strict decoder
as the message stream, then validated with the ordered rules, using the
request's receive time as ``now``.  Accepted events are re-encoded as keyed
JSON records for their topic; rejected requests keep the first failing field
and the error text the client receives.  Everything is one pass of built-in
expressions per request.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeel import schemas
from eventkeel.functions.timestamps import month_of, render_rfc3339_auto
from eventkeel.operators import rules
from eventkeel.operators.decode import KIND_TOPICS, decode_frame

# Event routes of the ingestion API and the kind of event each accepts (exact, case-sensitive).
EVENT_ROUTES = {
    "/api/v1/events/click": "click",
    "/api/v1/events/view": "view",
    "/api/v1/events/purchase": "purchase",
}
MALFORMED_ERROR = "Validation error"


def _route_kind(route: Column) -> Column:
    expr = None
    for path, kind in EVENT_ROUTES.items():
        expr = F.when(route == path, F.lit(kind)) if expr is None else expr.when(route == path, F.lit(kind))
    return expr


def is_json_content(content_type: Column) -> Column:
    """Content type application/json, parameters (e.g. charset) allowed."""
    media = F.lower(F.trim(F.split(content_type, ";", 2)[0]))
    return F.coalesce(media == "application/json", F.lit(False))


def screen(requests: DataFrame) -> DataFrame:
    """Decode and validate every event request.

    Output: request_id, received_at, route, event_type, the decoded event
    columns, ``outcome`` ('pass', 'malformed' or the first failing field),
    ``field``, ``reason`` and ``error`` (null when accepted).  Requests on
    other routes are not events and are left out.
    """
    kind = _route_kind(F.col("route"))
    base = (requests.where(F.col("route").isin(*EVENT_ROUTES))
            .select("request_id", "received_at", "route", "content_type", "body",
                    kind.alias("event_type")))
    decoded = decode_frame(base, F.col("event_type"), F.col("body"),
                           [F.lit("request"), F.col("request_id")])
    malformed = ~is_json_content(F.col("content_type")) | F.col("decode_error").isNotNull()
    checked = rules.with_first_failure(decoded, F.col("event_type"), F.col("timestamp_exact"),
                                       F.col("received_at"))
    field = F.when(~malformed, F.col("field"))
    return checked.select(
        "*",
        F.when(malformed, F.lit("malformed")).otherwise(F.coalesce(F.col("field"), F.lit("pass"))).alias("outcome"),
        F.when(malformed, F.lit(MALFORMED_ERROR))
        .otherwise(F.when(F.col("field").isNotNull(), rules.error_text(F.col("field"), F.col("reason"))))
        .alias("error"),
    ).withColumn("field", field).withColumn("reason", F.when(~malformed, F.col("reason")))


def _wire_value(kind: Column) -> Column:
    """The event as the JSON record value: every field, canonical ids, UTC time."""
    ts = render_rfc3339_auto(F.col("timestamp_exact"), F.col("timestamp_digits")).alias("timestamp")
    context = [F.col("event_id"), F.col("user_id"), F.col("product_id"), F.col("session_id"), ts]
    keep_nulls = {"ignoreNullFields": "false"}
    click = F.to_json(F.struct(*context, F.struct("source", "position", "category").alias("metadata")),
                      keep_nulls)
    view = F.to_json(F.struct(*context, "duration_ms", "referrer"), keep_nulls)
    purchase = F.to_json(F.struct(*context, *schemas.PURCHASE_COLUMNS), keep_nulls)
    return (F.when(kind == "click", click).when(kind == "view", view)
            .when(kind == "purchase", purchase))


def rejections(screened: DataFrame) -> DataFrame:
    """Rejected requests with the first failing field, its reason and the client error."""
    return (screened.where(F.col("outcome") != "pass")
            .select("request_id", "route", "field", "reason", "error"))


def reject_counts(screened: DataFrame) -> DataFrame:
    """Requests per (route, outcome)."""
    return screened.groupBy("route", "outcome").agg(F.count(F.lit(1)).alias("requests"))


def accepted_events(screened: DataFrame) -> DataFrame:
    """Accepted events in stored form (arrival = receive time), keyed by request_id."""
    return (screened.where(F.col("outcome") == "pass")
            .withColumn("month", month_of(F.col("timestamp")))
            .withColumn("arrival", F.col("received_at"))
            .select("request_id", *schemas.EVENT_COLUMNS))


def stored_rule_violations(stored: DataFrame) -> DataFrame:
    """Stored events failing an ingestion rule, by kind and first failing field.

    The consumer stores without re-validating, so this audit re-applies the
    rules to the stored form with ``now`` = arrival.
    """
    checked = rules.with_first_failure(stored, F.col("event_type"), F.col("timestamp"), F.col("arrival"))
    return (checked.where(F.col("field").isNotNull())
            .groupBy("event_type", "field").agg(F.count(F.lit(1)).alias("records")))


def responses(screened: DataFrame, partitions: int = 12) -> DataFrame:
    """Every event request with what becomes of it, told apart by ``accepted``.

    Accepted events are complete records of their topics.  The key decides the
    partition, so one user's records on a topic stay together; the request id is
    the offset, so no coordinates are given twice.  Rejected requests carry the
    failing field, its reason and the client's error.
    """
    passed = F.col("outcome") == "pass"
    topic = F.create_map(*[F.lit(x) for k, t in KIND_TOPICS.items() for x in (k, t)])[F.col("event_type")]
    record = {"topic": topic, "key": F.col("user_id"), "event_id": F.col("event_id"), "value": _wire_value(F.col("event_type")),
              "partition": F.pmod(F.xxhash64("user_id"), F.lit(partitions)).cast("int"), "offset": F.col("request_id"),
              "timestamp": F.col("received_at")}
    return screened.select("request_id", *[F.when(passed, value).alias(name) for name, value in record.items()],
                           "route", "field", "reason", "error", passed.alias("accepted"))


def publish_to_kafka(records: DataFrame, servers: str) -> None:
    """Publish topic records to Kafka, which gives them its own coordinates (needs the Kafka connector)."""
    (records.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("kafka.acks", "all")
     .option("kafka.compression.type", "lz4")
     .save())


def publish(requests: DataFrame, folder: str, checkpoint: str | None = None) -> None:
    """Screen requests and write accepted ones as records and rejected ones with their error.

    ``folder``/accepted=true is what the ingestion's file source reads.  Of a
    stream, which needs a ``checkpoint``, this handles what is available now;
    after a stop the next call goes on where this one ended.
    """
    rows = responses(screen(requests))
    if not requests.isStreaming:
        return rows.write.partitionBy("accepted").parquet(folder)
    query = (rows.writeStream.format("parquet").partitionBy("accepted").option("path", folder)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def published_records(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted records of a folder that :func:`publish` wrote."""
    schema = "request_id long, topic string, key string, event_id string, value string, partition int, offset long, timestamp timestamp, accepted boolean"
    return spark.read.schema(schema).parquet(folder).where("accepted").drop("accepted")
