"""Events that came on the wrong topic: find them among what ingestion set aside, and store them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeel import schemas
from eventkeel.operators.decode import KIND_TOPICS, decode_frame, routed_rows
from eventkeel.sources.store import EventStore
from eventkeel.streaming import ingest

WRITER = "recovery"


def misrouted(aside: DataFrame) -> DataFrame:
    """Rows of ``aside`` (quarantined and skipped records) whose text decodes as exactly one kind of event.

    Columns as of :func:`eventkeel.operators.decode.classify_records`; the topic stays.
    """
    tried = aside.select(*schemas.COORDINATES, "key", "raw", "arrival", F.explode(F.array(*map(F.lit, KIND_TOPICS))).alias("event_type"))
    decoded = decode_frame(tried, F.col("event_type"), F.col("raw"), [F.col(name) for name in schemas.COORDINATES])
    fitting = decoded.where("decode_error is null")
    whole = F.struct(*[name for name in fitting.columns if name not in schemas.COORDINATES])
    return (fitting.groupBy(*schemas.COORDINATES).agg(F.count("*").alias("kinds"), F.first(whole).alias("event"))
            .where("kinds = 1").select(*schemas.COORDINATES, "event.*"))


def store_misrouted(store: EventStore) -> DataFrame:
    """Store the misrouted events that ``store`` has set aside and return them; a second run replaces them by the same."""
    aside = store.read("records").where(F.col("table").isin("quarantine", "skipped"))
    store.write(routed_rows(misrouted(aside)), "records", WRITER, 0, ("user_id", "timestamp", "event_id"))
    events = store.read("records").where(F.col("writer_id") == WRITER)
    ingest.add_to_rollups(events, 0, store, WRITER)
    return events.select(*schemas.STORED_COLUMNS)
