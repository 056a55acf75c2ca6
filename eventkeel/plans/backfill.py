"""Batch backfill of accepted events into the event store, without the message stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeel.operators.decode import KIND_TOPICS, routed_rows
from eventkeel.sources.store import EventStore
from eventkeel.streaming import ingest


def load(store: EventStore, accepted: DataFrame, writer_id: str, batch_id: int = 0) -> None:
    """Write accepted events (with request_id) into the event tables and the additive rollups.

    The load is one batch of ``writer_id``: running it again replaces its own
    rows instead of appending.  Backfilled rows carry the topic of their kind,
    partition -1 and the request id as offset, so last-write order among copies
    stays defined.
    """
    topic = F.create_map(*[F.lit(x) for k, t in KIND_TOPICS.items() for x in (k, t)])[F.col("event_type")]
    rows = accepted.withColumns({"topic": topic, "partition": F.lit(-1), "offset": F.col("request_id"), "key": F.col("user_id"),
                                 "raw": F.lit(None).cast("string"), "decode_error": F.lit(None).cast("string")})
    ingest.write_batch(routed_rows(rows), batch_id, store, writer_id)
