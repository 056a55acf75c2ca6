"""Streaming ingestion: topic records -> strict decode -> event store, replay-safe.

Each micro-batch, in ``foreachBatch``:

1. drops records that an earlier batch consumed (a consumer restart re-reads from
   the last committed offset) and copies inside the batch (equal topic,
   partition, offset).  Batches may come in any order of offsets;
2. decodes the rest and writes every record to its table in one pass: clicks,
   views, purchases, quarantine, or skipped for other topics.  The counts of the
   batch log are observed during this write;
3. adds to the rollups and the consumed offsets, from the few columns of the
   written rows that these need, and finally writes one batch-log row -- all into
   the batch's own partitions, so a batch that runs again after a failure
   replaces its own output;
4. returns, and only then does Spark commit the batch in the checkpoint.

Nothing here uses a watermark: late events are stored and update their old
hour in the rollup.  Decoding is deterministic (generated ids come from the
record coordinates and validation uses the record timestamp), so a re-run
batch produces exactly the same rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventkeel import schemas
from eventkeel.operators import decode, rollups
from eventkeel.sources.store import EVENT_TABLES, TABLES, EventStore
from eventkeel.streaming import consumed


def process_batch(batch: DataFrame, batch_id: int, store: EventStore, writer_id: str, exact_rollups: bool = False) -> None:
    """Ingest one micro-batch of records (see the module description)."""
    # Without this batch and later ones, so that a batch which runs again finds its own records new.
    before = store.current("offsets").where((F.col("writer_id") != writer_id) | (F.col("batch_id") < batch_id))
    records = decode.distinct_records(consumed.not_consumed(batch, before))
    write_batch(decode.routed_rows(decode.classify_records(records)), batch_id, store, writer_id, True, exact_rollups)


def write_batch(rows: DataFrame, batch_id: int, store: EventStore, writer_id: str, keep_offsets: bool = False,
                exact_rollups: bool = False) -> None:
    """Write one batch of rows (as of :func:`decode.routed_rows`) and all that follows from them.

    ``keep_offsets`` notes their offsets as consumed, for records of a topic.
    ``exact_rollups`` also maintains the rollups over distinct events; only one
    batch may then be written at a time, by whichever writer.
    """
    started = time.time()
    counts = Observation()
    topics = {f"{table}/{topic}": (F.col("table") == table) & (F.col("topic") == topic)
              for topic, kind in decode.TOPIC_KINDS.items() for table in (EVENT_TABLES[kind], "quarantine")}
    store.write(rows, "records", writer_id, batch_id, ("user_id", "timestamp", "event_id"), observe=lambda df: df.observe(
        counts, F.count_if(F.col("table") == "skipped").alias("skipped"), *[F.count_if(at).alias(name) for name, at in topics.items()]))
    found = counts.get
    written = store.read("records").where((F.col("writer_id") == writer_id) & (F.col("batch_id") == batch_id))
    events = written.where(F.col("table").isin(*EVENT_TABLES.values()))

    add_to_rollups(events, batch_id, store, writer_id)
    if exact_rollups:
        update_exact_rollups(events, batch_id, store, writer_id)
    if keep_offsets:
        store.write(consumed.bitmaps(written), "offsets", writer_id, batch_id)

    # Names of other topics aren't known beforehand; their records have a partition of their own.
    skipped = {r.topic: r["count"] for r in written.where("table = 'skipped'").groupBy("topic").count().collect()} if found["skipped"] else {}
    stored = {topic: found[f"{EVENT_TABLES[kind]}/{topic}"] for topic, kind in decode.TOPIC_KINDS.items()}
    quarantined = {topic: found[f"quarantine/{topic}"] for topic in decode.TOPIC_KINDS}
    every = {topic: stored.get(topic, 0) + quarantined.get(topic, 0) + skipped.get(topic, 0) for topic in [*stored, *skipped]}
    by_table = {EVENT_TABLES[decode.TOPIC_KINDS[topic]]: n for topic, n in stored.items()}
    log = store.spark.createDataFrame(
        [(every, stored, quarantined, skipped, sum(quarantined.values()), by_table, time.time() - started)],
        TABLES["batch_log"].removeprefix("logged_at timestamp, ").split(", writer_id")[0])
    store.write(log.withColumn("logged_at", F.current_timestamp()), "batch_log", writer_id, batch_id)


def add_to_rollups(events: DataFrame, batch_id: int, store: EventStore, writer_id: str) -> None:
    """Write what the stored ``events`` of one batch add to the additive rollups."""
    store.write(rollups.hourly_click_partials(events), "rollup_hourly", writer_id, batch_id, ("hour", "product_id"))
    store.write(rollups.revenue_partials(events), "rollup_revenue", writer_id, batch_id, ("product_id", "currency"))


def update_exact_rollups(events: DataFrame, batch_id: int, store: EventStore, writer_id: str) -> None:
    """Correct the rollups over distinct events by what the stored ``events`` of one batch change.

    Reads the months that the batch touches, and of these only the rows with an
    event of the batch go on.
    """
    months = [row.month for row in events.select("month").distinct().collect()]
    other = (F.col("writer_id") != writer_id) | (F.col("batch_id") != batch_id)
    earlier = store.current("records").where(F.col("table").isin(*EVENT_TABLES.values()) & F.col("month").isin(months) & other)
    changes = rollups.winner_changes(earlier.select(*schemas.STORED_COLUMNS), events.select(*schemas.STORED_COLUMNS))
    store.write(rollups.exact_hourly_changes(changes), "exact_hourly", writer_id, batch_id, ("hour", "product_id"))
    store.write(rollups.exact_revenue_changes(changes), "exact_revenue", writer_id, batch_id, ("product_id", "currency"))
    store.write(rollups.exact_type_changes(changes), "exact_types", writer_id, batch_id, ("hour",))


def start_ingest(records: DataFrame, store: EventStore, writer_id: str, checkpoint: str,
                 trigger: dict | None = None, process: Callable = process_batch) -> StreamingQuery:
    """Start ingesting a streaming DataFrame of records into ``store``.

    ``writer_id`` must be new for a new ``checkpoint`` folder.  ``trigger``
    defaults to a micro-batch every 5 seconds; ``{"availableNow": True}``
    drains what is available and stops.  ``process`` handles a batch.
    """
    trigger = trigger or {"processingTime": "5 seconds"}
    return (records.writeStream
            .queryName(f"ingest-{writer_id}")
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(lambda df, batch_id: process(df, batch_id, store, writer_id))
            .start())


def run_available(records: DataFrame, store: EventStore, writer_id: str, checkpoint: str,
                  process: Callable = process_batch) -> None:
    """Ingest everything available now, then stop (a drain or a scheduled run)."""
    query = start_ingest(records, store, writer_id, checkpoint, {"availableNow": True}, process)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
