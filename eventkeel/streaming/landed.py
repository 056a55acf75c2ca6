"""Ingestion of event bodies that were landed as text files, one JSON body per line.

The landing folder has one sub-folder per kind of event (``click``, ``view``,
``purchase``).  Every line is decoded strictly and checked by the rules of HTTP
ingestion.  Good lines go to the event tables, the others to quarantine with
their reason.

A line has no record coordinates, so they are derived from its file, its text
and its number among equal lines of that file: a re-run over the same files
gives every line the same ids, in whatever order files and lines are read.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeel.functions.uuids import uuid_from_key
from eventkeel.operators import rules
from eventkeel.operators.decode import KIND_TOPICS, decode_frame, routed_rows
from eventkeel.sources.store import EventStore
from eventkeel.streaming import ingest

COPIES_PER_ROW = 10_000


def landed_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream of the lines below ``folder``: event_type, file, arrival (when the file was written), value."""
    lines = None
    for kind in KIND_TOPICS:
        reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        # As a pattern the path may also name a folder that does not exist yet.
        own = reader.text(f"{folder.rstrip('/')}/{{{kind}}}").select(
            F.lit(kind).alias("event_type"), F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_modification_time").alias("arrival"), "value")
        lines = own if lines is None else lines.unionByName(own)
    return lines


def _repeated(rows: DataFrame) -> DataFrame:
    """Each row ``copies`` times, numbered by ``copy``; no row holds more than a few thousand numbers."""
    starts = rows.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(COPIES_PER_ROW).cast("long"))))
    numbers = F.sequence("_from", F.least(F.col("_from") + (COPIES_PER_ROW - 1), F.col("copies") - 1))
    return starts.withColumn("copy", F.explode(numbers)).drop("_from", "copies")


def classify_lines(lines: DataFrame, now: Column | None = None) -> DataFrame:
    """Decode and check landed lines; columns as of :func:`eventkeel.operators.decode.classify_records`.

    ``now`` is the reference time of the rules and the arrival of the rows, by
    default the time the file was written.  Equal lines of a file are decoded once.
    """
    counted = (lines.withColumn("arrival", F.col("arrival") if now is None else now)
               .groupBy("event_type", "file", "arrival", F.col("value").alias("raw")).agg(F.count("*").alias("copies")))
    place = [F.col("event_type"), F.col("file"), F.col("raw")]
    decoded = decode_frame(counted, F.col("event_type"), F.col("raw"), place)
    checked = rules.with_first_failure(decoded, F.col("event_type"), F.col("timestamp_exact"), F.col("arrival"))
    error = F.coalesce("decode_error", rules.error_text(F.col("field"), F.col("reason")))
    each = _repeated(checked.withColumn("decode_error", error).drop("field", "reason"))
    generated = F.col("event_id") == uuid_from_key(*place)
    topic = F.create_map(*[F.lit(x) for pair in KIND_TOPICS.items() for x in pair])[F.col("event_type")]
    return each.withColumns({
        "event_id": F.when(generated, uuid_from_key(*place, F.col("copy"))).otherwise(F.col("event_id")),
        "topic": topic, "key": F.col("user_id"),
        # Below -1, so that no coordinates of a topic or a backfill are met.
        "partition": (-2 - F.pmod(F.hash(*place, "copy"), F.lit(1 << 30))).cast("int"),
        "offset": F.xxhash64(*place, "copy")}).drop("file", "copy")


def process_lines(lines: DataFrame, batch_id: int, store: EventStore, writer_id: str,
                  now: datetime | None = None) -> None:
    """Store one micro-batch of landed lines; a batch that runs again replaces its own rows."""
    classified = classify_lines(lines, None if now is None else F.lit(now))
    ingest.write_batch(routed_rows(classified), batch_id, store, writer_id)


def ingest_available(spark: SparkSession, folder: str, store: EventStore, writer_id: str, checkpoint: str,
                     now: datetime | None = None) -> None:
    """Ingest the files that have landed since the last call with this ``checkpoint``, then stop."""
    ingest.run_available(landed_lines(spark, folder), store, writer_id, checkpoint, partial(process_lines, now=now))
