"""Live per-minute event counts from the record stream.

Unlike the store path, this view trades completeness for bounded state: events
are deduplicated only within a watermark on event time, and events arriving
later than the watermark are dropped, as are events dated more than five minutes
after their arrival.  Every batch writes the counts that it has changed, so the
minute under way is there at once; counts only grow, so the greatest is current.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventkeel import schemas
from eventkeel.operators import decode

SCHEMA = "minute timestamp, event_type string, events bigint, batch_id bigint"


def minute_counts(records: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """Streaming per-minute counts by event type: minute, event_type, events."""
    events = decode.stored_rows(decode.classify_records(decode.event_topic_records(records)))
    # An event far ahead of its arrival would move the watermark past everything that follows.
    return (events
            .where(F.col("timestamp") <= F.col("arrival") + F.expr("INTERVAL 5 MINUTES"))
            .withWatermark("timestamp", watermark)
            .dropDuplicatesWithinWatermark(schemas.DEDUP_KEY)
            .groupBy(F.window("timestamp", "1 minute"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("window.start").alias("minute"), "event_type", "events"))


def start_minute_counts(records: DataFrame, output: str, checkpoint: str, watermark: str = "10 minutes",
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the counts in a Parquet folder; a batch that runs again replaces its own rows."""
    def write(counts: DataFrame, batch_id: int) -> None:
        # The shuffle keeps counting apart from writing: fewer writers must not mean fewer tasks that count.
        (counts.withColumn("batch_id", F.lit(batch_id)).repartition(F.to_date("minute")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output))

    trigger = trigger or {"processingTime": "5 seconds"}
    return (minute_counts(records, watermark).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts as of the last batch: minute, event_type, events."""
    return (spark.read.schema(SCHEMA).parquet(output)
            .groupBy("minute", "event_type").agg(F.max("events").alias("events")))
