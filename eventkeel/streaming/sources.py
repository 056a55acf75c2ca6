"""Streaming sources of message-topic records.

Both return a streaming DataFrame with the record columns
``topic, key, value, partition, offset, timestamp``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeel import schemas
from eventkeel.operators.decode import TOPIC_KINDS


def file_records(spark: SparkSession, folder: str, table: str | None = None,
                 max_bytes_per_trigger: int = 4 << 30) -> DataFrame:
    """Records landed as Parquet files in ``folder`` (explicit schema, no inference).

    A backlog arrives in batches of about ``max_bytes_per_trigger``; a single
    larger file is a batch of its own.

    With ``table``, those of the Parquet table of this name in ``folder``, be it
    one file or a folder of part files.
    """
    reader = spark.readStream.schema(schemas.EVENT_RECORDS).option("maxBytesPerTrigger", max_bytes_per_trigger)
    # As a pattern the path may name a file as well as a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{table}.parquet}}" if table else folder)


def file_requests(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """HTTP request bodies of a Parquet table, one file or a folder of part files."""
    return spark.readStream.schema(schemas.INGEST_REQUESTS).parquet(f"{folder.rstrip('/')}/{{{table}.parquet}}")


def kafka_records(spark: SparkSession, bootstrap_servers: str, topics=tuple(TOPIC_KINDS),
                  max_offsets_per_trigger: int | None = None,
                  starting_offsets: str = "earliest") -> DataFrame:
    """Records of the event topics read from Kafka (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "partition", "offset", "timestamp")
