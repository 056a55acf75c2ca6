"""Batch readers of the raw inputs, always with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from eventkeel import schemas


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def event_records(spark: SparkSession, path: str) -> DataFrame:
    """Records consumed from the event topics (topic, key, value, partition, offset, timestamp)."""
    return _read(spark, path, schemas.EVENT_RECORDS)


def ingest_requests(spark: SparkSession, path: str) -> DataFrame:
    """HTTP request bodies received by the event-ingestion endpoints."""
    return _read(spark, path, schemas.INGEST_REQUESTS)


def request_log(spark: SparkSession, path: str) -> DataFrame:
    """One line per HTTP request served by the APIs."""
    return _read(spark, path, schemas.REQUEST_LOG)


def metric_samples(spark: SparkSession, path: str) -> DataFrame:
    """Scraped metric samples (labels as Prometheus-style text)."""
    return _read(spark, path, schemas.METRIC_SAMPLES)


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"
