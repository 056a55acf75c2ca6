"""Read-time deduplication of stored events.

Stored tables are append-only and may hold several copies of one event (a
record re-delivered after a consumer restart, a client retry of the same
body, a batch written again).  Reads collapse them on the key
(event_type, user_id, timestamp, event_id); the copy delivered last -- the
greatest (arrival, partition, offset) -- wins.  The same event_id with another
timestamp or user is a different key and stays.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventkeel import schemas


def last_write_first() -> list:
    """Sort order putting the last delivered copy first: (arrival, partition, offset) descending."""
    return [F.col("arrival").desc(), F.col("partition").desc(), F.col("offset").desc()]


def dedup_events(stored: DataFrame) -> DataFrame:
    """One row per event key, the last delivered copy supplying every column.

    The window is partitioned on the whole key, so the shuffle spreads evenly
    even when one user sends a large share of the events, and the filter
    ``rn = 1`` lets Spark insert a partial group limit before the shuffle.
    Filters on key columns applied to the result are pushed below the window.
    """
    return last_copies(stored).select(*schemas.EVENT_COLUMNS)


def last_copies(stored: DataFrame) -> DataFrame:
    """The last delivered copy of every event with all its columns."""
    window = Window.partitionBy(*partition_key(stored)).orderBy(*last_write_first())
    return stored.withColumn("_rn", F.row_number().over(window)).where(F.col("_rn") == 1).drop("_rn")


def dedup_keys(stored: DataFrame) -> DataFrame:
    """Distinct event keys only: enough for counts that depend on key columns.

    A hash aggregate with map-side combine, cheaper than :func:`dedup_events`
    because it needs no sort and moves only key columns.
    """
    return stored.select(*partition_key(stored)).distinct()


def partition_key(stored: DataFrame) -> list[str]:
    """The dedup key, plus ``month`` when present.

    ``month`` is a function of ``timestamp``, so adding it changes no result,
    but it lets filters on ``month`` pass below the deduplication and prune
    whole month partitions of the store.
    """
    return schemas.DEDUP_KEY + (["month"] if "month" in stored.columns else [])
