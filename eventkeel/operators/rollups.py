"""Partial aggregates kept beside the raw tables, and their merges.

The hourly click rollup and the revenue rollup are additive: every stored
record counts, so a client retry of an event counts again (a record delivered
twice is stored once).  Partials of many batches are merged by summing at read
time.  The exact variants count every event once: a batch adds the events that
are new, and where it brings a later copy of an event, it takes off what the
copy before had added.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeel import schemas
from eventkeel.functions.timestamps import month_of, to_hour
from eventkeel.operators import dedup


def line_revenue():
    """Exact revenue of a purchase line in cents: unit_price_cents * quantity."""
    return (F.col("unit_price_cents").cast(schemas.SUM38)
            * F.col("quantity").cast(schemas.SUM38)).cast(schemas.SUM38)


def hourly_click_partials(rows: DataFrame) -> DataFrame:
    """Click counts per (hour, product_id) of a set of click rows, with the hour's month."""
    return (rows.where(F.col("event_type") == "click")
            .groupBy(to_hour(F.col("timestamp")).alias("hour"), "product_id")
            .agg(F.count(F.lit(1)).alias("clicks"))
            .withColumn("month", month_of(F.col("hour"))))


def revenue_partials(rows: DataFrame) -> DataFrame:
    """Revenue sums per (product_id, currency) of a set of purchase rows."""
    return (rows.where(F.col("event_type") == "purchase")
            .groupBy("product_id", "currency")
            .agg(F.sum(line_revenue()).cast(schemas.SUM38).alias("revenue_cents")))


def merge_hourly(partials: DataFrame, *more: str) -> DataFrame:
    """Merged hourly rollup: one row per (hour, product_id), and per value of the columns ``more``."""
    return (partials.groupBy("hour", "product_id", *more)
            .agg(F.sum("clicks").cast("bigint").alias("clicks")))


def merge_revenue(partials: DataFrame) -> DataFrame:
    """Merged revenue rollup: one row per (product_id, currency)."""
    return (partials.groupBy("product_id", "currency")
            .agg(F.sum("revenue_cents").cast(schemas.SUM38).alias("revenue_cents")))


def merge_exact_revenue(changes: DataFrame) -> DataFrame:
    """Revenue and number of purchase lines per (product_id, currency)."""
    return (changes.groupBy("product_id", "currency")
            .agg(F.sum("revenue_cents").cast(schemas.SUM38).alias("revenue_cents"), F.sum("purchases").alias("purchases")))


def winner_changes(earlier: DataFrame, batch: DataFrame) -> DataFrame:
    """What ``batch`` changes about the copies that count, over the event rows stored ``earlier``.

    The last delivered copy of an event counts.  Returns event_type, timestamp,
    month, product_id, currency and revenue_cents of every copy that counts from
    now on, with ``sign`` 1, and of those that no longer count, with ``sign`` -1.
    """
    key = dedup.partition_key(batch)
    # The keys of a batch are few beside what is stored, and its months prune the rest.
    touched = earlier.join(batch.select(*key).distinct(), key, "left_semi")
    copies = touched.withColumn("is_new", F.lit(False)).unionByName(batch.withColumn("is_new", F.lit(True)))
    value = F.struct("product_id", "currency", line_revenue().alias("revenue_cents"))
    delivered = F.struct("arrival", "partition", "offset")
    old = ~F.col("is_new")
    winners = copies.groupBy(*key).agg(F.max_by(value, delivered).alias("now"),
                                       F.max_by(F.when(old, value), F.when(old, delivered)).alias("before"))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("value")),
                     F.struct(F.lit(-1).alias("sign"), F.col("before").alias("value")))
    return (winners.where(~F.col("now").eqNullSafe(F.col("before"))).select("event_type", "timestamp", "month", F.inline(signed))
            .where("value is not null").select("event_type", "timestamp", "month", "sign", "value.*"))


def exact_hourly_changes(changes: DataFrame) -> DataFrame:
    """What the changes of :func:`winner_changes` add to the clicks per (hour, product_id)."""
    return (changes.where(F.col("event_type") == "click")
            .groupBy(to_hour(F.col("timestamp")).alias("hour"), "product_id", "month").agg(F.sum("sign").alias("clicks")))


def exact_type_changes(changes: DataFrame) -> DataFrame:
    """What the changes of :func:`winner_changes` add to the events per (hour, event_type)."""
    return (changes.groupBy(to_hour(F.col("timestamp")).alias("hour"), "event_type", "month").agg(F.sum("sign").alias("events")))


def exact_revenue_changes(changes: DataFrame) -> DataFrame:
    """What the changes of :func:`winner_changes` add to revenue and purchase lines per (product_id, currency)."""
    return (changes.where(F.col("event_type") == "purchase").groupBy("product_id", "currency")
            .agg(F.sum(F.col("sign") * F.col("revenue_cents")).cast(schemas.SUM38).alias("revenue_cents"),
                 F.sum("sign").alias("purchases")))
