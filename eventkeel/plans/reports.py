"""Reports over deduplicated events: daily, hourly and per-user views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeel import schemas
from eventkeel.functions.timestamps import to_hour, to_minute
from eventkeel.operators.rollups import line_revenue
from eventkeel.plans.ranking import top_k_per_group


def daily_conversion(events: DataFrame) -> DataFrame:
    """Per UTC day with a view or purchase: views, purchases, purchases per view."""
    daily = (events.where(F.col("event_type").isin("view", "purchase"))
             .groupBy(F.to_date("timestamp").alias("day"))
             .agg(F.count_if(F.col("event_type") == "view").alias("views"),
                  F.count_if(F.col("event_type") == "purchase").alias("purchases")))
    return daily.select(
        "day", "views", "purchases",
        F.when(F.col("views") == 0, F.lit(0.0))
        .otherwise(F.col("purchases") / F.col("views")).alias("conversion_rate"))


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Events, distinct users and distinct products per UTC hour and event type."""
    return (events.groupBy(to_hour(F.col("timestamp")).alias("hour"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_distinct("product_id").alias("products")))


def daily_revenue_by_currency(events: DataFrame) -> DataFrame:
    """Exact revenue, lines, distinct orders and units per UTC day and currency."""
    return (events.where(F.col("event_type") == "purchase")
            .groupBy(F.to_date("timestamp").alias("day"), "currency")
            .agg(F.sum(line_revenue()).cast(schemas.SUM38).alias("revenue_cents"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum(F.col("quantity").cast(schemas.SUM38)).cast(schemas.SUM38).alias("units")))


def latest_activity_per_user(events: DataFrame, limit: int = 50) -> DataFrame:
    """The newest ``limit`` events of every user: the first activity page of all users.

    The per-user limit runs partially before the shuffle, so a user with a huge
    history sends at most ``limit`` rows per task.
    """
    order = [F.col("timestamp").desc(), F.col("event_type"), F.col("event_id")]
    ranked = top_k_per_group(events, ["user_id"], order, limit, rank_name="position")
    return ranked.select("user_id", F.col("position").cast("int"), "event_type", "event_id",
                         "product_id", "timestamp")


def realtime_stats_by_minute(events: DataFrame) -> DataFrame:
    """The five-minute counters evaluated at every minute of the history.

    For each UTC minute m from the least to the greatest event minute, count
    events with m - 5 min <= timestamp < m.  An event in minute f counts
    exactly for m in f+1 .. f+5, so per-minute counts are spread to those five
    minutes and summed; minutes without events get zeros from the minute grid.
    """
    per_minute = (events
                  .groupBy(to_minute(F.col("timestamp")).alias("f"))
                  .agg(*[F.count_if(F.col("event_type") == k).alias(m)
                         for m, k in (("clicks", "click"), ("views", "view"), ("purchases", "purchase"))]))
    spread = (per_minute
              .select(F.explode(F.sequence(F.lit(1), F.lit(5))).alias("k"), "f", "clicks", "views", "purchases")
              .select((F.col("f") + F.make_dt_interval(mins=F.col("k"))).alias("minute"),
                      "clicks", "views", "purchases")
              .groupBy("minute")
              .agg(*[F.sum(c).alias(c) for c in ("clicks", "views", "purchases")]))
    span = per_minute.agg(F.min("f").alias("lo"), F.max("f").alias("hi"))
    # Days first, then the minutes of each day: no row holds the whole span.
    days = span.select("lo", "hi", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("day"))
    grid = (days.repartition("day").select("lo", "hi", F.explode(F.sequence(
        F.col("day").cast("timestamp"), F.col("day").cast("timestamp") + F.expr("INTERVAL 1439 MINUTES"),
        F.expr("INTERVAL 1 MINUTE"))).alias("minute")).where("minute between lo and hi").select("minute"))
    joined = grid.join(spread, "minute", "left")
    return joined.select(
        "minute", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                    for c in ("clicks", "views", "purchases")])


def arrival_delay_percentiles(events: DataFrame) -> DataFrame:
    """How late events arrive, per event type, in milliseconds.

    delay_ms = arrival - event time (negative when the event time is ahead).
    Nearest-index p50/p90/p99, the maximum, events from the future and events
    more than an hour late.
    """
    from eventkeel.operators.percentiles import nearest_rank

    delays = events.select("event_type",
                           (F.unix_millis("arrival") - F.unix_millis("timestamp")).alias("delay_ms"))
    ranks = nearest_rank(delays, ["event_type"], "delay_ms", {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99})
    extra = delays.groupBy("event_type").agg(
        F.max("delay_ms").alias("max_ms"),
        F.count_if(F.col("delay_ms") < 0).alias("future_events"),
        F.count_if(F.col("delay_ms") > 3_600_000).alias("late_hour_events"))
    return ranks.join(extra, "event_type").select(
        "event_type", F.col("n").cast("bigint"), "p50_ms", "p90_ms", "p99_ms", "max_ms",
        "future_events", "late_hour_events")


def traffic_forecast(events: DataFrame, start: Column, weeks: int = 4) -> DataFrame:
    """Expected and actual events per hour and type for the week from ``start``, a full hour.

    The forecast learns from the ``weeks`` before only: half of it is the mean of
    the same hour of the week, half that of the same hour on all days, which
    steadies rare hours.  Hours before the first event don't count.
    """
    counts = events.groupBy(to_hour(F.col("timestamp")).alias("hour"), "event_type").agg(F.count("*").alias("events"))
    spark = events.sparkSession
    week = (spark.range(168).select((start + F.make_dt_interval(hours="id")).alias("hour"))
            .select("hour", F.explode(F.array(*map(F.lit, ("click", "view", "purchase")))).alias("event_type")))
    before = counts.where(F.col("hour") < start)
    age = F.floor((F.unix_seconds(start) - F.unix_seconds("hour") - 1) / 3600)  # whole hours before the start
    known = before.agg(F.min("hour")).scalar()
    hours = F.least(F.lit(168 * weeks), F.coalesce((F.unix_seconds(start) - F.unix_seconds(known)) / 3600, F.lit(0)))
    past = before.withColumn("age", age).where(F.col("age") < 168 * weeks)
    # The last hour before the start has age 0 and is the hour of week 167.
    weekly = past.groupBy("event_type", (167 - F.col("age") % 168).alias("at")).agg(F.sum("events").alias("weekly"))
    daily = past.groupBy("event_type", (23 - F.col("age") % 24).alias("of_day")).agg(F.sum("events").alias("daily"))
    at = ((F.unix_seconds("hour") - F.unix_seconds(start)) / 3600).cast("long")
    mean = lambda name, period: F.coalesce(F.col(name) / F.greatest(hours / period, F.lit(1.0)), F.lit(0.0))
    return (week.withColumns({"at": at, "of_day": at % 24}).join(weekly, ["event_type", "at"], "left").join(daily, ["event_type", "of_day"], "left")
            .join(counts, ["hour", "event_type"], "left")
            .select("hour", "event_type", ((mean("weekly", 168) + mean("daily", 24)) / 2).alias("expected"),
                    F.coalesce("events", F.lit(0)).alias("actual")))
