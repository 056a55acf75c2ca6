"""Reports on what users do: sessions, retention, and which clicks lead to revenue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventkeel.operators.rollups import line_revenue


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (user_id, session_id) of deduplicated events.

    ``entry_referrer`` is the referrer of the earliest view; of several views at
    that time the least referrer counts.
    """
    kind = F.col("event_type")
    exact = "decimal(38,0)"
    entry = F.min(F.when(kind == "view", F.struct("timestamp", F.col("referrer").isNull().alias("none"), "referrer")))
    return events.groupBy("user_id", "session_id").agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
        *[F.count_if(kind == one).alias(name) for one, name in
          (("click", "clicks"), ("view", "views"), ("purchase", "purchases"))],
        F.count_distinct("product_id").alias("products"), F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum(F.col("duration_ms").cast(exact)), F.lit(0)).cast(exact).alias("view_ms"),
        entry["referrer"].alias("entry_referrer"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Active users per week after the week of their first event.

    Copies of an event change nothing here, so they need not be removed before.
    """
    weeks = events.select("user_id", F.to_date(F.date_trunc("week", "timestamp")).alias("week")).distinct()
    weeks = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    users = weeks.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("users"))
    first = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return users.withColumn("cohort_users", first)


def revenue_by_click_source(events: DataFrame) -> DataFrame:
    """Revenue of deduplicated purchases by the source of the last click on the product before them.

    A click at the purchase's own time counts; of several clicks at one time the
    one with the least source does.
    """
    rows = events.where(F.col("event_type").isin("click", "purchase"))
    purchase = F.col("event_type") == "purchase"
    order = Window.partitionBy("user_id", "product_id").orderBy("timestamp", purchase, F.col("source").desc())
    click = F.last(F.when(~purchase, F.struct("source")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    credited = rows.withColumn("click", click).where(purchase)
    exact = "decimal(38,0)"
    return credited.groupBy(F.col("click.source").alias("source"), "currency").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.col("quantity").cast(exact)).cast(exact).alias("units"),
        F.sum(line_revenue()).cast(exact).alias("revenue_cents"))


def bot_users(events: DataFrame, times_busy: float = 5.0, per_minute: int = 30) -> DataFrame:
    """Users whose events come from machines, with what gives them away.

    They send ``times_busy`` times as many events as a busy user, one busier than
    99 % of all, or ``per_minute`` within a minute.  ``hours_of_day`` tells in how
    many different hours of the day they have been active on their longest day.
    """
    minutes = events.groupBy("user_id", F.date_trunc("minute", "timestamp").alias("minute")).agg(F.count("*").alias("events"))
    days = minutes.groupBy("user_id", F.to_date("minute").alias("day")).agg(
        F.sum("events").alias("events"), F.max("events").alias("busiest_minute"), F.count_distinct(F.hour("minute")).alias("hours"))
    users = days.groupBy("user_id").agg(F.sum("events").alias("events"), F.max("busiest_minute").alias("busiest_minute"),
                                        F.max("hours").alias("hours_of_day"))
    busy = users.agg(F.percentile_approx("events", 0.99)).scalar()
    return (users.withColumn("times_busy", F.col("events") / busy)
            .where((F.col("times_busy") >= times_busy) | (F.col("busiest_minute") >= per_minute)))
