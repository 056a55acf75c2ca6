"""The shop's analytics answers over stored events.

Every function takes DataFrames and returns a DataFrame plan; nothing is
collected.  ``events`` arguments are deduplicated event rows (see
:func:`eventkeel.operators.dedup.dedup_events`); filters on key columns are
pushed below the deduplication by Catalyst, so only matching rows are
shuffled.  ``now`` and time bounds accept a datetime, an RFC 3339 text or a
Column (for instance a scalar subquery).
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeel import schemas
from eventkeel.functions.timestamps import bound, render_rfc3339_ms, to_hour
from eventkeel.plans import params
from eventkeel.plans.ranking import top_k
from eventkeel.functions.timestamps import as_utc


def in_months(events: DataFrame, lo=None, hi=None) -> Column:
    """Month-partition bounds implied by literal time bounds (true when not derivable).

    Redundant with the timestamp predicate, but it prunes whole month
    partitions when ``events`` comes from the store.
    """
    cond = F.lit(True)
    if "month" not in events.columns:
        return cond
    for value, op in ((lo, "ge"), (hi, "le")):
        if value is None or isinstance(value, Column):
            continue
        t = as_utc(value)
        m = F.lit(t.year * 100 + t.month)
        cond = cond & ((F.col("month") >= m) if op == "ge" else (F.col("month") <= m))
    return cond


def _since_value(now, period: str):
    """(now - period) truncated to the second as a datetime, or None for Column bounds."""
    if isinstance(now, Column):
        return None
    return (as_utc(now) - params.PERIODS[period]).replace(microsecond=0)


def _since(now, period: str) -> Column:
    """(now - period), truncated down to the whole second."""
    length = params.PERIODS[period]
    if isinstance(now, Column):
        seconds = int(length.total_seconds())
        return F.date_trunc("second", now - F.expr(f"INTERVAL {seconds} SECONDS"))
    return bound(as_utc(now) - length)


def top_products(events: DataFrame, metric: str, period: str, now, limit: int = 10) -> DataFrame:
    """Top products by deduplicated events of one kind since ``now - period``.

    No upper bound: events stamped after ``now`` count.  Ties break on
    product_id.  Columns: rank, product_id, metric_value.
    """
    kind = params.METRICS[params.metric(metric)]
    since = _since(now, params.period(period))
    counts = (events
              .where((F.col("event_type") == kind) & (F.col("timestamp") >= since)
                     & in_months(events, _since_value(now, period)))
              .groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("metric_value")))
    ranked = top_k(counts, [F.col("metric_value").desc(), F.col("product_id")], limit)
    return ranked.select(F.col("rank").cast("int"), "product_id", "metric_value")


def top_products_hourly(hourly: DataFrame, period: str, now, limit: int = 10) -> DataFrame:
    """Top products by clicks from the hourly rollup (partial or merged rows).

    Whole hours from the hour containing ``now - period`` count, so the window
    may be up to one hour longer than the raw query's, never shorter.
    """
    if params.period(period) not in ("24h", "7d"):
        raise params.InvalidParameter("period", period, "the hourly rollup serves 24h or 7d")
    since_hour = to_hour(_since(now, period))
    sums = (hourly
            .where(F.col("hour") >= since_hour)
            .groupBy("product_id")
            .agg(F.sum("clicks").cast("bigint").alias("metric_value")))
    ranked = top_k(sums, [F.col("metric_value").desc(), F.col("product_id")], limit)
    return ranked.select(F.col("rank").cast("int"), "product_id", "metric_value")


def uses_rollup(metric: str, period: str) -> bool:
    """Whether a metric/period pair is answered from the hourly click rollup."""
    return (metric, period) in params.ROLLUP_PAIRS


def top_products_endpoint(events: DataFrame, hourly: DataFrame, metric: str, period: str,
                          now, limit="10") -> DataFrame:
    """The top-products entry point: checks parameters, then picks the source.

    ``metric``, ``period`` and ``limit`` are request texts; invalid values raise
    :class:`eventkeel.plans.params.InvalidParameter` before any plan is built.
    """
    metric = params.metric(metric)
    period = params.period(period)
    k = params.unsigned("limit", limit, 10)
    if uses_rollup(metric, period):
        return top_products_hourly(hourly, period, now, k)
    return top_products(events, metric, period, now, k)


def top_products_all_windows(events: DataFrame, hourly: DataFrame, now, limit: int = 10) -> DataFrame:
    """All nine metric/period answers of the endpoint in one job.

    Raw counts for every pair come from one scan and one aggregation: each
    event adds to the periods whose window it falls in.  The clicks 24h/7d
    pairs come from the hourly rollup, as the endpoint serves them.
    """
    from eventkeel.plans.ranking import top_k_per_group

    raw_pairs = [(m, p) for m in params.METRICS for p in params.PERIODS if not uses_rollup(m, p)]
    widest = _since(now, "7d")
    flags = {p: F.col("timestamp") >= _since(now, p) for p in params.PERIODS}
    raw = (events
           .where((F.col("timestamp") >= widest) & in_months(events, _since_value(now, "7d")))
           .groupBy("event_type", "product_id")
           .agg(*[F.count_if(flags[p]).alias("n_" + p) for p in params.PERIODS]))
    metric_of_kind = F.create_map(*[F.lit(x) for m, k in params.METRICS.items() for x in (k, m)])
    metric_col = metric_of_kind[F.col("event_type")]
    stacked = raw.select(
        metric_col.alias("metric"), "product_id",
        F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.col("n_" + p).alias("metric_value"))
                            for p in params.PERIODS])).alias("pv"))
    stacked = stacked.select("metric", F.col("pv.period").alias("period"), "product_id",
                             F.col("pv.metric_value").alias("metric_value"))
    keep = F.lit(False)
    for m, p in raw_pairs:
        keep = keep | ((F.col("metric") == m) & (F.col("period") == p))
    stacked = stacked.where(keep & (F.col("metric_value") > 0))

    rollup_parts = []
    for p in ("24h", "7d"):
        since_hour = to_hour(_since(now, p))
        rollup_parts.append(
            hourly.where(F.col("hour") >= since_hour)
            .groupBy("product_id").agg(F.sum("clicks").cast("bigint").alias("metric_value"))
            .select(F.lit("clicks").alias("metric"), F.lit(p).alias("period"), "product_id", "metric_value"))
    both = stacked.unionByName(rollup_parts[0]).unionByName(rollup_parts[1])
    ranked = top_k_per_group(both, ["metric", "period"],
                             [F.col("metric_value").desc(), F.col("product_id")], limit)
    return ranked.select("metric", "period", F.col("rank").cast("int"), "product_id", "metric_value")


def user_activity(events: DataFrame, user_id: str, start, end, limit: int = 50,
                  offset: int = 0) -> DataFrame:
    """One user's deduplicated events between two bounds, newest first, one page.

    Bounds are inclusive and truncated to the whole second; ties break on
    event_type then event_id.  Columns: event_type, event_id, product_id,
    timestamp.
    """
    user = params.uuid_text("user_id", user_id)
    limit = params.unsigned("limit", limit, 50)
    offset = params.unsigned("offset", offset, 0)
    lo, hi = bound(start), bound(end)
    rows = (events
            .where((F.col("user_id") == user) & F.col("timestamp").between(lo, hi)
                   & in_months(events, start, end))
            .select("event_type", "event_id", "product_id", "timestamp"))
    ordered = rows.orderBy(F.col("timestamp").desc(), "event_type", "event_id")
    if offset > 0:
        if offset > 2**31 - 1:
            return ordered.limit(0)
        ordered = ordered.offset(offset)
    if limit == 0:
        return ordered.limit(0)
    if limit <= 2**31 - 1:
        ordered = ordered.limit(limit)
    return ordered


def activity_json(page: DataFrame) -> DataFrame:
    """Render an activity page as JSON lines in page order.

    Timestamps are RFC 3339 UTC with 'Z', milliseconds only when non-zero.
    Columns: ordinal (1-based), json.
    """
    from pyspark.sql import Window

    order = [F.col("timestamp").desc(), F.col("event_type"), F.col("event_id")]
    body = F.to_json(F.struct(
        "event_type", "event_id", "product_id",
        render_rfc3339_ms(F.col("timestamp")).alias("timestamp")))
    return (page
            .withColumn("ordinal", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("ordinal", body.alias("json")))


def with_whole_hours(events: DataFrame, hours: DataFrame, start, end) -> DataFrame:
    """Views and purchases between two bounds as rows of event_type, timestamp and events, for :func:`conversion_rate`.

    Whole hours come from ``hours`` (hour, event_type, events), so that of
    ``events`` only those in the first and the last hour are read.
    """
    lo, hi = bound(start), bound(end)
    first, last = to_hour(lo), to_hour(hi)
    inside = hours.where((F.col("hour") > first) & (F.col("hour") < last)).select("event_type", F.col("hour").alias("timestamp"), "events")
    month = [F.year(at) * 100 + F.month(at) for at in (first, last)]
    edges = events.where(F.col("month").isin(*month) & (to_hour(F.col("timestamp")).isin(first, last)))
    return inside.unionByName(edges.select("event_type", "timestamp", F.lit(1).cast("long").alias("events")))


def conversion_rate(events: DataFrame, start, end) -> DataFrame:
    """Views, purchases and purchases per view between two bounds; one row.

    ``events`` may be full deduplicated rows, distinct keys, or counts in a column ``events``.
    conversion_rate is 0.0 when there are no views and may exceed 1.
    """
    lo, hi = bound(start), bound(end)
    count = F.col("events") if "events" in events.columns else F.lit(1)
    counts = (events
              .where(F.col("event_type").isin("view", "purchase")
                     & F.col("timestamp").between(lo, hi) & in_months(events, start, end))
              .agg(*[F.coalesce(F.sum(F.when(F.col("event_type") == kind, count)), F.lit(0)).cast("long").alias(f"{kind}s")
                     for kind in ("view", "purchase")]))
    return counts.select(
        "views", "purchases",
        F.when(F.col("views") == 0, F.lit(0.0))
        .otherwise(F.col("purchases") / F.col("views")).alias("conversion_rate"))


def realtime_stats(events: DataFrame, now) -> DataFrame:
    """Deduplicated clicks, views and purchases since five minutes before now; one row.

    The lower bound is ``now`` truncated to the second minus five minutes;
    there is no upper bound.  ``events`` may be distinct keys only.
    """
    if isinstance(now, Column):
        since = F.date_trunc("second", now) - F.expr("INTERVAL 5 MINUTES")
    else:
        since = F.lit(as_utc(now).replace(microsecond=0) - timedelta(minutes=5))
    since_value = None if isinstance(now, Column) else as_utc(now) - timedelta(minutes=5)
    return (events
            .where((F.col("timestamp") >= since) & in_months(events, since_value))
            .agg(*[F.count_if(F.col("event_type") == k).alias(m)
                   for m, k in params.METRICS.items()]))


def revenue_cents(price: Column, quantity: Column) -> Column:
    """Exact line revenue in cents (decimal, no overflow or rounding)."""
    return (price.cast(schemas.SUM38) * quantity.cast(schemas.SUM38)).cast(schemas.SUM38)


def product_revenue(revenue: DataFrame, limit: int = 10) -> DataFrame:
    """Top (product, currency) groups by revenue from a revenue table.

    ``revenue`` holds rows (product_id, currency, revenue_cents): the exact
    rebuild or additive partials, which are summed here.  Currencies are never
    mixed.  Columns: rank, product_id, currency, revenue_cents.
    """
    sums = (revenue.groupBy("product_id", "currency")
            .agg(F.sum("revenue_cents").cast(schemas.SUM38).alias("revenue_cents")))
    ranked = top_k(sums, [F.col("revenue_cents").desc(), F.col("product_id"), F.col("currency")],
                   limit)
    return ranked.select(F.col("rank").cast("int"), "product_id", "currency", "revenue_cents")


def lookup_event(events: DataFrame, event_id: str) -> DataFrame:
    """Deduplicated rows of one event_id, of any kind."""
    wanted = params.uuid_text("event_id", event_id)
    return (events.where(F.col("event_id") == wanted)
            .select("event_type", "event_id", "user_id", "product_id", "timestamp"))
