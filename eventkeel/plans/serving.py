"""All answers of the analytics endpoints as one table that every API replica can read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeel.plans import analytics, reports

COLUMNS = ("endpoint string, parameter string, position int, event_type string, event_id string, product_id string, "
           "currency string, timestamp timestamp, value decimal(38,0), rate double, ttl_seconds int")
# Seconds for which an answer may be served: top products by period, live counters, everything else.
TOP_PRODUCTS_TTL = {"1h": 60, "24h": 300, "7d": 600}
REALTIME_TTL, OTHER_TTL = 5, 60


def _answer(rows: DataFrame, endpoint: str, parameter: Column | None = None, ttl: Column | None = None) -> DataFrame:
    """``rows`` in the shape of the table; columns they lack are null."""
    given = {"endpoint": F.lit(endpoint), "parameter": F.lit("") if parameter is None else parameter,
             "ttl_seconds": F.lit(OTHER_TTL) if ttl is None else ttl}
    fields = [field.rsplit(" ", 1) for field in COLUMNS.split(", ")]
    return rows.select(*[(given[name] if name in given else F.col(name) if name in rows.columns else F.lit(None))
                         .cast(kind).alias(name) for name, kind in fields])


def _by_type(row: DataFrame, counts: dict[str, str], *more: str) -> DataFrame:
    """One row per event type from a row of counters (event type -> column)."""
    each = [F.struct(F.lit(k).alias("position"), F.lit(kind).alias("event_type"), F.col(name).alias("value"), *more)
            for k, (kind, name) in enumerate(counts.items(), 1)]
    return row.select(F.inline(F.array(*each)))


def answers(events: DataFrame, hourly: DataFrame, revenue: DataFrame, now, limit: int = 10,
            page: int = 50) -> DataFrame:
    """Every endpoint's answer at ``now``, one row per element.

    ``events`` are deduplicated events, ``hourly`` and ``revenue`` the additive
    rollups.  ``parameter`` is metric/period for top products, the user for
    activity pages (the first ``page`` events) and empty elsewhere.
    """
    top = analytics.top_products_all_windows(events, hourly, now, limit)
    ttl = F.create_map(*[F.lit(x) for pair in TOP_PRODUCTS_TTL.items() for x in pair])[F.col("period")]
    activity = reports.latest_activity_per_user(events, page)
    live = _by_type(analytics.realtime_stats(events, now), {"click": "clicks", "view": "views", "purchase": "purchases"})
    conversion = analytics.conversion_rate(events, "0001-01-03T00:00:00Z", "9999-12-31T23:59:59Z")
    conversion = _by_type(conversion.withColumnRenamed("conversion_rate", "rate"), {"view": "views", "purchase": "purchases"}, "rate")
    parts = [
        _answer(top.withColumnsRenamed({"rank": "position", "metric_value": "value"}), "top-products",
                F.concat_ws("/", "metric", "period"), ttl),
        _answer(analytics.product_revenue(revenue, limit).withColumnsRenamed({"rank": "position", "revenue_cents": "value"}),
                "product-revenue"),
        _answer(activity, "user-activity", F.col("user_id")),
        _answer(live, "realtime-stats", ttl=F.lit(REALTIME_TTL)),
        _answer(conversion, "conversion-rate")]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    return table
