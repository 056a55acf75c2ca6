"""Laws between queries, checked over the sf0.01 tables."""

from collections import Counter

from pyspark.sql import functions as F

from eventkeel import jobs
from eventkeel.operators import dedup
from eventkeel.plans import analytics, reports


def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_counts_conserve(spark, data_dir):
    d = folder(data_dir)
    for r in jobs.reconcile(spark, d).collect():
        assert r["missing"] == 0
        assert r["consumed"] == r["stored"] + r["quarantined"]
    final = jobs.final(spark, d)
    daily = reports.daily_conversion(final).agg(F.sum("views"), F.sum("purchases")).collect()[0]
    totals = final.groupBy("event_type").count().collect()
    by_type = {r["event_type"]: r["count"] for r in totals}
    assert (daily[0], daily[1]) == (by_type["view"], by_type["purchase"])
    hourly = reports.hourly_event_counts(final).agg(F.sum("events")).collect()[0][0]
    assert hourly == sum(by_type.values())


def test_hourly_window_never_shorter(spark, data_dir):
    d = folder(data_dir)
    events = jobs.final(spark, d)
    now = events.agg(F.max("timestamp")).collect()[0][0]
    raw = {r["product_id"]: r["metric_value"]
           for r in analytics.top_products(events, "clicks", "24h", now, 10**6).collect()}
    rolled = {r["product_id"]: r["metric_value"]
              for r in analytics.top_products_hourly(jobs.hourly_rollup(d, jobs.stored(spark, d)), "24h", now, 10**6).collect()}
    assert all(rolled.get(p, 0) >= n for p, n in raw.items())


def test_latest_page_equals_user_activity(spark, data_dir):
    d = folder(data_dir)
    final = jobs.final(spark, d)
    pages = reports.latest_activity_per_user(final)
    users = [r["user_id"] for r in final.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(3).collect()]
    for u in users:
        want = [tuple(r) for r in analytics.user_activity(final, u, "1970-01-01T00:00:00Z", "9999-12-31T00:00:00Z").collect()]
        got = [tuple(r)[2:] for r in pages.where(F.col("user_id") == u).orderBy("position").collect()]
        assert got == want


def test_dedup_is_idempotent_on_real_data(spark, data_dir):
    stored = jobs.stored(spark, folder(data_dir))
    once = dedup.dedup_events(stored)
    twice = dedup.dedup_events(stored.unionByName(stored))
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
