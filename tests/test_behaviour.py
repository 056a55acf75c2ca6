"""Sessions, retention, click credit and the path from requests to stored events, on small hand-worked rows."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from eventkeel import jobs
from eventkeel.operators import dedup, decode
from eventkeel.operators.percentiles import nearest_rank
from eventkeel.plans import behaviour
from tests.helpers import click, purchase, records, text, view


def events(spark, bodies):
    topics = {"metadata": "events.clicks", "duration_ms": "events.views", "order_id": "events.purchases"}
    rows = [(next(t for k, t in topics.items() if k in body), body, 0, n) for n, body in enumerate(bodies)]
    return dedup.dedup_events(decode.decode_records(records(spark, rows)))


def new_id(n):
    return f"b0000000-0000-4000-8000-{n:012d}"


def test_session_summary(spark):
    at = "2026-07-06T13:{:02d}:00Z".format
    got = behaviour.session_summary(events(spark, [
        view(event_id=new_id(1), timestamp=at(5), duration_ms=10, referrer="https://b.example"),
        view(event_id=new_id(2), timestamp=at(5), duration_ms=5, referrer="https://a.example"),
        view(event_id=new_id(3), timestamp=at(9), duration_ms=1, referrer=None),
        purchase(event_id=new_id(4), timestamp=at(30)), purchase(event_id=new_id(5), timestamp=at(31)),
        click(event_id=new_id(6), timestamp=at(1), session_id=new_id(99))])).collect()
    by_views = {r.views: r for r in got}
    assert len(got) == 2
    row = by_views[3]
    assert (row.clicks, row.purchases, row.products, row.orders, row.view_ms) == (0, 2, 1, 1, Decimal(16))
    assert row.entry_referrer == "https://a.example" and row.started_at.minute == 5 and row.ended_at.minute == 31
    assert by_views[0].entry_referrer is None and by_views[0].view_ms == 0 and by_views[0].orders == 0


def test_weekly_retention(spark):
    other = new_id(7)
    got = behaviour.weekly_retention(events(spark, [
        view(event_id=new_id(1), timestamp="2026-06-14T23:59:59Z"), view(event_id=new_id(2), timestamp="2026-06-15T00:00:00Z"),
        view(event_id=new_id(3), timestamp="2026-06-30T00:00:00Z"), view(event_id=new_id(4), user_id=other, timestamp="2026-06-09T00:00:00Z")]))
    assert sorted(map(tuple, got.collect())) == [
        (date(2026, 6, 8), 0, 2, 2), (date(2026, 6, 8), 1, 1, 2), (date(2026, 6, 8), 3, 1, 2)]


def test_revenue_goes_to_the_last_click(spark):
    def source(name):
        return {"source": name, "position": 1, "category": "garden"}

    at = "2026-07-06T13:{:02d}:00Z".format
    got = behaviour.revenue_by_click_source(events(spark, [
        click(event_id=new_id(1), timestamp=at(1), metadata=source("old")),
        click(event_id=new_id(2), timestamp=at(2), metadata=source("mail")), click(event_id=new_id(3), timestamp=at(2), metadata=source("list")),
        click(event_id=new_id(4), timestamp=at(9), metadata=source("late")),
        purchase(event_id=new_id(5), timestamp=at(2), quantity=2, unit_price_cents=100),
        purchase(event_id=new_id(6), timestamp=at(3), quantity=1, unit_price_cents=7),
        purchase(event_id=new_id(7), timestamp=at(3), quantity=1, unit_price_cents=0, product_id=new_id(50))]))
    assert {tuple(r) for r in got.collect()} == {("list", "SEK", 2, 3, 207), (None, "SEK", 1, 1, 0)}


def test_requests_reach_the_store(spark, tmp_path):
    when = datetime(2026, 7, 6, 14, 0, tzinfo=timezone.utc)
    good, bad = text(view()), text(view(user_id="00000000-0000-0000-0000-000000000000"))
    requests = [(n, when, "/api/v1/events/view", "application/json", body) for n, body in enumerate([good, good, bad, good + "] x"])]
    spark.createDataFrame(requests, "request_id long, received_at timestamp, route string, content_type string, body string") \
        .write.parquet(f"{tmp_path}/ingest_requests.parquet")
    stored = jobs.requests_to_store(spark, str(tmp_path)).collect()
    assert len(stored) == 2 and {r.event_id for r in stored} == {json.loads(good)["event_id"]}


def test_offsets_beyond_eighteen_hours_and_trailing_text(spark):
    rows = records(spark, [
        ("events.views", view(timestamp="2026-07-06T13:00:00+23:59"), 0, 1), ("events.views", text(view()) + "] junk", 0, 2),
        ("events.views", text(view()).replace("1113", "10000000000000000000.0"), 0, 3),
        ("events.views", view(duration_ms=2**64 - 1), 0, 4)])
    got = {r.offset: r for r in decode.classify_records(rows).collect()}
    assert got[1].decode_error is None and got[1].timestamp.replace(tzinfo=None) == datetime(2026, 7, 5, 13, 1)
    assert got[2].decode_error and got[3].decode_error and got[4].duration_ms == 2**64 - 1


def test_percentiles_of_one_common_value(spark):
    values = spark.range(1000).select(F.lit("g").alias("g"), F.when(F.col("id") < 990, 5).otherwise(F.col("id")).alias("v"))
    row = nearest_rank(values.repartition(5), ["g"], "v", {"p50": 0.5, "p99": 0.99, "p100": 1.0}).first()
    assert (row.n, row.p50, row.p99, row.p100) == (1000, 5, 990, 999)


def test_live_counts_go_on_after_an_event_from_the_future(spark, tmp_path):
    def land(offset, stamp):
        body = view(event_id=new_id(offset), timestamp=stamp)
        records(spark, [("events.views", body, 0, offset, datetime.fromisoformat(arrivals[offset]))]).write.mode("append").parquet(f"{tmp_path}/in")

    arrivals = {1: "2026-07-06T13:00:00+00:00", 2: "2026-07-06T13:01:00+00:00", 3: "2026-07-06T14:00:00+00:00"}
    records(spark, []).write.parquet(f"{tmp_path}/in")
    from eventkeel.streaming import live_counts, sources

    for offset, stamp in ((1, "2030-01-01T00:00:00Z"), (2, "2026-07-06T13:00:30Z"), (3, "2026-07-06T13:59:30Z")):
        land(offset, stamp)
        live_counts.start_minute_counts(sources.file_records(spark, f"{tmp_path}/in"), f"{tmp_path}/out",
                                        f"{tmp_path}/ck", trigger={"availableNow": True}).awaitTermination()
    got = live_counts.current_counts(spark, f"{tmp_path}/out").collect()
    assert sorted((r.minute.minute, r.events) for r in got) == [(0, 1), (59, 1)]
