"""Funnel, common orders, forecast, breaches, bots and misrouted events against answers worked out by plain Python."""

import itertools
import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from eventkeel import schemas
from eventkeel.plans import behaviour, products, reports, request_log
from eventkeel.sources.store import EventStore
from eventkeel.streaming import ingest, recovery
from tests.helpers import click, purchase, records, view

START = datetime(2026, 7, 6, tzinfo=timezone.utc)
EVENTS = "event_type string, user_id string, product_id string, order_id string, timestamp timestamp"


def random_events(spark, count=600):
    draw = random.Random(9)
    rows = [(draw.choice(("click", "view", "purchase")), f"u{draw.randint(1, 9)}", f"p{draw.randint(1, 12)}", f"o{draw.randint(1, 60)}",
             START + timedelta(minutes=draw.randint(0, 40))) for _ in range(count)]
    return rows, spark.createDataFrame(rows, EVENTS)


def test_funnel_equals_following_every_user(spark):
    rows, events = random_events(spark, 300)
    want = {}
    for product in {r[2] for r in rows}:
        steps = [0, 0, 0]
        for user in {r[1] for r in rows}:
            own = {kind: [r[4] for r in rows if r[:3] == (kind, user, product)] for kind in ("click", "view", "purchase")}
            views = [v for v in own["view"] if any(c <= v for c in own["click"])]
            steps[0] += bool(own["click"])
            steps[1] += bool(views)
            steps[2] += any(v <= b for v in views for b in own["purchase"])
        want[product] = tuple(steps)
    assert {r.product_id: tuple(r)[1:] for r in products.product_funnel(events).collect()} == want


def test_common_orders_equal_counting_pairs(spark):
    rows, events = random_events(spark)
    orders = {}
    for kind, _, product, order, _ in rows:
        if kind == "purchase":
            orders.setdefault(order, set()).add(product)
    single = Counter(p for own in orders.values() for p in own)
    pairs = Counter(pair for own in orders.values() for pair in itertools.combinations(sorted(own), 2))
    got = products.bought_together(events).collect()
    assert {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b) for r in got} == {
        (a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    assert all(abs(r.lift - r.orders_together * len(orders) / (r.orders_a * r.orders_b)) < 1e-9 for r in got)


def test_forecast_learns_from_before_only(spark):
    hours = [(kind, START + timedelta(hours=h)) for h in range(-400, 168) for kind, n in (("click", 3 + h % 24), ("view", 1)) for _ in range(n)]
    events = spark.createDataFrame(hours, "event_type string, timestamp timestamp")
    rows = reports.traffic_forecast(events, F.lit(START)).collect()
    assert len(rows) == 504
    clicks = {r.hour: (r.expected, r.actual) for r in rows if r.event_type == "click"}
    # A steady rhythm is continued; incomplete weeks make it a little less than exact.
    assert all(abs(expected - actual) <= 0.25 * actual + 1 for expected, actual in clicks.values())
    assert all(r.expected == r.actual == 0 for r in rows if r.event_type == "purchase")
    before = reports.traffic_forecast(events.where(F.col("timestamp") < START), F.lit(START)).collect()
    assert {(r.hour, r.event_type): r.expected for r in before} == {(r.hour, r.event_type): r.expected for r in rows}
    assert {r.expected for r in reports.traffic_forecast(events.limit(0), F.lit(START)).collect()} == {0.0}


def test_breaches_are_unbroken_runs_of_minutes(spark):
    def line(number, minute, seconds, status=200, service="analytics-api", path="/api/v1/analytics/top-products"):
        return number, START + timedelta(minutes=minute), service, "GET", path, status, seconds

    lines = [line(1, 0, 0.1), line(2, 1, 0.2), line(2, 1, 0.2), line(3, 2, None, 500), line(4, 3, 0.09), line(5, 5, 0.3), line(6, 7, 9.0, path="/metrics"),
             line(7, 8, 0.149, service="ingestion-api", path="/api/v1/events/view"), line(8, 9, 0.15, service="ingestion-api", path="/api/v1/events/view")]
    got = request_log.target_breaches(spark.createDataFrame(lines, schemas.REQUEST_LOG))
    assert sorted((r.service, r.started.minute, *tuple(r)[2:]) for r in got.collect()) == [
        ("analytics-api", 0, 3, 3, 1, 0.2), ("analytics-api", 5, 1, 1, 0, 0.3), ("ingestion-api", 9, 1, 1, 0, 0.15)]


def test_bots_are_far_busier_than_people(spark):
    people = [(f"u{k}", START + timedelta(hours=7 * n + k)) for k in range(200) for n in range(3 + k % 5)]
    bot = [("bot", START + timedelta(minutes=20 * n)) for n in range(100)] + [("burst", START + timedelta(seconds=n)) for n in range(31)]
    got = behaviour.bot_users(spark.createDataFrame(people + bot, "user_id string, timestamp timestamp"))
    assert {r.user_id: (r.events, r.hours_of_day) for r in got.collect()} == {"bot": (100, 24), "burst": (31, 1)}


def test_misrouted_events_are_stored_once(spark):
    store = EventStore(spark, tempfile.mkdtemp(prefix="eventkeel-store-"))
    anonymous = {name: value for name, value in view().items() if name != "event_id"}
    both = {**click(), **view(), **purchase()}   # decodes as every kind
    ingest.process_batch(records(spark, [
        ("events.clicks", click(), 0, 1), ("events.clicks", purchase(), 0, 2), ("", anonymous, 0, 1), ("events.other", click(), 3, 1),
        ("events.views", "not json", 0, 1), ("events.other", both, 3, 2)]), 0, store, "w1")
    for _ in range(2):
        got = recovery.store_misrouted(store).collect()
        assert sorted((r.topic, r.offset, r.event_type) for r in got) == [("", 1, "view"), ("events.clicks", 2, "purchase"), ("events.other", 1, "click")]
        assert all(r.event_id for r in got) and store.stored_rows().count() == 4
    assert store.revenue_partials().count() == 1
