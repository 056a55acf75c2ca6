"""Reports, audits and dashboard panels on small made-up inputs with answers worked out by hand."""

from datetime import date

import pytest

from eventkeel import jobs
from eventkeel.plans import dashboards
from eventkeel.plans.ingest_http import EVENT_ROUTES
from tests.helpers import PRODUCT, USER, click, purchase, records, requests, view
from tests.test_metrics import samples

GIFT_ID = "c1c1c1c1-0000-4000-8000-000000000001"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A click delivered twice and sent again, two purchase lines of one order, an old view, two records that are no events."""
    folder = str(tmp_path_factory.mktemp("tables"))
    records(spark, [
        ("events.clicks", click(), 0, 1), ("events.clicks", click(), 0, 1), ("events.clicks", click(), 0, 2),
        ("events.purchases", purchase(quantity=2), 0, 1), ("events.purchases", purchase(event_id=GIFT_ID, currency="EUR"), 0, 2),
        ("events.purchases", "not json", 0, 3), ("events.views", view(timestamp="2026-06-30T23:59:59Z"), 0, 1),
        ("events.signups", "{}", 0, 1)]).write.parquet(f"{folder}/event_records.parquet")
    routes = {kind: route for route, kind in EVENT_ROUTES.items()}
    requests(spark, [(1, routes["view"], view()), (2, routes["view"], click()), (3, routes["purchase"], purchase(quantity=0)),
                     (4, "/health", view())]).write.parquet(f"{folder}/ingest_requests.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_ingest_counters(spark, folder):
    assert rows(jobs.ingest_counters(spark, folder)) == [
        ("events.clicks", 2, 2, 0, 0), ("events.purchases", 3, 2, 1, 0), ("events.signups", 1, 0, 0, 1), ("events.views", 1, 1, 0, 0)]


def test_row_counts_by_month_and_type(spark, folder):
    assert rows(jobs.month_row_counts(spark, folder)) == [(202606, "view", 1, 1), (202607, "click", 2, 1), (202607, "purchase", 2, 2)]
    assert rows(jobs.duplicate_counts(spark, folder)) == [("click", 2, 1, 1), ("purchase", 2, 2, 0), ("view", 1, 1, 0)]


def test_daily_revenue_keeps_currencies_apart(spark, folder):
    day = date(2026, 7, 6)
    assert rows(jobs.daily_revenue_by_currency(spark, folder)) == [(day, "EUR", 3750, 1, 1, 3), (day, "SEK", 2500, 1, 1, 2)]


def test_lookup_takes_any_spelling_of_an_id(spark, folder):
    found = jobs.lookup_event(spark, folder, GIFT_ID.replace("-", "").upper()).collect()
    assert [(r.event_type, r.event_id, r.user_id, r.product_id) for r in found] == [("purchase", GIFT_ID, USER, PRODUCT)]


def test_arrival_delays(spark, folder):
    late = (5 * 86400 + 14 * 3600 + 1) * 1000
    assert rows(jobs.arrival_delay_percentiles(spark, folder)) == [
        ("click", 1, 59877, 59877, 59877, 59877, 0, 0), ("purchase", 2, 60000, 60000, 60000, 60000, 0, 0),
        ("view", 1, late, late, late, late, 0, 1)]


def test_all_windows_take_long_click_windows_from_the_rollup(spark, folder):
    got = {(r.metric, r.period): (r["rank"], r.product_id, r.metric_value) for r in jobs.top_products_all_windows(spark, folder).collect()}
    assert got == {("clicks", "1h"): (1, PRODUCT, 1), ("clicks", "24h"): (1, PRODUCT, 2), ("clicks", "7d"): (1, PRODUCT, 2),
                   ("views", "7d"): (1, PRODUCT, 1), **{("purchases", p): (1, PRODUCT, 2) for p in ("1h", "24h", "7d")}}


def test_accepted_requests_are_loaded(spark, folder):
    assert [(r.request_id, r.event_type, r.duration_ms) for r in jobs.load_accepted_requests(spark, folder).collect()] == [(1, "view", 1113)]


@pytest.fixture(scope="module")
def panel(spark):
    """Series that grow within minute 0 and stand still in minute 1."""
    def series(job, metric, labels, *values):
        return [(at, job, "h:1", metric, labels, value) for at, value in zip((0, 30, 70), values)]

    def buckets(job, name, label, counts):
        return [row for le, n in counts.items() for row in series(job, f"{name}_bucket", f'{{le="{le}"{label}}}', 0, n)]

    rows = [
        *series("analytics-api", "http_requests_total", '{path="/top",status="200"}', 0, 60),
        *series("analytics-api", "http_requests_total", '{path="/user",status="200"}', 0, 30),
        *buckets("analytics-api", "http_request_duration_seconds", ',path="/top"', {"0.1": 50, "0.5": 100, "+Inf": 100}),
        *series("analytics-api", "analytics_cache_lookups_total", '{endpoint="top"}', 0, 40, 40),
        *series("analytics-api", "analytics_cache_misses_total", '{endpoint="top"}', 0, 10, 10),
        *series("ingestion-api", "http_requests_total", '{path="/a",status="202"}', 0, 90),
        *series("ingestion-api", "http_requests_total", '{path="/a",status="500"}', 0, 30),
        *buckets("ingestion-api", "http_request_duration_seconds", "", {"1": 4, "+Inf": 4}),
        *series("workers", "worker_batch_rows_sum", '{table="clicks"}', 0, 600),
        *buckets("workers", "worker_insert_duration_seconds", ',table="clicks"', {"2": 10, "+Inf": 10}),
        *series("workers", "worker_insert_errors_total", "{}", 0, 6),
        *series("workers", "worker_events_consumed_total", '{topic="events.clicks"}', 0, 120, 120),
        *series("workers", "worker_bad_payloads_total", "{}", 0, 3),
        *series("kafka-exporter", "kafka_consumergroup_lag", '{consumergroup="events-workers",partition="0",topic="events.clicks"}', 9, 5)]
    return samples(spark, rows).cache()


@pytest.mark.parametrize("query, expected", [
    (dashboards.analytics_rps_by_path, [(0, "/top", 1.0), (0, "/user", 0.5)]),
    (dashboards.analytics_latency_quantiles, [(0, 0.1, 0.1 + 0.4 * 49 / 50)]),
    (dashboards.ingestion_latency_quantiles, [(0, 0.5, 0.99)]),
    (dashboards.ingestion_rps_by_status, [(0, "202", 1.5), (0, "500", 0.5)]),
    (dashboards.cache_hit_ratio, [(0, 0.75), (1, None)]),
    (dashboards.worker_rows_per_second, [(0, "clicks", 10.0)]),
    (dashboards.insert_p99_by_table, [(0, "clicks", 1.98)]),
    (dashboards.insert_error_retry_rates, [(0, 0.1, 0.0), (1, 0.0, 0.0)]),
    (dashboards.worker_consumption_rates, [(0, "events.clicks", 2.0, 0.05), (1, "events.clicks", 0.0, 0.0)]),
    (dashboards.health_by_minute, [(0, 2.0, 0.25, 0.99, 2.0, 5.0), (1, 0.0, None, None, 0.0, None)]),
], ids=lambda value: getattr(value, "__name__", ""))
def test_panels(panel, query, expected):
    got = sorted(((r[0].minute, *r[1:]) for r in query(panel).collect()), key=lambda r: r[:2] if isinstance(r[1], str) else r[:1])
    assert len(got) == len(expected)
    for row, want in zip(got, expected):
        assert [pytest.approx(w) if isinstance(w, float) else w for w in want] == list(row)
