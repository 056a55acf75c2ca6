"""Semantics of the analytics queries over small invented event sets."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from eventkeel.operators import decode, dedup, rollups
from eventkeel.plans import analytics, params, reports
from tests.helpers import USER, click, purchase, records, view

T0 = datetime(2026, 7, 6, 14, 0, 0, tzinfo=timezone.utc)
P = ["%08d-0000-4000-8000-000000000000" % i for i in range(10)]


def ts(delta_seconds):
    return (T0 + timedelta(seconds=delta_seconds)).isoformat().replace("+00:00", "Z")


def stored(spark, rows):
    return decode.decode_records(records(spark, rows))


def test_dedup_last_write_wins_and_laws(spark):
    e1 = click(event_id="11111111-1111-4111-8111-111111111111")
    e1b = dict(e1, metadata={"source": "later", "position": 1, "category": "x"})
    other_time = dict(e1, timestamp=ts(5))
    rows = stored(spark, [
        ("events.clicks", e1, 0, 1, T0), ("events.clicks", e1b, 0, 9, T0 + timedelta(seconds=1)),
        ("events.clicks", other_time, 0, 3, T0)])
    final = dedup.dedup_events(rows)
    got = sorted((r["timestamp"], r["source"]) for r in final.collect())
    assert [s for _, s in got] == ["later", "campaign"]
    assert sorted(map(tuple, dedup.dedup_events(rows.unionByName(rows)).collect())) == \
        sorted(map(tuple, final.collect()))
    assert dedup.dedup_events(final.withColumn("topic", final.event_type).withColumn("partition", final.month)
                              .withColumn("offset", final.month.cast("bigint"))).count() == 2


def test_top_products_since_and_ties(spark):
    rows = stored(spark, [
        ("events.views", view(event_id=None if False else P[1][:-1] + "1", product_id=P[2], timestamp=ts(-3600)), 0, 1),
        ("events.views", view(event_id=P[1][:-1] + "2", product_id=P[1], timestamp=ts(-10)), 0, 2),
        ("events.views", view(event_id=P[1][:-1] + "3", product_id=P[2], timestamp=ts(-20)), 0, 3),
        ("events.views", view(event_id=P[1][:-1] + "4", product_id=P[3], timestamp=ts(300)), 0, 4),
        ("events.views", view(event_id=P[1][:-1] + "5", product_id=P[4], timestamp=ts(-3601)), 0, 5),
    ])
    final = dedup.dedup_events(rows)
    now = T0 + timedelta(milliseconds=400)
    got = [(r["rank"], r["product_id"], r["metric_value"])
           for r in analytics.top_products(final, "views", "1h", now, 10).collect()]
    assert got == [(1, P[2], 2), (2, P[1], 1), (3, P[3], 1)]
    assert analytics.top_products(final, "views", "1h", now, 0).count() == 0
    assert analytics.top_products(final, "views", "1h", now, 1).count() == 1
    with pytest.raises(params.InvalidParameter):
        analytics.top_products_endpoint(final, final, "nonsense", "1h", now)
    with pytest.raises(params.InvalidParameter):
        analytics.top_products_endpoint(final, final, "views", "2h", now)
    with pytest.raises(params.InvalidParameter):
        analytics.top_products_endpoint(final, final, "views", "1h", now, "-1")


def test_hourly_rollup_window_is_never_shorter(spark):
    rows = stored(spark, [
        ("events.clicks", click(event_id=P[5][:-1] + "1", product_id=P[1], timestamp="2026-07-05T13:10:00Z"), 0, 1),
        ("events.clicks", click(event_id=P[5][:-1] + "2", product_id=P[1], timestamp="2026-07-05T13:50:00Z"), 0, 2),
        ("events.clicks", click(event_id=P[5][:-1] + "2", product_id=P[1], timestamp="2026-07-05T13:50:00Z"), 0, 3),
    ])
    hourly = rollups.hourly_click_partials(rows)
    now = datetime(2026, 7, 6, 13, 37, 12, 900000, tzinfo=timezone.utc)
    got = analytics.top_products_hourly(hourly, "24h", now).collect()
    assert [(r["product_id"], r["metric_value"]) for r in got] == [(P[1], 3)]
    raw = analytics.top_products(dedup.dedup_events(rows), "clicks", "24h", now).collect()
    assert [(r["product_id"], r["metric_value"]) for r in raw] == [(P[1], 1)]


def test_user_activity_pages_and_bounds(spark):
    evs = [("events.clicks", click(event_id=P[6][:-1] + str(i), timestamp=ts(i)), 0, i) for i in range(5)]
    evs.append(("events.views", view(event_id=P[6][:-1] + "9", timestamp=ts(4)), 1, 1))
    final = dedup.dedup_events(stored(spark, evs))
    page = analytics.user_activity(final, USER.upper(), ts(0), ts(4) + "", 3, 0).collect()
    assert [(r["event_type"], r["timestamp"].second) for r in page] == [("click", 4), ("view", 4), ("click", 3)]
    page2 = analytics.user_activity(final, USER, ts(0), ts(4), 3, 3).collect()
    assert [r["timestamp"].second for r in page2] == [2, 1, 0]
    assert analytics.user_activity(final, USER, ts(4), ts(0)).count() == 0
    assert analytics.user_activity(final, USER, ts(0), ts(4), 0).count() == 0
    # Bounds are cut to whole seconds: 00.999 excludes an event at 00.500.
    half = dedup.dedup_events(stored(spark, [("events.clicks", click(timestamp="2026-07-06T14:00:00.500Z"), 0, 1)]))
    assert analytics.user_activity(half, USER, "2026-07-06T13:00:00Z", "2026-07-06T14:00:00.999Z").count() == 0
    lines = analytics.activity_json(analytics.user_activity(half, USER, ts(-10), ts(10))).collect()
    assert json.loads(lines[0]["json"])["timestamp"] == "2026-07-06T14:00:00.500Z"
    whole = dedup.dedup_events(stored(spark, [("events.clicks", click(timestamp="2026-07-06T14:00:00Z"), 0, 1)]))
    lines = analytics.activity_json(analytics.user_activity(whole, USER, ts(-10), ts(10))).collect()
    assert json.loads(lines[0]["json"])["timestamp"] == "2026-07-06T14:00:00Z"


def test_conversion_and_realtime(spark):
    final = dedup.dedup_events(stored(spark, [
        ("events.views", view(timestamp=ts(-30)), 0, 1),
        ("events.purchases", purchase(timestamp=ts(-20)), 0, 2),
        ("events.purchases", purchase(event_id=P[7], timestamp=ts(-10)), 0, 3),
        ("events.clicks", click(timestamp=ts(600)), 0, 4),
        ("events.clicks", click(event_id=P[8], timestamp=ts(-301)), 0, 5),
    ]))
    r = analytics.conversion_rate(final, ts(-60), ts(60)).collect()[0]
    assert (r["views"], r["purchases"], r["conversion_rate"]) == (1, 2, 2.0)
    r = analytics.conversion_rate(final, ts(60), ts(-60)).collect()[0]
    assert (r["views"], r["purchases"], r["conversion_rate"]) == (0, 0, 0.0)
    r = analytics.realtime_stats(final, T0 + timedelta(milliseconds=700)).collect()[0]
    assert (r["clicks"], r["views"], r["purchases"]) == (1, 1, 2)


def test_revenue_exact_and_additive(spark):
    retry = purchase(event_id=P[9], quantity=2, unit_price_cents=18446744073709551615)
    rows = stored(spark, [
        ("events.purchases", retry, 0, 1), ("events.purchases", retry, 0, 2),
        ("events.purchases", purchase(currency="usd", unit_price_cents=0), 0, 3)])
    exact = analytics.product_revenue(rollups.revenue_partials(dedup.dedup_events(rows))).collect()
    additive = analytics.product_revenue(rollups.revenue_partials(rows)).collect()
    assert [(r["currency"], int(r["revenue_cents"])) for r in exact] == [("SEK", 2 * 18446744073709551615),
                                                                        ("usd", 0)]
    assert int(additive[0]["revenue_cents"]) == 4 * 18446744073709551615


def test_realtime_by_minute_and_latest_page(spark):
    final = dedup.dedup_events(stored(spark, [
        ("events.clicks", click(event_id=P[1], timestamp="2026-07-06T14:00:30Z"), 0, 1),
        ("events.views", view(event_id=P[2], timestamp="2026-07-06T14:07:00Z"), 0, 2)]))
    rows = {r["minute"].strftime("%H:%M"): (r["clicks"], r["views"])
            for r in reports.realtime_stats_by_minute(final).collect()}
    assert rows["14:00"] == (0, 0) and rows["14:01"] == (1, 0) and rows["14:05"] == (1, 0)
    assert rows["14:06"] == (0, 0) and rows["14:07"] == (0, 0) and len(rows) == 8
    page = reports.latest_activity_per_user(final, 1).collect()
    assert [(r["position"], r["event_type"]) for r in page] == [(1, "view")]
