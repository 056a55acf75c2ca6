"""Validation rules through the HTTP ingestion screen, with now = receive time."""

import random
import string
from datetime import datetime, timedelta, timezone

from eventkeel.plans import ingest_http
from tests.helpers import click, purchase, requests, view

NOW = datetime(2026, 7, 6, 14, 0, 0, tzinfo=timezone.utc)
NIL = "00000000-0000-0000-0000-000000000000"
CLICK, VIEW, PURCHASE = "/api/v1/events/click", "/api/v1/events/view", "/api/v1/events/purchase"

CASES = [
    # (route, body, expected outcome)
    (CLICK, click(), "pass"),
    (VIEW, view(), "pass"),
    (PURCHASE, purchase(), "pass"),
    (CLICK, click(user_id=NIL), "user_id"),
    (CLICK, click(product_id=NIL), "product_id"),
    (CLICK, click(session_id=NIL), "session_id"),
    (CLICK, click(user_id=NIL, session_id=NIL), "user_id"),
    (CLICK, click(timestamp="2026-07-06T14:05:00Z"), "pass"),
    (CLICK, click(timestamp="2026-07-06T14:05:01Z"), "timestamp"),
    (CLICK, click(timestamp="2026-06-06T14:00:00Z"), "pass"),
    (CLICK, click(metadata={"source": "", "position": 1, "category": "a"}), "metadata.source"),
    (CLICK, click(metadata={"source": "   ", "position": 1, "category": "a"}), "metadata.source"),
    (CLICK, click(metadata={"source": "\t", "position": 1, "category": "a"}), "metadata.source"),
    (CLICK, click(metadata={"source": " ", "position": 1, "category": "a"}), "metadata.source"),
    (CLICK, click(metadata={"source": "a", "position": 1, "category": ""}), "metadata.category"),
    (CLICK, click(metadata={"source": "x" * 64, "position": 1, "category": "a"}), "pass"),
    (CLICK, click(metadata={"source": "x" * 65, "position": 1, "category": "a"}), "metadata.source"),
    (CLICK, click(metadata={"source": "é" * 64, "position": 1, "category": "a"}), "pass"),
    (VIEW, view(referrer=None), "pass"),
    (VIEW, view(referrer="r" * 2048), "pass"),
    (VIEW, view(referrer="r" * 2049), "referrer"),
    (PURCHASE, purchase(quantity=0), "quantity"),
    (PURCHASE, purchase(unit_price_cents=0), "pass"),
    (PURCHASE, purchase(currency="EUR"), "pass"),
    (PURCHASE, purchase(quantity=0, currency="usd"), "quantity"),
    (PURCHASE, "not json", "malformed"),
    (PURCHASE, click(), "malformed"),
]


def test_first_failing_rule(spark):
    df = requests(spark, [(i, route, body) for i, (route, body, _) in enumerate(CASES)])
    got = {r["request_id"]: r["outcome"] for r in ingest_http.screen(df).collect()}
    for i, (_, body, expected) in enumerate(CASES):
        assert got[i] == expected, (i, body)


def test_currencies_are_three_capitals(spark):
    draw = random.Random(4)
    codes = ["".join(draw.choice("ABYZabz@[09 é\t\n") for _ in range(draw.choice((0, 2, 3, 3, 3, 4)))) for _ in range(400)]
    codes += ["".join(draw.choices(string.ascii_uppercase, k=3)) for _ in range(20)]
    codes.append(codes[-1] + "\n")   # a line feed at the end is not overlooked
    df = requests(spark, [(k, PURCHASE, purchase(currency=code)) for k, code in enumerate(codes)])
    got = {r.request_id: r.outcome for r in ingest_http.screen(df).collect()}
    for k, code in enumerate(codes):
        good = len(code) == 3 and all(letter in string.ascii_uppercase for letter in code)
        assert got[k] == ("pass" if good else "currency"), code


def test_errors_and_content_type(spark):
    df = requests(spark, [
        (1, PURCHASE, purchase(quantity=0)),
        (2, CLICK, click(), "text/plain"),
        (3, CLICK, click(), "application/json; charset=utf-8"),
        (4, "/api/v1/events/Click", click()),
        (5, "/api/v1/events/signup", click()),
    ])
    screened = ingest_http.screen(df)
    rej = {r["request_id"]: r for r in ingest_http.rejections(screened).collect()}
    assert rej[1]["error"] == "invalid event: quantity: must be >= 1"
    assert (rej[2]["field"], rej[2]["error"]) == (None, "Validation error")
    assert set(rej) == {1, 2}
    accepted = ingest_http.responses(screened).where("accepted").collect()
    assert [r["request_id"] for r in accepted] == [3]
    counts = {(r["route"], r["outcome"]): r["requests"] for r in ingest_http.reject_counts(screened).collect()}
    assert counts == {(PURCHASE, "quantity"): 1, (CLICK, "malformed"): 1, (CLICK, "pass"): 1}


def test_accepted_wire_value(spark):
    import json

    body = purchase(payment_method="pay_pal", user_id="A1A1A1A1000040008000000000000001",
                    timestamp="2026-07-06T15:59:00.123456789+02:00")
    del body["event_id"]
    df = requests(spark, [(7, PURCHASE, body), (8, VIEW, view(referrer=None)), (9, CLICK, click())])
    rows = {r["request_id"]: r for r in ingest_http.responses(ingest_http.screen(df)).where("accepted").collect()}
    p = json.loads(rows[7]["value"])
    assert rows[7]["topic"] == "events.purchases"
    assert rows[7]["key"] == "a1a1a1a1-0000-4000-8000-000000000001" == p["user_id"]
    assert p["payment_method"] == "paypal" and p["event_id"] == rows[7]["event_id"]
    assert p["timestamp"] == "2026-07-06T13:59:00.123456789Z"
    assert p["unit_price_cents"] == 1250 and p["quantity"] == 3
    v = json.loads(rows[8]["value"])
    assert "referrer" in v and v["referrer"] is None and v["duration_ms"] == 1113
    c = json.loads(rows[9]["value"])
    assert c["metadata"] == {"source": "campaign", "position": 7, "category": "garden"}
    assert c["timestamp"] == "2026-07-06T13:59:00.123Z"


def test_stored_rule_violations_use_arrival(spark):
    from eventkeel.operators import decode
    from tests.helpers import records

    late = NOW + timedelta(minutes=10)
    df = records(spark, [
        ("events.clicks", click(timestamp=late.isoformat()), 0, 1),
        ("events.purchases", purchase(currency="usd"), 0, 2),
        ("events.purchases", purchase(currency="usd", quantity=0), 0, 3),
        ("events.views", view(), 0, 4),
    ])
    got = {(r["event_type"], r["field"]): r["records"]
           for r in ingest_http.stored_rule_violations(decode.decode_records(df)).collect()}
    assert got == {("click", "timestamp"): 1, ("purchase", "currency"): 1, ("purchase", "quantity"): 1}
