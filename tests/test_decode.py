import pytest
from pyspark.sql import functions as F

from eventkeel.operators import decode
from tests.helpers import USER, click, purchase, records, view


def classify(spark, topic, value):
    rows = decode.classify_records(records(spark, [(topic, value, 0, 1)])).collect()
    assert len(rows) == 1
    return rows[0]


def test_canonical_click_is_flat(spark):
    r = classify(spark, "events.clicks", click())
    assert r["decode_error"] is None
    assert (r["source"], r["position"], r["category"]) == ("campaign", 7, "garden")
    assert r["timestamp"].isoformat().startswith("2026-07-06T13:59:00.123")
    assert r["duration_ms"] is None and r["order_id"] is None


def test_missing_event_id_is_generated_per_record(spark):
    body = click()
    del body["event_id"]
    df = decode.classify_records(records(spark, [("events.clicks", body, 0, 1), ("events.clicks", body, 0, 2)]))
    ids = [r["event_id"] for r in df.collect()]
    assert len(set(ids)) == 2
    assert all(len(i) == 36 and i[14] == "8" for i in ids)
    again = [r["event_id"] for r in decode.classify_records(
        records(spark, [("events.clicks", body, 0, 1), ("events.clicks", body, 0, 2)])).collect()]
    assert ids == again


def test_supplied_event_id_is_kept_and_null_fails(spark):
    assert classify(spark, "events.clicks", click())["event_id"] == "a5a5a5a5-0000-4000-8000-000000000005"
    assert classify(spark, "events.clicks", click(event_id=None))["decode_error"] is not None


@pytest.mark.parametrize("method,stored", [
    ("card", "card"), ("apple_pay", "apple_pay"), ("google_pay", "google_pay"),
    ("pay_pal", "paypal"), ("paypal", "paypal"), ("ApplePay", None), ("bitcoin", None)])
def test_payment_methods(spark, method, stored):
    r = classify(spark, "events.purchases", purchase(payment_method=method))
    assert r["payment_method"] == stored
    assert (r["decode_error"] is None) == (stored is not None)


# Deliberately broken payloads, made up for this test.
@pytest.mark.parametrize("value", [
    "not json", "", '{"a":1} x', '{"user_id":"x"}{"a":2}', "[1]", '{"a":1,"a":2}', '{"a":02}', "null"])
def test_not_one_object_fails(spark, value):
    assert classify(spark, "events.clicks", value)["decode_error"] is not None


def test_click_on_purchase_topic_fails(spark):
    assert classify(spark, "events.purchases", click())["decode_error"] is not None


def test_unknown_topic_is_skipped(spark):
    r = classify(spark, "events.unknown", click())
    assert r["event_type"] is None
    assert decode.decode_records(records(spark, [("events.unknown", click(), 0, 1)])).count() == 0


@pytest.mark.parametrize("number,ok", [
    ("2", False), ("2.0", False), ("2.5", False), ("1e3", False), ("-1", False), ("true", False),
    ("4294967295", True), ("4294967296", False), ("0", True)])
def test_u32_exact_types(spark, number, ok):
    body = '{"event_id":"a5a5a5a5-0000-4000-8000-000000000005","user_id":"%s","product_id":"%s",' \
           '"session_id":"%s","timestamp":"2026-07-06T13:59:00Z","order_id":"%s","quantity":%s,' \
           '"unit_price_cents":1,"currency":"USD","payment_method":"card"}' % (
               USER, USER, USER, USER, '"2"' if number == "2" else number)
    assert (classify(spark, "events.purchases", body)["decode_error"] is None) == ok


@pytest.mark.parametrize("number,ok", [
    ("18446744073709551615", True), ("18446744073709551616", False), ("9223372036854775808", True),
    ("1.5", False), ("-3", False)])
def test_u64_range(spark, number, ok):
    body = view()
    raw = __import__("json").dumps(body).replace('"duration_ms": 1113', '"duration_ms": ' + number)
    r = classify(spark, "events.views", raw)
    assert (r["decode_error"] is None) == ok
    if ok:
        assert str(r["duration_ms"]) == number


@pytest.mark.parametrize("ts,ok,iso", [
    ("2026-07-06T14:00:00Z", True, "2026-07-06T14:00:00"),
    ("2026-07-06T16:00:00.5+02:00", True, "2026-07-06T14:00:00.500000"),
    ("2026-07-06T09:00:00-05:00", True, "2026-07-06T14:00:00"),
    ("2026-07-06T14:00:00.123456789Z", True, "2026-07-06T14:00:00.123000"),
    ("2026-07-06T14:00:00", False, None),
    ("2026-07-06", False, None),
    ("14:00:00Z", False, None),
    ("2026-02-30T14:00:00Z", False, None)])
def test_timestamps(spark, ts, ok, iso):
    r = classify(spark, "events.clicks", click(timestamp=ts))
    assert (r["decode_error"] is None) == ok
    if ok:
        assert r["timestamp"].replace(tzinfo=None).isoformat().ljust(26, "0")[:26] == iso.ljust(26, "0")[:26] \
            or r["timestamp"].isoformat().startswith(iso)


@pytest.mark.parametrize("uuid,ok", [
    ("A1A1A1A1-0000-4000-8000-000000000001", True),
    ("a1a1a1a1000040008000000000000001", True),
    ("{a1a1a1a1-0000-4000-8000-000000000001}", True),
    ("urn:uuid:a1a1a1a1-0000-4000-8000-000000000001", True),
    ("{a1a1a1a1000040008000000000000001}", False),
    ("a1a1a1a1-0000-4000-8000-00000000000", False),
    ("g-1a1a1a1-0000-4000-8000-000000000001", False)])
def test_uuid_forms(spark, uuid, ok):
    r = classify(spark, "events.clicks", click(user_id=uuid))
    assert (r["decode_error"] is None) == ok
    if ok:
        assert r["user_id"] == USER


def test_referrer_missing_or_null_is_null(spark):
    body = view()
    del body["referrer"]
    assert classify(spark, "events.views", body)["referrer"] is None
    r = classify(spark, "events.views", view(referrer=None))
    assert r["decode_error"] is None and r["referrer"] is None
    assert classify(spark, "events.views", view(referrer=5))["decode_error"] is not None


def test_unknown_fields_ignored_and_wrong_types_fail(spark):
    assert classify(spark, "events.clicks", click(client="web/2.7", ab_bucket=3))["decode_error"] is None
    assert classify(spark, "events.clicks", click(metadata=None))["decode_error"] is not None
    assert classify(spark, "events.clicks", click(metadata={"source": "a", "position": 1}))["decode_error"] is not None
    assert classify(spark, "events.purchases", purchase(currency=840))["decode_error"] is not None


def test_stored_rows_have_month_and_coordinates(spark):
    rows = decode.decode_records(records(spark, [
        ("events.clicks", click(), 2, 7), ("events.clicks", click(), 2, 7), ("events.views", "junk", 0, 1)]))
    out = rows.collect()
    assert len(out) == 1
    assert (out[0]["topic"], out[0]["partition"], out[0]["offset"], out[0]["month"]) == ("events.clicks", 2, 7, 202607)
    assert rows.where(F.col("arrival").isNull()).count() == 0
