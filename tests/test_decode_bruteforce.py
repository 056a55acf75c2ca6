"""The Spark decoder against a plain-Python strict decoder, record by record."""

import json
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from eventkeel.operators import decode
from eventkeel.sources import tables

HEX = "[0-9a-fA-F]"
H = f"{HEX}{{8}}-{HEX}{{4}}-{HEX}{{4}}-{HEX}{{4}}-{HEX}{{12}}"
UUID_RE = re.compile(rf"(?:{HEX}{{32}}|{H}|\{{{H}\}}|urn:uuid:{H})")
TS_RE = re.compile(r"(\d{4})-(\d{2})-(\d{2})[Tt ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?([Zz]|[+-]\d{2}:\d{2})")
KINDS = {"events.clicks": "click", "events.views": "view", "events.purchases": "purchase"}
PAY = {"card": "card", "paypal": "paypal", "pay_pal": "paypal", "apple_pay": "apple_pay", "google_pay": "google_pay"}


class Bad(Exception):
    pass


def no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Bad("duplicate key")
    return dict(pairs)


def uuid(v):
    if not isinstance(v, str) or not UUID_RE.fullmatch(v):
        raise Bad("uuid")
    d = v.replace("urn:uuid:", "").strip("{}").replace("-", "").lower()
    return f"{d[:8]}-{d[8:12]}-{d[12:16]}-{d[16:20]}-{d[20:]}"


def ts(v):
    m = TS_RE.fullmatch(v) if isinstance(v, str) else None
    if not m:
        raise Bad("timestamp")
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        t = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=timezone.utc)
    except ValueError:
        raise Bad("timestamp")
    micros = int((frac or "").ljust(6, "0")[:6])
    t += timedelta(microseconds=micros)
    if off not in ("Z", "z"):
        sign = 1 if off[0] == "+" else -1
        t -= sign * timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return t.replace(microsecond=(t.microsecond // 1000) * 1000)


def unsigned(v, maximum):
    if type(v) is not int or not 0 <= v <= maximum:
        raise Bad("unsigned")
    return v


def string(v):
    if not isinstance(v, str):
        raise Bad("string")
    return v


def req(obj, name):
    if name not in obj:
        raise Bad("missing " + name)
    return obj[name]


def decode_python(kind, text):
    try:
        obj = json.loads(text, object_pairs_hook=no_dupes, parse_constant=lambda c: float("nan"))
    except (ValueError, Bad):
        return None
    if not isinstance(obj, dict):
        return None
    try:
        out = {"user_id": uuid(req(obj, "user_id")), "product_id": uuid(req(obj, "product_id")),
               "session_id": uuid(req(obj, "session_id")), "timestamp": ts(req(obj, "timestamp"))}
        if "event_id" in obj:
            out["event_id"] = uuid(obj["event_id"])
        if kind == "click":
            meta = req(obj, "metadata")
            if not isinstance(meta, dict):
                raise Bad("metadata")
            out.update(source=string(req(meta, "source")), position=unsigned(req(meta, "position"), 2**32 - 1),
                       category=string(req(meta, "category")))
        elif kind == "view":
            out["duration_ms"] = Decimal(unsigned(req(obj, "duration_ms"), 2**64 - 1))
            ref = obj.get("referrer")
            out["referrer"] = None if ref is None else string(ref)
        else:
            pm = string(req(obj, "payment_method"))
            if pm not in PAY:
                raise Bad("payment")
            out.update(order_id=uuid(req(obj, "order_id")), quantity=unsigned(req(obj, "quantity"), 2**32 - 1),
                       unit_price_cents=Decimal(unsigned(req(obj, "unit_price_cents"), 2**64 - 1)),
                       currency=string(req(obj, "currency")), payment_method=PAY[pm])
        return out
    except Bad:
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoder_agrees_with_python(spark, data_dir, scale):
    path = tables.table_path(f"{data_dir}/{scale}", "event_records")
    raw = pq.read_table(path, columns=["topic", "value", "partition", "offset"]).to_pylist()
    expected = {}
    for r in raw:
        kind = KINDS.get(r["topic"])
        if kind is None or r["value"] is None:
            continue
        expected[(r["topic"], r["partition"], r["offset"])] = decode_python(kind, r["value"])
    rows = decode.classify_records(tables.event_records(spark, path)).where("event_type IS NOT NULL").collect()
    got = {(r["topic"], r["partition"], r["offset"]): r for r in rows}
    assert set(got) == set(expected)
    mismatches = []
    for key, want in expected.items():
        r = got[key]
        if want is None:
            if r["decode_error"] is None:
                mismatches.append((key, "accepted", r["raw"][:200]))
            continue
        if r["decode_error"] is not None:
            mismatches.append((key, r["decode_error"], r["raw"][:200]))
            continue
        for field, value in want.items():
            have = r[field]
            if field == "timestamp":
                have = have.replace(tzinfo=timezone.utc) if have.tzinfo is None else have.astimezone(timezone.utc)
            if have != value:
                mismatches.append((key, field, have, value))
    assert not mismatches, mismatches[:10]
