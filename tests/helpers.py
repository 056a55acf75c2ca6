"""Small builders of record DataFrames for tests.

All ids, users and payloads here are made up for the tests.
"""

import json
from datetime import datetime, timezone

from eventkeel import schemas

ARRIVAL = datetime(2026, 7, 6, 14, 0, 0, tzinfo=timezone.utc)
USER = "a1a1a1a1-0000-4000-8000-000000000001"
PRODUCT = "a2a2a2a2-0000-4000-8000-000000000002"
SESSION = "a3a3a3a3-0000-4000-8000-000000000003"
ORDER = "a4a4a4a4-0000-4000-8000-000000000004"


def click(**over):
    body = {"event_id": "a5a5a5a5-0000-4000-8000-000000000005", "user_id": USER, "product_id": PRODUCT,
            "session_id": SESSION, "timestamp": "2026-07-06T13:59:00.123Z",
            "metadata": {"source": "campaign", "position": 7, "category": "garden"}}
    body.update(over)
    return body


def view(**over):
    body = {"event_id": "a6a6a6a6-0000-4000-8000-000000000006", "user_id": USER, "product_id": PRODUCT,
            "session_id": SESSION, "timestamp": "2026-07-06T13:59:00Z", "duration_ms": 1113,
            "referrer": "https://example.com/a"}
    body.update(over)
    return body


def purchase(**over):
    body = {"event_id": "a7a7a7a7-0000-4000-8000-000000000007", "user_id": USER, "product_id": PRODUCT,
            "session_id": SESSION, "timestamp": "2026-07-06T13:59:00Z", "order_id": ORDER,
            "quantity": 3, "unit_price_cents": 1250, "currency": "SEK", "payment_method": "apple_pay"}
    body.update(over)
    return body


def text(body) -> str:
    return body if isinstance(body, str) else json.dumps(body)


def records(spark, rows):
    """rows: (topic, value, partition, offset[, arrival]) -> event_records DataFrame."""
    data = []
    for r in rows:
        topic, value, partition, offset = r[:4]
        arrival = r[4] if len(r) > 4 else ARRIVAL
        data.append((topic, None, text(value), partition, offset, arrival))
    return spark.createDataFrame(data, schemas.EVENT_RECORDS)


def requests(spark, rows):
    """rows: (request_id, route, body[, content_type[, received_at]])."""
    data = []
    for r in rows:
        rid, route, body = r[:3]
        ctype = r[3] if len(r) > 3 else "application/json"
        received = r[4] if len(r) > 4 else ARRIVAL
        data.append((rid, received, route, ctype, text(body)))
    return spark.createDataFrame(data, schemas.INGEST_REQUESTS)
