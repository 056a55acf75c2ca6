"""Merged rollups, erased users, landed files and the serving table on small made-up events."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventkeel import jobs
from eventkeel.operators import rollups
from eventkeel.plans.params import InvalidParameter
from eventkeel.sources import erasure
from eventkeel.sources.store import EventStore
from eventkeel.streaming import consumed, ingest, landed
from tests.helpers import ARRIVAL, PRODUCT, USER, click, purchase, records, text, view

OTHER = "b1b1b1b1-0000-4000-8000-000000000001"
GIFT = purchase(user_id=OTHER, unit_price_cents=0, currency="EUR")


def new_folder():
    return tempfile.mkdtemp(prefix="eventkeel-upkeep-")


@pytest.fixture()
def store(spark):
    """Two batches: copies of one event, two users, a free purchase and a broken payload of each user."""
    store = EventStore(spark, new_folder())
    ingest.process_batch(records(spark, [
        ("events.clicks", click(), 0, 1), ("events.clicks", click(), 0, 2), ("events.clicks", click(user_id=OTHER), 0, 3),
        ("events.purchases", purchase(), 0, 1), ("events.views", "not json", 0, 1)]), 0, store, "w1")
    broken = records(spark, [("events.views", "{", 0, k) for k in (2, 3)]).withColumn(
        "key", F.when(F.col("offset") == 2, USER.upper()).otherwise(OTHER))
    ingest.process_batch(records(spark, [
        ("events.clicks", click(), 0, 4), ("events.purchases", GIFT, 0, 2), ("events.views", view(user_id=OTHER), 0, 4)]
    ).unionByName(broken), 1, store, "w1")
    return store


def totals(store):
    clicks = {(str(r.hour), r.product_id): r.clicks for r in rollups.merge_hourly(store.hourly_partials()).collect()}
    revenue = {(r.product_id, r.currency): int(r.revenue_cents) for r in rollups.merge_revenue(store.revenue_partials()).collect()}
    return clicks, revenue


def rows(df):
    return sorted(map(str, df.collect()))


def test_merged_rollups_replace_the_partials_they_cover(spark, store):
    before = totals(store)
    assert list(before[0].values()) == [4] and before[1] == {(PRODUCT, "SEK"): 3750, (PRODUCT, "EUR"): 0}
    store.compact_rollups()
    assert totals(store) == before and store.hourly_partials().count() == 1
    ingest.process_batch(records(spark, [("events.clicks", click(), 0, 9)]), 2, store, "w1")
    assert list(totals(store)[0].values()) == [5] and store.hourly_partials().count() == 2
    store.compact_rollups()
    store.compact_rollups()
    assert list(totals(store)[0].values()) == [5] and totals(store)[1] == before[1] and store.hourly_partials().count() == 1
    assert jobs.compact_rollups(spark, store).count() == 3


def test_a_batch_that_is_still_being_written_is_merged_later(spark, store):
    late = rollups.hourly_click_partials(store.stored_rows().where("offset = 3"))
    store.write(late, "rollup_hourly", "w1", 7)   # no log row yet
    store.compact_rollups()
    assert list(totals(store)[0].values()) == [5] and store.hourly_partials().count() == 2


def test_erased_users_leave_nothing_and_do_not_come_back(spark, store):
    store.compact_month(202607)
    others = rows(store.stored_rows().where(F.col("user_id") != USER))
    new = erasure.without_users(store, ["{" + USER.upper() + "}"], new_folder() + "/new")
    assert rows(new.stored_rows()) == others and len(others) == 3
    assert new.events().where(F.col("user_id") == USER).count() == 0 and new.events().count() == 3
    assert Counter(r.key for r in new.quarantine().collect()) == {None: 1, OTHER: 1}
    clicks, revenue = totals(new)
    assert list(clicks.values()) == [1] and revenue == {(PRODUCT, "EUR"): 0}
    again = erasure.without_users(new, [USER], new_folder() + "/new")
    assert rows(again.stored_rows()) == others and totals(again) == (clicks, revenue)
    # The last batch runs again, and a new writer reads everything from the start.
    for writer, batch in (("w1", 1), ("w2", 0)):
        ingest.process_batch(records(spark, [("events.clicks", click(), 0, k) for k in (1, 2, 4)]), batch, again, writer)
    assert rows(again.stored_rows()) == others and totals(again) == (clicks, revenue)


def test_erasing_nobody_changes_nothing(spark, store):
    same = erasure.without_users(store, [], new_folder() + "/new")
    assert rows(same.stored_rows()) == rows(store.stored_rows()) and totals(same) == totals(store)
    with pytest.raises(ValueError):
        erasure.without_users(store, [], same.root)
    with pytest.raises(InvalidParameter):
        erasure.without_users(store, ["nobody"], new_folder() + "/new")


def test_a_first_batch_and_an_erasure_move_no_records_to_join_them(spark, store, monkeypatch):
    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    batch = records(spark, [("events.clicks", click(), 0, 1)])
    fresh = consumed.not_consumed(batch, EventStore(spark, new_folder() + "/new").current("offsets"))
    assert fresh.count() == 1 and shuffles(fresh) == 0
    put, moved = EventStore.put, {}

    def watched(self, rows, table, *args, **options):
        moved.setdefault(table, shuffles(rows) + (not options.get("gathered")))
        put(self, rows, table, *args, **options)

    monkeypatch.setattr(EventStore, "put", watched)
    erasure.without_users(store, [USER, USER], new_folder() + "/new")
    assert moved["records"] == 0


def land(folder, **files):
    """Write made-up lines: kind_name=[body, ...]."""
    for name, bodies in files.items():
        kind, part = name.split("_")
        (folder / kind).mkdir(parents=True, exist_ok=True)
        (folder / kind / f"{part}.txt").write_text("".join(text(body) + "\n" for body in bodies), newline="")


def test_landed_lines_are_stored_once_with_stable_ids(spark, tmp_path):
    anonymous = {k: v for k, v in click().items() if k != "event_id"}
    land(tmp_path, click_a=[click(), anonymous, anonymous, "not json", click(timestamp="2026-07-06T15:00:00Z")],
         click_b=[anonymous, view()], view_a=[text(view()) + "\r\n" + text(view()) + "\r{"])
    stores = [EventStore(spark, new_folder()) for _ in range(2)]
    for store in stores:
        checkpoint = new_folder()
        for _ in range(2):   # the second run finds nothing new
            landed.ingest_available(spark, str(tmp_path), store, "files", checkpoint, ARRIVAL)
    got = stores[0].events()
    assert Counter(r.event_type for r in got.collect()) == {"click": 4, "view": 2}
    assert got.select("event_id").where("event_type = 'click'").distinct().count() == 4
    assert got.select("topic", "partition", "offset").distinct().count() == 6
    assert rows(got) == rows(stores[1].events())
    reasons = [r.reason for r in stores[0].quarantine().collect()]
    assert len(reasons) == 4 and sum("in the future" in reason for reason in reasons) == 1
    land(tmp_path, view_b=[view()])
    landed.ingest_available(spark, str(tmp_path), store, "files", checkpoint, ARRIVAL)
    assert store.events().count() == 7 and sum(totals(store)[0].values()) == 4


def test_many_equal_lines_are_numbered_in_small_steps(spark, monkeypatch):
    monkeypatch.setattr(landed, "COPIES_PER_ROW", 10)
    counted = spark.createDataFrame([("a", 25), ("b", 1), ("c", 10)], "value string, copies long")
    got = Counter((r.value, r.copy) for r in landed._repeated(counted).collect())
    assert got == Counter({(v, k): 1 for v, n in (("a", 25), ("b", 1), ("c", 10)) for k in range(n)})


def test_serving_table_holds_every_answer(spark, store):
    table = {}
    for r in jobs.serving_table(spark, store).collect():
        table.setdefault((r.endpoint, r.parameter), []).append(r)
    value = lambda *key: [(r.position, r.event_type, r.product_id, r.currency, r.value, r.rate, r.ttl_seconds)
                          for r in sorted(table[key], key=lambda r: r.position)]
    # The raw windows count distinct events, the click rollup every stored one.
    assert value("top-products", "clicks/1h") == [(1, None, PRODUCT, None, 2, None, 60)]
    assert value("top-products", "clicks/24h") == [(1, None, PRODUCT, None, 4, None, 300)]
    assert value("top-products", "views/7d") == [(1, None, PRODUCT, None, 1, None, 600)]
    assert value("product-revenue", "") == [(1, None, PRODUCT, "SEK", 3750, None, 60), (2, None, PRODUCT, "EUR", 0, None, 60)]
    assert value("realtime-stats", "") == [(1, "click", None, None, 2, None, 5), (2, "view", None, None, 1, None, 5),
                                           (3, "purchase", None, None, 2, None, 5)]
    assert value("conversion-rate", "") == [(1, "view", None, None, 1, 2.0, 60), (2, "purchase", None, None, 2, 2.0, 60)]
    assert [r.event_type for r in table["user-activity", OTHER]] and len(table["user-activity", USER]) == 2
    assert sum(len(rows) for rows in table.values()) == 9 + 2 + 5 + 3 + 2
