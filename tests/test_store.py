"""Replay safety, restart and compaction of the event store."""

import random
import tempfile
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from eventkeel import jobs
from eventkeel.operators import dedup, rollups
from eventkeel.plans import analytics
from eventkeel.sources.store import EventStore
from eventkeel.streaming import ingest, sources
from tests.helpers import ARRIVAL, click, purchase, records, view


def fresh_store(spark):
    return EventStore(spark, tempfile.mkdtemp(prefix="eventkeel-store-"))


def batch_a(spark):
    # Made-up records, including a broken payload and an unknown topic.
    return records(spark, [
        ("events.clicks", click(), 0, 1),
        ("events.clicks", click(), 0, 1),                      # re-delivered copy
        ("events.views", view(), 1, 5),
        ("events.purchases", purchase(), 2, 9),
        ("events.purchases", "not json", 2, 10),
        ("events.signups", "{}", 0, 3),
    ])


def snapshot(store):
    return sorted(map(tuple, store.events().drop("arrival").collect()))


def test_batch_rerun_replaces_itself(spark):
    store = fresh_store(spark)
    ingest.process_batch(batch_a(spark), 0, store, "w1")
    first = snapshot(store)
    ingest.process_batch(batch_a(spark), 0, store, "w1")
    assert snapshot(store) == first and len(first) == 3
    assert store.quarantine().count() == 1
    log = store.batch_log().collect()
    assert len(log) == 1 and log[0]["skipped"]["events.signups"] == 1
    assert store.revenue_partials().agg(F.sum("revenue_cents")).collect()[0][0] == 3750


def test_restart_rereads_without_duplicates(spark):
    store = fresh_store(spark)
    ingest.process_batch(batch_a(spark), 0, store, "w1")
    reread = records(spark, [("events.views", view(), 1, 5), ("events.views", view(event_id="22222222-2222-4222-8222-222222222222"), 1, 6)])
    ingest.process_batch(reread, 1, store, "w1")
    assert store.events().where("event_type = 'view'").count() == 2
    # A new writer (new checkpoint) re-consuming everything stores nothing twice.
    ingest.process_batch(batch_a(spark), 0, store, "w2")
    assert store.events().count() == 4


def test_compaction_keeps_reads_and_is_repeatable(spark):
    store = fresh_store(spark)
    ingest.process_batch(batch_a(spark), 0, store, "w1")
    retry = records(spark, [("events.clicks", click(), 0, 2)])   # client retry: same body, new offset
    ingest.process_batch(retry, 1, store, "w1")
    before = sorted(map(tuple, dedup.dedup_events(store.events()).collect()))
    assert store.events().count() == 4
    store.compact_month(202607)
    after = sorted(map(tuple, dedup.dedup_events(store.events()).collect()))
    assert after == before
    assert store.events().count() == 3
    late = records(spark, [("events.views", view(event_id="22222222-2222-4222-8222-222222222222"), 1, 6)])
    ingest.process_batch(late, 2, store, "w1")
    store.compact_month(202607)
    store.compact_month(202607)
    assert dedup.dedup_events(store.events()).count() == 4
    assert store.events().count() == 4 and store.stored_rows().count() == 5


def test_streaming_ingest_end_to_end(spark, tmp_path):
    src = tmp_path / "landing"
    batch_a(spark).write.parquet(str(src / "part1"))
    store = EventStore(spark, str(tmp_path / "store"))
    stream = spark.readStream.schema(batch_a(spark).schema).parquet(str(src / "part1"))
    ingest.run_available(stream, store, "w1", str(tmp_path / "ckpt"))
    assert store.events().count() == 3
    ingest.run_available(spark.readStream.schema(batch_a(spark).schema).parquet(str(src / "part1")),
                         store, "w1", str(tmp_path / "ckpt"))
    assert store.events().count() == 3


def test_failure_between_table_writes_then_rerun(spark):
    store = fresh_store(spark)
    original = store.put

    def failing(rows, table, *args):
        if table == "rollup_revenue":
            raise RuntimeError("injected failure after the event tables were written")
        original(rows, table, *args)

    store.put = failing
    with pytest.raises(RuntimeError):
        ingest.process_batch(batch_a(spark), 0, store, "w1")
    assert store.events().count() == 3 and store.batch_log().count() == 0
    store.put = original
    ingest.process_batch(batch_a(spark), 0, store, "w1")
    assert store.events().count() == 3
    assert store.hourly_partials().agg(F.sum("clicks")).collect()[0][0] == 1
    assert store.batch_log().count() == 1


def test_reads_skip_what_a_merge_covers(spark):
    store = fresh_store(spark)
    ingest.process_batch(batch_a(spark), 0, store, "w1")
    ingest.process_batch(records(spark, [("events.clicks", click(), 0, 2)]), 1, store, "w1")
    stored = store.stored_rows().count()
    store.compact_month(202607)
    ingest.process_batch(records(spark, [("events.clicks", click(), 0, 3)]), 2, store, "w1")
    read = {r[0] for r in store.events().select(F.input_file_name()).collect()}
    assert not any("writer_id=w1/batch_id=0" in f or "writer_id=w1/batch_id=1" in f for f in read)
    assert any("writer_id=w1/batch_id=2" in f for f in read) and any("writer_id=merged" in f for f in read)
    assert store.stored_rows().count() == stored + 1


def test_a_merge_counts_only_once_it_is_complete(spark):
    store = fresh_store(spark)
    ingest.process_batch(batch_a(spark), 0, store, "w1")
    before = snapshot(store)
    original = store.put

    def failing(rows, table, *args):
        if table == "merges":
            raise RuntimeError("injected failure after the merged rows were written")
        original(rows, table, *args)

    store.put = failing
    with pytest.raises(RuntimeError):
        store.compact_month(202607)
    assert snapshot(store) == before
    store.put = original
    store.compact_month(202607)
    assert snapshot(store) == before


def random_batches(seed):
    """Made-up batches with retries whose body has changed, late copies of old events and free purchases."""
    draw, offset, sent = random.Random(seed), 0, []
    for _ in range(5):
        batch = []
        for _ in range(12):
            n = draw.randint(1, 9)
            month = draw.choice((6, 7))
            own = {"event_id": f"{n:08d}-0000-4000-8000-000000000000", "product_id": f"{draw.randint(1, 3):08d}-0000-4000-8000-000000000000",
                   "timestamp": f"2026-{month:02d}-06T13:0{n}:00Z"}
            offset += 1
            arrival = ARRIVAL + timedelta(seconds=draw.randint(0, 50))
            if draw.random() < 0.5:
                batch.append(("events.clicks", click(**own), 0, offset, arrival))
            else:
                own |= {"currency": draw.choice(("USD", "EUR")), "unit_price_cents": draw.choice((0, 5, 2**64 - 1))}
                batch.append(("events.purchases", purchase(**own), 0, offset, arrival))
        sent += batch
        yield batch + draw.sample(sent, 2)


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_rollups_equal_a_rebuild_after_every_batch(spark, seed):
    store = fresh_store(spark)

    def check():
        final = dedup.dedup_events(store.stored_rows())
        clicks = rollups.merge_hourly(rollups.hourly_click_partials(final))
        assert sorted(map(tuple, store.exact_hourly().collect())) == sorted(map(tuple, clicks.collect()))
        assert sorted(map(tuple, store.exact_revenue().collect())) == sorted(map(tuple, rollups.revenue_partials(final).collect()))

    for number, batch in enumerate(random_batches(seed)):
        ingest.process_batch(records(spark, batch), number, store, "w1", exact_rollups=True)
        check()
        if number == 2:
            ingest.process_batch(records(spark, batch), number, store, "w1", exact_rollups=True)   # runs again
            store.compact_month(202607)
            store.rebuild_exact_rollups()
            check()


def test_exact_rollups_read_only_the_months_of_a_batch(spark):
    store = fresh_store(spark)
    for number, month in enumerate(("05", "06", "07")):
        ingest.process_batch(records(spark, [("events.clicks", click(timestamp=f"2026-{month}-06T13:00:00Z"), 0, number)]), number, store, "w1")
    changed, original = [], rollups.winner_changes

    def watching(earlier, batch):
        changed.append({name.split("month=")[1][:6] for name in (r[0] for r in earlier.select(F.input_file_name()).collect())})
        return original(earlier, batch)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(rollups, "winner_changes", watching)
        late = records(spark, [("events.clicks", click(timestamp="2026-06-06T13:00:00Z"), 0, 9)])
        ingest.process_batch(late, 3, store, "w1", exact_rollups=True)
    assert changed == [{"202606"}]


def test_a_lookup_skips_files_without_the_event(spark):
    store = fresh_store(spark)
    for batch in range(3):
        # Without an id of their own, events get random-looking ones, so the ranges of the files overlap.
        anonymous = {name: value for name, value in click().items() if name != "event_id"}
        ingest.process_batch(records(spark, [("events.clicks", anonymous, 0, 500 * batch + k) for k in range(500)]), batch, store, "w1")
    wanted = store.events().where("offset = 700").first().event_id
    found = jobs.lookup_event(spark, store, wanted)
    assert [r.event_id for r in found.collect()] == [wanted]
    read = store.events().where(F.col("event_id") == wanted)
    read.collect()
    plan, scanned = read._jdf.queryExecution().executedPlan(), []
    leaves = plan.collectLeaves()
    for k in range(leaves.size()):
        leaf = leaves.apply(k)
        scanned.append(leaf.metrics().apply("numOutputRows").value())
    assert sum(scanned) == 500


def test_conversion_from_whole_hours_equals_counting_events(spark):
    store = fresh_store(spark)
    draw = random.Random(6)
    stamps = [f"2026-0{draw.choice((6, 7))}-06T{draw.randint(0, 9):02d}:{draw.choice((0, 0, 30, 59)):02d}:{draw.choice((0, 59)):02d}Z" for _ in range(80)]
    batch = [("events.views", view(event_id=f"{k % 60:08d}-0000-4000-8000-000000000000", timestamp=stamp), 0, k) if k % 3 else
             ("events.purchases", purchase(event_id=f"{k % 60:08d}-0000-4000-8000-000000000000", timestamp=stamp), 0, k) for k, stamp in enumerate(stamps)]
    for number in range(2):
        ingest.process_batch(records(spark, batch[number::2] + batch[:5]), number, store, "w1", exact_rollups=True)
    distinct = dedup.dedup_keys(store.events()).cache()
    for _ in range(6):
        start, end = sorted(draw.sample(stamps, 2))
        assert jobs.conversion_rate(spark, store, start, end).collect() == analytics.conversion_rate(distinct, start, end).collect()
    assert jobs.conversion_rate(spark, store, stamps[0], stamps[0]).collect() == analytics.conversion_rate(distinct, stamps[0], stamps[0]).collect()
    assert jobs.conversion_rate(spark, store).collect() == jobs.conversion_rate(spark, fresh_copy(store)).collect()


def fresh_copy(store):
    """The same records in a store without exact rollups."""
    copy = fresh_store(store.spark)
    copy.put(store.read("records"), "records")
    return copy


def test_bucketed_events_are_deduplicated_without_a_shuffle(spark, tmp_path):
    store = fresh_store(spark)
    ingest.process_batch(batch_a(spark), 0, store, "w1")
    ingest.process_batch(records(spark, [("events.clicks", click(), 0, 2)]), 1, store, "w1")
    name = f"events_{tmp_path.name}".replace("-", "_")
    try:
        final = dedup.dedup_events(store.bucketed_events(name, 4))
        assert "Exchange" not in final._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, final.collect())) == sorted(map(str, dedup.dedup_events(store.events()).collect()))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_a_backlog_arrives_in_bounded_batches(spark, data_dir, tmp_path):
    source = spark.read.parquet(f"{data_dir}/sf0.001/event_records.parquet")
    source.repartition(4).write.parquet(f"{tmp_path}/records")
    stream = sources.file_records(spark, f"{tmp_path}/records", max_bytes_per_trigger=1)
    store = EventStore(spark, f"{tmp_path}/store")
    ingest.run_available(stream, store, "w", f"{tmp_path}/checkpoint", partial(ingest.process_batch, exact_rollups=True))
    assert store.batch_log().count() == 4
    whole = jobs.ingested(spark, f"{data_dir}/sf0.001")
    for rows in (EventStore.stored_rows, EventStore.quarantine):
        assert sorted(map(str, rows(store).collect())) == sorted(map(str, rows(whole).collect()))
    assert sorted(jobs.ingest_counters(spark, store).collect()) == sorted(jobs.ingest_counters(spark, whole).collect())
    assert sorted(jobs.rollup_hourly_exact(spark, store).collect()) == sorted(jobs.rollup_hourly_exact(spark, f"{data_dir}/sf0.001").collect())


def test_jobs_answer_alike_from_a_folder_and_from_its_store(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    store = jobs.ingested(spark, folder)
    for job in (jobs.top_products, jobs.top_products_hourly, jobs.top_products_all_windows, jobs.user_activity,
                jobs.realtime_stats, jobs.product_revenue, jobs.product_revenue_additive, jobs.conversion_rate):
        assert sorted(map(str, job(spark, folder).collect())) == sorted(map(str, job(spark, store).collect())), job.__name__
