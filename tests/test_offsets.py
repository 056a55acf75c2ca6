"""Records are stored once and none is lost, in whatever order of offsets they arrive."""

import tempfile

import pytest

from eventkeel import jobs
from eventkeel.sources.store import EventStore
from eventkeel.streaming import consumed, ingest, sources
from tests.helpers import records, view


def rows(spark, offsets, partition=0, topic="events.views"):
    return records(spark, [(topic, view(), partition, offset) for offset in offsets])


def test_only_consumed_offsets_are_dropped(spark):
    edges = [0, 1, 7, 8, 32_767, 32_768, 32_769, 70_000, 2**40]
    seen = consumed.bitmaps(rows(spark, edges))
    fresh = consumed.not_consumed(rows(spark, [*edges, 2, 9, 32_766, 69_999]).union(rows(spark, [7], partition=1)), seen)
    assert {(r.partition, r.offset) for r in fresh.collect()} == {(0, 2), (0, 9), (0, 32_766), (0, 69_999), (1, 7)}


def test_gaps_cost_nothing_and_far_offsets_are_not_read(spark):
    store = EventStore(spark, tempfile.mkdtemp(prefix="eventkeel-store-"))
    for batch in range(3):
        start = batch << 21
        ingest.process_batch(rows(spark, [k for k in range(start, start + 1000) if k % 10]), batch, store, "w")
    bitmaps = store.read("offsets")
    assert bitmaps.groupBy("batch_id").count().where("count > 2").isEmpty()
    assert [r.span for r in bitmaps.select("span").distinct().orderBy("span").collect()] == [0, 2, 4]
    store.compact_offsets()
    ingest.process_batch(rows(spark, range(2 << 21, (2 << 21) + 1000)), 3, store, "w")
    assert store.stored_rows().count() == 3 * 900 + 100


def test_late_lower_offsets_are_stored(spark):
    store = EventStore(spark, tempfile.mkdtemp(prefix="eventkeel-store-"))
    for batch, offsets in enumerate([[10, 11], [3, 10], [4, 3], [5]]):
        ingest.process_batch(rows(spark, offsets), batch, store, "w")
    assert sorted(r.offset for r in store.events().collect()) == [3, 4, 5, 10, 11]


@pytest.mark.parametrize("files", [1, 4])
def test_a_table_may_be_a_folder_of_files(spark, data_dir, tmp_path, files):
    source = spark.read.parquet(f"{data_dir}/sf0.001/event_records.parquet")
    source.repartition(files).write.parquet(f"{tmp_path}/event_records.parquet")
    store = EventStore(spark, f"{tmp_path}/store")
    stream = sources.file_records(spark, str(tmp_path), "event_records", max_bytes_per_trigger=1)
    ingest.run_available(stream, store, "w", f"{tmp_path}/checkpoint")
    assert store.events().count() == jobs.stored(spark, f"{data_dir}/sf0.001").count()
