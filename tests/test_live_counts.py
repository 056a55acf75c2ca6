"""Live counts are there after every batch, count an event once and forget old state."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from eventkeel import session
from eventkeel.streaming import live_counts, sources
from tests.helpers import click, records


def at(minute, second=0):
    return datetime(2026, 7, 6, 13, minute, second, tzinfo=timezone.utc)


def event(number, minute, offset, arrived=None):
    body = click(event_id=f"{number:08d}-0000-4000-8000-000000000000", timestamp=f"2026-07-06T13:{minute:02d}:10Z")
    return "events.clicks", body, 0, offset, arrived or at(minute, 20)


def test_the_minute_under_way_is_counted_at_once(spark, tmp_path):
    def run(*rows):
        """One more batch: the counts after it by minute, and the rows of state that the stream keeps."""
        records(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = sources.file_records(spark, f"{tmp_path}/in")
        query = live_counts.start_minute_counts(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", trigger={"availableNow": True})
        query.awaitTermination()
        counts = {r.minute.minute: r.events for r in live_counts.current_counts(spark, f"{tmp_path}/out").collect()}
        return counts, sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)

    assert run(event(1, 0, 0), event(2, 0, 1), event(1, 0, 2))[0] == {0: 2}
    assert run(event(2, 0, 3), event(3, 0, 4), event(4, 1, 5))[0] == {0: 3, 1: 1}
    counts, kept = run(event(5, 40, 6))
    assert counts == {0: 3, 1: 1, 40: 1} and kept == 2   # the event and its minute; the older ones have expired
    ahead = event(6, 55, 7, at(40) + timedelta(seconds=1))   # dated far after its arrival
    assert run(event(7, 0, 8), ahead)[0] == counts           # and one too late


def test_many_tasks_count_a_backlog(spark, tmp_path):
    """A task that counted for the others would hold the memory of all of them."""
    days = [("events.clicks", click(event_id=f"{day:08d}-0000-4000-8000-000000000000", timestamp=f"2026-07-{day:02d}T13:00:10Z"), 0, day,
             datetime(2026, 7, day, 13, 0, 20, tzinfo=timezone.utc)) for day in range(1, 31)]
    records(spark, days).write.parquet(f"{tmp_path}/in")
    session.configure(spark)
    query = live_counts.start_minute_counts(sources.file_records(spark, f"{tmp_path}/in"), f"{tmp_path}/out",
                                            f"{tmp_path}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    assert live_counts.current_counts(spark, f"{tmp_path}/out").count() == 30
    assert spark.read.parquet(f"{tmp_path}/out").select(F.input_file_name()).distinct().count() > 1
    # State lies on disk, where it may outgrow the memory.
    assert all("rocksdbCommitFlushLatency" in operator.customMetrics for operator in query.lastProgress.stateOperators)
