"""Erasing users from an event store.

The store is rewritten without the users under a new root, and readers and
writers are then pointed there.  The old root stays whole until an operator
removes it, so a run that fails half-way has changed nothing.
"""

from collections.abc import Iterable

from pyspark.sql import functions as F

from eventkeel.functions.uuids import canonical_uuid
from eventkeel.operators import rollups
from eventkeel.plans.params import uuid_text
from eventkeel.sources.store import EventStore
from eventkeel.streaming import consumed

WRITER = "erasure"


def without_users(store: EventStore, user_ids: Iterable[str], root: str) -> EventStore:
    """A copy of ``store`` under the new folder ``root`` without any event of ``user_ids``.

    Ids may be written in any accepted form.  One anti-join rewrites the records,
    merged months included; quarantined records go if their key is one of the
    users.  The rollups are counted anew over the rows left.  All offsets
    consumed so far count as consumed, so reading the records again brings
    nothing back.  Let the running ingestion finish its batch and stop first.
    """
    spark, new = store.spark, EventStore(store.spark, root)
    if not new.read("records").isEmpty():
        raise ValueError(f"{root} holds a store already")
    users = spark.createDataFrame([(uuid_text("user_id", user),) for user in user_ids], "_erased string")
    user = F.when(F.col("table") == "quarantine", canonical_uuid(F.col("key"))).otherwise(F.col("user_id"))
    # The users came as a list, so every task can hold them; the records stay where they are read.
    kept = store.read("records").join(F.broadcast(users), user == F.col("_erased"), "left_anti")
    new.put(kept, "records", ("user_id", "timestamp", "event_id"), gathered=True)
    new.put(store.batch_log(), "batch_log")
    new.put(store.read("merges").where("table = 'records'"), "merges")
    # Under a writer of its own: a batch that runs again finds its records consumed.
    new.write(consumed.merged(store.current("offsets")), "offsets", WRITER, 0)

    left = new.stored_rows()
    new.write(rollups.hourly_click_partials(left), "rollup_hourly", WRITER, 0, ("hour", "product_id"))
    new.write(rollups.revenue_partials(left), "rollup_revenue", WRITER, 0, ("product_id", "currency"))
    if not store.read("exact_hourly").isEmpty():
        new.rebuild_exact_rollups()
    return new
