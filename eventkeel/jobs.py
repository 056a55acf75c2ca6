"""Runnable jobs: each reads the raw tables of a folder and returns a result plan.

Every job has the signature ``job(spark, folder, **parameters)`` where
``folder`` holds the input tables as ``<name>.parquet``.  Jobs derive the
stored events from ``event_records`` with the same decoder the streaming
ingestion uses, so their answers equal those over the ingested store.  Where a
query needs a reference time and none is given, ``now`` is the greatest
stored event timestamp (a scalar subquery, evaluated inside the plan).

Jobs over events also take an :class:`~eventkeel.sources.store.EventStore` in
place of the folder: events are then read from the ingested tables, and the
additive rollups from the partials the ingestion keeps.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeel import schemas, session
from eventkeel.functions.timestamps import bound
from eventkeel.operators import dedup, decode, rollups
from eventkeel.operators import metrics as M
from eventkeel.plans import (analytics, audit, backfill, behaviour, dashboards, ingest_http, products, reports,
                             request_log, serving)
from eventkeel.sources import erasure, tables
from eventkeel.sources.store import EventStore
from eventkeel.streaming import ingest, live_counts, recovery
from eventkeel.streaming import sources as stream_sources


# ---------------------------------------------------------------- inputs

def spread(df: DataFrame) -> DataFrame:
    """Spread an input that was read as fewer tasks than the session has cores.

    A large input already arrives as many splits and is left alone; a small
    file read as one split would otherwise decode on a single core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def records(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return spread(tables.event_records(spark, tables.table_path(folder, "event_records")))


def stored_with_copies(spark: SparkSession, source: str | EventStore) -> DataFrame:
    """Event rows before removing re-delivered copies of a record.

    Deduplication on the event key removes record copies as well, so queries
    over deduplicated events skip the separate copy removal and its shuffle.
    """
    if isinstance(source, EventStore):
        return source.events()
    return decode.stored_rows(decode.classify_records(
        decode.event_topic_records(records(spark, source))))


def stored(spark: SparkSession, source: str | EventStore) -> DataFrame:
    """Stored event rows: one per decodable record of an event topic."""
    return decode.distinct_records(stored_with_copies(spark, source))


def decoded_once(spark: SparkSession, source: str | EventStore, *columns: str) -> DataFrame:
    """:func:`stored_with_copies` for jobs that pass over it more than once, decoded and written one time.

    Holds what tells copies and events apart, and the given columns.
    """
    rows = stored_with_copies(spark, source).select(*schemas.COORDINATES, *schemas.DEDUP_KEY, "month", "arrival", *columns)
    return rows if isinstance(source, EventStore) else session.written(rows, "events")


def final(spark: SparkSession, source: str | EventStore) -> DataFrame:
    """Deduplicated events."""
    return dedup.dedup_events(stored_with_copies(spark, source))


def final_keys(spark: SparkSession, source: str | EventStore) -> DataFrame:
    """Distinct event keys, for counts over key columns."""
    return dedup.dedup_keys(stored_with_copies(spark, source))


def latest_timestamp(events: DataFrame) -> Column:
    """The greatest event timestamp, as a scalar subquery column; copies don't change it."""
    return events.agg(F.max("timestamp")).scalar()


def hourly_rollup(source: str | EventStore, rows: DataFrame) -> DataFrame:
    """Additive hourly click rollup: the store's own, or that of ``rows``."""
    if isinstance(source, EventStore):
        return rollups.merge_hourly(source.hourly_partials())
    return rollups.merge_hourly(rollups.hourly_click_partials(decode.distinct_records(rows)))


# ---------------------------------------------------------------- analytics

def top_products(spark, folder, metric="views", period="24h", limit=10, now=None):
    rows = decoded_once(spark, folder, "product_id")
    now = latest_timestamp(rows) if now is None else now
    return analytics.top_products(dedup.last_copies(rows), metric, period, now, limit)


def top_products_hourly(spark, folder, period="24h", limit=10, now=None):
    rows = decoded_once(spark, folder, "product_id")
    now = latest_timestamp(rows) if now is None else now
    return analytics.top_products_hourly(hourly_rollup(folder, rows), period, now, limit)


def top_products_endpoint(spark, folder, metric="clicks", period="24h", limit="10", now=None):
    rows = decoded_once(spark, folder, "product_id")
    now = latest_timestamp(rows) if now is None else now
    return analytics.top_products_endpoint(dedup.last_copies(rows), hourly_rollup(folder, rows), metric, period,
                                           now, limit)


def top_products_all_windows(spark, folder, limit=10, now=None):
    rows = decoded_once(spark, folder, "product_id")
    now = latest_timestamp(rows) if now is None else now
    return analytics.top_products_all_windows(dedup.last_copies(rows), hourly_rollup(folder, rows), now, limit)


def _busiest_user(events: DataFrame) -> str:
    """The user with the most deduplicated events (ties: smallest id)."""
    row = (dedup.dedup_keys(events).groupBy("user_id").count()
           .orderBy(F.col("count").desc(), "user_id").limit(1).collect())
    return row[0]["user_id"] if row else "00000000-0000-0000-0000-000000000000"


def user_activity(spark, folder, user_id=None, start="0001-01-03T00:00:00Z",
                  end="9999-12-31T23:59:59Z", limit=50, offset=0):
    rows = decoded_once(spark, folder, "product_id") if user_id is None else stored_with_copies(spark, folder)
    user_id = _busiest_user(rows) if user_id is None else user_id
    return analytics.user_activity(dedup.last_copies(rows), user_id, start, end, limit, offset)


def user_activity_json(spark, folder, user_id=None, start="0001-01-03T00:00:00Z",
                       end="9999-12-31T23:59:59Z", limit=50, offset=0):
    return analytics.activity_json(
        user_activity(spark, folder, user_id, start, end, limit, offset))


def conversion_rate(spark, source, start="0001-01-03T00:00:00Z", end="9999-12-31T23:59:59Z"):
    """A store that keeps exact rollups answers whole hours from these."""
    events = final_keys(spark, source)
    if isinstance(source, EventStore) and not (hours := source.exact_types()).isEmpty():
        events = analytics.with_whole_hours(events, hours, start, end)
    return analytics.conversion_rate(events, start, end)


def realtime_stats(spark, folder, now=None):
    rows = decoded_once(spark, folder)
    now = latest_timestamp(rows) if now is None else now
    return analytics.realtime_stats(dedup.dedup_keys(rows), now)


def product_revenue(spark, folder, limit=10):
    exact = rollups.revenue_partials(final(spark, folder))
    return analytics.product_revenue(exact, limit)


def product_revenue_additive(spark, folder, limit=10):
    additive = (folder.revenue_partials() if isinstance(folder, EventStore)
                else rollups.revenue_partials(stored(spark, folder)))
    return analytics.product_revenue(rollups.merge_revenue(additive), limit)


def lookup_event(spark, folder, event_id=None):
    rows = decoded_once(spark, folder, "product_id") if event_id is None else stored_with_copies(spark, folder)
    if event_id is None:
        event_id = rows.agg(F.min("event_id")).first()[0] or "00000000-0000-0000-0000-000000000000"
    return analytics.lookup_event(dedup.last_copies(rows), event_id)


# ---------------------------------------------------------------- reports

def dedup_events(spark, folder):
    return final(spark, folder)


def daily_conversion(spark, folder):
    return reports.daily_conversion(final_keys(spark, folder))


def hourly_event_counts(spark, folder):
    return reports.hourly_event_counts(final(spark, folder))


def daily_revenue_by_currency(spark, folder):
    return reports.daily_revenue_by_currency(final(spark, folder))


def latest_activity_per_user(spark, folder, limit=50):
    return reports.latest_activity_per_user(final(spark, folder), limit)


def realtime_stats_by_minute(spark, folder):
    return reports.realtime_stats_by_minute(dedup.dedup_keys(decoded_once(spark, folder)))


def session_summary(spark, folder):
    return behaviour.session_summary(final(spark, folder))


def weekly_retention(spark, folder):
    return behaviour.weekly_retention(stored_with_copies(spark, folder))


def bot_users(spark, source):
    return behaviour.bot_users(dedup.dedup_keys(decoded_once(spark, source)))


def product_funnel(spark, source):
    """Passes over the events once per step, so they are written once."""
    events = dedup.last_copies(stored_with_copies(spark, source)).select("event_type", "user_id", "product_id", "timestamp")
    return products.product_funnel(session.written(events, "distinct-events"))


def bought_together(spark, source):
    events = final(spark, source).where("event_type = 'purchase'").select("event_type", "order_id", "product_id")
    return products.bought_together(session.written(events, "order-lines"))


def traffic_forecast(spark, source, start="2026-08-25T00:00:00Z"):
    """``start`` is a full hour; the week from there on is forecast."""
    return reports.traffic_forecast(dedup.dedup_keys(decoded_once(spark, source)), bound(start))


def revenue_by_click_source(spark, folder):
    return behaviour.revenue_by_click_source(final(spark, folder))


# ---------------------------------------------------------------- pipeline metrics

def samples(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return tables.metric_samples(spark, tables.table_path(folder, "metric_samples"))


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return tables.request_log(spark, tables.table_path(folder, "request_log"))


def counter_rate(spark, folder, metric="http_requests_total", job=None, group_labels=("path",)):
    return M.counter_rate(samples(spark, folder), metric, job, list(group_labels))


def histogram_quantile(spark, folder, histogram="http_request_duration_seconds", quantile=0.99,
                       job=None, group_labels=()):
    q = M.histogram_quantiles(samples(spark, folder), histogram, {"value": quantile}, job,
                              list(group_labels))
    return q.select("minute", "group_values", "value")


def ingestion_rps_by_status(spark, folder):
    return dashboards.ingestion_rps_by_status(samples(spark, folder))


def ingestion_latency_quantiles(spark, folder):
    return dashboards.ingestion_latency_quantiles(samples(spark, folder))


def analytics_rps_by_path(spark, folder):
    return dashboards.analytics_rps_by_path(samples(spark, folder))


def analytics_latency_quantiles(spark, folder):
    return dashboards.analytics_latency_quantiles(samples(spark, folder))


def cache_hit_ratio(spark, folder):
    return dashboards.cache_hit_ratio(samples(spark, folder))


def worker_rows_per_second(spark, folder):
    return dashboards.worker_rows_per_second(samples(spark, folder))


def insert_p99_by_table(spark, folder):
    return dashboards.insert_p99_by_table(samples(spark, folder))


def insert_error_retry_rates(spark, folder):
    return dashboards.insert_error_retry_rates(samples(spark, folder))


def consumer_lag_by_topic(spark, folder):
    return dashboards.consumer_lag_by_topic(samples(spark, folder))


def worker_consumption_rates(spark, folder):
    return dashboards.worker_consumption_rates(samples(spark, folder))


def health_by_minute(spark, folder):
    return dashboards.health_by_minute(samples(spark, folder))


def latency_histogram(spark, folder):
    return request_log.latency_histogram(log_lines(spark, folder))


def percentile_index(spark, folder):
    session.ensure_checkpoint_dir(spark)
    return request_log.percentile_index(log_lines(spark, folder))


def target_breaches(spark, folder):
    session.ensure_checkpoint_dir(spark)
    return request_log.target_breaches(log_lines(spark, folder))


def load_summary(spark, folder):
    return request_log.load_summary(log_lines(spark, folder))


def request_rate_by_status_log(spark, folder):
    return request_log.request_rate_by_status(log_lines(spark, folder))


def arrival_delay_percentiles(spark, folder):
    session.ensure_checkpoint_dir(spark)
    return reports.arrival_delay_percentiles(dedup.last_copies(decoded_once(spark, folder)))


# ---------------------------------------------------------------- HTTP ingestion

def requests(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return spread(tables.ingest_requests(spark, tables.table_path(folder, "ingest_requests")))


def ingest_http_accept(spark, folder):
    """Publish accepted events and write rejected requests; returns the published records."""
    published = session.workspace(spark, "published")
    ingest_http.publish(requests(spark, folder), published)
    return ingest_http.published_records(spark, published).select("request_id", "topic", "key", "event_id", "value")


def ingest_http_rejections(spark, folder):
    return ingest_http.rejections(ingest_http.screen(requests(spark, folder)))


def ingest_reject_counts(spark, folder):
    return ingest_http.reject_counts(ingest_http.screen(requests(spark, folder)))


def stored_rule_violations(spark, folder):
    return ingest_http.stored_rule_violations(stored(spark, folder))


# ---------------------------------------------------------------- store and streams

def ingested(spark: SparkSession, source: str | EventStore, exact_rollups: bool = False) -> EventStore:
    """``source`` itself if it is a store; else a fresh one, into which the folder's records are streamed."""
    if isinstance(source, EventStore):
        return source
    session.configure(spark)
    ws = session.workspace(spark, "ingest")
    store = EventStore(spark, ws + "/store")
    stream = stream_sources.file_records(spark, source, table="event_records")
    ingest.run_available(stream, store, "writer-0", ws + "/checkpoint", partial(ingest.process_batch, exact_rollups=exact_rollups))
    return store


def stream_ingest(spark, source):
    return ingested(spark, source).stored_rows()


def quarantine_records(spark, source):
    return ingested(spark, source).quarantine().drop("key")


def ingest_counters(spark, source):
    log = ingested(spark, source).batch_log()
    names = ("consumed", "stored", "quarantined", "skipped")
    each = [F.coalesce(F.try_element_at(name, "topic"), F.lit(0)).alias(name) for name in names]
    return (log.select("*", F.explode(F.map_keys("consumed")).alias("topic")).select("topic", *each)
            .groupBy("topic").agg(*[F.sum(name).alias(name) for name in names]).where("consumed > 0"))


def ingest_batch_log(spark, source):
    return ingested(spark, source).batch_log()


def recover_misrouted_events(spark, source):
    return recovery.store_misrouted(ingested(spark, source))


def stream_rollup_hourly(spark, source):
    return rollups.merge_hourly(ingested(spark, source).hourly_partials())


def stream_rollup_revenue(spark, source):
    return rollups.merge_revenue(ingested(spark, source).revenue_partials())


def rollup_hourly_exact(spark, source):
    """Clicks of distinct events, as the ingestion has kept them up to date."""
    return ingested(spark, source, exact_rollups=True).exact_hourly()


def rollup_revenue_exact(spark, source):
    """Revenue of distinct events, as the ingestion has kept it up to date."""
    return ingested(spark, source, exact_rollups=True).exact_revenue()


def compact_month(spark, source, month=None):
    """Compact a month (that with the most stored rows if none is given) and return what readers then see of it."""
    store = ingested(spark, source)
    if month is None:
        row = (store.stored_rows().groupBy("month").count()
               .orderBy(F.col("count").desc(), F.col("month").desc()).first())
        month = row["month"] if row else 197001
    store.compact_month(month)
    return dedup.dedup_events(store.events().where(F.col("month") == month))


def compact_rollups(spark, source):
    """Merge the partials of both streaming rollups and return the merged rows, one table for both."""
    store = ingested(spark, source)
    store.compact_rollups()
    clicks = rollups.merge_hourly(store.hourly_partials()).withColumn("rollup", F.lit("clicks"))
    revenue = rollups.merge_revenue(store.revenue_partials()).withColumn("rollup", F.lit("revenue"))
    return clicks.unionByName(revenue, allowMissingColumns=True).select(
        "rollup", "hour", "product_id", "currency", "clicks", "revenue_cents")


def erase_users(spark, source, user_ids=None):
    """Erase users (the one with the most events if none is given); returns the stored rows that are left."""
    store = ingested(spark, source)
    user_ids = [_busiest_user(store.events())] if user_ids is None else user_ids
    return erasure.without_users(store, user_ids, session.workspace(spark, "erased")).stored_rows()


def serving_table(spark, source, now=None, limit=10):
    """Write the answers of all analytics endpoints, taken from the ingested tables, as one table."""
    store = ingested(spark, source)
    # Every answer passes over the deduplicated events, so they are written once.
    events = session.written(dedup.dedup_events(store.events()).select(
        *schemas.DEDUP_KEY, "product_id", "month"), "distinct-events")
    now = latest_timestamp(events) if now is None else now
    hourly = rollups.merge_hourly(store.hourly_partials())
    return session.written(serving.answers(events, hourly, store.revenue_partials(), now, limit), "answers")


def stream_minute_counts(spark, folder, watermark="10 minutes"):
    session.configure(spark)
    ws = session.workspace(spark, "minute-counts")
    stream = stream_sources.file_records(spark, folder, table="event_records")
    query = live_counts.start_minute_counts(stream, ws + "/out", ws + "/checkpoint", watermark, {"availableNow": True})
    query.awaitTermination()
    return live_counts.current_counts(spark, ws + "/out")


def load_accepted_requests(spark, folder):
    """Backfill accepted HTTP events into a fresh store; returns the loaded rows as the store has them."""
    accepted = ingest_http.accepted_events(ingest_http.screen(requests(spark, folder)))
    store = EventStore(spark, session.workspace(spark, "backfill") + "/store")
    backfill.load(store, accepted, "http-backfill")
    return store.stored_rows().select(F.col("offset").alias("request_id"), *schemas.EVENT_COLUMNS)


def requests_to_store(spark, folder):
    """Validate HTTP events, publish them as topic records, ingest those and return the stored events."""
    session.configure(spark)
    ws = session.workspace(spark, "requests")
    ingest_http.publish(stream_sources.file_requests(spark, folder, "ingest_requests"), ws + "/responses", ws + "/published")
    store = EventStore(spark, ws + "/store")
    records = stream_sources.file_records(spark, ws + "/responses/accepted=true")
    ingest.run_available(records, store, "writer-0", ws + "/ingested")
    return store.events().drop("partition", "offset")


# ---------------------------------------------------------------- audits

def offset_audit(spark, folder):
    return audit.offset_audit(records(spark, folder))


def duplicate_counts(spark, folder):
    return audit.duplicate_counts(decode.distinct_records(decoded_once(spark, folder)))


def reconcile(spark, folder):
    classified = decode.classify_records(decode.distinct_records(records(spark, folder)))
    return audit.reconcile(session.written(classified.drop("raw"), "classified"))


def month_row_counts(spark, folder):
    return audit.month_row_counts(decode.distinct_records(decoded_once(spark, folder)))
