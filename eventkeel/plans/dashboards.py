"""Dashboard panels of the pipeline, computed from scraped metric samples.

Each panel is one DataFrame per UTC minute, built from the counter and
histogram operators in :mod:`eventkeel.operators.metrics`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeel.operators import metrics as M

INGESTION = "ingestion-api"
ANALYTICS = "analytics-api"
WORKERS = "workers"
CONSUMER_GROUP = "events-workers"


def ingestion_rps_by_status(samples: DataFrame) -> DataFrame:
    """Ingestion API requests per second by HTTP status, per minute."""
    rate = M.counter_rate(samples, "http_requests_total", INGESTION, ["status"])
    return rate.select("minute", F.col("group_values")[0].alias("status"), F.col("rate").alias("rps"))


def _latency(samples: DataFrame, job: str) -> DataFrame:
    q = M.histogram_quantiles(samples, "http_request_duration_seconds",
                              {"p50": 0.5, "p99": 0.99}, job)
    return q.select("minute", "p50", "p99")


def ingestion_latency_quantiles(samples: DataFrame) -> DataFrame:
    """Ingestion API latency p50 and p99 per minute (seconds), all routes together."""
    return _latency(samples, INGESTION)


def analytics_rps_by_path(samples: DataFrame) -> DataFrame:
    """Analytics API requests per second by route template, per minute."""
    rate = M.counter_rate(samples, "http_requests_total", ANALYTICS, ["path"])
    return rate.select("minute", F.col("group_values")[0].alias("path"), F.col("rate").alias("rps"))


def analytics_latency_quantiles(samples: DataFrame) -> DataFrame:
    """Analytics API latency p50 and p99 per minute (seconds)."""
    return _latency(samples, ANALYTICS)


def cache_hit_ratio(samples: DataFrame) -> DataFrame:
    """Response-cache hit ratio per minute: 1 - misses / lookups, null without lookups."""
    lookups, misses = "analytics_cache_lookups_total", "analytics_cache_misses_total"
    inc = M.counter_increases(M.select_series(samples, [lookups, misses]))
    per_minute = inc.groupBy("minute").agg(
        F.sum(F.when(F.col("metric") == lookups, F.col("increase"))).alias("_l"),
        F.sum(F.when(F.col("metric") == misses, F.col("increase"))).alias("_m"))
    return per_minute.select(
        "minute",
        F.when(F.coalesce(F.col("_l"), F.lit(0.0)) == 0, F.lit(None).cast("double"))
        .otherwise(1.0 - F.coalesce(F.col("_m"), F.lit(0.0)) / F.col("_l")).alias("hit_ratio"))


def worker_rows_per_second(samples: DataFrame) -> DataFrame:
    """Rows written per second by target table, per minute."""
    rate = M.counter_rate(samples, "worker_batch_rows_sum", None, ["table"])
    return rate.select("minute", F.col("group_values")[0].alias("table_name"),
                       F.col("rate").alias("rows_per_second"))


def insert_p99_by_table(samples: DataFrame) -> DataFrame:
    """p99 of table-insert duration per minute and table (seconds), retries included."""
    q = M.histogram_quantiles(samples, "worker_insert_duration_seconds", {"p99": 0.99}, None, ["table"])
    return q.select("minute", F.col("group_values")[0].alias("table_name"), "p99")


def _total_rate(samples: DataFrame, metric: str, job: str | None = None) -> DataFrame:
    return (M.counter_rate(samples, metric, job)
            .select("minute", F.col("rate")))


def insert_error_retry_rates(samples: DataFrame) -> DataFrame:
    """Insert errors and retries per second, every minute with a worker sample; 0.0 when absent."""
    minutes = (samples.where(F.col("job") == WORKERS)
               .select(F.date_trunc("minute", "scraped_at").alias("minute")).distinct())
    inc = M.counter_increases(M.select_series(
        samples, ["worker_insert_errors_total", "worker_insert_retries_total"]))
    rates = inc.groupBy("minute").agg(
        (F.sum(F.when(F.col("metric") == "worker_insert_errors_total", F.col("increase"))) / 60.0).alias("errors"),
        (F.sum(F.when(F.col("metric") == "worker_insert_retries_total", F.col("increase"))) / 60.0).alias("retries"))
    return minutes.join(rates, "minute", "left").select(
        "minute", F.coalesce("errors", F.lit(0.0)).alias("errors"),
        F.coalesce("retries", F.lit(0.0)).alias("retries"))


def consumer_lag_by_topic(samples: DataFrame) -> DataFrame:
    """Consumer-group lag per topic and minute: last reading per partition, clamped at 0, summed."""
    lag = (M.select_series(samples, ["kafka_consumergroup_lag"])
           .where(M.label_value(F.col("labels"), "consumergroup") == CONSUMER_GROUP)
           .select(F.date_trunc("minute", "scraped_at").alias("minute"),
                   M.label_value(F.col("labels"), "topic").alias("topic"),
                   M.label_value(F.col("labels"), "partition").alias("partition"),
                   "scraped_at", "value"))
    last = (lag.groupBy("minute", "topic", "partition")
            .agg(F.max_by("value", "scraped_at").alias("value")))
    return (last.groupBy("minute", "topic")
            .agg(F.sum(F.greatest(F.col("value"), F.lit(0.0))).alias("lag")))


def worker_consumption_rates(samples: DataFrame) -> DataFrame:
    """Records consumed per second by topic, with bad payloads per second of the minute."""
    consumed = M.counter_rate(samples, "worker_events_consumed_total", None, ["topic"]).select(
        "minute", F.col("group_values")[0].alias("topic"), F.col("rate").alias("consumed_per_second"))
    bad = _total_rate(samples, "worker_bad_payloads_total").withColumnRenamed("rate", "bad_per_second")
    return consumed.join(bad, "minute", "left").select(
        "minute", "topic", "consumed_per_second",
        F.coalesce("bad_per_second", F.lit(0.0)).alias("bad_per_second"))


def health_by_minute(samples: DataFrame) -> DataFrame:
    """One row per minute with any sample: load, error share, p99, consumption and lag."""
    minutes = samples.select(F.date_trunc("minute", "scraped_at").alias("minute")).distinct()
    by_status = ingestion_rps_by_status(samples).groupBy("minute").agg(
        F.sum("rps").alias("ingest_rps"),
        F.sum(F.when(~F.col("status").rlike(r"^2\d\d$"), F.col("rps")).otherwise(0.0)).alias("_err"))
    p99 = ingestion_latency_quantiles(samples).select("minute", F.col("p99").alias("ingest_p99"))
    consumed = (worker_consumption_rates(samples).groupBy("minute")
                .agg(F.sum("consumed_per_second").alias("consumed_per_second")))
    lag = consumer_lag_by_topic(samples).groupBy("minute").agg(F.sum("lag").alias("total_lag"))
    joined = (minutes.join(by_status, "minute", "left").join(p99, "minute", "left")
              .join(consumed, "minute", "left").join(lag, "minute", "left"))
    rps = F.coalesce("ingest_rps", F.lit(0.0))
    return joined.select(
        "minute",
        rps.alias("ingest_rps"),
        F.when(rps == 0, F.lit(None).cast("double")).otherwise(F.col("_err") / rps).alias("ingest_error_share"),
        "ingest_p99",
        F.coalesce("consumed_per_second", F.lit(0.0)).alias("consumed_per_second"),
        "total_lag")


# Expected-result SQL (DuckDB dialect, tables registered under their names) stating
# what two of the panels return; the test suite compares both.

INGESTION_RPS_BY_STATUS_SQL = """
WITH s AS (SELECT DISTINCT * FROM metric_samples
           WHERE metric = 'http_requests_total' AND job = 'ingestion-api'),
w AS (SELECT *, lag(value) OVER (PARTITION BY job, instance, metric, labels ORDER BY scraped_at) AS prev
      FROM s)
SELECT date_trunc('minute', scraped_at AT TIME ZONE 'UTC') AS minute,
       regexp_extract(labels, '[{,]status="([^"]*)"', 1) AS status,
       sum(CASE WHEN value >= prev THEN value - prev ELSE value END) / 60.0 AS rps
FROM w WHERE prev IS NOT NULL GROUP BY ALL
"""

CONSUMER_LAG_BY_TOPIC_SQL = """
WITH s AS (SELECT DISTINCT * FROM metric_samples
           WHERE metric = 'kafka_consumergroup_lag'
             AND regexp_extract(labels, '[{,]consumergroup="([^"]*)"', 1) = 'events-workers'),
t AS (SELECT date_trunc('minute', scraped_at AT TIME ZONE 'UTC') AS minute,
             regexp_extract(labels, '[{,]topic="([^"]*)"', 1) AS topic,
             regexp_extract(labels, '[{,]partition="([^"]*)"', 1) AS part,
             scraped_at, value
      FROM s),
last AS (SELECT minute, topic, part, arg_max(value, scraped_at) AS value FROM t GROUP BY ALL)
SELECT minute, topic, sum(greatest(value, 0)) AS lag FROM last GROUP BY ALL
"""
