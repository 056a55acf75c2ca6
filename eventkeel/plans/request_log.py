"""Reports over the per-request API log (service, path template, status, seconds)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventkeel.operators.percentiles import nearest_rank

# Latency bucket bounds in seconds of the services' request-duration histogram.
LATENCY_BUCKETS = [0.0005, 0.001, 0.0025, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5]


def distinct_lines(log: DataFrame) -> DataFrame:
    """One row per log_id: a line shipped twice is an identical copy."""
    return log.dropDuplicates(["log_id"])


def latency_histogram(log: DataFrame) -> DataFrame:
    """Cumulative fixed-bucket latency histogram per (service, path), +Inf included.

    One aggregation computes every bucket's count; the rows are then unpivoted
    to one per bound.  Lines with null seconds are left out.
    """
    timed = distinct_lines(log).where(F.col("seconds").isNotNull())
    bounds = LATENCY_BUCKETS + [float("inf")]
    agg = timed.groupBy("service", "path").agg(
        F.sum("seconds").alias("sum_seconds"),
        *[F.count_if(F.col("seconds") <= F.lit(b)).alias(f"_b{i}") for i, b in enumerate(bounds)])
    rows = F.explode(F.array(*[F.struct(F.lit(b).cast("double").alias("le"), F.col(f"_b{i}").alias("count"))
                               for i, b in enumerate(bounds)])).alias("r")
    return agg.select("service", "path", rows, "sum_seconds").select(
        "service", "path", F.col("r.le").alias("le"), F.col("r.count").cast("bigint").alias("count"),
        "sum_seconds")


def percentile_index(log: DataFrame) -> DataFrame:
    """Nearest-index p50 and p99 latency per (service, path), with the line count n."""
    timed = distinct_lines(log).where(F.col("seconds").isNotNull())
    ranks = nearest_rank(timed, ["service", "path"], "seconds", {"p50": 0.5, "p99": 0.99})
    return ranks.select("service", "path", F.col("n").cast("bigint"), "p50", "p99")


def load_summary(log: DataFrame) -> DataFrame:
    """Per service: requests, logged span, achieved requests/s and success share."""
    lines = distinct_lines(log)
    agg = lines.groupBy("service").agg(
        F.count(F.lit(1)).alias("requests"),
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1e6).alias("span_seconds"),
        F.avg(F.when(F.col("status").between(200, 299), 1.0).otherwise(0.0)).alias("success_share"))
    return agg.select(
        "service", "requests", "span_seconds",
        F.when(F.col("span_seconds") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("requests") / F.col("span_seconds")).alias("rps"),
        "success_share")


def request_rate_by_status(log: DataFrame) -> DataFrame:
    """Requests per second per (UTC minute, service, status)."""
    return (distinct_lines(log)
            .groupBy(F.date_trunc("minute", "ts").alias("minute"), "service", "status")
            .agg((F.count(F.lit(1)) / 60.0).alias("rps")))


# Expected-result SQL (DuckDB dialect, tables registered under their names) stating
# what the reports above return; the test suite compares both.

LOAD_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT ON (log_id) * FROM request_log)
SELECT service,
       count(*) AS requests,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS span_seconds,
       CASE WHEN max(ts) = min(ts) THEN NULL
            ELSE count(*) / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) END AS rps,
       avg(CASE WHEN status BETWEEN 200 AND 299 THEN 1.0 ELSE 0.0 END) AS success_share
FROM l GROUP BY service
"""

REQUEST_RATE_BY_STATUS_SQL = """
WITH l AS (SELECT DISTINCT ON (log_id) * FROM request_log)
SELECT date_trunc('minute', ts AT TIME ZONE 'UTC') AS minute, service, status, count(*) / 60.0 AS rps
FROM l GROUP BY ALL
"""

LATENCY_HISTOGRAM_SQL = """
WITH l AS (SELECT DISTINCT ON (log_id) * FROM request_log WHERE seconds IS NOT NULL),
b(le) AS (VALUES (0.0005::DOUBLE), (0.001), (0.0025), (0.005), (0.01), (0.025), (0.05), (0.1),
                 (0.25), (0.5), (1.0), (2.5), ('Infinity'::DOUBLE))
SELECT service, path, le, count(*) FILTER (WHERE seconds <= le) AS count, sum(seconds) AS sum_seconds
FROM l, b GROUP BY service, path, le
"""

PERCENTILE_INDEX_SQL = """
WITH l AS (SELECT DISTINCT ON (log_id) * FROM request_log WHERE seconds IS NOT NULL),
r AS (SELECT service, path, seconds,
             row_number() OVER (PARTITION BY service, path ORDER BY seconds) - 1 AS i,
             count(*) OVER (PARTITION BY service, path) AS n
      FROM l)
SELECT service, path, any_value(n) AS n,
       max(seconds) FILTER (WHERE i = least(floor(n * 0.5), n - 1)) AS p50,
       max(seconds) FILTER (WHERE i = least(floor(n * 0.99), n - 1)) AS p99
FROM r GROUP BY service, path
"""


# Per service: the paths that its targets cover, and the greatest p99 latency in seconds still within target.
TARGETS = {"ingestion-api": ("/api/v1/events/", 0.150), "analytics-api": ("/api/v1/analytics/", 0.100)}
SUCCESS_PERCENT = 99


def target_breaches(log: DataFrame) -> DataFrame:
    """Unbroken runs of minutes in which a service missed its latency or success target.

    A minute breaches if its p99 reaches the service's limit or if no more than
    ``SUCCESS_PERCENT`` of its lines succeeded.
    """
    covered, limit = F.lit(False), None
    for service, (path, seconds) in TARGETS.items():
        own = F.col("service") == service
        covered = covered | (own & F.col("path").startswith(path))
        limit = F.when(own, seconds) if limit is None else limit.when(own, seconds)
    lines = distinct_lines(log).where(covered).withColumn("minute", F.date_trunc("minute", "ts"))
    key = ["service", "minute"]
    failed = F.count_if(~F.coalesce(F.col("status").between(200, 299), F.lit(False)))
    minutes = (lines.groupBy(*key).agg(F.count("*").alias("requests"), failed.alias("failed"))
               .join(nearest_rank(lines, key, "seconds", {"p99": 0.99}).drop("n"), key, "left")
               .where((F.col("p99") >= limit) | (100 * (F.col("requests") - F.col("failed")) <= SUCCESS_PERCENT * F.col("requests"))))
    # Minutes that follow one another keep their distance to their number.
    number = F.row_number().over(Window.partitionBy("service").orderBy("minute"))
    runs = minutes.withColumn("run", F.unix_seconds("minute") / 60 - number)
    return runs.groupBy("service", "run").agg(
        F.min("minute").alias("started"), F.count("*").alias("minutes"), F.sum("requests").alias("requests"),
        F.sum("failed").alias("failed"), F.max("p99").alias("worst_p99")).drop("run")
