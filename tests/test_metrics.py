"""Counter rates, histogram quantiles and nearest-index percentiles."""

from datetime import datetime, timedelta, timezone

import pytest

from eventkeel import schemas
from eventkeel.operators import metrics, percentiles
from eventkeel.plans import dashboards, request_log

T0 = datetime(2026, 8, 3, 18, 0, 0, tzinfo=timezone.utc)


def samples(spark, rows):
    """rows: (seconds after T0, job, instance, metric, labels, value)."""
    return spark.createDataFrame([(T0 + timedelta(seconds=s), j, i, m, l, float(v)) for s, j, i, m, l, v in rows],
                                 schemas.METRIC_SAMPLES)


def test_counter_rate_resets_and_copies(spark):
    lab = '{method="POST",path="/a",status="200"}'
    df = samples(spark, [
        (0, "ingestion-api", "h:1", "http_requests_total", lab, 100),
        (0, "ingestion-api", "h:1", "http_requests_total", lab, 100),   # copy of the first sample
        (30, "ingestion-api", "h:1", "http_requests_total", lab, 160),
        (30, "ingestion-api", "h:1", "http_requests_total", lab, 160),  # copy
        (65, "ingestion-api", "h:1", "http_requests_total", lab, 10),   # restart
        (70, "ingestion-api", "h:2", "http_requests_total", '{method="POST",path="/b",status="500"}', 7),
        (75, "ingestion-api", "h:2", "http_requests_total", '{method="POST",path="/b",status="500"}', 13),
    ])
    got = {(r["minute"].minute, tuple(r["group_values"])): r["rate"]
           for r in metrics.counter_rate(df, "http_requests_total", "ingestion-api", ["status"]).collect()}
    assert got == {(0, ("200",)): 1.0, (1, ("200",)): 10 / 60, (1, ("500",)): 6 / 60}
    empty_g = metrics.counter_rate(df, "http_requests_total", None, []).collect()
    assert sorted((r["minute"].minute, r["group_values"], r["rate"]) for r in empty_g) == \
        [(0, [], 1.0), (1, [], 16 / 60)]
    missing = metrics.counter_rate(df, "http_requests_total", None, ["nolabel"]).collect()
    assert all(r["group_values"] == [""] for r in missing)


def test_histogram_quantile_interpolates(spark):
    def bucket(le, v0, v1):
        lab = '{le="%s",path="/a"}' % le
        return [(0, "ingestion-api", "h:1", "http_request_duration_seconds_bucket", lab, v0),
                (10, "ingestion-api", "h:1", "http_request_duration_seconds_bucket", lab, v1)]
    rows = bucket("0.1", 0, 10) + bucket("0.5", 0, 60) + bucket("1", 0, 100) + bucket("+Inf", 0, 100)
    q = metrics.histogram_quantiles(samples(spark, rows), "http_request_duration_seconds",
                                    {"p50": 0.5, "p99": 0.99, "p05": 0.05})
    r = q.collect()[0]
    assert r["p05"] == pytest.approx(0.05)
    assert r["p50"] == pytest.approx(0.1 + 0.4 * (50 - 10) / 50)
    assert r["p99"] == pytest.approx(0.5 + 0.5 * (99 - 60) / 40)
    inf_rows = bucket("0.1", 0, 10) + bucket("0.5", 0, 10) + bucket("+Inf", 0, 20)
    r = metrics.histogram_quantiles(samples(spark, inf_rows), "http_request_duration_seconds",
                                    {"p99": 0.99}).collect()[0]
    assert r["p99"] == 0.5
    zero = bucket("0.1", 5, 5) + bucket("+Inf", 5, 5)
    assert metrics.histogram_quantiles(samples(spark, zero), "http_request_duration_seconds",
                                       {"p99": 0.99}).collect()[0]["p99"] is None


def test_consumer_lag_clamps_and_takes_last(spark):
    def lag(s, part, v):
        return (s, "kafka-exporter", "k:1", "kafka_consumergroup_lag",
                '{consumergroup="events-workers",partition="%d",topic="events.clicks"}' % part, v)
    df = samples(spark, [lag(0, 0, 50), lag(30, 0, -3), lag(5, 1, 7), lag(10, 1, 9),
                         (5, "kafka-exporter", "k:1", "kafka_consumergroup_lag",
                          '{consumergroup="other",partition="0",topic="events.clicks"}', 1000)])
    got = [(r["topic"], r["lag"]) for r in dashboards.consumer_lag_by_topic(df).collect()]
    assert got == [("events.clicks", 9.0)]


def test_nearest_rank_matches_definition(spark):
    df = spark.createDataFrame([("a", float(v)) for v in range(1, 101)] + [("b", 42.0)], "g string, v double")
    got = {r["g"]: (r["n"], r["p0"], r["p50"], r["p99"])
           for r in percentiles.nearest_rank(df, ["g"], "v", {"p0": 0.0, "p50": 0.5, "p99": 0.99}).collect()}
    assert got == {"a": (100, 1.0, 51.0, 100.0), "b": (1, 42.0, 42.0, 42.0)}


def test_nearest_rank_big_group_across_tasks(spark):
    import random

    rnd = random.Random(7)
    values = [rnd.randint(0, 500) for _ in range(5000)]
    df = spark.createDataFrame([("hot", float(v)) for v in values] + [("cold", 1.0), ("cold", 2.0)],
                               "g string, v double").repartition(8)
    probs = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r["g"]: r for r in percentiles.nearest_rank(df, ["g"], "v", probs).collect()}
    ordered = sorted(values)
    for name, p in probs.items():
        assert got["hot"][name] == ordered[min(int(len(ordered) * p), len(ordered) - 1)]
    assert got["cold"]["p50"] == 2.0


def test_request_log_reports(spark):
    rows = [(1, T0, "ingestion-api", "POST", "/a", 200, 0.0004),
            (1, T0, "ingestion-api", "POST", "/a", 200, 0.0004),   # shipped twice
            (2, T0 + timedelta(seconds=10), "ingestion-api", "POST", "/a", 400, 0.003),
            (3, T0 + timedelta(seconds=20), "ingestion-api", "POST", "/a", 200, None)]
    log = spark.createDataFrame(rows, schemas.REQUEST_LOG)
    hist = {r["le"]: (r["count"], r["sum_seconds"]) for r in request_log.latency_histogram(log).collect()}
    assert len(hist) == 13 and hist[0.0005][0] == 1 and hist[0.005][0] == 2 and hist[float("inf")][0] == 2
    s = request_log.load_summary(log).collect()[0]
    assert (s["requests"], s["span_seconds"], s["rps"]) == (3, 20.0, 0.15)
    assert s["success_share"] == pytest.approx(2 / 3)
    p = request_log.percentile_index(log).collect()[0]
    assert (p["n"], p["p50"], p["p99"]) == (2, 0.003, 0.003)
