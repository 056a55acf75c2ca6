"""Queries compared with SQL stating their expected result, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from eventkeel import jobs
from eventkeel.plans import dashboards, request_log

CASES = [
    (jobs.load_summary, request_log.LOAD_SUMMARY_SQL),
    (jobs.request_rate_by_status_log, request_log.REQUEST_RATE_BY_STATUS_SQL),
    (jobs.latency_histogram, request_log.LATENCY_HISTOGRAM_SQL),
    (jobs.percentile_index, request_log.PERCENTILE_INDEX_SQL),
    (jobs.ingestion_rps_by_status, dashboards.INGESTION_RPS_BY_STATUS_SQL),
    (jobs.consumer_lag_by_topic, dashboards.CONSUMER_LAG_BY_TOPIC_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9) if math.isfinite(v) else v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_dir, job, sql, scale):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("request_log", "metric_samples"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = _rows(con.execute(sql).fetchall())
    got = _rows([tuple(r) for r in job(spark, folder).collect()])
    assert len(got) == len(expected)
    assert got == expected
