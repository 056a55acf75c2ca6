"""Operators over scraped metric samples: counter increases, rates, quantiles.

Samples are ``(scraped_at, job, instance, metric, labels, value)`` with labels
as sorted Prometheus-style text ``{name="value",...}``.  A series is
(job, instance, metric, labels).  Identical re-shipped samples count once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["job", "instance", "metric", "labels"]


def label_value(labels: Column, name: str) -> Column:
    """Value of label ``name`` in a label text ('' when the series lacks it)."""
    raw = F.regexp_extract(labels, '[{,]' + name + r'="((?:[^"\\]|\\.)*)"', 1)
    return F.regexp_replace(raw, r'\\(["\\])', "$1")


def group_values(labels: Column, names: list[str]) -> Column:
    """Array of the values of ``names`` (in order), '' where a label is absent."""
    if not names:
        return F.array().cast("array<string>")
    return F.array(*[label_value(labels, n) for n in names])


def select_series(samples: DataFrame, metrics: list[str], job: str | None = None) -> DataFrame:
    """Samples of the given metric names (and job), a filter pushed to the scan."""
    rows = samples.where(F.col("metric").isin(*metrics))
    if job is not None:
        rows = rows.where(F.col("job") == job)
    return rows


def counter_increases(samples: DataFrame) -> DataFrame:
    """Per-sample increases of counter series, each in the UTC minute of the later sample.

    Within a series ordered by scrape time, every sample after the first adds
    ``value - previous`` when the value did not drop, else ``value`` (the
    counter restarted from zero).  A re-shipped copy has the scrape time of
    its predecessor and adds nothing.  Output: the series columns, scraped_at,
    minute, increase.
    """
    window = Window.partitionBy(*SERIES).orderBy("scraped_at")
    with_prev = samples.select(
        *SERIES, "scraped_at", "value",
        F.lag("scraped_at").over(window).alias("_prev_at"),
        F.lag("value").over(window).alias("_prev"))
    return (with_prev
            .where(F.col("_prev_at").isNotNull() & (F.col("_prev_at") != F.col("scraped_at")))
            .select(*SERIES, "scraped_at",
                    F.date_trunc("minute", "scraped_at").alias("minute"),
                    F.when(F.col("value") >= F.col("_prev"), F.col("value") - F.col("_prev"))
                    .otherwise(F.col("value")).alias("increase")))


def counter_rate(samples: DataFrame, metric: str, job: str | None = None,
                 group_labels: list[str] | tuple = ()) -> DataFrame:
    """Per-second rate of a counter per UTC minute, summed by label values.

    rate = summed increases of the group's series in the minute / 60, with no
    extrapolation.  One row per (minute, group_values) with an increase.
    """
    inc = counter_increases(select_series(samples, [metric], job))
    return (inc.groupBy("minute", group_values(F.col("labels"), list(group_labels)).alias("group_values"))
            .agg((F.sum("increase") / 60.0).alias("rate")))


def _le_value(labels: Column) -> Column:
    le = label_value(labels, "le")
    return F.when(le == "+Inf", F.lit(float("inf"))).otherwise(le.try_cast("double"))


def histogram_quantiles(samples: DataFrame, histogram: str, quantiles: dict[str, float],
                        job: str | None = None, group_labels: list[str] | tuple = ()) -> DataFrame:
    """Quantile estimates per UTC minute from cumulative ``<histogram>_bucket`` series.

    Per minute and group, c(le) is the summed increase of the bucket series
    with that bound.  With total = c(+Inf) (null result when 0), rank = q *
    total and b the smallest bound with c(b) >= rank: if b is +Inf the result
    is the greatest finite bound, else it interpolates linearly between the
    previous bound a (0 for the first bucket) and b.  Output: minute,
    group_values and one column per named quantile.
    """
    inc = counter_increases(select_series(samples, [histogram + "_bucket"], job))
    per_bucket = (inc
                  .groupBy("minute",
                           group_values(F.col("labels"), list(group_labels)).alias("group_values"),
                           _le_value(F.col("labels")).alias("le"))
                  .agg(F.sum("increase").alias("c"))
                  .where(F.col("le").isNotNull()))
    per_group = (per_bucket
                 .groupBy("minute", "group_values")
                 .agg(F.array_sort(F.collect_list(F.struct("le", "c"))).alias("b")))
    total = F.expr("aggregate(filter(b, x -> x.le = double('inf')), cast(null as double), "
                   "(acc, x) -> coalesce(acc, 0D) + x.c)")
    finite_max = F.expr("array_max(transform(filter(b, x -> x.le != double('inf')), x -> x.le))")
    out = per_group.select("minute", "group_values", "b", total.alias("_total"),
                           finite_max.alias("_finite_max"))
    cols = []
    for name, q in quantiles.items():
        rank = F.col("_total") * F.lit(float(q))
        idx = F.array_position(F.transform("b", lambda x: x["c"] >= rank), True).cast("int")
        hit = F.element_at("b", F.greatest(idx, F.lit(1)))
        prev = F.when(idx > 1, F.element_at("b", F.greatest(idx - 1, F.lit(1))))
        a = F.coalesce(prev["le"], F.lit(0.0))
        ca = F.coalesce(prev["c"], F.lit(0.0))
        interpolated = a + (hit["le"] - a) * F.try_divide(rank - ca, hit["c"] - ca)
        value = (F.when(F.col("_total").isNull() | (F.col("_total") == 0), F.lit(None).cast("double"))
                 .when(idx < 1, F.lit(None).cast("double"))
                 .when(hit["le"] == float("inf"), F.col("_finite_max"))
                 .otherwise(interpolated))
        cols.append(value.alias(name))
    return out.select("minute", "group_values", *cols)


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per (instance, labels, metric, scraped_at): copies removed."""
    return samples.dropDuplicates(["instance", "labels", "metric", "scraped_at"])
