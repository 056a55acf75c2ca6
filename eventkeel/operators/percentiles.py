"""Exact nearest-index percentiles, distributed.

Percentile p of n sorted values is the element at zero-based index
min(floor(n * p), n - 1): never interpolated, so it is always an observed
value (on 1..100: p50 = 51, p99 = 100).

Rows are counted per (group, value) first, so a very common value costs no more
than a rare one.  The counts are range-partitioned on (group, value); the sums of
the partitions before give each partition its offset inside its groups, and no
group, however large, has to fit in one task.  The partitioned counts are
checkpointed once so both passes see the same partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(df: DataFrame, groups: list[str], value: str,
                 percentiles: dict[str, float]) -> DataFrame:
    """Per group: ``n`` and one column per named percentile of ``value``.

    Null values are left out; groups without values do not appear.
    """
    base = df.select(*groups, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    counts = base.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    counts = (counts.repartitionByRange(*[F.col(g) for g in groups], F.col("_v"))
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))

    by_group = Window.partitionBy(*groups)
    slices = counts.groupBy("_pid", *groups).agg(F.sum("_c").alias("_s"))
    slices = (slices
              .withColumn("_before", F.coalesce(
                  F.sum("_s").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("n", F.sum("_s").over(by_group)).drop("_s"))
    within = F.sum("_c").over(Window.partitionBy("_pid", *groups).orderBy("_v"))
    placed = (counts.withColumn("_within", within).join(slices, ["_pid", *groups])
              .withColumn("_upto", F.col("_before") + F.col("_within")))

    def at(p: float):
        index = F.least(F.floor(F.col("n") * F.lit(float(p))).cast("bigint"), F.col("n") - 1)
        return F.max(F.when((index < F.col("_upto")) & (index >= F.col("_upto") - F.col("_c")), F.col("_v")))

    return placed.groupBy(*groups).agg(F.max("n").alias("n"), *[at(p).alias(name) for name, p in percentiles.items()])
