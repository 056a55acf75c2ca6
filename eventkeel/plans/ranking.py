"""Top-k helpers shared by the ranked queries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_JAVA_INT_MAX = 2**31 - 1


def top_k(df: DataFrame, order: list[Column], limit: int, rank_name: str = "rank") -> DataFrame:
    """The first ``limit`` rows of ``df`` in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps its
    own best ``limit`` rows, so only ``limit`` rows per task reach the final
    merge.  The rank window then runs over at most ``limit`` rows.
    """
    if limit == 0:
        return df.limit(0).withColumn(rank_name, F.lit(1)).select(rank_name, *df.columns)
    ordered = df.orderBy(*order)
    if limit <= _JAVA_INT_MAX:
        ordered = ordered.limit(limit)
    ranked = ordered.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_name, *df.columns)


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], limit: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``limit`` rows of every group with a 1-based rank per group.

    The filter on ``row_number`` lets Spark run a partial group limit before
    the shuffle, so a huge group sends at most ``limit`` rows per task.
    """
    window = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(window))
    if limit <= _JAVA_INT_MAX:
        ranked = ranked.where(F.col(rank_name) <= limit)
    return ranked
