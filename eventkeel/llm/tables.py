"""Reading the corpus tables and keeping intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventkeel import session
from eventkeel.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One named Parquet table (a file or a folder of part files) of a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and go on from the written table.

    Later steps neither recompute it nor lose it with an executor.
    """
    path = session.workspace(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
