"""From raw documents to training sequences, one written table after the other.

Low-quality documents go, one document of each group of near-duplicates stays,
documents with benchmark passages go, credentials are blanked out, and what
remains is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventkeel.llm import benchmark_overlap, credentials, near_duplicates, packing, quality_classifier
from eventkeel.llm.tables import materialise, read


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_classifier.accepted(docs, read(spark, folder, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.one_per_component(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return benchmark_overlap.without_benchmark(docs, read(spark, folder, "benchmark"))


def blank_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return credentials.without_credentials(docs, credentials.labelled_findings(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark_passages),
    ("credentials", blank_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; returns the packed pieces."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
