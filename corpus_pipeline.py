"""From raw documents to packed training sequences, one stored table per stage.

Every stage takes ``(spark, docs, base)``, where ``docs`` is what the stage
before kept and ``base`` is the folder of the other tables, and returns a
DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm import decontamination, exact_dedup, packing, quality, queries, simhash
from millrace.llm.common import stored


def drop_bad_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return quality.accepted(docs, queries.quality_model(spark, base))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return simhash.one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return packing.pack_documents(docs, queries.ranks_path())


STAGES = [
    ("quality", drop_bad_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents; every stage's result is written and read again."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
