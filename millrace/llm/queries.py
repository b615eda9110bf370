"""The operators of this package applied to whole tables.

Every function takes a session and the folder that holds the tables, and
returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (alignment, collocations, decontamination, exact_dedup, licenses, mixing,
                          packing, quality, sharding, simhash, suffix_dedup, warc)
from millrace.session import scratch_path


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def ranks_path() -> str:
    """The vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_model(spark: SparkSession, base: str) -> dict:
    """A text model that tells low-quality or toxic documents, from the labelled ones."""
    labels = _table(spark, base, "labels").groupBy("doc_id").agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
    return quality.fit_evidence(_table(spark, base, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """For every document, how likely it is bad given its text and its site, and if it is kept."""
    return quality.quality_report(_table(spark, base, "documents"), quality_model(spark, base))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, base, "documents"))
    return groups.select("doc_id", simhash.fingerprint_text(F.col("bits")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the benchmark items that it repeats and how many words they cover."""
    return decontamination.contamination_report(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.duplicate_report(_table(spark, base, "documents"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The training sequence and the place in it of every piece of every document."""
    return packing.pack_documents(_table(spark, base, "documents"), ranks_path())


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to web archives, find them by URL in the index, and read them back."""
    pages, folder = _table(spark, base, "pages"), scratch_path(spark, "archives")
    index = warc.write_index(warc.write_archives(pages, folder), f"{folder}/index")
    found = warc.find_captures(warc.url_keys(pages), index, folder)
    return warc.read_captures(found, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """The shard of 24 and the place in it of every document, with equally many rows in each."""
    placed = sharding.balanced_shards(_table(spark, base, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_with_licenses(spark: SparkSession, base: str) -> DataFrame:
    """The usual licence notices that documents hold."""
    notices = spark.createDataFrame(list(licenses.NOTICES.items()), "license_id string, text string")
    return licenses.license_notices(_table(spark, base, "documents"), notices)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """For every document, how much of it repeats elsewhere, and a digest of the rest."""
    return suffix_dedup.without_repeats(_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 phrases of every language whose words stick together most."""
    return collocations.collocations(_table(spark, base, "documents"), 2000)


def aligned_tokenizers(spark: SparkSession, base: str) -> DataFrame:
    """For every document, how the tokens of the byte-level vocabulary and the piece model match."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.align_tokenizers(_table(spark, base, "documents"), ranks_path(), pieces)


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 3, 1 and 2 in turn.

    The mix has one and a half times as many words as the corpus, and no source
    gives more than twice its own.
    """
    return mixing.mix_sources(_table(spark, base, "documents"), (3, 1, 2), share=1.5, most=2.0)
