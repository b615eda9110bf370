"""Exact de-duplication of texts that stays even when one text fills the corpus.

Copies are combined in three steps, and each step groups on the digest and on
the full text, so two texts are never merged on their digest alone:

1. every task combines the copies that it reads itself (partial aggregation);
2. the partial groups meet by digest and salt, so copies of one text are
   spread over ``SALTS`` tasks;
3. the few winners of the salts, at most ``SALTS`` for a text, meet by digest.

The report joins every row with its group; the rows of a large group stay spread.

Texts are equal when they are identical after folding A-Z to lower case. A null
text counts as empty. Of equal texts the row with the largest id stays; a null
id is smaller than any other. Rows that repeat id and text are copies as well:
one of them stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.common import folded, join_groups, row_key, rows_with_keys, stored

SALTS = 16


def text_groups(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id`` and ``group_size``."""
    texts = (rows.select(F.col(id_col).alias("row_id"), folded(F.col(text_col)).alias("body"))
             .select("row_id", "body", F.sha2("body", 256).alias("text_sha256"),
                     F.pmod(F.xxhash64("row_id"), F.lit(salts)).alias("salt")))
    salted = (texts.groupBy("text_sha256", "salt", "body")
              .agg(F.max("row_id").alias("keep_id"), F.count(F.lit(1)).alias("n")))
    merged = (salted.repartition("text_sha256").groupBy("text_sha256", "body")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size")))
    clash = F.raise_error(F.concat(F.lit("different texts share the digest "), "text_sha256"))
    return (merged.groupBy("text_sha256")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                 F.count(F.lit(1)).alias("texts"))
            .select("text_sha256", "keep_id",
                    F.when(F.col("texts") == 1, F.col("group_size"))
                    .otherwise(clash.cast("long")).alias("group_size")))


def duplicate_report(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, the id that stays, the group's size, and if it stays.

    Other columns of ``rows`` are ignored, whatever their names. An empty
    table gives an empty report.
    """
    groups = stored(text_groups(rows, id_col, text_col), "text-groups")
    same_row = Window.partitionBy("text_sha256", "doc_id").orderBy("doc_id")
    members = (rows.select(F.col(id_col).alias("doc_id"), F.sha2(folded(F.col(text_col)), 256).alias("text_sha256"))
               .withColumn("copy", F.row_number().over(same_row)))
    return join_groups(members, groups, "text_sha256", "group_size", spread_by="doc_id").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")


def without_duplicates(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns."""
    keys = text_groups(rows, id_col, text_col).select(row_key(F.col("text_sha256"), F.col("keep_id")))
    return rows_with_keys(rows, row_key(F.sha2(folded(F.col(text_col)), 256), F.col(id_col)), keys)
