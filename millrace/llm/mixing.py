"""Mix sources to target weights, cutting each at its exact number of words.

Every source gets a share of the mix by its weight, but at most ``most`` times
its own size. What a small source can't give goes to the others by weight.

The documents of a source are put in random order by a hash of their id: a range
sort over all sources, with running sums of words inside every range and one row
per range for the words before it. A source that holds most of the corpus is
therefore spread over many tasks. A source repeats as a whole while its budget
lasts; the last pass ends at the budget, inside a document if need be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import stored
from millrace.operators.packing import global_positions

WORD = r"[^\x20\x09-\x0D]+"
SEED = 17


def kept(df: DataFrame) -> DataFrame:
    return stored(df, "source-mix")


def word_count(text: Column) -> Column:
    """How many words ``text`` has; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """``sources`` (``source, source_size``) with the ``target`` number of words of each.

    Sources in code-point order, null last, weigh ``weights``, repeating. All
    targets together are ``share`` times all words, unless every source is at its
    limit of ``most`` times its size.

    The common level is a target for each unit of weight. It starts at an equal
    deal and rises by what the sources at their limit leave over, until no
    other source reaches its limit. Every step is one sum over the sources.
    """
    order = [F.col("source").asc_nulls_last()]
    placed = global_positions(sources.withColumn("one", F.lit(1).cast("long")), order, "one", kept)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("idx") % len(weights) + 1).cast("int"))
    weighed = kept(placed.select("source", "source_size", weight.alias("weight"),
                                 (F.col("source_size") * most).alias("limit")))
    words = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        at_limit = F.col("limit") <= F.col("weight") * level
        now, given, open_weight = weighed.agg(
            F.count_if(at_limit), F.sum(F.when(at_limit, F.col("limit")).otherwise(0.0)),
            F.sum(F.when(at_limit, 0).otherwise(F.col("weight")))).first()
        if now <= full or not open_weight:
            break
        level, full = (share * words - given) / open_weight, now
    # Without an open source all are at their limit.
    target = F.least("limit", F.col("weight") * level) if open_weight else F.col("limit")
    return weighed.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(rows: DataFrame, weights: Sequence[int], share: float = 1.0, most: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of every document a mix takes, repeats counted.

    Returns ``doc_id, size, source_size, target, taken``, one row for each input
    row. The words taken from a source add up to its target, rounded. One
    document of a source can be taken in part: its first words. A null or empty
    text has size 0 and gives nothing. A null source is a source of its own.
    Repeated rows count each time. Other columns are ignored, and an empty table
    gives no rows. The same rows give the same mix in every run.
    """
    sizes = kept(rows.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                             word_count(F.col(text_col)).alias("size")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = kept(source_targets(sources, weights, share, most))
    # Rows that tie in all other columns are interchangeable, so their number in this run may part them.
    keyed = sizes.withColumns({"key": F.xxhash64(F.col("doc_id"), F.lit(SEED)), "row": F.monotonically_increasing_id()})
    order = [F.col("source").asc_nulls_last(), F.col("key"), F.col("doc_id"), F.col("size"), F.col("row")]
    placed = global_positions(keyed, order, "size", kept)
    starts = targets.join(placed.groupBy("source").agg(F.min("before").alias("start")).withColumnRenamed("source", "s"),
                          F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumnRenamed("source", "of")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - epochs * F.col("source_size") - (F.col("before") - F.col("start"))
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(left, F.col("size")))
    return placed.join(starts, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
