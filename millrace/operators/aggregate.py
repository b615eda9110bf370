"""Keyed aggregations. All use Spark's partial (map-side) aggregation, so a key
holding a third of the rows costs one partial row per map task, not a hot task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key (repeated values count again; not a distinct count)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def key_occurrences(df: DataFrame, key: str, name: str = "occurrence") -> DataFrame:
    """One ``(key, 1)`` row per input row; nothing is summed or de-duplicated."""
    return df.select(key, F.lit(1).alias(name))


def sum_by_key(df: DataFrame, key: str | Sequence[str], measures: Sequence[str],
               total: str | None = None) -> DataFrame:
    """64-bit sums of ``measures`` per key, plus ``total`` = sum of the measures.

    Sums are taken in ``bigint``, so 32-bit inputs whose totals pass 2^31 stay
    exact; an overflow of 64 bits raises under ANSI mode instead of wrapping.
    """
    keys = [key] if isinstance(key, str) else list(key)
    out = df.groupBy(*keys).agg(*[F.sum(F.col(m).cast("long")).alias(m) for m in measures])
    if total:
        expr = None
        for m in measures:
            expr = F.col(m) if expr is None else expr + F.col(m)
        out = out.withColumn(total, expr)
    return out


def grouping_level(*columns: str) -> F.Column:
    """Subtotal level of a rollup/cube row: the number of grouped-away columns."""
    expr = None
    for c in columns:
        bit = F.grouping(c).cast("int")
        expr = bit if expr is None else expr + bit
    return expr
