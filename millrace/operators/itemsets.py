"""Frequent itemsets with Spark ML's parallel FP-growth."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_itemsets(baskets: DataFrame, items: str, min_count: int, basket_count: int) -> DataFrame:
    """All item sets contained in at least ``min_count`` baskets.

    ``baskets`` holds one array of distinct items per basket. FP-growth turns a
    support fraction into a count with ``ceil(support * baskets)``; asking for
    ``(min_count - 0.5) / baskets`` makes that ceiling exactly ``min_count``
    without floating-point drift. Returns ``items`` (sorted), ``size`` and
    ``orders`` (the number of baskets containing the set).
    """
    if basket_count == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, size int, orders bigint")
    support = (min_count - 0.5) / basket_count
    model = FPGrowth(itemsCol=items, minSupport=support, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("orders"))
