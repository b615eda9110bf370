"""Mergeable summaries computed in one pass over the data."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(key: str, capacity: int):
    """Per-partition Misra-Gries summary with at most ``capacity`` counters.

    Each Arrow batch is counted with pandas, merged into the running counters,
    and the counters are cut back by subtracting the (capacity+1)-th largest
    count. The partition emits its counters and, on a row with a null key, the
    number of rows it saw.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch[key]
            seen += len(values)
            counts = values.value_counts(dropna=False)
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({key: counters.index.astype(object), "count": counters.values})
        out = out[out[key].notna()]
        yield pd.concat([out, pd.DataFrame({key: [None], "count": [seen]})], ignore_index=True)
    return summarize


def heavy_hitters(df: DataFrame, key: str, support: float, tolerance: float) -> DataFrame:
    """Keys holding at least ``support`` of all rows, with estimated counts.

    One pass: every partition keeps a Misra-Gries summary of
    ``ceil(1/tolerance)`` counters, and the summaries are added up per key
    (mergeable summaries, Agarwal et al., 2012). Each estimate is below the
    true count by at most ``tolerance * n``, so reporting estimates of at least
    ``(support - tolerance) * n`` keeps every key with ``support * n`` rows and
    no key with fewer than ``(support - 2*tolerance) * n`` rows. Only the
    summaries (at most ``capacity`` rows per partition) cross the shuffle, and
    the row count ``n`` comes from the same summaries as a scalar subquery.
    """
    capacity = math.ceil(1.0 / tolerance)
    key_type = dict(df.dtypes)[key]
    summaries = df.select(key).mapInPandas(
        _misra_gries(key, capacity), f"`{key}` {key_type}, count bigint")
    merged = summaries.groupBy(key).agg(F.sum("count").alias("count"))
    n = merged.where(F.col(key).isNull()).select(F.sum("count")).scalar()
    return (merged.where(F.col(key).isNotNull() & (F.col("count") >= F.lit(support - tolerance) * n))
            .select(key, F.col("count").alias("lines_estimate")))
