"""Lookup (dimension) joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def greatest_per_key(df: DataFrame, key: str, value_columns: Sequence[str]) -> DataFrame:
    """One row per key: the greatest ``struct(value_columns)`` in field order.

    Deterministic whatever the arrival order; ``max`` aggregates partially, so
    a key listed many times still crosses the shuffle once per map task.
    """
    best = F.max(F.struct(*value_columns)).alias("_best")
    return (df.groupBy(key).agg(best)
            .select(key, *[F.col(f"_best.{c}").alias(c) for c in value_columns]))


def lookup_join(facts: DataFrame, dimension: DataFrame, on: str,
                defaults: Mapping[str, object] | None = None,
                value_columns: Sequence[str] | None = None) -> DataFrame:
    """Left outer, many-to-one join of ``facts`` with ``dimension`` on ``on``.

    The dimension is first reduced to one row per key (the greatest value
    tuple), so duplicate dimension rows never multiply facts and the fact row
    count is preserved. Unmatched facts get ``defaults`` (cast to each column's
    type) and facts' own columns are never changed.

    No broadcast is forced: the reduced dimension is a shuffle output, so
    adaptive execution measures its real size and switches to a broadcast join
    only when that measured size is below the broadcast threshold; otherwise the
    sort-merge join runs with skewed fact partitions split.
    """
    cols = list(value_columns) if value_columns else [c for c in dimension.columns if c != on]
    dim = greatest_per_key(dimension.select(on, *cols), on, cols)
    out = facts.join(dim, on, "left")
    if defaults:
        types = dict(dim.dtypes)
        for name, value in defaults.items():
            out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(types[name])))
    return out.select(*facts.columns, *cols)
