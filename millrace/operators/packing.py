"""Sequential (greedy, in-order) packing of items into bounded bins, distributed.

Greedy packing in a fixed order looks inherently sequential: an item joins
the current bin if the bin is empty or the item still fits, else it opens the
next bin. It is computed here without ever holding the sequence in one task:

1. every item gets its global position ``i`` and the bytes before it ``S_i``
   (range partitioning, per-partition running sums, and per-partition offsets
   from one row per partition);
2. ``next(i)`` - the first item that would overflow a bin opened at ``i`` - is
   the rank of ``S_i + limit`` among the items' end offsets, found by one more
   global sort;
3. bins opened by the greedy walk are the chain 0, next(0), next(next(0)),
   ...; within each contiguous chunk a backward sweep gives every item its
   first chain node past the chunk (its exit);
4. pointer doubling over the exits (a graph with a few nodes per chunk) finds
   the exits reachable from item 0: the chain's entry into each chunk;
5. each chunk walks the chain from its entry, marking bin starts; a prefix
   count of starts numbers the bins, and an item's position is its distance
   from the last start at or before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _running_sums(value: str):
    """Per partition: position and running sum of ``value`` before each row.

    Works on Arrow record batches so the other columns pass through exactly
    (a pandas round trip would turn NaN doubles into nulls).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        chunk = TaskContext.get().partitionId()
        position, carry = 0, 0
        for batch in batches:
            n = batch.num_rows
            values = batch.column(value).to_numpy(zero_copy_only=False).astype("int64")
            sums = np.cumsum(values)
            extra = [
                pa.array(np.full(n, chunk, dtype="int64")),
                pa.array(np.arange(position, position + n, dtype="int64")),
                pa.array(carry + sums - values),
            ]
            position += n
            carry += int(sums[-1]) if n else 0
            yield pa.RecordBatch.from_arrays(
                batch.columns + extra, names=batch.schema.names + ["_chunk", "_pos", "_before"])
    return run


def global_positions(df: DataFrame, order_by: list, value: str,
                     materialize: Callable[[DataFrame], DataFrame],
                     partitions: int | None = None) -> DataFrame:
    """Add ``idx`` (0-based position in ``order_by`` order) and ``before``
    (sum of ``value`` over all earlier rows) to ``df``.

    ``order_by`` holds column names or sort expressions and must be a total
    order. Range partitioning splits even one huge key group over many
    partitions; each partition computes its local running sum, and one row per
    partition gives the partition offsets, broadcast back (its size is the
    partition count).
    """
    parts = (df.repartitionByRange(partitions, *order_by) if partitions
             else df.repartitionByRange(*order_by)).sortWithinPartitions(*order_by)
    schema = T.StructType(parts.schema.fields + [
        T.StructField("_chunk", T.LongType()), T.StructField("_pos", T.LongType()),
        T.StructField("_before", T.LongType())])
    local = materialize(parts.mapInArrow(_running_sums(value), schema))
    totals = local.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_v"))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_chunk",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base_idx"),
        F.coalesce(F.sum("_v").over(earlier), F.lit(0)).alias("_base_before"))
    out = local.join(F.broadcast(offsets), "_chunk")
    return out.select(
        *df.columns,
        (F.col("_base_idx") + F.col("_pos")).alias("idx"),
        (F.col("_base_before") + F.col("_before")).alias("before"))


def _numbers_within_runs(group: str):
    """Per partition, sorted by ``group``: each row's number among the rows of its group there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        chunk = TaskContext.get().partitionId()
        last, seen = None, 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            values = batch.column(group)
            codes = values.dictionary_encode("encode").indices.to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(codes, prepend=-1))
            number = np.arange(1, n + 1) - np.repeat(starts, np.diff(starts, append=n))
            if seen and values[0].as_py() == last:
                number[:starts[1] if len(starts) > 1 else n] += seen
            last, seen = values[-1].as_py(), int(number[-1])
            yield pa.RecordBatch.from_arrays(
                batch.columns + [pa.array(np.full(n, chunk, dtype="int64")), pa.array(number)],
                names=batch.schema.names + ["_chunk", "_number"])
    return run


def number_within_groups(df: DataFrame, group: str, order_by: list,
                         materialize: Callable[[DataFrame], DataFrame], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each ``group`` in ``order_by`` order.

    Rows are range-partitioned and sorted by (group, order), and numbered within
    each partition. Only a partition's first group can begin in an earlier one;
    its numbers go up by the rows it has there, which one row per partition
    tells. No task holds a whole large group. ``order_by`` must break every tie
    within a group. The result is sorted by group and number.
    """
    order = [F.col(group).asc(), *order_by]
    parts = (df.repartitionByRange(partitions, *order) if partitions
             else df.repartitionByRange(*order)).sortWithinPartitions(*order)
    schema = T.StructType(parts.schema.fields + [
        T.StructField("_chunk", T.LongType()), T.StructField("_number", T.LongType())])
    local = materialize(parts.mapInArrow(_numbers_within_runs(group), schema))
    ends = (local.groupBy("_chunk").agg(F.max(F.struct(F.col(group).alias("_group"), "_number")).alias("_end"))
            .select("_chunk", "_end.*"))
    so_far = Window.partitionBy("_group").orderBy("_chunk")
    earlier = ends.select(F.lead("_chunk").over(Window.orderBy("_chunk")).alias("_next"), "_group",
                          F.sum("_number").over(so_far).alias("_earlier"))
    continued = (local["_chunk"] == earlier["_next"]) & local[group].eqNullSafe(earlier["_group"])
    return local.join(F.broadcast(earlier), continued, "left").select(
        *[local[c] for c in df.columns], (local["_number"] + F.coalesce("_earlier", F.lit(0))).cast("int").alias(name))


def _exit_finder():
    """Per contiguous chunk: each item's first chain node past the chunk.

    Built inside a factory so the function travels to Python workers by value
    and needs nothing imported there but numpy and pandas.
    """
    def exits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        frames = list(batches)
        if not frames:
            return
        chunk = pd.concat(frames, ignore_index=True).sort_values("idx", ignore_index=True)
        idx = chunk["idx"].to_numpy(dtype="int64")
        nxt = chunk["nxt"].to_numpy(dtype="int64")
        first, end = int(idx[0]), int(idx[-1]) + 1
        exit_node = np.empty(len(idx), dtype="int64")
        for k in range(len(idx) - 1, -1, -1):
            target = nxt[k]
            exit_node[k] = target if target >= end else exit_node[target - first]
        chunk["exit_node"] = exit_node
        chunk["chunk"] = np.int64(TaskContext.get().partitionId())
        yield chunk[["chunk", "idx", "nxt", "exit_node"]]
    return exits


def _start_marker():
    """Walk the chain from each chunk's entry (if any) and number items locally."""
    def mark(chunk: pd.DataFrame) -> pd.DataFrame:
        idx = chunk["idx"].to_numpy(dtype="int64")
        nxt = chunk["nxt"].to_numpy(dtype="int64")
        first, end = int(idx[0]), int(idx[-1]) + 1
        starts = np.zeros(len(idx), dtype="int64")
        entries = idx[chunk["entry"].to_numpy(dtype=bool)]
        if len(entries):
            k = int(entries[0])
            while k < end:
                starts[k - first] = 1
                k = int(nxt[k - first])
        chunk["starts_so_far"] = np.cumsum(starts)
        last = np.where(starts == 1, idx, -1)
        chunk["last_start"] = np.maximum.accumulate(last)
        return chunk[["chunk", "idx", "starts_so_far", "last_start"]]

    def mark_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        for _, chunk in rows.groupby("chunk", sort=False):
            yield mark(chunk.sort_values("idx", ignore_index=True))
    return mark_starts


def greedy_bins(items: DataFrame, order_by: list[str], size: str, limit: int,
                materialize: Callable[[DataFrame], DataFrame],
                partitions: int | None = None) -> DataFrame:
    """Greedy in-order packing of ``items`` into bins of at most ``limit`` ``size``.

    An item joins the current bin if the bin is empty or its size still fits,
    otherwise it opens the next bin. Returns ``items`` with ``bin`` (from 0)
    and ``position`` (from 0 within the bin).
    """
    placed = materialize(global_positions(items, order_by, size, materialize, partitions))
    total = placed.count()
    if total == 0:
        return placed.select(*items.columns, F.lit(0).alias("bin"), F.lit(0).alias("position"))
    # next(i) = max(i + 1, number of items whose end offset is <= before_i + limit).
    ends = placed.select((F.col("before") + F.col(size)).alias("v"), F.lit(0).alias("kind"),
                         F.lit(None).cast("long").alias("node"), F.lit(1).cast("long").alias("marker"))
    reach = placed.select((F.col("before") + F.lit(limit)).alias("v"), F.lit(1).alias("kind"),
                          F.col("idx").alias("node"), F.lit(0).cast("long").alias("marker"))
    ranked = global_positions(ends.unionByName(reach), ["v", "kind", "node"], "marker",
                              materialize, partitions)
    nxt = ranked.where(F.col("kind") == 1).select(
        F.col("node").alias("idx"), F.greatest(F.col("node") + 1, F.col("before")).alias("nxt"))
    chained = (nxt.repartitionByRange(partitions, "idx") if partitions
               else nxt.repartitionByRange("idx")).sortWithinPartitions("idx")
    chunks = materialize(chained.mapInPandas(
        _exit_finder(), "chunk long, idx long, nxt long, exit_node long"))
    # The chain's first node in each chunk it visits: nodes reachable from item 0
    # over chunk exits, found by pointer doubling on that small graph.
    heads = (chunks.select(F.col("exit_node").alias("idx")).where(F.col("idx") < total)
             .unionByName(chunks.where(F.col("idx") == 0).select("idx")).distinct())
    jump = materialize(chunks.join(heads, "idx").select("idx", F.col("exit_node").alias("to")))
    reached = materialize(jump.where(F.col("idx") == 0).select("idx"))
    while True:
        found = reached.join(jump, "idx").where(F.col("to") < total).select(F.col("to").alias("idx"))
        grown = materialize(reached.unionByName(found).distinct())
        ahead = jump.select(F.col("idx").alias("to"), F.col("to").alias("to2"))
        squared = jump.join(ahead, "to", "left").select("idx", F.coalesce("to2", "to").alias("to"))
        done = jump.where(F.col("to") < total).limit(1).count() == 0
        jump, reached = materialize(squared), grown
        if done:
            break
    # The chain only moves forward, so it enters each chunk at most once:
    # ``reached`` holds at most one node per chunk, bounded by the partition count.
    flagged = chunks.join(F.broadcast(reached.withColumn("entry", F.lit(True))), "idx", "left")
    flagged = flagged.select("chunk", "idx", "nxt", F.coalesce("entry", F.lit(False)).alias("entry"))
    # The broadcast join keeps the stored chunk partitioning, so each chunk is
    # walked whole inside one task.
    marked = materialize(flagged.mapInPandas(
        _start_marker(), "chunk long, idx long, starts_so_far long, last_start long"))
    per_chunk = marked.groupBy("chunk").agg(F.max("starts_so_far").alias("_s"),
                                            F.max("last_start").alias("_last"))
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        "chunk", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_starts_before"),
        F.coalesce(F.max("_last").over(earlier), F.lit(-1)).alias("_last_before"))
    binned = marked.join(F.broadcast(offsets), "chunk").select(
        "idx",
        (F.col("_starts_before") + F.col("starts_so_far") - 1).cast("int").alias("bin"),
        (F.col("idx") - F.greatest("last_start", "_last_before")).cast("int").alias("position"))
    return placed.join(binned, "idx").select(*items.columns, "bin", "position")
