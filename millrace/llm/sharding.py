"""Deal rows to shards by a consistent-hash ring whose shards have bounded loads.

Every shard stands at ``VIRTUAL_NODES`` places of a ring of ``CELLS`` cells. A
row falls into the cell of its hash and goes clockwise to the next shard; when
that one is full, it goes on to the next that has room. Shards hold equally many
rows, or one more. When a shard is added, most rows keep their place, since
only the ring's overflow shifts.

The ring is settled on row counts per cell, a table of at most ``CELLS`` rows,
however large the input is. Each row then needs only its rank within its cell.
All work on rows is done by built-in functions.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.common import stored

CELLS = 16_384
VIRTUAL_NODES = 64


def ring_nodes(spark: SparkSession, shards: int, virtual_nodes: int, cells: int) -> list[tuple[int, int]]:
    """Cell and shard of every virtual node, in ring order."""
    nodes = (spark.range(shards).select(F.col("id").alias("shard"))
             .withColumn("node", F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))))
             .select(F.pmod(F.xxhash64("shard", "node"), F.lit(cells)).alias("cell"), "shard"))
    return sorted((r.cell, r.shard) for r in nodes.collect())


def runs(counts: list[tuple[int, int]], nodes: list[tuple[int, int]],
         shards: int) -> Iterator[tuple[int, int, int, int, int]]:
    """For each cell, its runs of ranks: cell, first rank, end rank, shard, first slot."""
    total = sum(n for _, n in counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    for cell, count in sorted(counts):
        rank, at = 0, bisect_left(nodes, (cell, -1))
        while rank < count:
            shard = nodes[at % len(nodes)][1]
            taken = min(count - rank, room[shard] - used[shard])
            if taken:
                yield cell, rank, rank + taken, shard, used[shard]
                rank, used[shard] = rank + taken, used[shard] + taken
            at += 1


def balanced_shards(rows: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row; slots count from 0 without gaps.

    ``size`` is the text's bytes and 8 for the id. The ring position depends on
    id and text, so rows with a null or repeated id still spread. A null text
    counts as empty; fewer rows than shards leave some shards empty. Other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spark = rows.sparkSession
    placed = stored(rows.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                                F.crc32(text).alias("text_crc32"))
                    .withColumn("position", F.xxhash64("doc_id", "text_crc32", "size"))
                    .withColumn("cell", F.pmod("position", F.lit(cells))), "ring-positions")
    counts = [(r.cell, r["count"]) for r in placed.groupBy("cell").count().collect()]
    plan = spark.createDataFrame(list(runs(counts, ring_nodes(spark, shards, virtual_nodes, cells), shards)),
                                 "cell long, first long, end long, shard int, first_slot long")
    in_cell = Window.partitionBy("cell").orderBy("position", "doc_id")
    ranked = placed.withColumn("rank", F.row_number().over(in_cell) - 1)
    # The plan has a row per cell and one for every shard that fills up, so it is always small.
    return (ranked.join(F.broadcast(plan), (ranked["cell"] == plan["cell"]) & (F.col("rank") >= F.col("first"))
                        & (F.col("rank") < F.col("end")))
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot")))
