"""Store the traffic log so that a search by phone and a search by day both read little of it."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.time import day_of
from millrace.operators.packing import global_positions
from millrace.plans import feeds
from millrace.session import cut_lineage, scratch_path
from millrace.sources.rules import FLOW_COLUMNS, LINE_KEY

# Lines of a block in the small tables of a query; a large table wants 100,000 or more.
BLOCK_LINES = 2000


def line_day() -> Column:
    """The day of the event, or of landing if the line has no event time."""
    return day_of(F.coalesce("event_time", "landed_at"))


def gridded(rows: DataFrame, across: str, along: str, ties: list[str], block_rows: int) -> DataFrame:
    """Deal ``rows`` to blocks of at most ``block_rows`` that are narrow in both columns.

    Rows in order of ``across`` are cut into slabs, about as many as a slab has
    blocks; each slab is then cut in order of ``along``. So one value of either
    column lies in about the square root of all blocks. ``ties`` make the orders
    total. Adds ``slab, place`` and ``block``, which counts from 0 without gaps.
    Both orders are range sorts, so no value needs to fit in one task.
    """
    placed = global_positions(rows.withColumn("one", F.lit(1).cast("long")), [across, along, *ties], "one", cut_lineage)
    total = placed.count()
    slabs = max(1, math.ceil(math.sqrt(total / block_rows)))
    slab = F.expr(f"idx * {slabs} div {max(total, 1)}")
    in_slabs = placed.withColumn("slab", slab).drop("idx", "before")
    sorted_slabs = cut_lineage(global_positions(in_slabs, ["slab", along, across, *ties], "one", cut_lineage))
    sizes = sorted_slabs.groupBy("slab").agg(F.min("idx").alias("first"), F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
    # One row per slab, the square root of the number of blocks.
    earlier = Window.orderBy("slab").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("slab", "first", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)).alias("blocks_before"))
    place = F.col("idx") - F.col("first")
    return sorted_slabs.join(F.broadcast(starts), "slab").select(
        *rows.columns, F.col("slab").cast("int").alias("slab"), place.alias("place"),
        (F.col("blocks_before") + F.floor(place / block_rows)).cast("int").alias("block"))


def write_searchable(flow: DataFrame, path: str, block_lines: int = BLOCK_LINES) -> None:
    """Store valid traffic lines at ``path`` for searches by ``phone`` and by ``day``; replaces the whole table.

    A block is a Parquet row group. Its smallest and largest phone and day, and a
    membership filter of its phones, let Spark skip it without reading a line.
    """
    rows = gridded(flow.withColumn("day", line_day()), "day", "phone", LINE_KEY, block_lines)
    (rows.repartition("slab").sortWithinPartitions("slab", "place").drop("place").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").option("parquet.block.row.count.limit", block_lines)
     .option("parquet.bloom.filter.enabled#phone", "true").option("parquet.bloom.filter.expected.ndv#phone", block_lines)
     .partitionBy("slab").parquet(path))


def searchable_flow_log(spark: SparkSession, base: str) -> DataFrame:
    """Write the traffic log as a searchable table, and read its lines back with their blocks."""
    path = scratch_path(spark, "searchable-flow-log")
    write_searchable(feeds.flow(spark, base), path)
    return spark.read.parquet(path).select(*FLOW_COLUMNS, "block")
