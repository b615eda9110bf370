"""The searchable traffic log: its blocks, what searches read, and reruns."""

from __future__ import annotations

import glob
import math
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from millrace.plans import feeds, layout
from tests.conftest import rows_of


def blocks_read(ranges: list[tuple], values: Counter) -> float:
    """How many blocks a search for one value reads on average."""
    return sum(low <= v <= high for v in values for low, high in ranges) / len(values)


def test_blocks_are_row_groups_with_phone_filters(spark, mid_dir, scratch):
    path = f"{scratch}/flow"
    layout.write_searchable(feeds.flow(spark, mid_dir), path)
    # A rerun replaces the whole table, here with fewer lines.
    flow = feeds.flow(spark, mid_dir).where(F.col("down_flow") % 3 > 0)
    layout.write_searchable(flow, path, 500)
    groups, blocks = 0, set()
    for name in glob.glob(f"{path}/slab=*/*.parquet"):
        file = pq.ParquetFile(name)
        for i in range(file.num_row_groups):
            own = set(file.read_row_group(i, ["block"]).column("block").to_pylist())
            assert len(own) == 1 and file.metadata.row_group(i).num_rows <= 500
            groups, blocks = groups + 1, blocks | own
    assert groups == len(blocks) > 1
    phone = flow.groupBy("phone").count().orderBy("count", "phone").first().phone
    found = spark.read.parquet(path).where(F.col("phone") == phone).drop("slab", "block", "day")
    assert rows_of(found) == rows_of(flow.where(F.col("phone") == phone).select(*found.columns))
    assert layout.gridded(flow.where("false").withColumn("day", layout.line_day()), "day", "phone", ["file_name"], 10).count() == 0
