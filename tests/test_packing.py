"""Greedy in-order packing against a plain sequential implementation."""

from __future__ import annotations

import os
import random

from millrace import jobs
from millrace.operators.packing import global_positions, greedy_bins
from millrace.session import cut_lineage


def greedy(sizes: list[int], limit: int) -> list[tuple[int, int]]:
    out, current, fill, position = [], 0, 0, 0
    for i, size in enumerate(sizes):
        if i > 0 and fill + size > limit:
            current, fill, position = current + 1, 0, 0
        out.append((current, position))
        fill += size
        position += 1
    return out


def test_global_positions_count_earlier_rows(spark):
    rows = [(f"k{i:04d}", i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, v long")
    got = {r.key: (r.idx, r.before) for r in
           global_positions(df, ["key"], "v", cut_lineage, partitions=6).collect()}
    before = 0
    for i, (key, v) in enumerate(sorted(rows)):
        assert got[key] == (i, before)
        before += v


def test_greedy_bins_match_sequential_packing(spark):
    rng = random.Random(5)
    # Made-up sizes: mostly small, some empty, a few larger than the limit.
    sizes = [rng.choice([0, 0, 1, 3, 5, 8, 13, 40, 150]) for _ in range(3000)]
    rows = [(f"f{i:05d}", s) for i, s in enumerate(sizes)]
    df = spark.createDataFrame(rows, "path string, bytes long")
    got = {r.path: (r.bin, r.position) for r in
           greedy_bins(df, ["path"], "bytes", 100, cut_lineage, partitions=7).collect()}
    expected = greedy(sizes, 100)
    assert [got[f"f{i:05d}"] for i in range(len(sizes))] == expected


def test_sized_archives_read_back(spark, scratch):
    os.makedirs(f"{scratch}/in")
    contents = {f"{i:02d}.txt": bytes([65 + i]) * (i * 3) for i in range(12)}
    for name, data in contents.items():
        with open(f"{scratch}/in/{name}", "wb") as f:
            f.write(data)
    layout = jobs.compact_to_sized_archives_job(spark, f"{scratch}/in", f"{scratch}/out", limit=40)
    back = spark.read.parquet(f"{scratch}/out").collect()
    assert {os.path.basename(r.path): bytes(r.content) for r in back} == contents
    archive_of = {os.path.basename(r.path): r.archive for r in layout.collect()}
    assert {os.path.basename(r.path): r.archive for r in back} == archive_of
    assert max(archive_of.values()) > 0


def test_numbering_within_a_hot_group(spark):
    from pyspark.sql import functions as F
    from millrace.operators.packing import number_within_groups
    # Made-up lines: one order holds a third of them; amounts include NaN and Infinity.
    rng = random.Random(11)
    values = [float("nan"), float("inf"), -1.5, 0.0, 2.5, 10.0, 10.0]
    rows = [("HOT" if i % 3 == 0 else f"o{i % 50}", f"p{rng.randrange(5)}", rng.choice(values), i)
            for i in range(1500)]
    df = spark.createDataFrame(rows, "order_id string, product_id string, amount double, n long")
    numbered = number_within_groups(df, "order_id", [F.col("amount").desc(), F.col("product_id"), F.col("n")],
                                    cut_lineage, partitions=6).collect()
    assert [(r.order_id, r.position) for r in numbered] == sorted((r.order_id, r.position) for r in numbered)
    got = {r.n: r.position for r in numbered}

    def key(row):
        amount = row[2]
        rank = (0, 0.0) if amount != amount else (1, -amount)
        return (rank, row[1], row[3])
    expected = {}
    for order in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == order), key=key)
        for position, row in enumerate(members, start=1):
            expected[row[3]] = position
    assert got == expected
