"""Edge cases of text input, parsing rules and key hashing."""

from __future__ import annotations

import bz2
import gzip
import os

from pyspark.sql import functions as F
from millrace.functions.text import base_name
from millrace.sources.lines import read_text_lines
from millrace.sources.rules import parse_flow, parse_shop
from millrace.sources.tables import read_tab_table


def test_raw_text_line_endings_and_compression(spark, scratch):
    with open(f"{scratch}/crlf.log", "wb") as f:
        f.write("\ufeff13700000001 1 2\r\n13700000001 3 4\r\n".encode("utf-8"))
    with open(f"{scratch}/cr.log", "wb") as f:
        f.write(b"13800000002 5 6\r13800000002 7 8")
    with gzip.open(f"{scratch}/packed.log.gz", "wb") as f:
        f.write(b"13300000003 1 1\n13300000003 2 2\n")
    lines = read_text_lines(spark, scratch)
    parsed = parse_flow(lines).where(F.col("reason").isNull())
    totals = {r.phone: (r.u, r.d) for r in parsed.groupBy("phone").agg(
        F.sum("up_flow").alias("u"), F.sum("down_flow").alias("d")).collect()}
    assert totals == {"13700000001": (4, 6), "13800000002": (12, 14), "13300000003": (3, 3)}
    names = {r.file_name for r in lines.select("file_name").distinct().collect()}
    assert names == {"crlf.log", "cr.log", "packed.log.gz"}
    places = {(r.file_name, r.byte_offset) for r in lines.collect()}
    assert places == {("crlf.log", 0), ("crlf.log", 20), ("cr.log", 0), ("cr.log", 16),
                      ("packed.log.gz", 0), ("packed.log.gz", 16)}


def test_offsets_in_compressed_files(spark, scratch):
    # Made-up logs: 64 bytes of text in a 66-byte file, and marked text under a name with a space.
    with gzip.GzipFile(f"{scratch}/short.log.gz", "wb", mtime=0) as f:
        f.write(b"13300000003 1 1\n13300000004 2 2\n13300000005 3 3\n13300000006 4 4\n")
    with gzip.open(f"{scratch}/a b.log.gz", "wb") as f:
        f.write("\ufeff13300000003 1 1\n13300000004 2 2\n".encode())
    with bz2.open(f"{scratch}/c.log.bz2", "wb") as f:
        f.write("\ufeffone\ntwo".encode())
    places = sorted((r.file_name, r.byte_offset) for r in read_text_lines(spark, scratch).collect())
    assert places == [("a b.log.gz", 0), ("a b.log.gz", 19), ("c.log.bz2", 0), ("c.log.bz2", 7),
                      *[("short.log.gz", i) for i in (0, 16, 32, 48)]]


def test_file_names_are_decoded_once_for_each_split(spark, scratch):
    with open(f"{scratch}/a b.log", "w", encoding="utf-8") as f:
        f.write("one\ntwo\n")
    lines = read_text_lines(spark, scratch).withColumn("name", base_name(F.col("path")))
    found = lines.join(spark.createDataFrame([("a b.log", 1)], "name string, n int"), "name")
    assert sorted(r.line for r in found.collect()) == ["one", "two"]
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    decoding = [step.lstrip(" :+-") for step in plan if "UrlCodec" in step]
    assert len(decoding) == 1 and decoding[0].startswith("Aggregate [uri")


def test_adjacent_tabs_make_an_empty_field(spark, scratch):
    os.makedirs(f"{scratch}/shop")
    with open(f"{scratch}/shop/catalog.txt", "w", encoding="utf-8") as f:
        f.write("K1\t\t10\t4.5\nK2\tcup\t20\t3\t\t\n")
    rows = read_tab_table(spark, f"{scratch}/shop",
                          "product_id string, product_name string, category_id int, price float").collect()
    assert sorted((r.product_id, r.product_name, r.category_id) for r in rows) == [
        ("K1", "", 10), ("K2", "cup", 20)]


def test_strict_numbers_and_sides(spark):
    # Made-up lines covering the number rules and the file-name split.
    rows = [("order_1.txt", 0, "1\t20240101\tK1\t２"), ("order_1.txt", 10, " 2\t20240101\tK1\t1 "),
            ("Order.txt", 0, "K1\tname\t1\t1.5"), ("Order.txt", 10, "K2\tname\t1\t1e3"),
            ("order_1.txt", 20, "3\t20240101\tK1\t2147483648")]
    lines = spark.createDataFrame(rows, "file_name string, byte_offset long, line string").withColumn(
        "landed_at", F.lit(None).cast("timestamp_ntz"))
    got = {(r.file_name, r.byte_offset): (r.side, r.reason) for r in parse_shop(lines).collect()}
    assert got[("order_1.txt", 0)] == ("sale", "quantity is not a 32-bit integer")
    assert got[("order_1.txt", 10)] == ("sale", None)
    assert got[("Order.txt", 0)] == ("product", None)
    assert got[("Order.txt", 10)] == ("product", None)
    assert got[("order_1.txt", 20)] == ("sale", "quantity is not a 32-bit integer")
