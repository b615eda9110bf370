"""Small inputs with expected rows written by hand."""

import datetime as dt
import os

from pyspark.sql import functions as F

from millrace.functions.text import parent_directory
from millrace.operators.graph import connected_components
from millrace.plans import incremental, shop
from millrace.session import cut_lineage
from millrace.sources.files import read_whole_files
from millrace.sources.lines import read_text_lines

LINES = "file_name string, byte_offset bigint, landed_at timestamp_ntz, line string"


def day(n):
    return dt.datetime(2026, 10, n)


def test_file_names_keep_plus_and_percent_signs(spark, scratch):
    names = ["a+b.txt", "50%25.txt", "ü ber.txt"]
    for name in names:
        with open(os.path.join(scratch, name), "w") as f:
            f.write("x\n")
    assert sorted(os.path.basename(r.path) for r in read_whole_files(spark, scratch).collect()) == sorted(names)
    assert sorted(r.file_name for r in read_text_lines(spark, scratch).collect()) == sorted(names)


def test_text_lines_have_their_place_in_the_file(spark, scratch):
    # Invented log text with every kind of line end; splits of 16 bytes cut through lines.
    files = {"plain.log": b"one\ntwo two two two two\n\nthree and more text than one split\nlast",
             "mixed.log": b"\xef\xbb\xbfa b\r\nc\rd\r\r\n\xff\xfe bad bytes\r\n\n", "end.log": b"x\r", "none.log": b""}
    for name, content in files.items():
        os.makedirs(os.path.join(scratch, name[0]))
        with open(os.path.join(scratch, name[0], name), "wb") as f:
            f.write(content)
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16")
    try:
        rows = read_text_lines(spark, scratch, recursive=True, keep_mark=True).select(
            "file_name", "byte_offset", F.col("line").cast("binary")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    expected = []
    for name, content in files.items():
        place = 0
        for line in content.splitlines(keepends=True):
            expected.append((name, place, line.rstrip(b"\r\n")))
            place += len(line)
    assert sorted((r[0], r[1], bytes(r[2])) for r in rows) == sorted(expected)


def test_folder_names_may_hold_line_breaks(spark):
    assert spark.createDataFrame([("/a\nb/c.txt",)], "p string").select(parent_directory(F.col("p"))).first()[0] == "/a\nb"


def test_a_late_file_can_start_a_version_between_equal_lines(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "COMPACT_AFTER", 0)
    files = [("p1.txt", day(1), "SP000001\tcup\t10\t2.5"), ("p3.txt", day(3), "SP000001\tcup\t10\t2.5"),
             ("p2.txt", day(2), "SP000001\tmug\t10\t2.5")]
    for name, landed, line in files:
        incremental.merge_product_history(spark, scratch, spark.createDataFrame([(name, 0, landed, line)], LINES))
    got = incremental.stored_product_history(spark, scratch).orderBy("version").collect()
    assert [(r.version, r.product_name) for r in got] == [(1, "cup"), (2, "mug"), (3, "cup")]


def test_long_paths_are_one_component(spark):
    edges = spark.range(200).selectExpr("id AS src", "id + 1 AS dst")
    labels = connected_components(spark.range(201).toDF("node"), edges, cut_lineage)
    assert [r.label for r in labels.select("label").distinct().collect()] == [0]


def shop_folder(spark, scratch, rows):
    spark.createDataFrame(rows, LINES).write.parquet(f"{scratch}/shop_lines.parquet")
    return scratch


def test_no_products_give_no_predicted_categories(spark, scratch):
    assert shop.category_from_product_name(spark, shop_folder(spark, scratch, [("p.txt", 0, day(1), "bad")])).count() == 0
