"""Stored tables updated in several runs equal the one-shot results."""

import datetime as dt

from pyspark.sql import functions as F

from millrace.plans import incremental, traffic
from millrace.sinks.runs import commit_files, read_part, runs
from millrace.sources.lines import read_landed_lines
from tests.conftest import assert_same_rows, rows_of, sql_rows


def test_incremental_totals_equal_batch_totals(spark, mid_dir):
    assert_same_rows(rows_of(incremental.incremental_traffic_totals(spark, mid_dir)),
                     sql_rows(mid_dir, traffic.TRAFFIC_TOTALS_SQL))


def test_product_catalog_upsert_matches_reference_sql(spark, mid_dir):
    assert_same_rows(rows_of(incremental.product_catalog_upsert(spark, mid_dir)),
                     sql_rows(mid_dir, incremental.PRODUCT_CATALOG_UPSERT_SQL))


def test_product_version_history_matches_reference_sql(spark, odd_dir):
    assert_same_rows(rows_of(incremental.product_version_history(spark, odd_dir)),
                     sql_rows(odd_dir, incremental.PRODUCT_VERSION_HISTORY_SQL))


def test_rerun_without_new_files_changes_nothing(spark, small_dir, scratch):
    lines = read_landed_lines(spark, small_dir, "shop_lines")
    root = f"{scratch}/catalog"
    assert incremental.upsert_product_catalog(spark, root, lines)
    before = rows_of(incremental.stored_product_catalog(spark, root))
    assert not incremental.upsert_product_catalog(spark, root, lines)
    assert len(runs(spark, root)) == 1
    assert rows_of(incremental.stored_product_catalog(spark, root)) == before


def test_uncommitted_run_is_ignored_after_a_crash(spark, small_dir, scratch):
    lines = read_landed_lines(spark, small_dir, "flow_log")
    root = f"{scratch}/totals"
    newest = lines.agg(F.max("landed_at")).first()[0]
    # A run folder without its commit marker, as a job killed mid-write leaves it.
    lines.limit(5).write.parquet(f"{root}/run=000001/totals")
    assert incremental.update_traffic_totals(spark, root, lines, newest)
    assert not incremental.update_traffic_totals(spark, root, lines, newest - dt.timedelta(days=1))
    assert_same_rows(rows_of(incremental.stored_traffic_totals(spark, root)),
                     sql_rows(small_dir, traffic.TRAFFIC_TOTALS_SQL))


def test_an_update_reads_every_line_once(spark, scratch):
    # Made-up lines, counted each time their text is read; some are repeated, invalid or without text.
    read = spark.sparkContext.accumulator(0)

    def counted(line):
        read.add(1)
        return line

    day = dt.datetime(2026, 10, 31)
    rows = [("a.log", 0, day, "13700000001 1 2"), ("a.log", 0, day, "13700000001 1 2"), ("a.log", 16, day, "13700000001 3 4"),
            ("b.log", 0, day, "13700000001 x 4"), ("b.log", 0, day, "13700000001 x 4"), ("b.log", 16, day, None),
            ("c.log", None, day, "13700000002 5 6"), (None, 0, day, "13700000002 7 8"), ("d.log", 0, None, "13700000002 9 9")]
    lines = spark.createDataFrame(rows, "file_name string, byte_offset long, landed_at timestamp_ntz, line string")
    lines = lines.withColumn("line", F.udf(counted, "string").asNondeterministic()("line"))
    assert incremental.update_traffic_totals(spark, scratch, lines, day)
    assert rows_of(incremental.stored_traffic_totals(spark, scratch)) == [("13700000001", 4, 6, 10), ("13700000002", 12, 14, 26)]
    files = read_part(spark, scratch, "files", incremental.FILES_SCHEMA)
    assert rows_of(files.select("file_name")) == [("a.log",), ("b.log",), ("c.log",), (None,)]
    invalid = read_part(spark, scratch, "quarantine", incremental.QUARANTINE_SCHEMA)
    assert rows_of(invalid.select("file_name", "byte_offset", "line")) == [("b.log", 0, "13700000001 x 4"), ("b.log", 16, None)]
    assert read.value == len(rows)


def test_a_look_at_a_longer_run_log_takes_no_more_calls(spark, scratch, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    send, sent = client.send_command, []

    def count(command, *args, **kwargs):
        # Garbage collection sends "m" commands at any time.
        if not command.startswith("m"):
            sent.append(command)
        return send(command, *args, **kwargs)

    calls = []
    for more in (2, 5):
        for _ in range(more):
            commit_files(spark, scratch, lambda path: None, {"kind": "delta"})
        runs(spark, scratch)
        with monkeypatch.context() as patch:
            patch.setattr(client, "send_command", count)
            sent.clear()
            found = runs(spark, scratch)
            calls.append(len(sent))
    assert [r.number for r in found] == list(range(1, 8))
    assert calls[0] == calls[1]
