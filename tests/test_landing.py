"""Landed files loaded over several runs equal the one-shot loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.plans import landing
from millrace.sinks.runs import runs
from tests.conftest import assert_same_rows, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ledger_matches_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of(landing.ingest_landed_files(spark, base)), sql_rows(base, landing.INGEST_LANDED_FILES_SQL))


def test_a_file_over_two_months_is_one_file(spark, scratch):
    # Made-up lines: one file lands partly in October and partly in November.
    times = [dt.datetime(2026, 10, 31, 23), dt.datetime(2026, 11, 1, 1), dt.datetime(2026, 11, 2)]
    rows = [("a.log", 0, times[0], "13700000001 1 2"), ("a.log", 16, times[1], "13700000001 3 4"), ("b.log", 0, times[2], "13700000001 5 6")]
    lines = spark.createDataFrame(rows, "file_name string, byte_offset long, landed_at timestamp_ntz, line string")
    for cutoff in (dt.datetime(2026, 10, 31, 23, 59), dt.datetime(2026, 11, 30)):
        landing.ingest_files(spark, scratch, {"flow_log": lines}, cutoff)
    ledger = [(r.file_name, r.landed_at, r.lines, r.loaded_lines) for r in landing.file_ledger(spark, scratch).orderBy("file_name").collect()]
    assert ledger == [("a.log", times[0], 2, 2), ("b.log", times[2], 1, 1)]
    assert sorted(r.up_flow for r in landing.loaded_rows(spark, scratch, "flow_log").collect()) == [1, 3, 5]


def test_a_run_reads_every_line_once(spark, scratch):
    # Made-up lines, counted each time their text is read.
    read = spark.sparkContext.accumulator(0)

    def counted(line):
        read.add(1)
        return line

    rows = [("a.log", 16 * i, dt.datetime(2026, 10, 31), f"13700000001 1 {i}") for i in range(20)]
    lines = spark.createDataFrame(rows, "file_name string, byte_offset long, landed_at timestamp_ntz, line string")
    lines = lines.withColumn("line", F.udf(counted, "string").asNondeterministic()("line"))
    assert landing.ingest_files(spark, scratch, {"flow_log": lines}, dt.datetime(2026, 11, 1))
    assert landing.loaded_rows(spark, scratch, "flow_log").count() == 20
    assert read.value == 20


def test_odd_lines_of_new_files(spark, scratch):
    # Made-up lines: without text or file name, repeated, in a copy, and late for a file that is known.
    first, later = dt.datetime(2026, 10, 31), dt.datetime(2026, 11, 2)
    good = "13700000001 1 2"
    rows = [("a.log", 0, first, good), ("a.log", 0, first, good), ("a.log", 16, first, None), ("a.log", 16, first, None), ("a.log", 17, later, good),
            (None, 0, first, good), ("b.log", 0, later, good), ("c.log", 0, first, good), ("d.log", None, later, "13700000001 x 2"), ("e.log", 0, None, good)]
    lines = spark.createDataFrame(rows, "file_name string, byte_offset long, landed_at timestamp_ntz, line string")
    for cutoff in (dt.datetime(2026, 11, 1), dt.datetime(2026, 11, 30)):
        landing.ingest_files(spark, scratch, {"flow_log": lines, "access_log": lines.limit(0)}, cutoff)
    ledger = {r.file_name: (r.status, r.original_file, r.lines, r.loaded_lines, r.quarantined_lines)
              for r in landing.file_ledger(spark, scratch).collect()}
    assert ledger == {"a.log": ("loaded", None, 3, 2, 1), "b.log": ("copy", "c.log", 1, 0, 0), "c.log": ("loaded", None, 1, 1, 0),
                      "d.log": ("loaded", None, 1, 0, 1)}
    invalid = rows_of(landing.quarantined_rows(spark, scratch).select("file_name", "byte_offset", "line"))
    assert invalid == [("a.log", 16, None), ("d.log", None, "13700000001 x 2")]
    assert rows_of(landing.loaded_rows(spark, scratch, "flow_log").select("file_name", "byte_offset")) == [("a.log", 0), ("a.log", 17), ("c.log", 0)]
