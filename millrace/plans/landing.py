"""Bring landed files of all four feeds into typed tables, each file once.

A run takes the files that landed after the last run's cutoff and up to its
own. One commit holds what it adds: typed rows for every feed, invalid lines,
and a ledger row for every file. A run that stops before its commit leaves
nothing behind, so the next one starts where the last commit ended. Files that
repeat an earlier file are in the ledger but not loaded.
"""

from __future__ import annotations

import datetime as dt
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.ingest import FILE_LINE_COUNTS_SQL, REDELIVERED_FILES_SQL, file_contents, line_counts, quarantine
from millrace.plans.incremental import month_end_cutoffs
from millrace.session import computed_once, cut_lineage, scratch_path
from millrace.sinks.runs import commit_run, read_part, runs
from millrace.sources.lines import LINE_TABLES, read_landed_lines
from millrace.sources.rules import (
    ACCESS_COLUMNS,
    AMOUNT_COLUMNS,
    FLOW_COLUMNS,
    LINE_KEY,
    PARSERS,
    SHOP_COLUMNS,
    valid_rows,
)

TYPED_COLUMNS = {"flow_log": FLOW_COLUMNS, "access_log": ACCESS_COLUMNS, "amount_lines": AMOUNT_COLUMNS,
                 "shop_lines": SHOP_COLUMNS}
# ``lines``, ``s1`` and ``s2`` tell files with the same content.
CONTENT = ["source", "lines", "s1", "s2"]
LEDGER_SCHEMA = ("source string, file_name string, landed_at timestamp_ntz, lines bigint, s1 decimal(30,0), "
                 "s2 decimal(30,0), invalid_lines bigint, original_file string")
QUARANTINE_SCHEMA = "source string, file_name string, byte_offset bigint, line string, reason string"


def _typed(parsed: DataFrame, source: str) -> DataFrame:
    return valid_rows(parsed, TYPED_COLUMNS[source])


def _landed_after(lines: DataFrame, previous: str) -> DataFrame:
    return lines.where(F.col("landed_at") > F.lit(previous).cast("timestamp_ntz")) if previous else lines


def _new_files(lines: DataFrame, source: str, known: DataFrame, previous: str, limit: str) -> DataFrame:
    """The files whose first line landed after ``previous`` and up to ``limit``, with the time of that line.

    Later lines of a file that an earlier run handled don't make it a new one.
    """
    unknown = _landed_after(lines, previous).where(F.col("landed_at") <= F.lit(limit).cast("timestamp_ntz"))
    if previous:
        unknown = unknown.join(known.where(F.col("source") == source), "file_name", "left_anti")
    return unknown.groupBy("file_name").agg(F.min("landed_at").alias("landed_at")).select(
        F.lit(source).alias("source"), "file_name", "landed_at")


def _new_lines(lines: DataFrame, source: str, files: DataFrame, previous: str) -> DataFrame:
    """All lines of the new ``files``, parsed.

    They are dealt out by their place in the files, by which every later step
    removes repeated rows, so none of these steps moves the lines again.
    """
    names = files.where(F.col("source") == source).select("file_name")
    return PARSERS[source](_landed_after(lines, previous).join(names, "file_name", "left_semi").repartition(*LINE_KEY))


def _landed_files(feeds: dict[str, DataFrame], files: DataFrame) -> DataFrame:
    """Every one of the new ``files`` with its landing time, line counts and content sums."""
    parts = []
    for source, parsed in feeds.items():
        # A file lands as a whole with its first line.
        parsed = parsed.withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
        parts.append(file_contents(parsed.withColumn("source", F.lit(source)), ("source",)).drop("landed_at").join(
            line_counts(parsed, source).select("file_name", "invalid_lines"), "file_name"))
    return reduce(DataFrame.unionByName, parts).join(files, ["source", "file_name"])


def _ledger(fresh: DataFrame, known: DataFrame) -> DataFrame:
    """Ledger rows of ``fresh`` files; a copy names the first file with its content, here or in ``known``."""
    first = F.min(F.struct("landed_at", "file_name"))
    originals = fresh.select(*CONTENT, "landed_at", "file_name").unionByName(
        known.select(*CONTENT, "landed_at", "file_name")).groupBy(*CONTENT).agg(first.alias("first"))
    original = F.col("first.file_name")
    return fresh.join(originals, CONTENT).select(
        "source", "file_name", "landed_at", "lines", F.col("s1").cast("decimal(30,0)").alias("s1"),
        F.col("s2").cast("decimal(30,0)").alias("s2"), "invalid_lines",
        F.when(original != F.col("file_name"), original).alias("original_file"))


def ingest_files(spark: SparkSession, root: str, feeds: dict[str, DataFrame], cutoff: dt.datetime) -> bool:
    """Load the files of ``feeds`` that landed since the last run and up to ``cutoff``.

    ``feeds`` has the landed lines by feed name. Returns False, changing
    nothing, when ``cutoff`` is not after the last run's.
    """
    previous = max((run.meta["cutoff"] for run in runs(spark, root)), default="")
    limit = cutoff.isoformat(sep=" ", timespec="microseconds")
    if limit <= previous:
        return False
    known = read_part(spark, root, "ledger", LEDGER_SCHEMA)
    files = cut_lineage(reduce(DataFrame.unionByName, [
        _new_files(lines, source, known, previous, limit) for source, lines in feeds.items()]))
    with ExitStack() as held:
        feeds = {source: held.enter_context(computed_once(_new_lines(lines, source, files, previous)))
                 for source, lines in feeds.items()}
        fresh = cut_lineage(_landed_files(feeds, files))
        ledger = cut_lineage(_ledger(fresh, known))
        parts, invalid = {"ledger": ledger}, []
        for source, parsed in feeds.items():
            loaded = ledger.where((F.col("source") == source) & F.col("original_file").isNull()).select("file_name")
            parsed = parsed.join(loaded, "file_name", "left_semi")
            parts[source] = _typed(parsed, source)
            invalid.append(quarantine(parsed, source))
        parts["quarantine"] = reduce(DataFrame.unionByName, invalid)
        commit_run(spark, root, parts, {"cutoff": limit})
    return True


def loaded_rows(spark: SparkSession, root: str, source: str) -> DataFrame:
    """The typed rows of one feed from all loaded files."""
    no_lines = spark.createDataFrame([], "file_name string, byte_offset bigint, landed_at timestamp_ntz, line string")
    return read_part(spark, root, source, _typed(PARSERS[source](no_lines), source).schema)


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    """The invalid lines of all loaded files with the rule that they broke."""
    return read_part(spark, root, "quarantine", QUARANTINE_SCHEMA)


def file_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every file seen so far: loaded or a copy, and how many of its lines were loaded."""
    copy = F.col("original_file").isNotNull()
    return read_part(spark, root, "ledger", LEDGER_SCHEMA).select(
        "source", "file_name", "landed_at", F.when(copy, "copy").otherwise("loaded").alias("status"),
        "original_file", "lines",
        F.when(copy, 0).otherwise(F.col("lines") - F.col("invalid_lines")).alias("loaded_lines"),
        F.when(copy, 0).otherwise(F.col("invalid_lines")).alias("quarantined_lines"))


def ingest_landed_files(spark: SparkSession, base: str) -> DataFrame:
    """Load all landed files, one run for each month of landing, and return the ledger."""
    feeds = {source: read_landed_lines(spark, base, source) for source in LINE_TABLES}
    root = scratch_path(spark, "landed-files")
    times = reduce(DataFrame.unionByName, [lines.select("file_name", "landed_at") for lines in feeds.values()])
    for cutoff in month_end_cutoffs(times):
        ingest_files(spark, root, feeds, cutoff)
    return file_ledger(spark, root)


INGEST_LANDED_FILES_SQL = f"""
SELECT source, file_name, landed_at, CASE WHEN original_file IS NULL THEN 'loaded' ELSE 'copy' END AS status,
       original_file, f.lines,
       CASE WHEN original_file IS NULL THEN f.lines - invalid_lines ELSE 0 END AS loaded_lines,
       CASE WHEN original_file IS NULL THEN invalid_lines ELSE 0 END AS quarantined_lines
FROM ({FILE_LINE_COUNTS_SQL}) f LEFT JOIN ({REDELIVERED_FILES_SQL}) r USING (source, file_name)"""
