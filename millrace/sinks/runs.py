"""A run log for incrementally maintained tables and streaming sinks.

A table lives under a root folder as numbered runs::

    <root>/run=000001/data/...      Parquet written by Spark
    <root>/run=000001/_COMMITTED    JSON metadata, written last

A run counts only once its ``_COMMITTED`` marker exists, so a job that dies
mid-write leaves an ignored folder and the next run takes a fresh number;
nothing is ever deleted or overwritten. A run is either a ``delta`` (only
what one batch changed) or a ``base`` (the whole table, written by
compaction). The current table is the newest base plus the deltas committed
after it, merged by the caller's rule (sum, latest, recompute). Appending a
delta costs the size of the batch, not of the table; ``compact`` folds the
deltas into a new base when they pile up.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Run:
    number: int
    path: str
    meta: dict


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        while True:
            line = reader.readLine()
            if line is None:
                break
            lines.append(line)
        return "\n".join(lines)
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


# Commit markers never change once written, so their contents are read once
# per process.
_MARKERS: dict[str, dict] = {}


def runs(spark: SparkSession, root: str) -> list[Run]:
    """Committed runs of a table, oldest first.

    All markers come from the JVM as one text, so a look at a long log takes as
    many calls as one at a short log.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/run=*/{MARKER}")
    found = []
    for marker in jvm.org.apache.spark.deploy.SparkHadoopUtil.get().globPath(pattern).mkString("\n").splitlines():
        if marker not in _MARKERS:
            _MARKERS[marker] = json.loads(_read_text(spark, marker))
        path = marker.removesuffix(f"/{MARKER}")
        found.append(Run(int(path.rsplit("=", 1)[1]), path, _MARKERS[marker]))
    return sorted(found, key=lambda r: r.number)


def _next_number(spark: SparkSession, root: str) -> int:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return 1
    numbers = [int(s.getPath().getName()[4:]) for s in fs.listStatus(p)
               if s.getPath().getName().startswith("run=")]
    return max(numbers, default=0) + 1


def commit_run(spark: SparkSession, root: str, parts: dict[str, DataFrame], meta: dict,
               kind: str = "delta") -> Run:
    """Write ``parts`` (name -> DataFrame) as a new run and commit it with ``meta``."""
    def write(run_path: str) -> None:
        for name, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{run_path}/{name}")

    return commit_files(spark, root, write, {**meta, "kind": kind, "parts": sorted(parts)})


def commit_files(spark: SparkSession, root: str, write: Callable[[str], None], full_meta: dict) -> Run:
    """Let ``write`` fill the folder of a new run, then commit it."""
    number = _next_number(spark, root)
    run_path = f"{root.rstrip('/')}/run={number:06d}"
    write(run_path)
    _write_text(spark, f"{run_path}/{MARKER}", json.dumps(full_meta, default=str))
    return Run(number, run_path, full_meta)


def live_runs(spark: SparkSession, root: str) -> list[Run]:
    """The newest committed base and every committed run after it."""
    committed = runs(spark, root)
    start = 0
    for i, run in enumerate(committed):
        if run.meta.get("kind") == "base":
            start = i
    return committed[start:]


def read_part(spark: SparkSession, root: str, part: str, schema: str) -> DataFrame:
    """Union of ``part`` over the live runs (empty with ``schema`` when none)."""
    paths = [f"{r.path}/{part}" for r in live_runs(spark, root) if part in r.meta.get("parts", [])]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def compact(spark: SparkSession, root: str, part: str, schema: str,
            merge: Callable[[DataFrame], DataFrame], meta: dict) -> Run:
    """Fold the live runs of ``part`` into one new base run."""
    return compact_parts(spark, root, {part: (schema, merge)}, meta)


def compact_parts(spark: SparkSession, root: str,
                  rules: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]],
                  meta: dict) -> Run:
    """Fold the live runs of every part in ``rules`` (schema, merge) into one base run."""
    merged = {part: merge(read_part(spark, root, part, schema))
              for part, (schema, merge) in rules.items()}
    return commit_run(spark, root, merged, meta, kind="base")


def deltas_since_base(spark: SparkSession, root: str) -> int:
    """Number of committed delta runs after the newest base."""
    return sum(1 for r in live_runs(spark, root) if r.meta.get("kind") == "delta")
