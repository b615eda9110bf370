"""Whole-file sources: one row per file with its exact bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import base_name, is_hidden_name
from millrace.session import cut_lineage

FILE_COLUMNS = ["path", "modified_at", "content"]


def read_small_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a small-files table: ``path, modified_at, content`` (Parquet)."""
    return spark.read.parquet(path).select(*FILE_COLUMNS)


def _list_folders(root: str):
    """The entries of folders: ``path, folder, size, modified``; ``root`` names their file system."""
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Hadoop writes a local path with one slash, and no path with escapes.
        store, _ = fs.FileSystem.from_uri(quote(re.sub("^file:/+", "file:///", root), safe="/:@[]"))
        for batch in batches:
            for path in batch["path"]:
                found = store.get_file_info(fs.FileSelector(path))
                yield pd.DataFrame({"path": [f.path for f in found], "folder": [f.type == fs.FileType.Directory for f in found],
                                    "size": [f.size for f in found], "modified": [f.mtime for f in found]})
    return entries


def empty_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, modified_at`` of the empty files below a folder, found by tasks one level at a time.

    ``root`` is a fully qualified Hadoop path. Hidden files and folders are skipped.
    """
    prefix = re.match("[^:]+:(//[^/]*)?", root)[0]
    folders = spark.createDataFrame([(root[len(prefix):],)], "path string")
    found = []
    while folders.count():
        # A task for every few folders, as each costs a request.
        spread = folders.repartition(max(1, min(1000, folders.count() // 10)))
        entries = cut_lineage(spread.mapInPandas(_list_folders(root), "path string, folder boolean, size long, modified timestamp"))
        entries = entries.where(~is_hidden_name(base_name(F.col("path"))))
        found.append(entries.where("not folder and size = 0").select(
            F.concat(F.lit(prefix), "path").alias("path"), F.col("modified").cast("timestamp_ntz").alias("modified_at")))
        folders = entries.where("folder").select("path")
    return reduce(DataFrame.unionByName, found)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path`` (a file, folder or glob), never split, bytes exact.

    Spark's ``binaryFile`` source skips empty files, so tasks list the folders and
    add those. Hidden files (names starting with ``_`` or ``.``) are skipped, as
    in Hadoop. The folders are listed with ``pyarrow.fs``.
    """
    scanned = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = scanned.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "content")
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # Only what the pattern names itself, not what lies below.
    for status in store.globStatus(pattern) or []:
        root = status.getPath().toString()
        if status.isDirectory():
            empty = empty_files(spark, root)
        elif status.getLen() == 0:
            empty = spark.createDataFrame([(root,)], "path string").withColumn(
                "modified_at", F.timestamp_millis(F.lit(status.getModificationTime())).cast("timestamp_ntz"))
        else:
            continue
        files = files.unionByName(empty.withColumn("content", F.lit(b"").cast("binary")))
    return files
