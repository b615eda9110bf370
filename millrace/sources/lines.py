"""Line sources: landed line tables and raw text files.

Both give the same shape, one row per text line::

    file_name string, byte_offset bigint, landed_at timestamp_ntz, line string

A landed line table already has this shape (one Parquet table per feed). Raw
text files are read with Spark's text source and also have their ``path``; see
``read_text_lines``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.text import BYTE_ORDER_MARK, base_name, decoded_uri

LINE_COLUMNS = ["file_name", "byte_offset", "landed_at", "line"]

# The landed feeds of the traffic, access, amount and shop data.
LINE_TABLES = ("flow_log", "access_log", "amount_lines", "shop_lines")


# Compressed text that pyarrow can open as well.
PACKED = (".gz", ".bz2", ".zst")


def table_path(base: str, table: str) -> str:
    """Location of ``table`` in a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read one Parquet table of a landed-data folder."""
    return spark.read.parquet(table_path(base, table))


def read_landed_lines(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read a landed line table, projected to the four line columns."""
    return read_table(spark, base, table).select(*LINE_COLUMNS)


def _located_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut records that end at LF into lines, each with its distance from the start of its split.

    A CR ends a line as well, and a CR before the LF belongs to that line end. The
    records of a split follow one another; ``split`` tells where the next one starts.
    """
    previous, passed = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        pieces = pc.split_pattern(batch["record"], "\r")
        record = pc.list_parent_indices(pieces).to_numpy()
        line = pc.list_flatten(pieces)
        length = pc.binary_length(line).to_numpy(zero_copy_only=False).astype("int64")
        before = np.cumsum(length + 1) - length - 1
        split = batch["split"].to_numpy()[record]
        starts = np.append(split[0] != previous, split[1:] != split[:-1])
        first = np.maximum.accumulate(np.where(starts, np.arange(len(split)), 0))
        offset = before - before[first]
        if not starts[0]:
            offset[first == 0] += passed
        previous, passed = split[-1], int(offset[-1] + length[-1] + 1)
        ends_record = np.append(record[1:] != record[:-1], True)
        follows_cr = np.append(False, record[1:] == record[:-1])
        kept = pa.array(np.flatnonzero(~(ends_record & follows_cr & (length == 0))))
        rows = batch.select(["uri", "split_start", "landed_at"]).take(pc.take(pa.array(record), kept))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(offset).take(kept), line.take(kept)],
                                         names=["uri", "split_start", "landed_at", "place", "line"])


@F.pandas_udf(T.BooleanType())
def _packed_mark(uris: pd.Series) -> pd.Series:
    """Whether compressed files start with a byte-order mark; null for other files."""
    def starts_with_mark(uri: str) -> bool | None:
        if not uri.endswith(PACKED):
            return None
        files, path = fs.FileSystem.from_uri(uri)
        with files.open_input_stream(path) as text:
            return text.read(3) == BYTE_ORDER_MARK.encode()

    found = {uri: starts_with_mark(uri) for uri in uris.unique()}
    return uris.map(found).astype(object)


def read_text_lines(spark: SparkSession, path: str, recursive: bool = False, keep_mark: bool = False) -> DataFrame:
    """One row per line of a text file, directory or glob, with its file's ``path``.

    Line ends may be LF, CRLF or CR; compressed files are decompressed by
    extension. ``file_name`` is the decoded base name, ``landed_at`` the file's
    modification time and ``byte_offset`` the number of (decompressed) bytes
    before the line. A byte-order mark counts as bytes of the first line, but is
    in ``line`` only with ``keep_mark``. A file with nothing else has no lines.

    Spark cuts large files into splits. A first pass adds up the bytes of every
    split, which gives the places of the splits; the second counts on from there.
    Names are decoded in the first pass, once for each split.
    Spark drops a byte-order mark. In a plain file it shows as bytes that no line
    has; compressed files (gzip, bzip2 or Zstandard) are opened for their first bytes.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    records = reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").cast("binary").alias("record"))
    splits = records.groupBy("uri", "split_start").agg(
        F.sum(F.octet_length("record").cast("long") + 1).alias("bytes"), F.first("file_size").alias("file_size"))
    in_file = Window.partitionBy("uri")
    earlier = in_file.orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    # The last line may lack its LF. Three bytes that no line has are a byte-order mark.
    unseen = F.col("file_size") - F.sum("bytes").over(in_file)
    marked = F.coalesce(_packed_mark("uri"), unseen.isin(2, 3))
    # Never null: else a join on names makes Spark decode and test them for every record.
    name = F.coalesce(decoded_uri(F.col("uri")), "uri")
    places = splits.select("uri", "split_start", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("split_place"),
                           marked.alias("marked"), name.alias("path")).select(
        "uri", "split_start", "split_place", F.when(F.col("marked"), 3).otherwise(0).alias("mark"),
        "path", base_name(F.col("path")).alias("file_name"))
    lines = records.select("uri", "split_start", "landed_at", "record",
                           F.xxhash64("uri", "split_start").alias("split")).mapInArrow(
        _located_lines, "uri string, split_start long, landed_at timestamp_ntz, place long, line binary")
    place = F.col("split_place") + F.col("place")
    line = F.col("line").cast("string")
    if keep_mark:
        line = F.when((place == 0) & (F.col("mark") > 0), F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(line)
    return lines.join(places, ["uri", "split_start"]).select(
        "path", "file_name",
        F.when(place > 0, place + F.col("mark")).otherwise(0).alias("byte_offset"),
        "landed_at", line.alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a line source: a landed Parquet table or raw text files.

    A path ending in ``.parquet`` is a landed line table; anything else is text.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(*LINE_COLUMNS)
    return read_text_lines(spark, path)
