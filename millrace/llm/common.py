"""Shared steps: case folding, stored intermediate tables, picking rows by key."""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"

# At most this many groups are broadcast as large ones.
LARGE_GROUPS = 1000

# The same folding for UTF-8 bytes inside Python tasks.
FOLD_BYTES = bytes.maketrans(UPPER.encode(), LOWER.encode())


def folded(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    The result has no lineage to recompute after a lost executor, and its file
    size is known, so Spark broadcasts it in a join only when it is small.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_groups(members: DataFrame, groups: DataFrame, key: str, size: str, spread_by: str) -> DataFrame:
    """Every member with the columns of its group, also where one group has most members.

    ``groups`` is a stored table with one row for each ``key``, and its column
    ``size`` counts the members. Groups with more than one in ``LARGE_GROUPS`` of
    all members are fewer than ``LARGE_GROUPS``, so they are broadcast, and their
    members go to any task, by ``spread_by``. The other groups meet their members by key.
    They grow with the rows, so they never pass through the driver, however small they are.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * LARGE_GROUPS > total
    columns = [c for c in groups.columns if c != key]
    found = F.struct(*columns)
    few = groups.where(large).select(key, found.alias("__large"))
    # Always 0; as a constant it would be left out of the join's key.
    none = F.least(F.col(size), F.lit(0)).cast("int")
    rest = groups.where(~large).select(key, none.alias("__spread"), found.alias("__small")).hint("merge")
    spread = F.when(F.col("__large").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(spread_by), F.lit(LARGE_GROUPS)).cast("int"))
    joined = members.join(F.broadcast(few), key, "left").withColumn("__spread", spread).join(rest, [key, "__spread"], "left")
    return (joined.withColumn("__group", F.coalesce("__large", "__small")).where("__group is not null")
            .select(*members.columns, *[F.col("__group")[c].alias(c) for c in columns]))


def pack_numbers(*columns: np.ndarray) -> bytes:
    """Equally long columns of whole numbers as compressed bytes; best for sorted columns."""
    differences = np.stack([np.diff(c, prepend=0) for c in columns]).astype(np.int64)
    # All first bytes, then all second bytes and so on, as they are more alike.
    return zstandard.compress(differences.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack_numbers(packed: bytes, columns: int) -> np.ndarray:
    """What ``pack_numbers`` packed, one row for each column."""
    by_byte = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(by_byte.T).view(np.int64).reshape(columns, -1), axis=1)


def row_key(digest: Column, row_id: Column) -> Column:
    """A text that is equal only for rows with the same text digest and the same id."""
    return F.concat_ws(":", digest, F.coalesce(row_id.cast("string"), F.lit("-")))


def rows_with_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in the one-column table ``keys``, one row for each key.

    Several rows have one key only if both id and text repeat; one of them stays.
    """
    wanted = keys.toDF("__key")
    picked = rows.withColumn("__key", key).join(wanted, "__key", "left_semi")
    order = Window.partitionBy("__key").orderBy("__key")
    return (picked.withColumn("__copy", F.row_number().over(order))
            .where("__copy = 1").select(*[picked[c] for c in rows.columns]))
