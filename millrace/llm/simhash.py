"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

A fingerprint has 64 bits: bit b is set when more than half of the text's
shingle hashes have it set. Two texts are linked when their fingerprints
differ in at most ``MAX_BITS`` bits, and a group is everything reachable
through links.

Candidates come from the pigeonhole principle. The bits are cut into ``BLOCKS``
blocks; ``MAX_BITS`` differing bits spoil at most that many blocks, so a close
pair agrees on the others. Every choice of ``BLOCKS - MAX_BITS`` blocks is a
join key, which finds all close pairs with keys of about 27 bits.

Only distinct fingerprints are compared, so copies cost nothing. A key shared
by more than ``CHUNK`` fingerprints is split into chunks, and each pair of
chunks is one piece of work, so no task holds more than two chunks. Within a
piece only a spanning forest of the links is returned, not every pair; it
connects exactly the same fingerprints.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import FOLD_BYTES, join_groups, row_key, rows_with_keys, stored
from millrace.operators.graph import connected_components
from millrace.session import cut_lineage

WORDS = 4
MAX_BITS = 4
BLOCKS = 7
CHUNK = 4096
SEED = 42

# For each byte value, its eight bits from the lowest to the highest.
BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def simhash(text: str | None, words: int = WORDS) -> int:
    """The signed 64-bit fingerprint of one text; zero for a text without words.

    Words are runs of anything but ASCII white space, A-Z folded. A text of
    fewer than ``words`` words is one shingle.
    """
    tokens = (text or "").encode().translate(FOLD_BYTES).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(words, len(tokens))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED)
                       for a, b in zip(starts[:len(tokens) - size + 1].tolist(), ends[size - 1:].tolist())],
                      dtype="<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = WORDS) -> DataFrame:
    """``doc_id``, ``text_md5`` and ``bits`` (the fingerprint as a long) of every row."""
    @F.pandas_udf("long")
    def bits_of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return rows.select(F.col(id_col).alias("doc_id"),
                       F.md5(F.coalesce(F.col(text_col), F.lit(""))).alias("text_md5"),
                       bits_of(F.col(text_col)).alias("bits"))


def block_masks(blocks: int, max_bits: int) -> list[int]:
    """Signed 64-bit masks, one for every choice of the blocks that a close pair shares."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(bits: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints as all pairs within ``max_bits`` would."""
    links: list[tuple[int, int]] = []
    left = np.unique(bits)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            near = np.bitwise_count((left ^ node).view(np.uint64)) <= max_bits
            found = left[near]
            links += [(int(node), int(x)) for x in found]
            queue += list(found)
            left = left[~near]
    return links


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS,
                chunk: int = CHUNK) -> DataFrame:
    """Links ``src``, ``dst`` that connect the fingerprints in column ``bits``."""
    masks = block_masks(blocks, max_bits)
    keyed = distinct.select("bits", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared"))
        for i, m in enumerate(masks)])).alias("key")).select("bits", "key.*")
    shared = (keyed.groupBy("choice", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("choice", "shared", F.ceil(F.col("n") / chunk).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("bits"), F.col("chunks")).cast("int")
    # Spark takes these tables for as small as ``distinct``, but they have a row for every
    # key, so without the hint the driver would collect one to broadcast it.
    pieces = (keyed.join(shared.hint("merge"), ["choice", "shared"])
              .withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .groupBy("choice", "shared", F.least("own", "other").alias("a"),
                       F.greatest("own", "other").alias("b"))
              .agg(F.collect_list("bits").alias("members"))
              .where(F.size("members") > 1))

    @F.pandas_udf("array<struct<src:long,dst:long>>")
    def linked(groups: pd.Series) -> pd.Series:
        def links(members):
            if len(members) == 2:
                a, b = int(members[0]), int(members[1])
                return [(a, b)] if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits else []
            return spanning_links(np.asarray(members, np.int64), max_bits)
        return pd.Series([[{"src": a, "dst": b} for a, b in links(m)] for m in groups])

    return pieces.select(F.explode(linked("members")).alias("link")).select("link.*").distinct()


def near_duplicate_groups(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's ``doc_id``, ``text_md5``, ``bits`` and ``component_id``.

    ``component_id`` is the smallest id of the row's group; it is null only if
    the whole group has null ids. Null and empty texts have fingerprint zero
    and are linked like any other. Other columns are ignored.
    """
    marks = stored(fingerprints(rows, id_col, text_col, words), "fingerprints")
    distinct = marks.groupBy("bits").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("rows"))
    links = stored(close_links(distinct.select("bits"), max_bits), "fingerprint-links")
    ends = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    roots = connected_components(ends, links, cut_lineage)
    rooted = stored(distinct.join(roots, distinct["bits"] == roots["node"], "left")
                    .select("bits", "first_id", "rows", F.coalesce("label", "bits").alias("root")), "fingerprint-roots")
    smallest = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id"),
                                                 F.count(F.lit(1)).alias("fingerprints")), "fingerprint-groups")
    groups = stored(join_groups(rooted, smallest, "root", "fingerprints", spread_by="bits")
                    .select("bits", "component_id", "root", "rows"), "grouped-fingerprints")
    return join_groups(marks, groups, "bits", "rows", spread_by="doc_id").select(
        "doc_id", "text_md5", "bits", "component_id", "root")


def one_per_group(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Of every group of near duplicates the row with the smallest id, with all its columns."""
    groups = near_duplicate_groups(rows, id_col, text_col, words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_md5")).alias("first")
    keys = groups.groupBy("root").agg(first).select(row_key(F.col("first.text_md5"), F.col("first.doc_id")))
    text = F.coalesce(F.col(text_col), F.lit(""))
    return rows_with_keys(rows, row_key(F.md5(text), F.col(id_col)), keys)


def fingerprint_text(bits) -> F.Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))
