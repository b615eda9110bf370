"""Remove passages that occur more than once anywhere in the corpus.

A passage is a string of ``LENGTH`` bytes, a *window*. Every byte that lies in
a window which also starts elsewhere is removed. Texts are far too large for
one suffix array, so windows are first brought together by content:

1. Of all ``GRAM``-byte strings in a window, the one with the smallest hash is
   its anchor. Equal windows have equal anchors, and neighbouring windows mostly
   share theirs, so a text falls into *stretches* of windows with one anchor.
2. A stretch that occurs again as a whole is repeated in full. A stretch whose
   anchor occurs nowhere else is not repeated at all. This settles nearly all
   of the corpus by counting hashes, however often a passage is copied.
3. The rest, stretches at the ends of repeated passages, is compared by suffix
   arrays. All stretches of an anchor go into one array of ``STEP``-byte blocks,
   cut so that the anchors line up. The blocks inside equal windows are then
   equal too, and their suffixes are neighbours in the array. The neighbours'
   blocks and the bytes around them are compared themselves, not their hashes,
   and this alone marks a window as repeated. An anchor with more than ``HOT``
   different stretches is compared by counting its windows, which needs no
   common task.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import stored
from millrace.llm.suffix_sort import suffix_array

LENGTH = 400
GRAM = 100
HOT = 4000
STEP = 16
ARRAY_BYTES = 4_000_000

BASE = 0x9E3779B97F4A7C15  # any odd number works
UNBASE = pow(BASE, -1, 1 << 64)
SYMBOLS = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of all substrings of one text, from sums over its prefixes."""

    def __init__(self, data: bytes):
        self.size = len(data)
        room = 1 << max(16, self.size.bit_length())
        self.inverse = _powers(UNBASE, room)
        terms = SYMBOLS[np.frombuffer(data, np.uint8)] * _powers(BASE, room)[:self.size]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def fixed(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from every position on."""
        sums = self.sums[length:] - self.sums[:-length]
        return _mixed(sums * self.inverse[:len(sums)])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return _mixed(sums + (ends - starts).astype(np.uint64))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:])


def stretches(data: bytes, length: int = LENGTH, gram: int = GRAM) -> dict[str, np.ndarray]:
    """The stretches of a text: anchor, content hash, first window, windows, and
    if the anchor occurs twice in the stretch itself."""
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return {"anchor": none, "content": none, "first": none, "windows": none, "again": none.astype(bool)}
    hashes = Hashes(data)
    grams = hashes.fixed(gram)
    width = length - gram + 1
    anchors = _smallest(grams, width)
    first = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    end = np.append(first[1:], len(anchors))
    sizes = end - first + width - 1
    offsets = np.cumsum(sizes) - sizes
    inside = np.arange(sizes.sum()) + np.repeat(first - offsets, sizes)
    times = np.add.reduceat(grams[inside] == np.repeat(anchors[first], sizes), offsets, dtype=np.int64)
    return {"anchor": anchors[first].view(np.int64), "content": hashes.between(first, end + length - 1).view(np.int64),
            "first": first, "windows": end - first, "again": times > 1}


def _numbered(blocks: np.ndarray) -> np.ndarray:
    """The same number for equal rows of ``blocks``, and different ones for different rows."""
    order = np.lexsort(blocks.T)
    new = (blocks[order[1:]] != blocks[order[:-1]]).any(axis=1)
    numbers = np.empty(len(blocks), np.int64)
    numbers[order] = np.concatenate([[0], np.cumsum(new)])[:len(blocks)]
    return numbers


def repeated_windows(frame: pd.DataFrame, length: int = LENGTH, gram: int = GRAM) -> list[np.ndarray]:
    """For each stretch (``anchor, again, data``), its windows that occur twice in ``frame``."""
    sizes = frame["data"].map(len).to_numpy()
    ends = np.cumsum(sizes)
    starts = ends - sizes
    joined = np.frombuffer(b"".join(frame["data"]), np.uint8)
    blocks, places, rows = [], [], []
    for row, (data, anchor, again) in enumerate(zip(frame["data"], frame["anchor"], frame["again"])):
        # An anchor that recurs in its stretch can line up with others in any way.
        shifts = range(STEP) if again else [int(np.argmax(Hashes(data).fixed(gram).view(np.int64) == anchor)) % STEP]
        for shift in shifts:
            count = (len(data) - shift) // STEP
            blocks.append(np.frombuffer(data, np.uint64, count * STEP // 8, shift).reshape(-1, STEP // 8))
            places.append(starts[row] + shift + STEP * np.arange(count + 1))
            rows.append(row)
    # Each run of blocks ends with a symbol of its own, which keeps the runs apart.
    counts = np.array([len(b) for b in blocks])
    symbols = np.insert(_numbered(np.concatenate(blocks)), np.cumsum(counts), counts.sum() + np.arange(len(counts)))
    place, row = np.concatenate(places), np.repeat(rows, counts + 1)

    # Neighbours in suffix order with the same inner blocks form a family.
    order = suffix_array(symbols)
    inner = (length - STEP + 1) // STEP
    pairs = np.arange(len(order) - 1)
    for block in range(inner):
        pairs = pairs[symbols[order[pairs] + block] == symbols[order[pairs + 1] + block]]
    joins = np.zeros(len(order) + 1, bool)
    joins[pairs + 1] = True  # with the one before
    family = np.cumsum(~joins[:-1])
    related = joins[:-1] | joins[1:]
    family, place, row = family[related], place[order[related]], row[order[related]]

    # Windows of a family are equal if the bytes around the inner blocks are, too.
    found = np.zeros(len(joined), bool)
    for before in range(STEP):
        first = place - before
        fits = (first >= starts[row]) & (first + length <= ends[row])
        # A family whose windows are all known to be repeated has nothing left to tell.
        fits &= np.bincount(family[fits], ~found[first[fits]], family[-1:].sum() + 1)[family] > 0
        first, own = first[fits], family[fits]
        around = np.delete(np.arange(length), np.s_[before:before + inner * STEP])
        edges = np.zeros((len(first), -(-len(around) // 8) * 8), np.uint8)
        edges[:, :len(around)] = joined[first[:, None] + around]
        keys = np.column_stack([edges.view(np.uint64), own.astype(np.uint64)])
        by_key = np.lexsort(keys.T)
        same = (keys[by_key[1:]] == keys[by_key[:-1]]).all(axis=1)
        found[first[by_key[1:][same]]] = True
        found[first[by_key[:-1][same]]] = True
    return [np.flatnonzero(found[a:b]) for a, b in zip(starts, ends)]


RUNS = "array<struct<first:long,end:long>>"


def runs_of(windows: np.ndarray) -> list[dict]:
    """Neighbouring windows as runs."""
    cuts = np.flatnonzero(np.diff(windows) > 1) + 1
    return [{"first": int(part[0]), "end": int(part[-1]) + 1} for part in np.split(windows, cuts) if len(part)]


def _row_keys(id_col: str, text_col: str) -> list:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return [F.xxhash64(F.lit(i), F.col(id_col), text).alias(f"key{i}") for i in (1, 2)]


def _compared(open_cases: DataFrame) -> DataFrame:
    """The runs of repeated windows in stretches that occur once (``anchor, content, runs``)."""
    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates(["anchor", "content"], ignore_index=True)
        runs = [runs_of(w) for w in repeated_windows(frame)]
        found = frame.assign(runs=runs)
        return found.loc[(found["n"] == 1) & (found["runs"].map(len) > 0), ["anchor", "content", "runs"]]

    usual = open_cases.where(F.col("contents") <= HOT)
    size = usual.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    arrays = F.pmod(F.col("anchor"), F.lit(-(-size // ARRAY_BYTES) or 1))
    by_suffix = usual.groupBy(arrays).applyInPandas(compare, f"anchor long, content long, runs {RUNS}")

    @F.pandas_udf("array<long>")
    def window_hashes(data: pd.Series) -> pd.Series:
        return pd.Series([Hashes(d).fixed(LENGTH).view(np.int64) for d in data])

    windows = (open_cases.where(F.col("contents") > HOT).dropDuplicates(["anchor", "content"])
               .select("anchor", "content", "n", F.posexplode(window_hashes("data")).alias("first", "window")))
    twice = windows.groupBy("window").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    run = F.struct(F.col("first").cast("long").alias("first"), (F.col("first") + 1).cast("long").alias("end"))
    by_count = (windows.where("n = 1").join(twice, "window").groupBy("anchor", "content")
                .agg(F.collect_list(run).alias("runs")))
    return by_suffix.unionByName(by_count)


def with_repeats(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``rows`` with ``__repeats``: start and end of the stretches of bytes that occur elsewhere.

    They can overlap; the column is null for texts without any. A null text is
    empty. Of repeated rows all bytes are repeats, if they have ``LENGTH``.
    """
    fields = ("anchor", "content", "first", "windows", "again")

    @F.pandas_udf("anchor array<long>, content array<long>, first array<long>, windows array<long>, again array<boolean>")
    def cut(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([stretches((t or "").encode()) for t in texts], columns=fields)

    keyed = rows.select("*", *_row_keys(id_col, text_col))
    pieces = stored(keyed.select("key1", "key2", cut(F.col(text_col)).alias("s"))
                    .select("key1", "key2", F.explode(F.arrays_zip(*[f"s.{f}" for f in fields])).alias("s"))
                    .select("key1", "key2", "s.*"), "stretches")
    anchors = (pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("again"))
               .where("n > 1 or again").select("anchor"))
    pieces = stored(pieces.join(anchors, "anchor", "left_semi"), "shared-anchors")

    contents = stored(pieces.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.max("again").alias("again"),
        *[F.first(c).alias(c) for c in ("key1", "key2", "first", "windows")]), "contents")
    unsettled = (contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents"), F.min("n").alias("least"),
                                                F.max("again").alias("any_again"))
                 .where("least = 1 and (contents > 1 or any_again)").select("anchor", "contents"))
    wanted = (contents.join(unsettled, "anchor").groupBy("key1", "key2")
              .agg(F.collect_list(F.struct("anchor", "content", "n", "again", "contents", "first", "windows")).alias("s")))
    data = F.substring(F.encode(F.col(text_col), "UTF-8"), F.col("s.first").cast("int") + 1,
                       (F.col("s.windows") + LENGTH - 1).cast("int"))
    open_cases = stored(keyed.select("key1", "key2", text_col).join(wanted, ["key1", "key2"])
                        .select(text_col, F.explode("s").alias("s"))
                        .select("s.anchor", "s.content", "s.n", "s.again", "s.contents", data.alias("data")), "open-cases")

    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("windows").alias("end")))
    settled = (contents.where("n > 1").select("anchor", "content", whole.alias("runs"))
               .unionByName(_compared(open_cases)))
    span = F.struct((F.col("first") + F.col("run.first")).alias("first"),
                    (F.col("first") + F.col("run.end") + (LENGTH - 1)).alias("end"))
    spans = (pieces.join(settled, ["anchor", "content"]).select("key1", "key2", "first", F.explode("runs").alias("run"))
             .groupBy("key1", "key2").agg(F.collect_set(span).alias("__repeats")))
    return keyed.join(spans, ["key1", "key2"], "left").select(*[keyed[c] for c in rows.columns], "__repeats")


def merged(spans) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    out: list[tuple[int, int]] = []
    for first, end in sorted((s["first"], s["end"]) for s in (spans if spans is not None else ())):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def remaining(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``data`` without the bytes in ``spans``."""
    edges = [0, *(x for span in spans for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def without_repeats(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the bytes that are left as ``kept``, the text's size, and how much was removed."""
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def split(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, repeats):
            data, spans = (text or "").encode(), merged(spans)
            out.append((len(data), sum(b - a for a, b in spans), len(spans), remaining(data, spans)))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    slim = rows.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return with_repeats(slim).select("doc_id", split("text", "__repeats").alias("s")).select("doc_id", "s.*")
