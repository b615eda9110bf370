"""Find benchmark passages in documents by a prefix-filtered containment join.

The unit is a window of ``WINDOW`` consecutive item words (an item with fewer
words is one window). A document holds a window only if it holds all of its
words, so one word is enough as the window's join prefix, and the word that is
rarest in the documents makes the fewest candidates. For each document word
that is some window's prefix, the window's place follows from the word's
position; places that don't fit in the document are skipped, and the remaining
ones are compared word by word.

Words are runs of digits, letters and non-ASCII characters, A-Z folded. The
benchmark is joined in blocks of at most about ``BLOCK_BYTES`` of text, so what
every task holds is bounded; one block covers any usual benchmark, and each
further block is one more pass over the documents. The documents are never
shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import FOLD_BYTES, stored

WINDOW = 10
BLOCK_BYTES = 16_000_000
PAIRS_AT_ONCE = 1_000_000

# Every ASCII byte that is no letter or digit becomes a space.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in FOLD_BYTES)

SPANS = "array<struct<item:string,first:int,last:int>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def word_rarity(rows: DataFrame, text_col: str, vocabulary: frozenset[bytes]) -> Counter:
    """How often each word of ``vocabulary`` occurs in all rows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(filter(vocabulary.__contains__, words_of(text)))
        yield pd.DataFrame({"word": pd.Series(list(seen), dtype=object),
                            "n": pd.Series(list(seen.values()), dtype="int64")})

    counted = (rows.select(F.col(text_col).alias("text")).mapInPandas(count, "word binary, n long")
               .groupBy("word").agg(F.sum("n").alias("n")))
    return Counter({bytes(r.word): r.n for r in counted.collect()})


class Index(NamedTuple):
    """Benchmark windows by prefix word, in flat arrays of a few bytes for each benchmark word.

    Words are numbered from the rarest to the most frequent in the documents.
    The windows with prefix word ``w`` are ``first[w]`` to ``first[w + 1]``;
    window ``i`` is ``words[start[i]:start[i] + length[i]]``, with its prefix
    word ``offset[i]`` words after its start. It occurs in the items
    ``holders[held[i]:held[i + 1]]``, which are places in ``names``.
    """

    numbers: dict[bytes, int]
    words: np.ndarray
    first: np.ndarray
    start: np.ndarray
    length: np.ndarray
    offset: np.ndarray
    held: np.ndarray
    holders: np.ndarray
    names: list[str]


def prefix_index(items: list[tuple[str, str]], size: int, rarity: Counter) -> Index:
    """The distinct windows of ``size`` words of all items, each under its rarest word."""
    vocabulary = {w for _, text in items for w in words_of(text)}
    numbers = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (rarity[w], w)))}
    coded = [np.fromiter(map(numbers.__getitem__, words_of(text)), np.int32) for _, text in items]
    lengths = np.array([len(c) for c in coded], np.int64)
    words = np.concatenate([*coded, np.zeros(size, np.int32)])
    windows = np.where(lengths, np.maximum(1, lengths - size + 1), 0)
    item = np.repeat(np.arange(len(items), dtype=np.int32), windows)
    start = np.arange(len(item)) + np.repeat(np.cumsum(lengths) - lengths - np.cumsum(windows) + windows, windows)
    length = np.minimum(lengths, size)[item].astype(np.int32)

    prefix, offset = words[start], np.zeros(len(item), np.int32)
    mix = np.zeros(len(item), np.uint64)
    for k in range(size):
        inside, word = k < length, words[start + k]
        mix = np.where(inside, (mix + word.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), mix)
        rarer = inside & (word < prefix)
        prefix[rarer], offset[rarer] = word[rarer], k

    # Equal windows become neighbours; the words decide whether neighbours are equal.
    order = np.lexsort([item, mix, prefix])
    start, length, offset, item, prefix = (x[order] for x in (start, length, offset, item, prefix))
    same = np.append(False, length[1:] == length[:-1])[:len(item)]
    for k in range(size):
        word = words[start + k]
        same[1:] &= (word[1:] == word[:-1]) | (k >= length[1:])
    listed = ~same
    listed[1:] |= item[1:] != item[:-1]
    new = ~same
    held = np.append(np.flatnonzero(new[listed]), listed.sum())
    first = np.searchsorted(prefix[new], np.arange(len(numbers) + 1))
    return Index(numbers, words, first, start[new], length[new], offset[new], held, item[listed], [n for n, _ in items])


def windows_in(words: np.ndarray, index: Index) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where windows start in ``words`` (numbers, -1 for unknown words), and which they are."""
    at = np.flatnonzero(words >= 0)
    below = index.first[words[at]]
    candidates = index.first[words[at] + 1] - below
    at, below, candidates = (x[candidates > 0] for x in (at, below, candidates))
    # Some positions at a time, as a frequent word can be the prefix of many windows.
    cuts = np.flatnonzero(np.diff(np.cumsum(candidates) // PAIRS_AT_ONCE)) + 1
    for places, low, n in zip(*(np.split(x, cuts) for x in (at, below, candidates))):
        window = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        start = np.repeat(places, n) - index.offset[window]
        fits = (start >= 0) & (start + index.length[window] <= len(words))
        start, window = start[fits], window[fits]
        for k in range(int(index.length.max())):
            short = k >= index.length[window]
            equal = short | (words[np.where(short, 0, start + k)] == index.words[index.start[window] + k])
            start, window = start[equal], window[equal]
        yield start, window


def spans_in(texts: Iterable[str | None], index: Index) -> list[list[dict]]:
    """For each text the runs of words covered by windows, one list of runs for each item."""
    # An unknown word after each text keeps windows inside it.
    coded = [np.fromiter(chain(map(index.numbers.get, words_of(t), repeat(-1)), (-1,)), np.int32) for t in texts]
    begins = np.cumsum([0, *map(len, coded)])
    runs: list[dict[str, list[list[int]]]] = [defaultdict(list) for _ in coded]
    if len(index.start) and coded:
        for start, window in windows_in(np.concatenate(coded), index):
            order = np.argsort(start, kind="stable")
            start, window = start[order], window[order]
            text = np.searchsorted(begins, start, "right") - 1
            firsts = start - begins[text]
            for t, first, last, w in zip(text.tolist(), firsts.tolist(), (firsts + index.length[window]).tolist(), window):
                for item in index.holders[index.held[w]:index.held[w + 1]]:
                    own = runs[t][index.names[item]]
                    if own and first <= own[-1][1]:
                        own[-1][1] = max(last, own[-1][1])
                        own[-1][0] = min(first, own[-1][0])
                    else:
                        own.append([first, last])
    return [[{"item": name, "first": a, "last": b} for name, found in own.items() for a, b in found] for own in runs]


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    """The items as (id, text), in blocks of bounded size."""
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"),
                             F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    total = items.agg(F.sum(F.octet_length("body") + 16)).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == block)
        yield [(r.item, r.body) for r in part.collect()]


def _spans_function(held):
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(spans_in(texts, held.value), dtype=object)

    return spans


def with_spans(rows: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
               item_text: str = "text", size: int = WINDOW) -> DataFrame:
    """``rows`` with a column ``__spans``: the runs of words shared with benchmark items."""
    spark = rows.sparkSession
    result = None
    for items in _item_blocks(benchmark, item_id, item_text):
        vocabulary = frozenset(w for _, text in items for w in words_of(text))
        held = spark.sparkContext.broadcast(prefix_index(items, size, word_rarity(rows, text_col, vocabulary)))
        spans = _spans_function(held)(F.col(text_col))
        if result is None:
            result = rows.withColumn("__spans", spans)
        else:
            result = stored(result, "benchmark-spans").withColumn("__spans", F.concat("__spans", spans))
    return result if result is not None else rows.withColumn("__spans", F.array().cast(SPANS))


def contamination_report(rows: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text", size: int = WINDOW) -> DataFrame:
    """One row per document: its words, the words hit, and the items found.

    Null and empty texts have no words and hit nothing. A repeated row is
    reported each time. ``items_sha256`` digests the sorted, comma-joined ids
    of the items found.
    """
    @F.pandas_udf("n_hit long, n_items long, items_sha256 string")
    def summary(found: pd.Series) -> pd.DataFrame:
        out = []
        for spans in found:
            covered, end = 0, 0
            for first, last in sorted((s["first"], s["last"]) for s in spans):
                covered += max(0, last - max(first, end))
                end = max(end, last)
            names = sorted({s["item"] for s in spans})
            out.append((covered, len(names), sha256(",".join(names).encode()).hexdigest()))
        return pd.DataFrame(out, columns=["n_hit", "n_items", "items_sha256"])

    @F.pandas_udf("long")
    def n_words(texts: pd.Series) -> pd.Series:
        return pd.Series([len(words_of(t)) for t in texts], dtype="int64")

    slim = rows.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return (with_spans(slim, benchmark, size=size)
            .select("doc_id", n_words("text").alias("n_words"), summary("__spans").alias("s"))
            .select("doc_id", "n_words", "s.*", (F.col("s.n_hit") > 0).alias("contaminated")))


def without_contaminated(rows: DataFrame, benchmark: DataFrame, text_col: str = "text",
                         size: int = WINDOW) -> DataFrame:
    """The rows that share no window with the benchmark, with all their columns."""
    return (with_spans(rows, benchmark, text_col, size=size)
            .where(F.size("__spans") == 0).drop("__spans"))
