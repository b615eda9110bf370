"""Find phrases whose words occur together more often than their parts suggest.

Every word starts one *gram*: itself and up to three words after it in the same
piece of text. In a list of all grams in word order, those that begin with one
phrase follow each other, so one walk counts phrases of every length.

The list is built as an external sort. Batches of texts write sorted, compressed
runs, cut at the same places of the order, and a task merges the runs between
two of these places. The places come from a sample and only set how much work a
task gets: a word or pair that begins very many grams fills several ranges, and
phrases at the edge of a range are added up afterwards.

Frequent phrases are then read in prefix order, by the words that begin them, and
in suffix order, by those that end them. Each order is merged in step with the
sorted counts, which gives the counts of a phrase's parts and of the phrases
that extend it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.common import LOWER, UPPER, pack_numbers, stored, unpack_numbers

MAX_WORDS = 4
MIN_COUNT = 30
# A phrase is a part of a longer one that has this share of its occurrences, in percent.
ABSORBED = 80
SCALE = 2_000_000

# Texts are cut into pieces at these characters.
BREAKS = ".,;:!?\n\v\f\r"
BREAK = "!"
PREPARED = bytes.maketrans((UPPER + BREAKS + "\t").encode(), (LOWER + BREAK * len(BREAKS) + " ").encode())

# Characters of text in a batch, which has one text at least, and in the grams of a range.
BATCH_CHARS = 3_000_000
RANGE_CHARS = 8_000_000
# Where a range should end is found from a share of the texts, with about so many of their grams.
SAMPLE = 0.05
SAMPLED = 50
SEED = 5

Gram = Sequence[str]


class Grams:
    """Distinct grams in word order: ``words`` are sorted, ``columns`` has their numbers and ``counts``.

    Number 0 stands for no word, after the end of a piece.
    """

    def __init__(self, words: list[str], columns: np.ndarray, counts: np.ndarray):
        order = np.lexsort(columns[::-1])
        columns, counts = columns[:, order], counts[order]
        starts = np.flatnonzero((np.diff(columns, axis=1, prepend=-1) != 0).any(axis=0))
        self.words, self.columns = words, columns[:, starts]
        self.counts = np.add.reduceat(counts, starts) if len(starts) else counts

    def place(self, gram: Gram) -> int:
        """How many grams come before ``gram``."""
        start, end = 0, self.columns.shape[1]
        for word, column in zip(gram, self.columns):
            number = bisect_left(self.words, word)
            start, end = start + np.searchsorted(column[start:end], [number, number + 1])
            if number == len(self.words) or self.words[number] != word:
                return start
        return start

    def run(self, start: int, end: int) -> tuple[bytes, bytes]:
        """The grams from ``start`` to ``end`` as compressed words and numbers."""
        columns = self.columns[:, start:end]
        used = np.unique(np.append(columns, 0))
        words = "\n".join(self.words[i] for i in used).encode()
        return zstandard.compress(words), pack_numbers(*np.searchsorted(used, columns), self.counts[start:end])


def numbered(words: pa.Array) -> tuple[list[str], np.ndarray]:
    """The distinct words in byte order, and the place of every word among them."""
    encoded = words.dictionary_encode()
    order = pc.array_sort_indices(encoded.dictionary)
    places = np.empty(len(order), np.int32)
    places[order.to_numpy()] = np.arange(len(order), dtype=np.int32)
    return encoded.dictionary.take(order).to_pylist(), places[encoded.indices.to_numpy()]


def grams_of(texts: Iterable[str | None]) -> Grams:
    """The grams of some texts."""
    joined = BREAK.join(t or "" for t in texts).encode().translate(PREPARED).replace(BREAK.encode(), f" {BREAK} ".encode())
    words = pc.list_flatten(pc.ascii_split_whitespace(pa.array([joined], pa.binary()).cast(pa.string())))
    # An empty word sorts first, and stands for a break.
    ends = pa.array([""] * MAX_WORDS)
    words = pa.concat_arrays([pc.if_else(pc.equal(words, BREAK), "", words), ends])
    names, numbers = numbered(words)
    n = len(numbers) - MAX_WORDS
    columns = [numbers[:n]]
    for i in range(1, MAX_WORDS):
        columns.append(np.where(columns[-1] > 0, numbers[i:n + i], np.int32(0)))
    columns = np.stack(columns)[:, columns[0] > 0]
    return Grams(names, columns, np.ones(columns.shape[1], np.int64))


def texts_by_lang(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[str, pd.Series]]:
    """The texts of one language at a time, about ``BATCH_CHARS`` of them."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            cuts = texts.str.len().fillna(0).cumsum() // BATCH_CHARS
            for _, some in texts.groupby(cuts):
                yield lang, some


def range_starts(texts: DataFrame) -> dict[str, list[Gram]]:
    """For every language, the grams where all ranges but the first start."""
    if (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) < RANGE_CHARS:
        return {}
    # A word has about six characters.
    step = int(SAMPLE * RANGE_CHARS / (6 * SAMPLED))

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, some in texts_by_lang(batches):
            grams = grams_of(some)
            ends = np.cumsum(grams.counts)
            at = np.searchsorted(ends, np.arange(step // 2, ends[-1] if len(ends) else 0, step), "right")
            if len(at):
                yield pd.DataFrame({"lang": lang, "gram": [[grams.words[i] for i in grams.columns[:, k]] for k in at]})

    found = texts.sample(SAMPLE, SEED).mapInPandas(sample, "lang string, gram array<string>").toPandas()
    return {lang: sorted(map(tuple, grams))[SAMPLED::SAMPLED] for lang, grams in found.groupby("lang")["gram"]}


def sorted_runs(texts: DataFrame, starts: dict[str, list[Gram]]) -> DataFrame:
    """``lang, part, words, grams``: the grams of every batch, cut where ranges start."""
    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, some in texts_by_lang(batches):
            grams = grams_of(some)
            cuts = [0, *(grams.place(start) for start in starts.get(lang, [])), len(grams.counts)]
            runs = [(lang, part, *grams.run(*cut)) for part, cut in enumerate(zip(cuts, cuts[1:])) if cut[0] < cut[1]]
            yield pd.DataFrame(runs, columns=["lang", "part", "words", "grams"])

    return texts.mapInPandas(sort, "lang string, part int, words binary, grams binary")


def merge_runs(runs: pd.DataFrame) -> Grams:
    """The grams of sorted runs as one list."""
    words = pc.split_pattern(pa.array([zstandard.decompress(w) for w in runs["words"]], pa.binary()).cast(pa.string()), "\n")
    names, numbers = numbered(pc.list_flatten(words))
    offsets = words.offsets.to_numpy()
    columns, counts = [], []
    for packed, offset in zip(runs["grams"], offsets):
        *places, count = unpack_numbers(packed, MAX_WORDS + 1)
        columns.append(numbers[np.stack(places) + offset])
        counts.append(count)
    return Grams(names, np.concatenate(columns, axis=1), np.concatenate(counts))


def phrases_of_range(runs: pd.DataFrame, min_count: int) -> pd.DataFrame:
    """``lang, phrase, n`` of frequent phrases, and of those at the edge of the range.

    The empty phrase begins every gram, so its count is that of all words.
    """
    grams = merge_runs(runs)
    size = len(grams.counts)
    phrases, counts = [""], [int(grams.counts.sum())]
    changed = np.zeros(size, bool)
    for k, column in enumerate(grams.columns, 1):
        changed |= np.diff(column, prepend=-1) != 0
        starts = np.flatnonzero(changed)
        sums = np.add.reduceat(grams.counts, starts)
        at_edge = (starts == 0) | (np.append(starts[1:], size) == size)
        keep = (column[starts] > 0) & (at_edge | (sums >= min_count))
        phrases += [" ".join([grams.words[i] for i in row]) for row in grams.columns[:k, starts[keep]].T]
        counts += sums[keep].tolist()
    return pd.DataFrame({"lang": runs["lang"].iloc[0], "phrase": phrases, "n": counts})


def count_phrases(texts: DataFrame, min_count: int) -> DataFrame:
    """``lang, phrase, n`` of all phrases with at least ``min_count`` occurrences, and of the empty phrase."""
    runs = stored(sorted_runs(texts, range_starts(texts)), "sorted-runs")

    def count(some: pd.DataFrame) -> pd.DataFrame:
        return phrases_of_range(some, min_count)

    counted = runs.groupBy("lang", "part").applyInPandas(count, "lang string, phrase string, n long")
    return stored(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
                  .where((F.col("n") >= min_count) | (F.col("phrase") == "")), "phrase-counts")


def exact(count: str) -> Column:
    """A count as a decimal, since products may pass 64 bits."""
    return F.col(count).cast("decimal(20,0)")


def collocations(rows: DataFrame, top: int, min_count: int = MIN_COUNT, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to 4 words in every language by how well their words stick together.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase occurs ``a``
    times, its two parts ``l`` and ``r`` times, and the language has ``n`` words.
    ``score`` is ``2,000,000 a / (l + r)``, rounded down, at the cut where it is
    lowest; among equal ones at the first. Ties in rank go to the more frequent
    phrase, then to the first in byte order. A phrase is left out if a longer one
    with at least 80 % of its occurrences contains it.

    Texts are lower-cased (A-Z). A null or empty text has no words, and a null
    language is ``und``. Repeated rows count each time; other columns are
    ignored. An empty table gives no rows.
    """
    texts = rows.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = count_phrases(texts, min_count)
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size")).where("size > 1")

    def part(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    k = F.col("k")
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", "a", "k", part(1, k).alias("head"), part(k + 1, F.col("size") - k).alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")).hint("merge")
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")).hint("merge")
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
              .withColumns({"scaled": exact("a") * SCALE, "parts": exact("l") + exact("r")})
              .withColumn("score", F.expr("scaled div parts")))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # If a longer phrase is frequent enough, so is its part that has one word more than this one.
    extended = (phrases.where("size > 2")
                .select("lang", "a", F.explode(F.array(part(1, F.col("size") - 1), part(2, F.col("size") - 1))).alias("phrase"))
                .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    apart = F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * ABSORBED)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (best.join(extended.hint("merge"), ["lang", "phrase"], "left").where(apart)
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
              .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top))
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
