"""Align the tokens of two tokenizers and count which tokens go together.

A byte-level vocabulary (side A) and a piece model (side B) cut the same bytes.
Where tokens of both end at one byte, a group ends, and the two tokens that end
there are linked. How often a pair is linked in the whole corpus says how well
the tokens match.

Counting works on sorted runs, as an external sort does. Every batch of texts
writes, for each radix of the B id, one compressed run with the pairs in B order
and the texts that hold them. Runs are merged with a heap, a bounded number at a
time, until each radix has one list of counts. That list is in B order, so the
highest count of every B token comes out of the same walk. The runs are then read
again beside these lists, and every text gets the counts of its own links.

No run or list is larger than a batch of texts or the pairs of the vocabularies,
however common a token is.
"""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import pack_numbers, stored, unpack_numbers
from millrace.llm.packing import SPLIT

# Runs for each batch of texts: B ids are dealt by their remainder.
RADIX = 8
# About as many runs are merged at once.
FAN_IN = 256
# About as many runs are read beside one copy of the counts.
RUNS_BESIDE = 32
# Characters of text in a batch, which has one text at least.
BATCH_CHARS = 4_000_000
CACHED_WORDS = 400_000
RUN_TYPES = {"radix": pa.int32(), "pairs": pa.binary(), "places": pa.binary()}

# Tokens of both sides start at a single space between two words.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
PIECE_SPACE = "\u2581"


def common_ends(a_bytes: list[bytes], b_bytes: list[bytes]) -> Iterator[tuple[int, int]]:
    """How many tokens of each side lie before every byte where tokens of both end."""
    a_ends = {end: i for i, end in enumerate(accumulate(map(len, a_bytes)), 1)}
    for j, end in enumerate(accumulate(map(len, b_bytes)), 1):
        if end in a_ends:
            yield a_ends[end], j


class Aligner(dict):
    """Gives each word, with the white space around it, a number under which its alignment is kept.

    ``groups`` has the text of a word's groups, or None if its tokens don't spell
    it; ``sizes`` its numbers of A tokens, B tokens and links, and ``pairs`` the
    linked ids of all words in turn, each as ``b * size_a + a``.
    """

    def __init__(self, ranks: bytes, pieces: bytes):
        lines = (line.split() for line in ranks.splitlines() if line)
        ids = {base64.b64decode(token): int(i) for token, i in lines}
        self.a_bytes = {i: token for token, i in ids.items()}
        self.size_a = 1 + max(self.a_bytes)
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={}, mergeable_ranks=ids)
        self.b = b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [bytes.fromhex(b.id_to_piece(i)[3:5]) if b.is_byte(i)
                        else b.id_to_piece(i).replace(PIECE_SPACE, " ").encode() for i in range(b.get_piece_size())]
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.groups: list[str | None] = []
        self.sizes, self.pairs = array("q"), array("q")

    def __missing__(self, word: str) -> int:
        spelled = (" " + word).encode()
        a, b = self.a.encode_ordinary(" " + word), self.b.encode(word)
        a_bytes, b_bytes = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        groups, links = None, []
        if b"".join(a_bytes) == spelled == b"".join(b_bytes):
            parts, i, k = [], 0, 0
            for j, m in common_ends(a_bytes, b_bytes):
                parts.append(",".join(map(str, a[i:j])) + "|" + ",".join(map(str, b[k:m])))
                links.append(b[m - 1] * self.size_a + a[j - 1])
                i, k = j, m
            groups = ";".join(parts)
        self[word] = number = len(self.groups)
        self.groups.append(groups)
        self.sizes.extend((len(a), len(b), len(links)))
        self.pairs.extend(links)
        return number

    def align(self, text: str | None) -> tuple[list[int], str]:
        """The numbers of a text's words and the digest of its groups; nothing for a text without tokens."""
        if not text:
            return [], ""
        words = list(map(self.__getitem__, WORD_START.split(text)))
        groups = [self.groups[w] for w in words]
        return ([], "") if None in groups else (words, sha256(";".join(groups).encode()).hexdigest())


@lru_cache(maxsize=1)
def aligner(ranks: bytes, pieces: bytes) -> Aligner:
    return Aligner(ranks, pieces)


def batches_of_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``BATCH_CHARS`` of text."""
    for batch in batches:
        chars = np.cumsum([len(t or "") for t in batch.column("text").to_pylist()])
        starts = np.flatnonzero(np.diff(chars // BATCH_CHARS, prepend=-1)) if batch.num_rows else []
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def aligned_texts(texts: DataFrame, ranks_file: str, piece_file: str) -> DataFrame:
    """A row for each text, without ``radix``, and the sorted runs of every batch.

    A run has its distinct pairs with their links in ``pairs``, and in ``places``
    the place of a pair in the run, a text of the batch that holds it, and how
    many times. ``row`` numbers texts; a run has the
    number of its batch's first text.
    """
    files = []
    for path in (ranks_file, piece_file):
        with open(path, "rb") as f:
            files.append(f.read())
    vocabularies = texts.sparkSession.sparkContext.broadcast(tuple(files))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    text_names = ["n_a", "n_b", "n_links"]
    schema = (f"row long, doc_id {id_type}, n_a long, n_b long, n_links long, groups_sha256 string, "
              "radix int, pairs binary, places binary")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(*vocabularies.value)
        row = TaskContext.get().partitionId() << 33
        for batch in batches_of_texts(batches):
            if len(known) > CACHED_WORDS:
                known.forget()
            aligned = [known.align(t) for t in batch.column("text").to_pylist()]
            n = len(aligned)
            words = np.fromiter((w for found, _ in aligned for w in found), np.int64)
            text = np.repeat(np.arange(n), [len(found) for found, _ in aligned])
            sizes, links = np.array(known.sizes).reshape(-1, 3), np.array(known.pairs)
            per_text = [np.bincount(text, sizes[words, i], n).astype(np.int64) for i in range(3)]
            count = sizes[words, 2]
            first = (np.cumsum(sizes[:, 2]) - sizes[:, 2])[words]
            at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
            # Pairs in B order, and texts in order within each pair.
            held, times = np.unique(links[at] * n + np.repeat(text, count), return_counts=True)
            pair, holder = np.divmod(held, n)
            radix = pair // known.size_a % RADIX
            runs = []
            for r in range(RADIX):
                own = radix == r
                pairs, place = np.unique(pair[own], return_inverse=True)
                total = np.bincount(place, times[own]).astype(np.int64)
                runs.append((row, r, pack_numbers(pairs, total), pack_numbers(place, holder[own], times[own])))
            yield pa.RecordBatch.from_pydict(
                {"row": pa.array(np.arange(row, row + n)), "doc_id": batch.column("doc_id")}
                | {name: pa.array(x) for name, x in zip(text_names, per_text)}
                | {"groups_sha256": pa.array([digest for _, digest in aligned], pa.string())}
                | {name: pa.nulls(n, kind) for name, kind in RUN_TYPES.items()})
            yield pa.RecordBatch.from_pydict(
                {"row": pa.array([r[0] for r in runs]), "doc_id": pa.nulls(RADIX, batch.column("doc_id").type)}
                | {name: pa.nulls(RADIX, pa.int64()) for name in text_names}
                | {"groups_sha256": pa.nulls(RADIX, pa.string())}
                | {name: pa.array([r[i] for r in runs], kind) for i, (name, kind) in enumerate(RUN_TYPES.items(), 1)})
            row += n

    return texts.mapInArrow(align, schema)


def merge_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """One run of all pairs in ``runs`` with the sums of their links."""
    streams = (zip(*unpack_numbers(packed, 2).tolist()) for packed in runs["pairs"])
    merged = [(pair, sum(n for _, n in same)) for pair, same in groupby(heapq.merge(*streams), itemgetter(0))]
    pairs, links = np.array(merged, np.int64).reshape(-1, 2).T
    return pd.DataFrame({"radix": runs["radix"].iloc[:1], "part": runs["part"].iloc[:1],
                         "pairs": [pack_numbers(pairs, links)]})


def count_pairs(runs: DataFrame, batches: int) -> DataFrame:
    """``radix, pairs``: one run for each radix with the links of all pairs."""
    runs, parts = runs.select("radix", F.col("row").alias("part"), "pairs"), batches
    while True:
        parts = -(-parts // FAN_IN)
        dealt = runs.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(parts)))
        runs = stored(dealt.groupBy("radix", "part").applyInPandas(
            merge_runs, "radix int, part long, pairs binary"), "pair-counts")
        if parts <= 1:
            return runs.drop("part")


def links_by_text(runs: pd.DataFrame, counted: pd.DataFrame, size_a: int) -> pd.DataFrame:
    """For every text of ``runs``, its links with the highest count of their B token, and the sum of counts."""
    pairs, links = unpack_numbers(counted["pairs"].iloc[0], 2)
    # Pairs of one B token follow each other.
    b = pairs // size_a
    starts = np.flatnonzero(np.diff(b, prepend=-1))
    highest = np.repeat(np.maximum.reduceat(links, starts), np.diff(starts, append=len(b))) if len(b) else links
    out = []
    for row, packed, places in runs[["row", "pairs", "places"]].itertuples(index=False):
        place, text, times = unpack_numbers(places, 3)
        at = np.searchsorted(pairs, unpack_numbers(packed, 2)[0])[place]
        best = np.bincount(text, times * (links[at] == highest[at]))
        order = np.argsort(text, kind="stable")
        firsts = np.flatnonzero(np.diff(text[order], prepend=-1))
        if len(firsts):
            held = text[order][firsts]
            out.append(pd.DataFrame({"row": row + held, "n_best": best[held].astype(np.int64),
                                     "count_sum": np.add.reduceat((times * links[at])[order], firsts)}))
    return pd.concat(out) if out else pd.DataFrame({"row": [], "n_best": [], "count_sum": []}, dtype=np.int64)


def align_tokenizers(rows: DataFrame, ranks_file: str, piece_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers match in every text.

    ``ranks_file`` has the merge ranks of a byte-level vocabulary (A) and
    ``piece_file`` a piece model (B) that starts a text with a space. Returns
    ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.
    ``n_best`` counts links whose pair is the most frequent of its B token in all
    texts, ties included, and ``count_sum`` adds up how frequent the pairs are.

    A null or empty text, or one that the tokens of a side don't spell exactly,
    has no tokens and an empty digest. Names of special tokens are plain text.
    Repeated rows count each time; other columns are ignored. An empty table
    gives no rows.
    """
    texts = rows.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    aligned = stored(aligned_texts(texts, ranks_file, piece_file), "aligned-texts")
    runs = aligned.where("radix is not null").select("radix", "row", "pairs", "places")
    batches = runs.where("radix = 0").count()
    counted = count_pairs(runs, batches)
    copies = -(-batches // RUNS_BESIDE)
    beside = counted.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(copies - 1, 0)).cast("long"))))
    with open(ranks_file, "rb") as f:
        size_a = 1 + max(int(line.split()[1]) for line in f if line.strip())

    def score(some: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        return links_by_text(some, counts, size_a)

    by_text = (runs.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(max(copies, 1))))
               .groupBy("radix", "part").cogroup(beside.groupBy("radix", "part"))
               .applyInPandas(score, "row long, n_best long, count_sum long")
               .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    none = F.lit(0).cast("long")
    return aligned.where("radix is null").select("row", "doc_id", "n_a", "n_b", "n_links", "groups_sha256").join(
        by_text, "row", "left").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
