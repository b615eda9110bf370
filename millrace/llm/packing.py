"""Pack tokenised documents into as few fixed-length sequences as possible.

A document is its token ids and one end token. Only a document longer than a
sequence is cut, into full sequences; what is left over is its first piece.

Full pieces are sequences of their own. The others are dealt at random into
groups of about ``GROUP`` pieces, and each group is packed by itself, which
wastes at most part of one sequence in a group. A group starts with best-fit
decreasing; then a local search exchanges pieces between underfull sequences.
It moves a piece, swaps one for one, or swaps two for one, always so that the
sum of squared fills grows. That drains the emptiest sequences until they are
gone, and it ends when a pass empties none.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections import defaultdict
from functools import lru_cache
from itertools import combinations
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import stored

SEQUENCE = 1024
END_ID = 2
GROUP = 5000

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space inside a run of white space, where cutting the text could change its tokens.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)|  ")
CACHED_WORDS = 200_000


class TokenBytes(dict):
    """Token ids as little-endian 32-bit bytes, remembered by word.

    Tokens never span a single space between two words, so a text can be
    tokenised word by word, each word with the space before it. ``added`` are
    texts that are one token wherever they stand, with their ids.
    """

    def __init__(self, ranks: bytes, added: tuple[tuple[str, int], ...] = ()):
        self.added = {text: array("I", [i]).tobytes() for text, i in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.at_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                                          mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})

    def __missing__(self, text: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(text)).tobytes()
        if len(text) < 40:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[text] = ids
        return ids

    def of(self, text: str) -> bytes:
        if self.at_added and self.at_added.search(text):
            return b"".join(self.added[part] if i % 2 else self.between(part)
                            for i, part in enumerate(self.at_added.split(text)))
        return self.between(text)

    def between(self, text: str) -> bytes:
        """The ids of a text without added tokens."""
        if "\0" in text or INNER_SPACE.search(text):
            return array("I", self.encoding.encode_ordinary(text)).tobytes()
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))


@lru_cache(maxsize=1)
def token_bytes(ranks: bytes, added: tuple[tuple[str, int], ...] = ()) -> TokenBytes:
    return TokenBytes(ranks, added)


def read_vocabulary(ranks_file: str) -> tuple[bytes, tuple[tuple[str, int], ...]]:
    """The merge ranks, and the added tokens of the ``.json`` tokenizer file beside them."""
    with open(ranks_file, "rb") as f:
        ranks = f.read()
    with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as f:
        tokens = json.load(f)["added_tokens"]
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in tokens):
        raise ValueError("added tokens that depend on the text around them are not supported")
    return ranks, tuple((t["content"], t["id"]) for t in tokens)


def pieces_of(ids: bytes, sequence: int) -> list[dict]:
    """The pieces of one document, given its ids as 4-byte numbers."""
    total = len(ids) // 4
    first = (total - 1) % sequence + 1
    cuts = [0, *range(first, total + 1, sequence)]
    return [{"piece": i, "start": a, "length": b - a, "ids_crc32": crc32(ids[4 * a:4 * b])}
            for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def token_pieces(rows: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                 sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    ``ranks_file`` is a vocabulary file of byte-level merge ranks. The tokenizer
    file of the same name that ends in ``.json`` names the added tokens.
    """
    vocabulary = rows.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_file))
    end = array("I", [end_id]).tobytes()

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def cut(texts: pd.Series) -> pd.Series:
        tokens = token_bytes(*vocabulary.value)
        return pd.Series([pieces_of(tokens.of(t or "") + end, sequence) for t in texts], dtype=object)

    return (rows.select(F.col(id_col).alias("doc_id"), F.explode(cut(F.col(text_col))).alias("p"))
            .select("doc_id", "p.*"))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing; returns bins of positions in ``lengths``."""
    bins: list[list[int]] = []
    open_bins: dict[int, list[int]] = {}
    free_sizes = 0  # bit f is set while a bin with f free places exists
    for at in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[at]
        fitting = free_sizes >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            b = open_bins[free].pop()
            if not open_bins[free]:
                free_sizes ^= 1 << free
        else:
            free, b = capacity, len(bins)
            bins.append([])
        bins[b].append(at)
        if free > size:
            open_bins.setdefault(free - size, []).append(b)
            free_sizes |= 1 << (free - size)
    return bins


def exchange(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Improve a packing by exchanges that increase the sum of squared fills.

    Bins are drained from the emptiest on. What a bin gives away, one piece or
    two, goes to the bin that it fills best, which may give one piece back.
    """
    fills = [sum(lengths[i] for i in b) for b in bins]
    # For each size, the bins with room for it once they give back a piece (or none).
    places: dict[int, dict[tuple[int, int | None], None]] = defaultdict(dict)
    sizes = 0  # bit n is set while places[n] has entries

    def rooms(t: int):
        free = capacity - fills[t]
        return [(free, (t, None))] + [(free + lengths[i], (t, i)) for i in bins[t]]

    def enter(t: int) -> None:
        nonlocal sizes
        if 0 < fills[t] < capacity:
            for room, place in rooms(t):
                places[room][place] = None
                sizes |= 1 << room

    def leave(t: int) -> None:
        nonlocal sizes
        if 0 < fills[t] < capacity:
            for room, place in rooms(t):
                del places[room][place]
                if not places[room]:
                    sizes ^= 1 << room

    def best_place(given: int, source_fill: int) -> tuple[int, int | None] | None:
        fitting = sizes >> given
        room = given
        while fitting:
            step = (fitting & -fitting).bit_length() - 1
            room, fitting = room + step, fitting >> step
            if capacity - (room - given) <= source_fill:
                return None  # from here on the squared fill would not grow
            for t, back in places[room]:
                if back is None or lengths[back] < given:
                    return t, back
            room, fitting = room + 1, fitting >> 1
        return None

    def give(source: int) -> bool:
        own = bins[source]
        gifts = {lengths[i]: (i,) for i in own}
        for a, b in combinations(own, 2):
            gifts.setdefault(lengths[a] + lengths[b], (a, b))
        for given, gift in sorted(gifts.items(), reverse=True):
            place = best_place(given, fills[source]) if given <= capacity else None
            if place:
                target, back = place
                leave(target)
                for i in gift:
                    own.remove(i)
                    bins[target].append(i)
                if back is not None:
                    bins[target].remove(back)
                    own.append(back)
                    given -= lengths[back]
                fills[target] += given
                fills[source] -= given
                enter(target)
                return True
        return False

    for t in range(len(bins)):
        enter(t)
    emptied = True
    while emptied:
        emptied = False
        for source in sorted(range(len(bins)), key=fills.__getitem__):
            if 0 < fills[source] < capacity:
                leave(source)
                while bins[source] and give(source):
                    pass
                emptied |= not bins[source]
                enter(source)
    return [b for b in bins if b]


def packed(pieces: DataFrame, sequence: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in its sequence."""
    marked = stored(pieces.withColumn("__key", F.monotonically_increasing_id()), "token-pieces")
    partial = marked.where(F.col("length") < sequence)
    groups = max(1, -(-partial.count() // group))
    columns = pieces.columns

    def pack(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("__key", ignore_index=True)
        lengths = batch["length"].tolist()
        numbers, offsets = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        for number, members in enumerate(exchange(best_fit(lengths, sequence), lengths, sequence)):
            at = 0
            for i in members:
                numbers[i], offsets[i] = number, at
                at += lengths[i]
        # Below zero, so that they differ from the numbers of full pieces.
        first = batch["__group"].iloc[0] * (1 << 32)
        return batch[columns].assign(sequence_id=-1 - first - numbers, offset=offsets)

    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"
    mixed = (partial.withColumn("__group", F.pmod(F.xxhash64("__key"), F.lit(groups)))
             .groupBy("__group").applyInPandas(pack, schema))
    whole = marked.where(F.col("length") >= sequence).select(
        *columns, F.col("__key").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return whole.unionByName(mixed)


def pack_documents(rows: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                   sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Where every piece of every document goes.

    A null or empty text is one piece that holds just the end token. Repeated
    rows are packed each time; an empty table gives an empty result. Other
    columns are ignored.
    """
    return packed(token_pieces(rows, ranks_file, id_col, text_col, sequence, end_id), sequence)
