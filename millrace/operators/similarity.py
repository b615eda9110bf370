"""Near-duplicate detection: byte shingles, MinHash banding, exact Jaccard."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# So many bits of so many MinHash values travel with a content's band keys.
SKETCH_BITS = 4
SKETCHED = 64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(content: bytes, width: int) -> np.ndarray:
    """Distinct ``width``-byte substrings of a content, as sorted 64-bit hashes.

    Content shorter than ``width`` bytes is one shingle of its own.
    """
    data = np.frombuffer(content, np.uint8)
    width = min(width, len(data))
    hashes = np.full(len(data) - width + 1, width, np.uint64)
    for i in range(width):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + data[i:i + len(hashes)]
    return np.unique(mixed(hashes))


def minhash_band_keys(contents: DataFrame, bands: int, rows: int, width: int) -> DataFrame:
    """One key per (content, band) from ``bands * rows`` MinHash values.

    The i-th MinHash of a set is the minimum of its shingles' hashes times the
    i-th odd factor; ``rows`` consecutive values hash into one band key. Returns
    ``cid, n`` (the set size), ``sketch``, ``band`` and ``key``. ``sketch`` holds
    the lowest ``SKETCH_BITS`` bits of the first ``SKETCHED`` MinHash values: all
    first bits in one number, all second bits in the next and so on.
    """
    factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signed = []
            for content in batch["content"]:
                found = shingles(content, width)
                minima = np.array([(found * factor).min() for factor in factors])
                keys = np.zeros(bands, np.uint64)
                for values in minima.reshape(bands, rows).T:
                    keys = mixed(keys ^ values) + np.uint64(1)
                bits, first = np.zeros((SKETCH_BITS, SKETCHED), np.uint8), minima[:SKETCHED]
                for bit in range(SKETCH_BITS):
                    bits[bit, :len(first)] = first >> np.uint64(bit) & np.uint64(1)
                sketch = np.packbits(bits, axis=1, bitorder="little").view(np.int64).ravel()
                signed.append((len(found), sketch, keys.view(np.int64)))
            yield pd.DataFrame(signed, columns=["n", "sketch", "keys"]).assign(cid=batch["cid"].to_numpy())

    cid = contents.schema["cid"].dataType.simpleString()
    return (contents.select("cid", "content")
            .mapInPandas(sign, f"cid {cid}, n long, sketch array<long>, keys array<long>")
            .select("cid", "n", "sketch", F.posexplode("keys").alias("band", "key")))


def sketches_differ(a: str, b: str) -> F.Column:
    """In how many MinHash values two sketches differ."""
    return F.expr("bit_count(" + " | ".join(f"({a}[{i}] ^ {b}[{i}])" for i in range(SKETCH_BITS)) + ")")


def most_differences(threshold: float, hashes: int) -> float:
    """More MinHash values than this differ in fewer than one in 100,000 pairs at ``threshold``."""
    chance = (1 - threshold) * (1 - 0.5 ** SKETCH_BITS)
    return hashes * chance + 4.5 * math.sqrt(hashes * chance * (1 - chance))


def size_class(n: F.Column, threshold: float) -> F.Column:
    """Class of a set size such that sets able to reach ``threshold`` are at
    most one class apart.

    Jaccard similarity is at most ``min(|A|, |B|) / max(|A|, |B|)``, so sizes of
    a qualifying pair differ by at most a factor ``1 / threshold``: with classes
    of width ``log(1 / threshold)`` in log size, their classes differ by at
    most one. The width is widened by a relative 1e-9 so that rounding in the
    logarithms never puts a pair at the exact ratio two classes apart. At
    threshold 1 the class is the size itself.
    """
    if threshold >= 1:
        return n.cast("long")
    return F.floor(F.log(n.cast("double")) / F.lit(math.log(1 / threshold) * (1 + 1e-9)))


def candidate_pairs(contents: DataFrame, threshold: float, bands: int = 20, rows: int = 4,
                    width: int = 5) -> DataFrame:
    """Pairs ``cid_a < cid_b`` that may have a Jaccard similarity of ``threshold``.

    They share at least one MinHash band (a pair with similarity J does with
    probability ``1 - (1 - J**rows)**bands``: above 0.9999 at J = 0.8 for the
    defaults) and adjacent size classes, which drops only pairs that cannot reach
    the threshold. Pairs whose MinHash values differ too often for the threshold are
    left out while buckets are joined, so texts that share just their vocabulary
    are not stored as pairs.
    """
    keys = minhash_band_keys(contents, bands, rows, width).withColumn("cls", size_class(F.col("n"), threshold))
    # Each content probes its own size class and the one below, so a bucket
    # pairs only contents whose sizes allow the threshold. Within one class a
    # pair is kept once by cid order; across classes the smaller class is a.
    a = keys.select("cid", "band", "key", "cls", "sketch").alias("a")
    b = keys.select("cid", "band", "key", "cls", "sketch",
                    F.explode(F.array(F.col("cls"), F.col("cls") - 1)).alias("probe")).alias("b")
    on = ((F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
          & (F.col("a.cls") == F.col("b.probe"))
          & ((F.col("b.probe") != F.col("b.cls")) | (F.col("a.cid") < F.col("b.cid")))
          & (sketches_differ("a.sketch", "b.sketch") <= most_differences(threshold, min(SKETCHED, bands * rows))))
    return (a.join(b, on)
            .select(F.least("a.cid", "b.cid").alias("cid_a"), F.greatest("a.cid", "b.cid").alias("cid_b"))
            .distinct())


def similar_pairs(contents: DataFrame, threshold: float, bands: int = 20, rows: int = 4,
                  width: int = 5) -> DataFrame:
    """Pairs of distinct contents whose shingle sets have Jaccard >= ``threshold``.

    The similarity of each of the ``candidate_pairs`` is computed exactly from the
    two shingle sets. The contents travel to it as text, which is much smaller than
    the sets. Returns ``cid_a < cid_b`` and ``similarity``.
    """
    candidates = candidate_pairs(contents, threshold, bands, rows, width)
    left, right = (contents.select(F.col("cid").alias(f"cid_{x}"), F.col("content").alias(x)) for x in "ab")

    @F.pandas_udf("double")
    def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
        def score(x: bytes, y: bytes) -> float:
            x, y = shingles(x, width), shingles(y, width)
            common = len(np.intersect1d(x, y, assume_unique=True))
            return common / (len(x) + len(y) - common)

        return pd.Series(map(score, a, b), dtype=float)

    scored = candidates.join(left, "cid_a").join(right, "cid_b")
    return scored.select("cid_a", "cid_b", jaccard("a", "b").alias("similarity")).where(F.col("similarity") >= threshold)
