"""Exact copies, near copies and repeated passages against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from millrace.llm import common, exact_dedup, simhash, suffix_dedup
from millrace.llm.suffix_sort import suffix_array

SCHEMA = "doc_id long, text string, n int, key1 string, salt int, bits int, first string"


def table(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", 2, 3, "y") for i, t in rows], SCHEMA)


def made_up_rows():
    rng = random.Random(3)
    words = ["alpha", "Beta", "gamma", "délta", "eps", "zeta", "eta", "theta"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(30)) for _ in range(n))
    passage, base = prose(90), prose(400)
    rows = [(i, prose(rng.randrange(1, 200))) for i in range(40)]
    rows += [(50 + i, prose(20) + passage + prose(rng.randrange(40))) for i in range(6)]
    rows += [(60, base), (61, base.upper()), (62, base), (62, base), (63, base + " more"), (64, base[:-3])]
    rows += [(70, None), (71, ""), (None, "no id"), (None, "no id"), (None, None), (72, "ab" * 700), (73, "x" * 401),
             (74, "long " * 30_000), (75, "É"), (76, "é"), (77, " \t\n")]
    return rows


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("large", [1000, 15])
def test_exact_copies(spark, monkeypatch, large):
    monkeypatch.setattr(common, "LARGE_GROUPS", large)
    rows = made_up_rows()
    got = exact_dedup.duplicate_report(table(spark, rows)).collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[fold(t)].append(i)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            expected[i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(hashlib.sha256(t.encode()).hexdigest() for t in groups)
    kept = exact_dedup.without_duplicates(table(spark, rows))
    assert kept.columns == SCHEMA.replace(",", "").split()[::2]
    assert Counter(fold(r.text) for r in kept.collect()) == Counter(list(groups))


def test_rows_of_one_large_group_stay_spread(spark):
    members = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id) key")
    groups = common.stored(members.groupBy("key").agg(F.count("id").alias("n"), F.max("id").alias("last")), "groups")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = common.join_groups(members, groups, "key", "n", spread_by="id")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert joined.where("last = if(key = -1, 8997, id) and n = if(key = -1, 3000, 1)").count() == 9000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(sizes) > 1 and max(sizes) < 1.5 * np.median(sizes)


def fingerprint(spark, text, words):
    tokens = [t for t in re.split("[\x20\x09-\x0d]+", fold(text)) if t]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [r.h for r in spark.createDataFrame([(s,) for s in shingles], "s string").selectExpr("xxhash64(s) h").collect()]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def components(bits, limit):
    """Labels of a list of fingerprints by comparing all pairs."""
    label = list(range(len(bits)))
    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= limit and label[i] != label[j]:
                a, b = label[i], label[j]
                label = [b if x == a else x for x in label]
    return label


@pytest.mark.parametrize("large", [1000, 15])
def test_near_copies(spark, monkeypatch, large):
    monkeypatch.setattr(common, "LARGE_GROUPS", large)
    rows = made_up_rows()
    got = simhash.near_duplicate_groups(table(spark, rows)).collect()
    assert len(got) == len(rows)
    for text in ("", None, "One", "a b c d e", "É é A a  b\tc\nd"):
        assert simhash.simhash(text) % (1 << 64) == fingerprint(spark, text, 4)
    bits = [simhash.simhash(t) % (1 << 64) for _, t in rows]
    smallest = {}
    for (i, _), label in zip(rows, components(bits, 4)):
        smallest.setdefault(label, []).append(i)
    expected = Counter((i, min((x for x in ids if x is not None), default=None)) for ids in smallest.values() for i in ids)
    assert Counter((r.doc_id, r.component_id) for r in got) == expected
    assert simhash.one_per_group(table(spark, rows)).count() == len(smallest)


def test_links_of_large_groups_are_complete(spark):
    rng = random.Random(5)
    bits = {0}
    while len(bits) < 300:  # a chain of close fingerprints and some distant ones
        bits.add(rng.choice(sorted(bits)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    bits |= {rng.getrandbits(64) for _ in range(50)}
    signed = [b - (1 << 64) if b >> 63 else b for b in sorted(bits)]
    links = simhash.close_links(spark.createDataFrame([(b,) for b in signed], "bits long"), chunk=40).collect()
    parent = {b: b for b in signed}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for link in links:
        assert ((link.src ^ link.dst) % (1 << 64)).bit_count() <= 4
        parent[root(link.src)] = root(link.dst)
    labels = components([b % (1 << 64) for b in signed], 4)
    assert len({root(b) for b in signed}) == len(set(labels))
    assert len(set(zip(map(root, signed), labels))) == len(set(labels))


def test_suffix_array():
    rng = random.Random(1)
    for size in list(range(12)) * 20 + [300, 2000]:
        text = bytes(rng.choice(b"ab" if size % 2 else b"abc\0") for _ in range(size))
        assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(range(size), key=lambda i: text[i:])


def window_cases():
    """Stretches that share an anchor, some of them several times, and their repeated windows."""
    rng = random.Random(11)
    junk = lambda n: bytes(rng.randrange(256) for _ in range(n))
    anchor, passage = junk(100), junk(900)
    data = [junk(rng.randrange(300)) + passage[rng.randrange(200):400] + anchor + passage[400:rng.randrange(500, 900)]
            + junk(rng.randrange(300)) for _ in range(12)]
    data += [anchor * 9, junk(50) + anchor * 6 + junk(40), junk(300) + anchor + junk(300)]
    frame = pd.DataFrame({"data": data, "anchor": suffix_dedup.Hashes(anchor).fixed(100).view(np.int64)[0],
                          "again": [d.count(anchor) > 1 for d in data]})
    size = suffix_dedup.LENGTH
    times = Counter(d[p:p + size] for d in data for p in range(len(d) - size + 1))
    return frame, [[p for p in range(len(d) - size + 1) if times[d[p:p + size]] > 1] for d in data]


def test_neighbours_in_suffix_order_decide_what_repeats(monkeypatch):
    frame, expected = window_cases()
    assert sum(map(len, expected)) > 1000
    assert [w.tolist() for w in suffix_dedup.repeated_windows(frame)] == expected
    monkeypatch.setattr(suffix_dedup, "suffix_array", lambda symbols: np.random.default_rng(1).permutation(len(symbols)))
    assert [w.tolist() for w in suffix_dedup.repeated_windows(frame)] != expected


@pytest.mark.parametrize("hot", [4000, 1])
def test_repeated_passages(spark, monkeypatch, hot):
    monkeypatch.setattr(suffix_dedup, "HOT", hot)
    rows, size = made_up_rows(), suffix_dedup.LENGTH
    texts = [(t or "").encode() for _, t in rows]
    times = Counter(t[p:p + size] for t in texts for p in range(len(t) - size + 1))
    expected = Counter()
    for (i, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for p in range(len(t) - size + 1):
            if times[t[p:p + size]] > 1:
                gone[p:p + size] = b"\1" * size
        expected[i, len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                 bytes(b for b, g in zip(t, gone) if not g)] += 1
    got = suffix_dedup.without_repeats(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == expected


def test_empty_tables(spark):
    none = table(spark, [])
    assert exact_dedup.duplicate_report(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert suffix_dedup.without_repeats(none).count() == 0


def test_close_links_never_broadcasts_the_table_of_keys(spark, tmp_path):
    # A small file, so that every estimate made from its size is small too.
    spark.range(1000).select(F.xxhash64("id").alias("bits")).write.parquet(f"{tmp_path}/bits")
    links = simhash.close_links(spark.read.parquet(f"{tmp_path}/bits"))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_join_groups_broadcasts_only_the_large_groups(spark, tmp_path):
    members = spark.range(1000).selectExpr("id", "id % 500 key")
    members.groupBy("key").agg(F.count("id").alias("n")).write.parquet(f"{tmp_path}/groups")
    joined = common.join_groups(members, spark.read.parquet(f"{tmp_path}/groups"), "key", "n", spread_by="id")
    assert joined._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange") == 1
