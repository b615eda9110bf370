"""Packing, sharding, archives, notices, benchmark passages, quality and text scores."""

import os
import pickle
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from millrace.llm import decontamination, licenses, packing, quality, queries, sharding, warc

SCHEMA = "doc_id long, text string, source string, lang string, length int, n_words int, cell int"
ODD = [(None, "no id"), (1, None), (2, ""), (3, "a"), (3, "a"), (4, "word " * 20_000), (5, "a  b \n c\t \x00 d  "), (6, "É" * 900)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "s", None, 1, 2, 3) for i, t in rows], SCHEMA)


def test_tokens_equal_those_of_the_tokenizer_file(odd_dir, spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokens = packing.token_bytes(*packing.read_vocabulary(queries.ranks_path()))
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "b's", " ", "\n", "\t", "12", "é", "!", " ", "\0"]) for _ in range(12)) for _ in range(3000)]
    texts += ["".join(rng.choice(["<|endoftext|>", "<|endoftext", "a", " ", "\n", "|>"]) for _ in range(6)) for _ in range(500)]
    texts += [r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").limit(200).collect()]
    for text, encoded in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(tokens.of(text), "<u4").tolist() == encoded.ids, repr(text[:80])


def test_packed_pieces_fill_sequences(spark):
    rng = random.Random(4)
    rows = ODD + [(i, "w " * rng.randrange(1, 1500)) for i in range(10, 400)]
    got = packing.pack_documents(table(spark, rows), queries.ranks_path()).collect()
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024
    assert Counter(r.doc_id for r in got if r.piece == 0) == Counter(i for i, _ in rows)
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / 1024 + 1
    assert [r.ids_crc32 for r in got if r.doc_id == 2] == [crc32((2).to_bytes(4, "little"))]


def test_exchange_never_needs_more_bins():
    rng = random.Random(6)
    for _ in range(30):
        lengths = [rng.randrange(1, 100) for _ in range(rng.randrange(1, 200))]
        first = packing.best_fit(lengths, 100)
        bins = packing.exchange([list(b) for b in first], lengths, 100)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= 100 for b in bins)
        assert len(bins) <= len(first)


def test_shards_are_balanced_and_mostly_stay(spark):
    rows = ODD + [(i, f"text {i}") for i in range(10, 3000)]
    placed = {n: sharding.balanced_shards(table(spark, rows), n).collect() for n in (8, 9)}
    slots = defaultdict(list)
    for r in placed[8]:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    before, after = ({r.doc_id: r.shard for r in placed[n] if (r.doc_id or 0) >= 10} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 0.45 * len(before)
    assert sharding.balanced_shards(table(spark, []), 8).count() == 0


def test_archives_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK", 3)
    pages = [(i, f"http://www.h{i % 5}.example.com/a?q={i % 7}#x", f"<p>é {i % 9}</p>\r\n\r\n") for i in range(60)]
    pages += [(60, None, None), (61, "http://[bad", ""), (None, "HTTP://H1.example.com", "null id"), (62, "no host", "a\0b")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_index(warc.write_archives(table, scratch), f"{scratch}/index")
    found = warc.read_captures(warc.find_captures(warc.url_keys(table), index, scratch), scratch, payloads=True).collect()
    assert Counter(r.page_id for r in found) == Counter(p[0] for p in pages)
    last = defaultdict(lambda: -1)
    for i, _, html in pages:
        last[html or ""] = max(last[html or ""], -1 if i is None else i)
    by_id = {r.page_id: r for r in found}
    for i, _, html in pages:
        r, keep = by_id[i], last[html or ""]
        assert r.payload_bytes == len((html or "").encode())
        assert (r.record_type, r.refers_to) == (("revisit", keep) if keep not in (-1, i) else ("response", None))
        assert bytes(by_id[r.refers_to if r.refers_to is not None else i].payload) == (html or "").encode()
    one = spark.createDataFrame([("com,example,h1)/a?q=1",), ("com,none)/",)], "url_key string")
    assert {r.page_id for r in warc.find_captures(one, index, scratch).collect()} == {1, 36}


def test_license_notices(spark):
    notices = spark.createDataFrame(list(licenses.NOTICES.items()), "license_id string, text string")
    long = licenses.NOTICES["BSD"].split()
    rows = ODD + [(20, "x " * 77 + licenses.NOTICES["MIT"] + " y" * 9), (21, " ".join(long[:-2])), (22, " ".join(long[:12])),
                  (23, "LICENSED under CC-BY-NC 4.0! " * 3), (24, "Released under the BSD License.")]
    got = licenses.license_notices(table(spark, rows), notices).collect()
    assert {(r.doc_id, r.license_id) for r in got} == {(20, "MIT"), (21, "BSD"), (23, "CC-BY-NC-4.0")}
    none = spark.createDataFrame([], "license_id string, text string")
    assert licenses.license_notices(table(spark, rows), none).count() == 0


def test_license_notices_name_the_version_that_fits_best(spark):
    notices = spark.createDataFrame(list(licenses.NOTICES.items()), "license_id string, text string")
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
              "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
              "option) any later version.")
    short = "This work is licensed under the GNU General Public License, version {}."
    rows = {1: short.format(2), 2: short.format(3) + " x" * 99 + short.format(2), 3: header.format("", 3),
            4: "# " * 9 + header.format("", 2), 5: header.format("Affero ", 3), 6: header.format("Lesser ", 3),
            7: "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
            8: licenses.NOTICES["MPL-2.0"], 9: licenses.NOTICES["ISC"]}
    rows |= {100 + i: "y " * i + short.format(2) + " z" * 30 for i in range(20)}
    got = defaultdict(set)
    for r in licenses.license_notices(table(spark, list(rows.items())), notices).collect():
        got[r.doc_id].add(r.license_id)
    assert got == {1: {"GPL-2.0"}, 2: {"GPL-2.0", "GPL-3.0"}, 3: {"GPL-3.0-header"}, 4: {"GPL-2.0-header"},
                   5: {"AGPL-3.0-header"}, 6: {"LGPL-3.0-header"}, 7: {"CC-BY-SA-4.0-notice"}, 8: {"MPL-2.0"}, 9: {"ISC"},
                   **{100 + i: {"GPL-2.0"} for i in range(20)}}


@pytest.mark.parametrize("block, pairs", [(16_000_000, 1_000_000), (200, 3)])
def test_benchmark_passages(spark, monkeypatch, block, pairs):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    monkeypatch.setattr(decontamination, "PAIRS_AT_ONCE", pairs)
    rng = random.Random(8)
    prose = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(6)) for _ in range(n)]
    items = [(i, " ".join(prose(rng.randrange(1, 30)))) for i in range(12)] + [(50, None), (51, ""), (52, "Only, Three-words")]
    items += [(60, items[3][1] + " more"), (61, "again " * 25), (62, items[3][1]), (None, "no id")]
    rows = ODD + [(20 + i, " ".join(prose(9) + items[i % 12][1].upper().split()[:15] + prose(5))) for i in range(30)]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = Counter()
    for i, text in rows:
        own, hit, found = words(text), set(), set()
        for item, other in items:
            w = words(other)
            for window in [w[k:k + 10] for k in range(max(1, len(w) - 9))] if w else []:
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(item)
        names = ",".join(sorted("" if item is None else str(item) for item in found))
        expected[i, len(own), len(hit), len(found), sha256(names.encode()).hexdigest(), bool(hit)] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination_report(table(spark, rows), benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got) == expected
    clean = decontamination.without_contaminated(table(spark, rows), benchmark)
    assert clean.columns == table(spark, []).columns
    assert clean.count() == sum(n for key, n in expected.items() if not key[-1])
    for docs, known in ((table(spark, []), benchmark), (table(spark, ODD), benchmark.limit(0))):
        report = decontamination.contamination_report(docs, known).collect()
        assert len(report) == docs.count() and not any(r.contaminated for r in report)


def test_benchmark_index_is_small():
    rng = random.Random(14)
    words = [f"word{i}" for i in range(20_000)]
    items = [(str(i), " ".join(rng.choices(words, k=200))) for i in range(1000)]
    index = decontamination.prefix_index(items, 10, Counter())
    assert len(index.start) == 191 * 1000
    # Without the vocabulary, a window takes less than 50 bytes.
    assert len(pickle.dumps(index._replace(numbers={}))) < 50 * len(index.start)


def test_quality_on_held_out_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").withColumn("bad", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int"))
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet").join(labels, "doc_id")
    model = quality.fit_evidence(documents.where("doc_id % 3 > 0"))
    got = quality.quality_report(documents.where("doc_id % 3 = 0"), model).join(labels, "doc_id").collect()
    assert np.mean([r.kept == (r.bad == 0) for r in got]) > 0.9


def test_quality_shrinks_small_sites_and_takes_odd_rows(spark):
    rows = spark.createDataFrame([(i, "good prose here" if i % 2 else "bad words there", "big" if i < 90 else None, "p")
                                  for i in range(100)], "doc_id long, text string, source string, lang string")
    model = quality.fit_evidence(rows.withColumn("bad", (F.col("doc_id") % 2 == 0).cast("int")))
    one_class = quality.fit_evidence(rows.withColumn("bad", F.lit(0)))
    skewed = rows.where("source is not null or doc_id % 2 = 0")
    share = {r.source: r.s for r in quality.with_posterior(quality.with_evidence(skewed, model), model)
             .groupBy("source").agg(F.max("__site_share").alias("s")).collect()}
    assert share["big"] < share[None] < 0.75  # five bad documents alone would be a share of 1
    for fitted in (model, one_class):
        assert quality.quality_report(table(spark, ODD), fitted).count() == len(ODD)
        assert quality.accepted(table(spark, []), fitted).count() == 0


@pytest.mark.parametrize("rates", [(0.3, 0.3), (0.05, 0.95)])
def test_quality_learns_how_much_sites_differ(spark, rates):
    rng = random.Random(12)
    rows = [(host, path, 5.0 if rng.random() < rates[host % 2] else -5.0)
            for host in range(200) for path in range(2) for _ in range(10)]
    scored = spark.createDataFrame(rows, "source int, lang int, __evidence double")
    got = quality.with_posterior(scored, {"prior": 0.0}).select("source", "__site_share").distinct().collect()
    errors = [abs(r["__site_share"] - rates[r.source % 2]) for r in got]
    # With a fixed weight of 50 documents, sites of the second kind would be off by over 0.2.
    assert np.mean(errors) < 0.08
    single = spark.createDataFrame([(i, i, 900.0 * (-1) ** i) for i in range(20)], scored.schema)
    shares = [r["__site_share"] for r in quality.with_posterior(single, {"prior": 0.0}).collect()]
    assert len(shares) == 20 and 0 < min(shares) < max(shares) < 1


def test_pipeline_runs_on_odd_tables(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == documents.columns
    packed = corpus_pipeline.run(spark, odd_dir)
    assert 0 < packed.select("doc_id").distinct().count() < documents.count()
