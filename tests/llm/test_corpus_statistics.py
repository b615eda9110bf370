"""Phrase collocations, tokenizer alignment and source mixing against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import alignment, collocations, mixing

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def expected_collocations(rows, top: int, least: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i:i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    out = []
    for lang, n in counts.items():
        phrases = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= 80 * n[p[i:i + k]]}
        best = []
        for p in phrases.keys() - inside:
            score, k = min((2_000_000 * n[p] // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


# Made-up texts with ties, overlaps, control characters and every kind of break.
PHRASE_ROWS = [("en", "New York is big. new york, New\tYork! the the the the the the"), ("en", None), ("en", ""), (None, "a b a b a b"),
               ("und", "a b\na b c"), ("de", "groß Éa groß Éa\x01 x  groß Éa"), ("de", " ... ,,"), ("en", "new york is big\x0bnew york is")]


@pytest.mark.parametrize("range_chars", [8_000_000, 60])
def test_collocations_equal_brute_force(spark, monkeypatch, range_chars):
    monkeypatch.setattr(collocations, "RANGE_CHARS", range_chars)
    monkeypatch.setattr(collocations, "SAMPLE", 1.0)
    monkeypatch.setattr(collocations, "SAMPLED", 3)
    rows = PHRASE_ROWS * 3
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("extra")).repartition(3)
    for least, top in ((2, 100), (5, 3)):
        got = sorted(map(tuple, collocations.collocations(docs, top, least).collect()))
        assert got == expected_collocations(rows, top, least)


def test_hot_word_fills_several_ranges(spark, monkeypatch):
    # Made-up texts in which one word begins most phrases.
    rows = [("en", " ".join(f"the w{i * j % 7}" for j in range(40))) for i in range(60)]
    monkeypatch.setattr(collocations, "RANGE_CHARS", 1000)
    monkeypatch.setattr(collocations, "SAMPLE", 1.0)
    docs = spark.createDataFrame(rows, "lang string, text string")
    starts = collocations.range_starts(docs)["en"]
    assert sum(start[0] == "the" for start in starts) > 1
    got = sorted(map(tuple, collocations.collocations(docs, 50).collect()))
    assert got == expected_collocations(rows, 50, 30)


def test_scores_of_large_counts_are_exact(spark):
    counts = spark.createDataFrame([("x y", 9_000_000_000_000)], "phrase string, a long")
    scaled = counts.select((collocations.exact("a") * collocations.SCALE).alias("scaled")).first()[0]
    assert int(scaled) == 18 * 10 ** 18


def token_sides():
    """Encoders of both sides, and the bytes of their tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    # Byte-level vocabularies write printable bytes as they are and the others from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [i for i in range(256) if i not in printable]
    byte_of = {chr(i): i for i in printable} | {chr(256 + k): i for k, i in enumerate(others)}

    def a_bytes(i: int) -> bytes:
        return bytes(byte_of[c] for c in a.id_to_token(i))

    def b_bytes(i: int) -> bytes:
        return bytes.fromhex(b.id_to_piece(i)[3:5]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    return (lambda t: a.encode(" " + t, add_special_tokens=False).ids, a_bytes), (b.encode, b_bytes)


def expected_alignment(texts) -> list[tuple]:
    (encode_a, bytes_a), (encode_b, bytes_b) = token_sides()
    found, counts = [], Counter()
    for text in texts:
        a, b = (encode_a(text), encode_b(text)) if text else ([], [])
        spelled = [b"".join(map(bytes_of, ids)) for ids, bytes_of in ((a, bytes_a), (b, bytes_b))]
        if not text or set(spelled) != {(" " + text).encode()}:
            found.append((0, 0, [], ""))
            continue
        ends = [{len(b"".join(map(bytes_of, ids[:i]))): i for i in range(1, len(ids) + 1)} for ids, bytes_of in ((a, bytes_a), (b, bytes_b))]
        groups, links, i, k = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            j, m = ends[0][end], ends[1][end]
            groups.append(f"{','.join(map(str, a[i:j]))}|{','.join(map(str, b[k:m]))}")
            links.append((b[m - 1], a[j - 1]))
            i, k = j, m
        counts.update(links)
        found.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = Counter()
    for (b, _), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(n_a, n_b, len(links), len(links), sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links), digest)
            for n_a, n_b, links, digest in found]


# Made-up texts with odd white space, control characters, special token names and scripts.
ODD_TEXTS = [None, "", " ", "  two  spaces ", "it's a 'test'\n\nnew line\r\n\tend ", "<|endoftext|> and <s> </s> <0x41>", "a▁b", "▁",
             "naïve café 東京 \U0001f600 ال", "x\x00y \x1f z w 　 v", "word " * 300, "z" * 3000, "same words", "same words",
             "the cat.\nThe dog", "ﬁ Ａ", " leading", "1234567 89 3.14"]


@pytest.mark.parametrize("at_once", [1, 256])
def test_alignment_equals_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(alignment, "BATCH_CHARS", 100 if at_once == 1 else 4_000_000)
    monkeypatch.setattr(alignment, "FAN_IN", 2 if at_once == 1 else 256)
    monkeypatch.setattr(alignment, "RUNS_BESIDE", at_once)
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").withColumn("row", F.lit(1)).repartition(2)
    got = alignment.align_tokenizers(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == expected_alignment(ODD_TEXTS)


def test_mix_reaches_every_target(spark):
    # Made-up rows: a source with most words, one with long texts, one without words, a null source, repeated rows.
    rows = ([(i, "w " * (i % 9), "big") for i in range(2000)] + [(i, "w " * 500, "long") for i in range(3)]
            + [(i, None, "none") for i in range(3)] + [(7, "a b\tc\x0bd", None)] * 5)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("x"))
    got = mixing.mix_sources(docs, (3, 1, 2), share=1.5).collect()
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, len((t or "").split())) for i, t, _ in rows)
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in ("big", "long", "none", None)}
    assert {r.source_size for r in got} == set(sizes.values())
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    # The long and the null source stop at twice their size; the other one gets the rest of the mix.
    total = 1.5 * sum(sizes.values())
    assert target[1500] == 3000 and target[20] == 40 and target[0] == 0
    assert target[sizes["big"]] == pytest.approx(total - 3040)
    assert all(taken[s] == round(t) for s, t in target.items())
    again = mixing.mix_sources(docs.repartition(7), (3, 1, 2), share=1.5).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_targets_without_limits_follow_weights(spark):
    sources = spark.createDataFrame([("b", 100), ("a", 100), (None, 100), ("é", 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sources, (3, 1, 2), 0.9, 2.0).collect()}
    # Nine parts for 360 words, in code-point order and null last.
    assert got == pytest.approx({"a": 120, "b": 40, "é": 80, None: 120})


def test_empty_tables_give_no_rows(spark):
    folder = os.environ["TOKENIZER_DIR"]
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert collocations.collocations(none, 10).count() == 0
    assert alignment.align_tokenizers(none, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").count() == 0
    assert mixing.mix_sources(none, (3, 1, 2)).count() == 0
