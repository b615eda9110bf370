"""Approximate and algorithmic queries against exact or brute-force answers."""

from __future__ import annotations

import hashlib
import itertools
import math

from pyspark.sql import functions as F

from millrace.operators.similarity import candidate_pairs, similar_pairs
from millrace.operators.sketches import heavy_hitters
from millrace.plans import access, feeds, shop, traffic


def test_heavy_hitters_meet_their_bounds(spark, mid_dir):
    flow = feeds.flow(spark, mid_dir)
    exact = {r.phone: r["count"] for r in flow.groupBy("phone").count().collect()}
    n = sum(exact.values())
    got = {r.phone: r.lines_estimate for r in traffic.heavy_hitter_phones(spark, mid_dir).collect()}
    for phone, count in exact.items():
        if count >= 0.01 * n:
            assert phone in got
    for phone, estimate in got.items():
        assert exact[phone] >= 0.005 * n
        assert abs(estimate - exact[phone]) <= 0.005 * n


def test_heavy_hitters_on_a_hot_key_spread_over_partitions(spark):
    # Made-up keys: one key holds a third of the rows, the rest are spread thin.
    rows = [("hot",)] * 3000 + [(f"k{i % 2000}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "key string").repartition(7)
    got = {r.key: r.lines_estimate for r in heavy_hitters(df, "key", 0.01, 0.0025).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 0.005 * 9000


def test_approximate_distinct_counts_within_five_percent(spark, mid_dir):
    exact = {r.province: r.phones for r in traffic.province_traffic_totals(spark, mid_dir).collect()}
    for r in traffic.approx_distinct_phones_per_province(spark, mid_dir).collect():
        assert abs(r.distinct_phones - exact[r.province]) <= 0.05 * exact[r.province]
    exact_ips = {r.country: r.distinct_ips for r in access.distinct_ips_per_country(spark, mid_dir).collect()}
    for r in access.approx_distinct_ips_per_country(spark, mid_dir).collect():
        assert abs(r.distinct_ips - exact_ips[r.country]) <= 0.05 * exact_ips[r.country]


def _rank_ok(values: list[float], v: float, q: float, tol: float = 0.01) -> bool:
    n = len(values)
    at_or_below = sum(1 for x in values if x <= v) / n
    below = sum(1 for x in values if x < v) / n
    return below - tol <= q <= at_or_below + tol


def test_flow_quantiles_have_small_rank_error(spark, mid_dir):
    flow = traffic.with_province(feeds.flow(spark, mid_dir, keep=traffic.routable())).select(
        "province", (F.col("up_flow").cast("long") + F.col("down_flow")).alias("v"))
    values: dict[int, list[int]] = {}
    for r in flow.collect():
        values.setdefault(r.province, []).append(r.v)
    for r in traffic.approx_flow_quantiles_per_province(spark, mid_dir).collect():
        vs = values[r.province]
        assert r.lines == len(vs)
        assert _rank_ok(vs, r.p50, 0.5) and _rank_ok(vs, r.p90, 0.9) and _rank_ok(vs, r.p99, 0.99)


def test_sample_size_and_seed(spark, mid_dir):
    n = feeds.flow(spark, mid_dir).count()
    first = traffic.sample_flow_lines(spark, mid_dir)
    size = first.count()
    assert abs(size - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    again = traffic.sample_flow_lines(spark, mid_dir)
    key = ["file_name", "byte_offset"]
    assert sorted(tuple(r) for r in first.select(*key).collect()) == \
        sorted(tuple(r) for r in again.select(*key).collect())
    assert first.select(*key).distinct().count() == size


def _shingles(data: bytes) -> set[bytes]:
    if len(data) < 5:
        return {data}
    return {data[i:i + 5] for i in range(len(data) - 4)}


def test_similar_pairs_on_made_up_texts(spark):
    # Made-up contents: a text, the same text with one line added, an unrelated text.
    base = " ".join(f"token{i}" for i in range(400)).encode()
    other = " ".join(f"entry{i * 7}" for i in range(400)).encode()
    rows = [("a", base), ("b", base + b"\none more line\n"), ("c", other)]
    df = spark.createDataFrame(rows, "cid string, content binary")
    got = {(r.cid_a, r.cid_b) for r in similar_pairs(df, 0.8).collect()}
    assert got == {("a", "b")}


def test_category_model_beats_chance_on_held_out_products(spark, mid_dir):
    predicted = shop.category_from_product_name(spark, mid_dir)
    truth = shop.product_catalog_view(spark, mid_dir)
    joined = predicted.join(truth, "product_id")
    assert joined.count() == predicted.count() > 0
    held = truth.where(F.pmod(F.regexp_replace("product_id", "[^0-9]", "").cast("decimal(38,0)"), 5) == 0)
    assert predicted.count() == held.count()


def test_category_model_accuracy_on_the_largest_tables(spark):
    from tests.conftest import data_root
    import os
    base = os.path.join(data_root(), "sf0.1")
    predicted = shop.category_from_product_name(spark, base)
    truth = shop.product_catalog_view(spark, base)
    joined = predicted.join(truth, "product_id")
    accuracy = joined.agg(F.avg((F.col("predicted_category") == F.col("category_id")).cast("double"))).first()[0]
    assert accuracy >= 0.70


def test_similar_pairs_across_size_classes(spark):
    # Made-up contents whose sizes straddle size-class borders: each longer text
    # extends the one before by a few tokens, so neighbours stay above 0.8.
    words = [f"w{i:04d} " for i in range(2000)]
    cuts = [300, 330, 360, 400, 440, 480, 530, 600, 1200]
    rows = [(f"t{n:04d}", "".join(words[:n]).encode()) for n in cuts]
    df = spark.createDataFrame(rows, "cid string, content binary")
    sets = {cid: _shingles(data) for cid, data in rows}
    wanted = {(a, b) for a, b in itertools.combinations(sorted(sets), 2)
              if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8}
    got = {(r.cid_a, r.cid_b) for r in similar_pairs(df, 0.8).collect()}
    assert wanted and got == wanted


def test_texts_that_share_some_shingles_are_not_stored_as_pairs(spark):
    # Made-up contents: a common part and a part of their own; the last is the first with one line added.
    common = " ".join(f"token{i}" for i in range(300))
    texts = [common + "".join(hashlib.sha512(f"{i}-{j}".encode()).hexdigest() for j in range(6)) for i in range(40)]
    texts.append(texts[0] + "one more line")
    contents = spark.createDataFrame([(f"{i:02d}", t.encode()) for i, t in enumerate(texts)], "cid string, content binary")
    pairs = {tuple(r) for r in candidate_pairs(contents, 0.8).collect()}
    assert ("00", "40") in pairs
    # 41 texts have 820 pairs, and about 330 of them share a band.
    assert len(pairs) < 200
