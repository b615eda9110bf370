"""Whole-table invariants that tie the queries to each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from millrace.plans import access, feeds, shop, traffic


def test_country_counts_add_up_to_valid_lines(spark, odd_dir):
    total = access.country_counts(spark, odd_dir).agg(F.sum("count")).first()[0]
    assert total == feeds.access(spark, odd_dir).count()
    assert access.country_occurrences(spark, odd_dir).count() == total


def test_province_shards_equal_totals_without_short_phones(spark, odd_dir):
    by_province = {tuple(r) for r in traffic.traffic_totals_by_province(spark, odd_dir)
                   .drop("shard").collect()}
    totals = {tuple(r) for r in traffic.traffic_totals(spark, odd_dir).collect() if len(r.phone) >= 3}
    assert by_province == totals


def test_province_sums_match_phone_sums(spark, odd_dir):
    provinces = traffic.province_traffic_totals(spark, odd_dir).agg(
        F.sum("up_flow"), F.sum("down_flow"), F.sum("total_flow")).first()
    phones = traffic.traffic_totals_by_province(spark, odd_dir).agg(
        F.sum("up_flow"), F.sum("down_flow"), F.sum("total_flow")).first()
    assert tuple(provinces) == tuple(phones)


def test_enrichment_keeps_every_sale(spark, odd_dir):
    assert shop.enrich_orders(spark, odd_dir).count() == feeds.sales(spark, odd_dir).count()
