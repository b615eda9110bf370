"""Physical plans: shuffles, partial aggregation, pushdown and parse-stage filters."""

from __future__ import annotations

import re
from millrace.plans import access, blocks, traffic


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def filters_with_split(text: str) -> list[str]:
    return [line for line in text.split("\n") if "Filter" in line and "split(" in line]


def hash_exchanges(text: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)


def test_totals_shuffle_twice_with_partial_aggregation(spark, small_dir):
    text = plan_text(traffic.traffic_totals(spark, small_dir))
    assert len(hash_exchanges(text)) == 2
    assert "partial_sum" in text and "partial_max" in text


def test_sessions_reduce_lines_before_they_meet_by_phone(spark, small_dir):
    *later, by_time, lines = hash_exchanges(plan_text(traffic.phone_sessions(spark, small_dir)))
    assert lines.startswith("file_name")
    assert by_time.startswith("phone") and "event_time" in by_time
    assert all("event_time" not in keys for keys in later)


def test_top_k_limits_each_group_before_the_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in plan_text(access.top_ips_per_country(spark, small_dir))


def test_file_name_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(blocks.typed_product_lines(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*StringStartsWith\(file_name,order\)", text)


def test_unused_columns_stay_out_of_the_shuffle(spark, small_dir):
    text = plan_text(access.country_counts(spark, small_dir))
    for keys in hash_exchanges(text):
        assert "event_time" not in keys and "ip#" not in keys
