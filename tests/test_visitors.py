"""Visitors over any days, busy networks, sessions open at once, and orders of steps."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.operators.intervals import daily_peaks
from millrace.plans import access, subscribers, visitors
from millrace.plans.access import PAGE_REQUESTS_CTE
from millrace.sinks.runs import runs
from millrace.sources.lines import read_landed_lines
from tests.conftest import assert_same_rows, rows_of, sql_rows

EXACT = [
    (subscribers.peak_phone_sessions, subscribers.PEAK_PHONE_SESSIONS_SQL),
    (subscribers.phone_retention_by_week, subscribers.PHONE_RETENTION_BY_WEEK_SQL),
    (visitors.search_to_login_funnel, visitors.SEARCH_TO_LOGIN_FUNNEL_SQL),
    (access.page_request_report, access.PAGE_REQUEST_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_plan_matches_reference_sql(spark, mid_dir, odd_dir, query, sql):
    for base in (mid_dir, odd_dir):
        assert_same_rows(rows_of(query(spark, base)), sql_rows(base, sql))


def test_peaks_equal_brute_force(spark):
    # Made-up intervals, some over several days, some that end at midnight or meet.
    rng, start = random.Random(3), dt.datetime(2026, 10, 1, 22)
    rows = [("a", s := start + dt.timedelta(minutes=30 * rng.randrange(200)), s + dt.timedelta(minutes=30 * rng.randrange(1, 120)))
            for _ in range(60)] + [("b", start, start + dt.timedelta(hours=2))]
    got = {(r.k, r.day): (r.started, r.peak, r.peak_at) for r in daily_peaks(
        spark.createDataFrame(rows, "k string, s timestamp_ntz, e timestamp_ntz"), "k", "s", "e").collect()}
    want = {}
    for key in "ab":
        own = [r for r in rows if r[0] == key]
        for half_hours in range(48 * 12):
            at = dt.datetime(2026, 10, 1) + dt.timedelta(minutes=30 * half_hours)
            level = sum(s <= at < e for _, s, e in own)
            if level > want.get((key, at.date()), (0, 0, None))[1]:
                want[key, at.date()] = (sum(s.date() == at.date() for _, s, _ in own), level, at)
    assert got == want and ("b", dt.date(2026, 10, 2)) not in got


def test_summaries_of_several_runs_equal_one_run(spark, mid_dir, scratch):
    lines = read_landed_lines(spark, mid_dir, "access_log")
    times = [r[0] for r in lines.select("landed_at").distinct().orderBy("landed_at").collect()]
    for cutoff in (times[len(times) // 3], times[-1], times[-1], times[0]):
        visitors.summarize_visits(spark, f"{scratch}/steps", lines, cutoff)
    visitors.summarize_visits(spark, f"{scratch}/once", lines, times[-1])
    assert len(runs(spark, f"{scratch}/steps")) == 2
    steps, once = (visitors.daily_summaries(spark, f"{scratch}/{name}") for name in ("steps", "once"))
    assert rows_of(visitors.visitors_over(steps, (1, 30))) == rows_of(visitors.visitors_over(once, (1, 30)))
    days = [r.day for r in once.select("day").orderBy("day").collect()]
    assert visitors.distinct_visitors(once, days[0], days[-1]) > visitors.distinct_visitors(once, days[0], days[0]) > 0


def expected_networks(counts: Counter, one_in: int) -> list[tuple]:
    total, found = sum(counts.values()), []
    addresses = Counter()
    for ip, n in counts.items():
        try:
            addresses[ipaddress.ip_address(ip)] += n
        except ValueError:
            continue
    for lengths in ((32, 128), (24, 64), (16, 48), (8, 32)):
        own, every = Counter(), Counter()
        for a, n in addresses.items():
            network = ipaddress.ip_network((a, lengths[a.version == 6]), strict=False)
            every[network] += n
            own[network] += n if not any(a in inner for inner, _, _ in found) else 0
        found += [(x, every[x], n) for x, n in own.items() if n * one_in >= total]
    return sorted((str(x), every, own) for x, every, own in found)


def test_networks_of_odd_addresses(spark):
    # Made-up addresses: spellings of one address, leading zeros, a zone, and texts that are none.
    counts = Counter({"10.0.0.1": 20, "10.0.0.2": 3, "10.0.1.9": 8, "10.9.9.9": 9, "010.0.0.1": 50, "2001:DB8::1": 6, "2001:db8:0:0::1": 5,
                      "2001:db8:5::1": 9, "fe80::1%eth0": 40, "": 3, "1.2.3": 2})
    rows = spark.createDataFrame(list(counts.items()), "ip string, lines long")
    del counts["fe80::1%eth0"]
    counts["no address"] = 40
    assert rows_of(visitors.heavy_networks(rows, 10)) == expected_networks(counts, 10)
    assert visitors.heavy_networks(rows.where("false"), 10).count() == 0


def test_equal_times_are_not_later(spark):
    visits = spark.createDataFrame([("a", 0, 5), ("a", 1, 5), ("a", 2, 9), ("b", 0, 1), ("b", 0, 4), ("b", 1, 3), ("b", 2, 2), ("b", 2, 7),
                                    ("c", 1, 1), ("c", 2, 2)], "ip string, step int, at int")
    assert rows_of(visitors.times_in_order(visits, "ip", 3)) == [("a", 5, None, None), ("b", 1, 3, 7)]
