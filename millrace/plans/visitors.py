"""Visitors of the web site: how many over any days, from which networks, and how far they get."""

from __future__ import annotations

import datetime as dt
import ipaddress
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.time import day_of
from millrace.plans import feeds
from millrace.plans.access import PAGE_REQUESTS_CTE, page_requests
from millrace.plans.incremental import month_end_cutoffs
from millrace.session import cut_lineage, scratch_path
from millrace.sinks.runs import commit_run, compact, deltas_since_base, read_part, runs
from millrace.sources.lines import read_landed_lines
from millrace.sources.rules import LINE_KEY, parse_access, valid_rows

SUMMARY_SCHEMA = "day date, lines bigint, visitors binary"
# Sketches with 2^14 registers have a standard error of 0.8 %.
REGISTERS_LOG2 = 14
COMPACT_AFTER = 16

# Prefix lengths at which networks are compared, from single addresses up.
PREFIXES = {4: (32, 24, 16, 8), 6: (128, 64, 48, 32)}


def merged_summaries(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day").agg(F.sum("lines").alias("lines"), F.hll_union_agg("visitors").alias("visitors"))


def summarize_visits(spark: SparkSession, root: str, lines: DataFrame, cutoff: dt.datetime) -> bool:
    """Add the access lines that landed since the last run and up to ``cutoff`` to the daily summaries.

    A summary has a day's number of lines and a sketch of its visitors. A run
    appends one small row for each day that its lines hold. Returns False when
    ``cutoff`` is not after the last run's.
    """
    previous = max((run.meta["cutoff"] for run in runs(spark, root)), default="")
    limit = cutoff.isoformat(sep=" ", timespec="microseconds")
    if limit <= previous:
        return False
    landed = F.col("landed_at") <= F.lit(limit).cast("timestamp_ntz")
    if previous:
        landed &= F.col("landed_at") > F.lit(previous).cast("timestamp_ntz")
    visits = valid_rows(parse_access(lines.where(landed)), [*LINE_KEY, "ip", "event_time"], keep=F.col("event_time").isNotNull())
    summaries = visits.groupBy(day_of(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("ip", REGISTERS_LOG2).alias("visitors"))
    commit_run(spark, root, {"days": summaries}, {"cutoff": limit})
    if deltas_since_base(spark, root) > COMPACT_AFTER:
        compact(spark, root, "days", SUMMARY_SCHEMA, merged_summaries, {"cutoff": limit})
    return True


def daily_summaries(spark: SparkSession, root: str) -> DataFrame:
    """``day, lines, visitors``: one row for each day with lines; ``visitors`` is a sketch."""
    return merged_summaries(read_part(spark, root, "days", SUMMARY_SCHEMA))


def distinct_visitors(summaries: DataFrame, first: dt.date, last: dt.date) -> float:
    """About how many visitors came on any day from ``first`` to ``last``."""
    some = summaries.where(F.col("day").between(first, last))
    return float(some.agg(F.hll_sketch_estimate(F.hll_union_agg("visitors"))).first()[0] or 0)


def visitors_over(summaries: DataFrame, spans: Sequence[int]) -> DataFrame:
    """For each day with lines, its ``lines`` and the visitors of the last ``spans`` days, as ``visitors_<n>d``.

    A day's sketch goes to every later day whose span reaches it.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))
    reached = summaries.select("lines", "visitors", "day", ahead.alias("age")).withColumn("day", F.date_add("day", F.col("age")))
    unions = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("visitors")))).cast("double")
              .alias(f"visitors_{n}d") for n in spans]
    own_lines = F.sum(F.when(F.col("age") == 0, F.col("lines")))
    return reached.groupBy("day").agg(own_lines.alias("lines"), *unions).where("lines is not null")


def rolling_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Distinct visitors over the last 1, 7 and 30 days, from summaries that are updated month by month."""
    lines = read_landed_lines(spark, base, "access_log")
    root = scratch_path(spark, "daily-visitors")
    for cutoff in month_end_cutoffs(lines):
        summarize_visits(spark, root, lines, cutoff)
    return visitors_over(daily_summaries(spark, root), (1, 7, 30))


@F.pandas_udf(T.ArrayType(T.StringType()))
def networks_of(ips: pd.Series) -> pd.Series:
    """The networks of an address, the smallest first; null if a text is no address."""
    def networks(ip: str) -> list[str] | None:
        try:
            address = ipaddress.ip_address(ip)
        except ValueError:
            return None
        if "%" in ip:
            return None
        return [str(ipaddress.ip_network((address, n), strict=False)) for n in PREFIXES[address.version]]

    return ips.map(networks).astype(object)


def heavy_networks(visits: DataFrame, one_in: int) -> DataFrame:
    """Networks with at least one in ``one_in`` of all lines, not counting those in a heavy network inside them.

    ``visits`` has ``ip, lines``. Returns ``network, lines, own_lines``. Lines are
    added up by address first. No prefix length can have more than ``one_in``
    heavy networks, so these lists are small and leave out their addresses in the
    next step.
    """
    by_ip = cut_lineage(visits.groupBy("ip").agg(F.sum("lines").alias("lines")))
    total = by_ip.agg(F.sum("lines")).first()[0] or 0
    # Spellings of one address meet here.
    addresses = cut_lineage(by_ip.withColumn("networks", networks_of("ip")).where("networks is not null")
                            .groupBy("networks").agg(F.sum("lines").alias("lines")))
    left, own = addresses, []
    for level in range(4):
        network = F.col("networks")[level]
        heavy = left.groupBy(network.alias("network")).agg(F.sum("lines").alias("own_lines")).where(
            F.col("own_lines") * one_in >= total).collect()
        own += heavy
        left = left.where(~network.isin([r.network for r in heavy]))
    found = visits.sparkSession.createDataFrame(own, "network string, own_lines long")
    names = F.array(*[F.lit(r.network) for r in own]).cast("array<string>")
    lines = (addresses.select(F.explode(F.array_intersect("networks", names)).alias("network"), "lines")
             .groupBy("network").agg(F.sum("lines").alias("lines")))
    return found.join(lines, "network").select("network", "lines", "own_lines")


def busy_networks(spark: SparkSession, base: str) -> DataFrame:
    """Networks that send at least 1 % of all requests beyond the busy networks inside them."""
    visits = feeds.access(spark, base, columns=["ip"])
    return heavy_networks(visits.groupBy("ip").agg(F.count(F.lit(1)).alias("lines")), 100)


def times_in_order(visits: DataFrame, key: str, steps: int) -> DataFrame:
    """When each ``key`` took step 0, then step 1 later than that, and so on: ``key, t0, t1, ...``.

    ``visits`` has ``key, step, at``. Every time is the earliest that is later than
    the one before; it is null from the first step that was not taken.
    """
    reached = visits.where("step = 0").groupBy(key).agg(F.min("at").alias("t0"))
    for i in range(1, steps):
        later = (visits.where(F.col("step") == i).join(reached.select(key, f"t{i - 1}"), key)
                 .where(F.col("at") > F.col(f"t{i - 1}")).groupBy(key).agg(F.min("at").alias(f"t{i}")))
        reached = reached.join(later, key, "left")
    return reached


def search_to_login_funnel(spark: SparkSession, base: str) -> DataFrame:
    """How many visitors go on from a search to an item and then to the login, by the day of their first search."""
    page = F.col("page")
    step = F.when(page == "/search", 0).when(page == "/api/v2/items", 1).when(page.startswith("/login"), 2)
    requests = page_requests(spark, base, ["ip", "event_time"], timed=True)
    visits = cut_lineage(requests.select("ip", step.alias("step"), F.col("event_time").alias("at")).distinct())
    return times_in_order(visits, "ip", 3).groupBy(day_of(F.col("t0")).alias("day")).agg(
        F.count("t0").alias("searched"), F.count("t1").alias("viewed"), F.count("t2").alias("logged_in"))


SEARCH_TO_LOGIN_FUNNEL_SQL = f"""WITH {PAGE_REQUESTS_CTE},
searches AS (SELECT ip, min(event_time) AS t0 FROM requests WHERE page = '/search' AND event_time IS NOT NULL GROUP BY ip),
items AS (
  SELECT ip, t0, min(event_time) AS t1 FROM searches LEFT JOIN (
    SELECT ip, event_time FROM requests WHERE page = '/api/v2/items') USING (ip) WHERE event_time > t0 GROUP BY ip, t0),
logins AS (
  SELECT ip, min(event_time) AS t2 FROM items JOIN requests USING (ip)
  WHERE starts_with(page, '/login') AND event_time > t1 GROUP BY ip)
SELECT CAST(t0 AS DATE) AS day, count(*) AS searched, count(t1) AS viewed, count(t2) AS logged_in
FROM searches LEFT JOIN (SELECT ip, t1 FROM items) USING (ip) LEFT JOIN logins USING (ip) GROUP BY 1"""
