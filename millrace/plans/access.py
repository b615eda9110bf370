"""Access-log plans: per-country counts, IP statistics and daily profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.text import strict_trim
from millrace.functions.time import day_of
from millrace.operators.aggregate import count_by_key, key_occurrences
from millrace.operators.rank import top_n_per_group
from millrace.plans import feeds
from millrace.plans.ingest import ACCESS_CTE
from millrace.sources.lines import read_landed_lines
from millrace.sources.rules import LINE_KEY, parse_access, valid_rows


def country_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid access lines per country (exact, case-sensitive text)."""
    return count_by_key(feeds.access(spark, base, columns=["country"]), "country", "count")


def country_occurrences(spark: SparkSession, base: str) -> DataFrame:
    """One (country, 1) row per valid access line."""
    return key_occurrences(feeds.access(spark, base, columns=["country"]), "country", "occurrence")


def distinct_ips_per_country(spark: SparkSession, base: str) -> DataFrame:
    """Lines and exact distinct IPs per country.

    The distinct count is planned as an aggregation on (country, ip) first,
    so a large country is spread over many tasks.
    """
    return feeds.access(spark, base, columns=["country", "ip"]).groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("ip").alias("distinct_ips"))


def approx_distinct_ips_per_country(spark: SparkSession, base: str) -> DataFrame:
    """Exact lines and a HyperLogLog++ estimate (1% error) of distinct IPs per country."""
    return feeds.access(spark, base, columns=["country", "ip"]).groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("ip", 0.01).cast("double").alias("distinct_ips"))


def ip_country_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """IPs seen under two or more countries, with the sorted countries and lines.

    The country set of an IP is bounded by the number of distinct country
    texts, and ``collect_set`` merges partial sets before the shuffle.
    """
    per_ip = feeds.access(spark, base, columns=["ip", "country"]).groupBy("ip").agg(
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.count(F.lit(1)).alias("lines"))
    return per_ip.where(F.size("countries") >= 2)


def top_ips_per_country(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` busiest IPs of each country, ties by IP."""
    pairs = count_by_key(feeds.access(spark, base, columns=["country", "ip"]), ["country", "ip"], "lines")
    ranked = top_n_per_group(pairs, ["country"], [F.col("lines").desc(), F.col("ip").asc()], n)
    return ranked.select("country", F.col("rank").cast("int"), "ip", "lines")


def country_share(spark: SparkSession, base: str) -> DataFrame:
    """Each country's lines, share of all valid lines and rank.

    After aggregation there is one row per country, so the grand total and
    the ranking run over that small table.
    """
    counts = count_by_key(feeds.access(spark, base, columns=["country"]), "country", "lines")
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.col("lines").desc(), F.col("country").asc())
    return counts.select(
        "country", "lines",
        (F.col("lines") / F.sum("lines").over(everything)).cast("double").alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"))


def daily_country_counts(spark: SparkSession, base: str) -> DataFrame:
    """Access lines per country and event day; lines without a time left out."""
    access = feeds.access(spark, base, keep=F.col("event_time").isNotNull())
    return access.groupBy("country", day_of(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"))


def new_ips_per_day(spark: SparkSession, base: str) -> DataFrame:
    """IPs seen for the first time on each day, beside that day's line count."""
    timed = feeds.access(spark, base, keep=F.col("event_time").isNotNull(),
                         columns=["ip", "event_time"]).select(
        "ip", day_of(F.col("event_time")).alias("day"))
    firsts = (timed.groupBy("ip").agg(F.min("day").alias("day"))
              .select("day", F.lit(1).alias("new_ip"), F.lit(0).alias("line")))
    lines = timed.select("day", F.lit(0).alias("new_ip"), F.lit(1).alias("line"))
    # One grouping over both counts instead of a join of two aggregates.
    per_day = firsts.unionByName(lines).groupBy("day").agg(
        F.sum("new_ip").cast("long").alias("new_ips"), F.sum("line").cast("long").alias("lines"))
    return per_day.where(F.col("new_ips") > 0)


# Reference SQL (DuckDB) of the plans above.
COUNTRY_COUNTS_SQL = f"""WITH {ACCESS_CTE}
SELECT country, count(*) AS count FROM access_valid GROUP BY country"""

COUNTRY_OCCURRENCES_SQL = f"""WITH {ACCESS_CTE}
SELECT country, 1 AS occurrence FROM access_valid"""

DISTINCT_IPS_PER_COUNTRY_SQL = f"""WITH {ACCESS_CTE}
SELECT country, count(*) AS lines, count(DISTINCT ip) AS distinct_ips
FROM access_valid GROUP BY country"""

IP_COUNTRY_CONFLICTS_SQL = f"""WITH {ACCESS_CTE}
SELECT ip, list_sort(list(DISTINCT country)) AS countries, count(*) AS lines
FROM access_valid GROUP BY ip HAVING count(DISTINCT country) >= 2"""

TOP_IPS_PER_COUNTRY_SQL = f"""WITH {ACCESS_CTE},
pairs AS (SELECT country, ip, count(*) AS lines FROM access_valid GROUP BY country, ip),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY lines DESC, ip) AS rank
           FROM pairs)
SELECT country, CAST(rank AS INTEGER) AS rank, ip, lines FROM ranked WHERE rank <= 5"""

COUNTRY_SHARE_SQL = f"""WITH {ACCESS_CTE},
counts AS (SELECT country, count(*) AS lines FROM access_valid GROUP BY country)
SELECT country, lines, lines / sum(lines) OVER () AS share,
       CAST(row_number() OVER (ORDER BY lines DESC, country) AS INTEGER) AS rank
FROM counts"""

DAILY_COUNTRY_COUNTS_SQL = f"""WITH {ACCESS_CTE}
SELECT country, CAST(event_time AS DATE) AS day, count(*) AS lines
FROM access_valid WHERE event_time IS NOT NULL GROUP BY ALL"""

NEW_IPS_PER_DAY_SQL = f"""WITH {ACCESS_CTE},
timed AS (SELECT ip, CAST(event_time AS DATE) AS day FROM access_valid WHERE event_time IS NOT NULL),
firsts AS (SELECT day, count(*) AS new_ips FROM (SELECT ip, min(day) AS day FROM timed GROUP BY ip)
           GROUP BY day),
lines AS (SELECT day, count(*) AS lines FROM timed GROUP BY day)
SELECT f.day, new_ips, lines FROM firsts f JOIN lines l ON f.day = l.day"""


STANDARD_COUNTRY = "^[A-Z]{2}\\z"


def nonstandard_countries(spark: SparkSession, base: str) -> DataFrame:
    """Country texts of valid access lines that are not two upper-case ASCII letters.

    Lower or mixed case codes, placeholders such as '-' or 'UNKNOWN', names
    and stray punctuation are counted separately by the other access queries;
    this lists them with their lines and distinct IPs for cleanup.
    """
    odd = feeds.access(spark, base, keep=~F.col("country").rlike(STANDARD_COUNTRY),
                       columns=["country", "ip"])
    return odd.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("ip").alias("distinct_ips"))


NONSTANDARD_COUNTRIES_SQL = f"""WITH {ACCESS_CTE}
SELECT country, count(*) AS lines, count(DISTINCT ip) AS distinct_ips
FROM access_valid WHERE NOT regexp_full_match(country, '[A-Z]{{2}}') GROUP BY country"""


# A quoted request (method, target, protocol), then the status and the size of the answer.
# The quoted text is the first of its line; anything may follow the size.
_GAP = " \\t\\r\\n\\x0B\\f"
REQUEST = (f'^[^"]*"[^"{_GAP}]+ ([^"{_GAP}]+) [^"{_GAP}]+"[{_GAP}]+([0-9]{{3}})[{_GAP}]+([0-9]{{1,18}})'
           f'(?:[{_GAP}]|\\z)')


def page_requests(spark: SparkSession, base: str, columns: list[str], timed: bool = False) -> DataFrame:
    """Valid lines with a request, status and size: ``page``, and the given ``columns``.

    A page is a request's target without its query string. ``timed`` leaves out
    lines without an event time.
    """
    lines = parse_access(read_landed_lines(spark, base, "access_log"))
    target, status, size = (F.regexp_extract(strict_trim(F.col("line")), REQUEST, i) for i in (1, 2, 3))
    found = F.col("target") != ""
    requests = valid_rows(
        lines.withColumn("target", target).withColumn("status", status).withColumn("size", size.try_cast("long")),
        [*LINE_KEY, "target", *columns], keep=found & F.col("event_time").isNotNull() if timed else found)
    return requests.select(F.substring_index("target", "?", 1).alias("page"), *columns)


def page_request_report(spark: SparkSession, base: str) -> DataFrame:
    """Requests, errors, bytes sent and distinct visitors of every page.

    Visitors are counted after an aggregation on (page, ip), so a busy page is
    spread over many tasks.
    """
    requests = page_requests(spark, base, ["ip", "status", "size"])
    return requests.groupBy("page").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status").startswith("4"), 1)).alias("client_errors"),
        F.count(F.when(F.col("status").startswith("5"), 1)).alias("server_errors"),
        F.sum("size").alias("bytes"),
        F.count_distinct("ip").alias("visitors"))


# Every request of a valid line with its page, status and size.
PAGE_REQUESTS_CTE = f"""{ACCESS_CTE},
quoted AS (
  SELECT f[1] AS ip, TRY_CAST(replace(CASE WHEN regexp_full_match(f[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                                           THEN f[3] END, 'T', ' ') AS TIMESTAMP) AS event_time,
         string_split(split_part(body, '"', 2), ' ') AS request,
         substr(body, length(split_part(body, '"', 1)) + length(split_part(body, '"', 2)) + 3) AS tail
  FROM access_checked WHERE ok AND length(body) - length(replace(body, '"', '')) >= 2),
answered AS (
  SELECT ip, event_time, request[2] AS target, regexp_split_to_array(tail, '[ \\t\\r\\n\\x0B\\f]+') AS t
  FROM quoted
  WHERE len(request) = 3 AND len(list_filter(request, lambda x: regexp_full_match(x, '[^ \\t\\r\\n\\x0B\\f]+'))) = 3),
requests AS (
  SELECT ip, event_time, split_part(target, '?', 1) AS page, t[2] AS status, CAST(t[3] AS BIGINT) AS size FROM answered
  WHERE t[1] = '' AND regexp_full_match(t[2], '[0-9]{{3}}') AND regexp_full_match(t[3], '[0-9]{{1,18}}'))"""

PAGE_REQUEST_REPORT_SQL = f"""WITH {PAGE_REQUESTS_CTE}
SELECT page, count(*) AS requests, count(*) FILTER (WHERE status[1] = '4') AS client_errors,
       count(*) FILTER (WHERE status[1] = '5') AS server_errors, CAST(sum(size) AS BIGINT) AS bytes,
       count(DISTINCT ip) AS visitors
FROM requests GROUP BY 1"""
