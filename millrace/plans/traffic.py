"""Traffic-log plans: per-phone totals, provinces, rankings, time profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.routing import OTHER_PROVINCE, PROVINCE_PREFIXES, province_code
from millrace.functions.time import day_of, hour_of, seconds_between
from millrace.operators.aggregate import grouping_level, sum_by_key
from millrace.operators.rank import top_n, top_n_per_group
from millrace.operators.route import route_by_prefix
from millrace.operators.sessions import sessionize
from millrace.operators.sketches import heavy_hitters
from millrace.plans import feeds
from millrace.plans.ingest import FLOW_CTE, redelivered_in
from millrace.sources.lines import read_landed_lines
from millrace.sources.rules import FLOW_COLUMNS, parse_flow, valid_rows

FLOWS = ["up_flow", "down_flow"]
TOTALS = ["phone", "up_flow", "down_flow", "total_flow"]
SESSION_GAP_SECONDS = 30 * 60


def phone_totals(flow: DataFrame) -> DataFrame:
    """64-bit upload, download and overall totals per phone (exact text)."""
    return sum_by_key(flow, "phone", FLOWS, "total_flow").select(*TOTALS)


def routable() -> F.Column:
    """Lines whose phone has the three characters a province code needs."""
    return F.length("phone") >= 3


def timed() -> F.Column:
    """Lines with an event time."""
    return F.col("event_time").isNotNull()


def with_province(flow: DataFrame) -> DataFrame:
    """Add the province code (read ``flow`` with ``keep=routable()``)."""
    return flow.withColumn("province", province_code(F.col("phone")))


def traffic_totals(spark: SparkSession, base: str) -> DataFrame:
    """Upload, download and overall traffic per phone from the raw traffic log."""
    return phone_totals(feeds.flow(spark, base, columns=TOTALS[:3]))


def totals_by_province(flow: DataFrame) -> DataFrame:
    """Per-phone totals with the phone's province shard.

    Read ``flow`` with ``keep=routable()`` so short phones are dropped inside
    the parse; the shard is derived once per phone, after the aggregation.
    """
    return route_by_prefix(phone_totals(flow), "phone", PROVINCE_PREFIXES, 3,
                           OTHER_PROVINCE, "shard")


def traffic_totals_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Per-phone totals routed to five shards by the phone's three-digit prefix."""
    return totals_by_province(feeds.flow(spark, base, keep=routable(), columns=TOTALS[:3]))


def province_traffic_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-province phone counts, line counts and traffic sums.

    Lines first collapse to one row per phone, so the distinct phone count is
    a plain count of the second aggregation rather than a distinct aggregate.
    """
    flow = feeds.flow(spark, base, keep=routable(), columns=TOTALS[:3])
    per_phone = flow.groupBy("phone").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("up_flow").cast("long")).alias("up_flow"),
        F.sum(F.col("down_flow").cast("long")).alias("down_flow"))
    per_phone = per_phone.withColumn("province", province_code(F.col("phone")))
    return per_phone.groupBy("province").agg(
        F.count(F.lit(1)).alias("phones"),
        F.sum("lines").alias("lines"),
        F.sum("up_flow").alias("up_flow"),
        F.sum("down_flow").alias("down_flow"),
    ).withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))


def traffic_totals_without_resends(spark: SparkSession, base: str) -> DataFrame:
    """Per-phone totals with redelivered copies of files counted once.

    Files whose set of (offset, line) pairs equals an earlier file's are
    dropped with a left anti join on the (small) list of copy file names.
    """
    lines = read_landed_lines(spark, base, "flow_log")
    copies = redelivered_in(lines).select("file_name")
    kept = lines.join(copies, "file_name", "left_anti")
    return phone_totals(valid_rows(parse_flow(kept), FLOW_COLUMNS))


def top_phones_by_traffic(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The ``n`` phones with the most total traffic, ties by phone."""
    totals = phone_totals(feeds.flow(spark, base, columns=TOTALS[:3]))
    return top_n(totals, [F.col("total_flow").desc(), F.col("phone").asc()], n).select(
        F.col("rank").cast("int"), "phone", "total_flow")


def top_phones_per_province(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` heaviest phones of each province, ties by phone."""
    totals = totals_by_province(feeds.flow(spark, base, keep=routable(),
                                           columns=TOTALS[:3])).withColumnRenamed(
        "shard", "province")
    ranked = top_n_per_group(totals, ["province"],
                             [F.col("total_flow").desc(), F.col("phone").asc()], n)
    return ranked.select("province", F.col("rank").cast("int"), "phone", "total_flow")


def hourly_traffic_per_province(spark: SparkSession, base: str) -> DataFrame:
    """Lines and traffic per province and event-time hour."""
    flow = with_province(feeds.flow(spark, base, keep=routable() & timed()))
    return flow.groupBy("province", hour_of(F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("up_flow").cast("long")).alias("up_flow"),
        F.sum(F.col("down_flow").cast("long")).alias("down_flow"))


def daily_traffic_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Daily traffic per province with province subtotals and a grand total.

    Level 0 is (province, day), where lines without an event time form their
    own null day; level 1 is per province; level 2 is the grand total.
    """
    flow = with_province(feeds.flow(spark, base, keep=routable())).withColumn(
        "day", day_of(F.col("event_time")))
    flow = flow.withColumn("flow", F.col("up_flow").cast("long") + F.col("down_flow"))
    return flow.rollup("province", "day").agg(
        grouping_level("province", "day").alias("level"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("flow").alias("total_flow"),
    ).select("level", "province", "day", "lines", "total_flow")


def phone_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Usage sessions per phone, split at more than thirty minutes of silence.

    Lines are de-duplicated by their place in the landed files, where lines
    without a time are dropped as well. They then collapse to one row per phone
    and second before the rows of a phone meet, so a busy phone never fills a task.
    """
    flow = feeds.flow(spark, base, keep=timed())
    flow = flow.withColumn("total_flow", F.col("up_flow").cast("long") + F.col("down_flow"))
    return sessionize(flow, "phone", "event_time", SESSION_GAP_SECONDS, ["total_flow"]).select(
        "phone", "session_start", "session_end", "lines", "total_flow")


def daily_phone_totals(flow: DataFrame) -> DataFrame:
    """Per (phone, day of event time): 64-bit sum of up plus down traffic.

    Read ``flow`` with ``keep=timed()``.
    """
    return (flow.groupBy("phone", day_of(F.col("event_time")).alias("day"))
            .agg(F.sum(F.col("up_flow").cast("long") + F.col("down_flow")).alias("day_total")))


def phone_daily_spikes(spark: SparkSession, base: str, factor: float = 5.0,
                       min_days: int = 7) -> DataFrame:
    """Days on which a phone used over ``factor`` times its median daily traffic.

    A phone qualifies with at least ``min_days`` active days. The exact median
    gathers one value per active day of a phone, a group bounded by the
    calendar rather than by the number of lines.
    """
    daily = daily_phone_totals(feeds.flow(spark, base, keep=timed()))
    medians = daily.groupBy("phone").agg(
        F.count(F.lit(1)).alias("days"), F.median("day_total").alias("median"))
    medians = medians.where(F.col("days") >= min_days).drop("days")
    return (daily.join(medians, "phone")
            .where((F.col("median") > 0) & (F.col("day_total") > F.col("median") * factor))
            .select("phone", "day", "day_total", "median"))


# Delay buckets of lateness profiles: label and inclusive lower bound in seconds.
DELAY_BUCKETS = [
    ("under_1h", None),
    ("1h_to_6h", 3600),
    ("6h_to_24h", 6 * 3600),
    ("1d_to_3d", 24 * 3600),
    ("3d_or_more", 72 * 3600),
]


def delay_bucket(seconds: F.Column) -> F.Column:
    expr = None
    for label, lower in reversed(DELAY_BUCKETS):
        if lower is None:
            expr = expr.otherwise(F.lit(label))
        elif expr is None:
            expr = F.when(seconds >= lower, F.lit(label))
        else:
            expr = expr.when(seconds >= lower, F.lit(label))
    return expr


def flow_lateness_profile(spark: SparkSession, base: str) -> DataFrame:
    """Lines per landing day and delay bucket (landing time minus event time)."""
    flow = feeds.flow(spark, base, keep=timed())
    delay = seconds_between(F.col("event_time"), F.col("landed_at"))
    return flow.groupBy(day_of(F.col("landed_at")).alias("landing_day"),
                        delay_bucket(delay).alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines"))


STANDARD_PHONE = "^[0-9]{11}\\z"


def nonstandard_phones(spark: SparkSession, base: str) -> DataFrame:
    """Phones of valid lines that are not exactly eleven ASCII digits."""
    flow = feeds.flow(spark, base, keep=~F.col("phone").rlike(STANDARD_PHONE))
    return flow.groupBy("phone").agg(
        F.count(F.lit(1)).alias("lines"), F.min("landed_at").alias("first_landed"))


def phone_activity_span(spark: SparkSession, base: str) -> DataFrame:
    """First and last event time, active days and line counts per phone."""
    flow = feeds.flow(spark, base)
    return flow.groupBy("phone").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("event_time").alias("timed_lines"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count_distinct(day_of(F.col("event_time"))).alias("active_days"),
    )


def approx_distinct_phones_per_province(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog++ estimate (1% relative error) of distinct phones per province."""
    flow = with_province(feeds.flow(spark, base, keep=routable(), columns=["phone"]))
    return flow.groupBy("province").agg(
        F.approx_count_distinct("phone", 0.01).cast("double").alias("distinct_phones"))


def approx_flow_quantiles_per_province(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50, p90 and p99 of per-line traffic per province.

    ``percentile_approx`` with accuracy 10,000 bounds the rank error by 0.01%
    of each province's lines, using a fixed-size sketch per group.
    """
    flow = with_province(feeds.flow(spark, base, keep=routable(), columns=TOTALS[:3])).withColumn(
        "value", F.col("up_flow").cast("long") + F.col("down_flow"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], 10000)
    return flow.groupBy("province").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "province", "lines",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"))


def heavy_hitter_phones(spark: SparkSession, base: str, support: float = 0.01) -> DataFrame:
    """Phones with at least ``support`` of all valid lines, found in one pass.

    Estimates are at most ``support / 4`` of all lines below the true counts.
    """
    flow = feeds.flow(spark, base, columns=["phone"]).select("phone")
    return heavy_hitters(flow, "phone", support, support / 4)


# Fixed seed of the exploration sample, so reruns give the same lines.
SAMPLE_SEED = 20261001


def sample_flow_lines(spark: SparkSession, base: str, fraction: float = 0.01,
                      seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded Bernoulli sample of valid traffic lines.

    Each line is kept when a seeded hash of its (file_name, byte_offset) falls
    below ``fraction``. The choice depends only on the line's identity, so it
    is independent of partitioning, repeated rows agree, and the filter runs
    before parsing and de-duplication: only the sample is shuffled.
    """
    lines = read_landed_lines(spark, base, "flow_log")
    scale = 1_000_000
    chosen = lines.where(
        F.pmod(F.xxhash64(F.lit(seed), "file_name", "byte_offset"), F.lit(scale))
        < F.lit(int(round(fraction * scale))))
    return valid_rows(parse_flow(chosen), FLOW_COLUMNS)


# Reference SQL (DuckDB) of the plans above.
_PROVINCE = ("CASE WHEN length(phone) < 3 THEN NULL WHEN substr(phone, 1, 3) = '137' THEN 0 "
             "WHEN substr(phone, 1, 3) = '133' THEN 1 WHEN substr(phone, 1, 3) = '138' THEN 2 "
             "WHEN substr(phone, 1, 3) = '135' THEN 3 ELSE 4 END")

_FLOW = f"""{FLOW_CTE},
flow_p AS (SELECT *, {_PROVINCE} AS province, CAST(up_flow AS BIGINT) + down_flow AS flow
           FROM flow_valid)"""

TRAFFIC_TOTALS_SQL = f"""WITH {_FLOW}
SELECT phone, CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(flow) AS BIGINT) AS total_flow
FROM flow_p GROUP BY phone"""

TRAFFIC_TOTALS_BY_PROVINCE_SQL = f"""WITH {_FLOW}
SELECT phone, CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(flow) AS BIGINT) AS total_flow, CAST(any_value(province) AS INTEGER) AS shard
FROM flow_p WHERE province IS NOT NULL GROUP BY phone"""

PROVINCE_TRAFFIC_TOTALS_SQL = f"""WITH {_FLOW}
SELECT CAST(province AS INTEGER) AS province, count(DISTINCT phone) AS phones, count(*) AS lines,
       CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(flow) AS BIGINT) AS total_flow
FROM flow_p WHERE province IS NOT NULL GROUP BY province"""

TOP_PHONES_BY_TRAFFIC_SQL = f"""WITH {_FLOW},
totals AS (SELECT phone, CAST(sum(flow) AS BIGINT) AS total_flow FROM flow_p GROUP BY phone)
SELECT CAST(row_number() OVER (ORDER BY total_flow DESC, phone) AS INTEGER) AS rank, phone, total_flow
FROM totals ORDER BY total_flow DESC, phone LIMIT 100"""

TOP_PHONES_PER_PROVINCE_SQL = f"""WITH {_FLOW},
totals AS (SELECT province, phone, CAST(sum(flow) AS BIGINT) AS total_flow
           FROM flow_p WHERE province IS NOT NULL GROUP BY province, phone),
ranked AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY total_flow DESC, phone) AS rank
           FROM totals)
SELECT CAST(province AS INTEGER) AS province, CAST(rank AS INTEGER) AS rank, phone, total_flow
FROM ranked WHERE rank <= 10"""

HOURLY_TRAFFIC_PER_PROVINCE_SQL = f"""WITH {_FLOW}
SELECT CAST(province AS INTEGER) AS province, date_trunc('hour', event_time) AS hour, count(*) AS lines,
       CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow
FROM flow_p WHERE province IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2"""

DAILY_TRAFFIC_ROLLUP_SQL = f"""WITH {_FLOW},
days AS (SELECT province, CAST(event_time AS DATE) AS day, flow FROM flow_p WHERE province IS NOT NULL)
SELECT CAST(grouping(province) + grouping(day) AS INTEGER) AS level, CAST(province AS INTEGER) AS province, day,
       count(*) AS lines, CAST(sum(flow) AS BIGINT) AS total_flow
FROM days GROUP BY ROLLUP (province, day)"""

PHONE_SESSIONS_SQL = f"""WITH {_FLOW},
timed AS (SELECT phone, event_time, flow FROM flow_p WHERE event_time IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM timed WINDOW w AS (PARTITION BY phone ORDER BY event_time)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY phone ORDER BY event_time, new DESC
                                      ROWS UNBOUNDED PRECEDING) AS sid FROM marked)
SELECT phone, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS lines,
       CAST(sum(flow) AS BIGINT) AS total_flow
FROM numbered GROUP BY phone, sid"""

PHONE_DAILY_SPIKES_SQL = f"""WITH {_FLOW},
daily AS (SELECT phone, CAST(event_time AS DATE) AS day, CAST(sum(flow) AS BIGINT) AS day_total
          FROM flow_p WHERE event_time IS NOT NULL GROUP BY 1, 2),
medians AS (SELECT phone, median(day_total) AS median FROM daily GROUP BY phone HAVING count(*) >= 7)
SELECT d.phone, day, day_total, CAST(median AS DOUBLE) AS median
FROM daily d JOIN medians m ON d.phone = m.phone WHERE median > 0 AND day_total > 5 * median"""

FLOW_LATENESS_PROFILE_SQL = f"""WITH {_FLOW},
delays AS (SELECT CAST(landed_at AS DATE) AS landing_day,
                  date_diff('second', event_time, landed_at) AS d
           FROM flow_p WHERE event_time IS NOT NULL)
SELECT landing_day, CASE WHEN d >= 259200 THEN '3d_or_more' WHEN d >= 86400 THEN '1d_to_3d'
                         WHEN d >= 21600 THEN '6h_to_24h' WHEN d >= 3600 THEN '1h_to_6h'
                         ELSE 'under_1h' END AS bucket, count(*) AS lines
FROM delays GROUP BY 1, 2"""

NONSTANDARD_PHONES_SQL = f"""WITH {_FLOW}
SELECT phone, count(*) AS lines, min(landed_at) AS first_landed
FROM flow_p WHERE NOT regexp_full_match(phone, '[0-9]{{11}}') GROUP BY phone"""

PHONE_ACTIVITY_SPAN_SQL = f"""WITH {_FLOW}
SELECT phone, count(*) AS lines, count(event_time) AS timed_lines, min(event_time) AS first_seen,
       max(event_time) AS last_seen, count(DISTINCT CAST(event_time AS DATE)) AS active_days
FROM flow_p GROUP BY phone"""

TRAFFIC_TOTALS_WITHOUT_RESENDS_SQL = f"""WITH {_FLOW},
pairs AS (SELECT DISTINCT file_name, landed_at, byte_offset, line FROM flow_log),
files AS (SELECT file_name, max(landed_at) AS landed_at,
                 list_sort(list(byte_offset::VARCHAR || ':' || line)) AS content
          FROM pairs GROUP BY file_name),
copies AS (SELECT a.file_name FROM files a JOIN files b ON a.content = b.content
           WHERE (b.landed_at, b.file_name) < (a.landed_at, a.file_name))
SELECT phone, CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(flow) AS BIGINT) AS total_flow
FROM flow_p WHERE file_name NOT IN (SELECT file_name FROM copies) GROUP BY phone"""
