"""How many phones are active: at once, and in the weeks after they first appear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.routing import province_code
from millrace.operators.intervals import daily_peaks
from millrace.operators.sessions import sessionize
from millrace.plans import feeds
from millrace.plans.ingest import FLOW_CTE
from millrace.plans.traffic import PHONE_SESSIONS_SQL, SESSION_GAP_SECONDS, routable, timed


def peak_phone_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The most phone sessions open at the same time, per province shard and day.

    A session stays open until its phone has been silent for half an hour.
    """
    flow = feeds.flow(spark, base, keep=timed() & routable(), columns=["phone", "event_time"])
    sessions = sessionize(flow, "phone", "event_time", SESSION_GAP_SECONDS).select(
        province_code(F.col("phone")).alias("province"), "session_start",
        F.timestamp_add("SECOND", F.lit(SESSION_GAP_SECONDS), "session_end").alias("closed"))
    return daily_peaks(sessions, "province", "session_start", "closed").withColumnRenamed("peak", "peak_sessions")


def phone_retention_by_week(spark: SparkSession, base: str) -> DataFrame:
    """Of the phones first seen in each week, how many are active in each later week.

    Weeks start on Monday. Lines collapse to one row per phone and week before
    anything else, so a busy phone has one row per week.
    """
    flow = feeds.flow(spark, base, keep=timed(), columns=["phone", "event_time"])
    active = flow.groupBy("phone", F.to_date(F.date_trunc("week", "event_time")).alias("week")).agg(F.lit(1).alias("one"))
    first = active.groupBy("phone").agg(F.min("week").alias("cohort_week"))
    size = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_phones"))
    weekly = active.join(first, "phone").groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_phones"))
    return weekly.join(size, "cohort_week").select(
        "cohort_week", "week", "cohort_phones", "active_phones",
        (F.col("active_phones") / F.col("cohort_phones")).alias("share"))


PEAK_PHONE_SESSIONS_SQL = f"""
WITH sessions AS (
  SELECT CASE substr(phone, 1, 3) WHEN '137' THEN 0 WHEN '133' THEN 1 WHEN '138' THEN 2 WHEN '135' THEN 3 ELSE 4 END AS province,
         session_start, session_end + INTERVAL 30 MINUTE AS closed
  FROM ({PHONE_SESSIONS_SQL}) WHERE length(phone) >= 3),
instants AS (
  SELECT province, session_start AS moment FROM sessions
  UNION SELECT province, unnest(generate_series(date_trunc('day', session_start), closed, INTERVAL 1 DAY)) FROM sessions),
changes AS (
  SELECT province, moment, 0 AS change FROM instants
  UNION ALL SELECT province, session_start, 1 FROM sessions
  UNION ALL SELECT province, closed, -1 FROM sessions),
sums AS (SELECT province, moment, sum(change) AS change FROM changes GROUP BY ALL),
levels AS (SELECT province, moment, sum(change) OVER (PARTITION BY province ORDER BY moment) AS open FROM sums),
peaks AS (
  SELECT province, CAST(moment AS DATE) AS day, max(open) AS peak_sessions, arg_max(moment, (open, -epoch(moment))) AS peak_at
  FROM levels GROUP BY 1, 2 HAVING max(open) > 0)
SELECT province, day, (SELECT count(*) FROM sessions s WHERE s.province = p.province AND CAST(session_start AS DATE) = day) AS started,
       CAST(peak_sessions AS BIGINT) AS peak_sessions, peak_at
FROM peaks p"""

PHONE_RETENTION_BY_WEEK_SQL = f"""WITH {FLOW_CTE},
weeks AS (SELECT DISTINCT phone, CAST(date_trunc('week', event_time) AS DATE) AS week FROM flow_valid WHERE event_time IS NOT NULL),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY phone) AS cohort_week FROM weeks),
sizes AS (SELECT cohort_week, count(DISTINCT phone) AS cohort_phones FROM cohorts GROUP BY 1)
SELECT cohort_week, week, cohort_phones, count(*) AS active_phones, count(*) / cohort_phones AS share
FROM cohorts JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3"""
