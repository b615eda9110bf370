"""How many intervals are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.time import day_of
from millrace.session import cut_lineage


def daily_peaks(intervals: DataFrame, key: str, opened: str, closed: str) -> DataFrame:
    """The most intervals open at one instant, per ``key`` and day.

    An interval is open from ``opened`` up to, not including, ``closed``. Returns
    ``key, day, started, peak, peak_at`` for days with an open interval: how many
    began on the day, the greatest number open at once, and when that was first.

    Openings and closings are added up by second before they meet. The number
    open at midnight comes from the daily sums, so a task sorts one day of one
    key, 86,400 seconds at most, however many intervals there are.
    """
    change = F.explode(F.array(
        F.struct(F.col(opened).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.col(closed).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started"))))
    points = cut_lineage(intervals.select(key, change.alias("c")).select(key, "c.*").groupBy(key, "at")
                         .agg(F.sum("change").alias("change"), F.sum("started").alias("started")))
    span = points.groupBy(key).agg(F.min(day_of(F.col("at"))).alias("first"), F.max(day_of(F.col("at"))).alias("last"))
    midnights = span.select(key, F.explode(F.sequence("first", "last")).alias("day"))
    daily = points.groupBy(key, day_of(F.col("at")).alias("day")).agg(F.sum("change").alias("change"))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = midnights.join(daily, [key, "day"], "left").select(
        key, F.col("day").cast("timestamp_ntz").alias("at"), F.coalesce(F.sum("change").over(before), F.lit(0)).alias("change"),
        F.lit(0).cast("long").alias("started"))
    seconds = points.unionByName(carried).withColumn("day", day_of(F.col("at")))
    # A range takes in all rows of a second, so what was open before midnight counts in the day's first second.
    so_far = Window.partitionBy(key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    highest = F.min(F.struct((-F.col("open")).alias("less"), "at"))
    return (seconds.withColumn("open", F.sum("change").over(so_far)).groupBy(key, "day")
            .agg(F.sum("started").alias("started"), highest.alias("top")).where("top.less < 0")
            .select(key, "day", "started", (-F.col("top.less")).alias("peak"), F.col("top.at").alias("peak_at")))
