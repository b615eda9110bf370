"""Product forecasts on held-out weeks and on series with a known course."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from millrace.plans import forecast
from millrace.sources.lines import read_landed_lines
from tests.conftest import rows_of

START = dt.date(2026, 10, 5)


def test_forecast_beats_the_weekday_mean_on_held_out_weeks(spark, mid_dir):
    daily = forecast.daily_units(read_landed_lines(spark, mid_dir, "season_lines"))
    last = daily.agg(F.max("day")).first()[0] - dt.timedelta(days=forecast.HORIZON)
    past = daily.where(F.col("day") <= F.lit(last))
    start = past.agg(F.min("day")).first()[0]
    days = Counter((start + dt.timedelta(days=i)).weekday() for i in range((last - start).days + 1))
    sold = {(r.product_id, r.weekday): r.units for r in past.groupBy(
        "product_id", F.weekday("day").alias("weekday")).agg(F.sum("units").alias("units")).collect()}
    actual = {(r.product_id, r.day): r.units for r in daily.where(F.col("day") > F.lit(last)).collect()}
    errors = {}
    for r in forecast.forecast_units(past).collect():
        own = errors.setdefault((r.product_id, (r.day - last).days > 7), [0, 0])
        by_mean = sold.get((r.product_id, r.day.weekday()), 0) / days[r.day.weekday()]
        own[0] += r.units - actual.get((r.product_id, r.day), 0)
        own[1] += by_mean - actual.get((r.product_id, r.day), 0)
    ours, plain = (sum(abs(e[i]) for e in errors.values()) for i in range(2))
    assert ours < 0.99 * plain


def test_trend_and_weekday_are_continued(spark):
    # Made-up sales: one product grows by 2 units a day, one is steady and most of the shop, one has a single sale on the last day.
    days = [START + dt.timedelta(days=i) for i in range(84)]
    weight = [1, 1, 1, 1, 1, 2, 0.5]
    rows = [("grows", d, round((50 + 2 * i) * weight[d.weekday()])) for i, d in enumerate(days)]
    rows += [("steady", d, round(40_000 * weight[d.weekday()])) for d in days] + [("new", days[-1], 5)]
    got = {(r.product_id, r.day): r for r in forecast.forecast_units(
        spark.createDataFrame(rows, "product_id string, day date, units long")).collect()}
    assert len(got) == 3 * 14
    for i in range(84, 98):
        day = START + dt.timedelta(days=i)
        assert abs(got["grows", day].units - (50 + 2 * i) * weight[day.weekday()]) < 0.1 * (50 + 2 * i) * weight[day.weekday()]
        assert abs(got["steady", day].units - 40_000 * weight[day.weekday()]) < 400
        assert got["grows", day].method == "trend" and got["new", day].units < 1
    assert forecast.forecast_units(spark.createDataFrame([], "product_id string, day date, units long")).count() == 0


def test_bad_dates_and_copied_files_are_left_out(spark):
    # Made-up sales lines; the second file repeats the first.
    sales = "1\t20261001\tP1\t5\n2\t20261301\tP1\t7\n3\t20991001\tP1\t9\n4\t20261002\tP1\t-1".split("\n")
    rows = [(name, 10 * i, dt.datetime(2026, 10, 3, hour), line) for name, hour in (("order_a.txt", 1), ("order_a_r1.txt", 4))
            for i, line in enumerate(sales)]
    lines = spark.createDataFrame(rows + rows[:1], "file_name string, byte_offset long, landed_at timestamp_ntz, line string")
    assert rows_of(forecast.daily_units(lines)) == [("P1", dt.date(2026, 10, 1), 5), ("P1", dt.date(2026, 10, 2), -1)]
