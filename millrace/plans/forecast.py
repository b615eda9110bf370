"""Forecast daily units per product, with the method that did best for it so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.ingest import redelivered_in
from millrace.session import cut_lineage
from millrace.sources.lines import read_landed_lines
from millrace.sources.rules import sales_of, valid_shop

HORIZON = 14
BACKTESTS = 3
# Days after which a day counts half, for a level and for a trend.
LEVEL_HALF_LIFE = 21
TREND_HALF_LIFE = 42
METHODS = ["weekday_mean", "mean", "level", "trend"]


def daily_units(lines: DataFrame) -> DataFrame:
    """``product_id, day, units`` of all sales.

    Files that repeat an earlier one are left out, as are dates that don't exist
    or lie after the newest file.
    """
    copies = redelivered_in(lines).select("file_name")
    newest = lines.agg(F.to_date(F.max("landed_at"))).first()[0]
    sales = sales_of(valid_shop(lines)).join(copies, "file_name", "left_anti")
    daily = sales.groupBy("product_id", F.try_to_date("order_date", "yyyyMMdd").alias("day")).agg(
        F.sum(F.col("quantity").cast("long")).alias("units"))
    # Filtering after the checkpoint keeps the date test out of the parse stage.
    return cut_lineage(daily).where(F.col("day") <= F.lit(newest))


def half_life_sum(value: Column | str, age: Column, days: int) -> Column:
    return F.sum(F.pow(F.lit(0.5), age / days) * value)


def predictions(calendar: DataFrame, origins: list[dt.date], horizon: int) -> DataFrame:
    """``origin, product_id, day`` and the units that each method expects, from the days up to each origin.

    ``calendar`` has a row for every product and day.

    ``weekday_mean`` is the mean of the product's earlier days of the same weekday.
    The others forecast the product's share of all sales, times the median of all
    sales on such a weekday; so a promotion of the whole shop doesn't look like
    growth. ``mean`` is the share so far, ``level`` one in which newer days weigh
    more, and ``trend`` a weighted straight line, continued but never below 0.
    """
    known = F.filter(F.array(*map(F.lit, origins)), lambda origin: origin >= F.col("day"))
    days = calendar.groupBy("day").agg(F.greatest(F.sum("units"), F.lit(1)).alias("all_units"))
    past = calendar.join(days, "day").withColumn("weekday", F.weekday("day")).select("*", F.explode(known).alias("origin"))
    usual = days.withColumn("weekday", F.weekday("day")).select("*", F.explode(known).alias("origin")).groupBy(
        "origin", "weekday").agg(F.median("all_units").alias("usual"))
    age = F.date_diff("origin", "day")
    share = F.col("units") / F.col("all_units")
    sums = past.groupBy("origin", "product_id").agg(
        (F.sum("units") / F.sum("all_units")).alias("plain"),
        (half_life_sum(F.col("units"), age, LEVEL_HALF_LIFE) / half_life_sum(F.col("all_units"), age, LEVEL_HALF_LIFE)).alias("recent"),
        *[half_life_sum(x, age, TREND_HALF_LIFE).alias(name) for name, x in
          (("w", F.lit(1)), ("t", -age), ("tt", age * age), ("y", share), ("ty", -age * share))])
    slope = (F.col("w") * F.col("ty") - F.col("t") * F.col("y")) / F.nullif(F.col("w") * F.col("tt") - F.col("t") * F.col("t"), F.lit(0.0))
    lines = sums.select("origin", "product_id", "plain", "recent", F.coalesce(slope, F.lit(0.0)).alias("slope"),
                        (F.col("t") / F.col("w")).alias("middle"), (F.col("y") / F.col("w")).alias("height"))
    means = past.groupBy("origin", "product_id", "weekday").agg(F.avg("units").alias("weekday_mean"))
    ahead = lines.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "day", F.date_add("origin", F.col("ahead"))).withColumn("weekday", F.weekday("day"))
    trend = F.greatest(F.col("height") + F.col("slope") * (F.col("ahead") - F.col("middle")), F.lit(0.0))
    by_share = [(F.coalesce("usual", F.lit(0.0)) * x).alias(m) for m, x in (("mean", F.col("plain")), ("level", F.col("recent")), ("trend", trend))]
    return (ahead.join(usual, ["origin", "weekday"], "left").join(means, ["origin", "product_id", "weekday"], "left")
            .select("origin", "product_id", "day", F.coalesce("weekday_mean", F.lit(0.0)).alias("weekday_mean"), *by_share))


def forecast_units(daily: DataFrame, horizon: int = HORIZON, backtests: int = BACKTESTS) -> DataFrame:
    """Units of each product on the ``horizon`` days after the last day of ``daily``.

    Every method first forecasts the last ``backtests`` periods of the same length
    from the days before them. The one with the smallest squared error in weekly
    units over all products is the usual method. A product gets another one only
    if that was closer in every one of these weeks, since most sales are too few
    to tell methods apart. Returns ``product_id, day, units, method,
    weekly_error``: the last is the root mean square error in a week's units, null
    without earlier periods.
    """
    start, last = daily.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return daily.sparkSession.createDataFrame([], "product_id string, day date, units double, method string, weekly_error double")
    products = daily.select("product_id").distinct()
    # Most products sell rarely, so a product's days before its first sale count as well.
    days = products.select("product_id", F.explode(F.sequence(F.lit(start), F.lit(last))).alias("day"))
    calendar = cut_lineage(days.join(daily, ["product_id", "day"], "left").fillna(0, ["units"]))
    origins = [last - dt.timedelta(days=horizon * i) for i in range(backtests + 1)]
    expected = cut_lineage(predictions(calendar, origins, horizon))
    week = F.floor((F.date_diff("day", "origin") - 1) / 7)
    weekly = expected.where(F.col("origin") < F.lit(last)).join(calendar, ["product_id", "day"]).groupBy(
        "product_id", "origin", week.alias("week")).agg(*[F.pow(F.sum(F.col(m) - F.col("units")), 2).alias(m) for m in METHODS])
    overall = weekly.agg(*[F.coalesce(F.sum(m), F.lit(0.0)) for m in METHODS]).first()
    usual = METHODS[min(range(len(METHODS)), key=overall.__getitem__)]
    errors = weekly.groupBy("product_id").agg(*[F.sqrt(F.avg(m)).alias(m) for m in METHODS], *[
        F.coalesce(F.min((F.col(m) < F.col(usual)).cast("int")), F.lit(0)).alias(f"{m}_won") for m in METHODS])
    best = F.array_min(F.array(*[F.struct(F.when((F.lit(m) == usual) | (F.col(f"{m}_won") == 1), F.coalesce(m, F.lit(0.0)))
                                          .otherwise(float("inf")).alias("error"), F.lit(i).alias("i")) for i, m in enumerate(METHODS)]))
    chosen = products.join(errors, "product_id", "left").withColumn("best", best)

    def of_chosen(columns: list[str]) -> Column:
        return F.element_at(F.array(*columns), F.col("best.i") + 1)

    chosen = chosen.select("product_id", "best", of_chosen([F.lit(m) for m in METHODS]).alias("method"),
                           of_chosen(METHODS).alias("weekly_error"))
    return expected.where(F.col("origin") == F.lit(last)).join(chosen, "product_id").select(
        "product_id", "day", of_chosen(METHODS).alias("units"), "method", "weekly_error")


def product_unit_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Units of every product on each of the next 14 days, for planning its stock."""
    return forecast_units(daily_units(read_landed_lines(spark, base, "season_lines")))
