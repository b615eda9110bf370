"""Typed, de-duplicated views of the landed feeds in a data folder.

``base`` is a folder holding one Parquet table per feed (``flow_log.parquet``,
``access_log.parquet``, ...). Every plan starts from these helpers so the
parsing rules live in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from millrace.sources.lines import read_landed_lines, read_table
from millrace.sources.rules import (
    ACCESS_COLUMNS,
    AMOUNT_COLUMNS,
    FLOW_COLUMNS,
    LINE_KEY,
    parse_access,
    parse_amount,
    parse_flow,
    products_of,
    sales_of,
    valid_rows,
    valid_shop,
)


def _columns(wanted: list[str] | None, every: list[str]) -> list[str]:
    if not wanted:
        return every
    return LINE_KEY + [c for c in wanted if c not in LINE_KEY]


def flow(spark: SparkSession, base: str, keep: Column | None = None,
         columns: list[str] | None = None) -> DataFrame:
    """Valid traffic lines: origin, phone, up_flow, down_flow, event_time.

    ``keep`` narrows the lines inside the parse (see ``valid_rows``); filter
    typed columns through it rather than on the result. ``columns`` limits
    the result to the columns a query uses (plus the line key), which keeps
    the others out of the de-duplicating shuffle.
    """
    return valid_rows(parse_flow(read_landed_lines(spark, base, "flow_log")),
                      _columns(columns, FLOW_COLUMNS), keep)


def access(spark: SparkSession, base: str, keep: Column | None = None,
           columns: list[str] | None = None) -> DataFrame:
    """Valid access lines: origin, ip, country, event_time."""
    return valid_rows(parse_access(read_landed_lines(spark, base, "access_log")),
                      _columns(columns, ACCESS_COLUMNS), keep)


def amounts(spark: SparkSession, base: str, keep: Column | None = None,
            columns: list[str] | None = None) -> DataFrame:
    """Valid order lines: origin, order_id, product_id, amount."""
    return valid_rows(parse_amount(read_landed_lines(spark, base, "amount_lines")),
                      _columns(columns, AMOUNT_COLUMNS), keep)


def shop(spark: SparkSession, base: str) -> DataFrame:
    """Valid sale and product lines of the mixed shop folder."""
    return valid_shop(read_landed_lines(spark, base, "shop_lines"))


def sales(spark: SparkSession, base: str) -> DataFrame:
    return sales_of(shop(spark, base))


def products(spark: SparkSession, base: str) -> DataFrame:
    return products_of(shop(spark, base))


def small_files(spark: SparkSession, base: str) -> DataFrame:
    """The small-files table: path, modified_at, content."""
    return read_table(spark, base, "small_files").select("path", "modified_at", "content")


def large_files(spark: SparkSession, base: str) -> DataFrame:
    """The files of the deep folder tree: path, modified_at, content."""
    return read_table(spark, base, "large_files").select("path", "modified_at", "content")
