"""Parsing rules of the four line feeds.

Each ``parse_*`` function takes a line DataFrame (``file_name, byte_offset,
landed_at, line``) and returns it with typed columns, a ``reason_code`` (0 for
a valid line, otherwise the number of the first rule it broke) and ``reason``,
a short label for that rule (null when valid). Validity is decided in a filter
on the code, so a bad value cannot slip through because the optimizer pruned
an unused cast.

``valid_*`` keeps valid lines once per ``(file_name, byte_offset)``: a landed
table may hold exact repeated rows, while equal text at another position or in
another file is another line. Repeated rows are exact copies, so grouping on
the typed columns with ``max(reason_code)`` removes them with a hash
aggregation, and the validity filter on that aggregate's result cannot be
pushed back into the parse (where it would re-run the field split once per
rule). The typed columns are projected before the de-duplicating shuffle, so it
never carries the raw line (which may be thousands of characters of junk).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import (
    field,
    is_decimal_text,
    is_double_text,
    is_int32_text,
    local_datetime,
    split_keep_inner,
    split_whitespace,
    strict_trim,
    strip_bom,
)

LINE_KEY = ["file_name", "byte_offset"]
ORIGIN = ["file_name", "byte_offset", "landed_at"]

FLOW_COLUMNS = ORIGIN + ["phone", "up_flow", "down_flow", "event_time"]
ACCESS_COLUMNS = ORIGIN + ["ip", "country", "event_time"]
AMOUNT_COLUMNS = ORIGIN + ["order_id", "product_id", "amount"]
SHOP_COLUMNS = ["side"] + ORIGIN + [
    "order_id", "order_date", "product_id", "quantity",
    "product_name", "category_id", "price",
]

# File names of sales files in the mixed shop folder start with this text
# (case-sensitive); every other file in the folder lists products.
SALES_FILE_PREFIX = "order"


def file_path(lines: DataFrame) -> list[str]:
    """``path`` if the lines come from text files, whose base names may repeat in other folders."""
    return ["path"] if "path" in lines.columns else []


def _present(value: Column) -> Column:
    """A field that exists on every valid line, declared non-null.

    Valid lines always have these fields, so the value never changes; the
    non-null type stops the optimizer from adding ``isnotnull`` checks for
    joins and pushing them into the parse, where they would split each line
    again.
    """
    return F.coalesce(value, F.lit(""))


def _reason(*rules: tuple[Column, str]) -> tuple[Column, Column]:
    """(code, label) of the first failing rule; (0, null) when every rule holds."""
    code, label = None, None
    for number, (failed, text) in enumerate(rules, start=1):
        if code is None:
            code, label = F.when(failed, F.lit(number)), F.when(failed, F.lit(text))
        else:
            code, label = code.when(failed, F.lit(number)), label.when(failed, F.lit(text))
    return code.otherwise(F.lit(0)), label


def _with_reason(parts: DataFrame, columns: list, rules: list[tuple[Column, str]]) -> DataFrame:
    """Project the typed ``columns`` and the verdict of ``rules`` in one pass."""
    code, label = _reason(*rules)
    return parts.select(*file_path(parts), *columns, code.alias("reason_code"), label.alias("reason"))


def reject(parsed: DataFrame, failed: Column, label: str, code: int = 100) -> DataFrame:
    """Mark lines that are valid so far but fail an extra rule of a job."""
    newly = (F.col("reason_code") == 0) & failed
    return (parsed.withColumn("reason", F.when(newly, F.lit(label)).otherwise(F.col("reason")))
            .withColumn("reason_code", F.when(newly, F.lit(code)).otherwise(F.col("reason_code"))))


def parse_flow(lines: DataFrame) -> DataFrame:
    """Traffic log: ``phone up_flow down_flow [event_time] [extras...]``.

    The line loses one leading byte-order mark and control characters and
    spaces at both ends, then splits on whitespace runs. Up and down flows must
    be ASCII 32-bit integers; event_time is optional.
    """
    body = strict_trim(strip_bom(F.col("line")))
    parts = lines.withColumn("_body", body).withColumn("_f", split_whitespace(F.col("_body")))
    f = F.col("_f")
    up, down = field(f, 2), field(f, 3)
    return _with_reason(parts, [
        *ORIGIN, "line",
        _present(field(f, 1)).alias("phone"),
        up.try_cast("int").alias("up_flow"),
        down.try_cast("int").alias("down_flow"),
        local_datetime(field(f, 4)).alias("event_time"),
    ], [
        (F.col("_body") == "", "blank line"),
        (F.size(f) < 3, "fewer than 3 fields"),
        (~is_int32_text(up), "up_flow is not a 32-bit integer"),
        (~is_int32_text(down), "down_flow is not a 32-bit integer"),
    ])


def parse_access(lines: DataFrame) -> DataFrame:
    """Access log: ``ip country [event_time] [request...]``, whitespace separated."""
    body = strict_trim(strip_bom(F.col("line")))
    parts = lines.withColumn("_body", body).withColumn("_f", split_whitespace(F.col("_body")))
    f = F.col("_f")
    return _with_reason(parts, [
        *ORIGIN, "line",
        _present(field(f, 1)).alias("ip"),
        _present(field(f, 2)).alias("country"),
        local_datetime(field(f, 3)).alias("event_time"),
    ], [
        (F.col("_body") == "", "blank line"),
        (F.size(f) < 2, "fewer than 2 fields"),
    ])


def parse_amount(lines: DataFrame) -> DataFrame:
    """Order lines: ``order_id,product_id,amount[,...]`` with no trimming or quoting.

    Ids keep leading spaces, quotes and case. The amount is trimmed of control
    characters and spaces and may be a decimal, ``NaN`` or (-)``Infinity``.
    """
    parts = lines.withColumn("_f", split_keep_inner(F.col("line"), ","))
    f = F.col("_f")
    parts = parts.withColumn("_amount", strict_trim(field(f, 3)))
    amount_text = F.col("_amount")
    return _with_reason(parts, [
        *ORIGIN, "line",
        _present(field(f, 1)).alias("order_id"),
        _present(field(f, 2)).alias("product_id"),
        amount_text.try_cast("double").alias("amount"),
    ], [
        (F.col("line") == "", "blank line"),
        (F.size(f) < 3, "fewer than 3 fields"),
        (~is_double_text(amount_text), "amount is not a number"),
    ])


def parse_shop(lines: DataFrame, sales_prefix: str = SALES_FILE_PREFIX,
               delimiter: str = "\t") -> DataFrame:
    """Mixed sales/product folder, split by file name and parsed per side.

    Sales: ``order_id, yyyyMMdd, product_id, quantity``. Products:
    ``product_id, product_name, category_id, price``. The line is trimmed of
    control characters and spaces and split on every ``delimiter``; inner fields
    may be empty or hold spaces. ``delimiter`` may be a regular expression such
    as ``"[ \\t]+"`` for folders written with spaces.
    """
    is_sale = F.col("file_name").startswith(sales_prefix)
    body = strict_trim(F.col("line"))
    if delimiter == "\t":
        fields = split_keep_inner(body, "\t")
    else:
        fields = F.split(body, delimiter, -1)
    parts = lines.withColumn("_sale", is_sale).withColumn("_body", body).withColumn("_f", fields)
    f = F.col("_f")
    sale = F.col("_sale")
    return _with_reason(parts, [
        F.when(sale, F.lit("sale")).otherwise(F.lit("product")).alias("side"),
        *ORIGIN, "line",
        F.when(sale, field(f, 1).try_cast("int")).alias("order_id"),
        F.when(sale, field(f, 2)).alias("order_date"),
        _present(F.when(sale, field(f, 3)).otherwise(field(f, 1))).alias("product_id"),
        F.when(sale, field(f, 4).try_cast("int")).alias("quantity"),
        F.when(~sale, field(f, 2)).alias("product_name"),
        F.when(~sale, field(f, 3).try_cast("int")).alias("category_id"),
        F.when(~sale, field(f, 4).try_cast("float")).alias("price"),
    ], [
        (F.col("_body") == "", "blank line"),
        (F.size(f) < 4, "fewer than 4 fields"),
        (sale & ~is_int32_text(field(f, 1)), "order_id is not a 32-bit integer"),
        (sale & ~is_int32_text(field(f, 4)), "quantity is not a 32-bit integer"),
        (~sale & ~is_int32_text(field(f, 3)), "category_id is not a 32-bit integer"),
        (~sale & ~is_decimal_text(field(f, 4)), "price is not a decimal number"),
    ])


# Code of lines that are valid but left out by a caller's ``keep`` predicate.
NOT_KEPT = -1


def valid_rows(parsed: DataFrame, columns: list[str], keep: Column | None = None) -> DataFrame:
    """Valid lines, projected to ``columns``, once per (file_name, byte_offset).

    ``columns`` must include ``file_name`` and ``byte_offset``. ``keep`` is an
    optional predicate over the typed columns; it is evaluated in the parse
    projection and applied with the validity filter, after de-duplication. A
    filter written on the result instead would be pushed back into the parse
    and re-run the field split.
    """
    if keep is not None:
        parsed = parsed.withColumn("reason_code", F.when(
            (F.col("reason_code") == 0) & ~F.coalesce(keep, F.lit(False)), F.lit(NOT_KEPT))
            .otherwise(F.col("reason_code")))
    once = parsed.groupBy(*file_path(parsed), *columns).agg(F.max("reason_code").alias("_code"))
    return once.where(F.col("_code") == 0).select(*columns)


def invalid_rows(parsed: DataFrame) -> DataFrame:
    """Lines that break a rule: ``file_name, byte_offset, line, reason``, once each.

    Lines of text files have their ``path`` as well.
    Only invalid lines carry their text through the de-duplicating shuffle.
    """
    bad_text = F.when(F.col("reason_code") > 0, F.col("line")).alias("line")
    columns = [*file_path(parsed), "file_name", "byte_offset", "line", "reason"]
    once = parsed.withColumn("line", bad_text).groupBy(*columns).agg(F.max("reason_code").alias("_code"))
    return once.where(F.col("_code") > 0).select(*columns)


def valid_flow(lines: DataFrame, keep: Column | None = None) -> DataFrame:
    return valid_rows(parse_flow(lines), FLOW_COLUMNS, keep)


def valid_access(lines: DataFrame, keep: Column | None = None) -> DataFrame:
    return valid_rows(parse_access(lines), ACCESS_COLUMNS, keep)


def valid_amount(lines: DataFrame, keep: Column | None = None) -> DataFrame:
    return valid_rows(parse_amount(lines), AMOUNT_COLUMNS, keep)


def valid_shop(lines: DataFrame, sales_prefix: str = SALES_FILE_PREFIX,
               delimiter: str = "\t") -> DataFrame:
    return valid_rows(parse_shop(lines, sales_prefix, delimiter), SHOP_COLUMNS)


def sales_of(shop: DataFrame) -> DataFrame:
    """Sale rows of a parsed shop table, with the sale columns."""
    return shop.where(F.col("side") == "sale").select(
        *ORIGIN, "order_id", "order_date", "product_id", "quantity")


def products_of(shop: DataFrame) -> DataFrame:
    """Product rows of a parsed shop table, with the product columns."""
    return shop.where(F.col("side") == "product").select(
        *ORIGIN, "product_id", "product_name", "category_id", "price")


PARSERS = {
    "flow_log": parse_flow,
    "access_log": parse_access,
    "amount_lines": parse_amount,
    "shop_lines": parse_shop,
}
