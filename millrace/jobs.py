"""The end-to-end batch jobs: read an input path, write a replaced output path.

Each job takes ``(spark, input_path, output_path)``. Line inputs may be raw
text files (a file, folder or glob) or a landed line table (a path ending in
``.parquet``); file inputs may be a folder of files or a small-files table.
Jobs refuse an output that overlaps their input, replace the whole output on
a rerun, and store rejected lines with their reason under
``<output>/_quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.routing import OTHER_PROVINCE, PROVINCE_PREFIXES
from millrace.operators.aggregate import count_by_key, key_occurrences
from millrace.operators.route import route_by_prefix
from millrace.plans.files import ARCHIVE_LIMIT, sized_archive_layout, visible_files
from millrace.plans.orders import max_amount_per_order
from millrace.plans.shop import ENRICHED_COLUMNS, enrich
from millrace.plans.traffic import phone_totals
from millrace.sinks.output import (
    guard_paths,
    write_archive,
    write_by_key,
    write_quarantine,
    write_sized_archives,
    write_sorted_shards,
    write_text_report,
)
from millrace.sources.files import read_small_files, read_whole_files
from millrace.sources.lines import read_lines
from millrace.sources.rules import (
    ACCESS_COLUMNS,
    AMOUNT_COLUMNS,
    FLOW_COLUMNS,
    SHOP_COLUMNS,
    invalid_rows,
    parse_access,
    parse_amount,
    parse_flow,
    parse_shop,
    products_of,
    reject,
    sales_of,
    valid_rows,
)

# Report line layouts of the text outputs: key, then labelled record fields.
COUNT_LINE = "%s\t%s"
FLOW_LINE = "%s\tFlowBean{upFlow=%s, downFlow=%s, sumFlow=%s}"
ORDER_LINE = "OrderBean{itemId=%s, amount=%s}"
SALE_LINE = ("InfoBean{orderId=%s, dateString='%s', pId='%s', amount=%s, pName='%s', "
             "categoryId=%s, price=%s, flag='0'}")

ORDER_SHARDS = 2


def _flow_line() -> F.Column:
    return F.format_string(FLOW_LINE, "phone", "up_flow", "down_flow", "total_flow")


def country_counts_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count access-log lines per country; one output folder per country."""
    guard_paths(spark, [input_path], output_path)
    parsed = parse_access(read_lines(spark, input_path))
    counts = count_by_key(valid_rows(parsed, ACCESS_COLUMNS), "country", "count")
    write_by_key(counts, output_path, "country", F.format_string(COUNT_LINE, "country", "count"))
    write_quarantine(invalid_rows(parsed), output_path)
    return counts


def country_occurrences_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """One ``country<TAB>1`` line per valid access line, under one folder per country."""
    guard_paths(spark, [input_path], output_path)
    parsed = parse_access(read_lines(spark, input_path))
    valid = valid_rows(parsed, ACCESS_COLUMNS)
    ones = key_occurrences(valid, "country", "occurrence")
    rows = valid.select("country", F.lit(1).alias("occurrence"), "file_name", "byte_offset")
    write_by_key(rows, output_path, "country", F.format_string(COUNT_LINE, "country", "occurrence"),
                 order_by=["file_name", "byte_offset"])
    write_quarantine(invalid_rows(parsed), output_path)
    return ones


def traffic_totals_job(spark: SparkSession, input_path: str, output_path: str,
                       num_files: int | None = None) -> DataFrame:
    """Per-phone totals as one report sorted by phone.

    The part files together keep the phone order. Their number follows the
    size of the report unless ``num_files`` is given.
    """
    guard_paths(spark, [input_path], output_path)
    parsed = parse_flow(read_lines(spark, input_path))
    totals = phone_totals(valid_rows(parsed, FLOW_COLUMNS))
    write_text_report(totals, output_path, _flow_line(), order_by=["phone"], num_files=num_files)
    write_quarantine(invalid_rows(parsed), output_path)
    return totals


def traffic_totals_by_province_job(spark: SparkSession, input_path: str,
                                   output_path: str) -> DataFrame:
    """Per-phone totals in five outputs by province prefix, each sorted by phone.

    Lines whose phone has fewer than three characters cannot be routed; they
    are rejected into the quarantine with that reason.
    """
    guard_paths(spark, [input_path], output_path)
    parsed = parse_flow(read_lines(spark, input_path))
    parsed = reject(parsed, F.length("phone") < 3, "phone shorter than 3 characters")
    totals = route_by_prefix(phone_totals(valid_rows(parsed, FLOW_COLUMNS)), "phone",
                             PROVINCE_PREFIXES, 3, OTHER_PROVINCE, "shard")
    write_sorted_shards(totals, output_path, "shard", ["phone"], _flow_line())
    write_quarantine(invalid_rows(parsed), output_path)
    return totals


def order_max_amount_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Largest amount per order, in two hash shards, each sorted by order id."""
    guard_paths(spark, [input_path], output_path)
    parsed = parse_amount(read_lines(spark, input_path))
    best = max_amount_per_order(valid_rows(parsed, AMOUNT_COLUMNS), ORDER_SHARDS)
    line = F.format_string(ORDER_LINE, "order_id", F.col("amount").cast("string"))
    write_sorted_shards(best, output_path, "shard", ["order_id"], line)
    write_quarantine(invalid_rows(parsed), output_path)
    return best


def read_files(spark: SparkSession, input_path: str) -> DataFrame:
    """A folder of files, or a small-files table when the path ends in ``.parquet``."""
    if input_path.rstrip("/").endswith(".parquet"):
        return read_small_files(spark, input_path)
    return read_whole_files(spark, input_path)


def compact_small_files_job(spark: SparkSession, input_path: str, output_path: str,
                            num_files: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Pack the visible files of a folder into archives of (path, bytes) in path order."""
    guard_paths(spark, [input_path], output_path)
    files = visible_files(read_files(spark, input_path)).select("path", "content")
    write_archive(files, output_path, num_files, fmt)
    return files


def compact_to_sized_archives_job(spark: SparkSession, input_path: str, output_path: str,
                                  limit: int = ARCHIVE_LIMIT) -> DataFrame:
    """Pack the visible files of a folder into numbered archives of at most ``limit`` bytes."""
    guard_paths(spark, [input_path], output_path)
    files = visible_files(read_files(spark, input_path))
    layout = sized_archive_layout(files, limit)
    write_sized_archives(files, layout, output_path)
    return layout


def enrich_orders_job(spark: SparkSession, input_path: str, output_path: str,
                      delimiter: str = "\t", num_files: int | None = None) -> DataFrame:
    """Sales of a mixed folder joined to product details, one report by product id.

    ``delimiter`` may be a regular expression such as ``"[ \\t]+"`` for
    folders written with spaces instead of tabs. The part files together keep
    the product order; ``num_files`` sets their number.
    """
    guard_paths(spark, [input_path], output_path)
    parsed = parse_shop(read_lines(spark, input_path), delimiter=delimiter)
    shop = valid_rows(parsed, SHOP_COLUMNS)
    enriched = enrich(sales_of(shop), products_of(shop)).select(*ENRICHED_COLUMNS)
    line = F.format_string(SALE_LINE, "order_id", "order_date", "product_id", "quantity",
                           "product_name", "category_id", "price")
    write_text_report(enriched, output_path, line,
                      order_by=["product_id", "order_id", "order_date", "quantity"],
                      num_files=num_files)
    write_quarantine(invalid_rows(parsed), output_path)
    return enriched


JOBS = {
    "country_counts": country_counts_job,
    "country_occurrences": country_occurrences_job,
    "traffic_totals": traffic_totals_job,
    "traffic_totals_by_province": traffic_totals_by_province_job,
    "order_max_amount": order_max_amount_job,
    "compact_small_files": compact_small_files_job,
    "compact_to_sized_archives": compact_to_sized_archives_job,
    "enrich_orders": enrich_orders_job,
}
