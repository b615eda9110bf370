"""Queries that run each building block on its own over the landed tables.

They show every reader, operator and writer at work on real data: readers
return typed rows, writers write into a fresh folder below the checkpoint
folder and return what reads back, so a reader of the output sees exactly
what the block produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import decoded_uri
from millrace.jobs import COUNT_LINE, FLOW_LINE
from millrace.operators.aggregate import count_by_key
from millrace.operators.rank import sort_within_groups, top_per_group
from millrace.plans import feeds
from millrace.plans.files import described, visible_files
from millrace.plans.ingest import AMOUNT_CTE, FLOW_CTE
from millrace.plans.traffic import phone_totals, routable, totals_by_province
from millrace.session import scratch_path
from millrace.sinks.output import (
    read_archive,
    replace_output,
    write_archive,
    write_by_key,
    write_sorted_shards,
    write_text_report,
)
from millrace.sources.lines import read_lines, table_path
from millrace.sources.rules import SALES_FILE_PREFIX
from millrace.sources.tables import (
    read_comma_table,
    read_tab_table,
    read_whitespace_table,
    split_by_file_name,
)

TRAFFIC_SCHEMA = "phone string, up_flow int, down_flow int"
ORDER_LINE_SCHEMA = "order_id string, product_id string, amount double"
PRODUCT_SCHEMA = "product_id string, product_name string, category_id int, price float"


def traffic_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every raw traffic line with its file, offset and landing time."""
    return read_lines(spark, table_path(base, "flow_log"))


def typed_traffic_log(spark: SparkSession, base: str) -> DataFrame:
    """The traffic log read as phone, up_flow and down_flow by field position."""
    return read_whitespace_table(spark, table_path(base, "flow_log"), TRAFFIC_SCHEMA)


def typed_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Order lines read as order_id, product_id and amount by field position."""
    return read_comma_table(spark, table_path(base, "amount_lines"), ORDER_LINE_SCHEMA)


def typed_product_lines(spark: SparkSession, base: str) -> DataFrame:
    """Product files of the shop folder read as typed product rows."""
    _, products = split_by_file_name(read_lines(spark, table_path(base, "shop_lines")),
                                     SALES_FILE_PREFIX)
    return read_tab_table(spark, "", PRODUCT_SCHEMA, lines=products)


def shop_file_sides(spark: SparkSession, base: str) -> DataFrame:
    """Every shop line labelled by the side its file name puts it on."""
    sales, products = split_by_file_name(read_lines(spark, table_path(base, "shop_lines")),
                                         SALES_FILE_PREFIX)
    return (sales.select(F.lit("sale").alias("side"), "file_name", "byte_offset", "line")
            .unionByName(products.select(F.lit("product").alias("side"), "file_name",
                                         "byte_offset", "line")))


def sorted_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """All order lines sorted by order, the largest amount first, over the partitions in turn."""
    return sort_within_groups(feeds.amounts(spark, base), "order_id", "amount").select("order_id", "product_id", "amount")


def order_max_lines(spark: SparkSession, base: str) -> DataFrame:
    """Largest amount per order (no shard), from a partial maximum."""
    return top_per_group(feeds.amounts(spark, base), "order_id", "amount")


def _read_back_lines(spark: SparkSession, path: str) -> DataFrame:
    text = spark.read.text(path)
    folder = F.regexp_extract(decoded_uri(F.col("_metadata.file_path")), "/([^/]*)/[^/]*\\z", 1)
    return text.select(folder.alias("output"), F.col("value").alias("line"))


def traffic_report_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per-phone totals written as a sorted text report, read back line by line."""
    out = scratch_path(spark, "report")
    line = F.format_string(FLOW_LINE, "phone", "up_flow", "down_flow", "total_flow")
    write_text_report(phone_totals(feeds.flow(spark, base)), out, line, order_by=["phone"])
    return spark.read.text(out).select(F.col("value").alias("line"))


def country_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Country counts written to one folder per country, read back with the folder."""
    out = scratch_path(spark, "by-key")
    counts = count_by_key(feeds.access(spark, base), "country", "count")
    write_by_key(counts, out, "country", F.format_string(COUNT_LINE, "country", "count"))
    return _read_back_lines(spark, out)


def province_shard_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Per-phone totals written to five sorted shard folders, read back with the folder."""
    out = scratch_path(spark, "shards")
    line = F.format_string(FLOW_LINE, "phone", "up_flow", "down_flow", "total_flow")
    write_sorted_shards(totals_by_province(feeds.flow(spark, base, keep=routable())), out, "shard", ["phone"],
                        line)
    return _read_back_lines(spark, out)


def archived_small_files(spark: SparkSession, base: str) -> DataFrame:
    """Visible small files packed into an archive, read back with size and checksum."""
    out = scratch_path(spark, "archive")
    write_archive(visible_files(feeds.small_files(spark, base)), out)
    back = read_archive(spark, out)
    return described(back.withColumn("modified_at", F.lit(None).cast("timestamp_ntz"))).select(
        "path", "bytes", "md5")


def rerun_country_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Country outputs written twice, the second time without the largest country.

    What reads back after the second write has no trace of the dropped
    country: a rerun replaces the whole output.
    """
    out = scratch_path(spark, "rerun")
    source = table_path(base, "access_log")
    counts = count_by_key(feeds.access(spark, base), "country", "count")
    line = F.format_string(COUNT_LINE, "country", "count")
    replace_output(spark, out, [source], lambda p: write_by_key(counts, p, "country", line))
    largest = counts.orderBy(F.col("count").desc(), F.col("country")).limit(1)
    rest = counts.join(largest.select("country"), "country", "left_anti")
    replace_output(spark, out, [source], lambda p: write_by_key(rest, p, "country", line))
    return _read_back_lines(spark, out)


# Reference SQL (DuckDB) of the readers and the partial maximum above.
TRAFFIC_LOG_LINES_SQL = "SELECT file_name, byte_offset, landed_at, line FROM flow_log"

TYPED_TRAFFIC_LOG_SQL = f"""WITH {FLOW_CTE}
SELECT file_name, byte_offset, landed_at, phone, up_flow, down_flow FROM flow_valid"""

TYPED_ORDER_LINES_SQL = f"WITH {AMOUNT_CTE} SELECT * FROM amount_valid"

TYPED_PRODUCT_LINES_SQL = r"""WITH src AS (
  SELECT DISTINCT file_name, byte_offset, landed_at, line FROM shop_lines
  WHERE NOT starts_with(file_name, 'order')),
split AS (
  SELECT *, string_split(body, chr(9)) AS f
  FROM (SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS body FROM src)),
typed AS (
  SELECT *, regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price_text FROM split)
SELECT file_name, byte_offset, landed_at, f[1] AS product_id, f[2] AS product_name,
       TRY_CAST(f[3] AS INTEGER) AS category_id, TRY_CAST(price_text AS FLOAT) AS price
FROM typed
WHERE body <> '' AND len(f) >= 4
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
  AND (regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       OR price_text IN ('NaN', 'Infinity', '-Infinity'))"""

SHOP_FILE_SIDES_SQL = """
SELECT CASE WHEN starts_with(file_name, 'order') THEN 'sale' ELSE 'product' END AS side,
       file_name, byte_offset, line
FROM shop_lines"""

SORTED_ORDER_LINES_SQL = f"""WITH {AMOUNT_CTE}
SELECT order_id, product_id, amount FROM amount_valid ORDER BY order_id, amount DESC"""

ORDER_MAX_LINES_SQL = f"""WITH {AMOUNT_CTE}
SELECT order_id, max(amount) AS amount FROM amount_valid GROUP BY order_id"""

TRAFFIC_REPORT_LINES_SQL = f"""WITH {FLOW_CTE}
SELECT printf('%s\tFlowBean{{upFlow=%d, downFlow=%d, sumFlow=%d}}', phone, sum(up_flow),
              sum(down_flow), sum(CAST(up_flow AS BIGINT) + down_flow)) AS line
FROM flow_valid GROUP BY phone"""
