"""Incrementally maintained tables: traffic totals, product catalog, product history.

Each table is a run log (see ``millrace.sinks.runs``): every update commits
one run holding only what its batch changed, plus the names of the files it
applied and its quarantined lines. Reruns skip files already applied, and a
run that dies before its commit marker is ignored, so a stop and restart
never loses or double-counts a file. Reading merges the live runs with the
table's own rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.plans.ingest import SHOP_CTE
from millrace.plans.shop import PRODUCT_VALUES
from millrace.plans.traffic import phone_totals
from millrace.session import computed_once, scratch_path
from millrace.sinks.runs import commit_run, compact_parts, live_runs, read_part, runs
from millrace.sources.lines import read_landed_lines
from millrace.sources.rules import (
    FLOW_COLUMNS,
    SALES_FILE_PREFIX,
    SHOP_COLUMNS,
    invalid_rows,
    parse_flow,
    parse_shop,
    products_of,
    valid_rows,
)

TOTALS_SCHEMA = "phone string, up_flow bigint, down_flow bigint, total_flow bigint"
FILES_SCHEMA = "file_name string, landed_at timestamp_ntz"
QUARANTINE_SCHEMA = "file_name string, byte_offset bigint, line string, reason string"
PRODUCT_LINE_SCHEMA = ("product_id string, product_name string, category_id int, price float, "
                       "landed_at timestamp_ntz, file_name string, byte_offset bigint")
# Compact a table once more than this many delta runs follow its newest base.
COMPACT_AFTER = 16


def _applied_files(spark: SparkSession, root: str) -> DataFrame:
    return read_part(spark, root, "files", FILES_SCHEMA).select("file_name").distinct()


def _deltas_since_base(spark: SparkSession, root: str) -> int:
    return sum(1 for r in live_runs(spark, root) if r.meta.get("kind") == "delta")


def _kept(parts: DataFrame) -> DataFrame:
    return parts


def _compact(spark: SparkSession, root: str, part: str, schema: str, merge, meta: dict) -> None:
    """Fold the main part, the applied-file list and the quarantine into a base run."""
    compact_parts(spark, root, {part: (schema, merge), "files": (FILES_SCHEMA, _kept),
                                "quarantine": (QUARANTINE_SCHEMA, _kept)}, meta)


def _ntz(value: dt.datetime) -> F.Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


# Per-phone traffic totals ---------------------------------------------------

def merged_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("phone").agg(
        F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow"),
        F.sum("total_flow").alias("total_flow"))


def update_traffic_totals(spark: SparkSession, root: str, lines: DataFrame,
                          cutoff: dt.datetime) -> bool:
    """Apply traffic files landed after the last run's cutoff and up to ``cutoff``.

    Commits the batch's per-phone sums as a delta; returns False when the
    cutoff is not after the previous one (nothing to do).
    """
    done = runs(spark, root)
    previous = max((dt.datetime.fromisoformat(r.meta["cutoff"]) for r in done
                    if "cutoff" in r.meta), default=None)
    if previous is not None and cutoff <= previous:
        return False
    batch = lines.where(F.col("landed_at") <= _ntz(cutoff))
    if previous is not None:
        batch = batch.where(F.col("landed_at") > _ntz(previous))
    # All three parts read the parsed batch, in which only invalid lines keep their text.
    parsed = parse_flow(batch).withColumn("line", F.when(F.col("reason_code") > 0, F.col("line")))
    with computed_once(parsed) as parsed:
        parts = {
            "totals": phone_totals(valid_rows(parsed, FLOW_COLUMNS)),
            "files": parsed.select("file_name", "landed_at").distinct(),
            "quarantine": invalid_rows(parsed.where(F.col("reason_code") > 0)),
        }
        commit_run(spark, root, parts, {"cutoff": cutoff.isoformat()})
    if _deltas_since_base(spark, root) > COMPACT_AFTER:
        _compact(spark, root, "totals", TOTALS_SCHEMA, merged_totals, {"cutoff": cutoff.isoformat()})
    return True


def stored_traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """The current per-phone totals of a stored table."""
    return merged_totals(read_part(spark, root, "totals", TOTALS_SCHEMA))


def month_end_cutoffs(lines: DataFrame) -> list[dt.datetime]:
    """One cutoff per calendar month of landing, the last being the newest landing."""
    row = lines.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    if row.hi is None:
        return []
    cutoffs, month = [], dt.datetime(row.lo.year, row.lo.month, 1)
    while True:
        month = (month + dt.timedelta(days=32)).replace(day=1)
        if month > row.hi:
            break
        cutoffs.append(month - dt.timedelta(microseconds=1))
    return cutoffs + [row.hi]


def incremental_traffic_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-phone totals kept in a stored table, updated month by month as files land.

    Runs one update per landing month into a fresh table below the
    checkpoint folder, then reads the stored table back; it equals the
    totals over every file landed up to the last cutoff.
    """
    lines = read_landed_lines(spark, base, "flow_log")
    root = scratch_path(spark, "traffic-totals")
    for cutoff in month_end_cutoffs(lines):
        update_traffic_totals(spark, root, lines, cutoff)
    return stored_traffic_totals(spark, root)


# Product catalog ------------------------------------------------------------

def _new_product_lines(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    products_files = lines.where(~F.col("file_name").startswith(SALES_FILE_PREFIX))
    return products_files.join(_applied_files(spark, root), "file_name", "left_anti")


def _product_lines(parsed: DataFrame) -> DataFrame:
    return products_of(valid_rows(parsed, SHOP_COLUMNS)).select(
        "product_id", *PRODUCT_VALUES, "landed_at", "file_name", "byte_offset")


def latest_products(lines: DataFrame) -> DataFrame:
    """Per product, the line of the latest-landed file (then greater file, then offset)."""
    best = F.max(F.struct("landed_at", "file_name", "byte_offset", *PRODUCT_VALUES)).alias("b")
    return lines.groupBy("product_id").agg(best).select(
        "product_id", *[F.col(f"b.{c}").alias(c) for c in PRODUCT_VALUES],
        F.col("b.landed_at").alias("landed_at"), F.col("b.file_name").alias("file_name"),
        F.col("b.byte_offset").alias("byte_offset"))


def upsert_product_catalog(spark: SparkSession, root: str, lines: DataFrame) -> bool:
    """Merge product files not applied yet into the stored catalog.

    Returns False, writing nothing, when every product file was applied
    before; applying files in several runs gives the same table as one run.
    """
    fresh = _new_product_lines(spark, root, lines)
    if fresh.limit(1).count() == 0:
        return False
    parsed = parse_shop(fresh)
    parts = {
        "products": latest_products(_product_lines(parsed)),
        "files": fresh.select("file_name", "landed_at").distinct(),
        "quarantine": invalid_rows(parsed),
    }
    commit_run(spark, root, parts, {})
    if _deltas_since_base(spark, root) > COMPACT_AFTER:
        _compact(spark, root, "products", PRODUCT_LINE_SCHEMA, latest_products, {})
    return True


def stored_product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The current catalog: product_id, name, category, price and source file."""
    current = latest_products(read_part(spark, root, "products", PRODUCT_LINE_SCHEMA))
    return current.select("product_id", *PRODUCT_VALUES, F.col("file_name").alias("source_file"))


def product_cutoffs(lines: DataFrame) -> list[dt.datetime]:
    """Month-end cutoffs over the landing times of the product files.

    One merge per landing month keeps the number of jobs bounded by the
    months covered, not by the number of files or landings.
    """
    return month_end_cutoffs(lines.where(~F.col("file_name").startswith(SALES_FILE_PREFIX)))


def product_catalog_upsert(spark: SparkSession, base: str) -> DataFrame:
    """A product catalog in which later product files replace earlier versions.

    Applies the product files of each landing month, oldest first, to a fresh
    stored catalog below the checkpoint folder and reads the result back.
    """
    lines = read_landed_lines(spark, base, "shop_lines")
    root = scratch_path(spark, "product-catalog")
    for cutoff in product_cutoffs(lines):
        upsert_product_catalog(spark, root, lines.where(F.col("landed_at") <= _ntz(cutoff)))
    return stored_product_catalog(spark, root)


# Product version history ----------------------------------------------------

def product_versions(lines: DataFrame) -> DataFrame:
    """Versions of each product from its lines in landing order.

    A line whose (name, category, price) equals the line before it starts no
    new version. ``valid_to`` is the next version's ``valid_from``.
    """
    order = Window.partitionBy("product_id").orderBy("landed_at", "file_name", "byte_offset")
    values = F.struct(*PRODUCT_VALUES)
    starts = lines.withColumn("_prev", F.lag(values).over(order)).where(
        F.col("_prev").isNull() | (F.col("_prev") != values))
    return starts.select(
        "product_id", F.row_number().over(order).cast("int").alias("version"), *PRODUCT_VALUES,
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(order).alias("valid_to"))


def merge_product_history(spark: SparkSession, root: str, lines: DataFrame) -> bool:
    """Add product lines of files not applied yet to the stored history.

    All lines are kept, as a file that arrives late can fall between two equal
    lines and start a version there. Returns False when no file is new.
    """
    fresh = _new_product_lines(spark, root, lines)
    if fresh.limit(1).count() == 0:
        return False
    parsed = parse_shop(fresh)
    parts = {
        "lines": _product_lines(parsed),
        "files": fresh.select("file_name", "landed_at").distinct(),
        "quarantine": invalid_rows(parsed),
    }
    commit_run(spark, root, parts, {})
    if _deltas_since_base(spark, root) > COMPACT_AFTER:
        _compact(spark, root, "lines", PRODUCT_LINE_SCHEMA, _kept, {})
    return True


def stored_product_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every product with its validity period."""
    return product_versions(read_part(spark, root, "lines", PRODUCT_LINE_SCHEMA))


def product_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each product with the period it was current.

    Merges the product files of each landing month, oldest first, into a
    fresh stored history below the checkpoint folder and reads it back.
    """
    lines = read_landed_lines(spark, base, "shop_lines")
    root = scratch_path(spark, "product-history")
    for cutoff in product_cutoffs(lines):
        merge_product_history(spark, root, lines.where(F.col("landed_at") <= _ntz(cutoff)))
    return stored_product_history(spark, root)


# Reference SQL (DuckDB): the tables these updates converge to.
PRODUCT_CATALOG_UPSERT_SQL = f"""WITH {SHOP_CTE}
SELECT product_id, arg_max(product_name, (landed_at, file_name, byte_offset)) AS product_name,
       arg_max(category_id, (landed_at, file_name, byte_offset)) AS category_id,
       arg_max(price, (landed_at, file_name, byte_offset)) AS price,
       arg_max(file_name, (landed_at, file_name, byte_offset)) AS source_file
FROM products_valid GROUP BY product_id"""

PRODUCT_VERSION_HISTORY_SQL = f"""WITH {SHOP_CTE},
marked AS (
  SELECT *, lag(struct_pack(product_name, category_id, price)) OVER w AS prev
  FROM products_valid WINDOW w AS (PARTITION BY product_id ORDER BY landed_at, file_name, byte_offset)),
starts AS (SELECT * FROM marked WHERE prev IS NULL
           OR prev <> struct_pack(product_name, category_id, price))
SELECT product_id,
       CAST(row_number() OVER w AS INTEGER) AS version, product_name, category_id, price,
       landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY product_id ORDER BY landed_at, file_name, byte_offset)"""
