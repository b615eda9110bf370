"""Sales and product plans over the mixed shop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.graph import connected_components, star_edges
from millrace.operators.join import greatest_per_key, lookup_join
from millrace.operators.rank import top_n_per_group
from millrace.operators.text_model import predict_text_classifier, train_text_classifier
from millrace.plans import feeds
from millrace.plans.ingest import SHOP_CTE
from millrace.session import cut_lineage
from millrace.sources.rules import products_of, sales_of

PRODUCT_VALUES = ["product_name", "category_id", "price"]
SALE_COLUMNS = ["order_id", "order_date", "product_id", "quantity"]
ENRICHED_COLUMNS = SALE_COLUMNS + PRODUCT_VALUES
# What an unmatched sale carries in place of product details.
UNMATCHED_DEFAULTS = {"category_id": 0, "price": 0.0}


def enrich(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale with its product's name, category and price (left outer join).

    Among several valid lines of one product the greatest (name, category,
    price) wins; sales without a product keep null name, category 0 and price
    0.0. The row count equals the number of sales.
    """
    return lookup_join(sales.select(*SALE_COLUMNS), products.select("product_id", *PRODUCT_VALUES),
                       "product_id", UNMATCHED_DEFAULTS, PRODUCT_VALUES)


def enrich_orders(spark: SparkSession, base: str) -> DataFrame:
    """Sales joined to product details from the same mixed folder."""
    shop = feeds.shop(spark, base)
    sales = shop.where(F.col("side") == "sale")
    products = shop.where(F.col("side") == "product")
    return enrich(sales, products).select(*ENRICHED_COLUMNS)


def enriched_with_match(spark: SparkSession, base: str) -> DataFrame:
    """Enriched sales plus ``matched``: whether a valid product line exists."""
    shop = feeds.shop(spark, base)
    sales = shop.where(F.col("side") == "sale").select(*SALE_COLUMNS)
    products = shop.where(F.col("side") == "product")
    dim = greatest_per_key(products, "product_id", PRODUCT_VALUES).withColumn("matched", F.lit(True))
    out = sales.join(dim, "product_id", "left")
    return out.select(
        *SALE_COLUMNS, "product_name",
        F.coalesce("category_id", F.lit(0)).alias("category_id"),
        F.coalesce("price", F.lit(0.0).cast("float")).alias("price"),
        F.coalesce("matched", F.lit(False)).alias("matched"))


def _with_revenue(df: DataFrame) -> DataFrame:
    return df.withColumn("revenue", F.col("quantity") * F.col("price").cast("double"))


def _sales_measures():
    return [F.count(F.lit(1)).alias("sale_lines"),
            F.sum(F.col("quantity").cast("long")).alias("quantity"),
            F.sum("revenue").alias("revenue")]


def revenue_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Sale lines, units and revenue per category (0 collects unmatched sales)."""
    return _with_revenue(enrich_orders(spark, base)).groupBy("category_id").agg(*_sales_measures())


def daily_sales_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Sale lines, units and revenue per sale date and category."""
    return (_with_revenue(enrich_orders(spark, base))
            .groupBy("order_date", "category_id").agg(*_sales_measures()))


def monthly_category_cube(spark: SparkSession, base: str) -> DataFrame:
    """Units and revenue by month and category with every subtotal.

    Level 0 is (month, category), 1 per month, 2 per category, 3 the total.
    """
    df = _with_revenue(enrich_orders(spark, base)).withColumn("month", F.substring("order_date", 1, 6))
    return df.cube("month", "category_id").agg(
        F.grouping_id("month", "category_id").cast("int").alias("level"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.sum("revenue").alias("revenue"),
    ).select("level", "month", "category_id", "quantity", "revenue")


def top_products_per_category(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` best-selling products by units in each category (matched sales only)."""
    matched = enriched_with_match(spark, base).where("matched")
    units = matched.groupBy("category_id", "product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("quantity"))
    ranked = top_n_per_group(units, ["category_id"],
                             [F.col("quantity").desc(), F.col("product_id").asc()], n)
    return ranked.select("category_id", F.col("rank").cast("int"), "product_id", "quantity")


def unmatched_sales(spark: SparkSession, base: str) -> DataFrame:
    """Product ids named by sales but listed by no valid product line."""
    sales = feeds.sales(spark, base)
    listed = feeds.products(spark, base).select("product_id").distinct()
    return sales.join(listed, "product_id", "left_anti").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sale_lines"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.min("order_date").alias("first_date"))


def unsold_products(spark: SparkSession, base: str) -> DataFrame:
    """Listed products that no valid sale names, with the winning name and category."""
    sold = feeds.sales(spark, base).select("product_id").distinct()
    best = greatest_per_key(feeds.products(spark, base), "product_id", PRODUCT_VALUES)
    return best.join(sold, "product_id", "left_anti").select(
        "product_id", "product_name", "category_id")


def duplicate_products(spark: SparkSession, base: str) -> DataFrame:
    """Product ids listed more than once: versions, distinct values and the winner."""
    values = F.struct(*PRODUCT_VALUES)
    per_product = feeds.products(spark, base).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(values).alias("distinct_values"),
        F.max(values).alias("best"))
    return per_product.where(F.col("versions") >= 2).select(
        "product_id", "versions", "distinct_values",
        F.col("best.product_name").alias("chosen_name"),
        F.col("best.category_id").alias("chosen_category"),
        F.col("best.price").alias("chosen_price"))


def sales_running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Daily and cumulative units per product, dates ordered as text.

    The running sum works on one row per (product, date), a group bounded by
    the calendar.
    """
    daily = feeds.sales(spark, base).groupBy("product_id", "order_date").agg(
        F.sum(F.col("quantity").cast("long")).alias("day_quantity"))
    w = (Window.partitionBy("product_id").orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_quantity", F.sum("day_quantity").over(w))


def order_baskets(spark: SparkSession, base: str) -> DataFrame:
    """Per sales order: lines, sorted distinct products, units and first date."""
    return feeds.sales(spark, base).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.array_sort(F.collect_set("product_id")).alias("products"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.min("order_date").alias("first_date"))


# Reference SQL (DuckDB) of the plans above.
_ENRICHED = f"""{SHOP_CTE},
best AS (SELECT product_id, max(struct_pack(product_name, category_id, price)) AS b
         FROM products_valid GROUP BY product_id),
enriched AS (
  SELECT s.order_id, s.order_date, s.product_id, s.quantity, b.b.product_name AS product_name,
         coalesce(b.b.category_id, 0) AS category_id,
         coalesce(b.b.price, CAST(0.0 AS FLOAT)) AS price, b.product_id IS NOT NULL AS matched,
         s.quantity * CAST(coalesce(b.b.price, CAST(0.0 AS FLOAT)) AS DOUBLE) AS revenue
  FROM sales_valid s LEFT JOIN best b ON s.product_id = b.product_id)"""

ENRICH_ORDERS_SQL = f"""WITH {_ENRICHED}
SELECT order_id, order_date, product_id, quantity, product_name, category_id, price FROM enriched"""

REVENUE_BY_CATEGORY_SQL = f"""WITH {_ENRICHED}
SELECT category_id, count(*) AS sale_lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       sum(revenue) AS revenue
FROM enriched GROUP BY category_id"""

DAILY_SALES_BY_CATEGORY_SQL = f"""WITH {_ENRICHED}
SELECT order_date, category_id, count(*) AS sale_lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       sum(revenue) AS revenue
FROM enriched GROUP BY order_date, category_id"""

MONTHLY_CATEGORY_CUBE_SQL = f"""WITH {_ENRICHED}
SELECT CAST(grouping(substr(order_date, 1, 6), category_id) AS INTEGER) AS level,
       substr(order_date, 1, 6) AS month, category_id,
       CAST(sum(quantity) AS BIGINT) AS quantity, sum(revenue) AS revenue
FROM enriched GROUP BY CUBE (substr(order_date, 1, 6), category_id)"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {_ENRICHED},
units AS (SELECT category_id, product_id, CAST(sum(quantity) AS BIGINT) AS quantity
          FROM enriched WHERE matched GROUP BY category_id, product_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category_id
                                        ORDER BY quantity DESC, product_id) AS rank FROM units)
SELECT category_id, CAST(rank AS INTEGER) AS rank, product_id, quantity FROM ranked WHERE rank <= 5"""

UNMATCHED_SALES_SQL = f"""WITH {SHOP_CTE}
SELECT product_id, count(*) AS sale_lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       min(order_date) AS first_date
FROM sales_valid WHERE product_id NOT IN (SELECT product_id FROM products_valid)
GROUP BY product_id"""

UNSOLD_PRODUCTS_SQL = f"""WITH {SHOP_CTE},
best AS (SELECT product_id, max(struct_pack(product_name, category_id, price)) AS b
         FROM products_valid GROUP BY product_id)
SELECT product_id, b.product_name AS product_name, b.category_id AS category_id FROM best
WHERE product_id NOT IN (SELECT product_id FROM sales_valid)"""

DUPLICATE_PRODUCTS_SQL = f"""WITH {SHOP_CTE}
SELECT product_id, count(*) AS versions,
       count(DISTINCT struct_pack(product_name, category_id, price)) AS distinct_values,
       max(struct_pack(product_name, category_id, price)).product_name AS chosen_name,
       max(struct_pack(product_name, category_id, price)).category_id AS chosen_category,
       max(struct_pack(product_name, category_id, price)).price AS chosen_price
FROM products_valid GROUP BY product_id HAVING count(*) >= 2"""

SALES_RUNNING_TOTALS_SQL = f"""WITH {SHOP_CTE},
daily AS (SELECT product_id, order_date, CAST(sum(quantity) AS BIGINT) AS day_quantity
          FROM sales_valid GROUP BY product_id, order_date)
SELECT product_id, order_date, day_quantity,
       CAST(sum(day_quantity) OVER (PARTITION BY product_id ORDER BY order_date
                                    ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_quantity
FROM daily"""

ORDER_BASKETS_SQL = f"""WITH {SHOP_CTE}
SELECT order_id, count(*) AS lines, list_sort(list(DISTINCT product_id)) AS products,
       CAST(sum(quantity) AS BIGINT) AS quantity, min(order_date) AS first_date
FROM sales_valid GROUP BY order_id"""


def order_product_components(spark: SparkSession, base: str) -> DataFrame:
    """Products grouped into clusters linked by shared sales orders.

    Each order links its products to the order's smallest product (a star,
    not all pairs); connected components then label every product with the
    smallest product id of its cluster, and the cluster size is counted.
    """
    pairs = feeds.sales(spark, base).select("order_id", "product_id")
    nodes = pairs.select(F.col("product_id").alias("node")).distinct()
    edges = star_edges(pairs, "order_id", "product_id")
    labels = connected_components(nodes, edges, cut_lineage)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("product_id"), F.col("label").alias("component"), "size")


ORDER_PRODUCT_COMPONENTS_SQL = f"""WITH RECURSIVE {SHOP_CTE},
pairs AS (SELECT DISTINCT order_id, product_id FROM sales_valid),
edges AS (SELECT a.product_id AS src, b.product_id AS dst FROM pairs a JOIN pairs b
          ON a.order_id = b.order_id),
reach(src, dst) AS (SELECT src, dst FROM edges
                    UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
comp AS (SELECT src AS product_id, min(dst) AS component FROM reach GROUP BY src)
SELECT product_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""


def product_catalog_view(spark: SparkSession, base: str) -> DataFrame:
    """One row per listed product: the greatest (name, category, price) line."""
    return greatest_per_key(feeds.products(spark, base), "product_id", PRODUCT_VALUES)


def category_from_product_name(spark: SparkSession, base: str, holdout_modulus: int = 5) -> DataFrame:
    """Predict product categories from names for held-out products.

    Products whose id digits form a number divisible by ``holdout_modulus``
    are held out; the rest train a naive Bayes model on the product name
    alone. Returns ``product_id`` and ``predicted_category`` per held-out
    product.
    """
    catalog = product_catalog_view(spark, base)
    digits = F.regexp_replace("product_id", "[^0-9]", "")
    held = F.when(digits != "", F.pmod(digits.cast("decimal(38,0)"), F.lit(holdout_modulus)) == 0)
    catalog = cut_lineage(catalog.withColumn("held_out", F.coalesce(held, F.lit(False))))
    train = catalog.where(~F.col("held_out") & F.col("category_id").isNotNull())
    if train.isEmpty():
        return spark.createDataFrame([], "product_id string, predicted_category int")
    model = train_text_classifier(train, "product_name", "category_id")
    scored = predict_text_classifier(model, catalog.where("held_out"), "product_name")
    return scored.select("product_id", F.col("prediction").alias("predicted_category"))


SALE_DATE_TEXT = "^[0-9]{8}\\z"


def invalid_sale_dates(spark: SparkSession, base: str) -> DataFrame:
    """Sale date texts that are not a real ``yyyyMMdd`` date, with lines and units.

    Such sales still count everywhere (dates are kept as text), but daily and
    monthly reports file them under odd keys; this lists them for cleanup.
    """
    sales = feeds.sales(spark, base).withColumn(
        "_real", F.col("order_date").rlike(SALE_DATE_TEXT)
        & F.try_to_date(F.col("order_date"), "yyyyMMdd").isNotNull())
    per_date = sales.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("sale_lines"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.max("_real").alias("_real"))
    # The date test is aggregated per date and filtered above the aggregation,
    # so it never moves into the parse stage.
    return per_date.where(~F.col("_real")).drop("_real")


INVALID_SALE_DATES_SQL = f"""WITH {SHOP_CTE}
SELECT order_date, count(*) AS sale_lines, CAST(sum(quantity) AS BIGINT) AS quantity
FROM sales_valid
WHERE NOT regexp_full_match(order_date, '[0-9]{{8}}') OR try_strptime(order_date, '%Y%m%d') IS NULL
GROUP BY order_date"""


def sales_priced_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Every sale with the product version that was current on its sale date.

    A version is the last product line that landed on a day, and holds until
    the next day with one. A sale falls into at most one version of its
    product, so the join on product and day adds no rows. Sales without a real
    date or before the first version keep the defaults of unmatched sales.
    """
    shop = feeds.shop(spark, base)
    values = F.struct("landed_at", "file_name", "byte_offset", *PRODUCT_VALUES)
    daily = products_of(shop).groupBy("product_id", F.to_date("landed_at").alias("since")).agg(
        F.max(values).alias("line"))
    following = Window.partitionBy("product_id").orderBy("since")
    versions = daily.select("product_id", "since", F.lead("since").over(following).alias("until"),
                            *[F.col(f"line.{c}").alias(c) for c in PRODUCT_VALUES])
    day = F.when(F.col("order_date").rlike(SALE_DATE_TEXT), F.try_to_date("order_date", "yyyyMMdd"))
    sales = sales_of(shop).withColumn("day", day)
    current = ((sales["product_id"] == versions["product_id"]) & (sales["day"] >= versions["since"])
               & (versions["until"].isNull() | (sales["day"] < versions["until"])))
    price = F.coalesce("price", F.lit(0.0).cast("float"))
    return sales.join(versions, current, "left").select(
        "file_name", "byte_offset", "order_id", "order_date", sales["product_id"], "quantity", "product_name",
        F.coalesce("category_id", F.lit(0)).alias("category_id"), price.alias("price"),
        (F.col("quantity") * price.cast("double")).alias("revenue"))


SALES_PRICED_AS_OF_SQL = f"""WITH {SHOP_CTE},
dated AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{{8}}')
                 THEN CAST(try_strptime(order_date, '%Y%m%d') AS DATE) END AS day
  FROM sales_valid),
priced AS (
  SELECT s.file_name, s.byte_offset,
         max(struct_pack(landed_at := p.landed_at, file_name := p.file_name, byte_offset := p.byte_offset,
                         product_name := p.product_name, category_id := p.category_id, price := p.price)) AS v
  FROM dated s JOIN products_valid p ON p.product_id = s.product_id AND CAST(p.landed_at AS DATE) <= s.day
  GROUP BY 1, 2)
SELECT s.file_name, s.byte_offset, order_id, order_date, product_id, quantity, v.product_name AS product_name,
       coalesce(v.category_id, 0) AS category_id, coalesce(v.price, CAST(0 AS FLOAT)) AS price,
       quantity * CAST(coalesce(v.price, CAST(0 AS FLOAT)) AS DOUBLE) AS revenue
FROM dated s LEFT JOIN priced p ON s.file_name = p.file_name AND s.byte_offset = p.byte_offset"""
