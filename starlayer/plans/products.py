"""Product, category and order-line reports over the sales extracts.

Order lines are the largest table, and one product sits on a large share of
them. Catalog lookups (product -> category names) are therefore broadcast
after a size check, and line joins to orders go through the order id, which
is never hot. Lines count each extract repeat once (``distinct_lines``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.operators.joins import catalog_join, small_side
from starlayer.operators.latest import distinct_lines, latest_orders
from starlayer.operators.topk import top_k_per_group
from starlayer.plans.common import month_text, product_categories, scalar
from starlayer.plans.sales_source import Extracts
from starlayer.sources.storage import new_work_dir
from starlayer.sources.tables import write_table

# Catalog languages reported by the description coverage, in column order.
COVERAGE_CULTURES = ["en", "fr", "he", "th", "ar", "zh-cht"]


def _lines_with_orders(t: Extracts, columns: list[str]) -> DataFrame:
    """Distinct lines joined to their order's current row (lines with no order drop out)."""
    lines = distinct_lines(t.order_detail, ["SalesOrderID", *columns])
    orders = latest_orders(t.order_header, columns=["OrderDate"]).select("SalesOrderID", "OrderDate")
    return lines.join(orders, "SalesOrderID", "inner")


def revenue_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and orders per top category, subcategory and order month."""
    t = Extracts(spark, source_dir)
    lines = _lines_with_orders(t, ["ProductID", "OrderQty", "LineTotal"])
    cats = product_categories(t.product, t.product_category)
    return (
        lines.transform(catalog_join, cats, "ProductID", "left")
        .groupBy("top_category", "subcategory", month_text("OrderDate").alias("month"))
        .agg(
            F.coalesce(F.sum("LineTotal"), F.lit(0)).cast("decimal(38,6)").alias("revenue"),
            F.sum("OrderQty").cast("bigint").alias("units"),
            F.count_distinct("SalesOrderID").alias("n_orders"),
        )
    )


def category_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per subcategory and year against the previous year's revenue."""
    t = Extracts(spark, source_dir)
    lines = _lines_with_orders(t, ["ProductID", "LineTotal"])
    cats = product_categories(t.product, t.product_category)
    yearly = (
        lines.transform(catalog_join, cats, "ProductID", "left")
        .groupBy("subcategory", F.year("OrderDate").alias("year"))
        .agg(F.coalesce(F.sum("LineTotal"), F.lit(0)).cast("decimal(38,6)").alias("revenue"))
    )
    prev = yearly.select(F.col("subcategory").alias("_sub"), (F.col("year") + 1).alias("_year"),
                         F.col("revenue").alias("prev_revenue"))
    joined = yearly.join(prev, F.col("subcategory").eqNullSafe(F.col("_sub")) & (F.col("year") == F.col("_year")),
                         "left")
    growth = F.when(F.col("prev_revenue") != 0, F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1)
    return joined.select("subcategory", "year", "revenue", "prev_revenue", growth.alias("growth"))


def discount_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """List value given away as line discounts per subcategory, in exact decimals."""
    t = Extracts(spark, source_dir)
    lines = distinct_lines(t.order_detail, ["ProductID", "OrderQty", "UnitPrice", "UnitPriceDiscount"]).where(
        F.col("UnitPrice").isNotNull())
    # gross fits decimal(25,4) exactly; the discount product is kept at scale 8.
    gross = (F.col("OrderQty").cast("decimal(5,0)") * F.col("UnitPrice")).cast("decimal(25,4)")
    discount = (gross * F.col("UnitPriceDiscount").cast("decimal(12,4)")).cast("decimal(38,8)")
    cats = product_categories(t.product, t.product_category)
    agg = (
        lines.transform(catalog_join, cats, "ProductID", "left")
        .groupBy("subcategory")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(gross).cast("decimal(38,4)").alias("gross"),
            F.sum(discount).cast("decimal(38,8)").alias("discount"),
            F.sum(F.when(F.col("UnitPriceDiscount") > 0, 1).otherwise(0)).cast("bigint").alias("discounted_lines"),
        )
    )
    share = F.when(F.col("gross") != 0, F.col("discount").cast("double") / F.col("gross").cast("double"))
    return agg.select("subcategory", "n_lines", "gross", "discount", share.alias("discount_share"),
                      "discounted_lines")


def unit_price_vs_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, the range of prices charged against its list price."""
    t = Extracts(spark, source_dir)
    lines = distinct_lines(t.order_detail, ["ProductID", "UnitPrice"]).where(F.col("UnitPrice").isNotNull())
    prices = t.product.select("ProductID", "ListPrice")
    return (
        catalog_join(lines, prices, "ProductID")
        .groupBy("ProductID")
        .agg(
            F.max("ListPrice").alias("ListPrice"),
            F.min("UnitPrice").alias("min_price"), F.max("UnitPrice").alias("max_price"),
            F.count(F.lit(1)).alias("n_lines"),
            F.avg(F.when(F.col("UnitPrice") < F.col("ListPrice"), 1.0).otherwise(0.0)).alias("below_list_share"),
        )
    )


def sold_outside_sell_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines for products ordered outside their selling period, with the reason."""
    t = Extracts(spark, source_dir)
    lines = _lines_with_orders(t, ["ProductID"])
    window = t.product.select("ProductID", "SellStartDate", "SellEndDate", "DiscontinuedDate")
    od = F.col("OrderDate")
    reason = (
        F.when(od < F.col("SellStartDate"), "before_start")
        .when(F.col("SellEndDate").isNotNull() & (od > F.col("SellEndDate")), "after_end")
        .when(F.col("DiscontinuedDate").isNotNull() & (od > F.col("DiscontinuedDate")), "discontinued")
    )
    return (
        catalog_join(lines, window, "ProductID")
        .select("SalesOrderDetailID", "SalesOrderID", "ProductID", "OrderDate", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def top_products_by_revenue(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k best-selling products by revenue in each order year, ties kept."""
    t = Extracts(spark, source_dir)
    lines = _lines_with_orders(t, ["ProductID", "LineTotal"])
    per_year = lines.groupBy(F.year("OrderDate").alias("year"), "ProductID").agg(
        F.sum("LineTotal").cast("decimal(38,6)").alias("revenue"))
    top = top_k_per_group(per_year, ["year"], [F.col("revenue").desc_nulls_last()], k, salt_cols=["ProductID"])
    names = small_side(t.product.select(F.col("ProductID").alias("_pid"), F.col("Name").alias("name")))
    return top.join(names, F.col("ProductID") == F.col("_pid"), "left").select(
        "year", "ProductID", "name", "revenue", "rnk")


def product_rank_within_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sold product ranked by all-time revenue within its subcategory."""
    t = Extracts(spark, source_dir)
    revenue = distinct_lines(t.order_detail, ["ProductID", "LineTotal"]).groupBy("ProductID").agg(
        F.sum("LineTotal").cast("decimal(38,6)").alias("revenue"))
    known = small_side(
        t.product.select("ProductID", F.col("ProductCategoryID").alias("_cat"))
        .join(t.product_category.select(F.col("ProductCategoryID").alias("_cat"), F.col("Name").alias("subcategory")),
              "_cat", "inner")
        .select("ProductID", "subcategory"))
    ranked = revenue.join(known, "ProductID", "inner")
    by_sub = Window.partitionBy("subcategory")
    total = F.sum("revenue").over(by_sub)
    return ranked.select(
        "subcategory", "ProductID", "revenue",
        F.dense_rank().over(by_sub.orderBy(F.col("revenue").desc_nulls_last())).cast("int").alias("dense_rnk"),
        F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")).alias("share"),
    )


def daily_revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per order day and its running total within the year."""
    t = Extracts(spark, source_dir)
    lines = _lines_with_orders(t, ["LineTotal"])
    daily = lines.groupBy(F.to_date("OrderDate").alias("day")).agg(
        F.coalesce(F.sum("LineTotal"), F.lit(0)).cast("decimal(38,6)").alias("revenue"))
    ytd = Window.partitionBy(F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", "revenue", F.sum("revenue").over(ytd).cast("decimal(38,6)").alias("ytd_revenue"))


def product_catalog_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per product with its subcategory, top category and model names."""
    t = Extracts(spark, source_dir)
    cats = product_categories(t.product, t.product_category)
    models = t.product_model.select(F.col("ProductModelID").alias("_mid"), F.col("Name").alias("model"))
    return (
        t.product.select("ProductID", "Name", "ProductNumber", "ListPrice", "ProductModelID")
        .transform(catalog_join, cats, "ProductID", "left")
        .join(models, F.col("ProductModelID") == F.col("_mid"), "left")
        .select("ProductID", "Name", "ProductNumber", "ListPrice", "subcategory", "top_category", "model")
    )


def description_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product model: which catalog languages have a linked description, and other cultures."""
    t = Extracts(spark, source_dir)
    linked = (
        t.model_description.select("ProductModelID", "ProductDescriptionID", F.trim("Culture").alias("culture"))
        .join(t.product_description.select("ProductDescriptionID"), "ProductDescriptionID", "left_semi")
    )
    flags = [F.max(F.col("culture") == c).alias(f"has_{c.replace('-', '_')}") for c in COVERAGE_CULTURES]
    other = F.array_sort(F.collect_set(F.when(~F.col("culture").isin(*COVERAGE_CULTURES), F.col("culture"))))
    per_model = linked.groupBy("ProductModelID").agg(*flags, other.alias("other"))
    names = [f"has_{c.replace('-', '_')}" for c in COVERAGE_CULTURES]
    out = t.product_model.select("ProductModelID").join(per_model, "ProductModelID", "left")
    cols = [F.coalesce(F.col(n), F.lit(False)).alias(n) for n in names]
    n_lang = sum((F.coalesce(F.col(n), F.lit(False)).cast("int") for n in names), F.lit(0))
    return out.select("ProductModelID", *cols, n_lang.cast("int").alias("n_languages"),
                      F.coalesce("other", F.array().cast("array<string>")).alias("other"))


def basket_pair_counts(spark: SparkSession, source_dir: str, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support.

    A pair can only reach ``min_orders`` if both products do, so baskets are
    first reduced to products that appear in at least ``min_orders`` orders
    (an exact pruning). Pairs are then formed inside each reduced basket -
    whose size is bounded by the number of such products, not by the data -
    and counted with a partial aggregation.
    """
    t = Extracts(spark, source_dir)
    baskets = t.order_detail.select("SalesOrderID", "ProductID").distinct()
    n_orders = scalar(baskets, F.count_distinct("SalesOrderID"))
    frequent = baskets.groupBy("ProductID").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= min_orders).select("ProductID")
    reduced = catalog_join(baskets, frequent, "ProductID")
    per_order = reduced.groupBy("SalesOrderID").agg(F.array_sort(F.collect_list("ProductID")).alias("items"))
    firsts = per_order.select("items", F.explode("items").alias("product_a"))
    pairs = firsts.select("product_a",
                          F.explode(F.filter("items", lambda x: x > F.col("product_a"))).alias("product_b"))
    return (
        pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
        .where(F.col("n_orders") >= min_orders)
        .withColumn("support", (F.col("n_orders") / F.lit(n_orders)).cast("double"))
    )


def approx_line_total_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line totals per top category.

    ``percentile_approx`` keeps a bounded-size summary per group; its rank
    error is at most ``n / accuracy``.
    """
    t = Extracts(spark, source_dir)
    lines = distinct_lines(t.order_detail, ["ProductID", "LineTotal"]).where(F.col("LineTotal").isNotNull())
    cats = product_categories(t.product, t.product_category)
    q = F.percentile_approx(F.col("LineTotal").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        lines.transform(catalog_join, cats, "ProductID", "left")
        .groupBy("top_category").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q"))
        .select("top_category", "n_lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def approx_frequent_products(spark: SparkSession, source_dir: str, support: float = 0.01,
                             epsilon: float = 0.0025) -> DataFrame:
    """Products on at least ``support`` of all order lines, found in one pass with bounded memory.

    Spark's frequent-items sketch and the number of lines come from one aggregation. Every product
    with at least ``support`` of the lines is returned, none below ``support - epsilon``.
    """
    least = support - epsilon / 2
    lines = Extracts(spark, source_dir).order_detail
    top = lines.agg(F.expr(f"approx_top_k(ProductID, {math.ceil(1 / least)}, 10000)").alias("items"),
                    F.count(F.lit(1)).alias("n"))
    return top.select("n", F.inline("items").alias("ProductID", "est_lines")).where(
        F.col("ProductID").isNotNull() & (F.col("est_lines") >= least * F.col("n"))).select("ProductID", "est_lines")


def write_lines_partitioned_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store order lines partitioned by order year and month; report each partition read back.

    Lines with no order land in the default (NULL) partition. Only the
    partitions present in the input are overwritten.
    """
    t = Extracts(spark, source_dir)
    orders = latest_orders(t.order_header, columns=["OrderDate"]).select(
        "SalesOrderID", F.year("OrderDate").alias("year"), F.month("OrderDate").alias("month"))
    # Rebalance on the partition columns: few files per folder, and adaptive execution splits a
    # month that holds a large share of the lines over several tasks instead of one.
    lines = t.order_detail.join(orders, "SalesOrderID", "left").hint("rebalance", "year", "month")
    path = new_work_dir(spark, "lines-by-month")
    write_table(lines, path, partition_by=["year", "month"], dynamic_partitions=True)
    stored = spark.read.parquet(path)
    return stored.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("LineTotal").cast("decimal(38,6)").alias("line_total"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered under their file names),
# used by the tests to check the reports above on small data.
# ---------------------------------------------------------------------------

LINES_WITH_ORDERS_CTE = """
lines AS (SELECT DISTINCT * FROM order_detail),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderID
                                     ORDER BY RevisionNumber DESC, ModifiedDate DESC) AS rn
        FROM order_header) WHERE rn = 1),
ordered AS (SELECT l.*, o.OrderDate FROM lines l JOIN latest o ON l.SalesOrderID = o.SalesOrderID)"""

CATEGORIES_CTE = """
cats AS (
    SELECT p.ProductID, c.Name AS subcategory, CASE WHEN c.ProductCategoryID IS NOT NULL THEN t.Name END AS top_category
    FROM product p LEFT JOIN product_category c ON p.ProductCategoryID = c.ProductCategoryID
    LEFT JOIN product_category t ON c.ParentProductCategoryID = t.ProductCategoryID)"""

REVENUE_BY_CATEGORY_MONTH_SQL = f"""
WITH {LINES_WITH_ORDERS_CTE}, {CATEGORIES_CTE.strip()}
SELECT c.top_category, c.subcategory, strftime(l.OrderDate, '%Y-%m') AS month,
       CAST(coalesce(sum(l.LineTotal), 0) AS DECIMAL(38,6)) AS revenue, CAST(sum(l.OrderQty) AS BIGINT) AS units,
       count(DISTINCT l.SalesOrderID) AS n_orders
FROM ordered l LEFT JOIN cats c ON l.ProductID = c.ProductID
GROUP BY 1, 2, 3
"""

CATEGORY_YOY_GROWTH_SQL = f"""
WITH {LINES_WITH_ORDERS_CTE}, {CATEGORIES_CTE.strip()},
yearly AS (
    SELECT c.subcategory, CAST(year(l.OrderDate) AS INT) AS year,
           CAST(coalesce(sum(l.LineTotal), 0) AS DECIMAL(38,6)) AS revenue
    FROM ordered l LEFT JOIN cats c ON l.ProductID = c.ProductID GROUP BY 1, 2)
SELECT y.subcategory, y.year, y.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(y.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM yearly y LEFT JOIN yearly p ON y.subcategory IS NOT DISTINCT FROM p.subcategory AND p.year = y.year - 1
"""

DISCOUNT_BY_CATEGORY_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM order_detail WHERE UnitPrice IS NOT NULL), {CATEGORIES_CTE.strip()}
SELECT c.subcategory, count(*) AS n_lines,
       CAST(sum(CAST(l.OrderQty AS DECIMAL(5,0)) * l.UnitPrice) AS DECIMAL(38,4)) AS gross,
       CAST(sum(CAST(CAST(l.OrderQty AS DECIMAL(5,0)) * l.UnitPrice AS DECIMAL(25,4))
                * CAST(l.UnitPriceDiscount AS DECIMAL(12,4))) AS DECIMAL(38,8)) AS discount,
       CASE WHEN sum(CAST(l.OrderQty AS DECIMAL(5,0)) * l.UnitPrice) <> 0 THEN
           CAST(sum(CAST(CAST(l.OrderQty AS DECIMAL(5,0)) * l.UnitPrice AS DECIMAL(25,4))
                    * CAST(l.UnitPriceDiscount AS DECIMAL(12,4))) AS DOUBLE)
           / CAST(sum(CAST(l.OrderQty AS DECIMAL(5,0)) * l.UnitPrice) AS DOUBLE) END AS discount_share,
       CAST(sum(CASE WHEN l.UnitPriceDiscount > 0 THEN 1 ELSE 0 END) AS BIGINT) AS discounted_lines
FROM lines l LEFT JOIN cats c ON l.ProductID = c.ProductID
GROUP BY 1
"""

UNIT_PRICE_VS_LIST_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_detail WHERE UnitPrice IS NOT NULL)
SELECT l.ProductID, max(p.ListPrice) AS ListPrice, min(l.UnitPrice) AS min_price, max(l.UnitPrice) AS max_price,
       count(*) AS n_lines, avg(CASE WHEN l.UnitPrice < p.ListPrice THEN 1.0 ELSE 0.0 END)::DOUBLE AS below_list_share
FROM lines l JOIN product p ON l.ProductID = p.ProductID
GROUP BY 1
"""

SOLD_OUTSIDE_SELL_WINDOW_SQL = f"""
WITH {LINES_WITH_ORDERS_CTE}
SELECT * FROM (
    SELECT l.SalesOrderDetailID, l.SalesOrderID, l.ProductID, l.OrderDate,
           CASE WHEN l.OrderDate < p.SellStartDate THEN 'before_start'
                WHEN p.SellEndDate IS NOT NULL AND l.OrderDate > p.SellEndDate THEN 'after_end'
                WHEN p.DiscontinuedDate IS NOT NULL AND l.OrderDate > p.DiscontinuedDate THEN 'discontinued'
           END AS reason
    FROM ordered l JOIN product p ON l.ProductID = p.ProductID)
WHERE reason IS NOT NULL
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {LINES_WITH_ORDERS_CTE},
per_year AS (
    SELECT CAST(year(OrderDate) AS INT) AS year, ProductID, CAST(sum(LineTotal) AS DECIMAL(38,6)) AS revenue
    FROM ordered GROUP BY 1, 2),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST) AS INT) AS rnk
           FROM per_year)
SELECT r.year, r.ProductID, p.Name AS name, r.revenue, r.rnk
FROM ranked r LEFT JOIN product p ON r.ProductID = p.ProductID
WHERE r.rnk <= 10
"""

PRODUCT_RANK_WITHIN_CATEGORY_SQL = """
WITH revenue AS (
    SELECT ProductID, CAST(sum(LineTotal) AS DECIMAL(38,6)) AS revenue
    FROM (SELECT DISTINCT * FROM order_detail) GROUP BY 1),
known AS (SELECT p.ProductID, c.Name AS subcategory
          FROM product p JOIN product_category c ON p.ProductCategoryID = c.ProductCategoryID)
SELECT k.subcategory, r.ProductID, r.revenue,
       CAST(dense_rank() OVER (PARTITION BY k.subcategory ORDER BY r.revenue DESC NULLS LAST) AS INT) AS dense_rnk,
       CASE WHEN sum(r.revenue) OVER (PARTITION BY k.subcategory) <> 0
            THEN CAST(r.revenue AS DOUBLE) / CAST(sum(r.revenue) OVER (PARTITION BY k.subcategory) AS DOUBLE)
       END AS share
FROM revenue r JOIN known k ON r.ProductID = k.ProductID
"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""
WITH {LINES_WITH_ORDERS_CTE},
daily AS (SELECT CAST(OrderDate AS DATE) AS day, CAST(coalesce(sum(LineTotal), 0) AS DECIMAL(38,6)) AS revenue
          FROM ordered GROUP BY 1)
SELECT day, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(day) ORDER BY day ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,6))
           AS ytd_revenue
FROM daily
"""

PRODUCT_CATALOG_FLAT_SQL = f"""
WITH {CATEGORIES_CTE.strip()}
SELECT p.ProductID, p.Name, p.ProductNumber, p.ListPrice, c.subcategory, c.top_category, m.Name AS model
FROM product p LEFT JOIN cats c ON p.ProductID = c.ProductID
LEFT JOIN product_model m ON p.ProductModelID = m.ProductModelID
"""

DESCRIPTION_COVERAGE_SQL = """
WITH linked AS (
    SELECT md.ProductModelID, trim(md.Culture) AS culture
    FROM model_description md WHERE md.ProductDescriptionID IN (SELECT ProductDescriptionID FROM product_description)),
per_model AS (
    SELECT ProductModelID,
           bool_or(culture = 'en') AS has_en, bool_or(culture = 'fr') AS has_fr, bool_or(culture = 'he') AS has_he,
           bool_or(culture = 'th') AS has_th, bool_or(culture = 'ar') AS has_ar,
           bool_or(culture = 'zh-cht') AS has_zh_cht,
           list_sort(list(DISTINCT culture) FILTER (WHERE culture NOT IN ('en', 'fr', 'he', 'th', 'ar', 'zh-cht')))
               AS other
    FROM linked GROUP BY 1)
SELECT m.ProductModelID, coalesce(has_en, false) AS has_en, coalesce(has_fr, false) AS has_fr,
       coalesce(has_he, false) AS has_he, coalesce(has_th, false) AS has_th, coalesce(has_ar, false) AS has_ar,
       coalesce(has_zh_cht, false) AS has_zh_cht,
       CAST(coalesce(has_en, false)::INT + coalesce(has_fr, false)::INT + coalesce(has_he, false)::INT
            + coalesce(has_th, false)::INT + coalesce(has_ar, false)::INT + coalesce(has_zh_cht, false)::INT AS INT)
           AS n_languages,
       coalesce(other, []) AS other
FROM product_model m LEFT JOIN per_model USING (ProductModelID)
"""

BASKET_PAIR_COUNTS_SQL = """
WITH baskets AS (SELECT DISTINCT SalesOrderID, ProductID FROM order_detail),
total AS (SELECT count(DISTINCT SalesOrderID) AS n FROM baskets)
SELECT a.ProductID AS product_a, b.ProductID AS product_b, count(*) AS n_orders,
       count(*) / max(total.n) AS support
FROM baskets a JOIN baskets b ON a.SalesOrderID = b.SalesOrderID AND a.ProductID < b.ProductID, total
GROUP BY 1, 2 HAVING count(*) >= 20
"""

WRITE_LINES_PARTITIONED_BY_MONTH_SQL = """
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderID
                                     ORDER BY RevisionNumber DESC, ModifiedDate DESC) AS rn
        FROM order_header) WHERE rn = 1)
SELECT CAST(year(o.OrderDate) AS INT) AS year, CAST(month(o.OrderDate) AS INT) AS month, count(*) AS n_lines,
       CAST(sum(l.LineTotal) AS DECIMAL(38,6)) AS line_total
FROM order_detail l LEFT JOIN latest o ON l.SalesOrderID = o.SalesOrderID
GROUP BY 1, 2
"""
