"""Recommend products that a customer has not bought yet.

Every customer gets the products on offer with the most buyers so far, without those they have bought. On the sales tables
this foretold later purchases as well as products bought by the same customers did, and better than favourite categories.
The work grows with the purchases, not with customers times products: a customer who has bought ``n`` products needs only
the first ``n + k`` places of the common ranking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starlayer.functions.columns import ntz_literal
from starlayer.operators.joins import catalog_join
from starlayer.operators.latest import latest_orders
from starlayer.plans.common import scalar
from starlayer.plans.sales_source import read
from starlayer.sources.scratch import Scratch

MAILING_DAY = dt.datetime(2025, 7, 1)


def products_on_offer(product: DataFrame, day: dt.datetime) -> DataFrame:
    """``ProductID`` of products whose sale began before ``day`` and has not ended by then."""
    at = ntz_literal(day)
    still_sold = [F.col(end).isNull() | (F.col(end) >= at) for end in ("SellEndDate", "DiscontinuedDate")]
    return product.where((F.col("SellStartDate") < at) & still_sold[0] & still_sold[1]).select("ProductID").distinct()


def best_sellers(offer: DataFrame, bought: DataFrame, places: int) -> DataFrame:
    """``place, ProductID`` of the first ``places`` products on offer by number of buyers, ties by id."""
    buyers = bought.groupBy("ProductID").agg(F.count("*").alias("buyers"))
    first = offer.join(buyers, "ProductID", "left").orderBy(F.desc_nulls_last("buyers"), "ProductID").limit(places)
    return first.select(F.row_number().over(Window.orderBy(F.desc_nulls_last("buyers"), "ProductID")).alias("place"), "ProductID")


def recommend(orders: DataFrame, lines: DataFrame, product: DataFrame, day: dt.datetime, k: int = 10) -> DataFrame:
    """``CustomerID, position, ProductID, bought``: ``k`` products for every customer with an order before ``day``.

    ``orders`` has one row per order. Orders from ``day`` on decide ``bought`` (within a year) and nothing else. Customers
    who have bought nearly everything on offer get fewer products.
    """
    placed, at, end = F.col("OrderDate"), ntz_literal(day), ntz_literal(day.replace(year=day.year + 1))
    scratch = Scratch(orders.sparkSession, "purchases")
    purchases = scratch.save(
        lines.select("SalesOrderID", "ProductID").join(orders.select("SalesOrderID", "CustomerID", "OrderDate"), "SalesOrderID")
        .groupBy("CustomerID", "ProductID").agg(F.bool_or(placed < at).alias("before"), F.bool_or((placed >= at) & (placed < end)).alias("later")))
    bought = purchases.where("before").select("CustomerID", "ProductID")
    most = scalar(bought.groupBy("CustomerID").count(), F.max("count")) or 0
    ranking = scratch.save(best_sellers(products_on_offer(product, day), bought, most + k))

    taken = catalog_join(bought, ranking, "ProductID").groupBy("CustomerID").agg(F.collect_set("place").alias("taken"))
    customers = orders.where(placed < at).select("CustomerID").distinct().join(taken, "CustomerID", "left")
    taken = F.coalesce("taken", F.array().cast("array<int>"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size(taken) + k), taken), 1, k)
    chosen = catalog_join(customers.select("CustomerID", F.posexplode(free).alias("position", "place")), ranking, "place")
    later = purchases.where("later").select("CustomerID", "ProductID", F.lit(True).alias("bought"))
    return chosen.join(later, ["CustomerID", "ProductID"], "left").select(
        "CustomerID", (F.col("position") + 1).alias("position"), "ProductID", F.coalesce("bought", F.lit(False)).alias("bought"))


def recommend_products(spark: SparkSession, source_dir: str, day: dt.datetime = MAILING_DAY) -> DataFrame:
    """Ten products for every earlier customer as of ``day``, and whether they bought them within the year after."""
    orders = latest_orders(read(spark, source_dir, "order_header"), columns=["CustomerID", "OrderDate"])
    return recommend(orders, read(spark, source_dir, "order_detail"), read(spark, source_dir, "product"), day)


# Reference SQL (DuckDB, tables under their file names): every customer with every product on offer.
RECOMMEND_PRODUCTS_SQL = f"""
WITH placed AS (
    SELECT SalesOrderID, CustomerID, OrderDate FROM order_header
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID ORDER BY RevisionNumber DESC, ModifiedDate DESC) = 1),
purchases AS (
    SELECT CustomerID, ProductID, bool_or(OrderDate < TIMESTAMP '{MAILING_DAY}') AS before,
           bool_or(OrderDate >= TIMESTAMP '{MAILING_DAY}' AND OrderDate < TIMESTAMP '{MAILING_DAY}' + INTERVAL 1 YEAR) AS later
    FROM placed JOIN order_detail USING (SalesOrderID) GROUP BY ALL),
offer AS (
    SELECT ProductID, (SELECT count(*) FROM purchases b WHERE b.ProductID = p.ProductID AND before) AS buyers
    FROM (SELECT DISTINCT ProductID FROM product
          WHERE SellStartDate < TIMESTAMP '{MAILING_DAY}' AND coalesce(SellEndDate >= TIMESTAMP '{MAILING_DAY}', true)
            AND coalesce(DiscontinuedDate >= TIMESTAMP '{MAILING_DAY}', true)) p),
customers AS (SELECT DISTINCT CustomerID FROM placed WHERE OrderDate < TIMESTAMP '{MAILING_DAY}')
SELECT CustomerID, CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY buyers DESC, ProductID) AS INT) AS position, ProductID,
       coalesce(later, false) AS bought
FROM customers CROSS JOIN offer LEFT JOIN purchases USING (CustomerID, ProductID)
WHERE NOT coalesce(before, false)
QUALIFY position <= 10
"""
