"""Order facts beyond the classic one: customers as they were, facts stored for joins, and an audit of drops and repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.operators.joins import hot_key_join
from starlayer.operators.latest import latest_orders
from starlayer.plans import star
from starlayer.plans.sales_source import read, silver_tables
from starlayer.sources.storage import new_work_dir
from starlayer.sources.tables import create_database

VERSION_ATTRIBUTES = ["CompanyName", "SalesPerson", "EmailAddress"]


# ---------------------------------------------------------------------------
# Customer details as of the order
# ---------------------------------------------------------------------------

def orders_with_customer_version(order_header: DataFrame, customer_account: DataFrame) -> DataFrame:
    """Each order's newest revision with the customer version that held on its date, or the earliest one if all are later.

    A customer's versions travel as one sorted list, so each order meets one row and is neither lost nor repeated, and
    the orders of a customer with very many are spread over several tasks.
    """
    orders = latest_orders(order_header, columns=["CustomerID", "OrderDate", "TotalDue"])
    version = F.struct(F.col("ModifiedDate").alias("valid_from"), *VERSION_ATTRIBUTES)
    versions = customer_account.groupBy(F.col("CustomerID").alias("_cid")).agg(F.array_sort(F.collect_set(version)).alias("versions"))
    placed = hot_key_join(orders, versions, "CustomerID", "_cid", "left", salt_by=["SalesOrderID"])
    held = F.expr("coalesce(try_element_at(filter(versions, v -> v.valid_from <= OrderDate), -1), try_element_at(versions, 1))")
    return placed.withColumn("held", held).select(
        "SalesOrderID", "CustomerID", "OrderDate", "TotalDue", "held.*",
        F.expr("held.valid_from = try_element_at(versions, -1).valid_from").alias("is_current"))


def fact_order_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with its customer's details on the day it was placed."""
    return orders_with_customer_version(read(spark, source_dir, "order_header"), read(spark, source_dir, "customer_account"))


# ---------------------------------------------------------------------------
# Facts divided alike
# ---------------------------------------------------------------------------

def store_bucketed(df: DataFrame, name: str, path: str, key: str, parts: int) -> DataFrame:
    """Store ``df`` as catalog table ``name``, divided and sorted by ``key``; one file per part."""
    df.repartition(parts, key).write.mode("overwrite").option("path", path).bucketBy(parts, key).sortBy(key).saveAsTable(name)
    return df.sparkSession.table(name)


def store_facts_by_order(spark: SparkSession, silver: dict[str, DataFrame], gold: str, parts: int, database: str = "gold_by_order",
                         ) -> tuple[DataFrame, DataFrame]:
    """The line fact and the order fact, both stored in ``parts`` parts by order link key."""
    create_database(spark, database)

    def dimension(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{gold}/{name}")
        return spark.read.parquet(f"{gold}/{name}")

    last_day = star.calendar_end(silver["SalesOrderHeader"])
    product, customer, address, days = (dimension(*d) for d in (
        ("dim_product", star.build_dim_product(silver)), ("dim_customer", star.build_dim_customer(silver)),
        ("dim_address", star.build_dim_address(silver)), ("dim_tiempo", star.build_dim_tiempo(spark, end=last_day))))
    orders = star.build_fact_orden(silver, customer, address, days, star.day_count(star.CALENDAR_START, last_day))
    return (store_bucketed(star.build_fact_order_detail(silver, product), f"{database}.fact_order_detail", f"{gold}/fact_order_detail", "Key_order", parts),
            store_bucketed(orders, f"{database}.fact_orden", f"{gold}/fact_orden", "Key_Order_Detail", parts))


def lines_with_order_rows(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order of the line fact its lines, units and money, and its rows in the order fact."""
    lines = lines.groupBy("Key_order").agg(F.count("*").alias("n_lines"), F.sum("Order_Qty").cast("bigint").alias("units"),
                                           F.sum("Line_Total").cast("decimal(38,6)").alias("line_total"))
    orders = orders.groupBy("Key_Order_Detail").agg(F.count("*").alias("n"))
    return lines.join(orders, F.col("Key_order") == F.col("Key_Order_Detail"), "left").select(
        *lines.columns, F.coalesce("n", F.lit(0)).cast("bigint").alias("n_order_rows"))


def fact_order_detail_partitioned(spark: SparkSession, source_dir: str, parts: int | None = None) -> DataFrame:
    """Store both facts divided by order link key (one part per shuffle partition by default) and join them in place."""
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return lines_with_order_rows(*store_facts_by_order(spark, silver_tables(spark, source_dir), new_work_dir(spark, "gold-by-order"), parts))


# ---------------------------------------------------------------------------
# What the classic order fact drops and repeats
# ---------------------------------------------------------------------------

def audit_order_fact(order_header: DataFrame, silver: dict[str, DataFrame]) -> DataFrame:
    """Orders by what the order fact does with them, with their money and the money of their fact rows.

    A header row has as many fact rows as its customer, billing and shipping address have matches, multiplied. So the
    matches are counted on the customer and address tables, and the fact itself, which can be many times larger
    than the orders, is not built.
    """
    addresses = star.address_keys(silver, star.address_members(silver).withColumn("Pk_Address", F.lit(0)))
    customers = star.customer_keys(silver, addresses, star.customer_members(silver).withColumn("Pk_Customer", F.lit(0)))
    matched = customers.groupBy("_cid").agg(F.count("*").alias("n"))
    known = silver["Customer"].select(F.col("Customer_ID").alias("_cid")).distinct().join(matched, "_cid", "left").select(
        "_cid", F.coalesce("n", F.lit(0)).alias("n_customer"))
    places = addresses.groupBy("_aid").agg(F.count("*").alias("n"))
    rows = order_header.select("SalesOrderID", "RevisionNumber", "ModifiedDate", "CustomerID", "BillToAddressID", "ShipToAddressID", "TotalDue")
    rows = hot_key_join(rows, known, "CustomerID", "_cid", "left").drop("_cid")
    for column, name in (("BillToAddressID", "n_bill"), ("ShipToAddressID", "n_ship")):
        rows = hot_key_join(rows, places.select(F.col("_aid").alias(f"_{name}"), F.col("n").alias(name)), column, f"_{name}", "left")
    missing = F.expr("""CASE WHEN n_customer IS NULL THEN 'no_customer' WHEN n_customer = 0 THEN 'no_customer_address'
                             WHEN n_bill IS NULL THEN 'no_bill_address' WHEN n_ship IS NULL THEN 'no_ship_address' END""")
    n = F.coalesce(F.col("n_customer") * F.col("n_bill") * F.col("n_ship"), F.lit(0))
    orders = rows.withColumn("n", n).withColumn("missing", missing).groupBy("SalesOrderID").agg(
        F.max(F.struct("RevisionNumber", "ModifiedDate", "TotalDue", "missing")).alias("newest"), F.sum("n").alias("n"),
        F.sum(F.col("TotalDue") * F.col("n").cast("decimal(18,0)")).alias("fact_due"))
    outcome = F.when(F.col("n") == 1, "once").when(F.col("n") > 1, "repeated").otherwise(F.col("newest.missing"))
    return orders.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("n_orders"), F.sum("newest.TotalDue").cast("decimal(29,4)").alias("total_due"), F.sum("n").cast("bigint").alias("n_fact_rows"),
        F.coalesce(F.sum("fact_due"), F.lit(0)).cast("decimal(29,4)").alias("fact_total_due"))


def order_fact_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders the order fact holds once, repeats or drops, and why."""
    return audit_order_fact(read(spark, source_dir, "order_header"), silver_tables(spark, source_dir))


# Reference SQL (DuckDB, tables under their file names).
_NEWEST_ORDERS = "SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY SalesOrderID ORDER BY RevisionNumber DESC, ModifiedDate DESC) = 1"

FACT_ORDER_CUSTOMER_VERSION_SQL = f"""
WITH versions AS (
    SELECT DISTINCT CustomerID, ModifiedDate AS valid_from, CompanyName, SalesPerson, EmailAddress,
           ModifiedDate = max(ModifiedDate) OVER (PARTITION BY CustomerID) AS is_current FROM customer_account)
SELECT o.SalesOrderID, o.CustomerID, o.OrderDate, o.TotalDue, v.valid_from, v.CompanyName, v.SalesPerson, v.EmailAddress, v.is_current
FROM ({_NEWEST_ORDERS}) o LEFT JOIN versions v ON o.CustomerID = v.CustomerID
QUALIFY row_number() OVER (PARTITION BY o.SalesOrderID ORDER BY v.valid_from <= o.OrderDate DESC,
                           CASE WHEN v.valid_from <= o.OrderDate THEN v.valid_from END DESC, v.valid_from) = 1
"""

FACT_ORDER_DETAIL_PARTITIONED_SQL = f"""
SELECT l.*, coalesce(o.n, 0) AS n_order_rows
FROM (SELECT Key_order, count(*) AS n_lines, CAST(sum(Order_Qty) AS BIGINT) AS units, CAST(sum(Line_Total) AS DECIMAL(38,6)) AS line_total
      FROM ({star.FACT_ORDER_DETAIL_SQL}) GROUP BY 1) l
LEFT JOIN (SELECT Key_Order_Detail, count(*) AS n FROM ({star.FACT_ORDEN_ROWS_SQL}) GROUP BY 1) o ON l.Key_order = o.Key_Order_Detail
"""

ORDER_FACT_AUDIT_SQL = f"""
WITH facts AS (SELECT Key_Order_Detail AS k, count(*) AS n, sum(Total_Due) AS due FROM ({star.FACT_ORDEN_ROWS_SQL}) GROUP BY 1),
outcomes AS (
    SELECT CASE WHEN f.n = 1 THEN 'once' WHEN f.n > 1 THEN 'repeated'
                WHEN r.CustomerID NOT IN (SELECT CustomerID FROM customer_account) THEN 'no_customer'
                WHEN r.CustomerID NOT IN (SELECT CustomerID FROM customer_address JOIN address USING (AddressID)) THEN 'no_customer_address'
                WHEN r.BillToAddressID NOT IN (SELECT AddressID FROM address) THEN 'no_bill_address' ELSE 'no_ship_address' END AS outcome,
           r.TotalDue, f.n, f.due
    FROM ({_NEWEST_ORDERS}) r LEFT JOIN facts f ON f.k = {star.link_sql("r.SalesOrderID")})
SELECT outcome, count(*) AS n_orders, CAST(sum(TotalDue) AS DECIMAL(29,4)) AS total_due, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_fact_rows,
       CAST(coalesce(sum(due), 0) AS DECIMAL(29,4)) AS fact_total_due
FROM outcomes GROUP BY 1
"""
