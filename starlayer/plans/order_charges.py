"""Tax and freight of every order divided over its lines, for money due and margin by product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.operators.joins import catalog_join
from starlayer.operators.latest import distinct_lines, latest_orders
from starlayer.plans.sales_source import Extracts

CHARGES = {"TaxAmt": "tax", "Freight": "freight"}


def _units(amount: Column, decimals: int, precision: int) -> Column:
    """An amount as a whole number of its smallest units."""
    return (amount * F.lit(10 ** decimals)).cast(f"decimal({precision},0)")


def divide_over_lines(rows: DataFrame, amount: str, share: str) -> DataFrame:
    """Add ``share``: the part of the order's ``amount`` that falls to each row, by the rows' ``_weight``.

    Works in whole steps of 0.0001. The steps that the cut leaves over go to the rows with the largest remainders, so
    the shares of an order add up to its amount exactly.
    """
    order = Window.partitionBy("SalesOrderID")
    steps, product = _units(F.abs(amount), 4, 19), F.col("_steps") * F.col("_weight")
    rows = (rows.withColumn("_steps", steps).withColumn("_cut", F.expr("_steps * _weight div _total"))
            .withColumn("_lost", product % F.col("_total")))
    by_loss = order.orderBy(F.desc("_lost"), "SalesOrderDetailID")
    left_over = F.col("_steps") - F.sum("_cut").over(order)
    given = F.col("_cut") + F.when(F.row_number().over(by_loss) <= left_over, 1).otherwise(0)
    exact = (given.cast("decimal(19,0)") * F.lit("0.0001").cast("decimal(4,4)")).cast("decimal(19,4)")
    return rows.withColumn(share, F.when(F.col(amount) < 0, -exact).otherwise(exact).cast("decimal(19,4)")).drop("_steps", "_cut", "_lost")


def charges_by_line(order_header: DataFrame, order_detail: DataFrame, product: DataFrame) -> DataFrame:
    """One row per order line with its tax, freight and margin, and one per order without lines with its whole charges.

    Lines weigh by ``LineTotal``; NULL and negative totals weigh nothing, and an order without any weight is divided
    evenly. Lines of unknown orders get 0. Line totals must be below 10^12. Lines and orders travel as one table, so
    one shuffle by order serves all steps; an order's lines are sorted in one task, which spills to disk if they are many.
    """
    order = Window.partitionBy("SalesOrderID")
    lines = distinct_lines(order_detail, ["SalesOrderID", "ProductID", "OrderQty", "LineTotal"])
    costs = product.select("ProductID", "StandardCost")
    lines = catalog_join(lines, costs, "ProductID", "left").select(
        "SalesOrderID", "SalesOrderDetailID", "ProductID", "LineTotal", F.lit(True).alias("_line"),
        (F.col("LineTotal") - F.col("OrderQty") * F.col("StandardCost")).cast("decimal(38,6)").alias("margin"))
    orders = latest_orders(order_header, columns=list(CHARGES)).select("SalesOrderID", *CHARGES, F.lit(False).alias("_line"))
    rows = lines.unionByName(orders, allowMissingColumns=True)
    for amount in CHARGES:
        rows = rows.withColumn(amount, F.coalesce(F.max(amount).over(order), F.lit(0)).cast("decimal(19,4)"))
    rows = rows.withColumn("_has_lines", F.max("_line").over(order)).where("_line OR NOT _has_lines")
    valued = _units(F.greatest(F.coalesce("LineTotal", F.lit(0)), F.lit(0)), 6, 18)
    rows = rows.withColumn("_weight", valued)
    rows = rows.withColumn("_weight", F.when(F.max("_weight").over(order) > 0, F.col("_weight")).otherwise(1).cast("decimal(18,0)"))
    rows = rows.withColumn("_total", F.sum("_weight").over(order))
    for amount, share in CHARGES.items():
        rows = divide_over_lines(rows, amount, share)
    return rows.select("SalesOrderID", "SalesOrderDetailID", "ProductID", "LineTotal", *CHARGES.values(), "margin")


def order_charges_by_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax, freight and margin of every order line."""
    t = Extracts(spark, source_dir)
    return charges_by_line(t.order_header, t.order_detail, t.product)


# Reference SQL (DuckDB, tables under their file names).
ORDER_CHARGES_BY_LINE_SQL = """
WITH orders AS (
    SELECT SalesOrderID, CAST(TaxAmt * 10000 AS HUGEINT) AS tax_steps, CAST(Freight * 10000 AS HUGEINT) AS freight_steps FROM order_header
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID ORDER BY RevisionNumber DESC, ModifiedDate DESC) = 1),
lines AS (SELECT DISTINCT * FROM order_detail),
weighed AS (
    SELECT coalesce(l.SalesOrderID, o.SalesOrderID) AS SalesOrderID, SalesOrderDetailID, ProductID, LineTotal, OrderQty,
           coalesce(tax_steps, 0) AS tax_steps, coalesce(freight_steps, 0) AS freight_steps,
           CAST(greatest(coalesce(LineTotal, 0), 0) * 1000000 AS HUGEINT) AS value
    FROM lines l FULL JOIN orders o ON l.SalesOrderID = o.SalesOrderID),
weights AS (SELECT *, CASE WHEN max(value) OVER (PARTITION BY SalesOrderID) > 0 THEN value ELSE 1 END AS w FROM weighed),
totals AS (SELECT *, CAST(sum(w) OVER (PARTITION BY SalesOrderID) AS HUGEINT) AS t FROM weights),
cut AS (
    SELECT *, abs(tax_steps) * w // t AS tax_cut, abs(tax_steps) * w % t AS tax_lost,
           abs(freight_steps) * w // t AS freight_cut, abs(freight_steps) * w % t AS freight_lost FROM totals),
ranked AS (
    SELECT *, abs(tax_steps) - sum(tax_cut) OVER (PARTITION BY SalesOrderID) AS tax_left,
           abs(freight_steps) - sum(freight_cut) OVER (PARTITION BY SalesOrderID) AS freight_left,
           row_number() OVER (PARTITION BY SalesOrderID ORDER BY tax_lost DESC, SalesOrderDetailID) AS tax_rank,
           row_number() OVER (PARTITION BY SalesOrderID ORDER BY freight_lost DESC, SalesOrderDetailID) AS freight_rank FROM cut)
SELECT SalesOrderID, SalesOrderDetailID, r.ProductID, LineTotal,
       CAST(CAST(sign(tax_steps) * (tax_cut + CAST(tax_rank <= tax_left AS INT)) AS DECIMAL(19,0)) * 0.0001 AS DECIMAL(19,4)) AS tax,
       CAST(CAST(sign(freight_steps) * (freight_cut + CAST(freight_rank <= freight_left AS INT)) AS DECIMAL(19,0)) * 0.0001 AS DECIMAL(19,4)) AS freight,
       CAST(LineTotal - OrderQty * StandardCost AS DECIMAL(38,6)) AS margin
FROM ranked r LEFT JOIN product p ON r.ProductID = p.ProductID
"""
