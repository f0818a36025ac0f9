"""Erase the personal data of long inactive customers, keeping the sales figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.columns import ntz_literal
from starlayer.operators.joins import hot_key_join
from starlayer.plans.sales_source import Extracts
from starlayer.sources.storage import new_work_dir

DORMANT_SINCE = dt.datetime(2017, 1, 1)

# The columns that are erased in each table.
PERSONAL_COLUMNS = {
    "customer_account": ["Title", "FirstName", "MiddleName", "LastName", "Suffix", "CompanyName", "EmailAddress", "Phone", "PasswordHash",
                         "PasswordSalt"],
    "order_header": ["PurchaseOrderNumber", "AccountNumber", "CreditCardApprovalCode", "Comment"],
    "address": ["AddressLine1", "AddressLine2", "City", "PostalCode"],
}


def dormant_customers(accounts: DataFrame, orders: DataFrame, since: dt.datetime) -> DataFrame:
    """``CustomerID`` of accounts that neither changed nor ordered at or after ``since``."""
    cut = ntz_literal(since)
    active = accounts.where(F.col("ModifiedDate") >= cut).select("CustomerID").union(orders.where(F.col("OrderDate") >= cut).select("CustomerID"))
    return accounts.select("CustomerID").distinct().join(active.distinct(), "CustomerID", "left_anti")


def dormant_addresses(links: DataFrame, orders: DataFrame, dormant: DataFrame) -> DataFrame:
    """``AddressID`` of addresses that links and orders tie to dormant customers only."""
    ties = links.select("AddressID", "CustomerID").union(orders.select("BillToAddressID", "CustomerID")).union(
        orders.select("ShipToAddressID", "CustomerID")).where("AddressID IS NOT NULL").distinct()
    others = ties.join(dormant, "CustomerID", "left_anti").select("AddressID")
    return ties.select("AddressID").distinct().join(others.distinct(), "AddressID", "left_anti")


def erase(rows: DataFrame, ids: DataFrame, key: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` with NULL in ``columns`` where ``key`` is one of ``ids``; and the rows that this concerns."""
    named = ids.select(F.col(key).alias("_erased"))
    marked = hot_key_join(rows, named, key, "_erased", "left")
    gone = F.col("_erased").isNotNull()
    return (marked.select(*[F.when(~gone, F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns]),
            rows.join(named, F.col(key) == F.col("_erased"), "left_semi"))


def erase_customers(spark: SparkSession, tables: dict[str, DataFrame], target: str, since: dt.datetime) -> DataFrame:
    """Write the erased copies of ``tables`` (by extract name) below ``target``; per copy its rows and those erased.

    Who is dormant depends on ids and dates only, which stay, so erasing the copies again changes nothing.
    """
    accounts, orders = tables["customer_account"], tables["order_header"]
    dormant_customers(accounts, orders, since).write.parquet(f"{target}/_dormant/customer")
    dormant = spark.read.parquet(f"{target}/_dormant/customer")
    dormant_addresses(tables["customer_address"], orders, dormant).write.parquet(f"{target}/_dormant/address")
    ids = {"customer_account": (dormant, "CustomerID"), "order_header": (dormant, "CustomerID"),
           "address": (spark.read.parquet(f"{target}/_dormant/address"), "AddressID")}
    report = []
    for name, columns in PERSONAL_COLUMNS.items():
        erased, concerned = erase(tables[name], *ids[name], columns)
        erased.write.parquet(f"{target}/{name}.parquet")
        report.append((name, spark.read.parquet(f"{target}/{name}.parquet").count(), concerned.count()))
    return spark.createDataFrame(report, "table_name string, n_rows bigint, n_erased bigint")


def erase_dormant_customers(spark: SparkSession, source_dir: str, since: dt.datetime = DORMANT_SINCE) -> DataFrame:
    """Copies of the sales tables without the personal data of customers inactive since ``since``; the extracts stay as they are."""
    t = Extracts(spark, source_dir)
    tables = {name: getattr(t, name) for name in ("customer_account", "customer_address", "address", "order_header")}
    return erase_customers(spark, tables, new_work_dir(spark, "erased"), since)


# Reference SQL (DuckDB, tables under their file names).
ERASE_DORMANT_CUSTOMERS_SQL = f"""
WITH dormant AS (
    SELECT CustomerID FROM customer_account GROUP BY 1
    HAVING max(ModifiedDate) < TIMESTAMP '{DORMANT_SINCE}'
       AND CustomerID NOT IN (SELECT CustomerID FROM order_header WHERE OrderDate >= TIMESTAMP '{DORMANT_SINCE}')),
ties AS (
    SELECT AddressID, CustomerID FROM customer_address UNION ALL SELECT BillToAddressID, CustomerID FROM order_header
    UNION ALL SELECT ShipToAddressID, CustomerID FROM order_header),
places AS (SELECT AddressID FROM ties GROUP BY 1 HAVING bool_and(CustomerID IN (SELECT CustomerID FROM dormant)))
SELECT 'customer_account' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE CustomerID IN (SELECT CustomerID FROM dormant)) AS n_erased
FROM customer_account
UNION ALL SELECT 'order_header', count(*), count(*) FILTER (WHERE CustomerID IN (SELECT CustomerID FROM dormant)) FROM order_header
UNION ALL SELECT 'address', count(*), count(*) FILTER (WHERE AddressID IN (SELECT AddressID FROM places WHERE AddressID IS NOT NULL)) FROM address
"""
