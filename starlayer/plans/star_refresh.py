"""Keep a stored gold star up to date from changed source rows, without changing the keys of its members.

A star lives in one folder:

* ``silver/<table>/version=<n>`` holds the standardized source rows that refresh ``n`` brought,
* ``gold/version=<n>/<table>`` the star after it,
* ``applied/version=<n>`` how far each source table is applied. It is written last, so a refresh that stops
  before its end leaves the version before it in force, and the next one starts over.

A refresh compares dimension members on all attributes: those that stay keep their key, new ones get keys above the
greatest. Facts are computed again only for orders that have changed rows, or whose customer, addresses or products
now lead to other members; all other fact rows are copied as they are.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.columns import link_key, ntz_literal
from starlayer.operators.keys import surrogate_key
from starlayer.operators.standardize import standardize_table
from starlayer.plans import star
from starlayer.plans.sales_source import SOURCE_FILES, read
from starlayer.sources.scratch import Scratch
from starlayer.sources.storage import list_folders, new_work_dir, path_exists

FIRST_CUTOFF = dt.datetime(2012, 1, 1)
APPLIED_SCHEMA = "table_name string, watermark timestamp_ntz"
DIMENSIONS = {"dim_product": "Pk_Product", "dim_customer": "Pk_Customer", "dim_address": "Pk_Address", "dim_tiempo": "Pk_Tiempo"}


def applied_versions(spark: SparkSession, root: str) -> list[int]:
    """The finished refreshes of the star at ``root``, oldest first."""
    found = [int(name.partition("=")[2]) for name in list_folders(spark, f"{root}/applied")]
    return sorted(v for v in found if path_exists(spark, f"{root}/applied/version={v}/_SUCCESS"))


def stored_star(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """The gold tables after refresh ``version`` (the newest by default)."""
    version = applied_versions(spark, root)[-1] if version is None else version
    return {name: spark.read.parquet(f"{root}/gold/version={version}/{name}") for name in star.GOLD_TABLES}


def _watermarks(spark: SparkSession, root: str, versions: list[int]) -> dict[str, dt.datetime]:
    if not versions:
        return {}
    stored = spark.read.schema(APPLIED_SCHEMA).parquet(f"{root}/applied/version={versions[-1]}")
    return {r["table_name"]: r["watermark"] for r in stored.collect() if r["watermark"]}


def _keep_keys(members: DataFrame, stored: DataFrame | None, key: str) -> DataFrame:
    """``members`` under their stored keys; new ones are numbered from the greatest stored key on."""
    if stored is None:
        return surrogate_key(members.drop(key), key)
    attributes = [c for c in members.columns if c != key]
    same = reduce(lambda a, b: a & b, [F.col(f"m.`{c}`").eqNullSafe(F.col(f"s.`{c}`")) for c in attributes])
    kept = stored.alias("s").join(members.alias("m"), same, "left_semi").select(key, *attributes)
    new = members.alias("m").join(stored.alias("s"), same, "left_anti").select(*attributes)
    above = (stored.agg(F.max(key)).first()[0] or 0) + 1
    return kept.unionByName(surrogate_key(new, key).withColumn(key, F.col(key) + above))


def _changed_ids(old: DataFrame, new: DataFrame, column: str) -> DataFrame:
    """Ids that lead to other keys in ``new`` than in ``old``."""
    return old.exceptAll(new).union(new.exceptAll(old)).select(column).distinct()


def _orders_to_rebuild(scratch: Scratch, before: dict, silver: dict, changed: dict, old: dict, new: dict) -> tuple[DataFrame, DataFrame]:
    """Order ids whose rows in the order fact, and in the line fact, are out of date."""
    header = silver["SalesOrderHeader"].select("Sales_Order_ID", "Customer_ID", "Bill_To_Address_ID", "Ship_To_Address_ID")
    addresses = [star.address_keys(s, g["dim_address"]) for s, g in ((before, old), (silver, new))]
    customers = [star.customer_keys(s, a, g["dim_customer"]) for s, a, g in zip((before, silver), addresses, (old, new))]
    products = [star.product_keys(s, g["dim_product"]) for s, g in ((before, old), (silver, new))]
    moved = scratch.save(_changed_ids(*addresses, "_aid"))
    orders = changed["SalesOrderHeader"].select("Sales_Order_ID")
    for ids, own, column in ((scratch.save(_changed_ids(*customers, "_cid")), "_cid", "Customer_ID"),
                             (moved, "_aid", "Bill_To_Address_ID"), (moved, "_aid", "Ship_To_Address_ID")):
        orders = orders.union(header.join(ids, header[column] == ids[own], "left_semi").select("Sales_Order_ID"))
    lines = silver["SalesOrderDetail"].select("Sales_Order_ID", "Product_ID")
    lines = changed["SalesOrderDetail"].select("Sales_Order_ID").union(
        lines.join(_changed_ids(*products, "Product_ID"), "Product_ID", "left_semi").select("Sales_Order_ID"))
    return scratch.save(orders.distinct()), scratch.save(lines.distinct())


def _rebuilt(table: DataFrame, orders: DataFrame) -> DataFrame:
    return table.join(orders.withColumnRenamed("Sales_Order_ID", "_order"), F.col("Sales_Order_ID").eqNullSafe(F.col("_order")), "left_semi")


def _untouched(fact: DataFrame, orders: DataFrame, key: str) -> DataFrame:
    gone = orders.select(link_key("Sales_Order_ID").alias("_gone"))
    return fact.join(gone, F.col(key).eqNullSafe(F.col("_gone")), "left_anti")


def refresh_star(spark: SparkSession, root: str, tables: dict[str, DataFrame], calendar_end=None) -> int:
    """Apply the rows of ``tables`` (source rows by source table name) that changed since the last refresh; the version in force.

    Rows count as changed if their ``ModifiedDate`` is later than all that was applied of their table; rows without one
    come with the first refresh only. Without changed rows nothing is written.
    """
    versions = applied_versions(spark, root)
    marks = _watermarks(spark, root, versions)
    version = versions[-1] + 1 if versions else 0
    scratch = Scratch(spark, "star-refresh")
    watermarks, changed, before = [], {}, {}
    for name, rows in tables.items():
        if name in marks:
            rows = rows.where(F.col("ModifiedDate") > ntz_literal(marks[name]))
        elif versions:
            rows = rows.where("ModifiedDate IS NOT NULL")
        newest = rows.agg(F.max("ModifiedDate")).first()[0]
        watermarks.append((name, newest or marks.get(name)))
        standardize_table(rows, name)[0].write.mode("overwrite").parquet(f"{root}/silver/{name}/version={version}")
        changed[name] = spark.read.parquet(f"{root}/silver/{name}/version={version}")
        if versions:
            before[name] = spark.read.schema(changed[name].schema).parquet(*[f"{root}/silver/{name}/version={v}" for v in versions])
    if versions and dict(watermarks) == {name: marks.get(name) for name in tables}:
        return versions[-1]
    silver = {name: before[name].unionByName(rows) for name, rows in changed.items()} if versions else changed
    old = stored_star(spark, root, versions[-1]) if versions else {}
    new: dict[str, DataFrame] = {}

    def store(name: str, df: DataFrame) -> None:
        path = f"{root}/gold/version={version}/{name}"
        df.write.mode("overwrite").parquet(path)
        new[name] = spark.read.parquet(path)

    calendar_end = calendar_end or star.calendar_end(silver["SalesOrderHeader"])
    for name, members in (("dim_product", star.product_members), ("dim_customer", star.customer_members), ("dim_address", star.address_members)):
        store(name, _keep_keys(members(silver), old.get(name), DIMENSIONS[name]))
    store("dim_tiempo", star.build_dim_tiempo(spark, star.CALENDAR_START, calendar_end))
    days = star.day_count(star.CALENDAR_START, calendar_end)
    if not old:
        store("fact_orden", star.build_fact_orden(silver, new["dim_customer"], new["dim_address"], new["dim_tiempo"], days))
        store("fact_order_detail", star.build_fact_order_detail(silver, new["dim_product"]))
    else:
        orders, lines = _orders_to_rebuild(scratch, before, silver, changed, old, new)
        again = silver | {"SalesOrderHeader": _rebuilt(silver["SalesOrderHeader"], orders), "SalesOrderDetail": _rebuilt(silver["SalesOrderDetail"], lines)}
        above = (old["fact_orden"].agg(F.max("Pk_Order")).first()[0] or 0) + 1
        fact = star.build_fact_orden(again, new["dim_customer"], new["dim_address"], new["dim_tiempo"], days)
        store("fact_orden", _untouched(old["fact_orden"], orders, "Key_Order_Detail").unionByName(
            fact.withColumn("Pk_Order", F.col("Pk_Order") + above)))
        store("fact_order_detail", _untouched(old["fact_order_detail"], lines, "Key_order").unionByName(
            star.build_fact_order_detail(again, new["dim_product"])))
    spark.createDataFrame(watermarks, APPLIED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{root}/applied/version={version}")
    return version


def compare_versions(spark: SparkSession, root: str, first: int, last: int) -> DataFrame:
    """Per gold table its rows after refresh ``last``, and how many members stayed, came and went since ``first``."""
    old, new = stored_star(spark, root, first), stored_star(spark, root, last)
    rows = []
    for name in star.GOLD_TABLES:
        n = new[name].count()
        if name in DIMENSIONS:
            kept = new[name].join(old[name], DIMENSIONS[name], "left_semi").count()
            rows.append((name, n, kept, n - kept, old[name].count() - kept))
        else:
            rows.append((name, n, None, None, None))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_kept bigint, n_added bigint, n_removed bigint")


def refresh_star_incremental(spark: SparkSession, source_dir: str, cutoff: dt.datetime = FIRST_CUTOFF) -> DataFrame:
    """Store the star of all rows up to ``cutoff``, apply the later ones, and compare both states."""
    root = new_work_dir(spark, "star")
    tables = {name: read(spark, source_dir, file) for name, file in SOURCE_FILES.items()}
    end = star.calendar_end(standardize_table(tables["SalesOrderHeader"], "SalesOrderHeader")[0])
    early = {name: rows.where((F.col("ModifiedDate") <= ntz_literal(cutoff)) | F.col("ModifiedDate").isNull()) for name, rows in tables.items()}
    first = refresh_star(spark, root, early, end)
    last = refresh_star(spark, root, tables, end)
    return compare_versions(spark, root, first, last)


def _product_members_sql(rows: str) -> str:
    """DuckDB text of the product members that rows meeting a condition give."""
    columns = "p.Name, p.ProductNumber, p.Color, p.StandardCost, p.ListPrice, p.Size, p.Weight"
    days = ", ".join(f"CAST(p.{c} AS DATE)" for c in ("SellStartDate", "SellEndDate", "DiscontinuedDate"))
    texts = ", ".join(f"max(CASE WHEN trim(Culture) = '{c}' THEN Description END) AS d{i}" for i, c in enumerate(star.DESCRIPTION_CULTURES))
    return f"""
SELECT DISTINCT {columns}, {days}, c.Name, m.Name, {", ".join(f"d{i}" for i in range(len(star.DESCRIPTION_CULTURES)))}
FROM (SELECT * FROM product WHERE {rows}) p
JOIN (SELECT * FROM product_category WHERE {rows}) c ON p.ProductCategoryID = c.ProductCategoryID
LEFT JOIN (SELECT * FROM product_model WHERE {rows}) m ON p.ProductModelID = m.ProductModelID
LEFT JOIN (SELECT l.ProductModelID, {texts} FROM (SELECT * FROM model_description WHERE {rows}) l
           JOIN (SELECT * FROM product_description WHERE {rows}) t ON l.ProductDescriptionID = t.ProductDescriptionID
           GROUP BY 1) d ON m.ProductModelID = d.ProductModelID"""


def _members_sql(name: str, rows: str) -> str:
    if name == "dim_product":
        return _product_members_sql(rows)
    if name == "dim_customer":
        return ("SELECT DISTINCT NameStyle, Title, FirstName, MiddleName, LastName, Suffix, CompanyName, SalesPerson, EmailAddress, Phone, "
                f"PasswordHash FROM customer_account WHERE {rows}")
    return f"SELECT DISTINCT AddressLine1, AddressLine2, City, StateProvince, CountryRegion, PostalCode FROM address WHERE {rows}"


def _compared_sql(name: str) -> str:
    early, every = _members_sql(name, f"ModifiedDate <= TIMESTAMP '{FIRST_CUTOFF}'"), _members_sql(name, "true")
    return f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM ({every})) AS n_rows,
       (SELECT count(*) FROM (({early}) INTERSECT ({every}))) AS n_kept,
       (SELECT count(*) FROM (({every}) EXCEPT ({early}))) AS n_added,
       (SELECT count(*) FROM (({early}) EXCEPT ({every}))) AS n_removed"""


# Reference SQL for both states of the star (DuckDB, tables under their file names).
REFRESH_STAR_INCREMENTAL_SQL = " UNION ALL ".join(_compared_sql(name) for name in ("dim_product", "dim_customer", "dim_address")) + f"""
UNION ALL SELECT table_name, n_rows, CASE WHEN table_name = 'dim_tiempo' THEN n_rows END, CASE WHEN table_name = 'dim_tiempo' THEN 0 END,
                 CASE WHEN table_name = 'dim_tiempo' THEN 0 END
FROM ({star.STAR_COUNTS_SQL}) WHERE table_name IN ('dim_tiempo', 'fact_orden', 'fact_order_detail')
"""
