"""Warehouse jobs: ingest to bronze, standardize to silver, build and serve gold.

``standardize_layer_tables``, ``layer_tables`` and ``refresh`` are plain
functions over a source and layer roots. The functions after them take a
folder of sales extracts, write into a fresh folder under the session's
checkpoint root, and return the manifest or the stored rows so a caller can
inspect what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.operators.standardize import standardize_table
from starlayer.plans import star
from starlayer.plans.sales_source import (
    ADDRESS_DECLARED,
    SCHEMA,
    SOURCE_FILES,
    folder_source,
    read,
    silver_tables,
)
from starlayer.sources.source_db import (
    discover_base_tables as discover,
    ingest_schema,
    ingest_table,
    partitioned_scan,
)
from starlayer.sources.storage import list_folders, new_work_dir
from starlayer.sources.tables import overwrite_table, preview, publish_views, register_layer, table_path


# ---------------------------------------------------------------------------
# Layer jobs
# ---------------------------------------------------------------------------

def standardize_layer_tables(spark: SparkSession, bronze: dict[str, DataFrame], silver_root: str,
                             schema: str = SCHEMA) -> tuple[DataFrame, int]:
    """Write the silver form of every bronze table; return the column mapping and rows written.

    Each table is one projection and one overwrite that keeps the stored
    silver schema. A row-count difference between bronze and the written
    silver table fails the job.
    """
    mapping_rows, total = [], 0
    for name in sorted(bronze):
        df = bronze[name]
        silver_df, mapping = standardize_table(df, name)
        path = table_path(silver_root, schema, name)
        overwrite_table(spark, silver_df, path)
        n_in, n_out = df.count(), spark.read.parquet(path).count()
        if n_in != n_out:
            raise RuntimeError(f"silver {name} has {n_out} rows, bronze has {n_in}")
        total += n_out
        mapping_rows += [(name, src, out, is_date) for src, out, is_date in mapping]
    manifest = spark.createDataFrame(mapping_rows, "table_name string, column_in string, column_out string, is_date boolean")
    return manifest, total


def layer_tables(spark: SparkSession, root: str, schema: str = SCHEMA, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The tables of a schema in a bronze or silver layer, by source name: ``names``, or every folder."""
    root = table_path(root, schema, "")
    return {name: spark.read.parquet(table_path(root, None, name)) for name in names or list_folders(spark, root)}


def refresh(spark: SparkSession, source, lake_root: str, calendar_end=None,
            schema: str = SCHEMA) -> DataFrame:
    """Full refresh: source -> bronze -> silver -> gold, one stage after the other.

    A stage starts only when the previous one returned; any failure stops
    the run with its exception. Every write is a whole-table overwrite, so
    running again from the start after a stop gives the same tables as an
    uninterrupted run. Returns one row per stage: stage, n_tables, n_rows.
    """
    bronze_root, silver_root, gold_root = (f"{lake_root}/{layer}" for layer in ("bronze", "silver", "gold"))
    copied = ingest_schema(spark, source, schema, bronze_root).collect()
    stages = [("bronze", len(copied), sum(r["n_rows"] for r in copied))]
    names = [r["TableName"] for r in copied]  # a table that the source dropped keeps its folders, but is no longer read
    _, silver_rows = standardize_layer_tables(spark, layer_tables(spark, bronze_root, schema, names), silver_root, schema)
    stages.append(("silver", len(copied), silver_rows))
    built = star.build_star(spark, layer_tables(spark, silver_root, schema, names), gold_root, calendar_end).collect()
    stages.append(("gold", len(built), sum(r["n_rows"] for r in built)))
    return spark.createDataFrame(stages, "stage string, n_tables int, n_rows bigint")


# ---------------------------------------------------------------------------
# Jobs over a folder of sales extracts
# ---------------------------------------------------------------------------

def discover_base_tables(spark: SparkSession, source_dir: str, schema: str = SCHEMA) -> DataFrame:
    """Base tables of one source schema that a full copy must move."""
    return discover(folder_source(spark, source_dir).catalog_table(), schema)


def ingest_schema_bronze(spark: SparkSession, source_dir: str, schema: str = SCHEMA) -> DataFrame:
    """Copy every discovered base table in full to a new bronze layer; the copy manifest."""
    src = folder_source(spark, source_dir)
    return ingest_schema(spark, src, schema, new_work_dir(spark, "bronze"))


def ingest_address_declared(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Address table copied with its declared types into typed Parquet, read back."""
    path = new_work_dir(spark, "address-declared")
    ingest_table(folder_source(spark, source_dir), "Address", path, schema=ADDRESS_DECLARED)
    return spark.read.parquet(path)


def source_query_extract(spark: SparkSession, source_dir: str, num_partitions: int = 8) -> DataFrame:
    """Shipped orders (Status 5) extracted from the source in parallel id ranges."""
    sql = ("SELECT SalesOrderID, RevisionNumber, Status, OrderDate, CustomerID, TotalDue, ModifiedDate "
           "FROM SalesOrderHeader WHERE Status = 5")
    return partitioned_scan(folder_source(spark, source_dir), sql, "SalesOrderID", num_partitions)


def standardize_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver tables for the ten sales extracts (taken as bronze); the column mapping."""
    bronze = {name: read(spark, source_dir, f) for name, f in SOURCE_FILES.items()}
    mapping, _ = standardize_layer_tables(spark, bronze, new_work_dir(spark, "silver"))
    return mapping


def standardize_order_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows of the order header, as the star build reads them."""
    silver, _ = standardize_table(read(spark, source_dir, "order_header"), "SalesOrderHeader")
    return silver.select("Sales_Order_ID", "Revision_Number", "Order_Date", "Due_Date", "Ship_Date", "Status",
                         "Online_Order_Flag", "Customer_ID", "Sub_Total", "Total_Due",
                         "Modified_Date_SalesOrderHeader")


def register_bronze_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the extracts to a bronze layer and register each folder in database ``bronze``."""
    bronze_root = new_work_dir(spark, "bronze")
    ingest_schema(spark, folder_source(spark, source_dir), SCHEMA, bronze_root, tables=sorted(SOURCE_FILES))
    return register_layer(spark, bronze_root, "bronze", SCHEMA)


def build_star_from_extracts(spark: SparkSession, source_dir: str, calendar_end=None) -> DataFrame:
    """Build and store the gold star from the extracts; one manifest row per gold table."""
    return star.build_star(spark, silver_tables(spark, source_dir), new_work_dir(spark, "gold"), calendar_end)


def _stored_gold(spark: SparkSession, source_dir: str, names: list[str]) -> dict:
    """Build the named gold tables (dimensions before facts) and return the stored copies."""
    silver = silver_tables(spark, source_dir)
    gold = new_work_dir(spark, "gold")
    stored: dict[str, DataFrame] = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        stored[name] = star._store(spark, df, gold, name)
        return stored[name]

    if "dim_product" in names or "fact_order_detail" in names:
        keep("dim_product", star.build_dim_product(silver))
    if {"dim_customer", "fact_orden", "fact_orden_one_per_order"} & set(names):
        keep("dim_customer", star.build_dim_customer(silver))
    if {"dim_address", "fact_orden", "fact_orden_one_per_order"} & set(names):
        keep("dim_address", star.build_dim_address(silver))
    if {"fact_orden", "fact_orden_one_per_order"} & set(names):
        last_day = star.calendar_end(silver["SalesOrderHeader"])
        days = star.day_count(star.CALENDAR_START, last_day)
        keep("dim_tiempo", star.build_dim_tiempo(spark, star.CALENDAR_START, last_day))
    if "fact_orden" in names:
        keep("fact_orden", star.build_fact_orden(silver, stored["dim_customer"], stored["dim_address"],
                                                 stored["dim_tiempo"], days))
    if "fact_order_detail" in names:
        keep("fact_order_detail", star.build_fact_order_detail(silver, stored["dim_product"]))
    if "fact_orden_one_per_order" in names:
        keep("fact_orden_one_per_order", star.build_fact_orden_one_per_order(
            read(spark, source_dir, "order_header"), read(spark, source_dir, "customer_account"),
            read(spark, source_dir, "address"), stored["dim_customer"], stored["dim_address"],
            stored["dim_tiempo"]))
    return stored


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored product dimension."""
    return _stored_gold(spark, source_dir, ["dim_product"])["dim_product"]


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored customer dimension."""
    return _stored_gold(spark, source_dir, ["dim_customer"])["dim_customer"]


def dim_customer_no_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension without the password hash; members differing only in it merge."""
    return star.build_dim_customer(silver_tables(spark, source_dir), exclude=("Password_Hash",))


def dim_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored address dimension."""
    return _stored_gold(spark, source_dir, ["dim_address"])["dim_address"]


def dim_tiempo(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension from 2008-01-01 to 2026-12-31, or to the end of the last order's year if that is later."""
    orders, _ = standardize_table(read(spark, source_dir, "order_header"), "SalesOrderHeader")
    return star.build_dim_tiempo(spark, star.CALENDAR_START, star.calendar_end(orders))


def fact_orden(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored order fact, built from the stored dimensions."""
    return _stored_gold(spark, source_dir, ["fact_orden"])["fact_orden"]


def fact_order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored order line fact, built from the stored product dimension."""
    return _stored_gold(spark, source_dir, ["fact_order_detail"])["fact_order_detail"]


def fact_orden_one_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict order fact: one row per order at its latest revision."""
    return _stored_gold(spark, source_dir, ["fact_orden_one_per_order"])["fact_orden_one_per_order"]


def publish_gold_views(spark: SparkSession, source_dir: str, database: str = "serving") -> DataFrame:
    """Build the star, then publish one view per gold folder; the view manifest."""
    gold = new_work_dir(spark, "gold")
    star.build_star(spark, silver_tables(spark, source_dir), gold, database=None)
    return publish_views(spark, gold, database, star.GOLD_SCHEMA)


def preview_gold_table(spark: SparkSession, source_dir: str, view: str = "fact_order_detail", n: int = 100,
                       database: str = "serving") -> DataFrame:
    """Up to ``n`` rows of a published gold view, in no particular order."""
    gold = new_work_dir(spark, "gold")
    silver = silver_tables(spark, source_dir)
    if view in ("fact_order_detail", "dim_product"):
        dim = star._store(spark, star.build_dim_product(silver), gold, "dim_product")
        if view == "fact_order_detail":
            star._store(spark, star.build_fact_order_detail(silver, dim), gold, "fact_order_detail")
    else:
        star.build_star(spark, silver, gold, database=None)
    publish_views(spark, gold, database, star.GOLD_SCHEMA)
    return preview(spark.table(f"{database}.{view}"), n)


def refresh_warehouse(spark: SparkSession, source_dir: str, calendar_end=None) -> DataFrame:
    """Full refresh from the source extracts into a new lake folder; one row per stage."""
    return refresh(spark, folder_source(spark, source_dir), new_work_dir(spark, "lake"), calendar_end)


def star_revenue_by_category(spark: SparkSession, source_dir: str, database: str = "serving") -> DataFrame:
    """Revenue and lines per product category, read through the published gold views."""
    gold = new_work_dir(spark, "gold")
    silver = silver_tables(spark, source_dir)
    dim = star._store(spark, star.build_dim_product(silver), gold, "dim_product")
    star._store(spark, star.build_fact_order_detail(silver, dim), gold, "fact_order_detail")
    publish_views(spark, gold, database, star.GOLD_SCHEMA)
    fact = spark.table(f"{database}.fact_order_detail")
    products = spark.table(f"{database}.dim_product").select("Pk_Product", "Name_ProductCategory")
    joined = fact.join(products, fact["Fk_Product"] == products["Pk_Product"], "left")
    return joined.groupBy("Name_ProductCategory").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("Order_Qty").cast("bigint").alias("units"),
        F.sum("Line_Total").cast("decimal(38,6)").alias("revenue"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the source-named extract tables), used
# by the tests to check the jobs above on small data.
# ---------------------------------------------------------------------------

DISCOVER_BASE_TABLES_SQL = """
SELECT TABLE_SCHEMA AS SchemaName, TABLE_NAME AS TableName FROM source_tables
WHERE TABLE_SCHEMA = 'SalesLT' AND TABLE_TYPE = 'BASE TABLE'
"""

STANDARDIZE_ORDER_HEADER_SQL = """
SELECT SalesOrderID AS Sales_Order_ID, RevisionNumber AS Revision_Number, strftime(OrderDate, '%Y-%m-%d') AS Order_Date,
       strftime(DueDate, '%Y-%m-%d') AS Due_Date, strftime(ShipDate, '%Y-%m-%d') AS Ship_Date, Status,
       OnlineOrderFlag AS Online_Order_Flag, CustomerID AS Customer_ID, SubTotal AS Sub_Total, TotalDue AS Total_Due,
       strftime(ModifiedDate, '%Y-%m-%d') AS Modified_Date_SalesOrderHeader
FROM order_header
"""

SOURCE_QUERY_EXTRACT_SQL = """
SELECT SalesOrderID, RevisionNumber, Status, OrderDate, CustomerID, TotalDue, ModifiedDate
FROM order_header WHERE Status = 5
"""

INGEST_ADDRESS_DECLARED_SQL = """
SELECT CAST(AddressID AS INT) AS AddressID, AddressLine1, AddressLine2, City, StateProvince, CountryRegion,
       PostalCode, rowguid, ModifiedDate
FROM address
"""

_SOURCE_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS TableName, (SELECT count(*) FROM {file}) AS n_rows, "
    f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{file}') AS n_columns"
    for name, file in sorted(SOURCE_FILES.items())
)

INGEST_SCHEMA_BRONZE_SQL = f"""
SELECT 'SalesLT' AS SchemaName, TableName, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_columns AS INT) AS n_columns
FROM ({_SOURCE_COUNTS})
"""

REGISTER_LAYER_SQL = f"""
SELECT 'bronze' AS database, lower(TableName) AS table_name, CAST(n_rows AS BIGINT) AS n_rows FROM ({_SOURCE_COUNTS})
"""

PUBLISH_GOLD_VIEWS_SQL = f"""
SELECT table_name AS view_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_columns AS INT) AS n_columns
FROM ({star.STAR_COUNTS_SQL})
"""

REFRESH_WAREHOUSE_SQL = f"""
SELECT 'bronze' AS stage, 10 AS n_tables, CAST(sum(n_rows) AS BIGINT) AS n_rows FROM ({_SOURCE_COUNTS})
UNION ALL SELECT 'silver', 10, CAST(sum(n_rows) AS BIGINT) FROM ({_SOURCE_COUNTS})
UNION ALL SELECT 'gold', 6, CAST(sum(n_rows) AS BIGINT) FROM ({star.STAR_COUNTS_SQL})
"""
