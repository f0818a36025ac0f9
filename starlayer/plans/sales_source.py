"""The sales source: table names, extract files and loading helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starlayer.operators.standardize import standardize_table
from starlayer.sources.source_db import FolderSource

SCHEMA = "SalesLT"

# Source table name -> extract file name (without .parquet) for the ten sales tables.
SOURCE_FILES = {
    "Address": "address",
    "Customer": "customer_account",
    "CustomerAddress": "customer_address",
    "Product": "product",
    "ProductCategory": "product_category",
    "ProductDescription": "product_description",
    "ProductModel": "product_model",
    "ProductModelProductDescription": "model_description",
    "SalesOrderDetail": "order_detail",
    "SalesOrderHeader": "order_header",
}

# The declared column types of the Address table, in declared order.
ADDRESS_DECLARED = T.StructType([
    T.StructField("AddressID", T.IntegerType()),
    T.StructField("AddressLine1", T.StringType()),
    T.StructField("AddressLine2", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("StateProvince", T.StringType()),
    T.StructField("CountryRegion", T.StringType()),
    T.StructField("PostalCode", T.StringType()),
    T.StructField("rowguid", T.StringType()),
    T.StructField("ModifiedDate", T.TimestampNTZType()),
])

# The nine columns of an order line extract, as the copy jobs land them.
ORDER_DETAIL_SCHEMA = T.StructType([
    T.StructField("SalesOrderID", T.LongType()),
    T.StructField("SalesOrderDetailID", T.LongType()),
    T.StructField("OrderQty", T.ShortType()),
    T.StructField("ProductID", T.LongType()),
    T.StructField("UnitPrice", T.DecimalType(19, 4)),
    T.StructField("UnitPriceDiscount", T.DecimalType(19, 4)),
    T.StructField("LineTotal", T.DecimalType(38, 6)),
    T.StructField("rowguid", T.StringType()),
    T.StructField("ModifiedDate", T.TimestampNTZType()),
])


def folder_source(spark: SparkSession, source_dir: str) -> FolderSource:
    """The sales source as a folder of Parquet extracts."""
    return FolderSource(spark, source_dir, SOURCE_FILES)


def read(spark: SparkSession, source_dir: str, file_name: str) -> DataFrame:
    """One extract by file name (``order_header``, ``product`` ...)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{file_name}.parquet")


class Extracts:
    """Lazy access to the sales extracts of one folder by file name.

    Each table is resolved once (file listing and footer read) and the same
    DataFrame is handed out on every later access, so a report that uses a
    table twice plans two identical scans Spark can reuse.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, file_name: str) -> DataFrame:
        if file_name.startswith("_"):
            raise AttributeError(file_name)
        if file_name not in self._tables:
            self._tables[file_name] = read(self.spark, self.source_dir, file_name)
        return self._tables[file_name]


def silver_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Standardized (silver) form of every sales table, by source name, computed lazily."""
    return {name: standardize_table(read(spark, source_dir, f), name)[0] for name, f in SOURCE_FILES.items()}
