"""A copy of the sales tables without personal data, in which customers still join.

Substitutes are keyed with a secret: text gets a keyed digest, and customer ids go through a keyed permutation of all
64-bit numbers, so different ids never meet. Both are plain column expressions, so a table of any size is masked in one
pass, without a lookup table that would have to be guarded and joined.
"""

from __future__ import annotations

import hashlib
import itertools
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.operators.values import column_values
from starlayer.plans.sales_source import Extracts
from starlayer.sources.storage import new_work_dir

ID = "CustomerID"

# The columns that are replaced in each table.
MASKED_COLUMNS = {
    "customer_account": [ID, "Title", "FirstName", "MiddleName", "LastName", "Suffix", "CompanyName", "EmailAddress", "Phone", "PasswordHash",
                         "PasswordSalt", "rowguid"],
    "customer_address": [ID],
    "address": ["AddressLine1", "AddressLine2", "City", "PostalCode"],
    "order_header": [ID, "PurchaseOrderNumber", "AccountNumber", "CreditCardApprovalCode", "Comment"],
}


def _key(secret: str, purpose: str) -> str:
    return hashlib.sha256(f"{secret}/{purpose}".encode()).hexdigest()


def masked_text(text: Column, secret: str, purpose: str) -> Column:
    """A keyed digest of ``text``; NULL stays NULL. The second digest keeps the first from being continued without the key."""
    inner = F.sha2(F.concat(F.lit(_key(secret, f"{purpose}/inner")), text), 256)
    return F.sha2(F.concat(F.lit(_key(secret, f"{purpose}/outer")), inner), 256)


def masked_id(number: Column, secret: str) -> Column:
    """A keyed permutation of the 64-bit integers: four rounds, each mixing one half of the number into the other."""
    left, right = F.shiftrightunsigned(number, 32), number.bitwiseAND(F.lit(0xFFFFFFFF))
    for step in range(4):
        digest = F.sha2(F.concat(F.lit(_key(secret, f"id/{step}")), right.cast("string")), 256)
        left, right = right, left.bitwiseXOR(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"))
    return F.shiftleft(left, 32).bitwiseOR(right)


def id_secret(ids: DataFrame, secret: str) -> str:
    """The first key derived from ``secret`` under which no id's substitute is itself one of ``ids``.

    One in 2^64 / n^2 keys fails for n ids, so the first nearly always holds.
    """
    for attempt in itertools.count():
        key = _key(secret, f"attempt/{attempt}")
        if ids.select(masked_id(F.col(ID), key).alias(ID)).join(ids, ID, "left_semi").isEmpty():
            return key


def mask_table(df: DataFrame, columns: list[str], secret: str, id_key: str) -> DataFrame:
    """``df`` with substitutes in ``columns``; all other columns and the number of rows stay."""
    substitutes = {c: masked_id(F.col(c), id_key) if c == ID else masked_text(F.col(c), secret, c) for c in columns}
    return df.withColumns(substitutes)


def masking_report(tables: dict[str, DataFrame], copies: dict[str, DataFrame]) -> DataFrame:
    """Per replaced column of the copies: values, distinct values, and values that the original column holds.

    Customer ids are compared with those of all tables. Both sides are counted per value before they meet.
    """
    def values(source: dict[str, DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, [column_values(source[name], columns, name) for name, columns in MASKED_COLUMNS.items()])

    family = F.when(F.col("column_name") == ID, ID).otherwise(F.concat_ws(".", "table_name", "column_name")).alias("family")
    originals = values(tables).select(family, "value").distinct().withColumn("original", F.lit(True))
    masked = values(copies).groupBy("table_name", "column_name", family, "value").agg(F.count("*").alias("n"))
    return masked.join(originals, ["family", "value"], "left").groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_values"), F.count("*").alias("n_distinct"), F.coalesce(F.sum(F.when(F.col("original"), F.col("n"))), F.lit(0)).alias("n_original"))


def mask_tables(spark: SparkSession, tables: dict[str, DataFrame], target: str, secret: str | None = None) -> DataFrame:
    """Write masked copies of ``tables`` (by extract name) below ``target``; the report of ``masking_report``, read from them.

    Without a ``secret`` a new one is drawn and forgotten. Pass one to get the same substitutes in a later copy. Columns
    without any value are reported with zeros.
    """
    secret = secret or secrets.token_hex(32)
    ids = reduce(DataFrame.union, [tables[name].select(ID) for name, columns in MASKED_COLUMNS.items() if ID in columns])
    key = id_secret(ids.where(F.col(ID).isNotNull()).distinct(), secret)
    copies = {}
    for name, columns in MASKED_COLUMNS.items():
        mask_table(tables[name], columns, secret, key).write.parquet(f"{target}/{name}.parquet")
        copies[name] = spark.read.schema(tables[name].schema).parquet(f"{target}/{name}.parquet")
    expected = spark.createDataFrame([(name, c) for name, columns in MASKED_COLUMNS.items() for c in columns], "table_name string, column_name string")
    return expected.join(masking_report(tables, copies), ["table_name", "column_name"], "left").fillna(0)


def mask_sales_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Masked copies of the customer, address and order tables in a new folder; per replaced column what the copy holds."""
    t = Extracts(spark, source_dir)
    return mask_tables(spark, {name: getattr(t, name) for name in MASKED_COLUMNS}, new_work_dir(spark, "masked"))


# Reference SQL (DuckDB, tables under their file names).
MASK_SALES_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{column}' AS column_name, count({column}) AS n_values, count(DISTINCT {column}) AS n_distinct, "
    f"CAST(0 AS BIGINT) AS n_original FROM {name}" for name, columns in MASKED_COLUMNS.items() for column in columns)
