"""Finds which columns of a copied schema refer to which others, from their values alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.operators.values import column_values
from starlayer.plans.sales_source import SOURCE_FILES, read

COMPARED_TYPES = ("bigint", "string")


def _values_with_rows(df: DataFrame, name: str) -> DataFrame:
    """Per value of each compared column: how many rows hold it, and whether these rows differ from each other."""
    columns = {f.name: f.dataType.simpleString() for f in df.schema.fields if f.dataType.simpleString() in COMPARED_TYPES}
    # The digest skips NULLs, so flags say where they stand.
    digest = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns], *[F.col(f"`{c}`").isNull() for c in df.columns])
    values = column_values(df.withColumn("_row_digest", digest), list(columns), name, ("_row_digest",))
    kind = F.when(F.col("column_name").isin([c for c, t in columns.items() if t == "bigint"]), "bigint").otherwise("string")
    return values.groupBy(F.concat_ws(".", "table_name", "column_name").alias("name"), kind.alias("kind"), "value").agg(
        F.count("*").alias("n"), (F.min("_row_digest") != F.max("_row_digest")).alias("in_different_rows"))


def column_references(tables: dict[str, DataFrame], least_percent: int = 95) -> DataFrame:
    """Pairs of columns (child, parent) of one type where the parent holds at least ``least_percent`` of the child's rows' values.

    Every table is read once and counted per value. Then the columns that hold a value meet at that value, so no two
    columns are joined with each other, and a frequent value weighs no more than a rare one. Texts are compared exactly.
    """
    values = reduce(DataFrame.union, [_values_with_rows(df, name) for name, df in tables.items()])
    # At most one entry per column of the schema.
    holders = values.groupBy("kind", "value").agg(F.collect_list(F.struct("name", "n", "in_different_rows")).alias("holders"))
    pairs = holders.select(F.explode("holders").alias("c"), "holders").select("c", F.explode("holders").alias("p"))
    # A column meets itself at each of its values: that row gives its own totals.
    found = pairs.groupBy(F.col("c.name").alias("child"), F.col("p.name").alias("parent")).agg(
        F.sum("c.n").alias("n_found"), F.max("c.in_different_rows").alias("repeats"))
    # At most one row per pair of columns from here on.
    totals = F.broadcast(found.where("child = parent").select(F.col("child").alias("name"), F.col("n_found").alias("n"), "repeats"))
    children, parents = totals.select(F.col("name").alias("child"), F.col("n").alias("n_rows")), totals.select(
        F.col("name").alias("parent"), (~F.col("repeats")).alias("parent_unique"))
    return (found.where("child != parent").drop("repeats").join(children, "child").join(parents, "parent")
            .where(F.col("n_found") * 100 >= F.col("n_rows") * least_percent).select("child", "parent", "n_rows", "n_found", "parent_unique"))


def discover_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """References among the columns of the ten sales tables, whatever their names."""
    return column_references({name: read(spark, source_dir, name) for name in SOURCE_FILES.values()})


# Reference SQL (DuckDB, tables under their file names).
_CELLS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS tbl, col, v, row_text FROM (UNPIVOT (SELECT CAST({name} AS VARCHAR) AS row_text, CAST(COLUMNS(*) AS VARCHAR) FROM {name}) "
    f"ON COLUMNS(* EXCLUDE row_text) INTO NAME col VALUE v)" for name in SOURCE_FILES.values())

DISCOVER_REFERENCES_SQL = f"""
WITH cells AS (
    SELECT tbl || '.' || col AS name, data_type AS kind, v, count(*) AS n, count(DISTINCT row_text) AS n_different
    FROM ({_CELLS}) JOIN information_schema.columns ON table_name = tbl AND column_name = col
    WHERE data_type IN ('BIGINT', 'VARCHAR') GROUP BY ALL),
columns AS (SELECT name, CAST(sum(n) AS BIGINT) AS n_rows, max(n_different) = 1 AS is_unique FROM cells GROUP BY 1),
pairs AS (
    SELECT c.name AS child, p.name AS parent, CAST(sum(c.n) AS BIGINT) AS n_found
    FROM cells c JOIN cells p ON c.kind = p.kind AND c.v = p.v AND c.name != p.name GROUP BY 1, 2)
SELECT child, parent, c.n_rows, n_found, p.is_unique AS parent_unique
FROM pairs JOIN columns c ON c.name = child JOIN columns p ON p.name = parent WHERE n_found * 100 >= c.n_rows * 95
"""
