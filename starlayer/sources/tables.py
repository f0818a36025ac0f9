"""Reading, writing, registering and publishing stored tables.

A *layer* is a root folder (any URI Spark can write) holding one folder per
table, optionally grouped under a schema folder: ``<layer>/<schema>/<table>/``.
Writes are whole-table overwrites, as the warehouse rebuilds each table in
full; two overwrite flavours reproduce how silver and gold tables treat schema
changes. Registration and views make folders queryable by name.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlayer.sources.scratch import Scratch
from starlayer.sources.storage import (
    checkpoint_root,
    list_folders,
    path_exists,
    qualified,
    stored_schema,
)


class SchemaChangeError(ValueError):
    """A write would change a stored table's schema in a way that is not allowed."""


def table_path(layer: str, schema: str | None, table: str) -> str:
    """``<layer>/<schema>/<table>`` (or ``<layer>/<table>`` without a schema)."""
    return "/".join(p.rstrip("/") for p in (layer, schema, table) if p)


def parquet_scan(spark: SparkSession, layer: str, schema: str | None, table: str) -> DataFrame:
    """Read a table folder, taking its schema from the files."""
    return spark.read.parquet(table_path(layer, schema, table))


def path_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Query a table folder that has no catalog entry."""
    return spark.read.format(fmt).load(path)


def catalog_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read ``database.table`` from the catalog; names resolve case-insensitively."""
    return spark.table(name)


# ---------------------------------------------------------------------------
# Type compatibility for overwrites
# ---------------------------------------------------------------------------

_INTEGRAL_WIDTH = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def _digits(dt: T.DataType) -> tuple[int, int] | None:
    """(integer digits, fraction digits) a numeric type can hold exactly."""
    for cls, width in _INTEGRAL_WIDTH.items():
        if isinstance(dt, cls):
            return width, 0
    if isinstance(dt, T.DecimalType):
        return dt.precision - dt.scale, dt.scale
    return None


def can_widen(new: T.DataType, stored: T.DataType) -> bool:
    """True when every value of ``new`` is stored exactly by ``stored``."""
    if new == stored or isinstance(new, T.NullType):
        return True
    if isinstance(stored, T.DoubleType) and isinstance(new, (T.FloatType, T.ByteType, T.ShortType, T.IntegerType)):
        return True
    if isinstance(stored, T.TimestampType) and isinstance(new, T.DateType):
        return True
    if isinstance(stored, T.TimestampNTZType) and isinstance(new, T.DateType):
        return True
    a, b = _digits(new), _digits(stored)
    if a and b:
        return b[0] >= a[0] and b[1] >= a[1] and not (isinstance(stored, tuple(_INTEGRAL_WIDTH)) and a[1])
    return False


def align_to_stored(df: DataFrame, stored: T.StructType | None, add_columns: bool) -> DataFrame:
    """Shape ``df`` to a stored table's schema before an overwrite.

    Stored columns come first, in stored order and spelling; stored columns
    missing from ``df`` become typed NULLs; narrower types are widened to the
    stored type. With ``add_columns`` new columns are appended (schema
    merge), otherwise they are refused. A type that cannot be widened is
    refused in both modes.
    """
    if stored is None:
        return df
    incoming = {f.name.lower(): f for f in df.schema.fields}
    stored_names = {f.name.lower() for f in stored.fields}
    extra = [f.name for f in df.schema.fields if f.name.lower() not in stored_names]
    if extra and not add_columns:
        raise SchemaChangeError(f"new columns {extra} are not allowed in the stored table")
    cols = []
    for f in stored.fields:
        src = incoming.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif src.dataType == f.dataType:
            cols.append(F.col(f"`{src.name}`").alias(f.name))
        elif can_widen(src.dataType, f.dataType):
            cols.append(F.col(f"`{src.name}`").cast(f.dataType).alias(f.name))
        else:
            raise SchemaChangeError(
                f"column {f.name}: {src.dataType.simpleString()} cannot replace "
                f"stored {f.dataType.simpleString()}"
            )
    cols += [F.col(f"`{name}`") for name in extra]
    return df.select(*cols)


def _reads_path(df: DataFrame, path: str) -> bool:
    target = qualified(df.sparkSession, path) + "/"
    return any(re.sub("^file:/+", "file:/", unquote(f)).startswith(target) for f in df.inputFiles())


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                dynamic_partitions: bool = False) -> str:
    """Overwrite the table at ``path`` (snappy Parquet by default).

    ``dynamic_partitions`` replaces only the partitions present in ``df``.
    """
    w = df.write.format(fmt).mode("overwrite")
    if fmt == "parquet":
        w = w.option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
        if dynamic_partitions:
            w = w.option("partitionOverwriteMode", "dynamic")
    w.save(path)
    return path


def _replace(spark: SparkSession, df: DataFrame, path: str, fmt: str) -> str:
    """Overwrite ``path``; rows that the plan itself reads from there are kept aside until they are written."""
    if not (path_exists(spark, path) and _reads_path(df, path)):
        return write_table(df, path, fmt)
    scratch = Scratch(spark, "staging")
    staged = scratch.save(df)
    write_table(staged, path, fmt)
    scratch.drop(staged)
    return path


def parquet_sink(df: DataFrame, layer: str, schema: str | None, table: str, **kw) -> str:
    """Write a table as snappy Parquet under ``<layer>/<schema>/<table>``."""
    return write_table(df, table_path(layer, schema, table), **kw)


def overwrite_table(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace all rows but keep the stored schema (the silver rule).

    Missing columns are written as NULL, new columns and incompatible types
    are refused before anything is deleted, so a refused write leaves the
    old rows readable.
    """
    aligned = align_to_stored(df, stored_schema(spark, path, fmt), add_columns=False)
    return _replace(spark, aligned, path, fmt)


def overwrite_merge_schema(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace all rows and widen the stored schema with new columns (the gold rule).

    Old columns keep their place, new ones are appended; incompatible types
    are refused before anything is deleted.
    """
    aligned = align_to_stored(df, stored_schema(spark, path, fmt), add_columns=True)
    return _replace(spark, aligned, path, fmt)


# ---------------------------------------------------------------------------
# Catalog registration and serving views
# ---------------------------------------------------------------------------

def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, database: str) -> None:
    """Create a catalog database if it is missing, located under the checkpoint root."""
    location = f"{checkpoint_root(spark)}/starlayer-catalog/{database.lower()}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)} LOCATION '{location}'")


def register_table(spark: SparkSession, database: str, name: str, path: str, fmt: str = "parquet") -> str:
    """(Re)register one folder as an external table ``database.name``.

    The entry is re-created so it always shows the folder's current files and
    columns; dropping an external table never deletes its data.
    """
    full = f"{_q(database)}.{_q(name.lower())}"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"CREATE TABLE {full} USING {fmt} LOCATION '{path}'")
    return f"{database}.{name.lower()}"


def register_layer(spark: SparkSession, layer: str, database: str, schema: str | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Make every visible table folder of a layer queryable as ``database.<folder>``.

    Returns a manifest: database, table_name and the rows the registered
    name returns.
    """
    create_database(spark, database)
    root = table_path(layer, schema, "")
    rows = []
    for folder in list_folders(spark, root):
        name = register_table(spark, database, folder, table_path(root, None, folder), fmt)
        rows.append((database, folder.lower(), spark.table(name).count()))
    return spark.createDataFrame(rows, "database string, table_name string, n_rows bigint")


def publish_views(spark: SparkSession, layer: str, database: str, schema: str | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Create or replace one ``SELECT *`` view per table folder in a serving database.

    Each view reads its folder directly, so it needs no catalog table.
    Returns a manifest: view_name, and the rows and columns the view shows.
    """
    create_database(spark, database)
    root = table_path(layer, schema, "")
    rows = []
    for folder in list_folders(spark, root):
        path = table_path(root, None, folder)
        view = f"{_q(database)}.{_q(folder)}"
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {fmt}.`{path}`")
        shown = spark.table(f"{database}.{folder}")
        rows.append((folder, shown.count(), len(shown.columns)))
    return spark.createDataFrame(rows, "view_name string, n_rows bigint, n_columns int")


def temp_view(df: DataFrame, name: str) -> str:
    """Create or replace a session view over ``df``; drop it with ``drop_temp_view``."""
    df.createOrReplaceTempView(name)
    return name


def drop_temp_view(spark: SparkSession, name: str) -> bool:
    """Drop a session view; DataFrames already built on it keep working."""
    return spark.catalog.dropTempView(name)


def preview(df: DataFrame, n: int = 100, order_by: list | None = None) -> DataFrame:
    """Up to ``n`` rows for inspection; any rows unless ``order_by`` is given.

    With an ordering Spark plans a top-k (no full sort of the table).
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)
