"""Copy a source schema to bronze in ranges, with several readers per table, and finish an interrupted copy.

Ranges are cut from a histogram of the first column that the source counts: buckets with too many rows are counted again
in finer steps, down to a single value, and neighbouring buckets are put together until they hold about a seventh of the table.
The cuts are stored before the first row is read. Each range is a job that writes a folder of its own, and Spark marks a
folder as complete at the end of its job, so a rerun reads only the ranges without that mark.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.plans.sales_source import SCHEMA, folder_source
from starlayer.sources.source_db import discover_base_tables
from starlayer.sources.storage import new_work_dir, path_exists
from starlayer.sources.tables import table_path

BUCKETS = 512
MAX_SHARE = 0.15  # of a table's rows in one range; two neighbours hold more, so there are at most 14 ranges
READERS = 8
RANGE_SCHEMA = "number int, low bigint, high bigint"
COPY_SCHEMA = "source_name string, split_column string, least bigint, greatest bigint, n_rows bigint, n_ranges int, largest_range bigint"


def histogram(source, table: str, column: str, least: int, greatest: int, max_rows: float) -> list[tuple[int, int, int]]:
    """``low, high, rows`` of buckets in order, with both ends included; more than ``max_rows`` only for a single value."""
    width = (greatest - least) // BUCKETS + 1
    out = []
    for low, rows in source.bucket_counts(table, column, least, greatest, width):
        high = min(low + width - 1, greatest)
        out += histogram(source, table, column, low, high, max_rows) if rows > max_rows and high > low else [(low, high, rows)]
    return out


def cut_ranges(buckets: list[tuple[int, int, int]], max_rows: float) -> list[tuple[int, int]]:
    """``low, high`` of ranges of at most ``max_rows`` rows, unless a bucket alone has more."""
    ranges: list[list[int]] = []
    for low, high, rows in buckets:
        if ranges and ranges[-1][2] + rows <= max_rows:
            ranges[-1][1:] = high, ranges[-1][2] + rows
        else:
            ranges.append([low, high, rows])
    return [(low, high) for low, high, _ in ranges]


def plan_ranges(spark: SparkSession, source, table: str, path: str) -> list[tuple[int, int | None, int | None]]:
    """The stored ranges of a table's copy, cut and stored at ``path`` if there are none yet.

    Rows without a value are a range of their own, with neither end.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        column = source.first_column(table)
        least, greatest, rows, filled = source.extremes(table, column)
        cuts: list[tuple[int | None, int | None]] = []
        if filled:
            cuts += cut_ranges(histogram(source, table, column, least, greatest, rows * MAX_SHARE / 2), rows * MAX_SHARE)
        if rows > filled:
            cuts.append((None, None))
        spark.createDataFrame([(i, *cut) for i, cut in enumerate(cuts)], RANGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    return sorted(tuple(r) for r in spark.read.schema(RANGE_SCHEMA).parquet(path).collect())


def read_copy(spark: SparkSession, source, layer: str, schema: str, table: str) -> DataFrame:
    """The rows of a copied table, as the source has them."""
    path = table_path(layer, schema, table)
    stored = [f"{path}/range={i}" for i, *_ in plan_ranges(spark, source, table, f"{layer}/_ranges/{schema}/{table}")]
    return spark.read.parquet(*stored) if stored else source.table(table).limit(0)


def copy_table(spark: SparkSession, source, layer: str, schema: str, table: str, readers: int = READERS) -> list[int]:
    """Copy the ranges of a table that are not complete yet; their numbers."""
    column = source.first_column(table)
    ranges = plan_ranges(spark, source, table, f"{layer}/_ranges/{schema}/{table}")
    path = table_path(layer, schema, table)
    todo = [r for r in ranges if not path_exists(spark, f"{path}/range={r[0]}/_SUCCESS")]

    def copy(number: int, low: int | None, high: int | None) -> int:
        source.range(table, column, low, high).write.mode("overwrite").parquet(f"{path}/range={number}")
        return number

    with ThreadPoolExecutor(readers) as pool:
        return list(pool.map(lambda r: copy(*r), todo))


def copy_schema(spark: SparkSession, source, schema: str, layer: str, readers: int = READERS) -> DataFrame:
    """Copy every base table of ``schema`` to ``<layer>/<schema>/<table>``; one row per table on its ranges.

    Run again with the same ``layer`` after a stop, it goes on where it stopped.
    """
    rows = []
    for name in sorted(r["TableName"] for r in discover_base_tables(source.catalog_table(), schema).collect()):
        copy_table(spark, source, layer, schema, name, readers)
        column = source.first_column(name)
        ranges = []
        if plan_ranges(spark, source, name, f"{layer}/_ranges/{schema}/{name}"):
            stored = spark.read.parquet(table_path(layer, schema, name))
            ranges = stored.groupBy("range").agg(F.min(column), F.max(column), F.count("*")).collect()
        least, greatest = ([r[i] for r in ranges if r[i] is not None] for i in (1, 2))
        rows.append((f"{schema}.{name}", column, min(least, default=None), max(greatest, default=None), sum(r[3] for r in ranges), len(ranges),
                     max((r[3] for r in ranges), default=0)))
    return spark.createDataFrame(rows, COPY_SCHEMA)


def copy_schema_in_ranges(spark: SparkSession, source_dir: str, schema: str = SCHEMA) -> DataFrame:
    """Copy all base tables of the extracts to a new bronze layer in ranges; one row per table."""
    return copy_schema(spark, folder_source(spark, source_dir), schema, new_work_dir(spark, "bronze-ranges"))
