"""Incremental loads: watermark extracts and merging changes into a current-state table.

Without a transactional table format, a merge rewrites only what it touches:
the current-state table is stored in blocks of neighbouring ids, and a batch
of changes rewrites just the blocks its ids fall into (dynamic partition
overwrite). Changes gather among recent ids, so most blocks stay untouched. Every step is idempotent - applying the same batch
again, or rerunning after a stop, yields the same stored table - and a
watermark is stored only after the data it covers is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.columns import ntz_literal
from starlayer.operators.latest import latest_per_key
from starlayer.plans.sales_source import read
from starlayer.sources.scratch import Scratch
from starlayer.sources.storage import new_work_dir, path_exists
from starlayer.sources.tables import write_table

DEFAULT_WATERMARK = "2025-01-01 00:00:00"

# Tables extracted incrementally by their change time.
INCREMENTAL_TABLES = ["address", "customer_account", "customer_address", "order_header", "order_detail"]

WATERMARK_SCHEMA = "table_name string, watermark timestamp_ntz"


def _ts(value) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def stored_watermarks(spark: SparkSession, state_path: str) -> dict[str, dt.datetime]:
    """Per-table watermarks recorded by earlier runs (empty if none)."""
    if not path_exists(spark, state_path):
        return {}
    stored = spark.read.schema(WATERMARK_SCHEMA).parquet(state_path)
    return {r["table_name"]: r["watermark"] for r in stored.groupBy("table_name").agg(
        F.max("watermark").alias("watermark")).collect()}


def record_watermark(spark: SparkSession, state_path: str, table: str, watermark: dt.datetime) -> None:
    """Store one table's watermark in a file of its own; the greatest one counts, so a stop loses none."""
    spark.createDataFrame([(table, watermark)], WATERMARK_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{state_path}/table={table}")


def extract_since(df: DataFrame, since: dt.datetime, column: str = "ModifiedDate") -> DataFrame:
    """Rows changed after ``since``."""
    return df.where(F.col(column) > ntz_literal(since))


def incremental_extract(spark: SparkSession, tables: dict[str, DataFrame], bronze_root: str, state_path: str,
                        default_watermark=DEFAULT_WATERMARK, column: str = "ModifiedDate") -> DataFrame:
    """Append rows changed since each table's watermark to bronze, then advance it.

    Each extract lands in a folder named after its starting watermark
    (``<bronze>/<table>/since=<w0>``), overwritten on a rerun, so a stop
    between the write and the watermark update never duplicates rows. The
    watermark is the greatest change time among the written rows, read
    back from storage. Returns table_name, n_extracted, new_watermark.
    """
    known = stored_watermarks(spark, state_path)
    rows = []
    for name in sorted(tables):
        w0 = known.get(name, _ts(default_watermark))
        target = f"{bronze_root}/{name}/since={w0:%Y%m%dT%H%M%S%f}"
        write_table(extract_since(tables[name], w0, column), target)
        stats = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("n"), F.max(column).alias("w")).first()
        w1 = stats["w"] or w0
        record_watermark(spark, state_path, name, w1)
        rows.append((name, stats["n"], w1))
    return spark.createDataFrame(rows, "table_name string, n_extracted bigint, new_watermark timestamp_ntz")


def incremental_extract_watermark(spark: SparkSession, source_dir: str,
                                  default_watermark=DEFAULT_WATERMARK) -> DataFrame:
    """One incremental extract of the five changing sales tables into a new bronze folder."""
    root = new_work_dir(spark, "incremental")
    tables = {name: read(spark, source_dir, name) for name in INCREMENTAL_TABLES}
    return incremental_extract(spark, tables, f"{root}/bronze", f"{root}/watermarks", default_watermark)


# ---------------------------------------------------------------------------
# Current-state table merged by blocks of ids
# ---------------------------------------------------------------------------

BLOCK_IDS = 1_000_000  # ids in a block; one task writes a block


def _in_blocks(df: DataFrame, key: str, ids: int) -> DataFrame:
    """``df`` with its ``block``; rows without an id are in block -1."""
    return df.withColumn("block", F.coalesce(F.floor(F.col(key) / ids), F.lit(-1)).cast("bigint"))


def store_current(df: DataFrame, path: str, key: str, order_by: list[str], block_ids: int = BLOCK_IDS) -> str:
    """Store the latest row per key, an integer id, in blocks of ``block_ids`` neighbouring ids."""
    blocks = _in_blocks(latest_per_key(df, key, order_by), key, block_ids)
    return write_table(blocks.repartition("block"), path, partition_by=["block"])


def merge_into_current(spark: SparkSession, path: str, batch: DataFrame, key: str, order_by: list[str],
                       block_ids: int = BLOCK_IDS) -> int:
    """Merge a batch of changes into a stored current-state table; returns blocks rewritten.

    A batch row replaces the stored row of its key when it sorts later on
    ``order_by``; new keys are inserted; nothing is deleted. Only the
    blocks the batch touches are read and rewritten (staged through the
    checkpoint folder first, because the merge reads what it overwrites).
    Applying the same batch twice gives the same table. ``block_ids`` must be
    the one that the table was stored with.
    """
    changes = _in_blocks(batch, key, block_ids)
    touched = sorted(r["block"] for r in changes.select("block").distinct().collect())
    if not touched:
        return 0
    stored = spark.read.parquet(path).where(F.col("block").isin(touched))
    columns = [c for c in stored.columns if c != "block"]
    merged = latest_per_key(stored.select(*columns).unionByName(changes.select(*columns)), key, order_by)
    scratch = Scratch(spark, "merge")
    staged = scratch.save(_in_blocks(merged, key, block_ids))
    write_table(staged.repartition("block"), path, partition_by=["block"], dynamic_partitions=True)
    scratch.drop(staged)
    return len(touched)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The stored current-state table without its block column."""
    return spark.read.parquet(path).drop("block")


# Reference SQL for one extract from the default watermark (DuckDB, tables under their file names).
INCREMENTAL_EXTRACT_WATERMARK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) FILTER (WHERE ModifiedDate > TIMESTAMP '{DEFAULT_WATERMARK}')
           AS n_extracted,
       coalesce(max(ModifiedDate) FILTER (WHERE ModifiedDate > TIMESTAMP '{DEFAULT_WATERMARK}'),
                TIMESTAMP '{DEFAULT_WATERMARK}') AS new_watermark
FROM {name}"""
    for name in INCREMENTAL_TABLES
)
