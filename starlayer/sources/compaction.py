"""Merge the small files of stored tables while readers and loads go on.

Loads append Parquet files to a table's folder, or to sub-folders of it. A merge copies small files together below
``<table>/_merged/<merge>/files`` and then stores in ``<merge>/replaced`` which files it stands for. Only with that list
complete does the merge count, so a table has its old files or the merged ones, never both: a stopped merge leaves
nothing behind that anyone reads, and files that a load adds meanwhile stay in the table.

``read_table`` reads the merged files. Readers that don't know of merges see the old files, which still hold every row.
No file is deleted; ``replaced_files`` lists what storage rules may remove once all readers use ``read_table``.
Run one merge of a table at a time. The driver holds the names of a table's files, as Spark does for every read.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.sources.storage import list_folders, path_exists, qualified
from starlayer.sources.tables import table_path

SMALL_FILE = 64 * 2**20
COMPACTED_SCHEMA = "table_name string, n_rows bigint, n_files_before bigint, n_files_after bigint, n_small_files bigint"


def _merges(spark: SparkSession, path: str) -> list[str]:
    """Folders of the merges that are complete."""
    folders = [f"{path}/_merged/{name}" for name in list_folders(spark, f"{path}/_merged")]
    return [f for f in folders if path_exists(spark, f"{f}/replaced/_SUCCESS")]


def _files(spark: SparkSession, path: str, *folders: str) -> DataFrame:
    """``file`` (its place below ``path``) and ``length`` of the files in ``folders``; contents are not read."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(folders))
    return listed.select(F.substring("path", F.lit(len(qualified(spark, path)) + 2), F.length("path")).alias("file"), "length")


def _replaced(spark: SparkSession, merges: list[str]) -> DataFrame:
    return spark.read.schema("file string").parquet(*[f"{m}/replaced" for m in merges])


def table_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """The files that hold the table's rows now, by their place below ``path``, and their bytes."""
    merges = _merges(spark, path)
    files = _files(spark, path, path)
    if merges:
        files = files.union(_files(spark, path, *[f"{m}/files" for m in merges])).join(_replaced(spark, merges), "file", "left_anti")
    return sorted(tuple(r) for r in files.collect())


def replaced_files(spark: SparkSession, path: str) -> DataFrame:
    """``file``: places below ``path`` of files that ``read_table`` no longer reads."""
    merges = _merges(spark, path)
    return _replaced(spark, merges) if merges else spark.createDataFrame([], "file string")


def read_table(spark: SparkSession, path: str, files: list[tuple[str, int]] | None = None) -> DataFrame:
    """The table's rows, from ``files`` if they are known already.

    Files may differ in their columns. Names of sub-folders are not read as columns.
    """
    files = table_files(spark, path) if files is None else files
    return spark.read.option("mergeSchema", True).parquet(*[f"{path}/{name}" for name, _ in files])


def _merge(spark: SparkSession, path: str, files: list[tuple[str, int]], size: int) -> None:
    """Copy ``files`` into files of about ``size`` bytes, and let those take their place.

    Spark deals whole small files to tasks by size, and each task writes one file, so no row is shuffled.
    """
    packing = spark.newSession()  # settings of its own, so that queries running meanwhile keep theirs
    for name, value in {"maxPartitionBytes": size, "openCostInBytes": 0, "minPartitionNum": 1}.items():
        packing.conf.set(f"spark.sql.files.{name}", str(value))
    merge = f"{path}/_merged/{uuid.uuid4().hex}"
    read_table(packing, path, files).write.parquet(f"{merge}/files")
    spark.createDataFrame([(name,) for name, _ in files], "file string").coalesce(1).write.parquet(f"{merge}/replaced")


def compact_table(spark: SparkSession, path: str, small: int = SMALL_FILE) -> list[tuple[str, int]]:
    """Merge files below ``small`` bytes until at most one is left; the table's files afterwards.

    Larger files stay as they are, and a table with at most one small file is not written at all.
    """
    files = table_files(spark, path)
    while len(few := [f for f in files if f[1] < small]) > 1:
        _merge(spark, path, few, 4 * small)
        files = table_files(spark, path)
    return files


def compact_layer(spark: SparkSession, layer: str, schema: str | None = None, small: int = SMALL_FILE, at_once: int = 8) -> DataFrame:
    """Compact every table folder of a layer, ``at_once`` tables at a time; one row per table with its rows and files."""
    root = table_path(layer, schema, "")

    def compact(name: str) -> tuple:
        path = f"{root}/{name}"
        before, after = len(table_files(spark, path)), compact_table(spark, path, small)
        return name, read_table(spark, path, after).count(), before, len(after), sum(size < small for _, size in after)

    with ThreadPoolExecutor(at_once) as pool:
        return spark.createDataFrame(list(pool.map(compact, list_folders(spark, root))), COMPACTED_SCHEMA)
