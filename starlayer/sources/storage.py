"""Where jobs keep their intermediate and output tables.

Jobs that write (layers, checkpoints, stream state) place their folders under
the shared directory the cluster names in ``spark.checkpoint.dir``. Only a
local-mode session with no such setting gets a private temporary folder,
which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.errors import AnalysisException


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session.

    Reads ``spark.checkpoint.dir`` (or a directory set on the context). If
    neither is set, a local-mode session gets a fresh temporary folder; a
    cluster session raises, because a machine-local folder is not visible to
    executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    root = tempfile.mkdtemp(prefix="starlayer-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a directory, and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/starlayer/{purpose}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of ``path`` (hidden ``_``/``.`` entries skipped).

    Uses Hadoop's FileSystem so any URI Spark can read works; only folder
    names come back to the driver.
    """
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path`` (any URI Spark can read)."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def qualified(spark: SparkSession, path: str) -> str:
    """The full URI of a path, with its scheme and root, written the one way Hadoop writes it."""
    fs, hpath = _hadoop_path(spark, path)
    return fs.makeQualified(hpath).toString().rstrip("/")


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet"):
    """Schema of the table stored at ``path``, or None if nothing is stored there."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return None
