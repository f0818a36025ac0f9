"""Tables that an operator writes for itself between two of its steps.

They live under the shared checkpoint folder, so a lost executor re-reads a
finished step instead of recomputing everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlayer.sources.storage import new_work_dir

_FREE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Rows with large binary values fill a batch for Python by its bytes. Every running task holds copies of a batch on both sides.
BATCH_BYTES = 8 << 20


class Scratch:
    """Writes step results as Parquet and removes the ones that are no longer read."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.root, self.n, self.made = spark, new_work_dir(spark, purpose), 0, {}

    def save(self, df: DataFrame, partition_by: tuple[str, ...] = (), free_shuffles: bool = False) -> DataFrame:
        """Write ``df`` to a fresh folder and return it read back.

        ``free_shuffles`` removes the write's shuffle files at its end instead of when the driver collects its garbage.
        """
        self.n += 1
        path = f"{self.root}/{self.n}"
        before = {_FREE: self.spark.conf.get(_FREE, "false"), _BATCH: self.spark.conf.get(_BATCH)}
        self.spark.conf.set(_FREE, str(free_shuffles or before[_FREE] == "true").lower())
        self.spark.conf.set(_BATCH, str(BATCH_BYTES))
        try:
            df.write.partitionBy(*partition_by).parquet(path)
        finally:
            for name, value in before.items():
                self.spark.conf.set(name, value)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.made[id(out)] = (path, out)
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Remove saved tables; only folders that this object wrote are touched."""
        for table in tables:
            path, _ = self.made.pop(id(table))
            hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            fs.delete(hadoop_path, True)
