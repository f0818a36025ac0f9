"""Remove lines that an earlier document already holds, batch after batch.

The keys of all lines seen so far are kept in levelled sorted runs: each batch of documents joins
its keys with the runs, keeps the lines that are new, and adds its new keys as one more run. When a
level holds ``FANOUT`` runs they are merged into one run of the next level, so there are only ever
a few runs to read. Keys are 128-bit hashes; texts are only read to find and to drop lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.columns import hide_names
from starlayer.sources.scratch import Scratch

BLANKS = " \t\n\x0b\x0c\r"
MIN_KEY = 10
BATCHES = 4
FANOUT = 3
_HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without outer blanks, A to Z in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.btrim(line, F.lit(BLANKS)), capitals, capitals.lower())


class LineRuns:
    """Sorted runs of ``(h1, h2, first)``: each line key with the least document that holds it."""

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.scratch, self.fanout, self.levels = Scratch(spark, "line-runs"), fanout, [[]]

    def _write(self, run: DataFrame) -> DataFrame:
        return self.scratch.save(run.repartitionByRange(*_HASH).sortWithinPartitions(*_HASH))

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                merged = self._write(reduce(DataFrame.union, runs))
                self.scratch.drop(*runs)
                self.levels[level] = []
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(merged)

    def repeats(self, batch: DataFrame) -> DataFrame:
        """The rows of ``batch`` (``doc_id, h1, h2, ...``) whose line an earlier document holds; adds its new keys.

        Documents must come in ascending order of ``doc_id`` over the batches; within one, any order does.
        """
        own = batch.groupBy(*_HASH).agg(F.min("doc_id").alias("own_first"))
        runs = [run for level in self.levels for run in level]
        if runs:
            own = own.join(reduce(DataFrame.union, runs), _HASH, "left")
        else:
            own = own.withColumn("first", F.lit(None).cast("long"))
        firsts = self.scratch.save(own)
        new = firsts.where(F.col("first").isNull() & F.col("own_first").isNotNull())
        self.levels[0].append(self._write(new.select(*_HASH, F.col("own_first").alias("first"))))
        known = firsts.select(*_HASH, F.coalesce("first", "own_first").alias("first"))
        found = self.scratch.save(
            batch.join(known, _HASH).where(~F.col("doc_id").eqNullSafe(F.col("first"))).drop("first"))
        self.scratch.drop(firsts)
        self._compact()
        return found


def dedup_lines(docs: DataFrame, batches: int = BATCHES, min_key: int = MIN_KEY) -> DataFrame:
    """``docs`` with repeated lines dropped from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A line whose key has at least ``min_key`` characters stays only in the document of the least
    ``doc_id`` that holds it, there with all its repeats. Rows with one ``doc_id`` count as one
    document; a null ``doc_id`` comes after all others. A null or empty text is one empty line and
    comes back empty. Other columns pass through, whatever their names; an empty table gives no rows.
    """
    docs, restore = hide_names(docs, "doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = (docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("body"),
                         F.posexplode(F.split(text, "\n")).alias("at", "line"))
             .withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= min_key)
             .select("doc_id", "body", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")))
    bounds = docs.agg(F.percentile_approx(F.col("doc_id").cast("long"), [i / batches for i in range(1, batches)])).first()[0]
    number = reduce(lambda n, b: n + (F.coalesce("doc_id", F.lit(2**63 - 1)) > b).cast("int"), bounds or [], F.lit(0))
    runs = LineRuns(docs.sparkSession)
    keys = runs.scratch.save(lines.withColumn("batch", number), ("batch",))
    repeats = reduce(DataFrame.union, [runs.repeats(keys.where(F.col("batch") == i).drop("batch"))
                                       for i in range(len(bounds or []) + 1)])
    runs.scratch.drop(keys)

    dropped = repeats.groupBy(F.col("doc_id").alias("_id"), F.col("body").alias("_body")).agg(F.collect_set("at").alias("_drop"))
    found = docs.join(dropped, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_body")), "left")
    all_lines = F.split(text, "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("_drop"))
    kept = F.when(F.col("_drop").isNull(), text).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get(all_lines, i)), "\n"))
    return restore(found.select(*[kept.alias("text") if c == "text" else F.col(c) for c in docs.columns],
                                F.size(all_lines).cast("long").alias("n_lines"),
                                F.coalesce(F.size("_drop"), F.lit(0)).cast("long").alias("n_dropped")))


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's line count, dropped lines and the SHA-256 of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
