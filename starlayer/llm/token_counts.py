"""Exact token totals of a corpus for every context limit, from a histogram of document lengths.

Documents are counted by encoded length where they are read, so only (length, count) pairs are
shuffled. Suffix sums over the histogram then answer how many documents exceed a limit, how many
tokens remain if each document is cut there, and any quantile of the lengths.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.llm.tokens import tokenizer_file, word_encoder
from starlayer.sources.scratch import Scratch

BLOCK = 4096


def length_histogram(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``tokens``, ``documents``: how many texts have each encoded length.

    Null and empty texts have length 0; every row counts, repeated ones too. An empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths = word_encoder(tokenizer_file(tokenizer_path)), Counter()
        for batch in batches:
            lengths.update(len(encoder.encode(text.as_py())) // 4 for text in batch.column(0))
        encoder.forget()
        yield pa.RecordBatch.from_arrays([pa.array(list(lengths), pa.int64()),
                                          pa.array(list(lengths.values()), pa.int64())], names=["tokens", "documents"])

    found = docs.select("text").mapInArrow(count, "tokens long, documents long")
    return found.groupBy("tokens").agg(F.sum("documents").alias("documents"))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """For each length that occurs, taken as a context limit:

    ``longer_documents`` (over the limit), ``tokens_within`` (in documents up to the limit),
    ``truncated_tokens`` (all tokens left if every document is cut at the limit), each exact, and
    ``share_within`` (of the documents, those up to the limit), from which quantiles can be read.
    Sums run inside blocks of lengths and over the few block totals, so no task holds all lengths.
    """
    rows = histogram.withColumn("_block", F.floor(F.col("tokens") / BLOCK))
    own = F.col("tokens") * F.col("documents")
    blocks = rows.groupBy("_block").agg(F.sum("documents").alias("_d"), F.sum(own).alias("_t"))
    over_blocks = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    later = blocks.select("_block", F.coalesce(F.sum("_d").over(over_blocks), F.lit(0)).alias("_later_d"),
                          F.coalesce(F.sum("_t").over(over_blocks), F.lit(0)).alias("_later_t"),
                          F.sum("_t").over(Window.partitionBy()).alias("_all"), F.sum("_d").over(Window.partitionBy()).alias("_all_d"))
    inside = Window.partitionBy("_block").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("_later_d") + F.coalesce(F.sum("documents").over(inside), F.lit(0))
    longer_tokens = F.col("_later_t") + F.coalesce(F.sum(own).over(inside), F.lit(0))
    return rows.join(later, "_block").select(
        "tokens", "documents", longer.alias("longer_documents"), (F.col("_all") - longer_tokens).alias("tokens_within"),
        (F.col("_all") - longer_tokens + F.col("tokens") * longer).alias("truncated_tokens"),
        ((F.col("_all_d") - longer) / F.col("_all_d")).alias("share_within"))


def length_quantile(totals: DataFrame, share: float) -> int | None:
    """The least length that at least ``share`` of the documents don't exceed; None without documents."""
    counted = totals.agg(F.sum("documents")).first()[0]
    if not counted:
        return None
    reached = F.lit(counted) - F.col("longer_documents") >= F.lit(share * counted)
    return totals.where(reached).agg(F.min("tokens")).first()[0]


def document_length_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The length histogram of all documents with its totals for every context limit."""
    histogram = length_histogram(spark.read.parquet(f"{folder}/documents.parquet"))
    return totals_by_limit(Scratch(spark, "lengths").save(histogram))  # written, so that no text is encoded twice
