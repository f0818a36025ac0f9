"""From raw documents to packed training sequences, in five stages that each write a table.

Run it with ``run(spark, folder)``, where ``folder`` holds ``documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm import jaccard_join, language_id, line_dedup, mixing, packing
from starlayer.llm.columns import hide_names
from starlayer.sources.scratch import Scratch

#: Where the likeliest language of each window has a lower mean probability, a text is in none of the languages known.
MIN_LANGUAGE_SCORE = 0.35


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in languages that the labelled ones teach, also several in one text; texts without letters go.

    All documents stay if none has a label.
    """
    network = language_id.train(docs.where("doc_id is not null"))
    if network is None:
        return docs
    docs, restore = hide_names(docs, "doc_id", "text")
    found = language_id.detect(docs, network, by_window=True)
    keep = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return restore(found.where(keep).select(*docs.columns))


def first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds."""
    docs, restore = hide_names(docs, "doc_id", "text")
    return restore(line_dedup.dedup_lines(docs).select(*docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of every group of near duplicates; rows may share an id or have none."""
    scratch = Scratch(spark, "near-duplicates")
    docs, restore = hide_names(docs, "doc_id", "text")
    rows = scratch.save(docs.withColumn("_row", F.monotonically_increasing_id()))
    parts = jaccard_join.jaccard_components(rows.select(F.col("_row").alias("doc_id"), "text"))
    linked = scratch.save(parts.where("doc_id != component_id").select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group")))
    members = linked.union(linked.select("_group", "_group").distinct()).join(rows.select("_row", "doc_id"), "_row")
    first = members.groupBy("_group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_first"))
    copies = linked.select("_row").union(linked.select("_group").distinct()).join(first.select(F.col("_first").alias("_row")), "_row", "left_anti")
    return restore(rows.join(copies, "_row", "left_anti").select(*docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixing.take_mixture(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", first_lines),
    ("near_duplicates", one_of_each_group),
    ("source_mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    scratch, docs = Scratch(spark, "pipeline"), spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder))
    return docs
