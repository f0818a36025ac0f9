"""Mix sources to target weights: how often each document is taken, so that sources meet their targets.

Every document of a source should be taken ``target / source size`` times. The whole part of that
is certain; the fractions are settled by pivotal rounding. Two documents of one source are paired,
and words are moved from one to the other, in a random direction that favours neither, until one of
the two is taken wholly or not at all; the other goes on to the next pair. That keeps the words of
the source exactly. Pairing runs over small groups, and what is left of each group meets in a tree
of further groups, so no task sees a whole source. At the root, one document per source is left
with a fraction, and is taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.llm.columns import hide_names
from starlayer.sources.scratch import Scratch

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
GROUP = 32
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` for the rows ``source, size``.

    Sources in code point order, null last, take ``weights`` in turn and share the total of all
    sizes. No target exceeds ``max_repeats`` times its source's size; the excess is shared by weight
    among the rest. That fills a common level of target per weight: the sources that reach their
    cap first are the ones with the least cap per weight. One row per source is held in one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    capped = totals.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn("_cap", cap)
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("source_size").over(Window.partitionBy()) - before
    level = left / F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = capped.withColumn("_level", level).withColumn("_full", F.col("_cap") <= F.col("_level") * F.col("_weight"))
    rest = F.min(F.when(~F.col("_full"), F.struct(F.col("_cap") / F.col("_weight"), F.col("_level")))).over(Window.partitionBy())
    target = F.when(F.col("_full"), F.col("_cap")).otherwise(rest["_level"] * F.col("_weight"))
    return levels.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def _settle(acc: Column, new: Column) -> Column:
    """One pairing: the open document of ``acc`` with ``new``; the settled one joins ``acc.done``."""
    old = acc["open"]
    give = F.least(old["size"] * old["part"], new["size"] * (1 - new["part"]))  # words that can move to new
    take = F.least(new["size"] * new["part"], old["size"] * (1 - old["part"]))
    forward = new["draw"] * (give + take) < take
    moved = F.when(forward, give).otherwise(-take)

    def after(doc: Column, words: Column) -> Column:
        return F.struct(doc["draw"].alias("draw"), doc["row"].alias("row"), doc["size"].alias("size"),
                        F.least(F.lit(1.0), F.greatest(F.lit(0.0), doc["part"] + words / doc["size"])).alias("part"))

    pair = F.array(after(old, -moved), after(new, moved))
    # Whichever limit was met names the settled document; its fraction is rounded off exactly.
    old_settled = F.when(forward, old["size"] * old["part"] <= new["size"] * (1 - new["part"])).otherwise(
        old["size"] * (1 - old["part"]) <= new["size"] * new["part"])
    settled = F.get(pair, F.when(old_settled, 0).otherwise(1))
    return F.struct(F.get(pair, F.when(old_settled, 1).otherwise(0)).alias("open"),
                    F.concat(acc["done"], F.array(F.struct(settled["row"].alias("row"), F.round(settled["part"]).alias("part")))
                             ).alias("done"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = SEED) -> DataFrame:
    """``doc_id, body, size, source, source_size, target, copies, taken`` for every row.

    ``size`` counts the words of the text (0 for null), ``body`` is a hash of the text, ``copies``
    the whole copies taken and ``taken`` the words taken, which exceeds ``copies * size`` only for
    the one document per source that is taken in part. Documents without words are taken 0 times.
    Repeated rows are separate documents. Draws depend on ``doc_id`` and ``seed`` alone, so a rerun
    gives the same mix. An empty table gives no rows; extra columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sizes = scratch.save(docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("body"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row")))
    targets = scratch.save(source_targets(sizes, weights, max_repeats).withColumn(
        "_times", F.coalesce(F.col("target") / F.expr("nullif(source_size, 0)"), F.lit(0.0))))
    same = sizes["source"].eqNullSafe(targets["source"])
    all_docs = sizes.join(targets, same).drop(targets["source"])
    part = F.col("_times") - F.floor("_times")
    counts = sizes.where("size > 0").groupBy("source").count()
    groups = F.greatest(F.lit(1), F.ceil(F.col("count") / GROUP))
    draw = F.xxhash64("doc_id", "body", F.lit(seed))
    level = sizes.where("size > 0").join(
        targets.join(counts, targets["source"].eqNullSafe(counts["source"])).select(
            targets["source"].alias("_source"), "_times", groups.alias("_groups")), sizes["source"].eqNullSafe(F.col("_source"))
    ).select("source", F.pmod(draw, F.col("_groups")).alias("group"), F.struct(
        (F.pmod(F.xxhash64(draw), F.lit(1 << 30)) / F.lit(float(1 << 30))).alias("draw"), "row",
        F.col("size").cast("double").alias("size"), part.alias("part")).alias("doc"))
    most = targets.join(counts, targets["source"].eqNullSafe(counts["source"])).agg(F.max(groups)).first()[0]
    done = []
    start = "cast(array() as array<struct<row:bigint,part:double>>)"
    while most:
        docs_of = F.sort_array(F.collect_list("doc"))
        folded = F.aggregate(F.slice(F.col("docs"), 2, 1 << 30), F.struct(F.get("docs", F.lit(0)).alias("open"), F.expr(start).alias("done")), _settle)
        grouped = scratch.save(level.groupBy("source", "group").agg(docs_of.alias("docs")).select(
            "source", "group", folded.alias("now")))
        done.append(grouped.select(F.explode("now.done").alias("d")).select("d.row", "d.part"))
        if most == 1:
            done.append(grouped.select("now.open.row", "now.open.part"))
        most = 0 if most == 1 else -(-most // GROUP)
        level = grouped.select("source", F.floor(F.col("group") / GROUP).alias("group"), F.col("now.open").alias("doc"))
    settled = done[0] if done else sizes.select("row", F.lit(0.0).alias("part")).limit(0)
    for more in done[1:]:
        settled = settled.union(more)
    times = F.when(F.col("size") > 0, F.floor("_times") + F.coalesce("part", F.lit(0.0))).otherwise(0.0)
    return all_docs.join(settled, "row", "left").select(
        "doc_id", "body", "size", "source", "source_size", "target", F.floor(times).alias("copies"),
        F.round(F.col("size") * times).cast("long").alias("taken"))


def take_mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, with the same columns.

    Documents are taken whole: for the one per source that the mix takes in part, a draw with that part
    as its chance decides on one more copy. So a source may miss its target by less than one document.
    Rows equal in ``doc_id`` and ``text`` are taken equally often.
    """
    docs, restore = hide_names(docs, "doc_id", "text", "source")
    draw = F.pmod(F.xxhash64("doc_id", "body", F.lit("last")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    more = draw * F.col("size") < F.col("taken") - F.col("copies") * F.col("size")
    plan = mix_sources(docs, weights, max_repeats).groupBy(F.col("doc_id").alias("_id"), F.col("body").alias("_body")).agg(
        F.max(F.col("copies") + more.cast("int")).alias("_copies"))
    taken = docs.join(plan, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_body")))
    return restore(taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
