"""Connected components as iterative Spark jobs.

Every node names a smaller node of its component, or itself if it is the root
of a tree. In each round, a root with links takes the smallest node it is
linked with, if that is smaller; each node then names what the node it named
does, and each link moves on to the nodes that its ends name. Links within one
tree are done and leave the job. Only roots change trees, so no connection is
lost, and every component ends as one tree below its smallest member.

Each step is written to the shared checkpoint folder: lineage stays short, and
a lost executor repeats one step instead of the whole job. Names are looked up
in a broadcast copy while a count proves them few, by shuffled joins beyond that:
every round would send another copy through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.operators.joins import fits
from starlayer.sources.scratch import Scratch


def _names(named: DataFrame) -> DataFrame:
    """``named`` for a join, broadcast only if it has few rows, whatever Spark makes of its size on disk."""
    return F.broadcast(named) if fits(named) else named.hint("merge")


def link_components(links: DataFrame) -> DataFrame:
    """``id``, ``component`` (smallest reachable id) of every node named in ``links``.

    The first two columns of ``links`` are the ends of a link, of one type; links with a NULL end are ignored.
    """
    scratch = Scratch(links.sparkSession, "components")
    a, b = (F.col(c) for c in links.columns[:2])
    ends = scratch.save(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where(
        a.isNotNull() & b.isNotNull()).distinct())
    named = scratch.save(ends.select(F.explode(F.array("a", "b")).alias("id"), F.col("a").alias("label")).groupBy("id").agg(
        F.min("label").alias("label")))
    while True:
        known = _names(named)
        labels = scratch.save(named.join(known.toDF("label", "next"), "label").select(
            "id", F.col("next").alias("label"), (F.col("label") != F.col("next")).alias("moved")))
        known = _names(labels.select("id", "label"))
        moved = ends.join(known.toDF("a", "la"), "a").join(known.toDF("b", "lb"), "b").where("la != lb")
        open_links = scratch.save(moved.select(F.least("la", "lb").alias("a"), F.greatest("la", "lb").alias("b")).distinct())
        scratch.drop(ends, named)
        if open_links.isEmpty() and labels.where("moved").isEmpty():
            return labels.select("id", F.col("label").alias("component"))
        ends = open_links
        offers = ends.select(F.col("b").alias("id"), F.lit(None).alias("label"), F.col("a").alias("offer"))
        both = labels.select("id", "label", F.lit(None).alias("offer")).union(offers).groupBy("id").agg(
            F.max("label").alias("label"), F.min("offer").alias("offer"))
        named = scratch.save(both.select("id", F.when(F.col("id") == F.col("label"), F.least("label", "offer")).otherwise(
            F.col("label")).alias("label")))


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Component label (smallest member id) of every node, where nodes that share a key value are linked.

    ``nodes``: one column ``id``; ``memberships``: columns ``id`` and ``key`` (a node may hold several
    keys; NULL keys link nothing). Returns ``id``, ``component``. Each node is linked with the smallest
    node of each of its keys instead of with every other holder, so a popular key adds no pairs.
    """
    held = memberships.where(F.col("key").isNotNull()).select("id", "key").distinct()
    firsts = held.groupBy("key").agg(F.min("id").alias("first"))
    parts = link_components(held.join(firsts, "key").select("id", "first"))
    return nodes.select("id").distinct().join(parts, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))


def component_sizes(components: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes in each node's component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component")
