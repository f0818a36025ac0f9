"""Flattening a parent-child hierarchy level by level.

Roots are nodes whose parent is NULL or unknown. Each round attaches the
children of the previous level with one join, so the number of jobs equals
the depth of the tree, and every round's output is an ordinary DataFrame.
Nodes never reached from a root sit on (or below) a cycle, which is an error.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.sources.storage import ensure_checkpoint_dir


class CycleError(ValueError):
    """The hierarchy has a cycle, so some nodes have no root."""


def tree_paths(nodes: DataFrame, id_col: str, parent_col: str, name_col: str, separator: str = " > ",
               checkpoint_every: int = 20) -> DataFrame:
    """Every node with ``root_id``, ``depth`` (0 for roots) and ``path`` of names from the root."""
    spark = nodes.sparkSession
    base = nodes.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_parent"),
                        F.col(name_col).alias("_name"))
    ids = base.select(F.col("_id").alias("_known"))
    roots = base.join(ids, F.col("_parent") == F.col("_known"), "left_anti")
    level = roots.select("_id", F.col("_id").alias("root_id"), F.lit(0).alias("depth"),
                         F.col("_name").alias("path"))
    levels = [level]
    for depth in count(1):  # nodes on a cycle are never reached, so the levels end
        children = base.join(
            level.select(F.col("_id").alias("_pid"), "root_id", F.col("path").alias("_ppath")),
            F.col("_parent") == F.col("_pid"), "inner",
        ).select("_id", "root_id", F.lit(depth).alias("depth"),
                 F.concat(F.col("_ppath"), F.lit(separator), F.col("_name")).alias("path"))
        if depth % checkpoint_every == 0:
            ensure_checkpoint_dir(spark)
            children = children.checkpoint()
        if children.limit(1).count() == 0:
            break
        levels.append(children)
        level = children
    placed = reduce(DataFrame.unionByName, levels)
    missing = base.join(placed.select(F.col("_id").alias("_placed")), F.col("_id") == F.col("_placed"),
                        "left_anti").limit(1).count()
    if missing:
        raise CycleError("hierarchy has a cycle: some nodes never reach a root")
    return placed.select(F.col("_id").alias(id_col), "root_id", F.col("depth").cast("int").alias("depth"), "path")
