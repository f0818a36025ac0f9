"""Surrogate keys that stay unique and repeatable at any scale.

A global ``row_number()`` would pull every row through one task. Instead the
dense key is built from a digest of the member's columns:

1. digest each row (md5 over ``<length>:<text>`` parts, ``-`` for NULL, so
   ``("ab","c")`` and ``("a","bc")`` differ);
2. bucket rows on a hex prefix of the digest (uniform by construction);
3. count rows per bucket - a table of at most ``16**prefix`` rows - and turn
   the counts into offsets with a running sum;
4. number rows inside each bucket by digest and add the bucket's offset.

Only the bucket counts meet in one place; the numbering is a window
partitioned by bucket. Keys are 0-based, dense, and do not depend on how
the input is partitioned. Members must be distinct for the keys to be
fully repeatable; copies of one row get consecutive keys in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_digest(columns: list[str]) -> Column:
    """md5 of the length-prefixed text of ``columns``; NULL and '' differ."""
    parts = []
    for c in columns:
        text = F.col(f"`{c}`").cast("string")
        parts.append(F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.md5(F.concat_ws("|", *parts))


def surrogate_key(df: DataFrame, name: str, by: list[str] | None = None, prefix_digits: int = 3,
                  strategy: str = "dense") -> DataFrame:
    """Add a unique 64-bit key column ``name`` as the first column.

    ``strategy="dense"`` gives repeatable 0-based keys ordered by the digest
    of ``by`` (all columns by default). ``strategy="monotonic"`` gives
    unique but partition-dependent keys with no shuffle at all; store such
    a table before any other table reads its keys.
    """
    if strategy == "monotonic":
        return df.select(F.monotonically_increasing_id().alias(name), *[F.col(f"`{c}`") for c in df.columns])
    if strategy != "dense":
        raise ValueError(f"unknown key strategy {strategy!r}")
    by = list(by or df.columns)
    digested = df.withColumn("_digest", row_digest(by)).withColumn(
        "_bucket", F.conv(F.substring("_digest", 1, prefix_digits), 16, 10).cast("int"))
    counts = digested.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most 16**prefix_digits rows: a bounded table, safe to order in one task.
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_offset"),
    )
    within = Window.partitionBy("_bucket").orderBy("_digest", *[F.col(f"`{c}`").asc_nulls_first() for c in by])
    keyed = digested.join(F.broadcast(offsets), "_bucket").withColumn(
        name, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
    return keyed.select(name, *[F.col(f"`{c}`") for c in df.columns])
