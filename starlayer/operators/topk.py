"""Top-k per group with ties kept, without sorting a whole group in one task.

A window ``rank()`` partitioned only by the group key sorts every row of a
group in one task; a group holding a large share of the rows would stall the
job. Here each group is first split into ``salt_buckets`` sub-groups by a hash
of ``tiebreak`` columns, the local top-k (ties kept) of each sub-group is
taken, and the final rank is computed over the surviving candidates only.
This is exact: a row with global rank <= k has fewer than k rows strictly
ahead of it, hence fewer than k strictly ahead within its sub-group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rnk",
                    salt_cols: list[str] | None = None, salt_buckets: int = 64, dense: bool = False) -> DataFrame:
    """Rows whose rank within ``group_cols`` by ``order`` is at most ``k`` (ties share a rank).

    ``dense=True`` uses ``dense_rank`` (no gaps); otherwise ``rank``.
    ``salt_cols`` (default: all non-group columns) spread a group over
    ``salt_buckets`` sub-groups for the first, local pass.
    """
    rank_fn = F.dense_rank if dense else F.rank
    salt_cols = salt_cols or [c for c in df.columns if c not in group_cols]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_buckets)))
    local = salted.withColumn("_local", rank_fn().over(Window.partitionBy(*group_cols, "_salt").orderBy(*order)))
    candidates = local.where(F.col("_local") <= k).drop("_salt", "_local")
    ranked = candidates.withColumn(rank_col, rank_fn().over(Window.partitionBy(*group_cols).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))
