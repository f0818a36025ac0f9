"""Dimension building blocks: grouped max, attribute pivot, distinct members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_max(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Greatest non-NULL value of each column per group (code-point order for text)."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])


def pivot_attributes(df: DataFrame, keys: list[str], pivot: str, value: str, values: list[str],
                     suffix: str = "", trim: bool = True) -> DataFrame:
    """One row per ``keys`` with one column per listed pivot value.

    Pivot codes are compared after removing outer blanks (``trim``) and
    exactly otherwise; unlisted codes are ignored, and several rows for one
    code resolve to the greatest value. Output columns are named
    ``<code><suffix>`` with ``-`` replaced by ``_``. The listed values make
    this a single aggregation with no extra pass to discover codes.
    """
    code = F.trim(F.col(pivot)) if trim else F.col(pivot)
    aggs = [
        F.max(F.when(code == F.lit(v), F.col(value))).alias(f"{v.replace('-', '_')}{suffix}")
        for v in values
    ]
    return df.groupBy(*keys).agg(*aggs)


def distinct_members(df: DataFrame, attributes: list[str]) -> DataFrame:
    """Distinct attribute tuples; NULLs group together, text compares exactly."""
    return df.select(*[F.col(f"`{a}`") for a in attributes]).distinct()
