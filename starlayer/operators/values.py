"""Tables turned into one row per value, to compare many columns in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_values(df: DataFrame, columns: list[str], table_name: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """``table_name, column_name, value`` (as text) for every non-NULL value of ``columns``; ``carry`` columns come along."""
    texts = df.select(*carry, *[F.col(f"`{c}`").cast("string").alias(c) for c in columns])
    long = texts.unpivot(list(carry), [f"`{c}`" for c in columns], "column_name", "value")
    return long.where("value IS NOT NULL").select(F.lit(table_name).alias("table_name"), "column_name", "value", *carry)
