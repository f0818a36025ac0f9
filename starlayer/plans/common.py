"""Shared building blocks of the sales reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_text(c: Column | str) -> Column:
    """``yyyy-MM`` of a zoneless timestamp or date."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def product_categories(product: DataFrame, category: DataFrame) -> DataFrame:
    """Catalog map ``ProductID -> (subcategory, top_category)``.

    ``subcategory`` is the name of the product's category, ``top_category``
    the name of that category's parent; both are NULL when the category is
    unknown. The map is catalog-sized; join it to lines with
    ``catalog_join``, so a best-selling product does not skew them.
    """
    sub = category.select(F.col("ProductCategoryID").alias("_cat"), F.col("Name").alias("subcategory"),
                          F.col("ParentProductCategoryID").alias("_parent"))
    top = category.select(F.col("ProductCategoryID").alias("_top_id"), F.col("Name").alias("_top_name"))
    return (
        product.select("ProductID", F.col("ProductCategoryID").alias("_pcat"))
        .join(sub, F.col("_pcat") == F.col("_cat"), "left")
        .join(top, F.col("_parent") == F.col("_top_id"), "left")
        .select("ProductID", "subcategory",
                F.when(F.col("_cat").isNotNull(), F.col("_top_name")).alias("top_category"))
    )


def scalar(df: DataFrame, expr: Column):
    """A single aggregate value computed by Spark and returned to the driver."""
    return df.agg(expr.alias("v")).first()["v"]
