"""Entity resolution and hierarchy flattening over the sales extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.columns import norm_email, norm_phone
from starlayer.operators.graph import component_sizes, connected_components
from starlayer.operators.hierarchy import tree_paths
from starlayer.plans.sales_source import Extracts


def customer_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids that belong to one party, linked through shared e-mails or phones.

    Two ids are linked when any of their rows share a normalized e-mail
    (lower case, outer blanks removed) or phone (digits only, at least seven);
    parties are the connected components, named by their smallest id.
    """
    t = Extracts(spark, source_dir)
    accounts = t.customer_account.select("CustomerID", "EmailAddress", "Phone")
    email = norm_email("EmailAddress")
    phone = norm_phone("Phone")
    memberships = accounts.select(
        F.col("CustomerID").alias("id"),
        F.explode(F.array(
            F.when(email.isNotNull(), F.concat(F.lit("e:"), email)),
            F.when(phone.isNotNull(), F.concat(F.lit("p:"), phone)),
        )).alias("key"),
    )
    nodes = accounts.select(F.col("CustomerID").alias("id"))
    parts = component_sizes(connected_components(nodes, memberships))
    return parts.select(F.col("id").alias("CustomerID"), F.col("component").alias("party_id"),
                        F.col("size").alias("party_size"))


def category_tree_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product category with its root, depth and the path of names from the root."""
    t = Extracts(spark, source_dir)
    return tree_paths(t.product_category, "ProductCategoryID", "ParentProductCategoryID", "Name")


# Reference SQL for the category paths (DuckDB, tables under their file names).
CATEGORY_TREE_PATHS_SQL = """
WITH RECURSIVE tree AS (
    SELECT c.ProductCategoryID, c.ProductCategoryID AS root_id, 0 AS depth, c.Name AS path
    FROM product_category c
    WHERE c.ParentProductCategoryID IS NULL
       OR c.ParentProductCategoryID NOT IN (SELECT ProductCategoryID FROM product_category)
    UNION ALL
    SELECT c.ProductCategoryID, t.root_id, t.depth + 1, t.path || ' > ' || c.Name
    FROM product_category c JOIN tree t ON c.ParentProductCategoryID = t.ProductCategoryID)
SELECT ProductCategoryID, root_id, CAST(depth AS INT) AS depth, path FROM tree
"""
