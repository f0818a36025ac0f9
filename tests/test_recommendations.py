"""Products recommended to customers who have not bought them."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_matches, duck
from pyspark.sql import functions as F

from starlayer.functions.columns import ntz_literal
from starlayer.operators.latest import latest_orders
from starlayer.plans import recommendations
from starlayer.plans.sales_source import read


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches(recommendations.recommend_products(spark, path), duck(path), recommendations.RECOMMEND_PRODUCTS_SQL)


def test_later_orders_change_no_recommendation(spark, sf001):
    orders = latest_orders(read(spark, sf001, "order_header"), columns=["CustomerID", "OrderDate"])
    lines, product, day = read(spark, sf001, "order_detail"), read(spark, sf001, "product"), recommendations.MAILING_DAY
    columns = ["CustomerID", "position", "ProductID"]
    found = recommendations.recommend(orders, lines, product, day)
    alone = recommendations.recommend(orders.where(F.col("OrderDate") < ntz_literal(day)), lines, product, day)
    assert sorted(found.select(columns).collect()) == sorted(alone.select(columns).collect())
    assert found.where("bought").count() and not alone.where("bought").count()


def test_customers_get_what_is_left_on_offer(spark):
    """Orders and products are made up for the test: product 4 is no longer sold, 5 has no buyer, order 3 has no lines."""
    day, old, new = (dt.datetime(y, 6, 1) for y in (2025, 2024, 2026))
    orders = spark.createDataFrame([(1, 1, old), (2, 2, old), (3, 3, old), (4, 1, day), (5, 4, day), (6, 2, new)],
                                   "SalesOrderID bigint, CustomerID bigint, OrderDate timestamp_ntz")
    lines = spark.createDataFrame([(1, 1), (1, 2), (1, 4), (2, 2), (2, 2), (4, 5), (5, 1), (6, 1)], "SalesOrderID bigint, ProductID bigint")
    product = spark.createDataFrame([(1, old, None, None), (2, old, day, None), (4, old, None, old), (5, old, None, None), (6, day, None, None)],
                                    "ProductID bigint, SellStartDate timestamp_ntz, SellEndDate timestamp_ntz, DiscontinuedDate timestamp_ntz")
    got = sorted(tuple(r) for r in recommendations.recommend(orders, lines, product, day, k=2).collect())
    assert got == [(1, 1, 5, True), (2, 1, 1, False), (2, 2, 5, False), (3, 1, 2, False), (3, 2, 1, False)]
    assert recommendations.recommend(orders.limit(0), lines, product, day).collect() == []
