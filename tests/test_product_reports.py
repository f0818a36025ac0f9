"""Product and order-line reports against DuckDB reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest
from oracle import assert_matches, duck

from starlayer.plans import products

CASES = [
    (products.revenue_by_category_month, products.REVENUE_BY_CATEGORY_MONTH_SQL),
    (products.category_yoy_growth, products.CATEGORY_YOY_GROWTH_SQL),
    (products.discount_by_category, products.DISCOUNT_BY_CATEGORY_SQL),
    (products.unit_price_vs_list, products.UNIT_PRICE_VS_LIST_SQL),
    (products.sold_outside_sell_window, products.SOLD_OUTSIDE_SELL_WINDOW_SQL),
    (products.top_products_by_revenue, products.TOP_PRODUCTS_BY_REVENUE_SQL),
    (products.product_rank_within_category, products.PRODUCT_RANK_WITHIN_CATEGORY_SQL),
    (products.daily_revenue_running_total, products.DAILY_REVENUE_RUNNING_TOTAL_SQL),
    (products.product_catalog_flat, products.PRODUCT_CATALOG_FLAT_SQL),
    (products.description_coverage, products.DESCRIPTION_COVERAGE_SQL),
    (products.basket_pair_counts, products.BASKET_PAIR_COUNTS_SQL),
    (products.write_lines_partitioned_by_month, products.WRITE_LINES_PARTITIONED_BY_MONTH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_matches(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches(query(spark, odd), duck(odd), sql)
