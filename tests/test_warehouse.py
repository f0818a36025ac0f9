"""The warehouse pipeline and the gold star against DuckDB reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_matches, duck

from starlayer.plans import star, warehouse

CASES = [
    (warehouse.discover_base_tables, warehouse.DISCOVER_BASE_TABLES_SQL),
    (warehouse.standardize_order_header, warehouse.STANDARDIZE_ORDER_HEADER_SQL),
    (warehouse.source_query_extract, warehouse.SOURCE_QUERY_EXTRACT_SQL),
    (warehouse.ingest_address_declared, warehouse.INGEST_ADDRESS_DECLARED_SQL),
    (warehouse.ingest_schema_bronze, warehouse.INGEST_SCHEMA_BRONZE_SQL),
    (warehouse.register_bronze_layer, warehouse.REGISTER_LAYER_SQL),
    (warehouse.dim_product, star.DIM_PRODUCT_SQL),
    (warehouse.dim_customer, star.DIM_CUSTOMER_SQL),
    (warehouse.dim_customer_no_secrets, star.DIM_CUSTOMER_NO_SECRETS_SQL),
    (warehouse.dim_address, star.DIM_ADDRESS_SQL),
    (warehouse.dim_tiempo, star.DIM_TIEMPO_SQL),
    (warehouse.fact_order_detail, star.FACT_ORDER_DETAIL_SQL),
    (warehouse.fact_orden_one_per_order, star.FACT_ORDEN_ONE_PER_ORDER_SQL),
    (warehouse.star_revenue_by_category, star.STAR_REVENUE_BY_CATEGORY_SQL),
    (warehouse.build_star_from_extracts, star.BUILD_STAR_SQL),
    (warehouse.publish_gold_views, warehouse.PUBLISH_GOLD_VIEWS_SQL),
    (warehouse.refresh_warehouse, warehouse.REFRESH_WAREHOUSE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_matches(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches(query(spark, odd), duck(odd), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fact_orden_rows(spark, request, folder):
    path = request.getfixturevalue(folder)
    fact = warehouse.fact_orden(spark, path)
    assert fact.select("Pk_Order").distinct().count() == fact.count()
    assert_matches(fact.drop("Pk_Order"), duck(path), star.FACT_ORDEN_ROWS_SQL)


def test_preview_returns_rows_of_the_view(spark, odd):
    shown = warehouse.preview_gold_table(spark, odd)
    assert shown.count() == 100
    view = spark.table("serving.fact_order_detail")
    assert shown.exceptAll(view).count() == 0
