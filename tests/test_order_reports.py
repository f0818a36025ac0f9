"""Order and customer reports against DuckDB reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest
from oracle import assert_matches, duck

from starlayer.plans import orders

CASES = [
    (orders.customer_cohort_retention, orders.CUSTOMER_COHORT_RETENTION_SQL),
    (orders.repeat_purchase_rate, orders.REPEAT_PURCHASE_RATE_SQL),
    (orders.orders_per_customer_histogram, orders.ORDERS_PER_CUSTOMER_HISTOGRAM_SQL),
    (orders.customer_address_counts, orders.CUSTOMER_ADDRESS_COUNTS_SQL),
    (orders.monthly_active_customers, orders.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (orders.current_orders, orders.CURRENT_ORDERS_SQL),
    (orders.current_customer_snapshot, orders.CURRENT_CUSTOMER_SNAPSHOT_SQL),
    (orders.ship_delay_by_month, orders.SHIP_DELAY_BY_MONTH_SQL),
    (orders.late_shipments, orders.LATE_SHIPMENTS_SQL),
    (orders.open_orders_backlog, orders.OPEN_ORDERS_BACKLOG_SQL),
    (orders.order_status_summary, orders.ORDER_STATUS_SUMMARY_SQL),
    (orders.freight_share_by_ship_method, orders.FREIGHT_SHARE_BY_SHIP_METHOD_SQL),
    (orders.salesperson_performance, orders.SALESPERSON_PERFORMANCE_SQL),
    (orders.sales_by_country_year, orders.SALES_BY_COUNTRY_YEAR_SQL),
    (orders.customer_lifetime_value, orders.CUSTOMER_LIFETIME_VALUE_SQL),
    (orders.top_customers_per_year, orders.TOP_CUSTOMERS_PER_YEAR_SQL),
    (orders.online_share_by_month, orders.ONLINE_SHARE_BY_MONTH_SQL),
    (orders.revenue_rollup_geography, orders.REVENUE_ROLLUP_GEOGRAPHY_SQL),
    (orders.revenue_by_weekday, orders.REVENUE_BY_WEEKDAY_SQL),
    (orders.customer_rfm_features, orders.CUSTOMER_RFM_FEATURES_SQL),
    (orders.customer_scd2_history, orders.CUSTOMER_SCD2_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_matches(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches(query(spark, odd), duck(odd), sql)
