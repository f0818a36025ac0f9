"""Results do not depend on the session's ANSI mode or time zone."""

from __future__ import annotations

import pytest

from starlayer.plans import building_blocks as bb
from starlayer.plans import orders, products, quality, warehouse

QUERIES = [
    warehouse.standardize_order_header, warehouse.dim_tiempo, orders.revenue_by_weekday,
    orders.open_orders_backlog, orders.customer_rfm_features, quality.freshness_by_table,
    products.daily_revenue_running_total, bb.hash_link_key, bb.fn_from_utc_timestamp, bb.lookup_date_key_query,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_in_any_session(spark, odd, query):
    baseline = sorted(map(tuple, query(spark, odd).collect()), key=repr)
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        other = sorted(map(tuple, query(spark, odd).collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == baseline
