"""Orders with their customer's version, facts stored for joins, and the audit of the order fact."""

from __future__ import annotations

import pytest
from oracle import assert_matches, duck

from starlayer.plans import order_facts
from starlayer.plans.sales_source import silver_tables
from starlayer.sources.storage import new_work_dir

CASES = [
    (order_facts.fact_order_customer_version, order_facts.FACT_ORDER_CUSTOMER_VERSION_SQL),
    (order_facts.order_fact_audit, order_facts.ORDER_FACT_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_matches(query(spark, path), duck(path), sql)


@pytest.mark.parametrize("parts", [3, 8])
def test_stored_facts_join_without_moving_rows(spark, odd, parts):
    lines, orders = order_facts.store_facts_by_order(spark, silver_tables(spark, odd), new_work_dir(spark, "test-facts"), parts)
    for hint in ("-1", "10MB"):  # with and without broadcasts
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", hint)
        try:
            joined = order_facts.lines_with_order_rows(lines, orders)
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert hint != "-1" or "Exchange" not in plan
            assert_matches(joined, duck(odd), order_facts.FACT_ORDER_DETAIL_PARTITIONED_SQL)
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
