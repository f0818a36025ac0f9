"""Physical plans: no cartesian products or row-at-a-time Python, pruned scans, no global sorts."""

from __future__ import annotations

import pytest

from starlayer.operators import graph
from starlayer.plans import orders, products, quality, warehouse
from starlayer.sources.scratch import Scratch

REPORTS = [
    orders.current_orders, orders.top_customers_per_year, orders.salesperson_performance,
    orders.revenue_rollup_geography, orders.customer_cohort_retention, products.revenue_by_category_month,
    products.top_products_by_revenue, products.basket_pair_counts, products.daily_revenue_running_total,
    quality.order_totals_reconciliation, quality.validate_order_header, quality.orphan_reference_report,
    warehouse.standardize_order_header,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", REPORTS, ids=[q.__name__ for q in REPORTS])
def test_plan_shape(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad
    # One task may only receive the partial results of a global aggregate, never data rows.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "Aggregate(keys=[]" in lines[i + 1], lines[i + 1]


def test_latest_revision_reads_only_needed_columns(spark, sf001):
    plan = _plan(orders.order_status_summary(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_header" in line]
    assert scans and all("Comment" not in s and "PurchaseOrderNumber" not in s for s in scans)


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(warehouse.source_query_extract(spark, sf001))
    assert "PushedFilters: [IsNotNull(Status), EqualTo(Status,5)" in plan


def test_many_names_of_components_stay_off_the_driver(spark, monkeypatch):
    plans, save = [], Scratch.save
    monkeypatch.setattr(graph, "fits", lambda df: False)
    monkeypatch.setattr(Scratch, "save", lambda self, df, **how: plans.append(_plan(df)) or save(self, df, **how))
    links = spark.createDataFrame([(i, i + 1) for i in range(9)], "a bigint, b bigint")
    assert {r["component"] for r in graph.link_components(links).collect()} == {0}
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)
