"""Parties of re-entered customers, erasure of dormant ones, and the prediction of returns."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_matches, duck
from pyspark.sql import functions as F

from starlayer.functions.columns import ntz_literal
from starlayer.operators.latest import latest_orders
from starlayer.plans import customer_return, erasure, parties
from starlayer.plans.sales_source import read
from starlayer.sources.storage import new_work_dir

CASES = [
    (parties.customer_identity_components_with_addresses, parties.CUSTOMER_IDENTITY_COMPONENTS_WITH_ADDRESSES_SQL),
    (parties.merge_customers, parties.MERGE_CUSTOMERS_SQL),
    (erasure.erase_dormant_customers, erasure.ERASE_DORMANT_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_matches(query(spark, path), duck(path), sql)


def test_orders_of_unknown_customers_keep_their_id(spark):
    """The orders are made up for the test."""
    day = dt.datetime(2020, 1, 1)
    orders = spark.createDataFrame([(1, 1, day, 5), (2, 1, day, 77)], "SalesOrderID bigint, RevisionNumber int, ModifiedDate timestamp_ntz, CustomerID bigint")
    known = spark.createDataFrame([(5, 2, 2)], "CustomerID bigint, party_id bigint, party_size bigint")
    assert {r["SalesOrderID"]: r["party_id"] for r in parties.orders_of_parties(orders, known).collect()} == {1: 2, 2: 77}


def test_erased_copies_hold_no_personal_data_and_stay_the_same(spark, odd):
    names = ["customer_account", "customer_address", "address", "order_header"]
    source = {name: read(spark, odd, name) for name in names}
    first, second = new_work_dir(spark, "erased-once"), new_work_dir(spark, "erased-twice")
    report = erasure.erase_customers(spark, source, first, erasure.DORMANT_SINCE).collect()
    copies = source | {name: read(spark, first, name) for name in erasure.PERSONAL_COLUMNS}
    assert erasure.erase_customers(spark, copies, second, erasure.DORMANT_SINCE).collect() == report
    dormant = erasure.dormant_customers(source["customer_account"], source["order_header"], erasure.DORMANT_SINCE)
    for name, columns in erasure.PERSONAL_COLUMNS.items():
        assert copies[name].columns == source[name].columns
        assert copies[name].exceptAll(read(spark, second, name)).isEmpty()
        others = [c for c in source[name].columns if c not in columns]
        assert copies[name].select(others).exceptAll(source[name].select(others)).isEmpty()
        if name != "address":
            assert copies[name].join(dormant, "CustomerID").select(columns).where(F.coalesce(*columns).isNotNull()).isEmpty()
            kept = [t.join(dormant, "CustomerID", "left_anti") for t in (copies[name], source[name])]
            assert kept[0].exceptAll(kept[1]).isEmpty() and kept[1].exceptAll(kept[0]).isEmpty()


def test_returns_are_predicted_from_the_past_alone(spark, sf001):
    day = customer_return.PREDICTION_DAY
    orders = latest_orders(read(spark, sf001, "order_header"), columns=["CustomerID", "OrderDate"]).cache()
    found = {r["CustomerID"]: r for r in customer_return.predict_returns(orders, day, new_work_dir(spark, "model")).collect()}
    past = orders.where(F.col("OrderDate") < ntz_literal(day))
    alone = customer_return.predict_returns(past, day, new_work_dir(spark, "model")).collect()
    assert set(found) == {r["CustomerID"] for r in alone} and not any(r["returned"] for r in alone)
    assert all(0 <= r["score"] <= 1 and abs(found[r["CustomerID"]]["score"] - r["score"]) < 1e-6 for r in alone)
    scores = [[r["score"] for r in found.values() if r["returned"] == came] for came in (True, False)]
    better = sum((a > b) + (a == b) / 2 for a in scores[0] for b in scores[1])
    assert better > 0.5 * len(scores[0]) * len(scores[1])


def test_customers_without_a_past_to_learn_from_get_a_half(spark):
    """The orders are made up for the test."""
    orders = spark.createDataFrame([(1, dt.datetime(2025, 5, 1)), (1, dt.datetime(2026, 1, 1))], "CustomerID bigint, OrderDate timestamp_ntz")
    assert customer_return.predict_returns(orders, customer_return.PREDICTION_DAY, new_work_dir(spark, "model")).collect() == [(1, True, 0.5)]
