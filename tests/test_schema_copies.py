"""Charges by line, masked copies, and references found from values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from oracle import assert_matches, duck
from pyspark.sql import functions as F

from starlayer.plans import masking, order_charges, references
from starlayer.plans.sales_source import read
from starlayer.sources.storage import new_work_dir

CASES = [
    (order_charges.order_charges_by_line, order_charges.ORDER_CHARGES_BY_LINE_SQL),
    (masking.mask_sales_tables, masking.MASK_SALES_TABLES_SQL),
    (references.discover_references, references.DISCOVER_REFERENCES_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_matches(query(spark, path), duck(path), sql)


def test_charges_are_divided_to_the_last_step(spark):
    """Orders and lines are made up for the test."""
    day = dt.datetime(2020, 1, 1)
    orders = spark.createDataFrame(
        [(1, 1, day, Decimal("9.0000"), Decimal("0")), (1, 2, day, Decimal("1.0000"), Decimal("-0.0002")),
         (2, 1, day, Decimal("0.0001"), Decimal("3")), (3, 1, day, Decimal("5"), Decimal("6"))],
        "SalesOrderID bigint, RevisionNumber smallint, ModifiedDate timestamp_ntz, TaxAmt decimal(19,4), Freight decimal(19,4)")
    lines = [(1, 11, 7, 1, Decimal("1")), (1, 12, 7, 1, Decimal("1")), (1, 13, 8, 2, Decimal("1")), (1, 13, 8, 2, Decimal("1")),
             (2, 21, 7, 1, None), (2, 22, 7, 1, Decimal("-4")), (9, 91, 7, 1, Decimal("2"))]
    detail = spark.createDataFrame(lines, "SalesOrderID bigint, SalesOrderDetailID bigint, ProductID bigint, OrderQty smallint, LineTotal decimal(38,6)")
    product = spark.createDataFrame([(7, Decimal("0.5"))], "ProductID bigint, StandardCost decimal(19,4)")
    got = {(r[0], r[1]): tuple(None if v is None else float(v) for v in r[4:]) for r in order_charges.charges_by_line(orders, detail, product).collect()}
    assert got == {
        (1, 11): (0.3334, -0.0001, 0.5), (1, 12): (0.3333, -0.0001, 0.5), (1, 13): (0.3333, 0.0, None),
        (2, 21): (0.0001, 1.5, None), (2, 22): (0.0, 1.5, -4.5), (3, None): (5.0, 6.0, None), (9, 91): (0.0, 0.0, 1.5)}


def test_masked_customers_still_join(spark, odd):
    tables = {name: read(spark, odd, name) for name in masking.MASKED_COLUMNS}
    target = new_work_dir(spark, "test-masked")
    masking.mask_tables(spark, tables, target, secret="made up for the test")
    copies = {name: read(spark, target, name) for name in tables}

    def orders_per_account(t):
        joined = t["order_header"].join(t["customer_account"].select("CustomerID").distinct(), "CustomerID")
        return sorted(r["count"] for r in joined.groupBy("CustomerID").count().collect())

    assert orders_per_account(copies) == orders_per_account(tables)
    for name, columns in masking.MASKED_COLUMNS.items():
        kept = [c for c in tables[name].columns if c not in columns]
        assert copies[name].schema == tables[name].schema
        assert copies[name].select(kept).exceptAll(tables[name].select(kept)).isEmpty() and copies[name].count() == tables[name].count()


def test_substitute_ids_are_distinct_and_need_the_secret(spark):
    ids = spark.range(-500, 500).select(F.col("id").alias("CustomerID")).union(spark.createDataFrame([(2**63 - 1,), (-2**63,), (2**32,)], "CustomerID bigint"))
    one, other = ({r[0] for r in ids.select(masking.masked_id(F.col("CustomerID"), secret)).collect()} for secret in ("a", "b"))
    assert len(one) == len(other) == 1003 and not one & other


def test_references_follow_values_not_names(spark):
    """The tables are made up for the test: one order in 20 has an unknown customer, text never equals a number."""
    tables = {
        "a": spark.createDataFrame([(i, str(i), None) for i in range(30)] + [(1, "1", None)], "k bigint, t string, empty string"),
        "b": spark.createDataFrame([(i % 19,) for i in range(19)] + [(99,)], "ref bigint"),
        "c": spark.createDataFrame([(1, None), (1, "x")], "k bigint, note string"),
    }
    got = {(r.child, r.parent): (r.n_rows, r.n_found, r.parent_unique) for r in references.column_references(tables).collect()}
    assert got == {("b.ref", "a.k"): (20, 19, True), ("c.k", "a.k"): (2, 2, True), ("c.k", "b.ref"): (2, 2, True)}
