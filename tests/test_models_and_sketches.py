"""Queries without an exact SQL statement: sketches, sampling, clustering, forecasting, identities."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starlayer.plans import entities, orders, products
from starlayer.plans.sales_source import ORDER_DETAIL_SCHEMA
from starlayer.streaming import jobs


def _duck_df(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in ("order_header", "order_detail", "product", "product_category", "customer_account", "address"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def test_approx_distinct_is_within_tolerance(spark, sf001):
    approx = {r["month"]: r["approx_customers"] for r in orders.approx_distinct_customers_by_month(spark, sf001).collect()}
    exact = {r["month"]: r["n_customers"] for r in orders.monthly_active_customers(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.15 * exact[m] for m in exact)


def test_approx_quantiles_have_bounded_rank_error(spark, sf001):
    got = {r["top_category"]: r for r in products.approx_line_total_quantiles(spark, sf001).collect()}
    lines = _duck_df(sf001, """
        SELECT t.Name AS top_category, CAST(l.LineTotal AS DOUBLE) AS v
        FROM (SELECT DISTINCT * FROM order_detail WHERE LineTotal IS NOT NULL) l
        LEFT JOIN product p ON l.ProductID = p.ProductID
        LEFT JOIN product_category c ON p.ProductCategoryID = c.ProductCategoryID
        LEFT JOIN product_category t ON c.ParentProductCategoryID = t.ProductCategoryID""")
    cats = [None if pd.isna(c) else c for c in lines["top_category"]]
    for cat in set(cats):
        values = sorted(v for c, v in zip(cats, lines["v"]) if c == cat)
        n = len(values)
        row = got[cat]
        assert row["n_lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo = sum(1 for v in values if v < row[col]) + 1
            hi = sum(1 for v in values if v <= row[col])
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (cat, q)


def test_frequent_products_bounds(spark, sf001):
    got = {r["ProductID"]: r["est_lines"] for r in products.approx_frequent_products(spark, sf001).collect()}
    counts = _duck_df(sf001, "SELECT ProductID, count(*) AS c FROM order_detail GROUP BY 1")
    n = counts["c"].sum()
    exact = dict(zip(counts["ProductID"], counts["c"]))
    assert all(pid in got for pid, c in exact.items() if c >= 0.01 * n)
    assert all(exact[pid] >= 0.005 * n and abs(est - exact[pid]) <= 0.005 * n for pid, est in got.items())


def test_identity_components_match_brute_force(spark, odd):
    got = {r["CustomerID"]: (r["party_id"], r["party_size"])
           for r in entities.customer_identity_components(spark, odd).collect()}
    accounts = pd.read_parquet(f"{odd}/customer_account.parquet")
    parent = {int(c): int(c) for c in accounts["CustomerID"]}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    keys: dict[str, int] = {}
    for cid, email, phone in zip(accounts["CustomerID"], accounts["EmailAddress"], accounts["Phone"]):
        cands = []
        if isinstance(email, str):
            cands.append("e:" + email.strip(" ").lower())
        digits = "".join(ch for ch in phone if ch.isdigit()) if isinstance(phone, str) else ""
        if len(digits) >= 7:
            cands.append("p:" + digits)
        for k in cands:
            if k in keys:
                a, b = find(int(cid)), find(keys[k])
                parent[max(a, b)] = min(a, b)
            else:
                keys[k] = int(cid)
    roots = {c: find(c) for c in parent}
    sizes = pd.Series(roots).value_counts().to_dict()
    assert got == {c: (r, sizes[r]) for c, r in roots.items()}


def test_watermark_stream_never_exceeds_the_exact_counts(spark, sf001):
    dropped = {r["window_start"]: r["n_lines"] for r in jobs.stream_line_watermark_drop(spark, sf001).collect()}
    exact = {r["window_start"]: r["n_lines"] for r in
             spark.read.parquet(f"{sf001}/order_detail.parquet").groupBy(
                 F.date_trunc("hour", "ModifiedDate").cast("timestamp_ntz").alias("window_start")).count()
             .withColumnRenamed("count", "n_lines").collect()}
    assert dropped and all(w in exact and n <= exact[w] for w, n in dropped.items())


def test_watermark_stream_drops_a_late_row(spark, tmp_path):
    """The lines are made up for the test: one file a batch. Spark drops late rows by the watermark of the batch before, so the late line comes last."""
    schema = ORDER_DETAIL_SCHEMA
    times = [dt.datetime(2020, 1, 1, 10, 5), dt.datetime(2020, 1, 3, 10), dt.datetime(2020, 1, 5), dt.datetime(2020, 1, 1, 10, 30)]
    for n, time in enumerate(times):
        line = spark.createDataFrame([(n, n, 1, 1, None, None, Decimal(2), "made up", time)], schema)
        pq.write_table(line.toArrow(), tmp_path / f"order_detail.{n}.parquet")
        os.utime(tmp_path / f"order_detail.{n}.parquet", (1_600_000_000 + 60 * n,) * 2)
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path))
    found = jobs.write_closed_hours(lines, str(tmp_path / "_out"), "6 hours").collect()
    assert sorted((r["window_start"], r["n_lines"]) for r in found) == [(dt.datetime(2020, 1, 1, 10), 1), (dt.datetime(2020, 1, 3, 10), 1)]
