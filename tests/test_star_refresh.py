"""A star kept up to date from changed rows equals one built from all rows, with the keys of its members unchanged."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_matches, duck
from pyspark.sql import functions as F

from starlayer.plans import star, star_refresh, warehouse
from starlayer.plans.sales_source import SOURCE_FILES, read, silver_tables
from starlayer.sources.storage import new_work_dir


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_both_states_match_the_reference(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches(star_refresh.refresh_star_incremental(spark, path), duck(path), star_refresh.REFRESH_STAR_INCREMENTAL_SQL)


def test_refreshed_star_equals_a_new_one(spark, odd):
    root = new_work_dir(spark, "test-star")
    tables = {name: read(spark, odd, file) for name, file in SOURCE_FILES.items()}
    for cutoff in ("2012-01-01", "2020-06-01"):
        star_refresh.refresh_star(spark, root, {n: t.where(F.col("ModifiedDate") <= F.lit(cutoff).cast("timestamp_ntz")) for n, t in tables.items()})
    middle = star_refresh.stored_star(spark, root)
    last = star_refresh.refresh_star(spark, root, tables)
    assert last == 2 and star_refresh.refresh_star(spark, root, tables) == 2  # nothing new the second time
    stored, silver = star_refresh.stored_star(spark, root), silver_tables(spark, odd)
    for name, key in star_refresh.DIMENSIONS.items():
        assert stored[name].select(key).distinct().count() == stored[name].count()
        if name != "dim_tiempo":
            members = getattr(star, name.replace("dim_", "") + "_members")(silver)
            assert stored[name].drop(key).exceptAll(members).isEmpty() and members.exceptAll(stored[name].drop(key)).isEmpty()
        assert middle[name].intersect(stored[name]).count() == middle[name].drop(key).intersect(stored[name].drop(key)).count()
    days = star.day_count(star.CALENDAR_START, star.CALENDAR_END)
    orders = star.build_fact_orden(silver, stored["dim_customer"], stored["dim_address"], stored["dim_tiempo"], days).drop("Pk_Order")
    lines = star.build_fact_order_detail(silver, stored["dim_product"])
    for fact, expected in ((stored["fact_orden"].drop("Pk_Order"), orders), (stored["fact_order_detail"], lines)):
        assert fact.exceptAll(expected).isEmpty() and expected.exceptAll(fact).isEmpty()
    assert stored["fact_orden"].select("Pk_Order").distinct().count() == stored["fact_orden"].count()


@pytest.mark.parametrize("last_order,last_day", [("2025-03-01", "2026-12-31"), ("2027-02-03", "2027-12-31"), (None, "2026-12-31")])
def test_calendar_covers_the_orders_and_at_least_2026(spark, last_order, last_day):
    orders = spark.createDataFrame([(last_order, None, None)] if last_order else [], "Order_Date string, Due_Date string, Ship_Date string")
    end = star.calendar_end(orders)
    assert end == dt.date.fromisoformat(last_day)
    assert star.build_dim_tiempo(spark, end=end).agg(F.max("Fecha")).first()[0] == end


def test_silver_rows_keep_their_values_as_days_and_text(spark, odd):
    root = new_work_dir(spark, "test-silver")
    warehouse.standardize_layer_tables(spark, {"SalesOrderHeader": read(spark, odd, "order_header")}, root)
    stored = warehouse.layer_tables(spark, root)["SalesOrderHeader"]
    names = ["Sales_Order_ID", "Revision_Number", "Order_Date", "Due_Date", "Ship_Date", "Status", "Online_Order_Flag", "Customer_ID",
             "Sub_Total", "Total_Due", "Modified_Date_SalesOrderHeader"]
    assert_matches(stored.select(*names), duck(odd), warehouse.STANDARDIZE_ORDER_HEADER_SQL)
