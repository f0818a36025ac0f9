"""Order lines joined with their headers as streams: any order of arrival, revisions and restarts. Rows are made up for the tests."""

from __future__ import annotations

import pytest
from oracle import assert_matches, duck

from starlayer.plans.sales_source import ORDER_DETAIL_SCHEMA, read
from starlayer.streaming import sales_lines
from starlayer.streaming.jobs import file_stream, order_header_schema


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_final_table_matches_the_reference(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches(sales_lines.stream_sales_lines(spark, path), duck(path), sales_lines.STREAM_SALES_LINES_SQL)


def test_any_order_of_arrival_gives_the_same_rows(spark, odd, tmp_path):
    headers, lines = read(spark, odd, "order_header"), read(spark, odd, "order_detail")
    first, second = "SalesOrderID % 2 = 0", "SalesOrderID % 2 = 1"
    steps = [("lines", lines.where(first)), ("headers", headers.where(second)), ("headers", headers.where(f"{first} AND RevisionNumber > 1")),
             ("lines", lines), ("headers", headers)]
    schemas = {"lines": ORDER_DETAIL_SCHEMA, "headers": order_header_schema(spark, odd)}
    for name in schemas:
        (tmp_path / name).mkdir()
    sizes = []
    for kind, rows in steps:  # every step is a run of its own on the same checkpoint
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / kind))
        streams = [file_stream(spark, str(tmp_path / name), schema, "*.parquet") for name, schema in schemas.items()]
        sales_lines.track_sales_lines(*streams, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        sizes.append(sales_lines.current_sales_lines(spark, str(tmp_path / "out")).count())
    assert sizes[0] == sizes[1] == 0 and sizes[3] > 0 and sizes == sorted(sizes)
    assert_matches(sales_lines.current_sales_lines(spark, str(tmp_path / "out")), duck(odd), sales_lines.STREAM_SALES_LINES_SQL)
