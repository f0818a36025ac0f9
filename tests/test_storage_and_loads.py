"""Overwrites, registration, extraction, incremental loads and streaming restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlayer.plans import incremental
from starlayer.sources.storage import new_work_dir
from starlayer.sources.tables import (
    SchemaChangeError,
    overwrite_merge_schema,
    overwrite_table,
    publish_views,
    register_layer,
)
from starlayer.streaming import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_keep_schema_overwrite(spark):
    path = new_work_dir(spark, "t-keep")
    first = spark.createDataFrame([(1, "a", "p1"), (2, "b", "p2")], "id bigint, name string, phone string")
    overwrite_table(spark, first, path)
    overwrite_table(spark, spark.createDataFrame([(3, "c")], "id bigint, name string"), path)
    assert spark.read.parquet(path).columns == ["id", "name", "phone"]
    assert _rows(spark.read.parquet(path)) == [(3, "c", None)]
    with pytest.raises(SchemaChangeError):
        overwrite_table(spark, spark.createDataFrame([(4, "d", "e")], "id bigint, name string, mail string"), path)
    with pytest.raises(SchemaChangeError):
        overwrite_table(spark, spark.createDataFrame([("x",)], "id string"), path)
    assert _rows(spark.read.parquet(path)) == [(3, "c", None)]
    # A narrower type is widened to the stored one.
    overwrite_table(spark, spark.createDataFrame([(5, "e")], "id int, name string"), path)
    assert spark.read.parquet(path).schema["id"].dataType.simpleString() == "bigint"


def test_merge_schema_overwrite(spark):
    path = new_work_dir(spark, "t-merge")
    overwrite_merge_schema(spark, spark.createDataFrame([(1, "a", "p")], "id bigint, name string, phone string"), path)
    overwrite_merge_schema(spark, spark.createDataFrame([(2, "b", "m")], "id bigint, name string, mail string"), path)
    stored = spark.read.parquet(path)
    assert stored.columns == ["id", "name", "phone", "mail"]
    assert _rows(stored) == [(2, "b", None, "m")]
    with pytest.raises(SchemaChangeError):
        overwrite_merge_schema(spark, spark.createDataFrame([(1,)], "name bigint"), path)
    assert _rows(spark.read.parquet(path)) == [(2, "b", None, "m")]


def test_overwrite_from_itself(spark):
    path = new_work_dir(spark, "t-self")
    overwrite_table(spark, spark.range(10).withColumnRenamed("id", "v"), path)
    overwrite_table(spark, spark.read.parquet(path).where("v % 2 = 0"), path)
    assert _rows(spark.read.parquet(path)) == [(0,), (2,), (4,), (6,), (8,)]


def test_register_and_publish_follow_schema_changes(spark):
    layer = new_work_dir(spark, "t-layer")
    overwrite_merge_schema(spark, spark.createDataFrame([(1,)], "a int"), f"{layer}/S/Alpha")
    overwrite_merge_schema(spark, spark.createDataFrame([(1,)], "a int"), f"{layer}/S/_hidden")
    first = register_layer(spark, layer, "t_layer_db", "S").collect()
    assert [(r["table_name"], r["n_rows"]) for r in first] == [("alpha", 1)]
    overwrite_merge_schema(spark, spark.createDataFrame([(1, 2), (3, 4)], "a int, b int"), f"{layer}/S/Alpha")
    register_layer(spark, layer, "t_layer_db", "S")
    assert spark.table("T_LAYER_DB.ALPHA").columns == ["a", "b"]
    assert spark.table("t_layer_db.alpha").count() == 2
    views = publish_views(spark, layer, "t_serving_db", "S").collect()
    assert [(r["view_name"], r["n_rows"], r["n_columns"]) for r in views] == [("Alpha", 2, 2)]


def test_incremental_extract_resumes_from_its_watermark(spark, odd):
    root = new_work_dir(spark, "t-incr")
    tables = {n: spark.read.parquet(f"{odd}/{n}.parquet") for n in incremental.INCREMENTAL_TABLES}
    first = {r["table_name"]: r for r in incremental.incremental_extract(
        spark, tables, f"{root}/bronze", f"{root}/state").collect()}
    assert first["order_header"]["n_extracted"] > 0
    again = incremental.incremental_extract(spark, tables, f"{root}/bronze", f"{root}/state").collect()
    assert all(r["n_extracted"] == 0 for r in again)
    assert {r["table_name"]: r["new_watermark"] for r in again} == {k: v["new_watermark"] for k, v in first.items()}


def test_merge_into_current_is_idempotent(spark, odd):
    header = spark.read.parquet(f"{odd}/order_header.parquet")
    path = new_work_dir(spark, "t-upsert")
    order = ["RevisionNumber", "ModifiedDate"]
    cut = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    incremental.store_current(header.where(F.col("ModifiedDate") <= cut), path, "SalesOrderID", order, 500)
    batch = header.where(F.col("ModifiedDate") > cut)
    incremental.merge_into_current(spark, path, batch, "SalesOrderID", order, 500)
    once = _rows(incremental.read_current(spark, path))
    incremental.merge_into_current(spark, path, batch, "SalesOrderID", order, 500)
    from starlayer.operators.latest import latest_orders
    assert _rows(incremental.read_current(spark, path)) == once
    assert once == _rows(latest_orders(header).select(*incremental.read_current(spark, path).columns))


def test_merge_rewrites_only_blocks_with_changes(spark):
    """The rows are made up for the test."""
    schema, path = "id bigint, version int, note string", new_work_dir(spark, "t-blocks")
    incremental.store_current(spark.createDataFrame([(i, 1, "old") for i in range(-5, 95)], schema), path, "id", ["version"], 10)
    files = set(spark.read.parquet(path).inputFiles())
    batch = spark.createDataFrame([(91, 2, "new"), (92, 0, "late"), (101, 1, "added"), (None, 1, "no id")], schema)
    assert incremental.merge_into_current(spark, path, batch, "id", ["version"], 10) == 3
    assert len(files & set(spark.read.parquet(path).inputFiles())) >= 9
    rows = {r["id"]: r["note"] for r in incremental.read_current(spark, path).collect()}
    assert len(rows) == 102 and [rows[i] for i in (91, 92, 101, None, -5)] == ["new", "old", "added", "no id", "old"]


def _split_into_files(spark, odd: str, parts: int) -> list:
    lines = spark.read.parquet(f"{odd}/order_detail.parquet")
    return lines.randomSplit([1.0] * parts, seed=5)


def test_line_stream_resumes_without_loss_or_duplicates(spark, odd):
    landing = tempfile.mkdtemp(prefix="landing-")
    root = new_work_dir(spark, "t-stream")
    pieces = _split_into_files(spark, odd, 3)
    pieces[0].write.parquet(os.path.join(landing, "batch0"))
    src = os.path.join(landing, "batch0")
    jobs.ingest_order_lines(spark, src, f"{root}/bronze", f"{root}/ckpt")
    # More files land in the same folder; the job restarts on its checkpoint, twice.
    for piece in pieces[1:]:
        piece.coalesce(1).write.mode("append").parquet(src)
        jobs.ingest_order_lines(spark, src, f"{root}/bronze", f"{root}/ckpt")
    jobs.ingest_order_lines(spark, src, f"{root}/bronze", f"{root}/ckpt")
    stored = jobs.bronze_order_lines(spark, f"{root}/bronze")
    expected = spark.read.parquet(f"{odd}/order_detail.parquet").withColumn("ingest_date", F.to_date("ModifiedDate"))
    assert stored.count() == expected.count()
    assert stored.exceptAll(expected.select(*stored.columns)).count() == 0


def test_hourly_stream_counts_redelivered_lines_once(spark, odd):
    landing = tempfile.mkdtemp(prefix="landing-")
    lines = spark.read.parquet(f"{odd}/order_detail.parquet")
    lines.write.parquet(os.path.join(landing, "a"))
    lines.limit(50).write.mode("append").parquet(os.path.join(landing, "a"))
    root = new_work_dir(spark, "t-hourly")
    stream = jobs.file_stream(spark, os.path.join(landing, "a"), lines.schema)
    jobs.run_available(jobs.hourly_line_revenue(stream).writeStream.outputMode("complete").foreachBatch(
        jobs._overwrite_each_batch(f"{root}/out")), f"{root}/ckpt")
    got = spark.read.parquet(f"{root}/out")
    batch = lines.distinct().groupBy(F.date_trunc("hour", "ModifiedDate").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.coalesce(F.sum("LineTotal"), F.lit(0)).cast("decimal(38,6)").alias("revenue"))
    assert _rows(got) == _rows(batch.select(*got.columns))


def test_line_stream_rejects_a_file_with_another_schema(spark, odd):
    landing = tempfile.mkdtemp(prefix="landing-")
    root = new_work_dir(spark, "t-stream-bad")
    lines = spark.read.parquet(f"{odd}/order_detail.parquet")
    lines.limit(10).withColumn("SalesOrderID", F.col("SalesOrderID").cast("string")).write.parquet(
        os.path.join(landing, "bad"))
    with pytest.raises(Exception):
        jobs.ingest_order_lines(spark, os.path.join(landing, "bad"), f"{root}/bronze", f"{root}/ckpt")
    missing = tempfile.mkdtemp(prefix="landing-")
    lines.limit(10).drop("SalesOrderDetailID").write.parquet(os.path.join(missing, "m"))
    with pytest.raises(Exception):
        jobs.ingest_order_lines(spark, os.path.join(missing, "m"), f"{root}/bronze2", f"{root}/ckpt2")


def test_overwrite_keeps_rows_that_its_own_plan_reads(spark, tmp_path):
    for path in (str(tmp_path / "plain table"), f"file:{tmp_path}/uri"):
        spark.range(5).write.parquet(path)
        overwrite_table(spark, spark.read.parquet(path).where("id > 1"), path)
        assert spark.read.parquet(path).count() == 3


def test_the_greatest_stored_watermark_counts(spark, tmp_path):
    state = str(tmp_path / "watermarks")
    days = [dt.datetime(2026, 1, d) for d in (1, 9, 4)]
    for day in days:
        incremental.record_watermark(spark, state, "orders", day)
    assert incremental.stored_watermarks(spark, state) == {"orders": max(days)}


@pytest.mark.parametrize("change", [
    lambda lines: lines.drop("UnitPrice"),
    lambda lines: lines.withColumn("Note", F.lit("x")),
    lambda lines: lines.withColumn("OrderQty", F.lit(70000)),
], ids=["missing", "extra", "wider"])
def test_line_stream_stores_nothing_of_a_file_with_another_schema(spark, odd, tmp_path, change):
    lines = spark.read.parquet(f"{odd}/order_detail.parquet").limit(10)
    change(lines).write.parquet(f"{tmp_path}/landing files")
    with pytest.raises(Exception, match="declared schema"):
        jobs.ingest_order_lines(spark, f"{tmp_path}/landing files", f"{tmp_path}/bronze", f"{tmp_path}/progress")
    assert jobs.bronze_order_lines(spark, f"{tmp_path}/bronze").count() == 0


def test_a_busy_day_of_the_line_stream_has_several_writers(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/order_detail.parquet")
    day = F.lit("2026-03-01 10:00:00").cast("timestamp_ntz")
    lines.withColumn("ModifiedDate", day).write.parquet(f"{tmp_path}/landing")
    # These few rows would otherwise be put together again, as they fit one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.ingest_order_lines(spark, f"{tmp_path}/landing", f"{tmp_path}/bronze", f"{tmp_path}/progress")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = jobs.bronze_order_lines(spark, f"{tmp_path}/bronze")
    assert stored.count() == lines.count() and len(stored.inputFiles()) > 1


def test_order_sessions_follow_changed_dates_and_restarts(spark, tmp_path):
    def land(*orders):
        rows = [(c, o, dt.datetime.fromisoformat(d)) for c, o, d in orders]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        jobs.track_order_sessions(jobs.file_stream(spark, f"{tmp_path}/landing", spark.createDataFrame([], schema).schema),
                                  f"{tmp_path}/sessions", f"{tmp_path}/progress")
        return [(c, f"{a:%m-%d}", f"{b:%m-%d}", n) for c, a, b, n in _rows(spark.read.parquet(f"{tmp_path}/sessions"))]

    schema = "CustomerID bigint, SalesOrderID bigint, OrderDate timestamp_ntz"
    # Customer 1 orders exactly 30 days apart, customer 2 one second less.
    first = land((1, 10, "2026-01-01 08:00:00"), (1, 11, "2026-01-31 08:00:00"),
                 (2, 20, "2026-01-01 08:00:00"), (2, 21, "2026-01-31 07:59:59"))
    assert first == [(1, "01-01", "01-01", 1), (1, "01-31", "01-31", 1), (2, "01-01", "01-31", 2)]
    # A later revision dates order 11 earlier: it joins the first session and is counted once.
    assert land((1, 11, "2026-01-20 08:00:00")) == [(1, "01-01", "01-20", 2), (2, "01-01", "01-31", 2)]
