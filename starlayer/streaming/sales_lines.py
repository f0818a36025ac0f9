"""Join order lines with their order headers while both arrive as streams.

A line and its header may come in either order and any time apart, and a header may be revised later. So both streams
meet in one stateful aggregation by order, which keeps the newest header and the distinct lines of each order without
an end. Each batch gives out all lines of every order that it touched, if the header is known; the newest batch that
gave a line out counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.operators.latest import latest_per_key
from starlayer.plans.sales_source import ORDER_DETAIL_SCHEMA
from starlayer.sources.storage import new_work_dir
from starlayer.streaming.jobs import extract_stream, order_header_schema, read_output, run_available

_HEADER = ["RevisionNumber", "ModifiedDate", "CustomerID", "OrderDate", "Status"]  # the newest revision is the greatest
_LINE = ["SalesOrderDetailID", "ProductID", "OrderQty", "LineTotal"]
SALES_LINE_SCHEMA = ("SalesOrderDetailID bigint, SalesOrderID bigint, CustomerID bigint, OrderDate timestamp_ntz, Status smallint, "
                     "ProductID bigint, OrderQty smallint, LineTotal decimal(38,6)")


def lines_by_order(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """``SalesOrderID, header, lines``: the newest header of every order, NULL if none has come, and its distinct lines."""
    header = headers.select("SalesOrderID", F.struct(*_HEADER).alias("header"))
    line = lines.select("SalesOrderID", F.struct(*_LINE).alias("line"))
    return header.unionByName(line, allowMissingColumns=True).groupBy("SalesOrderID").agg(
        F.max("header").alias("header"), F.collect_set("line").alias("lines"))


def track_sales_lines(lines: DataFrame, headers: DataFrame, path: str, checkpoint: str) -> None:
    """Bring the sales lines at ``path`` up to date with all that the two streams hold now.

    Every batch has a folder of its own, replaced if the batch is repeated after a stop, so nothing is lost or doubled.
    """
    columns = [f.split()[0] for f in SALES_LINE_SCHEMA.split(", ")]

    def write(batch: DataFrame, batch_id: int) -> None:
        known = batch.where("header IS NOT NULL").select("SalesOrderID", "header.*", F.explode("lines").alias("line"))
        known.select("SalesOrderID", "CustomerID", "OrderDate", "Status", "line.*").select(*columns).write.mode("overwrite").parquet(
            f"{path}/batch_id={batch_id}")

    run_available(lines_by_order(lines, headers).writeStream.outputMode("update").foreachBatch(write), checkpoint)


def current_sales_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per order line at ``path``, as its newest batch gave it out."""
    stored = read_output(spark, path, f"{SALES_LINE_SCHEMA}, batch_id bigint")
    return latest_per_key(stored, "SalesOrderDetailID", "batch_id").drop("batch_id")


def stream_sales_lines(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order lines of the extracts with customer, date and status of their order, joined as streams."""
    root = new_work_dir(spark, "stream-sales-lines")
    lines = extract_stream(spark, source_dir, "order_detail", ORDER_DETAIL_SCHEMA, max_files_per_trigger)
    headers = extract_stream(spark, source_dir, "order_header", order_header_schema(spark, source_dir), max_files_per_trigger)
    track_sales_lines(lines, headers, f"{root}/lines", f"{root}/checkpoint")
    return current_sales_lines(spark, f"{root}/lines")


# Reference SQL: the final table equals this join over the whole input (DuckDB, tables under their file names).
STREAM_SALES_LINES_SQL = """
SELECT l.SalesOrderDetailID, l.SalesOrderID, o.CustomerID, o.OrderDate, o.Status, l.ProductID, l.OrderQty, l.LineTotal
FROM (SELECT DISTINCT SalesOrderDetailID, SalesOrderID, ProductID, OrderQty, LineTotal FROM order_detail) l
JOIN (SELECT * FROM order_header QUALIFY row_number() OVER (
          PARTITION BY SalesOrderID ORDER BY RevisionNumber DESC, ModifiedDate DESC) = 1) o USING (SalesOrderID)
"""
