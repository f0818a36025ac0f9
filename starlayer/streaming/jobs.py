"""Structured Streaming jobs over extract files as they land.

Each job reads a folder of extract files as a file stream with a declared
schema, keeps its progress in a checkpoint, and writes through an
exactly-once sink: either Spark's file sink (its commit log makes restarts
neither lose nor repeat rows) or ``foreachBatch`` with an idempotent
overwrite. ``run_available`` drives a job over everything currently present
(``availableNow``), which is how a scheduled run or a test uses it; the same
query runs continuously with a processing-time trigger.

State: de-duplication keeps the ids it has seen, and complete-mode
aggregations keep one row per window or session. At scale, configure the
RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so this state lives on
executor disks rather than the JVM heap.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlayer.functions.columns import instant_to_ntz, ntz_to_instant
from starlayer.operators.joins import hot_keys
from starlayer.plans.sales_source import ORDER_DETAIL_SCHEMA
from starlayer.sources.storage import _hadoop_path, new_work_dir, path_exists
from starlayer.sources.tables import SchemaChangeError

WRITERS_OF_A_BUSY_DAY = 32


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` (optionally those matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def extract_stream(spark: SparkSession, source_dir: str, name: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one extract, stored either as a single ``<name>.parquet`` file or as a folder."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return file_stream(spark, path, schema, None, max_files_per_trigger)
    return file_stream(spark, source_dir, schema, f"{name}.parquet", max_files_per_trigger)


def read_output(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table a stream wrote, or an empty table of ``schema`` if nothing has landed yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path) if isinstance(schema, str) else spark.read.parquet(path)


def require_schema(spark: SparkSession, files: list[str], declared: T.StructType) -> None:
    """Raise ``SchemaChangeError`` unless every Parquet file has exactly the declared columns and types.

    A reader with a declared schema fills missing columns with NULL, drops
    others and narrows integers without an error, so the file footers decide.
    """
    def columns(schema: T.StructType) -> dict[str, str]:
        return {f.name: f.dataType.simpleString() for f in schema.fields}

    with ThreadPoolExecutor(16) as pool:
        for file, found in zip(files, pool.map(lambda f: columns(spark.read.parquet(f).schema), files)):
            if found != columns(declared):
                raise SchemaChangeError(f"{file} does not have the declared schema: {found}")


def run_available(writer, checkpoint: str, path: str | None = None):
    """Start a query over all data available now and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = query.start(path) if path else query.start()
    query.awaitTermination()
    return query


def ingest_order_lines(spark: SparkSession, folder: str, bronze: str, checkpoint: str, pattern: str | None = None,
                       max_files_per_trigger: int | None = None, lines: DataFrame | None = None) -> None:
    """Append order lines from landed files to bronze, partitioned by ingest day.

    Each batch of files goes to its own ``batch_id`` folder, replaced if the
    batch is repeated: every input row lands once per occurrence (extract
    repeats stay repeated), however often the job is stopped and restarted on
    the same checkpoint. A file with another schema fails its batch before
    any of it is stored.
    """
    if lines is None:
        lines = file_stream(spark, folder, ORDER_DETAIL_SCHEMA, pattern, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            files = [unquote(r["_file"]) for r in batch.select("_file").distinct().collect()]
            require_schema(batch.sparkSession, files, ORDER_DETAIL_SCHEMA)
            # One writer per day keeps files few; a day with a large share of the rows gets several.
            busy = F.col("ingest_date").isin(hot_keys(batch, "ingest_date"))
            writer = F.when(busy, F.pmod(F.xxhash64("SalesOrderDetailID"), F.lit(WRITERS_OF_A_BUSY_DAY)))
            batch.drop("_file").repartition("ingest_date", writer).write.mode("overwrite").partitionBy(
                "ingest_date").parquet(f"{bronze}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    out = lines.select("*", F.to_date("ModifiedDate").alias("ingest_date"), F.col("_metadata.file_path").alias("_file"))
    run_available(out.writeStream.foreachBatch(write), checkpoint)


def bronze_order_lines(spark: SparkSession, bronze: str) -> DataFrame:
    """The order lines that ``ingest_order_lines`` stored."""
    return read_output(spark, bronze, BRONZE_LINES_SCHEMA).select(*BRONZE_LINES_SCHEMA.names)


def stream_order_lines_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order line extract into a new bronze table and read the table back."""
    root = new_work_dir(spark, "stream-lines")
    lines = extract_stream(spark, source_dir, "order_detail", ORDER_DETAIL_SCHEMA)
    ingest_order_lines(spark, source_dir, f"{root}/bronze", f"{root}/checkpoint", lines=lines)
    return bronze_order_lines(spark, f"{root}/bronze")


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def hourly_line_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per one-hour window of change time, each line id counted once."""
    unique = lines.dropDuplicates(["SalesOrderDetailID"])
    return unique.groupBy(F.window("ModifiedDate", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("LineTotal"), F.lit(0)).cast("decimal(38,6)").alias("revenue"),
    ).select(F.col("window.start").alias("window_start"), "n_lines", "revenue")


def stream_hourly_line_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming hourly revenue that counts late rows in their own window.

    No watermark: every window stays open, so a row arriving late still
    updates its hour. The window table (one row per hour of the data's time
    span) is rewritten after each batch.
    """
    root = new_work_dir(spark, "stream-hourly")
    lines = extract_stream(spark, source_dir, "order_detail", ORDER_DETAIL_SCHEMA)
    out = f"{root}/hourly"
    run_available(hourly_line_revenue(lines).writeStream.outputMode("complete").foreachBatch(
        _overwrite_each_batch(out)), f"{root}/checkpoint")
    return read_output(spark, out, HOURLY_SCHEMA)


def write_closed_hours(lines: DataFrame, root: str, delay: str) -> DataFrame:
    """Write hourly revenue of a stream of order lines below ``root``, without lines more than ``delay`` behind the newest event.

    An hour is written once the watermark passes its end, so the hours still
    within ``delay`` of the newest event stay open when the run ends.
    """
    timed = lines.withColumn("_event", ntz_to_instant("ModifiedDate")).withWatermark("_event", delay)
    agg = timed.groupBy(F.window("_event", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("LineTotal"), F.lit(0)).cast("decimal(38,6)").alias("revenue"),
    ).select(instant_to_ntz(F.col("window.start")).alias("window_start"), "n_lines", "revenue")
    out = f"{root}/hourly"
    run_available(agg.writeStream.format("parquet").outputMode("append"), f"{root}/checkpoint", out)
    return read_output(lines.sparkSession, out, HOURLY_SCHEMA)


def stream_line_watermark_drop(spark: SparkSession, source_dir: str, delay: str = "6 hours",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly line revenue that drops rows arriving more than ``delay`` behind the newest event; closed hours only."""
    lines = extract_stream(spark, source_dir, "order_detail", ORDER_DETAIL_SCHEMA, max_files_per_trigger)
    return write_closed_hours(lines, new_work_dir(spark, "stream-watermark"), delay)


HOURLY_SCHEMA = "window_start timestamp_ntz, n_lines bigint, revenue decimal(38,6)"
DEDUP_SCHEMA = ("SalesOrderID bigint, RevisionNumber smallint, Status smallint, ShipDate timestamp_ntz, "
                "TotalDue decimal(19,4), ModifiedDate timestamp_ntz")
SESSION_SCHEMA = "CustomerID bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_orders bigint"
BRONZE_LINES_SCHEMA = T.StructType(ORDER_DETAIL_SCHEMA.fields + [T.StructField("ingest_date", T.DateType())])


def order_header_schema(spark: SparkSession, source_dir: str) -> T.StructType:
    """The order header extract's schema, read from its file footer."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/order_header.parquet").schema


def stream_order_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop re-delivered order header rows, keeping each (order, revision) once, into silver."""
    root = new_work_dir(spark, "stream-dedup")
    headers = extract_stream(spark, source_dir, "order_header", order_header_schema(spark, source_dir))
    unique = headers.dropDuplicates(["SalesOrderID", "RevisionNumber"]).select(
        "SalesOrderID", "RevisionNumber", "Status", "ShipDate", "TotalDue", "ModifiedDate")
    run_available(unique.writeStream.format("parquet").outputMode("append"), f"{root}/checkpoint",
                  f"{root}/silver")
    return read_output(spark, f"{root}/silver", DEDUP_SCHEMA)


def order_sessions(orders: DataFrame, gap_days: int = 30) -> DataFrame:
    """Per customer, orders grouped into sessions; a gap of ``gap_days`` or more starts a new one.

    Expects one row per order. Orders of one day always share a session, so
    they are counted per customer and day first: even a customer with a large
    share of all orders brings one row per day to the step that finds the gaps.
    """
    days = orders.where(F.col("OrderDate").isNotNull()).groupBy("CustomerID", F.to_date("OrderDate").alias("day")).agg(
        F.min("OrderDate").alias("first"), F.max("OrderDate").alias("last"), F.count(F.lit(1)).alias("n"))
    by_day = Window.partitionBy("CustomerID").orderBy("day")
    starts = F.col("first") >= F.lag("last").over(by_day) + F.make_dt_interval(F.lit(gap_days))
    marked = days.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int"))
    numbered = marked.withColumn("session", F.sum("starts").over(by_day))
    return numbered.groupBy("CustomerID", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("n_orders"),
    ).select("CustomerID", "session_start", "session_end", "n_orders")


def track_order_sessions(headers: DataFrame, path: str, checkpoint: str) -> None:
    """Keep the buying sessions at ``path`` up to date with a stream of order headers.

    The stream's state holds each order's least date, so a revision with
    another date moves its order instead of adding one.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        order_sessions(batch).write.mode("overwrite").parquet(path)

    orders = headers.groupBy("CustomerID", "SalesOrderID").agg(F.min("OrderDate").alias("OrderDate"))
    run_available(orders.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def stream_customer_order_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying sessions per customer from a stream of order headers (30-day gap)."""
    root = new_work_dir(spark, "stream-sessions")
    headers = extract_stream(spark, source_dir, "order_header", order_header_schema(spark, source_dir))
    track_order_sessions(headers, f"{root}/sessions", f"{root}/checkpoint")
    return read_output(spark, f"{root}/sessions", SESSION_SCHEMA)


# ---------------------------------------------------------------------------
# Reference SQL: the final tables equal these batch queries over the whole
# input (DuckDB, tables under their file names).
# ---------------------------------------------------------------------------

STREAM_ORDER_LINES_BRONZE_SQL = """
SELECT *, CAST(ModifiedDate AS DATE) AS ingest_date FROM order_detail
"""

STREAM_HOURLY_LINE_REVENUE_SQL = """
SELECT date_trunc('hour', ModifiedDate) AS window_start, count(*) AS n_lines,
       CAST(coalesce(sum(LineTotal), 0) AS DECIMAL(38,6)) AS revenue
FROM (SELECT DISTINCT * FROM order_detail) GROUP BY 1
"""

STREAM_ORDER_DEDUP_SQL = """
SELECT DISTINCT SalesOrderID, RevisionNumber, Status, ShipDate, TotalDue, ModifiedDate FROM order_header
"""

STREAM_CUSTOMER_ORDER_SESSIONS_SQL = """
WITH orders AS (SELECT CustomerID, SalesOrderID, min(OrderDate) AS OrderDate FROM order_header GROUP BY 1, 2),
marked AS (
    SELECT *, CASE WHEN lag(OrderDate) OVER w IS NULL OR OrderDate - lag(OrderDate) OVER w >= INTERVAL 30 DAY
                   THEN 1 ELSE 0 END AS new_session
    FROM orders WINDOW w AS (PARTITION BY CustomerID ORDER BY OrderDate)),
numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY CustomerID ORDER BY OrderDate ROWS UNBOUNDED PRECEDING) AS sid
    FROM marked)
SELECT CustomerID, min(OrderDate) AS session_start, max(OrderDate) AS session_end, count(*) AS n_orders
FROM numbered GROUP BY CustomerID, sid
"""
