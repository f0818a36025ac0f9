"""Order and customer reports over the sales extracts.

Every report takes ``(spark, source_dir)`` - the folder holding the sales
extracts - and returns a lazy DataFrame. Reports that speak of "orders" use
each order's current state (its highest revision, see
``operators.latest.latest_orders``); reports that count customers or months
over "all rows" read the header as extracted.

Where a report needs per-customer or per-address attributes, the order-sized
table is aggregated first and the much smaller result is joined, so a
customer holding a large share of the orders never concentrates raw rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.functions.columns import WEEKDAY_NAMES_ES, day_of_week_iso, decode_labels, ntz_literal
from starlayer.operators.latest import latest_customers, latest_orders
from starlayer.operators.topk import top_k_per_group
from starlayer.plans.common import month_text, scalar
from starlayer.plans.sales_source import Extracts

# Order status codes and their names.
ORDER_STATUS_NAMES = {1: "In process", 2: "Approved", 3: "Backordered", 4: "Rejected", 5: "Shipped", 6: "Cancelled"}

REJECTED_OR_CANCELLED = [4, 6]


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts by first order month and how many order again each later month."""
    t = Extracts(spark, source_dir)
    active = t.order_header.select("CustomerID", F.trunc("OrderDate", "month").alias("month")).distinct()
    cohorts = active.groupBy("CustomerID").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    # One row per (customer, month): counting rows per (cohort, offset) counts distinct customers.
    counts = (
        active.join(cohorts, "CustomerID")
        .withColumn("months_since", F.months_between("month", "cohort").cast("int"))
        .groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active"))
    )
    return counts.join(F.broadcast(sizes), "cohort").select(
        "cohort", "months_since", "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order year: buying customers, and how many had bought in an earlier year."""
    t = Extracts(spark, source_dir)
    buyers = t.order_header.select("CustomerID", F.year("OrderDate").alias("year")).distinct()
    first = buyers.groupBy("CustomerID").agg(F.min("year").alias("first_year"))
    return (
        buyers.join(first, "CustomerID")
        .groupBy("year").agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum(F.when(F.col("first_year") < F.col("year"), 1).otherwise(0)).cast("bigint").alias("returning"),
        )
        .withColumn("repeat_rate", (F.col("returning") / F.col("buyers")).cast("double"))
    )


def orders_per_customer_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers placed exactly n orders, and the share of orders they hold."""
    t = Extracts(spark, source_dir)
    pairs = t.order_header.select("CustomerID", "SalesOrderID").distinct()
    total_orders = scalar(t.order_header, F.count_distinct("SalesOrderID"))
    per_customer = pairs.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("n_orders"))
    return per_customer.groupBy("n_orders").agg(F.count(F.lit(1)).alias("n_customers")).select(
        "n_orders", "n_customers",
        (F.col("n_orders") * F.col("n_customers") / F.lit(total_orders)).cast("double").alias("orders_share"),
    )


def customer_address_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by number of linked existing addresses and the address types used."""
    t = Extracts(spark, source_dir)
    customers = t.customer_account.select("CustomerID").distinct()
    links = (
        t.customer_address.select("CustomerID", "AddressID", "AddressType")
        .join(t.address.select("AddressID").distinct(), "AddressID", "left_semi")
        .groupBy("CustomerID").agg(
            F.size(F.collect_set("AddressID")).cast("bigint").alias("k"),
            F.array_join(F.array_sort(F.collect_set("AddressType")), ",").alias("types"),
        )
    )
    return (
        customers.join(links, "CustomerID", "left")
        .select(F.coalesce("k", F.lit(0)).cast("bigint").alias("k"), F.coalesce("types", F.lit("")).alias("types"))
        .groupBy("k", "types").agg(F.count(F.lit(1)).alias("n_customers"))
    )


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct ordering customers and distinct orders per order month."""
    t = Extracts(spark, source_dir)
    return t.order_header.groupBy(month_text("OrderDate").alias("month")).agg(
        F.count_distinct("CustomerID").alias("n_customers"),
        F.count_distinct("SalesOrderID").alias("n_orders"),
    )


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month (bounded memory per group)."""
    t = Extracts(spark, source_dir)
    return t.order_header.groupBy(month_text("OrderDate").alias("month")).agg(
        F.approx_count_distinct("CustomerID", rsd).cast("bigint").alias("approx_customers"))


def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order at its latest revision, with its number of distinct revisions."""
    t = Extracts(spark, source_dir)
    cols = ["Status", "OrderDate", "ShipDate", "CustomerID", "TotalDue"]
    return latest_orders(t.order_header, with_versions=True, columns=cols).select(
        "SalesOrderID", "RevisionNumber", "Status", "OrderDate", "ShipDate", "CustomerID", "TotalDue",
        "ModifiedDate", "n_versions")


def current_customer_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest row of every customer."""
    t = Extracts(spark, source_dir)
    cols = ["FirstName", "LastName", "CompanyName", "SalesPerson", "EmailAddress", "Phone"]
    return latest_customers(t.customer_account, cols).select(
        "CustomerID", "FirstName", "LastName", "CompanyName", "SalesPerson", "EmailAddress", "Phone",
        "ModifiedDate")


def ship_delay_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipped orders per order month: average and longest days to ship, and late shipments."""
    t = Extracts(spark, source_dir)
    shipped = latest_orders(t.order_header, columns=["OrderDate", "ShipDate", "DueDate"]).where(F.col("ShipDate").isNotNull())
    days = F.datediff(F.to_date("ShipDate"), F.to_date("OrderDate"))
    return shipped.groupBy(month_text("OrderDate").alias("month")).agg(
        F.count(F.lit(1)).alias("n_shipped"),
        F.avg(days).cast("double").alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
        F.sum(F.when(F.to_date("ShipDate") > F.to_date("DueDate"), 1).otherwise(0)).cast("bigint").alias("n_late"),
    )


def late_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders shipped after their due day, with the delay in days."""
    t = Extracts(spark, source_dir)
    orders = latest_orders(t.order_header, columns=["CustomerID", "OrderDate", "DueDate", "ShipDate"])
    late = orders.where(F.col("ShipDate").isNotNull() & (F.to_date("ShipDate") > F.to_date("DueDate")))
    return late.select("SalesOrderID", "CustomerID", "OrderDate", "DueDate", "ShipDate",
                       F.datediff(F.to_date("ShipDate"), F.to_date("DueDate")).cast("int").alias("days_late"))


def open_orders_backlog(spark: SparkSession, source_dir: str, as_of="2026-12-31 23:59:59") -> DataFrame:
    """Orders in process, approved or backordered as of a cut-off, with age and value."""
    t = Extracts(spark, source_dir)
    cut = ntz_literal(as_of)
    known = latest_orders(t.order_header.where(F.col("ModifiedDate") <= cut),
                          columns=["Status", "OrderDate", "DueDate", "TotalDue"])
    open_ = known.where(F.col("Status").isin(1, 2, 3) & (F.col("OrderDate") <= cut))
    return open_.select(
        "SalesOrderID", "Status",
        F.datediff(F.to_date(cut), F.to_date("OrderDate")).cast("int").alias("age_days"),
        "TotalDue", (F.col("DueDate") < cut).alias("overdue"),
    )


def order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and money due per order year and status."""
    t = Extracts(spark, source_dir)
    orders = latest_orders(t.order_header, columns=["OrderDate", "Status", "TotalDue"])
    return orders.groupBy(F.year("OrderDate").alias("year"), "Status").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("TotalDue").cast("decimal(29,4)").alias("total_due"),
    ).select("year", "Status", decode_labels("Status", ORDER_STATUS_NAMES).alias("status_name"),
             "n_orders", "total_due")


def freight_share_by_ship_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight relative to goods value per shipping method."""
    t = Extracts(spark, source_dir)
    orders = latest_orders(t.order_header, columns=["ShipMethod", "Freight", "SubTotal"])
    agg = orders.groupBy("ShipMethod").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("Freight").cast("decimal(29,4)").alias("freight"),
        F.sum("SubTotal").cast("decimal(29,4)").alias("sub_total"),
    )
    return agg.withColumn("freight_share", F.when(F.col("sub_total") != 0,
                                                  F.col("freight").cast("double") / F.col("sub_total").cast("double")))


def salesperson_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers and money due per account representative and year."""
    t = Extracts(spark, source_dir)
    orders = latest_orders(t.order_header, columns=["CustomerID", "OrderDate", "TotalDue"])
    per_customer = orders.groupBy("CustomerID", F.year("OrderDate").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("TotalDue").alias("due"))
    reps = latest_customers(t.customer_account, ["SalesPerson"]).select("CustomerID", "SalesPerson")
    return (
        per_customer.join(reps, "CustomerID", "left")
        .groupBy("SalesPerson", "year").agg(
            F.sum("n").cast("bigint").alias("n_orders"),
            F.count(F.lit(1)).alias("n_customers"),
            F.sum("due").cast("decimal(29,4)").alias("total_due"),
        )
    )


def sales_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and money per shipping country and order year."""
    t = Extracts(spark, source_dir)
    orders = latest_orders(t.order_header, columns=["ShipToAddressID", "OrderDate", "SubTotal", "TotalDue"])
    per_address = orders.groupBy("ShipToAddressID", F.year("OrderDate").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("SubTotal").alias("sub"), F.sum("TotalDue").alias("due"))
    countries = t.address.select(F.col("AddressID").alias("_aid"), F.trim("CountryRegion").alias("country"))
    return (
        per_address.join(countries, F.col("ShipToAddressID") == F.col("_aid"), "left")
        .groupBy("country", "year").agg(
            F.sum("n").cast("bigint").alias("n_orders"),
            F.sum("sub").cast("decimal(29,4)").alias("sub_total"),
            F.sum("due").cast("decimal(29,4)").alias("total_due"),
        )
    )


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: first and last order, order count, money spent and average order."""
    t = Extracts(spark, source_dir)
    orders = latest_orders(t.order_header, columns=["CustomerID", "Status", "OrderDate", "TotalDue"]).where(
        ~F.col("Status").isin(*REJECTED_OR_CANCELLED))
    agg = orders.groupBy("CustomerID").agg(
        F.min("OrderDate").alias("first_order"), F.max("OrderDate").alias("last_order"),
        F.count(F.lit(1)).alias("n_orders"), F.sum("TotalDue").cast("decimal(29,4)").alias("total_due"),
    )
    return agg.withColumn("avg_order", F.round(F.col("total_due") / F.col("n_orders"), 4).cast("decimal(29,4)"))


def top_customers_per_year(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k customers with the most money due per order year, ties kept."""
    t = Extracts(spark, source_dir)
    orders = latest_orders(t.order_header, columns=["OrderDate", "CustomerID", "TotalDue"])
    per_year = orders.groupBy(F.year("OrderDate").alias("year"), "CustomerID").agg(
        F.sum("TotalDue").cast("decimal(29,4)").alias("total_due"), F.count(F.lit(1)).alias("n_orders"))
    top = top_k_per_group(per_year, ["year"], [F.col("total_due").desc()], k, salt_cols=["CustomerID"])
    names = latest_customers(t.customer_account, ["CompanyName"]).select(F.col("CustomerID").alias("_cid"),
                                                       F.col("CompanyName").alias("company"))
    return top.join(names, F.col("CustomerID") == F.col("_cid"), "left").select(
        "year", "CustomerID", "company", "total_due", "n_orders", "rnk")


def online_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders placed online per order month."""
    t = Extracts(spark, source_dir)
    orders = latest_orders(t.order_header, columns=["OrderDate", "OnlineOrderFlag"])
    agg = orders.groupBy(month_text("OrderDate").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.when(F.col("OnlineOrderFlag"), 1).otherwise(0)).cast("bigint").alias("n_online"))
    return agg.withColumn("online_share", (F.col("n_online") / F.col("n_orders")).cast("double"))


def revenue_rollup_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money due by billing country, state and city with subtotals and a grand total."""
    t = Extracts(spark, source_dir)
    orders = latest_orders(t.order_header, columns=["BillToAddressID", "TotalDue"])
    per_address = orders.groupBy("BillToAddressID").agg(F.count(F.lit(1)).alias("n"), F.sum("TotalDue").alias("due"))
    places = t.address.select(F.col("AddressID").alias("_aid"), F.trim("CountryRegion").alias("country"),
                              F.trim("StateProvince").alias("state"), F.trim("City").alias("city"))
    joined = per_address.join(places, F.col("BillToAddressID") == F.col("_aid"), "left")
    rolled = joined.rollup("country", "state", "city").agg(
        F.grouping_id().alias("_gid"), F.sum("n").cast("bigint").alias("n_orders"),
        F.sum("due").cast("decimal(29,4)").alias("total_due"))
    level = decode_labels("_gid", {0: 3, 1: 2, 3: 1, 7: 0}).cast("int")
    return rolled.select(level.alias("level"), "country", "state", "city", "n_orders", "total_due")


def revenue_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and money due per weekday of the order, with the calendar's Spanish day names."""
    t = Extracts(spark, source_dir)
    orders = latest_orders(t.order_header, columns=["OrderDate", "TotalDue"])
    return orders.groupBy(day_of_week_iso("OrderDate").cast("int").alias("day_no")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("TotalDue").cast("decimal(29,4)").alias("total_due"),
    ).select("day_no", decode_labels("day_no", dict(enumerate(WEEKDAY_NAMES_ES, start=1))).alias(
        "Nombre_Dia_Semana"), "n_orders", "total_due")


def customer_rfm_features(spark: SparkSession, source_dir: str, as_of="2026-07-01") -> DataFrame:
    """Recency, frequency, money and tenure per customer as of a day."""
    t = Extracts(spark, source_dir)
    cut = ntz_literal(as_of)
    orders = latest_orders(t.order_header, columns=["CustomerID", "Status", "OrderDate", "TotalDue"]).where(
        ~F.col("Status").isin(*REJECTED_OR_CANCELLED) & (F.col("OrderDate") < cut))
    day = F.to_date(cut)
    return orders.groupBy("CustomerID").agg(
        F.datediff(day, F.to_date(F.max("OrderDate"))).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("TotalDue").cast("decimal(29,4)").alias("monetary"),
        F.datediff(day, F.to_date(F.min("OrderDate"))).cast("int").alias("tenure_days"),
    )


def customer_scd2_rows(customer_account: DataFrame) -> DataFrame:
    """Versioned customer history: validity interval, current flag and version number.

    Copies count once; each customer's versions are ordered by
    ``ModifiedDate`` in a window partitioned by customer (a customer has few
    versions, however many orders it places).
    """
    versions = customer_account.select("CustomerID", "ModifiedDate", "EmailAddress", "Phone", "CompanyName").distinct()
    w = Window.partitionBy("CustomerID").orderBy("ModifiedDate")
    return versions.select(
        "CustomerID",
        F.row_number().over(w).cast("int").alias("version"),
        F.col("ModifiedDate").alias("valid_from"),
        F.lead("ModifiedDate").over(w).alias("valid_to"),
        F.lead("ModifiedDate").over(w).isNull().alias("is_current"),
        "EmailAddress", "Phone", "CompanyName",
    )


def customer_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer history table and return it as stored."""
    from starlayer.sources.storage import new_work_dir
    from starlayer.sources.tables import overwrite_table

    t = Extracts(spark, source_dir)
    path = new_work_dir(spark, "customer-history")
    overwrite_table(spark, customer_scd2_rows(t.customer_account), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered under their file names),
# used by the tests to check the reports above on small data.
# ---------------------------------------------------------------------------

LATEST_ORDERS_CTE = """
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderID
                                     ORDER BY RevisionNumber DESC, ModifiedDate DESC) AS rn
        FROM order_header) WHERE rn = 1)"""

LATEST_CUSTOMERS_CTE = """
latest_customer AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY ModifiedDate DESC) AS rn
        FROM customer_account) WHERE rn = 1)"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', OrderDate) AS DATE) AS month FROM order_header),
cohorts AS (SELECT CustomerID, min(month) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort, CAST(datediff('month', c.cohort, a.month) AS INT) AS months_since,
       count(*) AS active, s.cohort_size, count(*) / s.cohort_size AS retention
FROM active a JOIN cohorts c USING (CustomerID) JOIN sizes s ON s.cohort = c.cohort
GROUP BY c.cohort, months_since, s.cohort_size
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH buyers AS (SELECT DISTINCT CustomerID, CAST(year(OrderDate) AS INT) AS year FROM order_header),
first AS (SELECT CustomerID, min(year) AS first_year FROM buyers GROUP BY 1)
SELECT year, count(*) AS buyers, CAST(sum(CASE WHEN first_year < year THEN 1 ELSE 0 END) AS BIGINT) AS returning,
       sum(CASE WHEN first_year < year THEN 1 ELSE 0 END) / count(*) AS repeat_rate
FROM buyers JOIN first USING (CustomerID) GROUP BY year
"""

ORDERS_PER_CUSTOMER_HISTOGRAM_SQL = """
WITH per_customer AS (SELECT CustomerID, count(DISTINCT SalesOrderID) AS n FROM order_header GROUP BY 1),
total AS (SELECT count(DISTINCT SalesOrderID) AS t FROM order_header)
SELECT n AS n_orders, count(*) AS n_customers, n * count(*) / max(t) AS orders_share
FROM per_customer, total GROUP BY n
"""

CUSTOMER_ADDRESS_COUNTS_SQL = """
WITH customers AS (SELECT DISTINCT CustomerID FROM customer_account),
links AS (
    SELECT ca.CustomerID, count(DISTINCT ca.AddressID) AS k,
           array_to_string(list_sort(list(DISTINCT ca.AddressType)), ',') AS types
    FROM customer_address ca WHERE ca.AddressID IN (SELECT AddressID FROM address)
    GROUP BY ca.CustomerID)
SELECT CAST(coalesce(k, 0) AS BIGINT) AS k, coalesce(types, '') AS types, count(*) AS n_customers
FROM customers LEFT JOIN links USING (CustomerID) GROUP BY 1, 2
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT strftime(OrderDate, '%Y-%m') AS month, count(DISTINCT CustomerID) AS n_customers,
       count(DISTINCT SalesOrderID) AS n_orders
FROM order_header GROUP BY 1
"""

CURRENT_ORDERS_SQL = f"""
WITH {LATEST_ORDERS_CTE},
versions AS (SELECT SalesOrderID, CAST(count(DISTINCT RevisionNumber) AS INT) AS n_versions
             FROM order_header GROUP BY 1)
SELECT SalesOrderID, RevisionNumber, Status, OrderDate, ShipDate, CustomerID, TotalDue, ModifiedDate, n_versions
FROM latest JOIN versions USING (SalesOrderID)
"""

CURRENT_CUSTOMER_SNAPSHOT_SQL = f"""
WITH {LATEST_CUSTOMERS_CTE}
SELECT CustomerID, FirstName, LastName, CompanyName, SalesPerson, EmailAddress, Phone, ModifiedDate
FROM latest_customer
"""

SHIP_DELAY_BY_MONTH_SQL = f"""
WITH {LATEST_ORDERS_CTE}
SELECT strftime(OrderDate, '%Y-%m') AS month, count(*) AS n_shipped,
       CAST(avg(datediff('day', CAST(OrderDate AS DATE), CAST(ShipDate AS DATE))) AS DOUBLE) AS avg_days,
       CAST(max(datediff('day', CAST(OrderDate AS DATE), CAST(ShipDate AS DATE))) AS INT) AS max_days,
       CAST(sum(CASE WHEN CAST(ShipDate AS DATE) > CAST(DueDate AS DATE) THEN 1 ELSE 0 END) AS BIGINT) AS n_late
FROM latest WHERE ShipDate IS NOT NULL GROUP BY 1
"""

LATE_SHIPMENTS_SQL = f"""
WITH {LATEST_ORDERS_CTE}
SELECT SalesOrderID, CustomerID, OrderDate, DueDate, ShipDate,
       CAST(datediff('day', CAST(DueDate AS DATE), CAST(ShipDate AS DATE)) AS INT) AS days_late
FROM latest WHERE ShipDate IS NOT NULL AND CAST(ShipDate AS DATE) > CAST(DueDate AS DATE)
"""

OPEN_ORDERS_BACKLOG_SQL = """
WITH known AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderID
                                     ORDER BY RevisionNumber DESC, ModifiedDate DESC) AS rn
        FROM order_header WHERE ModifiedDate <= TIMESTAMP '2026-12-31 23:59:59') WHERE rn = 1)
SELECT SalesOrderID, Status,
       CAST(datediff('day', CAST(OrderDate AS DATE), DATE '2026-12-31') AS INT) AS age_days,
       TotalDue, DueDate < TIMESTAMP '2026-12-31 23:59:59' AS overdue
FROM known WHERE Status IN (1, 2, 3) AND OrderDate <= TIMESTAMP '2026-12-31 23:59:59'
"""

ORDER_STATUS_SUMMARY_SQL = f"""
WITH {LATEST_ORDERS_CTE}
SELECT CAST(year(OrderDate) AS INT) AS year, Status,
       CASE Status WHEN 1 THEN 'In process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered'
                   WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled' END AS status_name,
       count(*) AS n_orders, CAST(sum(TotalDue) AS DECIMAL(29,4)) AS total_due
FROM latest GROUP BY 1, 2
"""

FREIGHT_SHARE_BY_SHIP_METHOD_SQL = f"""
WITH {LATEST_ORDERS_CTE}
SELECT ShipMethod, count(*) AS n_orders, CAST(sum(Freight) AS DECIMAL(29,4)) AS freight,
       CAST(sum(SubTotal) AS DECIMAL(29,4)) AS sub_total,
       CASE WHEN sum(SubTotal) <> 0 THEN CAST(sum(Freight) AS DOUBLE) / CAST(sum(SubTotal) AS DOUBLE) END AS freight_share
FROM latest GROUP BY 1
"""

SALESPERSON_PERFORMANCE_SQL = f"""
WITH {LATEST_ORDERS_CTE}, {LATEST_CUSTOMERS_CTE.strip()}
SELECT c.SalesPerson, CAST(year(o.OrderDate) AS INT) AS year, count(*) AS n_orders,
       count(DISTINCT o.CustomerID) AS n_customers, CAST(sum(o.TotalDue) AS DECIMAL(29,4)) AS total_due
FROM latest o LEFT JOIN latest_customer c ON o.CustomerID = c.CustomerID
GROUP BY 1, 2
"""

SALES_BY_COUNTRY_YEAR_SQL = f"""
WITH {LATEST_ORDERS_CTE}
SELECT trim(a.CountryRegion) AS country, CAST(year(o.OrderDate) AS INT) AS year, count(*) AS n_orders,
       CAST(sum(o.SubTotal) AS DECIMAL(29,4)) AS sub_total, CAST(sum(o.TotalDue) AS DECIMAL(29,4)) AS total_due
FROM latest o LEFT JOIN address a ON o.ShipToAddressID = a.AddressID
GROUP BY 1, 2
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {LATEST_ORDERS_CTE}
SELECT CustomerID, min(OrderDate) AS first_order, max(OrderDate) AS last_order, count(*) AS n_orders,
       CAST(sum(TotalDue) AS DECIMAL(29,4)) AS total_due,
       CAST(sign(sum(TotalDue)) * ((2 * abs(CAST(sum(TotalDue) * 10000 AS HUGEINT)) + count(*)) // (2 * count(*)))
            / 10000 AS DECIMAL(29,4)) AS avg_order
FROM latest WHERE Status NOT IN (4, 6) GROUP BY 1
"""

TOP_CUSTOMERS_PER_YEAR_SQL = f"""
WITH {LATEST_ORDERS_CTE}, {LATEST_CUSTOMERS_CTE.strip()},
per_year AS (
    SELECT CAST(year(OrderDate) AS INT) AS year, CustomerID, CAST(sum(TotalDue) AS DECIMAL(29,4)) AS total_due,
           count(*) AS n_orders
    FROM latest GROUP BY 1, 2),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY total_due DESC) AS INT) AS rnk FROM per_year)
SELECT r.year, r.CustomerID, c.CompanyName AS company, r.total_due, r.n_orders, r.rnk
FROM ranked r LEFT JOIN latest_customer c ON r.CustomerID = c.CustomerID
WHERE r.rnk <= 20
"""

ONLINE_SHARE_BY_MONTH_SQL = f"""
WITH {LATEST_ORDERS_CTE}
SELECT strftime(OrderDate, '%Y-%m') AS month, count(*) AS n_orders,
       CAST(sum(CASE WHEN OnlineOrderFlag THEN 1 ELSE 0 END) AS BIGINT) AS n_online,
       sum(CASE WHEN OnlineOrderFlag THEN 1 ELSE 0 END) / count(*) AS online_share
FROM latest GROUP BY 1
"""

REVENUE_ROLLUP_GEOGRAPHY_SQL = f"""
WITH {LATEST_ORDERS_CTE},
placed AS (
    SELECT trim(a.CountryRegion) AS country, trim(a.StateProvince) AS state, trim(a.City) AS city, o.TotalDue
    FROM latest o LEFT JOIN address a ON o.BillToAddressID = a.AddressID)
SELECT CAST(3 - grouping(country) - grouping(state) - grouping(city) AS INT) AS level, country, state, city,
       count(*) AS n_orders, CAST(sum(TotalDue) AS DECIMAL(29,4)) AS total_due
FROM placed GROUP BY ROLLUP (country, state, city)
"""

REVENUE_BY_WEEKDAY_SQL = f"""
WITH {LATEST_ORDERS_CTE}
SELECT CAST(isodow(OrderDate) AS INT) AS day_no,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(OrderDate)]
           AS Nombre_Dia_Semana,
       count(*) AS n_orders, CAST(sum(TotalDue) AS DECIMAL(29,4)) AS total_due
FROM latest GROUP BY 1, 2
"""

CUSTOMER_RFM_FEATURES_SQL = f"""
WITH {LATEST_ORDERS_CTE}
SELECT CustomerID,
       CAST(datediff('day', CAST(max(OrderDate) AS DATE), DATE '2026-07-01') AS INT) AS recency_days,
       count(*) AS frequency, CAST(sum(TotalDue) AS DECIMAL(29,4)) AS monetary,
       CAST(datediff('day', CAST(min(OrderDate) AS DATE), DATE '2026-07-01') AS INT) AS tenure_days
FROM latest WHERE Status NOT IN (4, 6) AND OrderDate < TIMESTAMP '2026-07-01 00:00:00'
GROUP BY 1
"""

CUSTOMER_SCD2_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT CustomerID, ModifiedDate, EmailAddress, Phone, CompanyName FROM customer_account)
SELECT CustomerID, CAST(row_number() OVER w AS INT) AS version, ModifiedDate AS valid_from,
       lead(ModifiedDate) OVER w AS valid_to, lead(ModifiedDate) OVER w IS NULL AS is_current,
       EmailAddress, Phone, CompanyName
FROM versions WINDOW w AS (PARTITION BY CustomerID ORDER BY ModifiedDate)
"""
