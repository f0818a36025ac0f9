"""Data-quality reports and load-time validation over the sales extracts.

Checks are declarative aggregates. Where a check joins a child table to its
parent, the child is first reduced to (value, row count) pairs, so a hot
foreign key value (one customer with a large share of orders) is one row by
the time it meets the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlayer.functions.columns import norm_email, ntz_literal, strip_white
from starlayer.operators.joins import catalog_join, hot_key_join, hot_keys
from starlayer.operators.latest import distinct_lines, latest_orders
from starlayer.plans.sales_source import SOURCE_FILES, Extracts, read
from starlayer.sources.storage import new_work_dir
from starlayer.sources.tables import write_table

SALES_FILES = sorted(SOURCE_FILES.values())

# Foreign keys of the sales schema: (child table, child column, parent table, parent column).
SALES_REFERENCES = [
    ("order_header", "CustomerID", "customer_account", "CustomerID"),
    ("customer_address", "CustomerID", "customer_account", "CustomerID"),
    ("order_header", "ShipToAddressID", "address", "AddressID"),
    ("order_header", "BillToAddressID", "address", "AddressID"),
    ("customer_address", "AddressID", "address", "AddressID"),
    ("order_detail", "SalesOrderID", "order_header", "SalesOrderID"),
    ("order_detail", "ProductID", "product", "ProductID"),
    ("product", "ProductCategoryID", "product_category", "ProductCategoryID"),
    ("product_category", "ParentProductCategoryID", "product_category", "ProductCategoryID"),
    ("product", "ProductModelID", "product_model", "ProductModelID"),
    ("model_description", "ProductModelID", "product_model", "ProductModelID"),
    ("model_description", "ProductDescriptionID", "product_description", "ProductDescriptionID"),
]


class ValidationError(RuntimeError):
    """A blocking validation rule exceeded its limit."""


def orphans(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """(orphan_rows, orphan_values, null_rows) of one foreign key, as a one-row DataFrame."""
    values = child.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(key).alias("_k")).distinct()
    marked = values.join(keys, F.col("_v") == F.col("_k"), "left")
    is_orphan = F.col("_v").isNotNull() & F.col("_k").isNull()
    return marked.agg(
        F.coalesce(F.sum(F.when(is_orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(is_orphan, F.lit(1))).alias("orphan_values"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    )


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each sales foreign key: rows and values pointing at a missing parent, and NULLs."""
    parts = []
    for child, col, parent, key in SALES_REFERENCES:
        counts = orphans(read(spark, source_dir, child), col, read(spark, source_dir, parent), key)
        parts.append(counts.select(F.lit(f"{child}.{col}").alias("child"), F.lit(f"{parent}.{key}").alias("parent"),
                                   "orphan_rows", "orphan_values", "null_rows"))
    return reduce(DataFrame.unionByName, parts)


def duplicates(df: DataFrame) -> DataFrame:
    """Row and id repetition of one table, as a one-row DataFrame.

    Identical rows are collapsed with a partial aggregation first, so many
    copies of one row never travel as raw rows; the per-id step then works
    on distinct rows only.
    """
    first = F.col(f"`{df.columns[0]}`")
    rows = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = rows.groupBy(first.alias("_id")).agg(F.count(F.lit(1)).alias("_distinct"),
                                                  F.sum("_copies").alias("_rows"))
    has_id = F.col("_id").isNotNull()
    return per_id.agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum("_distinct").cast("bigint").alias("n_distinct"),
        F.count(F.when(has_id, F.lit(1))).alias("n_ids"),
        F.count(F.when(has_id & (F.col("_distinct") >= 2), F.lit(1))).alias("ids_with_versions"),
    )


def duplicate_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sales table: exact repeats, and ids that repeat with different content."""
    parts = []
    for name in SALES_FILES:
        d = duplicates(read(spark, source_dir, name))
        parts.append(d.select(F.lit(name).alias("table_name"), "n_rows", "n_distinct",
                              (F.col("n_rows") - F.col("n_distinct")).alias("extra_copies"), "n_ids",
                              "ids_with_versions"))
    return reduce(DataFrame.unionByName, parts)


def profile(df: DataFrame, table: str) -> DataFrame:
    """Column profile of one table: nulls, distinct values, empty and padded text, lengths.

    All columns are unpivoted to (column, value text) and counted per value in
    one aggregation, so the table is read once however many columns it has.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v"))
        for c in df.columns
    ])).alias("_cv")).select("_cv.column_name", "_cv.v")
    per_value = stacked.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("_n"))
    is_text = F.col("column_name").isin(*text_cols) if text_cols else F.lit(False)
    v = F.col("v")
    stats = per_value.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.count(v).alias("n_distinct"),
        F.coalesce(F.sum(F.when(v == "", F.col("_n"))), F.lit(0)).cast("bigint").alias("_empty"),
        F.coalesce(F.sum(F.when((v != "") & (strip_white(v) != v), F.col("_n"))), F.lit(0)).cast("bigint").alias("_pad"),
        F.min(F.length(v)).alias("_min_len"),
        F.max(F.length(v)).alias("_max_len"),
    )
    return stats.select(
        F.lit(table).alias("table_name"), "column_name", "n_rows", "n_null", "n_distinct",
        F.when(is_text, F.col("_empty")).alias("n_empty"),
        F.when(is_text, F.col("_pad")).alias("n_padded"),
        F.when(is_text, F.col("_min_len")).cast("int").alias("min_len"),
        F.when(is_text, F.col("_max_len")).cast("int").alias("max_len"),
    )


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of every sales table."""
    return reduce(DataFrame.unionByName, [profile(read(spark, source_dir, n), n) for n in SALES_FILES])


def freshness_by_table(spark: SparkSession, source_dir: str, cutoff="2026-01-01 00:00:00") -> DataFrame:
    """High-water marks per sales table: row count, first and last change, rows after a cut-off."""
    cut = ntz_literal(cutoff)
    parts = [
        read(spark, source_dir, n).agg(
            F.count(F.lit(1)).alias("n_rows"), F.min("ModifiedDate").alias("min_modified"),
            F.max("ModifiedDate").alias("max_modified"),
            F.count(F.when(F.col("ModifiedDate") > cut, F.lit(1))).alias("n_after_cutoff"),
        ).select(F.lit(n).alias("table_name"), "*")
        for n in SALES_FILES
    ]
    return reduce(DataFrame.unionByName, parts)


def line_rule_reason(orders_known: str, product_known: str) -> F.Column:
    """The first failed order-line rule, or NULL for a good line."""
    expected = F.round(
        (F.col("OrderQty").cast("decimal(5,0)") * F.col("UnitPrice")).cast("decimal(24,4)")
        * (F.lit(1) - F.col("UnitPriceDiscount").cast("decimal(12,4)")).cast("decimal(13,4)"), 6)
    return (
        F.when(F.col(orders_known).isNull(), "no_order")
        .when(F.col("OrderQty") <= 0, "bad_qty")
        .when(F.col("UnitPrice").isNull() | F.col("LineTotal").isNull(), "no_price")
        .when((F.col("UnitPriceDiscount") < 0) | (F.col("UnitPriceDiscount") >= 1), "bad_discount")
        .when(F.col(product_known).isNull(), "no_product")
        .when(F.col("LineTotal") != expected, "bad_total")
    )


def validate_lines(order_detail: DataFrame, order_header: DataFrame, product: DataFrame) -> DataFrame:
    """Distinct order lines with ``reason`` = first failed rule (NULL when the line passes)."""
    lines = order_detail.distinct()
    order_ids = order_header.select(F.col("SalesOrderID").alias("_oid")).distinct()
    product_ids = product.select("ProductID", F.col("ProductID").alias("_pid")).distinct()
    return (
        lines.join(order_ids, F.col("SalesOrderID") == F.col("_oid"), "left")
        .transform(catalog_join, product_ids, "ProductID", "left")
        .withColumn("reason", line_rule_reason("_oid", "_pid"))
        .drop("_oid", "_pid")
    )


def quarantine_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate order lines, store clean and quarantined lines; return the quarantined ones.

    The validated lines are written once, partitioned by outcome, so the
    clean table and the quarantine table together are exactly the distinct
    input and the rules are evaluated in a single pass.
    """
    t = Extracts(spark, source_dir)
    checked = validate_lines(t.order_detail, t.order_header, t.product).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    path = new_work_dir(spark, "line-validation")
    write_table(checked, path, partition_by=["outcome"])
    quarantined = spark.read.schema(checked.schema).parquet(path).where("outcome = 'quarantine'")
    return quarantined.select("SalesOrderDetailID", "SalesOrderID", "ProductID", "reason")


# Order header rules in report order.
HEADER_RULES = ["due_before_order", "ship_before_order", "shipped_without_date", "unknown_customer",
                "unknown_bill_to", "missing_ship_to", "total_mismatch", "before_calendar"]


def header_violations(order_header: DataFrame, customer_account: DataFrame, address: DataFrame,
                      calendar_start: str = "2008-01-01") -> DataFrame:
    """Violations per header rule: rows (repeats counted) and distinct orders; all rules listed."""
    customers = customer_account.select(F.col("CustomerID").alias("_cid")).distinct()
    addresses = address.select(F.col("AddressID").alias("_aid")).distinct()
    salt = ["SalesOrderID", "RevisionNumber", "ModifiedDate"]
    hot = hot_keys(order_header, ["CustomerID", "BillToAddressID"])
    h = hot_key_join(order_header, customers, "CustomerID", "_cid", "left", hot=hot["CustomerID"], salt_by=salt)
    h = hot_key_join(h, addresses, "BillToAddressID", "_aid", "left", hot=hot["BillToAddressID"], salt_by=salt)
    flags = {
        "due_before_order": F.col("DueDate") < F.col("OrderDate"),
        "ship_before_order": F.col("ShipDate") < F.col("OrderDate"),
        "shipped_without_date": (F.col("Status") == 5) & F.col("ShipDate").isNull(),
        "unknown_customer": F.col("_cid").isNull(),
        "unknown_bill_to": F.col("_aid").isNull(),
        "missing_ship_to": F.col("ShipToAddressID").isNull(),
        "total_mismatch": F.col("TotalDue") != F.col("SubTotal") + F.col("TaxAmt") + F.col("Freight"),
        "before_calendar": F.col("OrderDate") < ntz_literal(calendar_start),
    }
    broken = h.select("SalesOrderID", F.explode(F.array(*[
        F.when(F.coalesce(flags[r], F.lit(False)), F.lit(r)) for r in HEADER_RULES])).alias("rule")).where(
        F.col("rule").isNotNull())
    counts = broken.groupBy("rule").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.count_distinct("SalesOrderID").alias("n_orders"))
    rules = order_header.sparkSession.createDataFrame([(r,) for r in HEADER_RULES], "rule string")
    return rules.join(F.broadcast(counts), "rule", "left").select(
        "rule", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"))


def enforce_rules(violations: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Fail the load when a blocking rule (one listed in ``limits``) exceeds its row limit."""
    if limits:
        over = violations.where(F.col("rule").isin(*limits)).collect()
        bad = [(r["rule"], r["n_rows"]) for r in over if r["n_rows"] > limits[r["rule"]]]
        if bad:
            raise ValidationError(f"blocking rules over their limits: {bad}")
    return violations


def validate_order_header(spark: SparkSession, source_dir: str, blocking: dict[str, int] | None = None) -> DataFrame:
    """Rule checks on order headers before the star build; violations per rule."""
    t = Extracts(spark, source_dir)
    return enforce_rules(header_violations(t.order_header, t.customer_account, t.address), blocking or {})


def order_totals_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose header money disagrees with their lines or with itself."""
    t = Extracts(spark, source_dir)
    orders = latest_orders(t.order_header, columns=["SubTotal", "TotalDue", "TaxAmt", "Freight"])
    sums = distinct_lines(t.order_detail, ["SalesOrderID", "LineTotal"]).groupBy(
        F.col("SalesOrderID").alias("_oid")).agg(F.sum(F.coalesce("LineTotal", F.lit(0))).alias("_sum"))
    joined = orders.join(sums, F.col("SalesOrderID") == F.col("_oid"), "left")
    line_sum = F.round(F.coalesce(F.col("_sum"), F.lit(0)), 4).cast("decimal(38,4)")
    out = joined.select("SalesOrderID", "SubTotal", line_sum.alias("line_sum"),
                        (F.col("TotalDue") != F.col("SubTotal") + F.col("TaxAmt") + F.col("Freight")).alias("_bad_total"))
    bad_lines = F.col("SubTotal") != F.col("line_sum")
    issue = (F.when(bad_lines & F.col("_bad_total"), "both").when(bad_lines, "lines")
             .when(F.col("_bad_total"), "total"))
    return out.select("SalesOrderID", "SubTotal", "line_sum",
                      (F.col("SubTotal") - F.col("line_sum")).cast("decimal(38,4)").alias("diff"),
                      issue.alias("issue")).where(F.col("issue").isNotNull())


def email_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mail addresses shared by several customer ids once case and outer blanks are ignored."""
    t = Extracts(spark, source_dir)
    emails = t.customer_account.where(F.col("EmailAddress").isNotNull()).select(
        norm_email("EmailAddress").alias("email"), "CustomerID", "EmailAddress").distinct()
    grouped = emails.groupBy("email").agg(
        F.array_sort(F.collect_set("CustomerID")).alias("customer_ids"),
        F.count_distinct("EmailAddress").alias("n_spellings"))
    return grouped.select("email", F.size("customer_ids").cast("bigint").alias("n_customers"), "n_spellings",
                          "customer_ids").where(F.col("n_customers") >= 2)


def address_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address ids that denote the same place after trimming and lower-casing."""
    t = Extracts(spark, source_dir)
    def norm(c):
        return F.lower(F.trim(c))

    keyed = t.address.select(
        norm(F.col("AddressLine1")).alias("line1"), norm(F.coalesce("AddressLine2", F.lit(""))).alias("line2"),
        norm(F.col("City")).alias("city"), norm(F.col("StateProvince")).alias("state"),
        norm(F.col("CountryRegion")).alias("country"), norm(F.col("PostalCode")).alias("postal_code"),
        "AddressID",
    )
    parts = ["line1", "line2", "city", "state", "country", "postal_code"]
    complete = reduce(lambda a, b: a & b, [F.col(p).isNotNull() for p in parts])
    grouped = keyed.where(complete).groupBy(*parts).agg(
        F.array_sort(F.collect_set("AddressID")).alias("address_ids"))
    return grouped.select(*parts, F.size("address_ids").cast("bigint").alias("n_ids"), "address_ids",
                          F.array_min("address_ids").alias("keep_id")).where(F.col("n_ids") >= 2)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered under their file names),
# used by the tests to check the reports above on small data.
# ---------------------------------------------------------------------------

ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{col}' AS child, '{parent}.{key}' AS parent,
       CAST(count(*) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {key} FROM {parent}
                                                                          WHERE {key} IS NOT NULL)) AS BIGINT)
           AS orphan_rows,
       CAST(count(DISTINCT c.{col}) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (
           SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS BIGINT) AS orphan_values,
       CAST(count(*) FILTER (WHERE c.{col} IS NULL) AS BIGINT) AS null_rows
FROM {child} c"""
    for child, col, parent, key in SALES_REFERENCES
)

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS n_distinct,
       (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS extra_copies,
       (SELECT count(DISTINCT {first}) FROM {name}) AS n_ids,
       (SELECT count(*) FROM (SELECT {first} FROM (SELECT DISTINCT * FROM {name}) WHERE {first} IS NOT NULL
                              GROUP BY 1 HAVING count(*) >= 2)) AS ids_with_versions"""
    for name, first in [
        ("address", "AddressID"), ("customer_account", "CustomerID"), ("customer_address", "CustomerID"),
        ("model_description", "ProductModelID"), ("order_detail", "SalesOrderID"), ("order_header", "SalesOrderID"),
        ("product", "ProductID"), ("product_category", "ProductCategoryID"),
        ("product_description", "ProductDescriptionID"), ("product_model", "ProductModelID"),
    ]
)

FRESHNESS_BY_TABLE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS n_rows, min(ModifiedDate) AS min_modified,
       max(ModifiedDate) AS max_modified,
       count(*) FILTER (WHERE ModifiedDate > TIMESTAMP '2026-01-01 00:00:00') AS n_after_cutoff
FROM {name}"""
    for name in SALES_FILES
)

QUARANTINE_ORDER_LINES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_detail),
checked AS (
    SELECT l.*, CASE
        WHEN l.SalesOrderID NOT IN (SELECT SalesOrderID FROM order_header) THEN 'no_order'
        WHEN l.OrderQty <= 0 THEN 'bad_qty'
        WHEN l.UnitPrice IS NULL OR l.LineTotal IS NULL THEN 'no_price'
        WHEN l.UnitPriceDiscount < 0 OR l.UnitPriceDiscount >= 1 THEN 'bad_discount'
        WHEN l.ProductID NOT IN (SELECT ProductID FROM product) THEN 'no_product'
        WHEN l.LineTotal <> round(CAST(l.OrderQty AS DECIMAL(5,0)) * l.UnitPrice * (1 - l.UnitPriceDiscount), 6)
            THEN 'bad_total'
    END AS reason
    FROM lines l)
SELECT SalesOrderDetailID, SalesOrderID, ProductID, reason FROM checked WHERE reason IS NOT NULL
"""

VALIDATE_ORDER_HEADER_SQL = """
WITH h AS (
    SELECT *, CustomerID IN (SELECT CustomerID FROM customer_account) AS known_customer,
           BillToAddressID IN (SELECT AddressID FROM address) AS known_bill
    FROM order_header),
flags AS (
    SELECT SalesOrderID, unnest([
        CASE WHEN DueDate < OrderDate THEN 'due_before_order' END,
        CASE WHEN ShipDate < OrderDate THEN 'ship_before_order' END,
        CASE WHEN Status = 5 AND ShipDate IS NULL THEN 'shipped_without_date' END,
        CASE WHEN NOT coalesce(known_customer, false) THEN 'unknown_customer' END,
        CASE WHEN NOT coalesce(known_bill, false) THEN 'unknown_bill_to' END,
        CASE WHEN ShipToAddressID IS NULL THEN 'missing_ship_to' END,
        CASE WHEN TotalDue <> SubTotal + TaxAmt + Freight THEN 'total_mismatch' END,
        CASE WHEN OrderDate < TIMESTAMP '2008-01-01 00:00:00' THEN 'before_calendar' END]) AS rule
    FROM h),
rules AS (SELECT unnest(['due_before_order', 'ship_before_order', 'shipped_without_date', 'unknown_customer',
                         'unknown_bill_to', 'missing_ship_to', 'total_mismatch', 'before_calendar']) AS rule)
SELECT r.rule, CAST(count(f.rule) AS BIGINT) AS n_rows, CAST(count(DISTINCT f.SalesOrderID) AS BIGINT) AS n_orders
FROM rules r LEFT JOIN flags f ON f.rule = r.rule GROUP BY r.rule
"""

ORDER_TOTALS_RECONCILIATION_SQL = """
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderID
                                     ORDER BY RevisionNumber DESC, ModifiedDate DESC) AS rn
        FROM order_header) WHERE rn = 1),
sums AS (SELECT SalesOrderID, sum(coalesce(LineTotal, 0)) AS s FROM (SELECT DISTINCT * FROM order_detail) GROUP BY 1),
joined AS (
    SELECT o.SalesOrderID, o.SubTotal, CAST(round(coalesce(s.s, 0), 4) AS DECIMAL(38,4)) AS line_sum,
           o.TotalDue <> o.SubTotal + o.TaxAmt + o.Freight AS bad_total
    FROM latest o LEFT JOIN sums s ON o.SalesOrderID = s.SalesOrderID)
SELECT SalesOrderID, SubTotal, line_sum, CAST(SubTotal - line_sum AS DECIMAL(38,4)) AS diff,
       CASE WHEN SubTotal <> line_sum AND bad_total THEN 'both' WHEN SubTotal <> line_sum THEN 'lines'
            WHEN bad_total THEN 'total' END AS issue
FROM joined WHERE SubTotal <> line_sum OR bad_total
"""

EMAIL_CONFLICTS_SQL = """
SELECT lower(trim(EmailAddress)) AS email, count(DISTINCT CustomerID) AS n_customers,
       count(DISTINCT EmailAddress) AS n_spellings, list_sort(list(DISTINCT CustomerID)) AS customer_ids
FROM customer_account WHERE EmailAddress IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT CustomerID) >= 2
"""

ADDRESS_DUPLICATE_GROUPS_SQL = """
SELECT lower(trim(AddressLine1)) AS line1, lower(trim(coalesce(AddressLine2, ''))) AS line2,
       lower(trim(City)) AS city, lower(trim(StateProvince)) AS state, lower(trim(CountryRegion)) AS country,
       lower(trim(PostalCode)) AS postal_code, count(DISTINCT AddressID) AS n_ids,
       list_sort(list(DISTINCT AddressID)) AS address_ids, min(AddressID) AS keep_id
FROM address
WHERE AddressLine1 IS NOT NULL AND City IS NOT NULL AND StateProvince IS NOT NULL AND CountryRegion IS NOT NULL
      AND PostalCode IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(DISTINCT AddressID) >= 2
"""
