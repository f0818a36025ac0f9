"""Each building block of the pipeline applied on its own to the sales extracts.

These queries run one operator or column function over the real tables, so a
user can see - and a test can check - what that piece does in isolation:
scans and sinks, standardization steps, joins and lookups, pivots, keys,
previews and the scalar functions the star build relies on. Each has
reference SQL below (DuckDB, tables under their file names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.columns import day_text, decode_labels, int_to_binary, link_key, month_name_es
from starlayer.operators.calendar import CALENDAR_START, date_spine, dim_date
from starlayer.operators.dimensions import distinct_members, group_max, pivot_attributes
from starlayer.operators.joins import bridge_join, flatten_snowflake, inner_join, left_join, role_playing_join
from starlayer.operators.keys import surrogate_key
from starlayer.operators.lookups import lookup_composite_key, lookup_date_key, lookup_key, translate_key
from starlayer.operators.standardize import normalize_dates as normalize_date_columns
from starlayer.operators.standardize import qualify_column_names as qualify_names
from starlayer.operators.standardize import split_column_names as split_names
from starlayer.plans.orders import ORDER_STATUS_NAMES
from starlayer.plans.sales_source import ADDRESS_DECLARED, SCHEMA, Extracts, folder_source
from starlayer.sources.source_db import checked_cast, discover_base_tables
from starlayer.sources.source_db import ingest_table as copy_table
from starlayer.sources.source_db import source_query_scan as run_source_query
from starlayer.sources.storage import new_work_dir
from starlayer.sources.tables import catalog_scan as read_catalog
from starlayer.sources.tables import create_database, drop_temp_view, register_table
from starlayer.sources.tables import parquet_scan as read_layer
from starlayer.sources.tables import parquet_sink as write_layer
from starlayer.sources.tables import path_scan as read_path
from starlayer.sources.tables import preview as first_rows
from starlayer.sources.tables import temp_view as make_view

CALENDAR_END = "2026-12-31"

ADDRESS_PARTS = ["AddressLine1", "AddressLine2", "City", "StateProvince", "CountryRegion", "PostalCode"]


# ---------------------------------------------------------------------------
# Scans and sinks
# ---------------------------------------------------------------------------

def source_query_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """A query run against the source: shipped orders with their customer."""
    return run_source_query(folder_source(spark, source_dir),
                            "SELECT SalesOrderID, CustomerID, Status FROM SalesOrderHeader WHERE Status = 5")


def ingest_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """One source table copied with its declared schema, read back from Parquet."""
    path = new_work_dir(spark, "ingest-table")
    copy_table(folder_source(spark, source_dir), "Address", path, schema=ADDRESS_DECLARED)
    return spark.read.parquet(path)


def convert_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order header columns converted to narrower declared types; values that do not fit fail."""
    schema = spark.createDataFrame(
        [], "SalesOrderID int, Status tinyint, CustomerID int, TotalDue decimal(19,2), OnlineOrderFlag boolean").schema
    return checked_cast(Extracts(spark, source_dir).order_header, schema)


def parquet_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders written as snappy Parquet under ``<layer>/<schema>/<table>`` and scanned back."""
    layer = new_work_dir(spark, "layer")
    write_layer(Extracts(spark, source_dir).order_header.select("SalesOrderID", "Status", "OrderDate"),
                layer, SCHEMA, "SalesOrderHeader")
    return read_layer(spark, layer, SCHEMA, "SalesOrderHeader")


def path_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """A table file read by its path, with no catalog entry."""
    return read_path(spark, f"{source_dir.rstrip('/')}/order_header.parquet").select("SalesOrderID", "Status")


def catalog_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """An extract registered as ``extracts.salesorderheader`` and read by name in another letter case."""
    create_database(spark, "extracts")
    register_table(spark, "extracts", "SalesOrderHeader", f"{source_dir.rstrip('/')}/order_header.parquet")
    return read_catalog(spark, "EXTRACTS.SalesOrderHeader").select("SalesOrderID", "Status")


def temp_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session views over orders and calendar days, joined in SQL; the views are dropped after use."""
    make_view(date_spine(spark, CALENDAR_START, CALENDAR_END), "calendar_days")
    make_view(Extracts(spark, source_dir).order_header.select("SalesOrderID", "OrderDate"), "order_days")
    out = spark.sql("SELECT o.SalesOrderID, d.day_no FROM order_days o "
                    "JOIN calendar_days d ON to_date(o.OrderDate) = d.Fecha")
    drop_temp_view(spark, "calendar_days")
    drop_temp_view(spark, "order_days")
    return out


def preview(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` order rows in id order (planned as a top-k, not a full sort)."""
    cols = ["SalesOrderID", "RevisionNumber", "Status", "TotalDue"]
    return first_rows(Extracts(spark, source_dir).order_header.select(*cols), n, order_by=cols)


# ---------------------------------------------------------------------------
# Projections, filters and column rules
# ---------------------------------------------------------------------------

def project_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Selected, ordered and renamed order columns."""
    h = Extracts(spark, source_dir).order_header
    return h.select(F.col("SalesOrderID").alias("order_id"), F.col("CustomerID").alias("customer_id"),
                    F.col("TotalDue").alias("total_due"))


def filter_equals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows matching ANDed equalities: the base tables of one schema."""
    return discover_base_tables(folder_source(spark, source_dir).catalog_table(), SCHEMA)


def normalize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order header with every date-named column rewritten as day text, other columns unchanged."""
    return normalize_date_columns(Extracts(spark, source_dir).order_header)


def split_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rows under word-split column names (``ProductID`` -> ``Product_ID``)."""
    return split_names(Extracts(spark, source_dir).product)


def qualify_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rows with split names and shared names qualified by the table (``Name_Product``)."""
    return qualify_names(split_names(Extracts(spark, source_dir).product), "Product")


def case_when(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each description link with its English text, NULL for other cultures."""
    t = Extracts(spark, source_dir)
    links = t.model_description.join(t.product_description.select("ProductDescriptionID", "Description"),
                                     "ProductDescriptionID")
    return links.select("ProductModelID", "ProductDescriptionID",
                        F.when(F.trim("Culture") == "en", F.col("Description")).alias("en_description"))


def decode_labels_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with their status name and the Spanish name of their order month."""
    h = Extracts(spark, source_dir).order_header
    return h.select("SalesOrderID", "Status", decode_labels("Status", ORDER_STATUS_NAMES).alias("status_name"),
                    month_name_es("OrderDate").alias("Nombre_Mes"))


def cte_subquery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-model descriptions in three languages, written as SQL with a CTE over session views."""
    t = Extracts(spark, source_dir)
    t.model_description.createOrReplaceTempView("model_description_v")
    t.product_description.createOrReplaceTempView("product_description_v")
    return spark.sql("""
        WITH texts AS (
            SELECT md.ProductModelID, trim(md.Culture) AS culture, pd.Description
            FROM model_description_v md JOIN product_description_v pd
              ON md.ProductDescriptionID = pd.ProductDescriptionID)
        SELECT ProductModelID,
               max(CASE WHEN culture = 'en' THEN Description END) AS en_description,
               max(CASE WHEN culture = 'fr' THEN Description END) AS fr_description,
               max(CASE WHEN culture = 'he' THEN Description END) AS he_description
        FROM (SELECT * FROM texts WHERE culture IN ('en', 'fr', 'he')) AS listed
        GROUP BY ProductModelID
    """)


# ---------------------------------------------------------------------------
# Joins and key lookups
# ---------------------------------------------------------------------------

def inner_join_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with their product's list price; unknown products drop out."""
    t = Extracts(spark, source_dir)
    return inner_join(t.order_detail.select("SalesOrderDetailID", "ProductID"),
                      t.product.select("ProductID", "ListPrice"), "ProductID")


def left_join_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with their product's list price, NULL for unknown products."""
    t = Extracts(spark, source_dir)
    return left_join(t.order_detail.select("SalesOrderDetailID", "ProductID"),
                     t.product.select("ProductID", "ListPrice"), "ProductID")


def flatten_snowflake_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with their (required) category and (optional) model names."""
    t = Extracts(spark, source_dir)
    base = t.product.select("ProductID", "ProductCategoryID", "ProductModelID")
    cats = t.product_category.select("ProductCategoryID", F.col("Name").alias("category"))
    models = t.product_model.select("ProductModelID", F.col("Name").alias("model"))
    return flatten_snowflake(base, [(cats, "ProductCategoryID", "inner"), (models, "ProductModelID", "left")])


def bridge_join_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows crossed with each linked address that exists: one row per link."""
    t = Extracts(spark, source_dir)
    return bridge_join(t.customer_account.select("CustomerID", "EmailAddress"),
                       t.customer_address.select("CustomerID", "AddressID"),
                       t.address.select("AddressID", "City"), "CustomerID", "AddressID")


def role_playing_join_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with the country of their billing and of their shipping address."""
    t = Extracts(spark, source_dir)
    countries = t.address.select("AddressID", "CountryRegion")
    return role_playing_join(t.order_header.select("SalesOrderID", "BillToAddressID", "ShipToAddressID"),
                             countries, "AddressID", "CountryRegion",
                             {"BillToAddressID": "bill_country", "ShipToAddressID": "ship_country"})


def _customer_members(t: Extracts) -> DataFrame:
    return surrogate_key(t.customer_account.select("EmailAddress", "Phone").distinct(), "Pk_Member")


def lookup_key_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows with the key of every (e-mail, phone) member sharing their exact e-mail."""
    t = Extracts(spark, source_dir)
    return lookup_key(t.customer_account.select("CustomerID", "EmailAddress"), _customer_members(t),
                      "EmailAddress", "EmailAddress", "Pk_Member", "Fk_Member")


def _address_members(t: Extracts) -> DataFrame:
    return surrogate_key(distinct_members(t.address, ADDRESS_PARTS), "Pk_Address")


def lookup_composite_key_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses with the key of every member whose lines, city and country concatenate equally."""
    t = Extracts(spark, source_dir)
    parts = ["AddressLine1", "AddressLine2", "City", "CountryRegion"]
    return lookup_composite_key(t.address.select("AddressID", *parts), parts, _address_members(t), parts,
                                "Pk_Address", "Fk_Address", null_as_empty=(1,))


def lookup_date_key_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with calendar keys of their order and due day (NULL outside the calendar)."""
    t = Extracts(spark, source_dir)
    return lookup_date_key(t.order_header.select("SalesOrderID", "OrderDate", "DueDate"),
                           dim_date(spark, CALENDAR_START, CALENDAR_END),
                           {"OrderDate": "Fk_Order_Date", "DueDate": "Fk_Due_Date"})


def translate_key_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the key of their product's (name, number) member; orphans keep a NULL key."""
    t = Extracts(spark, source_dir)
    members = surrogate_key(t.product.select("Name", "ProductNumber").distinct(), "Pk_Product")
    return translate_key(t.order_detail.select("SalesOrderDetailID", "ProductID"), t.product, members,
                         "ProductID", "ProductID", ["Name", "ProductNumber"], ["Name", "ProductNumber"],
                         "Pk_Product", "Fk_Product", small_map=True)


# ---------------------------------------------------------------------------
# Aggregations and keys
# ---------------------------------------------------------------------------

def group_max_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The greatest description text per model and trimmed culture."""
    t = Extracts(spark, source_dir)
    texts = t.model_description.select("ProductModelID", "ProductDescriptionID", F.trim("Culture").alias("culture")) \
        .join(t.product_description.select("ProductDescriptionID", "Description"), "ProductDescriptionID")
    return group_max(texts, ["ProductModelID", "culture"], ["Description"])


def pivot_attributes_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per model, one description column per catalog language."""
    t = Extracts(spark, source_dir)
    texts = t.model_description.join(t.product_description.select("ProductDescriptionID", "Description"),
                                     "ProductDescriptionID")
    return pivot_attributes(texts, ["ProductModelID"], "Culture", "Description",
                            ["he", "th", "fr", "ar", "zh-cht", "en"], suffix="_description")


def distinct_members_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct postal address tuples (NULLs group together)."""
    return distinct_members(Extracts(spark, source_dir).address, ADDRESS_PARTS)


def surrogate_key_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (city, state, country) places under dense, repeatable keys."""
    places = Extracts(spark, source_dir).address.select("City", "StateProvince", "CountryRegion").distinct()
    return surrogate_key(places, "Pk_Place")


def hash_link_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with the link key both facts derive from the order id."""
    h = Extracts(spark, source_dir).order_header
    return h.select("SalesOrderID", link_key("SalesOrderID").alias("Key_Order_Detail"))


def date_spine_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days from the first order day to the last due day, both included.

    The bounds come from the order header, so the spine grows with the data's span.
    """
    bounds = Extracts(spark, source_dir).order_header.agg(
        F.min(F.to_date("OrderDate")).alias("lo"), F.max(F.to_date("DueDate")).alias("hi")).first()
    return date_spine(spark, bounds["lo"], bounds["hi"])


# ---------------------------------------------------------------------------
# Scalar functions, each on a real column
# ---------------------------------------------------------------------------

def fn_trim(spark: SparkSession, source_dir: str) -> DataFrame:
    """City with outer spaces removed (tabs and line breaks stay)."""
    a = Extracts(spark, source_dir).address
    return a.select("AddressID", F.trim("City").alias("city"))


def fn_concat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address parts glued with no separator; NULL when any part is NULL."""
    a = Extracts(spark, source_dir).address
    return a.select("AddressID", F.concat("AddressLine1", "AddressLine2", "City").alias("glued"))


def fn_coalesce(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second address line with NULL replaced by ''."""
    a = Extracts(spark, source_dir).address
    return a.select("AddressID", F.coalesce("AddressLine2", F.lit("")).alias("line2"))


def fn_cast_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text parsed as timestamps: a formatted change time parses, an order number gives NULL."""
    h = Extracts(spark, source_dir).order_header
    text = F.date_format("ModifiedDate", "yyyy-MM-dd HH:mm:ss")
    return h.select("SalesOrderID", text.try_cast("timestamp_ntz").alias("parsed"),
                    F.col("SalesOrderNumber").try_cast("timestamp_ntz").alias("unparsable"))


def fn_from_utc_timestamp(spark: SparkSession, source_dir: str, zone: str = "America/Bogota") -> DataFrame:
    """Change times read as UTC and shown on the wall clock of ``zone`` (identity for UTC)."""
    h = Extracts(spark, source_dir).order_header
    return h.select("SalesOrderID",
                    F.convert_timezone(F.lit("UTC"), F.lit("UTC"), F.col("ModifiedDate")).alias("utc"),
                    F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("ModifiedDate")).alias("local"))


def fn_date_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order days as ``yyyy-MM-dd`` text."""
    h = Extracts(spark, source_dir).order_header
    return h.select("SalesOrderID", day_text(F.col("OrderDate"), h.schema["OrderDate"].dataType).alias("order_day"))


def fn_weekday_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short English weekday name (``Mon`` ... ``Sun``) of each order day."""
    h = Extracts(spark, source_dir).order_header
    return h.select("SalesOrderID", F.date_format("OrderDate", "E").alias("weekday"))


def fn_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order day text parsed back to a date."""
    h = Extracts(spark, source_dir).order_header
    return h.select("SalesOrderID", F.to_date(F.date_format("OrderDate", "yyyy-MM-dd")).alias("order_day"))


def fn_current_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each order was placed on or before the day of the run."""
    h = Extracts(spark, source_dir).order_header
    return h.select("SalesOrderID", (F.to_date("OrderDate") <= F.current_date()).alias("placed_by_today"))


def fn_date_add(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order day plus 30 days."""
    h = Extracts(spark, source_dir).order_header
    return h.select("SalesOrderID", F.date_add(F.to_date("OrderDate"), 30).alias("plus_30"))


def fn_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year, month and day of each order."""
    h = Extracts(spark, source_dir).order_header
    return h.select("SalesOrderID", F.year("OrderDate").alias("year"), F.month("OrderDate").alias("month"),
                    F.dayofmonth("OrderDate").alias("day"))


def _shipping_days(spark: SparkSession, source_dir: str) -> DataFrame:
    h = Extracts(spark, source_dir).order_header
    start, end = F.to_date("OrderDate"), F.to_date("ShipDate")
    days = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
    shipped = h.where(start.isNotNull() & end.isNotNull())
    return shipped.select("SalesOrderID", days.alias("days")).distinct()


def fn_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shipped order, the inclusive list of days from order to shipment; empty if it shipped before its order day."""
    return _shipping_days(spark, source_dir)


def fn_posexplode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shipped order, one row per day in transit with its 0-based position."""
    return _shipping_days(spark, source_dir).select("SalesOrderID", F.posexplode("days").alias("pos", "day"))


def fn_int_to_binary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order id as 8 big-endian bytes, shown as hex."""
    h = Extracts(spark, source_dir).order_header
    return h.select("SalesOrderID", F.hex(int_to_binary("SalesOrderID", 8)).alias("id_bytes"))


def fn_md5(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lowercase hex md5 of each order number."""
    h = Extracts(spark, source_dir).order_header
    return h.select("SalesOrderID", F.md5("SalesOrderNumber").alias("digest"))


# ---------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------

def _key(name: str, columns: list[str]) -> str:
    from starlayer.plans.star import dense_key_sql
    return dense_key_sql(name, columns)


SOURCE_QUERY_SCAN_SQL = "SELECT SalesOrderID, CustomerID, Status FROM order_header WHERE Status = 5"

INGEST_TABLE_SQL = """
SELECT CAST(AddressID AS INT) AS AddressID, AddressLine1, AddressLine2, City, StateProvince, CountryRegion,
       PostalCode, rowguid, ModifiedDate FROM address
"""

CONVERT_TYPES_SQL = """
SELECT CAST(SalesOrderID AS INT) AS SalesOrderID, CAST(Status AS TINYINT) AS Status,
       CAST(CustomerID AS INT) AS CustomerID, CAST(TotalDue AS DECIMAL(19,2)) AS TotalDue, OnlineOrderFlag
FROM order_header
"""

PARQUET_SINK_SQL = "SELECT SalesOrderID, Status, OrderDate FROM order_header"
PATH_SCAN_SQL = "SELECT SalesOrderID, Status FROM order_header"
CATALOG_SCAN_SQL = PATH_SCAN_SQL

TEMP_VIEW_SQL = f"""
SELECT SalesOrderID, CAST(datediff('day', DATE '{CALENDAR_START}', CAST(OrderDate AS DATE)) AS BIGINT) AS day_no
FROM order_header
WHERE CAST(OrderDate AS DATE) BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}'
"""

PREVIEW_SQL = """
SELECT SalesOrderID, RevisionNumber, Status, TotalDue FROM order_header
ORDER BY SalesOrderID, RevisionNumber, Status, TotalDue LIMIT 100
"""

PROJECT_ALIAS_SQL = "SELECT SalesOrderID AS order_id, CustomerID AS customer_id, TotalDue AS total_due FROM order_header"

FILTER_EQUALS_SQL = """
SELECT TABLE_SCHEMA AS SchemaName, TABLE_NAME AS TableName FROM source_tables
WHERE TABLE_SCHEMA = 'SalesLT' AND TABLE_TYPE = 'BASE TABLE'
"""

NORMALIZE_DATES_SQL = """
SELECT * REPLACE (strftime(OrderDate, '%Y-%m-%d') AS OrderDate, strftime(DueDate, '%Y-%m-%d') AS DueDate,
                  strftime(ShipDate, '%Y-%m-%d') AS ShipDate, strftime(ModifiedDate, '%Y-%m-%d') AS ModifiedDate)
FROM order_header
"""

_SPLIT_PRODUCT_COLUMNS = """ProductID AS Product_ID, ProductNumber AS Product_Number, StandardCost AS Standard_Cost,
    ListPrice AS List_Price, ProductCategoryID AS Product_Category_ID, ProductModelID AS Product_Model_ID,
    SellStartDate AS Sell_Start_Date, SellEndDate AS Sell_End_Date, DiscontinuedDate AS Discontinued_Date,
    ThumbnailPhotoFileName AS Thumbnail_Photo_File_Name"""

SPLIT_COLUMN_NAMES_SQL = f"SELECT * RENAME ({_SPLIT_PRODUCT_COLUMNS}, ModifiedDate AS Modified_Date) FROM product"

QUALIFY_COLUMN_NAMES_SQL = f"""
SELECT * RENAME ({_SPLIT_PRODUCT_COLUMNS}, Name AS Name_Product, ModifiedDate AS Modified_Date_Product) FROM product
"""

CASE_WHEN_SQL = """
SELECT md.ProductModelID, md.ProductDescriptionID,
       CASE WHEN trim(md.Culture) = 'en' THEN pd.Description END AS en_description
FROM model_description md JOIN product_description pd ON md.ProductDescriptionID = pd.ProductDescriptionID
"""

DECODE_LABELS_SQL = """
SELECT SalesOrderID, Status,
       CASE Status WHEN 1 THEN 'In process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered'
                   WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled' END AS status_name,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
        'Noviembre', 'Diciembre'][month(OrderDate)] AS Nombre_Mes
FROM order_header
"""

CTE_SUBQUERY_SQL = """
WITH texts AS (
    SELECT md.ProductModelID, trim(md.Culture) AS culture, pd.Description
    FROM model_description md JOIN product_description pd ON md.ProductDescriptionID = pd.ProductDescriptionID)
SELECT ProductModelID, max(CASE WHEN culture = 'en' THEN Description END) AS en_description,
       max(CASE WHEN culture = 'fr' THEN Description END) AS fr_description,
       max(CASE WHEN culture = 'he' THEN Description END) AS he_description
FROM texts WHERE culture IN ('en', 'fr', 'he') GROUP BY ProductModelID
"""

INNER_JOIN_SQL = """
SELECT l.ProductID, l.SalesOrderDetailID, p.ListPrice FROM order_detail l JOIN product p ON l.ProductID = p.ProductID
"""

LEFT_JOIN_SQL = """
SELECT l.ProductID, l.SalesOrderDetailID, p.ListPrice FROM order_detail l LEFT JOIN product p ON l.ProductID = p.ProductID
"""

FLATTEN_SNOWFLAKE_SQL = """
SELECT p.ProductModelID, p.ProductCategoryID, p.ProductID, c.Name AS category, m.Name AS model
FROM product p JOIN product_category c ON p.ProductCategoryID = c.ProductCategoryID
LEFT JOIN product_model m ON p.ProductModelID = m.ProductModelID
"""

BRIDGE_JOIN_SQL = """
SELECT a.AddressID, c.CustomerID, c.EmailAddress, a.City
FROM customer_account c JOIN customer_address ca ON c.CustomerID = ca.CustomerID
JOIN address a ON ca.AddressID = a.AddressID
"""

ROLE_PLAYING_JOIN_SQL = """
SELECT h.SalesOrderID, h.BillToAddressID, h.ShipToAddressID, b.CountryRegion AS bill_country,
       s.CountryRegion AS ship_country
FROM order_header h LEFT JOIN address b ON h.BillToAddressID = b.AddressID
LEFT JOIN address s ON h.ShipToAddressID = s.AddressID
"""

LOOKUP_KEY_SQL = f"""
WITH members AS (SELECT {_key("Pk_Member", ["EmailAddress", "Phone"])}, *
                 FROM (SELECT DISTINCT EmailAddress, Phone FROM customer_account))
SELECT c.CustomerID, c.EmailAddress, m.Pk_Member AS Fk_Member
FROM customer_account c LEFT JOIN members m ON c.EmailAddress = m.EmailAddress
"""

LOOKUP_COMPOSITE_KEY_SQL = f"""
WITH members AS (SELECT {_key("Pk_Address", ADDRESS_PARTS)}, *
                 FROM (SELECT DISTINCT {", ".join(ADDRESS_PARTS)} FROM address))
SELECT a.AddressID, a.AddressLine1, a.AddressLine2, a.City, a.CountryRegion, m.Pk_Address AS Fk_Address
FROM address a LEFT JOIN members m
  ON a.AddressLine1 || coalesce(a.AddressLine2, '') || a.City || a.CountryRegion
   = m.AddressLine1 || coalesce(m.AddressLine2, '') || m.City || m.CountryRegion
"""

LOOKUP_DATE_KEY_SQL = f"""
SELECT SalesOrderID, OrderDate, DueDate,
       CASE WHEN CAST(OrderDate AS DATE) BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}'
            THEN CAST(datediff('day', DATE '{CALENDAR_START}', CAST(OrderDate AS DATE)) AS BIGINT) END AS Fk_Order_Date,
       CASE WHEN CAST(DueDate AS DATE) BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}'
            THEN CAST(datediff('day', DATE '{CALENDAR_START}', CAST(DueDate AS DATE)) AS BIGINT) END AS Fk_Due_Date
FROM order_header
"""

TRANSLATE_KEY_SQL = f"""
WITH members AS (SELECT {_key("Pk_Product", ["Name", "ProductNumber"])}, *
                 FROM (SELECT DISTINCT Name, ProductNumber FROM product)),
id_map AS (SELECT p.ProductID, m.Pk_Product FROM product p
           JOIN members m ON p.Name || p.ProductNumber = m.Name || m.ProductNumber)
SELECT l.SalesOrderDetailID, l.ProductID, i.Pk_Product AS Fk_Product
FROM order_detail l LEFT JOIN id_map i ON l.ProductID = i.ProductID
"""

GROUP_MAX_SQL = """
SELECT md.ProductModelID, trim(md.Culture) AS culture, max(pd.Description) AS Description
FROM model_description md JOIN product_description pd ON md.ProductDescriptionID = pd.ProductDescriptionID
GROUP BY 1, 2
"""

PIVOT_ATTRIBUTES_SQL = """
SELECT md.ProductModelID,
       max(CASE WHEN trim(md.Culture) = 'he' THEN pd.Description END) AS he_description,
       max(CASE WHEN trim(md.Culture) = 'th' THEN pd.Description END) AS th_description,
       max(CASE WHEN trim(md.Culture) = 'fr' THEN pd.Description END) AS fr_description,
       max(CASE WHEN trim(md.Culture) = 'ar' THEN pd.Description END) AS ar_description,
       max(CASE WHEN trim(md.Culture) = 'zh-cht' THEN pd.Description END) AS zh_cht_description,
       max(CASE WHEN trim(md.Culture) = 'en' THEN pd.Description END) AS en_description
FROM model_description md JOIN product_description pd ON md.ProductDescriptionID = pd.ProductDescriptionID
GROUP BY 1
"""

DISTINCT_MEMBERS_SQL = f"SELECT DISTINCT {', '.join(ADDRESS_PARTS)} FROM address"

SURROGATE_KEY_SQL = f"""
SELECT {_key("Pk_Place", ["City", "StateProvince", "CountryRegion"])}, *
FROM (SELECT DISTINCT City, StateProvince, CountryRegion FROM address)
"""

HASH_LINK_KEY_SQL = """
SELECT SalesOrderID, md5(unhex(lpad(hex(CAST(SalesOrderID AS BIGINT)), 16, '0'))) AS Key_Order_Detail FROM order_header
"""

DATE_SPINE_SQL = """
WITH b AS (SELECT min(CAST(OrderDate AS DATE)) AS lo, max(CAST(DueDate AS DATE)) AS hi FROM order_header)
SELECT CAST(datediff('day', b.lo, CAST(d AS DATE)) AS BIGINT) AS day_no, CAST(d AS DATE) AS Fecha
FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)
"""

FN_TRIM_SQL = "SELECT AddressID, trim(City) AS city FROM address"
FN_CONCAT_SQL = "SELECT AddressID, AddressLine1 || AddressLine2 || City AS glued FROM address"
FN_COALESCE_SQL = "SELECT AddressID, coalesce(AddressLine2, '') AS line2 FROM address"
FN_CAST_TIMESTAMP_SQL = """
SELECT SalesOrderID, date_trunc('second', ModifiedDate) AS parsed, CAST(NULL AS TIMESTAMP) AS unparsable
FROM order_header
"""
FN_DATE_FORMAT_SQL = "SELECT SalesOrderID, strftime(OrderDate, '%Y-%m-%d') AS order_day FROM order_header"
FN_WEEKDAY_NAME_SQL = "SELECT SalesOrderID, strftime(OrderDate, '%a') AS weekday FROM order_header"
FN_TO_DATE_SQL = "SELECT SalesOrderID, CAST(OrderDate AS DATE) AS order_day FROM order_header"
FN_CURRENT_DATE_SQL = "SELECT SalesOrderID, CAST(OrderDate AS DATE) <= current_date AS placed_by_today FROM order_header"
FN_DATE_ADD_SQL = "SELECT SalesOrderID, CAST(OrderDate AS DATE) + 30 AS plus_30 FROM order_header"
FN_DATE_PARTS_SQL = """
SELECT SalesOrderID, CAST(year(OrderDate) AS INT) AS year, CAST(month(OrderDate) AS INT) AS month,
       CAST(day(OrderDate) AS INT) AS day FROM order_header
"""
_SHIPPING_DAYS_SQL = """
SELECT DISTINCT SalesOrderID,
       list_transform(generate_series(CAST(CAST(OrderDate AS DATE) AS TIMESTAMP), CAST(CAST(ShipDate AS DATE) AS TIMESTAMP),
                                      INTERVAL 1 DAY), lambda x: CAST(x AS DATE)) AS days
FROM order_header WHERE ShipDate IS NOT NULL AND OrderDate IS NOT NULL
"""
FN_SEQUENCE_SQL = _SHIPPING_DAYS_SQL
FN_POSEXPLODE_SQL = f"""
SELECT SalesOrderID, CAST(generate_subscripts(days, 1) - 1 AS INT) AS pos, unnest(days) AS day FROM ({_SHIPPING_DAYS_SQL})
"""
FN_INT_TO_BINARY_SQL = "SELECT SalesOrderID, upper(lpad(hex(CAST(SalesOrderID AS BIGINT)), 16, '0')) AS id_bytes FROM order_header"
FN_MD5_SQL = "SELECT SalesOrderID, md5(SalesOrderNumber) AS digest FROM order_header"
FN_FROM_UTC_TIMESTAMP_SQL = """
SELECT SalesOrderID, ModifiedDate AS utc, timezone('America/Bogota', ModifiedDate AT TIME ZONE 'UTC') AS local
FROM order_header
"""
