"""The gold star: four dimensions and two facts built from silver sales tables.

Silver tables carry standardized names (``Sales_Order_ID``, ``Name_Product``,
``Modified_Date_Address`` ...) and day text for dates. The builders below take
them as DataFrames keyed by source table name, so they work the same on a
stored silver layer or on silver frames computed on the fly.

Facts resolve their keys against *stored* dimensions: surrogate keys are
assigned when a dimension is built, and storing it is the barrier that makes
every fact key point at a stored member.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.columns import link_key
from starlayer.operators.calendar import CALENDAR_START, day_count, dim_date
from starlayer.operators.dimensions import distinct_members, pivot_attributes
from starlayer.operators.joins import catalog_join, concat_key, hot_key_join, hot_keys
from starlayer.operators.keys import surrogate_key
from starlayer.operators.latest import latest_customers, latest_orders
from starlayer.operators.lookups import lookup_composite_key, lookup_date_key
from starlayer.sources.tables import overwrite_merge_schema, register_layer, table_path

GOLD_SCHEMA = "SalesLT"

# Catalog languages that get a description column, in column order.
DESCRIPTION_CULTURES = ["he", "th", "fr", "ar", "zh-cht", "en"]

PRODUCT_ATTRIBUTES = [
    ("Name_Product", "Name_Product"), ("Product_Number", "Product_Number"), ("Color", "color"),
    ("Standard_Cost", "Standard_Cost"), ("List_Price", "List_Price"), ("Size", "Size"), ("Weight", "Weight"),
    ("Sell_Start_Date", "Sell_Start_Date"), ("Sell_End_Date", "Sell_End_Date"),
    ("Discontinued_Date", "Discontinued_Date"), ("Name_ProductCategory", "Name_ProductCategory"),
    ("Name_ProductModel", "Name_ProductModel"),
] + [(f"{c.replace('-', '_')}_description",) * 2 for c in DESCRIPTION_CULTURES]

CUSTOMER_ATTRIBUTES = ["Name_Style", "Title", "First_Name", "Middle_Name", "Last_Name", "Suffix", "Company_Name",
                       "Sales_Person", "Email_Address", "Phone", "Password_Hash"]

ADDRESS_ATTRIBUTES = ["Address_Line1", "Address_Line2", "City", "State_Province", "Country_Region", "Postal_Code"]

# Attributes the order fact compares to find an address member (no separator, line 2 may be NULL).
ADDRESS_MATCH = ["Address_Line1", "Address_Line2", "City", "Country_Region"]

# The calendar reaches at least to this day, and to the end of the year of the last order.
CALENDAR_END = dt.date(2026, 12, 31)

GOLD_TABLES = ["dim_product", "dim_customer", "dim_address", "dim_tiempo", "fact_orden", "fact_order_detail"]


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------

def model_descriptions(silver: dict[str, DataFrame]) -> DataFrame:
    """One row per model with its description in each catalog language.

    Culture codes are compared with outer blanks removed; unknown description
    ids drop out; several texts for one culture resolve to the greatest.
    The pivot runs on the link table before any product join, so products
    never fan out over languages.
    """
    links = silver["ProductModelProductDescription"].select("Product_Model_ID", "Product_Description_ID", "Culture")
    texts = silver["ProductDescription"].select("Product_Description_ID", "Description")
    joined = links.join(texts, "Product_Description_ID", "inner")
    return pivot_attributes(joined, ["Product_Model_ID"], "Culture", "Description", DESCRIPTION_CULTURES,
                            suffix="_description")


def product_members(silver: dict[str, DataFrame]) -> DataFrame:
    """Products flattened with category, model and descriptions.

    A product without a matching category is dropped; a missing model gives
    NULL model name and descriptions (descriptions hang off the model row).
    """
    product = silver["Product"]
    category = silver["ProductCategory"].select("Product_Category_ID", "Name_ProductCategory")
    model = silver["ProductModel"].select(F.col("Product_Model_ID").alias("_model_id"), "Name_ProductModel")
    descs = model_descriptions(silver).withColumnRenamed("Product_Model_ID", "_desc_model_id")
    flat = (
        product.join(category, "Product_Category_ID", "inner")
        .join(model, F.col("Product_Model_ID") == F.col("_model_id"), "left")
        .join(descs, F.col("_model_id") == F.col("_desc_model_id"), "left")
    )
    return distinct_members(flat.select(*[F.col(s).alias(o) for s, o in PRODUCT_ATTRIBUTES]),
                            [o for _, o in PRODUCT_ATTRIBUTES])


def build_dim_product(silver: dict[str, DataFrame]) -> DataFrame:
    """The product members, keyed."""
    return surrogate_key(product_members(silver), "Pk_Product")


def customer_members(silver: dict[str, DataFrame], exclude: tuple[str, ...] = ()) -> DataFrame:
    """Distinct customer attribute tuples, every version and repeat included.

    ``exclude`` drops attributes (e.g. ``Password_Hash``) before grouping, so
    members that differed only in them merge.
    """
    return distinct_members(silver["Customer"], [a for a in CUSTOMER_ATTRIBUTES if a not in exclude])


def build_dim_customer(silver: dict[str, DataFrame], exclude: tuple[str, ...] = ()) -> DataFrame:
    """The customer members without the attributes in ``exclude``, keyed."""
    return surrogate_key(customer_members(silver, exclude), "Pk_Customer")


def address_members(silver: dict[str, DataFrame]) -> DataFrame:
    """Distinct postal address tuples; NULL and '' stay different."""
    return distinct_members(silver["Address"], ADDRESS_ATTRIBUTES)


def build_dim_address(silver: dict[str, DataFrame]) -> DataFrame:
    """The address members, keyed."""
    return surrogate_key(address_members(silver), "Pk_Address")


def calendar_end(orders: DataFrame) -> dt.date:
    """The last day that a calendar for ``orders`` (standardized headers) needs: ``CALENDAR_END``, or the end of the last order's year."""
    days = [F.max(F.to_date(c)) for c in ("Order_Date", "Due_Date", "Ship_Date")]
    latest = orders.agg(F.greatest(*days)).first()[0]
    return max(CALENDAR_END, dt.date(latest.year, 12, 31)) if latest else CALENDAR_END


def build_dim_tiempo(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """The calendar from ``start`` to ``end``."""
    return dim_date(spark, start, end)


# ---------------------------------------------------------------------------
# Facts
# ---------------------------------------------------------------------------

def address_keys(silver: dict[str, DataFrame], dim_address: DataFrame) -> DataFrame:
    """Every address id with each member matching its concatenated lines, city and country.

    Addresses with no match keep one row with a NULL key; the map is
    address-sized, so the order-sized fact meets it once per role.
    """
    addr = silver["Address"].select(F.col("Address_ID").alias("_aid"),
                                    concat_key(ADDRESS_MATCH, ("Address_Line2",)).alias("_ak"))
    members = dim_address.select(concat_key(ADDRESS_MATCH, ("Address_Line2",)).alias("_ak"), "Pk_Address")
    return addr.join(members, "_ak", "left").select("_aid", "Pk_Address")


def customer_keys(silver: dict[str, DataFrame], addr_keys: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every customer id with the keys of its linked addresses and of the members that share its exact e-mail.

    Customers without an e-mail keep their rows with a NULL key; a value of their own spreads them over the tasks of the join.
    """
    customers = silver["Customer"].select(F.col("Customer_ID").alias("_cid"), "Email_Address")
    links = silver["CustomerAddress"].select(F.col("Customer_ID").alias("_cid"), F.col("Address_ID").alias("_caid"))
    placed = customers.join(links, "_cid").join(
        addr_keys.select(F.col("_aid").alias("_caid"), F.col("Pk_Address").alias("Fk_Customer_Address")), "_caid")
    members = dim_customer.where("Email_Address IS NOT NULL").select(F.col("Email_Address").alias("_email"), F.col("Pk_Customer").alias("Fk_Customer"))
    email = F.coalesce("Email_Address", F.concat(F.lit("\0"), F.col("_cid").cast("string")))
    return placed.withColumn("_email", email).join(members, "_email", "left").select("_cid", "Fk_Customer", "Fk_Customer_Address")


def product_keys(silver: dict[str, DataFrame], dim_product: DataFrame) -> DataFrame:
    """``Product_ID, Fk_Product``: every product id with the members that share its name and number."""
    natural = ["Name_Product", "Product_Number"]
    members = dim_product.select(concat_key(natural).alias("_nat"), F.col("Pk_Product").alias("Fk_Product"))
    return silver["Product"].select("Product_ID", concat_key(natural).alias("_nat")).join(members, "_nat").select("Product_ID", "Fk_Product")


def build_fact_orden(silver: dict[str, DataFrame], dim_customer: DataFrame, dim_address: DataFrame,
                     dim_tiempo: DataFrame, calendar_days: int | None = None) -> DataFrame:
    """Order fact with customer, address and date keys, with classic drops and fan-out.

    Every header row (revisions and repeats included) is crossed with each
    customer row of its id and each linked address that exists; orders whose
    customer, linked address, billing or shipping address is missing give no
    row. Keys come from the stored dimensions: customer by exact e-mail,
    addresses by concatenated lines, city and country, dates by day. All
    key maps are resolved on the customer- and address-sized tables first,
    so the order-sized header is joined to three small maps and a calendar.
    """
    header = silver["SalesOrderHeader"]
    addr_keys = address_keys(silver, dim_address)
    customers = customer_keys(silver, addr_keys, dim_customer)
    bill = addr_keys.select(F.col("_aid").alias("_bid"), F.col("Pk_Address").alias("Fk_Bill_Address"))
    ship = addr_keys.select(F.col("_aid").alias("_sid"), F.col("Pk_Address").alias("Fk_ship_Address"))
    # A reseller can hold a large share of all orders: its orders meet a broadcast of its own keys.
    # Its billing and shipping addresses are just as hot, so every role joins the same way.
    # Hot keys are sketched on the header scan, so no join runs twice; rows are salted by order.
    salt = ["Sales_Order_ID", "Revision_Number", "Modified_Date_SalesOrderHeader"]
    hot = hot_keys(header, ["Customer_ID", "Bill_To_Address_ID", "Ship_To_Address_ID"])
    fact = hot_key_join(header, bill, "Bill_To_Address_ID", "_bid", "inner", hot=hot["Bill_To_Address_ID"],
                        salt_by=salt)
    fact = hot_key_join(fact, ship, "Ship_To_Address_ID", "_sid", "inner", hot=hot["Ship_To_Address_ID"],
                        salt_by=salt)
    broadcast = calendar_days is not None and calendar_days <= 100_000
    fact = lookup_date_key(fact, dim_tiempo, {"Ship_Date": "Fk_Ship_Date", "Order_Date": "Fk_Order_Date",
                                              "Due_Date": "Fk_Due_Date"}, broadcast=broadcast)
    # Customers with several addresses multiply rows, so they come last.
    fact = hot_key_join(fact, customers, "Customer_ID", "_cid", "inner", hot=hot["Customer_ID"], salt_by=salt)
    out = fact.select(
        link_key("Sales_Order_ID").alias("Key_Order_Detail"),
        "Revision_Number", "Status", "Online_Order_Flag", "Sales_Order_Number", "Account_Number",
        "Credit_Card_Approval_Code", "Sub_Total", "Tax_Amt", "Freight", "Total_Due",
        "Fk_Customer", "Fk_Customer_Address", "Fk_Bill_Address", "Fk_ship_Address",
        "Fk_Ship_Date", "Fk_Order_Date", "Fk_Due_Date",
    )
    # Unique per stored row; nothing references order keys, so no shuffle is spent on them.
    return surrogate_key(out, "Pk_Order", strategy="monotonic")


def build_fact_order_detail(silver: dict[str, DataFrame], dim_product: DataFrame,
                            broadcast_rows: int = 200_000) -> DataFrame:
    """Order line fact: link key to the order and the product member key.

    The product-id-to-member map is catalog-sized and joined as such, so a best-selling product never concentrates
    lines in one task. Unknown products and products missing from the dimension keep
    their line with a NULL key; several matching members give several rows.
    """
    lines = catalog_join(silver["SalesOrderDetail"], product_keys(silver, dim_product), "Product_ID", "left", broadcast_rows)
    return lines.select(
        link_key("Sales_Order_ID").alias("Key_order"),
        "Order_Qty", "Unit_Price", "Unit_Price_Discount", "Line_Total", "Fk_Product",
    )


def build_fact_orden_one_per_order(order_header: DataFrame, customer_account: DataFrame, address: DataFrame,
                                   dim_customer: DataFrame, dim_address: DataFrame,
                                   dim_tiempo: DataFrame) -> DataFrame:
    """Strict order fact: one row per order at its latest revision, every order kept.

    Works on the source-named extracts (exact timestamps decide the latest
    revision and customer version). The customer key is the smallest member
    equal to the customer's latest row on every attribute, NULL-safe; the
    address keys are the members equal to the address row on all six
    attributes. Unknown or NULL ids give NULL keys.
    """
    orders = latest_orders(order_header, columns=["CustomerID", "BillToAddressID", "ShipToAddressID", "ShipDate",
                                                  "OrderDate", "DueDate", "Status", "SubTotal", "TotalDue"])
    src_attrs = ["NameStyle", "Title", "FirstName", "MiddleName", "LastName", "Suffix", "CompanyName",
                 "SalesPerson", "EmailAddress", "Phone", "PasswordHash"]
    customers = latest_customers(customer_account, src_attrs).select("CustomerID", *src_attrs)
    cust_map = lookup_composite_key(customers, src_attrs, dim_customer, CUSTOMER_ATTRIBUTES, "Pk_Customer",
                                    "Fk_Customer", match="columns", on_duplicate="min").select(
        F.col("CustomerID").alias("_cid"), "Fk_Customer")
    addr_src = ["AddressLine1", "AddressLine2", "City", "StateProvince", "CountryRegion", "PostalCode"]
    addr_map = lookup_composite_key(address.select("AddressID", *addr_src), addr_src, dim_address,
                                    ADDRESS_ATTRIBUTES, "Pk_Address", "_pk", match="columns",
                                    on_duplicate="min").select("AddressID", "_pk")
    hot = hot_keys(order_header, ["CustomerID", "BillToAddressID", "ShipToAddressID"])
    fact = hot_key_join(orders, cust_map, "CustomerID", "_cid", "left", hot=hot["CustomerID"], salt_by=["SalesOrderID"])
    for id_col, out_col in (("BillToAddressID", "Fk_Bill_Address"), ("ShipToAddressID", "Fk_ship_Address")):
        m = addr_map.select(F.col("AddressID").alias(f"_{out_col}"), F.col("_pk").alias(out_col))
        fact = hot_key_join(fact, m, id_col, f"_{out_col}", "left", hot=hot[id_col], salt_by=["SalesOrderID"])
    fact = lookup_date_key(fact, dim_tiempo, {"ShipDate": "Fk_Ship_Date", "OrderDate": "Fk_Order_Date",
                                              "DueDate": "Fk_Due_Date"})
    return fact.select(
        link_key("SalesOrderID").alias("Key_Order_Detail"),
        F.col("RevisionNumber").alias("Revision_Number"), "Status",
        F.col("SubTotal").alias("Sub_Total"), F.col("TotalDue").alias("Total_Due"),
        "Fk_Customer", "Fk_Bill_Address", "Fk_ship_Address", "Fk_Ship_Date", "Fk_Order_Date", "Fk_Due_Date",
    )


# ---------------------------------------------------------------------------
# The whole star
# ---------------------------------------------------------------------------

def _store(spark: SparkSession, df: DataFrame, gold: str, name: str, part: str | None = None) -> DataFrame:
    path = table_path(table_path(gold, GOLD_SCHEMA, name), None, part or "")
    overwrite_merge_schema(spark, df, path)
    return spark.read.parquet(path)


def build_star(spark: SparkSession, silver: dict[str, DataFrame], gold: str, last_day=None,
               calendar_start=CALENDAR_START, database: str | None = "gold", part: str | None = None) -> DataFrame:
    """Build and store the gold star; dimensions first, then facts from the stored copies.

    The calendar runs from ``calendar_start`` to ``last_day``, by default as far as the orders need (see ``calendar_end``).

    Each table is overwritten with new columns added to its schema. The
    gold folders are registered in catalog ``database`` (skipped if None).
    With ``part`` (such as ``release=3``) each table goes to that partition of its folder, beside the others there.
    Returns one row per gold table: table_name, n_rows, n_columns.
    """
    last_day = last_day or calendar_end(silver["SalesOrderHeader"])
    stored: dict[str, DataFrame] = {}

    def store(name: str, df: DataFrame) -> None:
        stored[name] = _store(spark, df, gold, name, part)

    store("dim_product", build_dim_product(silver))
    store("dim_customer", build_dim_customer(silver))
    store("dim_address", build_dim_address(silver))
    store("dim_tiempo", build_dim_tiempo(spark, calendar_start, last_day))
    days = day_count(calendar_start, last_day)
    store("fact_orden", build_fact_orden(silver, stored["dim_customer"], stored["dim_address"], stored["dim_tiempo"], days))
    store("fact_order_detail", build_fact_order_detail(silver, stored["dim_product"]))
    counts = {}
    if database:
        # Registration already counts each table through its catalog name.
        counts = {r["table_name"]: r["n_rows"] for r in register_layer(spark, gold, database, GOLD_SCHEMA).collect()}
    rows = [(name, counts[name] if name in counts else stored[name].count(), len(stored[name].columns))
            for name in GOLD_TABLES]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_columns int")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the source-named extract tables), used
# by the tests to check the star. Dense keys are reproducible: a member's key
# is its position in (digest, attributes) order, 0-based.
# ---------------------------------------------------------------------------

def digest_sql(columns: list[str]) -> str:
    """DuckDB text of the member digest that ``operators.keys.row_digest`` computes."""
    parts = [
        f"CASE WHEN {c} IS NULL THEN '-' ELSE CAST(length(CAST({c} AS VARCHAR)) AS VARCHAR) || ':' "
        f"|| CAST({c} AS VARCHAR) END"
        for c in columns
    ]
    return f"md5(concat_ws('|', {', '.join(parts)}))"


def dense_key_sql(name: str, columns: list[str]) -> str:
    """DuckDB text of the dense key ``operators.keys.surrogate_key`` assigns over ``columns``."""
    order = ", ".join(f"{c} NULLS FIRST" for c in columns)
    return f"CAST(row_number() OVER (ORDER BY {digest_sql(columns)}, {order}) - 1 AS BIGINT) AS {name}"


_PRODUCT_COLUMNS = [o for _, o in PRODUCT_ATTRIBUTES]

DIM_PRODUCT_SQL = f"""
WITH descs AS (
    SELECT md.ProductModelID,
           {", ".join(f"max(CASE WHEN trim(md.Culture) = '{c}' THEN pd.Description END) AS {c.replace('-', '_')}_description"
                      for c in DESCRIPTION_CULTURES)}
    FROM model_description md JOIN product_description pd ON md.ProductDescriptionID = pd.ProductDescriptionID
    GROUP BY 1),
members AS (
    SELECT DISTINCT p.Name AS Name_Product, p.ProductNumber AS Product_Number, p.Color AS color,
           p.StandardCost AS Standard_Cost, p.ListPrice AS List_Price, p.Size, p.Weight,
           strftime(p.SellStartDate, '%Y-%m-%d') AS Sell_Start_Date, strftime(p.SellEndDate, '%Y-%m-%d') AS Sell_End_Date,
           strftime(p.DiscontinuedDate, '%Y-%m-%d') AS Discontinued_Date, c.Name AS Name_ProductCategory,
           m.Name AS Name_ProductModel, {", ".join(f"d.{c.replace('-', '_')}_description" for c in DESCRIPTION_CULTURES)}
    FROM product p JOIN product_category c ON p.ProductCategoryID = c.ProductCategoryID
    LEFT JOIN product_model m ON p.ProductModelID = m.ProductModelID
    LEFT JOIN descs d ON m.ProductModelID = d.ProductModelID)
SELECT {dense_key_sql("Pk_Product", _PRODUCT_COLUMNS)}, * FROM members
"""

_CUSTOMER_SOURCE = ["NameStyle", "Title", "FirstName", "MiddleName", "LastName", "Suffix", "CompanyName",
                    "SalesPerson", "EmailAddress", "Phone", "PasswordHash"]


def _dim_customer_sql(exclude: tuple[str, ...] = ()) -> str:
    pairs = [(s, o) for s, o in zip(_CUSTOMER_SOURCE, CUSTOMER_ATTRIBUTES) if o not in exclude]
    cols = [o for _, o in pairs]
    return f"""
WITH members AS (SELECT DISTINCT {", ".join(f"{s} AS {o}" for s, o in pairs)} FROM customer_account)
SELECT {dense_key_sql("Pk_Customer", cols)}, * FROM members
"""


DIM_CUSTOMER_SQL = _dim_customer_sql()
DIM_CUSTOMER_NO_SECRETS_SQL = _dim_customer_sql(("Password_Hash",))

_ADDRESS_SOURCE = ["AddressLine1", "AddressLine2", "City", "StateProvince", "CountryRegion", "PostalCode"]

DIM_ADDRESS_SQL = f"""
WITH members AS (SELECT DISTINCT {", ".join(f"{s} AS {o}" for s, o in zip(_ADDRESS_SOURCE, ADDRESS_ATTRIBUTES))}
                 FROM address)
SELECT {dense_key_sql("Pk_Address", ADDRESS_ATTRIBUTES)}, * FROM members
"""


DIM_TIEMPO_SQL = """
WITH bounds AS (
    SELECT greatest(DATE '2026-12-31', make_date(CAST(year(greatest(max(OrderDate), max(DueDate), max(ShipDate))) AS INT), 12, 31))
           AS last_day
    FROM order_header),
days AS (SELECT CAST(d AS DATE) AS Fecha
         FROM bounds, generate_series(TIMESTAMP '2008-01-01 00:00:00', CAST(bounds.last_day AS TIMESTAMP),
                                      INTERVAL 1 DAY) t(d))
SELECT CAST(datediff('day', DATE '2008-01-01', Fecha) AS BIGINT) AS Pk_Tiempo, Fecha, CAST(year(Fecha) AS INT) AS Ano,
       CAST(month(Fecha) AS INT) AS Mes, CAST(day(Fecha) AS INT) AS Dia,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
        'Noviembre', 'Diciembre'][month(Fecha)] AS Nombre_Mes,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(Fecha)] AS Nombre_Dia_Semana
FROM days
"""

def link_sql(c: str) -> str:
    return f"md5(unhex(lpad(hex(CAST({c} AS BIGINT)), 16, '0')))"


def _day_key_sql(c: str, start: str = CALENDAR_START) -> str:
    return f"CASE WHEN CAST({c} AS DATE) >= DATE '{start}' THEN CAST(datediff('day', DATE '{start}', CAST({c} AS DATE)) AS BIGINT) END"


FACT_ORDER_DETAIL_SQL = f"""
WITH dim AS ({DIM_PRODUCT_SQL}),
id_map AS (SELECT p.ProductID, d.Pk_Product FROM product p
           JOIN dim d ON p.Name || p.ProductNumber = d.Name_Product || d.Product_Number)
SELECT {link_sql("l.SalesOrderID")} AS Key_order, l.OrderQty AS Order_Qty, l.UnitPrice AS Unit_Price,
       l.UnitPriceDiscount AS Unit_Price_Discount, l.LineTotal AS Line_Total, m.Pk_Product AS Fk_Product
FROM order_detail l LEFT JOIN id_map m ON l.ProductID = m.ProductID
"""

# Every fact_orden column except its surrogate key, whose values depend on partitioning.
FACT_ORDEN_ROWS_SQL = f"""
WITH dc AS ({DIM_CUSTOMER_SQL}), da AS ({DIM_ADDRESS_SQL}),
addr_keys AS (
    SELECT a.AddressID, da.Pk_Address FROM address a
    LEFT JOIN da ON a.AddressLine1 || coalesce(a.AddressLine2, '') || a.City || a.CountryRegion
                    = da.Address_Line1 || coalesce(da.Address_Line2, '') || da.City || da.Country_Region)
SELECT {link_sql("h.SalesOrderID")} AS Key_Order_Detail, h.RevisionNumber AS Revision_Number, h.Status,
       h.OnlineOrderFlag AS Online_Order_Flag, h.SalesOrderNumber AS Sales_Order_Number,
       h.AccountNumber AS Account_Number, h.CreditCardApprovalCode AS Credit_Card_Approval_Code,
       h.SubTotal AS Sub_Total, h.TaxAmt AS Tax_Amt, h.Freight, h.TotalDue AS Total_Due,
       dc.Pk_Customer AS Fk_Customer, ka.Pk_Address AS Fk_Customer_Address, kb.Pk_Address AS Fk_Bill_Address,
       ks.Pk_Address AS Fk_ship_Address, {_day_key_sql("h.ShipDate")} AS Fk_Ship_Date,
       {_day_key_sql("h.OrderDate")} AS Fk_Order_Date, {_day_key_sql("h.DueDate")} AS Fk_Due_Date
FROM order_header h
JOIN customer_account c ON h.CustomerID = c.CustomerID
JOIN customer_address ca ON c.CustomerID = ca.CustomerID
JOIN addr_keys ka ON ca.AddressID = ka.AddressID
JOIN addr_keys kb ON h.BillToAddressID = kb.AddressID
JOIN addr_keys ks ON h.ShipToAddressID = ks.AddressID
LEFT JOIN dc ON dc.Email_Address = c.EmailAddress
"""

FACT_ORDEN_ONE_PER_ORDER_SQL = f"""
WITH dc AS ({DIM_CUSTOMER_SQL}), da AS ({DIM_ADDRESS_SQL}),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderID
                                     ORDER BY RevisionNumber DESC, ModifiedDate DESC) AS rn
        FROM order_header) WHERE rn = 1),
latest_customer AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY ModifiedDate DESC) AS rn
        FROM customer_account) WHERE rn = 1),
cust_keys AS (
    SELECT c.CustomerID, min(dc.Pk_Customer) AS Pk_Customer FROM latest_customer c JOIN dc ON
        {" AND ".join(f"c.{s} IS NOT DISTINCT FROM dc.{o}" for s, o in zip(_CUSTOMER_SOURCE, CUSTOMER_ATTRIBUTES))}
    GROUP BY 1),
addr_keys AS (
    SELECT a.AddressID, min(da.Pk_Address) AS Pk_Address FROM address a JOIN da ON
        {" AND ".join(f"a.{s} IS NOT DISTINCT FROM da.{o}" for s, o in zip(_ADDRESS_SOURCE, ADDRESS_ATTRIBUTES))}
    GROUP BY 1)
SELECT {link_sql("o.SalesOrderID")} AS Key_Order_Detail, o.RevisionNumber AS Revision_Number, o.Status,
       o.SubTotal AS Sub_Total, o.TotalDue AS Total_Due, ck.Pk_Customer AS Fk_Customer,
       kb.Pk_Address AS Fk_Bill_Address, ks.Pk_Address AS Fk_ship_Address,
       {_day_key_sql("o.ShipDate")} AS Fk_Ship_Date, {_day_key_sql("o.OrderDate")} AS Fk_Order_Date,
       {_day_key_sql("o.DueDate")} AS Fk_Due_Date
FROM latest o LEFT JOIN cust_keys ck ON o.CustomerID = ck.CustomerID
LEFT JOIN addr_keys kb ON o.BillToAddressID = kb.AddressID
LEFT JOIN addr_keys ks ON o.ShipToAddressID = ks.AddressID
"""

STAR_REVENUE_BY_CATEGORY_SQL = f"""
WITH dim AS ({DIM_PRODUCT_SQL}),
id_map AS (SELECT p.ProductID, d.Name_ProductCategory FROM product p
           JOIN dim d ON p.Name || p.ProductNumber = d.Name_Product || d.Product_Number)
SELECT m.Name_ProductCategory, count(*) AS n_lines, CAST(sum(l.OrderQty) AS BIGINT) AS units,
       CAST(sum(l.LineTotal) AS DECIMAL(38,6)) AS revenue
FROM order_detail l LEFT JOIN id_map m ON l.ProductID = m.ProductID
GROUP BY 1
"""

STAR_COUNTS_SQL = f"""
SELECT 'dim_product' AS table_name, (SELECT count(*) FROM ({DIM_PRODUCT_SQL})) AS n_rows, 19 AS n_columns
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM ({DIM_CUSTOMER_SQL})), 12
UNION ALL SELECT 'dim_address', (SELECT count(*) FROM ({DIM_ADDRESS_SQL})), 7
UNION ALL SELECT 'dim_tiempo', (SELECT count(*) FROM ({DIM_TIEMPO_SQL})), 7
UNION ALL SELECT 'fact_orden', (SELECT count(*) FROM ({FACT_ORDEN_ROWS_SQL})), 19
UNION ALL SELECT 'fact_order_detail', (SELECT count(*) FROM order_detail), 6
"""

BUILD_STAR_SQL = f"""
SELECT table_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_columns AS INT) AS n_columns FROM ({STAR_COUNTS_SQL})
"""
