"""Re-entered customers: which ids belong to one party, and one master record per party."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.columns import norm_email, norm_phone
from starlayer.operators.graph import component_sizes, connected_components
from starlayer.operators.joins import hot_key_join
from starlayer.operators.latest import latest_orders
from starlayer.plans.sales_source import Extracts
from starlayer.sources.storage import new_work_dir

MASTER_ATTRIBUTES = ["FirstName", "LastName", "CompanyName", "EmailAddress", "Phone"]


def address_match_key() -> Column:
    """One text for all spellings of a postal address; NULL, which matches nothing, without a city."""
    parts = ["AddressLine1", F.coalesce("AddressLine2", F.lit("")), "City", "StateProvince", "CountryRegion", "PostalCode"]
    return F.concat(F.lit("a:"), *[x for p in parts for x in (F.lower(F.trim(p)), F.lit("\0"))])


def party_components(accounts: DataFrame, registrations: DataFrame, links: DataFrame, addresses: DataFrame) -> DataFrame:
    """``CustomerID, party_id, party_size``: ids linked through e-mails, phones or postal addresses, in chains of any length.

    ``links`` ties customers to ``addresses``; registrations bring their own.
    """
    email, phone = norm_email("EmailAddress"), norm_phone("Phone")
    contacts = F.array(F.when(email != "", F.concat(F.lit("e:"), email)), F.concat(F.lit("p:"), phone))
    people = accounts.select("CustomerID", "EmailAddress", "Phone").union(registrations.select("CustomerID", "EmailAddress", "Phone"))
    ids = people.select(F.col("CustomerID").alias("id"))
    places = links.select("CustomerID", "AddressID").join(addresses, "AddressID")
    keys = (people.select(F.col("CustomerID").alias("id"), F.explode(contacts).alias("key"))
            .union(registrations.select("CustomerID", address_match_key()))
            .union(places.join(ids.distinct(), F.col("CustomerID") == F.col("id"), "left_semi").select("CustomerID", address_match_key())))
    return component_sizes(connected_components(ids, keys)).select(
        F.col("id").alias("CustomerID"), F.col("component").alias("party_id"), F.col("size").alias("party_size"))


def customer_identity_components_with_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The party of every customer id, from accounts and shop registrations."""
    t = Extracts(spark, source_dir)
    return party_components(t.customer_account, t.store_registration, t.customer_address, t.address)


def master_records(accounts: DataFrame, registrations: DataFrame, parties: DataFrame) -> DataFrame:
    """``party_id, n_ids`` and, each on its own, the newest known value of every attribute.

    Rows of one time rank accounts before registrations, then smaller ids first.
    """
    rows = accounts.select("CustomerID", "ModifiedDate", F.lit(None).cast("bigint").alias("RegistrationID"), *MASTER_ATTRIBUTES).unionByName(
        registrations.withColumn("CompanyName", F.lit(None).cast("string")).select("CustomerID", "ModifiedDate", "RegistrationID", *MASTER_ATTRIBUTES))
    rank = [F.col("ModifiedDate"), F.col("RegistrationID").isNull(), -F.col("CustomerID"), -F.col("RegistrationID")]
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct(*[r.alias(f"r{i}") for i, r in enumerate(rank)], F.col(c).alias("value"))))["value"].alias(c)
              for c in MASTER_ATTRIBUTES]
    return rows.join(parties, "CustomerID").groupBy("party_id").agg(F.max("party_size").alias("n_ids"), *newest)


def orders_of_parties(order_header: DataFrame, parties: DataFrame) -> DataFrame:
    """Current orders with the ``party_id`` of their customer; unknown customers keep their own id."""
    orders = latest_orders(order_header, columns=order_header.columns)
    known = parties.select(F.col("CustomerID").alias("_cid"), F.col("party_id").alias("_party"))
    return hot_key_join(orders, known, "CustomerID", "_cid", "left", salt_by=["SalesOrderID"]).select(
        *order_header.columns, F.coalesce("_party", "CustomerID").alias("party_id"))


def merge_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the map from customers to parties and the orders under their parties; one master record per party."""
    t, root = Extracts(spark, source_dir), new_work_dir(spark, "merged-customers")
    party_components(t.customer_account, t.store_registration, t.customer_address, t.address).write.parquet(f"{root}/customer_party")
    parties = spark.read.parquet(f"{root}/customer_party")
    orders_of_parties(t.order_header, parties).write.parquet(f"{root}/party_orders")
    sums = spark.read.parquet(f"{root}/party_orders").groupBy("party_id").agg(F.count("*").alias("n_orders"), F.sum("TotalDue").alias("total_due"))
    return master_records(t.customer_account, t.store_registration, parties).join(sums, "party_id", "left").select(
        "party_id", "n_ids", *MASTER_ATTRIBUTES, F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce("total_due", F.lit(0)).cast("decimal(29,4)").alias("total_due"))


# Reference SQL (DuckDB, tables under their file names): every id that links lead to, from every id.
CUSTOMER_IDENTITY_COMPONENTS_WITH_ADDRESSES_SQL = """
WITH RECURSIVE people AS (
    SELECT CustomerID AS id, EmailAddress, Phone FROM customer_account UNION SELECT CustomerID, EmailAddress, Phone FROM store_registration),
places AS (
    SELECT l.CustomerID AS id, a.AddressLine1, a.AddressLine2, a.City, a.StateProvince, a.CountryRegion, a.PostalCode
    FROM customer_address l JOIN address a USING (AddressID) WHERE l.CustomerID IN (SELECT id FROM people)
    UNION SELECT CustomerID, AddressLine1, AddressLine2, City, StateProvince, CountryRegion, PostalCode FROM store_registration),
keys AS (
    SELECT id, 'e:' || lower(trim(EmailAddress)) AS k FROM people WHERE trim(EmailAddress) <> ''
    UNION SELECT id, 'p:' || regexp_replace(Phone, '[^0-9]', '', 'g') FROM people WHERE length(regexp_replace(Phone, '[^0-9]', '', 'g')) >= 7
    UNION SELECT id, 'a:' || lower(concat_ws('|', trim(AddressLine1), trim(coalesce(AddressLine2, '')), trim(City), trim(StateProvince),
                                             trim(CountryRegion), trim(PostalCode))) FROM places WHERE City IS NOT NULL),
links AS (SELECT DISTINCT id AS a, min(id) OVER (PARTITION BY k) AS b FROM keys),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (SELECT id AS a, id AS b FROM people UNION SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a)
SELECT a AS CustomerID, min(b) AS party_id, count(*) AS party_size FROM reach GROUP BY a
"""

_NEWEST = ", ".join(f"first({c} ORDER BY ModifiedDate DESC, RegistrationID IS NOT NULL, CustomerID, RegistrationID) FILTER (WHERE {c} IS NOT NULL) AS {c}"
                    for c in MASTER_ATTRIBUTES)

MERGE_CUSTOMERS_SQL = f"""
WITH party AS ({CUSTOMER_IDENTITY_COMPONENTS_WITH_ADDRESSES_SQL}),
records AS (
    SELECT CustomerID, ModifiedDate, NULL AS RegistrationID, {", ".join(MASTER_ATTRIBUTES)} FROM customer_account
    UNION ALL SELECT CustomerID, ModifiedDate, RegistrationID, FirstName, LastName, NULL, EmailAddress, Phone FROM store_registration),
sums AS (
    SELECT party_id, count(*) AS n_orders, sum(TotalDue) AS total_due
    FROM (SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY SalesOrderID ORDER BY RevisionNumber DESC, ModifiedDate DESC) = 1)
    JOIN party USING (CustomerID) GROUP BY 1)
SELECT p.party_id, p.n_ids, {", ".join(MASTER_ATTRIBUTES)}, coalesce(s.n_orders, 0) AS n_orders,
       CAST(coalesce(s.total_due, 0) AS DECIMAL(29,4)) AS total_due
FROM (SELECT party_id, count(DISTINCT CustomerID) AS n_ids, {_NEWEST} FROM records JOIN party USING (CustomerID) GROUP BY 1) p
LEFT JOIN sums s ON p.party_id = s.party_id
"""
