"""Operators on small rows built by the tests, including odd rows (NULLs, copies, ties)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starlayer.functions.columns import day_text, int_to_binary, link_key, ntz_to_instant, instant_to_ntz
from starlayer.operators import joins
from starlayer.operators.calendar import dim_date
from starlayer.operators.dimensions import pivot_attributes
from starlayer.operators.graph import connected_components, link_components
from starlayer.operators.hierarchy import CycleError, tree_paths
from starlayer.operators.joins import catalog_join
from starlayer.operators.keys import surrogate_key
from starlayer.operators.lookups import lookup_composite_key
from starlayer.operators.standardize import column_mapping, split_words, standard_name
from starlayer.operators.topk import top_k_per_group


@pytest.mark.parametrize("table,name,out,is_date", [
    ("Address", "AddressID", "Address_ID", False),
    ("Address", "AddressLine1", "Address_Line1", False),
    ("Address", "rowguid", "rowguid", False),
    ("Address", "ModifiedDate", "Modified_Date_Address", True),
    ("ProductCategory", "Name", "Name_ProductCategory", False),
    ("Customer", "NameStyle", "Name_Style", False),
    ("SalesOrderHeader", "OrderDate", "Order_Date", True),
    ("orders", "o_orderdate", "o_orderdate_orders", True),
    ("T", "LastUpdated", "Last_Updated_T", True),
    ("T", "ORDER_DATE", "ORDER__DATE", False),
    ("T", "XMLData", "XMLData", False),
    ("T", "Line1Total", "Line1_Total", False),
    ("T", "_RowId", "Row_Id", False),
])
def test_column_names(table, name, out, is_date):
    assert standard_name(name, table) == out
    assert column_mapping([name], table)[0] == (name, out, is_date)


def test_name_collision_is_refused():
    with pytest.raises(ValueError):
        column_mapping(["AddressID", "_AddressID"], "Address")


def test_word_split_is_not_idempotent():
    assert split_words("Order_Qty") == "Order__Qty"


@pytest.mark.parametrize("value,as_int,as_bigint", [
    (0, "f1d3ff8443297732862df21dc4e57262", "7dea362b3fac8e00956a4952a3d4f474"),
    (1, "f1450306517624a57eafbbf8ed995985", "fa5ad9a8557e5a84cf23e52d3d3adf77"),
    (256, "2ab4b906fabd1c154d3d8fd77942028e", "247c9f23268fb32946876fca858b0d1d"),
    (-1, "a54f0041a9e15b050f25c463f1db7449", "c2cb56f4c5bf656faca0986e7eba0308"),
    (None, None, None),
])
def test_link_key_digests(spark, value, as_int, as_bigint):
    row = spark.createDataFrame([(value,)], "v bigint").select(
        link_key("v", 4).alias("i"), link_key("v", 8).alias("b")).first()
    assert (row["i"], row["b"]) == (as_int, as_bigint)


def test_link_key_under_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = spark.createDataFrame([(-1,)], "v bigint").select(link_key("v")).first()[0]
        native = spark.createDataFrame([(-1,)], "v bigint").select(F.md5(F.col("v").cast("binary"))).first()[0]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == native == "c2cb56f4c5bf656faca0986e7eba0308"
    assert spark.range(1).select(int_to_binary(F.lit(1), 2)).first()[0] == bytearray(b"\x00\x01")


def test_day_text_is_independent_of_session_zone(spark):
    ntz = spark.createDataFrame([(dt.datetime(2008, 6, 1, 23, 59, 59, 997000),), (None,)], "t timestamp_ntz")
    text = spark.createDataFrame([("2008-06-01 10:00:00",), ("abc",), (None,)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        instants = spark.sql("SELECT TIMESTAMP '2008-06-02 00:00:00 UTC' AS t")
        tz = "America/Bogota"
        assert [r[0] for r in ntz.select(day_text("t", ntz.schema["t"].dataType, tz)).collect()] == ["2008-06-01", None]
        assert [r[0] for r in text.select(day_text("t", text.schema["t"].dataType, tz)).collect()] == [
            "2008-06-01", None, None]
        assert instants.select(day_text("t", instants.schema["t"].dataType, tz)).first()[0] == "2008-06-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_instant_round_trip(spark):
    values = [dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 11, 7, 1, 30, 0, 250), dt.datetime(1969, 12, 31, 23, 0)]
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        back = [r[0] for r in df.select(instant_to_ntz(ntz_to_instant("t"))).collect()]
        epoch = [r[0] for r in df.select(F.unix_micros(ntz_to_instant("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert back == values
    assert epoch == [int((v - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)) for v in values]


def test_calendar_rows(spark):
    cal = {r["Fecha"]: r for r in dim_date(spark, "2008-01-01", "2008-12-31").collect()}
    assert len(cal) == 366
    first, leap = cal[dt.date(2008, 1, 1)], cal[dt.date(2008, 2, 29)]
    assert tuple(first) == (0, dt.date(2008, 1, 1), 2008, 1, 1, "Enero", "Martes")
    assert tuple(leap) == (59, dt.date(2008, 2, 29), 2008, 2, 29, "Febrero", "Viernes")
    with pytest.raises(ValueError):
        dim_date(spark, "2008-01-02", "2008-01-01")


def test_surrogate_keys_are_dense_unique_and_repeatable(spark):
    rows = [(f"n{i % 50}", None if i % 7 == 0 else f"c{i % 3}") for i in range(200)]
    rows += [("ab", "c"), ("a", "bc"), ("x", None), ("x", "")]
    members = spark.createDataFrame(rows, "a string, b string").distinct()
    keyed = surrogate_key(members, "k")
    again = surrogate_key(members.repartition(7), "k")
    n = members.count()
    assert sorted(r["k"] for r in keyed.collect()) == list(range(n))
    assert {tuple(r) for r in keyed.collect()} == {tuple(r) for r in again.collect()}
    assert keyed.columns == ["k", "a", "b"]


def test_pivot_trims_codes_and_keeps_the_greatest(spark):
    links = spark.createDataFrame(
        [(1, "en    ", "Z"), (1, "en", "a"), (1, "es", "x"), (1, "EN", "q"), (2, "zh-cht", "t")],
        "model int, culture string, text string")
    out = {r["model"]: r for r in pivot_attributes(links, ["model"], "culture", "text",
                                                   ["he", "th", "fr", "ar", "zh-cht", "en"], "_d").collect()}
    assert out[1]["en_d"] == "a" and out[1]["fr_d"] is None and out[1]["zh_cht_d"] is None
    assert out[2]["zh_cht_d"] == "t"


def test_concat_lookup_collides_and_column_lookup_does_not(spark):
    dim = spark.createDataFrame([(0, "ab", "c"), (1, "a", "bc")], "k bigint, x string, y string")
    fact = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "c")], "x string, y string")
    loose = lookup_composite_key(fact, ["x", "y"], dim, ["x", "y"], "k", "fk")
    assert sorted((r["x"], r["fk"]) for r in loose.collect() if r["x"]) == [("a", 0), ("a", 1), ("ab", 0), ("ab", 1)]
    strict = lookup_composite_key(fact, ["x", "y"], dim, ["x", "y"], "k", "fk", match="columns")
    assert sorted((r["x"] or "", r["fk"]) for r in strict.collect()) == [("", None), ("a", 1), ("ab", 0)]


def test_top_k_matches_a_plain_rank(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(1, 3), i, rnd.randint(0, 20)) for i in range(600)]
    df = spark.createDataFrame(rows, "g int, id int, v int")
    got = {(r["g"], r["id"], r["rnk"]) for r in top_k_per_group(df, ["g"], [F.col("v").desc()], 5,
                                                                   salt_cols=["id"], salt_buckets=8).collect()}
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = {(r["g"], r["id"], r["rnk"]) for r in df.withColumn("rnk", F.rank().over(w)).where("rnk <= 5").collect()}
    assert got == want


def _union_find(pairs: list[tuple[int, str]], nodes: set[int]) -> dict[int, int]:
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key: dict[str, int] = {}
    for node, key in pairs:
        if key is None:
            continue
        if key in by_key:
            a, b = find(node), find(by_key[key])
            parent[max(a, b)] = min(a, b)
        else:
            by_key[key] = node
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = set(range(300))
    # One key shared by a third of the nodes, plus sparse chains.
    pairs = [(n, "hot") for n in range(0, 300, 3)] + [(n, f"k{rnd.randint(0, 150)}") for n in nodes]
    pairs += [(n, None) for n in range(5)]
    memberships = spark.createDataFrame(pairs, "id bigint, key string")
    got = {r["id"]: r["component"] for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id bigint"), memberships).collect()}
    assert got == _union_find(pairs, nodes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_catalog_join_gives_the_same_rows_without_a_broadcast(spark, how):
    # One product holds half of all lines; product 6 is unknown to the catalog.
    lines = spark.createDataFrame([(i, 1 if i % 2 else i % 8) for i in range(400)], "line bigint, product bigint")
    catalog = spark.createDataFrame([(i, f"name {i}") for i in range(6)], "product bigint, name string")
    small, large = (catalog_join(lines, catalog, "product", how, max_rows=n) for n in (100, 2))
    rows = [sorted(tuple(r) for r in df.select("line", "product", "name").fillna("none").collect()) for df in (small, large)]
    assert rows[0] == rows[1] and len(rows[0]) == (400 if how == "left" else 350)


@pytest.mark.parametrize("share", [0.5, 0.8])
def test_random_links_match_union_find(spark, share):
    rnd = random.Random(7)
    links = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(int(300 * share))]
    pairs = [(end, i) for i, link in enumerate(links) for end in link]
    got = {r["id"]: r["component"] for r in link_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == _union_find(pairs, {end for end, _ in pairs})


def test_long_chain_is_one_component(spark):
    order = [1, *range(120, 1, -1)]
    links = spark.createDataFrame(list(zip(order, order[1:])), "a bigint, b bigint")
    assert {r["component"] for r in link_components(links).collect()} == {1}


def test_tree_paths_and_cycles(spark):
    cats = spark.createDataFrame(
        [(1, None, "Bikes"), (2, 1, "Road"), (3, 2, "Racing"), (4, 99, "Orphan"), (5, 4, "Child")],
        "id bigint, parent bigint, name string")
    got = {r["id"]: (r["root_id"], r["depth"], r["path"]) for r in tree_paths(cats, "id", "parent", "name").collect()}
    assert got == {1: (1, 0, "Bikes"), 2: (1, 1, "Bikes > Road"), 3: (1, 2, "Bikes > Road > Racing"),
                   4: (4, 0, "Orphan"), 5: (4, 1, "Orphan > Child")}
    looped = spark.createDataFrame([(1, None, "A"), (2, 3, "B"), (3, 2, "C")], "id bigint, parent bigint, name string")
    with pytest.raises(CycleError):
        tree_paths(looped, "id", "parent", "name")


def want_columns(left, right):
    return left.columns + right.columns


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_join_equals_a_plain_join(spark, how):
    from starlayer.operators.joins import hot_key_join

    # Key 7 holds a third of the left rows; NULL keys and keys without a match are present too.
    left = spark.createDataFrame([(i, 7 if i % 3 == 0 else (None if i % 11 == 0 else i % 50)) for i in range(3000)],
                                 "id bigint, k bigint")
    right = spark.createDataFrame([(7, "a"), (7, "b"), (1, "c"), (2, "d"), (99, "e")], "rk bigint, v string")
    got = hot_key_join(left, right, "k", "rk", how, salt_buckets=5)
    assert got.columns == want_columns(left, right)
    want = left.join(right, F.col("k") == F.col("rk"), how)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_joins_with_hot_keys_equal_plain_joins(spark):
    """The rows are made up for the test: half of all lines have one key, one key is unknown, one is NULL."""
    lines = spark.range(2000).selectExpr("id AS line", "CASE WHEN id % 2 = 0 THEN 7 WHEN id = 1 THEN NULL ELSE id % 50 END AS k", "id % 3 AS other")
    names = spark.createDataFrame([(i, f"n{i}") for i in range(45)] + [(7, "again")], "k bigint, name string")
    for join, how in ((joins.inner_join, "inner"), (joins.left_join, "left")):
        plain = lines.join(names, "k", how)
        for max_rows in (0, 100):
            joined = join(lines, names, "k", max_rows)
            assert joined.columns == plain.columns and joined.exceptAll(plain).isEmpty() and joined.count() == plain.count()
    roles = {"k": "first", "other": "second"}
    small, split = (joins.role_playing_join(lines, names, "k", "name", roles, max_rows=n) for n in (100, 0))
    assert small.columns == split.columns == ["line", "k", "other", "first", "second"]
    assert small.exceptAll(split).isEmpty() and small.count() == split.count()
