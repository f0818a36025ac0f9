"""Each building block on its own, against DuckDB reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest
from oracle import assert_matches, duck

from starlayer.plans import building_blocks as bb

NAMES = [
    ("source_query_scan", "SOURCE_QUERY_SCAN"), ("ingest_table", "INGEST_TABLE"), ("convert_types", "CONVERT_TYPES"),
    ("parquet_sink", "PARQUET_SINK"), ("path_scan", "PATH_SCAN"), ("catalog_scan", "CATALOG_SCAN"),
    ("temp_view", "TEMP_VIEW"), ("preview", "PREVIEW"), ("project_alias", "PROJECT_ALIAS"),
    ("filter_equals", "FILTER_EQUALS"), ("normalize_dates", "NORMALIZE_DATES"),
    ("split_column_names", "SPLIT_COLUMN_NAMES"), ("qualify_column_names", "QUALIFY_COLUMN_NAMES"),
    ("case_when", "CASE_WHEN"), ("decode_labels_query", "DECODE_LABELS"), ("cte_subquery", "CTE_SUBQUERY"),
    ("inner_join_query", "INNER_JOIN"), ("left_join_query", "LEFT_JOIN"),
    ("flatten_snowflake_query", "FLATTEN_SNOWFLAKE"), ("bridge_join_query", "BRIDGE_JOIN"),
    ("role_playing_join_query", "ROLE_PLAYING_JOIN"), ("lookup_key_query", "LOOKUP_KEY"),
    ("lookup_composite_key_query", "LOOKUP_COMPOSITE_KEY"), ("lookup_date_key_query", "LOOKUP_DATE_KEY"),
    ("translate_key_query", "TRANSLATE_KEY"), ("group_max_query", "GROUP_MAX"),
    ("pivot_attributes_query", "PIVOT_ATTRIBUTES"), ("distinct_members_query", "DISTINCT_MEMBERS"),
    ("surrogate_key_query", "SURROGATE_KEY"), ("hash_link_key", "HASH_LINK_KEY"), ("date_spine_query", "DATE_SPINE"),
    ("fn_trim", "FN_TRIM"), ("fn_concat", "FN_CONCAT"), ("fn_coalesce", "FN_COALESCE"),
    ("fn_cast_timestamp", "FN_CAST_TIMESTAMP"), ("fn_from_utc_timestamp", "FN_FROM_UTC_TIMESTAMP"),
    ("fn_date_format", "FN_DATE_FORMAT"), ("fn_weekday_name", "FN_WEEKDAY_NAME"), ("fn_to_date", "FN_TO_DATE"),
    ("fn_current_date", "FN_CURRENT_DATE"), ("fn_date_add", "FN_DATE_ADD"), ("fn_date_parts", "FN_DATE_PARTS"),
    ("fn_sequence", "FN_SEQUENCE"), ("fn_posexplode", "FN_POSEXPLODE"), ("fn_int_to_binary", "FN_INT_TO_BINARY"),
    ("fn_md5", "FN_MD5"),
]
CASES = [(getattr(bb, f), getattr(bb, f"{c}_SQL")) for f, c in NAMES]


@pytest.mark.parametrize("query,sql", CASES, ids=[f for f, _ in NAMES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_matches(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[f for f, _ in NAMES])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches(query(spark, odd), duck(odd), sql)


def test_preview_is_a_top_k(spark, sf001):
    plan = bb.preview(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
