"""Data-quality reports against DuckDB reference SQL and brute-force checks."""

from __future__ import annotations

import pandas as pd
import pytest
from oracle import assert_matches, duck

from starlayer.plans import quality

CASES = [
    (quality.orphan_reference_report, quality.ORPHAN_REFERENCE_REPORT_SQL),
    (quality.duplicate_row_report, quality.DUPLICATE_ROW_REPORT_SQL),
    (quality.freshness_by_table, quality.FRESHNESS_BY_TABLE_SQL),
    (quality.quarantine_order_lines, quality.QUARANTINE_ORDER_LINES_SQL),
    (quality.validate_order_header, quality.VALIDATE_ORDER_HEADER_SQL),
    (quality.order_totals_reconciliation, quality.ORDER_TOTALS_RECONCILIATION_SQL),
    (quality.email_conflicts, quality.EMAIL_CONFLICTS_SQL),
    (quality.address_duplicate_groups, quality.ADDRESS_DUPLICATE_GROUPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_matches(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches(query(spark, odd), duck(odd), sql)


def _brute_profile(pdf: pd.DataFrame, text_cols: set[str]) -> dict:
    out = {}
    for c in pdf.columns:
        s = pdf[c]
        vals = s[~s.isna()].tolist()
        row = {"n_rows": len(s), "n_null": len(s) - len(vals), "n_distinct": len({str(v) for v in vals})}
        if c in text_cols:
            row["n_empty"] = sum(1 for v in vals if v == "")
            row["n_padded"] = sum(1 for v in vals if v != "" and v.strip(" \t\n\r\f\v") != v)
            row["min_len"] = min((len(v) for v in vals), default=None)
            row["max_len"] = max((len(v) for v in vals), default=None)
        out[c] = row
    return out


def test_table_profile_matches_brute_force(spark, odd):
    result = {(r["table_name"], r["column_name"]): r.asDict() for r in quality.table_profile(spark, odd).collect()}
    for name in quality.SALES_FILES:
        df = spark.read.parquet(f"{odd}/{name}.parquet")
        text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
        pdf = pd.read_parquet(f"{odd}/{name}.parquet")
        for col, expected in _brute_profile(pdf, text).items():
            got = result[(name, col)]
            for k, v in expected.items():
                assert got[k] == v, (name, col, k, got[k], v)
            if col not in text:
                assert got["n_empty"] is None and got["min_len"] is None


def test_quarantine_splits_the_distinct_input(spark, odd):
    lines = spark.read.parquet(f"{odd}/order_detail.parquet")
    checked = quality.validate_lines(lines, spark.read.parquet(f"{odd}/order_header.parquet"),
                                     spark.read.parquet(f"{odd}/product.parquet"))
    assert checked.count() == lines.distinct().count()
    assert checked.where("reason IS NOT NULL").count() == quality.quarantine_order_lines(spark, odd).count()


def test_blocking_rule_fails_the_load(spark, odd):
    with pytest.raises(quality.ValidationError):
        quality.validate_order_header(spark, odd, blocking={"unknown_customer": 0}).collect()
    ok = quality.validate_order_header(spark, odd, blocking={"unknown_customer": 10**9})
    assert ok.count() == len(quality.HEADER_RULES)


def test_quarantine_is_empty_when_every_line_is_good(spark, sf0001, tmp_path):
    header, product, lines = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("order_header", "product", "order_detail"))
    good = quality.validate_lines(lines, header, product).where("reason is null").drop("reason").select(*lines.columns)
    for name, table in (("order_header", header), ("product", product), ("order_detail", good)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert quality.quarantine_order_lines(spark, str(tmp_path)).count() == 0
