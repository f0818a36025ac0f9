"""Bronze-to-silver standardization: day text for date columns, word-split names.

The rules are name-based and schema-agnostic, so they apply to any table:

* a column is a *date column* when its original name contains ``Date`` or
  ``date`` (case-sensitive); its values become ``yyyy-MM-dd`` text;
* names are split into words: ``_`` goes before each capital letter whose
  predecessor is not a capital, then leading ``_`` are stripped
  (``AddressID`` -> ``Address_ID``, ``XMLData`` stays);
* names shared across tables are qualified with the table name: a split name
  equal to ``Name``, containing ``Modified_Date`` or containing ``date`` gets
  ``_<Table>`` appended (``Name_ProductCategory``).

Everything is one ``select`` per table, so the whole step is a single
narrow projection with no shuffle.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions.columns import day_text


def is_date_column(name: str) -> bool:
    """The name test for date columns: contains ``Date`` or ``date``."""
    return "Date" in name or "date" in name


def split_words(name: str) -> str:
    """``PascalCase`` to ``Pascal_Case``: every run of capitals opens a word; case is kept and the rule is not idempotent."""
    words = [""]
    for capitals, run in groupby(name, str.isupper):
        words += [""] if capitals else []
        words[-1] += "".join(run)
    return "_".join(words).lstrip("_")


def qualify_name(split_name: str, table: str) -> str:
    """Append ``_<table>`` to names that several tables share."""
    if split_name == "Name" or "Modified_Date" in split_name or "date" in split_name:
        return f"{split_name}_{table}"
    return split_name


def standard_name(name: str, table: str) -> str:
    """The silver name of a column: word-split, then qualified by ``table`` when shared."""
    return qualify_name(split_words(name), table)


def column_mapping(columns: list[str], table: str) -> list[tuple[str, str, bool]]:
    """(column_in, column_out, is_date) per column; raises if two outputs collide."""
    mapping = [(c, standard_name(c, table), is_date_column(c)) for c in columns]
    seen: dict[str, str] = {}
    for src, out, _ in mapping:
        key = out.lower()
        if key in seen:
            raise ValueError(f"table {table}: columns {seen[key]!r} and {src!r} both become {out!r}")
        seen[key] = src
    return mapping


def normalize_dates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rewrite date columns (chosen by name unless ``columns`` is given) as day text."""
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    chosen = set(columns) if columns is not None else {c for c in df.columns if is_date_column(c)}
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.select(*[
        day_text(F.col(f"`{c}`"), types[c], tz).alias(c) if c in chosen else F.col(f"`{c}`")
        for c in df.columns
    ])


def split_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its word-split form."""
    return df.toDF(*[split_words(c) for c in df.columns])


def qualify_column_names(df: DataFrame, table: str) -> DataFrame:
    """Append ``_<table>`` to the (already split) column names that several tables share."""
    return df.toDF(*[qualify_name(c, table) for c in df.columns])


def standardize_table(df: DataFrame, table: str) -> tuple[DataFrame, list[tuple[str, str, bool]]]:
    """Silver form of one bronze table, and its column mapping.

    Dates become day text and names are split and qualified, in one
    projection; row count and all other values are unchanged.
    """
    mapping = column_mapping(df.columns, table)
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = [
        (day_text(F.col(f"`{src}`"), types[src], tz) if is_date else F.col(f"`{src}`")).alias(out)
        for src, out, is_date in mapping
    ]
    return df.select(*cols), mapping
