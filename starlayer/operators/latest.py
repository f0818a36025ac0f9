"""Picking one row per key: latest revision, latest version, distinct rows.

``latest_per_key`` is a grouped ``max`` over a struct whose leading fields are
the ordering columns and whose last field is the whole row. Unlike a window
``row_number``, it aggregates partially before the shuffle, so a key that
holds a large share of the rows (or many copies of one row) never lands in
one task as raw rows, and ties between identical copies resolve to the same
row every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str] | str, order_by: list[str] | str,
                   extra: dict | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` tuple.

    Rows tied on ``order_by`` are ordered by their remaining columns, so the
    choice is deterministic. ``extra`` maps output names to additional
    aggregate columns computed over all rows of the key (e.g. a version count).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    ranked = F.struct(*[F.col(f"`{c}`").alias(f"_o{i}") for i, c in enumerate(order_by)], row.alias("_row"))
    aggs = [F.max(ranked).alias("_best")] + [v.alias(k) for k, v in (extra or {}).items()]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*[F.col(f"_best._row.`{c}`").alias(c) for c in df.columns], *(extra or {}).keys())


def _keep(df: DataFrame, leading: list[str], columns: list[str] | None) -> DataFrame:
    """Project to the key, ordering and requested columns so the scan reads only those."""
    if columns is None:
        return df
    return df.select(*dict.fromkeys([*leading, *columns]))


def latest_orders(order_header: DataFrame, with_versions: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Current state of every order: its highest ``RevisionNumber`` row.

    Extract repeats are identical, so which copy wins does not matter.
    ``with_versions`` adds ``n_versions``, the number of distinct revisions.
    ``columns`` limits the row to the columns a caller needs (all by default).
    """
    order_header = _keep(order_header, ["SalesOrderID", "RevisionNumber", "ModifiedDate"], columns)
    extra = {"n_versions": F.size(F.collect_set("RevisionNumber")).cast("int")} if with_versions else None
    return latest_per_key(order_header, "SalesOrderID", ["RevisionNumber", "ModifiedDate"], extra)


def latest_customers(customer_account: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest state of every customer: its row with the greatest ``ModifiedDate``."""
    return latest_per_key(_keep(customer_account, ["CustomerID", "ModifiedDate"], columns), "CustomerID",
                          "ModifiedDate")


def distinct_lines(order_detail: DataFrame, columns: list[str]) -> DataFrame:
    """Order lines with extract repeats counted once, keeping only ``columns``.

    Rows that share a ``SalesOrderDetailID`` are copies, so projecting to the
    needed columns (with the id) before ``distinct`` keeps one row per line
    while shuffling only those columns.
    """
    cols = list(dict.fromkeys(["SalesOrderDetailID", *columns]))
    return order_detail.select(*cols).distinct()
