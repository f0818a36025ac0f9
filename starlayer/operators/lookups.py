"""Resolving surrogate keys on facts.

Dimensions drop source ids, so a fact finds its key by attribute values. The
default matching reproduces the classic warehouse behaviour (one natural key,
or concatenated attributes with no separator, every match kept); stricter
matching is opt-in:

* ``match="columns"`` compares each attribute NULL-safely instead of a
  concatenation (so ``("ab","c")`` no longer equals ``("a","bc")``);
* ``on_duplicate="min"`` keeps the smallest key when several members match,
  ``"error"`` fails when any value matches more than one member.

Keys are always resolved on the small side first - a value-to-key map built
from the dimension - and the fact is joined to that map once per role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.operators.joins import concat_key, small_side


def _resolve_duplicates(key_map: DataFrame, value_cols: list[str], key: str, on_duplicate: str) -> DataFrame:
    if on_duplicate == "expand":
        return key_map
    if on_duplicate == "min":
        return key_map.groupBy(*value_cols).agg(F.min(key).alias(key))
    if on_duplicate == "error":
        counted = key_map.groupBy(*value_cols).agg(F.min(key).alias(key), F.count(F.lit(1)).alias("_n"))
        return counted.select(
            *value_cols,
            F.when(F.col("_n") == 1, F.col(key)).otherwise(
                F.raise_error(F.lit("lookup value matches several dimension members"))).cast("bigint").alias(key),
        )
    raise ValueError(f"unknown on_duplicate {on_duplicate!r}")


def lookup_key(fact: DataFrame, dim: DataFrame, fact_on: str, dim_on: str, key: str, alias: str,
               on_duplicate: str = "expand") -> DataFrame:
    """Left-join a surrogate key by one natural key; each matching member is a row."""
    key_map = _resolve_duplicates(dim.select(F.col(dim_on).alias("_v"), F.col(key)), ["_v"], key, on_duplicate)
    key_map = key_map.select("_v", F.col(key).alias(alias))
    return fact.join(key_map, F.col(fact_on) == F.col("_v"), "left").drop("_v")


def lookup_composite_key(fact: DataFrame, fact_cols: list[str], dim: DataFrame, dim_cols: list[str], key: str,
                         alias: str, null_as_empty: tuple[int, ...] = (), match: str = "concat",
                         on_duplicate: str = "expand") -> DataFrame:
    """Left-join a surrogate key by several attributes.

    ``match="concat"`` compares ``concat`` of the attributes (``null_as_empty``
    lists positions coalesced to ''); ``match="columns"`` compares each
    attribute NULL-safely.
    """
    if match == "concat":
        f_key = concat_key(fact_cols, tuple(fact_cols[i] for i in null_as_empty))
        d_key = concat_key(dim_cols, tuple(dim_cols[i] for i in null_as_empty))
        key_map = _resolve_duplicates(dim.select(d_key.alias("_v"), F.col(key)), ["_v"], key, on_duplicate)
        key_map = key_map.select("_v", F.col(key).alias(alias))
        return fact.withColumn("_fv", f_key).join(key_map, F.col("_fv") == F.col("_v"), "left").drop("_fv", "_v")
    if match == "columns":
        names = [f"_v{i}" for i in range(len(dim_cols))]
        key_map = _resolve_duplicates(
            dim.select(*[F.col(c).alias(n) for c, n in zip(dim_cols, names)], F.col(key)), names, key, on_duplicate)
        key_map = key_map.select(*names, F.col(key).alias(alias))
        cond = None
        for fc, n in zip(fact_cols, names):
            part = F.col(fc).eqNullSafe(F.col(n))
            cond = part if cond is None else cond & part
        return fact.join(key_map, cond, "left").drop(*names)
    raise ValueError(f"unknown match {match!r}")


def lookup_date_key(fact: DataFrame, calendar: DataFrame, roles: dict[str, str], broadcast: bool = True,
                    date_col: str = "Fecha", key: str = "Pk_Tiempo") -> DataFrame:
    """Left-join calendar keys for date-text (or date) columns, one join per role.

    The calendar is one row per day between two given bounds, so its size
    is known from the bounds; pass ``broadcast=False`` for very long spans.
    """
    cal = calendar.select(F.col(date_col).alias("_day"), F.col(key))
    if broadcast:
        cal = F.broadcast(cal)
    out = fact
    for column, alias in roles.items():
        m = cal.select(F.col("_day").alias(f"_day_{alias}"), F.col(key).alias(alias))
        out = out.join(m, F.to_date(F.col(column)) == F.col(f"_day_{alias}"), "left").drop(f"_day_{alias}")
    return out


def translate_key(fact: DataFrame, source: DataFrame, dim: DataFrame, fact_id: str, source_id: str,
                  source_natural: list[str], dim_natural: list[str], key: str, alias: str,
                  small_map: bool = False) -> DataFrame:
    """Map a source id to a natural key to a surrogate key, keeping orphans.

    The id-to-key map is built from the (small) source and dimension first;
    the fact is then left-joined to it once. Ids that are unknown, or whose
    natural key has no member, give one row with a NULL key; several
    matching members give several rows. ``small_map`` broadcasts the map if it
    passes the size check.
    """
    id_map = (
        source.select(F.col(source_id).alias("_id"), concat_key(source_natural).alias("_nat"))
        .join(dim.select(concat_key(dim_natural).alias("_nat"), F.col(key).alias(alias)), "_nat", "inner")
        .select("_id", alias)
    )
    if small_map:
        id_map = small_side(id_map)
    return fact.join(id_map, F.col(fact_id) == F.col("_id"), "left").drop("_id")
