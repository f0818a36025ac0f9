"""Join helpers: size-checked broadcast, snowflake flattening, bridges and roles.

Broadcasting is only safe for a side whose size is known to be small. The
check here counts at most ``max_rows + 1`` rows of the candidate side (a
cheap, early-stopping job); above the bound the join is left to Spark, whose
adaptive execution can still pick a broadcast from runtime sizes or split
skewed partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000


def fits(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most one row more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it passes the size check, else unchanged."""
    return F.broadcast(df) if fits(df, max_rows) else df


def inner_join(left: DataFrame, right: DataFrame, key: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Matching rows only; unmatched and NULL keys drop out. Hot keys of ``left`` are spread, see ``catalog_join``."""
    return catalog_join(left, right, key, "inner", max_rows)


def left_join(left: DataFrame, right: DataFrame, key: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """All left rows, padded with NULL where nothing matches. Hot keys of ``left`` are spread, see ``catalog_join``."""
    return catalog_join(left, right, key, "left", max_rows)


def flatten_snowflake(base: DataFrame, parents: list[tuple[DataFrame, object, str]]) -> DataFrame:
    """Chain required (``inner``) and optional (``left``) parents into one wide table."""
    return reduce(lambda acc, p: acc.join(p[0], p[1], p[2]), parents, base)


def bridge_join(left: DataFrame, bridge: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Cross a many-to-many link table: one output row per link with both ends present."""
    return left.join(bridge, left_on, "inner").join(right, right_on, "inner")


def role_playing_join(fact: DataFrame, key_map: DataFrame, map_id: str, map_key: str,
                      roles: dict[str, str], how: str = "left", max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join one key map under several roles.

    ``roles`` maps a fact column (e.g. ``ShipToAddressID``) to the output
    column that receives ``map_key`` for it (e.g. ``Fk_ship_Address``);
    several matches for one value multiply rows. A map of up to ``max_rows``
    rows is broadcast. Beyond that, hot keys of all roles are found in one
    pass over the fact and spread over several tasks.
    """
    small = fits(key_map, max_rows)
    hot = {} if small else hot_keys(fact, list(roles))
    out = fact
    for fact_col, out_col in roles.items():
        m = key_map.select(F.col(map_id).alias(f"_id_{out_col}"), F.col(map_key).alias(out_col))
        if small:
            out = out.join(F.broadcast(m), F.col(fact_col) == F.col(f"_id_{out_col}"), how)
        else:
            out = hot_key_join(out, m, fact_col, f"_id_{out_col}", how, hot=hot[fact_col])
        out = out.drop(f"_id_{out_col}")
    return out


def concat_key(cols: list[str], null_as_empty: tuple[str, ...] = ()) -> Column:
    """Attributes glued with no separator; NULL if any non-coalesced part is NULL."""
    return F.concat(*[F.coalesce(F.col(c), F.lit("")) if c in null_as_empty else F.col(c) for c in cols])


def catalog_join(left: DataFrame, catalog: DataFrame, key: str, how: str = "inner",
                 max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a growing table to a catalog on a column that both have, whatever the catalog's size.

    Up to ``max_rows`` rows the catalog is broadcast; beyond that hot keys (a best-selling product)
    are spread over several tasks. ``how`` is ``inner`` or ``left``.
    """
    if fits(catalog, max_rows):
        return left.join(F.broadcast(catalog), key, how)
    left = left.select(key, *[c for c in left.columns if c != key])  # the column order of the other branch
    return hot_key_join(left, catalog.withColumnRenamed(key, "_catalog_key"), key, "_catalog_key", how).drop("_catalog_key")


def hot_keys(df: DataFrame, columns: list[str] | str, support: float | None = None) -> dict[str, list] | list:
    """Values holding at least ``support`` of the rows, per column, in one JVM-side pass.

    ``support`` defaults to the share of one shuffle partition (between 0.01 % and 1 %), so that no
    key left alone outweighs the partition it lands in.

    Uses ``DataFrame.stat.freqItems`` (bounded counters, at most ``1 / support``
    values per column); it may return a few values that are not quite that
    frequent, which only means a few extra keys get salted. Sketch a base
    table rather than a join result, so the join is not run twice. A single
    column name returns a list, several return a dict of lists.
    """
    single = isinstance(columns, str)
    cols = [columns] if single else list(columns)
    if support is None:
        support = min(0.01, max(0.0001, 1 / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    row = df.select(*cols).stat.freqItems(cols, support).first()
    found = {c: [v for v in row[f"{c}_freqItems"] if v is not None] for c in cols}
    return found[cols[0]] if single else found


def hot_key_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner",
                 hot: list | None = None, salt_by: list[str] | None = None, salt_buckets: int = 32,
                 support: float | None = None) -> DataFrame:
    """Equi-join that spreads each hot key over ``salt_buckets`` shuffle partitions.

    ``hot`` lists the keys that hold a large share of the left rows (found
    with ``hot_keys`` when not given). Left rows with a hot key get a salt
    from a hash of ``salt_by`` (all left columns by default), so the salt is
    the same on every recomputation; right rows of hot keys are replicated
    once per salt value, other rows keep salt 0. It is one join on
    (key, salt): no union, no duplicated upstream plan, and only the few
    right rows of hot keys are copied. ``how`` is ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("hot_key_join supports inner and left joins")
    hot = hot_keys(left, left_key, support) if hot is None else hot
    cond = F.col(left_key) == F.col(right_key)
    if not hot:
        return left.join(right, cond, how)
    salt_cols = [F.col(c) for c in (salt_by or left.columns)]
    left_salted = left.withColumn(
        "_salt", F.when(F.col(left_key).isin(hot), F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
        .otherwise(F.lit(0)).cast("int"))
    right_salted = right.withColumn(
        "_rsalt", F.explode(F.when(F.col(right_key).isin(hot), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                            .otherwise(F.array(F.lit(0)))))
    joined = left_salted.join(right_salted, cond & (F.col("_salt") == F.col("_rsalt")), how)
    return joined.drop("_salt", "_rsalt")
