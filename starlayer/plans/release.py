"""Publishes a refreshed gold star only if it passes its checks, all tables at once.

Every release is built as a partition of the gold folders (``<table>/release=N``). The serving views show the partition
that the ``published`` table names last. Publishing appends one row to that table, in one file, so all views turn to the
new release at the same moment, and a release that was stopped or refused is never seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.columns import ntz_literal
from starlayer.operators.standardize import standardize_table
from starlayer.plans import star
from starlayer.plans.sales_source import SOURCE_FILES, read
from starlayer.sources.storage import new_work_dir, path_exists
from starlayer.sources.tables import create_database, table_path

FIRST_RELEASE_BEFORE = dt.datetime(2025, 1, 1)


class GoldReleases:
    """The releases of the star below ``root``, served by the views of catalog ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "released"):
        self.spark, self.root, self.database = spark, root.rstrip("/"), database
        self.log = f"{self.root}/published"

    def build(self, release: int, silver: dict[str, DataFrame]) -> dict[str, int]:
        """Build a release apart from the published one; its rows by gold table."""
        built = star.build_star(self.spark, silver, self.root, database=None, part=f"release={release}")
        return {r["table_name"]: r["n_rows"] for r in built.collect()}

    def current(self) -> int:
        """The release that readers see; 0 before the first."""
        if not path_exists(self.spark, self.log):
            return 0
        return self.spark.read.parquet(self.log).agg(F.max_by("release", "published_at")).first()[0]

    def visible(self) -> dict[str, int]:
        """Rows that each serving view returns; nothing before the first release."""
        return {name: self.spark.table(f"{self.database}.{name}").count() for name in star.GOLD_TABLES} if self.current() else {}

    def publish(self, release: int) -> None:
        """Turn all views to a release that was built. Before the first one the views are made, which show no rows until then."""
        if not self.current():
            self._record(0)
            self._create_views()
        self._record(release)

    def attempt(self, release: int, silver: dict[str, DataFrame]) -> list[tuple]:
        """Build a release and publish it if no table has fewer rows than in the release shown until now."""
        built, shown = self.build(release, silver), self.visible()
        passed = all(built[name] >= n for name, n in shown.items())
        if passed:
            self.publish(release)
        shown = self.visible()
        return [(release, name, built[name], passed, shown.get(name, 0)) for name in star.GOLD_TABLES]

    def _record(self, release: int) -> None:
        row = self.spark.range(1).select(F.lit(release).alias("release"), F.current_timestamp().alias("published_at"))
        row.coalesce(1).write.mode("append").parquet(self.log)

    def _create_views(self) -> None:
        create_database(self.spark, self.database)
        for name in star.GOLD_TABLES:
            self.spark.sql(f"""
                CREATE OR REPLACE VIEW `{self.database}`.`{name}` AS
                SELECT * EXCEPT (release) FROM parquet.`{table_path(self.root, star.GOLD_SCHEMA, name)}`
                WHERE release = (SELECT max_by(release, published_at) FROM parquet.`{self.log}`)""")


def publish_checked_release(spark: SparkSession, source_dir: str, first_before: dt.datetime = FIRST_RELEASE_BEFORE) -> DataFrame:
    """Three releases in a row: from the rows before ``first_before``, from all rows but without addresses, and from all rows.

    The second stands for a refresh after a failed copy. Per release and gold table: the rows built, whether the release
    was published, and the rows that readers see afterwards.
    """
    tables = {name: read(spark, source_dir, file) for name, file in SOURCE_FILES.items()}
    attempts = [
        {name: df.where(F.col("ModifiedDate") < ntz_literal(first_before)) for name, df in tables.items()},
        tables | {"Address": tables["Address"].where(F.lit(False))},
        tables,
    ]
    releases = GoldReleases(spark, new_work_dir(spark, "releases"))
    rows = []
    for number, source in enumerate(attempts, 1):
        rows += releases.attempt(number, {name: standardize_table(df, name)[0] for name, df in source.items()})
    return spark.createDataFrame(rows, "release int, table_name string, n_built bigint, published boolean, n_visible bigint")


# Reference SQL (DuckDB, tables under their file names in schema main).
def _built_sql(release: int, where: str, address_where: str) -> str:
    sources = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE {address_where if t == 'address' else where})" for t in SOURCE_FILES.values())
    return f"SELECT {release} AS release, * FROM (WITH {sources} SELECT table_name, CAST(n_rows AS BIGINT) AS n FROM ({star.STAR_COUNTS_SQL}))"


_BEFORE = f"ModifiedDate < TIMESTAMP '{FIRST_RELEASE_BEFORE}'"

PUBLISH_CHECKED_RELEASE_SQL = f"""
WITH built AS MATERIALIZED ({_built_sql(1, _BEFORE, _BEFORE)} UNION ALL {_built_sql(2, "true", "false")} UNION ALL {_built_sql(3, "true", "true")}),
wide AS (
    SELECT table_name, max(n) FILTER (WHERE release = 1) AS n1, max(n) FILTER (WHERE release = 2) AS n2, max(n) FILTER (WHERE release = 3) AS n3
    FROM built GROUP BY 1),
second AS (SELECT bool_and(n2 >= n1) AS p2 FROM wide),
third AS (SELECT p2, bool_and(n3 >= CASE WHEN p2 THEN n2 ELSE n1 END) AS p3 FROM wide, second GROUP BY 1)
SELECT CAST(release AS INT) AS release, table_name, n AS n_built, CASE release WHEN 1 THEN true WHEN 2 THEN p2 ELSE p3 END AS published,
       CASE WHEN release = 3 AND p3 THEN n3 WHEN release >= 2 AND p2 THEN n2 ELSE n1 END AS n_visible
FROM built JOIN wide USING (table_name), third
"""
