"""Releases of the star that are checked before readers see them."""

from __future__ import annotations

import pytest
from oracle import assert_matches, duck
from pyspark.sql import functions as F

from starlayer.plans import release
from starlayer.plans.sales_source import silver_tables
from starlayer.sources.storage import new_work_dir


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches(release.publish_checked_release(spark, path), duck(path), release.PUBLISH_CHECKED_RELEASE_SQL)


def test_readers_keep_the_published_release(spark, odd, monkeypatch):
    releases = release.GoldReleases(spark, new_work_dir(spark, "test-releases"), "released_test")
    silver = silver_tables(spark, odd)
    assert releases.visible() == {}
    first = releases.attempt(1, silver)
    assert all(published and n_built == n_visible for _, _, n_built, published, n_visible in first)
    shown = releases.visible()

    fewer = silver | {"SalesOrderDetail": silver["SalesOrderDetail"].where(F.col("Sales_Order_ID") % 2 == 0)}
    assert not any(published for _, _, _, published, _ in releases.attempt(2, fewer)) and releases.visible() == shown

    def stop(number):
        raise RuntimeError("stopped")

    monkeypatch.setattr(releases, "_record", stop)
    more = silver | {"SalesOrderDetail": silver["SalesOrderDetail"].union(silver["SalesOrderDetail"])}
    with pytest.raises(RuntimeError):
        releases.attempt(3, more)
    assert releases.visible() == shown
    monkeypatch.undo()
    assert all(published for _, _, _, published, _ in releases.attempt(3, more))
    assert releases.visible()["fact_order_detail"] == 2 * shown["fact_order_detail"]
