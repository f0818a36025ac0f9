"""Copies in ranges: sizes of the ranges, unchanged rows, and going on after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starlayer.plans import range_copy
from starlayer.plans.sales_source import SCHEMA, SOURCE_FILES, folder_source, read
from starlayer.sources.storage import new_work_dir


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_every_table_is_copied_in_even_ranges(spark, request, folder):
    path = request.getfixturevalue(folder)
    source, layer = folder_source(spark, path), new_work_dir(spark, "test-ranges")
    found = {r["source_name"]: r for r in range_copy.copy_schema(spark, source, SCHEMA, layer).collect()}
    assert set(found) == {f"{SCHEMA}.{name}" for name in SOURCE_FILES}
    for name, file in SOURCE_FILES.items():
        row, rows = found[f"{SCHEMA}.{name}"], read(spark, path, file)
        first = rows.columns[0]
        least, greatest, n = rows.agg(F.min(first), F.max(first), F.count("*")).first()
        assert tuple(row)[1:5] == (first, least, greatest, n)
        most_of_one = rows.groupBy(first).count().agg(F.max("count")).first()[0]
        assert 0 < row["n_ranges"] <= 16 and row["largest_range"] <= max(n / 4, most_of_one)
        copy = range_copy.read_copy(spark, source, layer, SCHEMA, name)
        assert copy.columns == rows.columns and copy.exceptAll(rows).isEmpty() and rows.exceptAll(copy).isEmpty()
