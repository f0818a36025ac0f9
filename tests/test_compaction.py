"""Merging small files while readers and loads go on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starlayer.sources import compaction
from starlayer.sources.storage import new_work_dir


def _ids(df) -> list[int]:
    return sorted(r["id"] for r in df.select("id").collect())


def _append(spark, path: str, ids, files: int = 5, **columns) -> None:
    spark.createDataFrame([(i,) for i in ids], "id bigint").withColumns(columns).repartition(files).write.mode("append").parquet(path)


@pytest.fixture
def table(spark) -> str:
    path = new_work_dir(spark, "test-compaction") + "/sales lines"
    _append(spark, f"{path}/since=2023", [*range(40), 7, 7])
    _append(spark, f"{path}/since=2024", range(40, 60))
    return path


ROWS = sorted([*range(60), 7, 7])


def test_every_reader_gets_every_row_once(spark, table):
    before = compaction.read_table(spark, table)
    assert _ids(before) == ROWS and before.columns == ["id"]
    assert len(compaction.compact_table(spark, table)) == 1
    assert _ids(before) == _ids(compaction.read_table(spark, table)) == _ids(spark.read.parquet(table)) == ROWS
    assert compaction.replaced_files(spark, table).count() == 10


def test_a_merged_table_is_not_written_again(spark, table):
    files = compaction.compact_table(spark, table)
    assert compaction.compact_table(spark, table) == files


def test_a_stopped_merge_changes_nothing_and_a_rerun_finishes(spark, table, monkeypatch):
    files = compaction.table_files(spark, table)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", stop)  # the merged files are written, the list of replaced ones is not
        with pytest.raises(RuntimeError):
            compaction.compact_table(spark, table)
    assert compaction.table_files(spark, table) == files and _ids(compaction.read_table(spark, table)) == ROWS
    assert len(compaction.compact_table(spark, table)) == 1 and _ids(compaction.read_table(spark, table)) == ROWS


def test_loads_during_and_after_a_merge_stay(spark, table, monkeypatch):
    merge = compaction._merge

    def merge_during_a_load(*args):
        _append(spark, table, [100], files=1, note=F.lit("new column"))
        monkeypatch.setattr(compaction, "_merge", merge)
        merge(*args)

    monkeypatch.setattr(compaction, "_merge", merge_during_a_load)
    compaction.compact_table(spark, table)
    _append(spark, table, [101], files=1)
    compaction.compact_table(spark, table)
    rows = compaction.read_table(spark, table)
    assert _ids(rows) == [*ROWS, 100, 101] and rows.where("note = 'new column'").count() == 1
    assert len(compaction.table_files(spark, table)) == 1


def test_large_files_stay_as_they_are(spark, table):
    _append(spark, table, range(1000, 21000), files=1)
    size = {name: length for name, length in compaction.table_files(spark, table)}
    largest = max(size, key=size.get)
    after = dict(compaction.compact_table(spark, table, small=2000))
    assert after[largest] == size[largest] and sum(length < 2000 for length in after.values()) <= 1
    assert len(_ids(compaction.read_table(spark, table))) == len(ROWS) + 20000


def test_a_layer_reports_each_table(spark):
    layer = new_work_dir(spark, "test-layer")
    for name, rows in {"some": range(9), "none": []}.items():
        _append(spark, f"{layer}/bronze/{name}", rows, files=3)
    got = {r["table_name"]: tuple(r)[1:] for r in compaction.compact_layer(spark, layer, "bronze").collect()}
    assert got == {"some": (9, 3, 1, 1), "none": (0, 1, 1, 1)}
