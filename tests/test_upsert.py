"""Stored tables that batches change: repeated and broken-off batches, and what a batch touches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickflow.operators.upsert import PartTable, add_keys, added, newer
from clickflow.sources import kvstore
from clickflow.streaming import batches

COLUMNS = "k string, n long"


def _rows(spark, **counts):
    return spark.createDataFrame(list(counts.items()), COLUMNS).withColumn("part", F.left("k", F.lit(1)))


def _held(table):
    return {r.k: r.n for r in table.read().collect()}


def test_added_values_count_once_however_often_a_batch_comes(spark, tmp_path):
    table, add = PartTable(spark, str(tmp_path / "t"), COLUMNS), added(["k"], "n")
    table.update(_rows(spark, a1=1, a2=2, b1=3), 0, add)
    for _ in range(3):
        table.update(_rows(spark, a1=10, c1=5), 1, add)
    assert _held(table) == {"a1": 11, "a2": 2, "b1": 3, "c1": 5}
    table.update(_rows(spark, a2=1), 2, add)
    assert _held(table) == {"a1": 11, "a2": 3, "b1": 3, "c1": 5}
    with pytest.raises(ValueError):
        table.update(_rows(spark, a1=1), 1, add)


def test_a_batch_writes_only_the_parts_it_touches(spark, tmp_path):
    table = PartTable(spark, str(tmp_path / "t"), COLUMNS)
    files = lambda: {str(f) for f in (tmp_path / "t").glob("part=*/copy=*/*.parquet")}
    table.update(_rows(spark, a1=1, b1=1), 0, newer(["part", "k"]))
    first = files()
    changed = table.update(_rows(spark, b1=2), 1, newer(["part", "k"]))
    assert [(r.k, r.n) for r in changed.collect()] == [("b1", 2)]
    assert first < files() and all("part=b" in f for f in files() - first)


def test_a_batch_that_broke_off_starts_again_from_the_state_before_it(spark, tmp_path, monkeypatch):
    table, add = PartTable(spark, str(tmp_path / "t"), COLUMNS), added(["k"], "n")
    table.update(_rows(spark, a1=1, b1=1), 0, add)
    whole = PartTable._write
    with monkeypatch.context() as patch:   # only one of two parts gets written
        patch.setattr(PartTable, "_write", lambda self, rows, mode: whole(self, rows.where("part = 'a'"), mode))
        table.update(_rows(spark, a1=5, b1=5), 1, add)
    assert _held(table) == {"a1": 6, "b1": 1}
    table.update(_rows(spark, a1=5, b1=5), 1, add)
    assert _held(table) == {"a1": 6, "b1": 6}


def test_keys_are_stored_once_and_stay_where_they_are(spark, tmp_path):
    out = str(tmp_path / "keys")
    keys = lambda *ids: spark.createDataFrame([(i,) for i in ids], "user_id long")
    add_keys(keys(1, 2, 2), out, 0)
    for _ in range(2):
        add_keys(keys(2, 3, 3), out, 1)
    add_keys(keys(1, 2, 3), out, 2)
    got = batches.read(spark, out, "user_id long").collect()
    assert sorted((r.batch_id, r.user_id) for r in got) == [(0, 1), (0, 2), (1, 3)]


def test_store_shows_whole_batches_only(spark, tmp_path):
    path = str(tmp_path / "store")
    kvstore.register(spark)
    stored = lambda: {r.k: r.n for r in kvstore.latest(spark, path, COLUMNS, ["k"]).collect()}
    rows = lambda n: spark.createDataFrame([("é", n), ("b", n)], COLUMNS).repartition(2)
    kvstore.put_batch(rows(1), path, 0)
    broken = rows(2).withColumn("n", F.when(F.col("k") == "b", F.raise_error(F.lit("made to fail"))).otherwise(F.col("n")))
    with pytest.raises(Exception, match="made to fail"):
        kvstore.put_batch(broken, path, 1)
    assert stored() == {"é": 1, "b": 1}
    for n in (3, 4):   # the second time, the batch is there already
        kvstore.put_batch(rows(n), path, 1)
    assert stored() == {"é": 3, "b": 3}
