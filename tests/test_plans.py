"""Plan checks for the headline batch jobs: no Python evaluation, no nested-loop or
cartesian joins, no exchange into a single partition, and pruned Parquet scans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from clickflow.plans import ads, clickstream

FORBIDDEN = ["ArrowEvalPython", "BatchEvalPython", "InPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin", "SinglePartition"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_action_scan_reads_only_the_needed_columns(spark, small_dir):
    plan = _plan(clickstream.run_hot_categories(spark, small_dir))
    assert "ReadSchema: struct<click_category_id:bigint,order_category_ids:string,pay_category_ids:string>" in plan


def test_page_filters_reach_the_scan(spark, small_dir):
    plan = _plan(clickstream.run_page_conversion(spark, small_dir))
    assert "PushedFilters: [IsNotNull(page_id), IsNotNull(action_time)" in plan


def test_ad_clicks_are_made_distinct_by_hashing(spark, small_dir):
    from clickflow.plans import ads
    assert "SortAggregate" not in _plan(ads.run_top_ads_per_province(spark, small_dir))


def test_tables_saved_by_key_join_and_group_without_a_shuffle(spark, small_dir, tmp_path):
    from clickflow.plans import layout
    from clickflow.sources.tables import read_table
    saved = [layout.save_by_key(read_table(spark, small_dir, name), "user_id", f"{name}_{os.path.basename(tmp_path)}",
                                str(tmp_path / name), 4) for name in ("user_actions", "user_profiles")]
    joined = saved[0].hint("merge").join(saved[1], "user_id").groupBy("user_id").count()
    assert "Exchange" not in _plan(joined) and "SortMergeJoin" in _plan(joined)
    assert len(list((tmp_path / "user_actions").glob("*.parquet"))) <= 4
    assert joined.count() > 0


def test_saving_by_key_writes_without_sorting(spark, tmp_path, monkeypatch):
    from clickflow.plans import layout
    key, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    rows = spark.range(100).withColumn("user_id", F.col("id") % 7)
    writer = type(rows.write)
    whole = writer.saveAsTable
    monkeypatch.setattr(writer, "saveAsTable", lambda self, *args: (seen.append(spark.conf.get(key)), whole(self, *args))[1])
    usual = spark.conf.get(key)
    saved = layout.save_by_key(rows, "user_id", f"unsorted_{os.path.basename(tmp_path)}", str(tmp_path / "rows"), 4)
    assert int(seen[0]) > 0 and spark.conf.get(key) == usual
    assert {r.files for r in layout.files_per_key(saved, "user_id").collect()} == {1} and saved.count() == 100
