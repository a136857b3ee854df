"""Replica audit: planted damage is found, and nothing else."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickflow.llm import fixity


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"http://a/{i}", "é<p>" * (i % 400)) for i in range(2500)] + [(None, None, None), (7, "http://a/7", None)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1)).cache()


def test_damage_is_located(spark, pages):
    ours = fixity.page_records(pages)
    changed = F.when(F.col("page_id").isin(5, 1234), F.translate("html", "p", "q")).otherwise(F.col("html"))
    theirs = fixity.page_records(pages.where("page_id IS NULL OR page_id <> 2499").withColumn("html", changed))
    got = {(r.record_id, r.status) for r in fixity.differences(ours, theirs).collect()}
    assert got == {("5", "altered"), ("1234", "altered"), ("2499", "missing")}
    assert {r.status for r in fixity.differences(theirs, ours).collect()} == {"altered", "added"}
    assert fixity.differences(ours, ours).count() == 0
    assert fixity.differences(ours.limit(0), ours.limit(0)).count() == 0


def test_a_longer_record_is_the_only_damage(spark):
    pages = spark.createDataFrame([(i, f"http://a/{i}", "<p>" * (i % 40)) for i in range(1000)] + [(9, "http://a/9", "again")] * 2
                                  + [(2000, "u", "long " * 1_000_000)], "page_id long, url string, html string").cache()
    longer = pages.withColumn("html", F.when(F.col("page_id") == 10, F.concat("html", F.lit("~"))).otherwise(F.col("html")))
    ours, theirs = fixity.page_records(pages), fixity.page_records(longer.where("html <> 'again' OR page_id <> 9").unionByName(
        pages.where("html = 'again'").limit(1)))
    found = fixity.differences(ours, theirs, moved=True).collect()
    assert sorted((r.record_id, r.status) for r in found if r.status != "moved") == [("10", "altered"), ("9", "missing")]
    assert {int(r.record_id) for r in found if r.status == "moved"} >= set(range(11, 1000))
    assert fixity.differences(ours, theirs).count() == 2


def test_files_give_the_same_records(spark, pages, tmp_path):
    some = pages.where("page_id BETWEEN 100 AND 140").coalesce(1).sortWithinPartitions("page_id")
    record = fixity.warc_record(F.col("url"), F.col("page_id"), F.col("html"))
    some.select(F.expr("1"), record.alias("r")).select(F.regexp_replace("r", "\r\n\r\n$", "")).write.option(
        "lineSep", "\r\n\r\n").text(str(tmp_path / "warc"))
    columns = ["offset", "length", "record_id", "digest"]
    got = fixity.file_records(spark, str(tmp_path / "warc")).select(*columns).orderBy("offset").collect()
    assert got == fixity.page_records(some).select(*columns).orderBy("offset").collect()
