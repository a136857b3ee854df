"""Column expressions on made-up values: id lists, sentinels, log times, tokens."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickflow.functions import actions as A
from clickflow.functions import weblog as WL


def _one(spark, value, expr, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr).first()[0]


def test_id_lists(spark):
    assert _one(spark, " 1, 2,,x, 3 ,", A.id_list("v")) == [1, 2, 3]
    assert _one(spark, "4,4", A.id_list("v")) == [4, 4]
    assert _one(spark, "null", A.id_list("v")) == []
    assert _one(spark, None, A.id_list("v")) is None
    assert _one(spark, "null", A.id_list_or_null("v")) is None
    assert _one(spark, "", A.list_or_empty("v")) == []


def test_sentinels(spark):
    assert _one(spark, -1, A.is_click("v"), "long") is False
    assert _one(spark, None, A.is_click("v"), "long") is False
    assert _one(spark, 7, A.is_click("v"), "long") is True
    assert [_one(spark, x, A.has_list("v")) for x in ("null", "", None, "3")] == [False, False, False, True]


def test_action_time_is_strict(spark):
    assert _one(spark, "2024-02-30 10:00:00", A.action_utc("v")) is None
    assert _one(spark, "2024-03-04 10:00:00", F.date_format(A.action_utc("v"), "HH")) == "10"


def test_log_fields_and_time(spark):
    line = '10.0.0.1 - - 29/02/2024:23:59:59 +0000 GET /product/7?x=%20 HTTP/1.1 200 5 "-" "a"'
    assert _one(spark, line, WL.field("v", 6)) == "/product/7?x=%20"
    assert _one(spark, line, F.date_format(WL.log_time("v"), "HH")) == "23"
    assert _one(spark, line.replace("29/02", "31/02"), WL.log_time("v")) is None
    assert _one(spark, "short line", WL.field("v", 6)) is None
