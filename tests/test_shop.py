"""Shop reports and visits on small hand-built inputs with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickflow.plans import ads, layout, shop, weblog
from clickflow.sources.tables import ACTION_COLUMNS, AD_MESSAGES, USER_ACTIONS

BLANK = dict(zip(ACTION_COLUMNS, ("2024-03-04", 1, "s1", 1, None, "null", -1, -1, "null", "null", "null", "null", 1)))


def actions(spark, *rows):
    """Made-up actions: a time of day and the columns that differ from a blank action."""
    full = [BLANK | {"action_time": time and f"2024-03-04 {time}"} | changes for time, changes in rows]
    return spark.createDataFrame([tuple(r.values()) for r in full], USER_ACTIONS)


def test_a_search_reaches_to_the_next_later_search(spark):
    df = actions(
        spark, ("10:00:00", {"search_keyword": " Tea "}), ("10:00:00", {"search_keyword": "cup"}),
        ("10:00:05", {"click_category_id": 3}), ("10:01:00", {"search_keyword": "tea"}),
        ("10:01:00", {"order_category_ids": "1"}), ("10:02:00", {"session_id": "s2", "pay_category_ids": "1"}),
        (None, {"search_keyword": "tea"}), ("09:00:00", {"pay_category_ids": "4"}))
    got = {r.keyword: tuple(r)[1:] for r in shop.search_outcomes(df).collect()}
    assert got == {"tea": (2, 1, 1, 0, 0.5), "cup": (1, 1, 0, 0, 1.0)}


def test_a_payment_closes_orders_up_to_its_second(spark):
    df = actions(
        spark, ("10:00:00", {"order_product_ids": "7, 7,x"}), ("10:00:00", {"order_product_ids": "7"}),
        ("11:00:00", {"order_product_ids": "8,9"}), ("11:00:00", {"pay_product_ids": "8"}),
        ("12:00:00", {"order_product_ids": "8"}), ("12:00:00", {"user_id": 2, "pay_product_ids": "7"}))
    got = {(r.user_id, r.product_id): (r.open_orders, r.open_since.hour, r.last_paid and r.last_paid.hour)
           for r in shop.unpaid_orders(df).collect()}
    assert got == {(1, 7): (1, 10, None), (1, 9): (1, 11, None), (1, 8): (1, 12, 11)}


def test_companions_count_baskets_not_repeats(spark):
    baskets = ["1,2", "2, 1,1", "1,3", "1", "", "null"]
    df = actions(spark, *(("10:00:00", {"order_product_ids": b}) for b in baskets))
    got = {(r.product_id, r.companion_id): tuple(r)[2:] for r in shop.also_ordered(df).collect()}
    assert got == {(1, 2): (1, 2, 4, 0.5, 1.0), (1, 3): (2, 1, 4, 0.25, 1.0),
                   (2, 1): (1, 2, 2, 1.0, 1.0), (3, 1): (1, 1, 1, 1.0, 1.0)}


def test_totals_count_a_user_once(spark):
    df = actions(spark, ("10:00:00", {"pay_category_ids": "1"}), ("10:00:00", {"city_id": 2}),
                 ("10:00:00", {"city_id": None, "user_id": 2, "session_id": "s2", "date": "2024-03-05"}))
    cities = spark.createDataFrame([(1, "a", "north"), (2, "b", None)], "city_id long, city_name string, area string")
    got = {tuple(r)[:4]: (r.actions, r.users, r.buyers, r.buyer_rate) for r in shop.daily_report(df, cities).collect()}
    assert got[(None, None, True, True)] == (3, 2, 1, 0.5)
    assert got[(None, None, True, False)] == (2, 2, 0, 0.0)
    assert got[("2024-03-04", None, False, True)] == (2, 1, 1, 1.0)
    assert len(got) == 3 + 2 + 2 + 1


def test_a_break_of_exactly_half_an_hour_continues_the_visit(spark):
    # Made-up log lines: minute of the day, address, URL.
    requests = [(0, "a", "/x"), (30, "a", "/b"), (30, "a", "/a"), (61, "a", "/x"), (31, "b", "/x"), (0, "a", "/x")]
    lines = [(f"{ip} - - 04/03/2024:{m // 60:02}:{m % 60:02}:00 +0000 GET {url} HTTP/1.1",) for m, ip, url in requests]
    df = spark.createDataFrame([*lines, ("- - -",), (None,)], "value string")
    got = sorted((r.ip, r.visit_start.minute, r.visit_end.minute, *tuple(r)[3:]) for r in weblog.web_visits(df).collect())
    assert got == [("a", 0, 30, 4, 3, "/x", "/a"), ("a", 1, 1, 1, 1, "/x", "/x"), ("b", 31, 31, 1, 1, "/x", "/x")]


def test_delivery_audit_finds_gaps_copies_and_delays(spark):
    t0 = dt.datetime(2024, 3, 4, 10, tzinfo=dt.timezone.utc)
    ms = int(t0.timestamp() * 1000)
    # Made-up messages; the last id has more than 64 bits.
    values = [(f"{ms - 500} n c 1 1", 5), (f"{ms - 500} n c 1 1", 5), (f"{ms + 7} n c 1 1", 7), ("bad", 9),
              (f"{ms} n c 1 99999999999999999999", 10)]
    df = spark.createDataFrame([(v, "t", 0, at, t0) for v, at in values], AD_MESSAGES)
    assert [tuple(r) for r in ads.delivery_audit(df).collect()] == [("t", 0, 4, 1, 2, 2, 500, 500)]


def test_percentiles_stay_within_their_bounds(spark):
    line = F.concat(F.lit("a - - t z GET /p?q="), "id", F.lit(" H 200 "), F.pmod(F.col("id") * 7919, F.lit(100_003)))
    report = weblog.url_health(spark.range(100_003).select(line.alias("value"))).first()
    assert (report.path, report.hits, report.visitors, report.errors) == ("/p", 100_003, 1, 0)
    assert 0.94 <= report.p95_bytes / 100_003 <= 0.96


def test_rebalanced_files_are_even_and_complete(spark, tmp_path):
    df = spark.range(0, 10_000, 1, 7).select(F.lit(1).alias("user_id"), F.when(F.col("id") > 9, F.col("id")).alias("x"))
    got = {r.file: r.rows for r in layout.rebalance(df, str(tmp_path / "out"), 4).collect()}
    assert sorted(got) == [0, 1, 2, 3] and sum(got.values()) == 10_000
    assert max(got.values()) - min(got.values()) <= 50
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()


def test_compaction_leaves_the_given_number_of_files(spark, tmp_path):
    out = str(tmp_path / "out")
    assert layout.compact(spark.range(0, 100, 1, 12), out, 5).count() == 100
    assert spark.read.parquet(out).select("_metadata.file_name").distinct().count() == 5
