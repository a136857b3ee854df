"""Shop and ad jobs on a few made-up rows whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt

from clickflow.plans import ads, clickstream, privacy, products, shop, weblog
from test_shop import actions

PROFILE = "user_id long, username string, age long, salary long, city_id long"


def test_session_summary(spark):
    df = actions(spark, ("10:00:00", {"click_category_id": 3}), ("10:00:00", {"click_category_id": 3}),
                 ("10:01:30", {"page_id": 2, "order_category_ids": "1,2"}), (None, {"page_id": None, "pay_category_ids": "4"}),
                 ("23:59:59", {"session_id": "s2", "user_id": 2}))
    got = {r.session_id: tuple(r)[1:] for r in clickstream.session_summary(df).collect()}
    assert got["s1"][0] == 1 and got["s1"][3:] == (90, 4, 2, 2, 1, 1)
    assert got["s1"][2] - got["s1"][1] == dt.timedelta(seconds=90)
    assert got["s2"][3:] == (0, 1, 1, 0, 0, 0)


def test_top_sessions_of_the_hot_categories(spark):
    clicks = [("s1", 3)] * 2 + [("s2", 3)] * 2 + [("s0", 3)] + [("s9", 4)] * 3 + [("s1", 8)]
    df = actions(spark, *(("10:00:00", {"session_id": s, "click_category_id": c}) for s, c in clicks))
    got = clickstream.top_sessions_per_category(df, n=2, k=2).collect()
    assert sorted(map(tuple, got)) == [(3, "s1", 2, 1), (3, "s2", 2, 2), (4, "s9", 3, 1)]


def test_conversion_funnel(spark):
    df = actions(spark, ("10:00:00", {"click_category_id": 1, "order_category_ids": "1, 2"}),
                 *[("10:00:00", {"click_category_id": 1})] * 3, ("10:00:00", {"order_category_ids": "2,,x"}),
                 ("10:00:00", {"pay_category_ids": "2"}), ("10:00:00", {"pay_category_ids": "5"}))
    got = {tuple(r) for r in clickstream.category_conversion_funnel(df).collect()}
    assert got == {(1, 4, 1, 0, 0.25, 0.0), (2, 0, 2, 1, None, 0.5), (5, 0, 0, 1, None, None)}


def test_user_profile_takes_the_largest_known_age(spark):
    df = actions(spark, ("10:00:00", {"click_category_id": 1}), ("10:00:00", {"session_id": "s2", "pay_category_ids": "1"}),
                 ("10:00:00", {"user_id": 2}))
    profiles = spark.createDataFrame([(1, "a", 30, None, 1), (1, "a", 31, None, 1), (1, "a", None, 5, 1), (3, "c", 9, 1, 1)], PROFILE)
    got = sorted(tuple(r) for r in clickstream.user_activity_profile(df, profiles).collect())
    assert got == [(1, 2, 2, 1, 0, 1, 31), (2, 1, 1, 0, 0, 0, None)]


def test_products_keep_a_row_without_clicks(spark):
    df = actions(spark, *[("10:00:00", {"click_product_id": 7})] * 2, ("11:00:00", {"click_product_id": 99}))
    names = spark.createDataFrame([(7, "cup"), (8, "pot")], "product_id long, product_name string")
    got = [tuple(r) for r in products.products_right_clicks(df, names).collect()]
    assert sorted(got) == [(7, "cup", "s1", "2024-03-04 10:00:00")] * 2 + [(8, "pot", None, None)]


def test_clicks_count_from_the_first_ban_on(spark):
    at = lambda hour: dt.datetime(2024, 3, 4, hour, tzinfo=dt.timezone.utc)
    clicks = spark.createDataFrame([(1, 9, at(9)), (1, 9, at(10)), (1, 9, at(12)), (1, 8, at(9)), (2, 9, at(12))],
                                   "user_id long, ad_id long, event_time timestamp")
    banned = spark.createDataFrame([(1, at(11)), (1, at(10))], "user_id long, banned_at timestamp")
    got = ads.banned_user_clicks_report(clicks, banned).collect()
    assert [(r.user_id, r.ad_id, r.clicks) for r in got] == [(1, 9, 2)]


def test_retention_counts_weeks_from_monday(spark):
    days = {1: ["2024-03-10", "2024-03-11", "2024-03-24"], 2: ["2024-03-04", "2024-03-05"], 3: ["2024-03-11", "bad"]}
    df = actions(spark, *(("10:00:00", {"user_id": u, "date": d}) for u, dates in days.items() for d in dates))
    got = sorted((r.cohort_week.day, *tuple(r)[1:]) for r in shop.weekly_retention(df).collect())
    assert got == [(4, 0, 2, 2, 1.0), (4, 1, 2, 1, 0.5), (4, 2, 2, 1, 0.5), (11, 0, 1, 1, 1.0)]


def test_audit_counts_each_kind_of_fault(spark):
    df = actions(spark, *[("10:00:00", {"click_product_id": 7})] * 3, ("25:00:00", {"city_id": 5, "click_product_id": 8}),
                 (None, {"city_id": None, "user_id": 2}))
    profiles = spark.createDataFrame([(1, "a", 1, 1, 1), (1, "a", 1, 1, 1), (1, "b", 1, 1, 1), (4, "d", 1, 1, 1)], PROFILE)
    known = lambda name, i: spark.createDataFrame([(i,)], f"{name} long")
    got = {r.check_name: (r.checked, r.violations) for r in
           shop.audit_tables(df, profiles, known("city_id", 1), known("product_id", 7)).collect()}
    assert got == {"repeated_action": (5, 2), "bad_time": (5, 2), "unknown_city": (4, 1), "unknown_product": (4, 1),
                   "no_profile": (5, 1), "conflicting_profile": (2, 1)}


def test_forgotten_users_leave_broken_lines_too(spark, tmp_path):
    # Made-up requests and lines; some lines are broken on purpose.
    requests = spark.createDataFrame([(12,), (12,), (7,)], "user_id long")
    log = spark.createDataFrame([(v,) for v in ["a_12_b", "a_12_b", "x12y7", "112 120 0012", "-12", "", None, None]], "value string")
    users = spark.createDataFrame([(12, "a"), (12, None), (3, "b"), (None, "c")], "user_id long, name string")
    got = {tuple(r) for r in privacy.forget({"log": log, "users": users}, requests, str(tmp_path / "one")).collect()}
    assert got == {("log", 8, 4, 2), ("users", 4, 2, 1)}
    kept = {name: spark.read.parquet(str(tmp_path / "one" / name)) for name in ("log", "users")}
    assert sorted(str(r.value) for r in kept["log"].collect()) == ["", "112 120 0012", "None", "None"]
    again = privacy.forget(kept, requests, str(tmp_path / "two")).collect()
    assert {tuple(r) for r in again} == {("log", 4, 0, 0), ("users", 2, 0, 0)}


def test_an_hour_without_lines_is_a_slump(spark):
    # Made-up lines: two requests at ten o'clock on each of eight days, none on the ninth, five on the tenth.
    hits = {day: 2 for day in range(1, 9)} | {10: 5}
    lines = [(f"a - - {day:02}/03/2024:10:30:00 z GET /u",) for day, n in hits.items() for _ in range(n)]
    got = weblog.traffic_alerts(spark.createDataFrame([*lines, ("a - - 9/3/2024:10:00:00 z",)], "value string")).collect()
    assert sorted((r.hour.day, *tuple(r)[1:]) for r in got) == [(8, 2, 2, None), (9, 0, 2, "slump"), (10, 5, 2, "surge")]
