"""Paths, segments, recommendations and the ad bill on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from clickflow.operators.sequence import following_in_sequence
from clickflow.plans import billing, paths, recommend, segments
from clickflow.plans.ads import valid_clicks
from clickflow.sources.tables import AD_MESSAGES
from test_shop import actions

DAY_MS = 86_400_000


def bill(clicks, pause):
    """One click after the other: {(day, ad): (clicks, billed)}."""
    found, free = {}, {}
    for ms, user, ad in sorted(clicks):
        pays = ms >= free.get((user, ad), 0)
        if pays:
            free[user, ad] = ms + pause
        n, billed = found.get((ms // DAY_MS, ad), (0, 0))
        found[ms // DAY_MS, ad] = n + 1, billed + pays
    return found


@pytest.mark.parametrize("pause", [60_000, 1, 2_400_000, 3_600_000])
def test_bill_equals_following_every_click(spark, pause):
    rng = np.random.default_rng(pause)
    clicks = [(0, 1, 1), (40_000, 1, 1), (80_000, 1, 1), (120_000, 1, 1)]
    for user, ad, n, step in [(2, 1, 900, 30_000), (2, 2, 900, 400_000), (3, 1, 400, 7), (4, 3, 300, 9_000_000)]:
        clicks += [(int(t), user, ad) for t in DAY_MS - 5_000_000 + np.cumsum(rng.integers(0, 2 * step, n))]
    t0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = [(f"{ms} n c {user} {ad}", "t", 0, i, t0) for i, (ms, user, ad) in enumerate(clicks)]
    df = valid_clicks(spark.createDataFrame(rows + rows[:9] + [("bad", "t", 0, -1, t0)], AD_MESSAGES))
    day = lambda text: (dt.date.fromisoformat(text) - dt.date(1970, 1, 1)).days
    got = {(day(r.dt), r.ad_id): (r.clicks, r.billed) for r in billing.billable_clicks(df, pause).collect()}
    assert got == bill(clicks, pause)


def test_bill_of_no_clicks_and_of_a_pause_out_of_range(spark):
    none = valid_clicks(spark.createDataFrame([], AD_MESSAGES))
    assert billing.billable_clicks(none).count() == 0
    with pytest.raises(ValueError):
        billing.billable_clicks(none, 0)


def test_following_rows_cross_empty_and_short_buckets(spark):
    rng = np.random.default_rng(5)
    rows = sorted({(int(s), int(t)) for s, t in zip(rng.integers(0, 3, 300), rng.integers(0, 900, 300))})
    df = spark.createDataFrame(rows, "s long, t long")
    got = following_in_sequence(df, "s", ["t"], "t", (df.t / 20).cast("long"), 4, "run").collect()
    times = {s: [t for x, t in rows if x == s] for s in range(3)}
    assert len(got) == len(rows)
    assert all(r.run == times[r.s][times[r.s].index(r.t):][:5] for r in got)


def test_a_path_counts_once_a_session_and_may_return(spark):
    walk = [("s1", "10:00:00", 1), ("s1", "10:00:00", 1), ("s1", "10:05:00", 1), ("s1", "10:06:00", 2), ("s1", "10:06:30", 1),
            ("s1", "10:07:00", 2), ("s1", "10:08:00", 1), ("s2", "10:00:00", 1), ("s2", "10:00:01", 2), ("s2", "10:00:02", 10),
            ("s3", "10:00:00", 1), ("s3", "10:00:01", 2), ("s3", "10:00:02", 9), ("s3", None, 3), ("s4", "10:00:00", 1)]
    df = actions(spark, *((t, {"session_id": s, "page_id": p}) for s, t, p in walk), ("10:00:09", {"page_id": None}))
    got = [tuple(r) for r in paths.frequent_paths(df, k=3).orderBy("steps", "position").collect()]
    assert got == [(3, 1, [1, 2, 1], 1, 1 / 3), (3, 2, [1, 2, 9], 1, 1 / 3), (3, 3, [1, 2, 10], 1, 1 / 3),
                   (4, 1, [1, 2, 1, 2], 1, 1.0), (4, 2, [2, 1, 2, 1], 1, 1.0), (5, 1, [1, 2, 1, 2, 1], 1, 1.0)]


def test_more_actions_make_more_parts_of_paths(spark, monkeypatch):
    monkeypatch.setattr(paths, "ACTIONS_PER_TASK", 10, raising=False)
    df = actions(spark, *((f"10:{n:02}:00", {"session_id": f"s{n % 5}", "page_id": n // 5 % 3}) for n in range(60)))
    got = paths.frequent_paths(df, lengths=[3])
    assert "RepartitionByExpression" in (plan := got._jdf.queryExecution().optimizedPlan().toString()) and "], 7" in plan
    assert [(tuple(r.pages), r.sessions) for r in got.orderBy("position").collect()] == [
        ((0, 1, 2), 5), ((1, 2, 0), 5), ((2, 0, 1), 5)]


def test_few_measures_are_grouped_in_one_task(spark, monkeypatch):
    parts, whole = [], segments.KMeans.fit
    monkeypatch.setattr(segments.KMeans, "fit", lambda self, points: (
        parts.append(points.rdd.getNumPartitions()), whole(self, points))[1])
    kinds = spark.createDataFrame([(n, 1, n, 0, 0, 1) for n in range(1, 30)], [*segments.MEASURES, "users"])
    assert segments.segment_measures(kinds.repartition(6), 3, 4).select("segment").distinct().count() == 3
    assert parts == [1] * 4


def test_segments_separate_groups_and_describe_them(spark, tmp_path):
    many = [("10:00:00", {"user_id": u, "click_category_id": 1}) for u in range(1, 6) for _ in range(40)]
    some = [("10:00:00", {"user_id": u, "order_category_ids": "1"}) for u in range(6, 9) for _ in range(9)]
    df = actions(spark, *many, *some, ("10:00:00", {"user_id": 9}), ("10:00:00", {"user_id": None}))
    users, table = str(tmp_path / "users"), str(tmp_path / "segments")
    got = dict(segments.user_segments(df, users, table).collect())
    assert got == {u: 1 if u < 6 else 2 if u < 9 else 3 for u in range(1, 10)}
    means = {r.segment: (r.users, r.mean_actions, r.mean_clicks) for r in spark.read.parquet(table).collect()}
    assert means == {1: (5, 40.0, 40.0), 2: (3, 9.0, 0.0), 3: (1, 1.0, 0.0)}
    empty = segments.user_segments(df.limit(0), str(tmp_path / "none"), str(tmp_path / "no-segments"))
    assert empty.count() == 0


def test_recommendations_stay_within_a_users_group(spark):
    rng = np.random.default_rng(2)
    rows = []
    for user in range(60):  # even users want products 1 to 30, odd ones 31 to 60, and these are wanted more
        own = np.arange(1, 31) + 30 * (user % 2)
        for product in rng.choice(own, 4 + 4 * (user % 2), replace=False):
            rows.append(("10:00:00", {"user_id": user, "click_product_id": int(product)}))
    rows += [("10:00:00", {"user_id": 60, "order_product_ids": ",".join(map(str, range(1, 26))), "click_product_id": 99}),
             ("10:00:00", {"user_id": 61, "date": "2024-03-25", "click_product_id": 1})]
    products = spark.createDataFrame([(i,) for i in range(1, 61)], "product_id long")
    df = actions(spark, *rows)
    got = {}
    for r in recommend.recommend(df, products).orderBy("user_id", "position").collect():
        got.setdefault(r.user_id, []).append(r.product_id)
        assert r.position == len(got[r.user_id])
    before = {(c["user_id"], c.get("click_product_id")) for _, c in rows}
    assert sorted(got) == list(range(61))
    for user in range(60):
        assert len(set(got[user])) == 10 and not any((user, p) in before for p in got[user])
        assert all((p > 30) == user % 2 for p in got[user])
    assert set(got[60][:5]) == set(range(26, 31)) and min(got[60][5:]) > 30
    left = recommend.recommend(df, products.where("product_id <= 27")).where("user_id = 60").collect()
    assert sorted(r.product_id for r in left) == [26, 27]
    assert recommend.recommend(df.limit(0), products).count() == recommend.recommend(df, products.limit(0)).count() == 0


def test_a_fair_part_of_recommendations_is_wanted_later(spark, mid_dir):
    from clickflow.sources.tables import read_table
    df, products = read_table(spark, mid_dir, "user_actions"), read_table(spark, mid_dir, "product_info")
    pairs = lambda rows: {tuple(r) for r in rows.select("user_id", "product_id").collect()}
    old, new = (pairs(recommend.wanted_products(df.where(f"date {side} '{recommend.CUTOFF}'"), products)) for side in ("<", ">="))
    ids = [p for _, p in old]
    popular = sorted(set(ids), key=lambda p: (-ids.count(p), p))
    plain = [(u, p) for u in {u for u, _ in old} for p in [p for p in popular if (u, p) not in old][:10]]
    assert len(pairs(recommend.recommend(df, products)) & new) >= 0.8 * len(new & set(plain))
