"""Small hand-built inputs with known answers: ties, NULLs, mixed actions, slices,
set operations, the blacklist rules and hour-wrapping trend output."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from compare import rows_of_spark
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickflow.functions.ads import is_valid_message
from clickflow.operators import slices as S
from clickflow.operators.aggregates import count_map, integer_mean, share_remark
from clickflow.operators.relational import cogroup, subtract_rows
from clickflow.operators.sequence import next_in_sequence
from clickflow.plans import ads, clickstream, products
from clickflow.plans.ingest import split_action_lines
from clickflow.sources.tables import USER_ACTIONS
from clickflow.streaming.jobs import blacklist_batch, blacklist_result, blacklist_table

NULL = "null"


def action(session="s1", page=1, time="2024-03-04 10:00:00", click=-1, product=-1, orders=NULL,
           pays=NULL, user=1, city=1, keyword=NULL, order_products=NULL):
    return ("2024-03-04", user, session, page, time, keyword, click, product, orders, order_products,
            pays, NULL, city)


def test_first_match_and_independent_counting(spark):
    rows = [action(click=1, orders="2,2"), action(click=3), action(orders=" 4, 4,,"), action(pays="5")]
    df = spark.createDataFrame(rows, USER_ACTIONS)
    first = {r.category_id: (r.clicks, r.orders, r.pays) for r in clickstream.hot_categories(df).collect()}
    assert first == {1: (1, 0, 0), 3: (1, 0, 0), 4: (0, 2, 0), 5: (0, 0, 1)}
    ind = {r.category_id: (r.clicks, r.orders, r.pays)
           for r in clickstream.hot_categories(df, independent=True).collect()}
    assert ind[2] == (0, 2, 0) and ind[1] == (1, 0, 0)


def test_hot_categories_ranking_and_positions(spark):
    rows = [action(click=c) for c in [7, 7, 8, 8, 9]] + [action(orders="8")]
    out = clickstream.hot_categories(spark.createDataFrame(rows, USER_ACTIONS), n=2).collect()
    assert [(r.category_id, r.position) for r in sorted(out, key=lambda r: r.position)] == [(8, 1), (7, 2)]


def test_page_conversion_pairs_before_filtering(spark):
    rows = ([action("a", p, f"2024-03-04 10:00:0{i}") for i, p in enumerate([1, 9, 2])]
            + [action("b", p, f"2024-03-04 10:00:0{i}") for i, p in enumerate([1, 2])]
            + [action("c", 1)])
    out = clickstream.page_conversion(spark.createDataFrame(rows, USER_ACTIONS)).collect()
    assert [(r.from_page, r.to_page, r.hops, r.visits) for r in out] == [(1, 2, 1, 3)]


def test_next_in_sequence_equals_a_plain_window(spark):
    rng = random.Random(5)
    rows = []
    for s in range(6):
        for _ in range(rng.randint(1, 40)):
            minute, sec = rng.randint(0, 4), rng.choice([0, 0, 30, 59])
            rows.append((f"s{s}", f"2024-03-04 10:0{minute}:{sec:02d}", rng.randint(1, 5)))
    df = spark.createDataFrame(rows, "session_id string, action_time string, page_id long")
    got = next_in_sequence(df, "session_id", ["action_time", "page_id"], "page_id",
                           F.substring("action_time", 1, 16), out="nxt")
    w = Window.partitionBy("session_id").orderBy("action_time", "page_id")
    want = df.withColumn("nxt", F.lead("page_id").over(w))
    def key(r):
        return (r.session_id, r.action_time, r.page_id, r.nxt or -1)
    assert sorted(got.collect(), key=key) == sorted(want.select(*got.columns).collect(), key=key)


def test_area_ranks_keep_ties_and_remark_format(spark):
    cities = spark.createDataFrame([(1, "A", "north"), (2, "B", "north"), (3, "C", "north")],
                                   "city_id long, city_name string, area string")
    prods = spark.createDataFrame([(i, f"p{i}", None) for i in range(1, 6)],
                                  "product_id long, product_name string, extend_info string")
    counts = {1: 5, 2: 4, 3: 3, 4: 3, 5: 1}
    rows = [action(click=1, product=p, city=1) for p, n in counts.items() for _ in range(n)]
    acts = spark.createDataFrame(rows, USER_ACTIONS)
    out = products.area_top_products(acts, prods, cities).collect()
    assert sorted((r.product_name, r.rank) for r in out) == [("p1", 1), ("p2", 2), ("p3", 3), ("p4", 3)]
    # Remark: A 3, B 2, C 1 -> 'A 50%,B 33%,其他 17'; two cities A 2, B 1 -> 'A 66%,B 33%'
    c = spark.createDataFrame([("g", "A", 3), ("g", "B", 2), ("g", "C", 1), ("h", "A", 2), ("h", "B", 1)],
                              "g string, city string, n long")
    rm = {r.g: r.remark for r in share_remark(c, ["g"], "city", "n").collect()}
    assert rm == {"g": "A 50%,B 33%,其他 17", "h": "A 66%,B 33%"}


def test_top_ads_cut_ties(spark):
    # Made-up ad messages.
    rows = [(f"{1709510400000 + i} north c {i} {ad}",) for ad, n in [(1, 5), (2, 4), (3, 3), (4, 3)]
            for i in range(n)]
    msgs = spark.createDataFrame([(v, "t", 0, k, dt.datetime(2024, 3, 4)) for k, (v,) in enumerate(rows)],
                                 "value string, topic string, topic_partition int, msg_offset long, "
                                 "arrival_time timestamp")
    out = ads.top_ads_per_province(ads.valid_clicks(msgs)).collect()
    assert sorted((r.ad_id, r.position) for r in out) == [(1, 1), (2, 2), (3, 3)]


def test_message_validation(spark):
    # Made-up messages, several deliberately malformed.
    values = ["1709510400000 a b 7 9", "1709510400000 a b 7", "1709510400000  a b 7 9",
              "1709510400000 a b 7 ad9", "", None, "1709510400000 a b 7 9\n", "1709510400000  b 7 9"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    flags = [r[0] for r in df.select(is_valid_message("value")).collect()]
    assert flags == [True, False, False, False, False, False, False, True]


def test_subtract_keeps_left_duplicates(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (3,), (3,)], "k long")
    right = spark.createDataFrame([(3,)], "k long")
    assert sorted(r.k for r in subtract_rows(left, right, ["k"]).collect()) == [1, 1, 2]


def test_cogroup_gives_empty_lists(spark):
    a = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    b = spark.createDataFrame([("a", 4), ("b", 5), ("c", 6), ("c", 7)], "k string, v long")
    out = {r.k: (r.x, r.y) for r in cogroup([a, b], "k", ["v", "v"], ["x", "y"]).collect()}
    assert out["c"] == ([], [6, 7]) and out["a"] == ([1], [4])


def test_integer_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-3,), (-4,), (None,)], "v long")
    assert df.agg(integer_mean("v")).first()[0] == -3
    empty = spark.createDataFrame([(None,)], "v long")
    assert empty.agg(integer_mean("v")).first()[0] is None


def test_contiguous_slices(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 6)], "v long")
    tagged = S.with_slice(df, ["v"], 3)
    got = sorted((r.slice, r.v) for r in tagged.collect())
    assert got == [(0, 1), (1, 2), (1, 3), (2, 4), (2, 5)]
    twelve = S.with_slice(spark.createDataFrame([(i,) for i in range(1, 13)], "v long"), ["v"], 3)
    assert sorted(r[1] for r in S.slice_max(twelve, "v").collect()) == [4, 8, 12]
    four = spark.createDataFrame([(i,) for i in range(1, 5)], "v long")
    assert S.fold_all(four, "v", 10, 2).first()[0] == 40


def test_keyed_slice_aggregates(spark):
    # Two slices of three rows: [(a,1),(a,2),(b,3)] [(b,4),(b,5),(a,6)]
    rows = [(0, "a", 1), (1, "a", 2), (2, "b", 3), (3, "b", 4), (4, "b", 5), (5, "a", 6)]
    df = S.with_slice(spark.createDataFrame(rows, "pos0 long, k string, v long"), ["pos0"], 2)
    agg = {r.k: r.result for r in S.aggregate_by_key_slices(df, "k", "v", 5).collect()}
    assert agg == {"a": 11, "b": 10}
    fold = {r.k: r.result for r in S.fold_by_key_slices(df, "k", "v", 0).collect()}
    assert fold == {"a": 9, "b": 12}


def test_zip_refuses_unequal_sizes(spark):
    a = spark.createDataFrame([(1,), (2,)], "x long")
    b = spark.createDataFrame([(1,)], "y long")
    with pytest.raises(ValueError):
        products.zip_by_position(a, b, ["x"], ["y"], ["x"], ["y"])


def test_count_map_of_nothing(spark):
    df = spark.createDataFrame([], "k string")
    row = count_map(df, "k").first()
    assert row.counts == {} and row.total == 0


def test_trend_json_orders_across_the_hour(spark):
    t0 = int(dt.datetime(2024, 3, 4, 10, 59, 50, tzinfo=dt.timezone.utc).timestamp() * 1000)
    clicks = spark.createDataFrame([(dt.datetime.fromtimestamp((t0 + d) / 1000, dt.timezone.utc),)
                                    for d in (0, 1, 10_000)], "event_time timestamp")
    out = ads.trend_json(ads.click_trend(clicks)).collect()
    both = [r.payload for r in out if r.window_end_ms == t0 + 20_000]
    assert both == ['[{"xtime":"59:50","yval":"2"},{"xtime":"00:00","yval":"1"}]']


def test_ingest_sets_bad_lines_aside(spark):
    # Made-up action lines; the last three are deliberately broken.
    good = "2024-03-04_5_s_3_2024-03-04 10:00:00_null_-1_-1_1, 2,_null_null_null_7_"
    short = "2024-03-04_5_s_3_2024-03-04 10:00:00_null_-1_-1_null_null_null_7"
    bad_time = "2024-03-04_5_s_3_2024-02-30 10:00:00_null_-1_-1_null_null_null_null_7"
    lines = spark.createDataFrame([(f"  {good}\r",), (short,), (bad_time,), ("",)], "value string")
    typed, bad = split_action_lines(lines)
    rows = typed.collect()
    assert len(rows) == 1 and rows[0].order_category_ids == [1, 2] and rows[0].click_category_id is None
    assert rows[0].search_keyword is None and rows[0].pay_category_ids is None
    assert bad.count() == 3


# ---------------------------------------------------------------- blacklist rules

def _clicks(spark, user, ad, n, day="2024-03-04"):
    return spark.createDataFrame([(day, user, ad)] * n, "dt string, user_id long, ad_id long")


@pytest.mark.parametrize("batches,banned,stored", [
    ([30], True, None),            # burst ban, count not stored
    ([29, 2, 5], True, 31),        # gradual ban in the second batch
    ([10, 30], True, 10),          # burst after history
    ([29], False, 29),
])
def test_blacklist_rules(spark, tmp_path, batches, banned, stored):
    table = blacklist_table(spark, str(tmp_path / "users"))
    external = spark.createDataFrame([], "user_id long")
    for b, n in enumerate(batches):
        blacklist_batch(table, _clicks(spark, 1, 1, n), external, b)
    bans, counts = blacklist_result(table, external)
    assert (bans.count() == 1) == banned
    got = [r.clicks for r in counts.collect()]
    assert got == ([] if stored is None else [stored])


def test_blacklist_counts_days_and_ads_apart_and_ignores_repeats(spark, tmp_path):
    table = blacklist_table(spark, str(tmp_path / "users"))
    external = spark.createDataFrame([], "user_id long")
    day2 = _clicks(spark, 1, 1, 29, "2024-03-05")
    blacklist_batch(table, _clicks(spark, 1, 1, 29).unionByName(_clicks(spark, 1, 2, 29)), external, 0)
    blacklist_batch(table, day2, external, 1)
    blacklist_batch(table, day2, external, 1)  # the same batch again
    bans, counts = blacklist_result(table, external)
    assert bans.count() == 0 and sorted(r.clicks for r in counts.collect()) == [29, 29, 29]


def test_blacklist_stream_state_equals_one_pass_form(spark, tmp_path):
    rng = random.Random(3)
    rows = [(b, "2024-03-04", rng.randint(1, 4), rng.randint(1, 2)) for b in range(5) for _ in range(40)]
    clicks = spark.createDataFrame(rows, "batch long, dt string, user_id long, ad_id long")
    external = spark.createDataFrame([(4,)], "user_id long")
    table = blacklist_table(spark, str(tmp_path / "users"))
    for b in range(5):
        blacklist_batch(table, clicks.where(F.col("batch") == b), external, b, threshold=8)
    _, counts = blacklist_result(table, external)
    want, _ = ads.user_daily_counts_by_batches(clicks, external, threshold=8)
    assert sorted(counts.collect()) == sorted(want.select(*counts.columns).collect())


def test_hot_category_plan_stays_in_the_jvm(spark, small_dir):
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        clickstream.run_hot_categories(spark, small_dir).explain()
    plan = buf.getvalue()
    assert "Python" not in plan and "TakeOrderedAndProject" in plan


def test_stream_watermark_totals_equal_one_pass_form(spark, tmp_path, monkeypatch):
    from clickflow.streaming.jobs import late_daily_totals_result, late_totals_batch
    base = dt.datetime(2024, 3, 4, 23, 50, tzinfo=dt.timezone.utc)
    # (batch, minutes after base) -- batch 2 carries messages 20 and 5 minutes late.
    rows = [(0, 0), (0, 5), (1, 30), (1, 31), (2, 10), (2, 28), (2, 35), (3, 2)]
    clicks = spark.createDataFrame(
        [(b, base + dt.timedelta(minutes=m), 7) for b, m in rows],
        "batch long, event_time timestamp, ad_id long").withColumn("dt", F.date_format("event_time", "yyyy-MM-dd"))
    for b in (0, 1, 2, 2, 3):   # one batch comes twice
        late_totals_batch(clicks.where(F.col("batch") == b), str(tmp_path / "late"), b)
    got = sorted(late_daily_totals_result(spark, str(tmp_path / "late")).collect())
    for group in (ads.BATCH_GROUP, 2):   # running maxima within and over groups of batches
        monkeypatch.setattr(ads, "BATCH_GROUP", group)
        want = ads.late_daily_totals(clicks).select("dt", "ad_id", "clicks", "late_dropped")
        assert got == sorted(want.collect())
    assert sum(r.late_dropped for r in got) == 2


def test_batch_blacklist_equals_reference_sql(spark, data_root):
    from compare import assert_same, duck
    from clickflow.sources.tables import read_table
    data_dir = f"{data_root}/odd"
    clicks = ads.valid_clicks(read_table(spark, data_dir, "ad_messages"))
    bans = ads.final_blacklist(clicks, read_table(spark, data_dir, "banned_users"))
    assert_same(bans, duck(data_dir), ads.AD_BLACKLIST_SQL)
    geo = ads.ingest_ad_messages(read_table(spark, data_dir, "ad_messages"))
    assert_same(geo, duck(data_dir), ads.INGEST_AD_MESSAGES_SQL)


def test_click_through_finds_the_next_order_across_hours(spark):
    t = dt.datetime(2024, 3, 4, 10, 0, tzinfo=dt.timezone.utc)
    # Made-up clicks of users 1..4 on ad 9 and their orders.
    clicks = spark.createDataFrame([(9, u, t) for u in (1, 2, 3, 4)] + [(9, 1, t + dt.timedelta(hours=30))],
                                   "ad_id long, user_id long, event_time timestamp")
    orders = [action(user=1, time="2024-03-04 10:00:00", orders="5"),      # same instant: counts
              action(user=2, time="2024-03-05 09:59:59", orders="5"),      # next day, within 24 h
              action(user=3, time="2024-03-05 10:00:00", orders="5"),      # exactly 24 h: too late
              action(user=4, time="2024-03-04 09:59:59", orders="5")]      # before the click
    out = ads.ad_click_through(clicks, spark.createDataFrame(orders, USER_ACTIONS)).first()
    assert (out.clicks, out.converted) == (5, 2)


def test_saving_tables_keeps_earlier_files_and_managed_tables(spark, tmp_path):
    from clickflow.sources import catalog
    current = spark.catalog.currentDatabase()
    db = f"kept_{tmp_path.name[-1]}_{random.randrange(10**9)}"
    catalog.use_database(spark, db, str(tmp_path / "db"))
    try:
        for n in (1, 2):
            catalog.save_tables(spark, db, {"t": spark.range(n)}, str(tmp_path / str(n)))
            assert spark.table(f"{db}.t").count() == n
        assert spark.read.parquet(str(tmp_path / "1" / "t")).count() == 1
        spark.range(3).write.saveAsTable(f"{db}.own")
        with pytest.raises(ValueError):
            catalog.save_tables(spark, db, {"own": spark.range(1)}, str(tmp_path / "3"))
        catalog.create_table(spark, db, "own", spark.range(1).schema)
        assert spark.table(f"{db}.own").count() == 3
    finally:
        spark.catalog.setCurrentDatabase(current)
