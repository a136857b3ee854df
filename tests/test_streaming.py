"""Streaming jobs on small replayed files: copies, late files, crashes and restarts neither lose
nor repeat results."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import types as T

from clickflow.plans import ads
from clickflow.session import setting
from clickflow.sources import kvstore
from clickflow.sources.tables import AD_MESSAGES
from clickflow.streaming import batches, jobs, report
from clickflow.streaming.sources import replay_files

T0 = dt.datetime(2024, 3, 4, 10, 0, tzinfo=dt.timezone.utc)
MS = int(T0.timestamp() * 1000)


def _messages(spark, rows):
    # Made-up ad messages: (value, offset, seconds after T0).
    return spark.createDataFrame(
        [(v, "ad_clicks", 0, off, T0 + dt.timedelta(seconds=s)) for v, off, s in rows], AD_MESSAGES)


@pytest.fixture
def topic(spark, tmp_path):
    """A folder of message files that grows; each call adds one file and gives the parsed stream."""
    def add(*files):
        for rows in files:
            _messages(spark, rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
        return ads.parse_clicks(replay_files(spark, str(tmp_path / "topic"), AD_MESSAGES))
    return add


def _click(offset, seconds=0, user=5, ad=9, late=0):
    """A click made at T0 + seconds that arrives ``late`` seconds afterwards."""
    return f"{MS + 1000 * seconds} north c1 {user} {ad}", offset, seconds + late


def _end(query):
    """Wait for the end; True if the query failed."""
    try:
        query.awaitTermination()
        return False
    except StreamingQueryException:
        return True


def _fail_after(monkeypatch, module, name):
    """Let the process die right after ``module.name`` has done its work."""
    whole = getattr(module, name)

    def dying(*args):
        whole(*args)
        raise RuntimeError("made to fail")
    monkeypatch.setattr(module, name, dying)


def test_ingest_keeps_each_message_once_and_reports_each_batch(spark, tmp_path):
    src, out, bad = (str(tmp_path / n) for n in ("src", "out", "bad"))
    listener = report.BatchReport("small ingest", str(tmp_path / "reports"))
    spark.streams.addListener(listener)
    files = [[_click(10), ("garbage", 11, 1), _click(12), _click(12)],
             [_click(12), _click(13, 5), (None, 14, 6)],
             [_click(1, 1), _click(2, 2)]]   # an older part of the topic comes last
    for rows in files:
        _messages(spark, rows).coalesce(1).write.mode("append").parquet(src)
        jobs.ingest(replay_files(spark, src, AD_MESSAGES), out, bad, "small ingest").awaitTermination()
        assert listener.ended.wait(30)
    spark.streams.removeListener(listener)
    assert sorted(r.msg_offset for r in spark.read.parquet(out).collect()) == [1, 2, 10, 12, 13]
    assert sorted(r.msg_offset for r in spark.read.parquet(bad).collect()) == [11, 14]
    rows = report.batch_reports(spark, str(tmp_path / "reports")).orderBy("batch_id").collect()
    assert [(r.received, r.valid, r.invalid, r.repeated) for r in rows] == [(4, 2, 1, 1), (3, 1, 1, 1), (2, 2, 0, 0)]
    assert rows[0]["first"].replace(tzinfo=None) == dt.datetime(2024, 3, 4, 10)


def test_running_count_survives_restart(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for lines in (["a", "b", "a"], ["a", "c"]):
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("append").parquet(src)
        stream = replay_files(spark, src, T.StructType.fromDDL("value string"))
        jobs.running_count(stream, "value", out).awaitTermination()
    got = batches.latest(spark, out, "value string, n long", ["value"])
    assert {r.value: r.n for r in got.collect()} == {"a": 3, "b": 1, "c": 1}


def test_small_batches_keep_their_state_in_few_parts(spark, tmp_path):
    src, out = str(tmp_path / "src"), tmp_path / "out"
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    for lines in (["a", "b", "a"], ["a", "c"]):
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("append").parquet(src)
        with batches.few_tasks(spark, 1):
            query = jobs.running_count(replay_files(spark, src, T.StructType.fromDDL("value string")), "value", str(out))
        query.awaitTermination()
    assert [p.name for p in (out / "_checkpoint/state/0").iterdir() if p.name.isdigit()] == ["0"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
    got = batches.latest(spark, str(out), "value string, n long", ["value"])
    assert {r.value: r.n for r in got.collect()} == {"a": 3, "b": 1, "c": 1}


def test_late_and_repeated_clicks_correct_stored_windows(spark, tmp_path, topic):
    clicks = [_click(i, i) for i in range(6)]
    for name, window, batch_form in (("tumbling", ads.TUMBLING, ads.tumbling_counts),
                                     ("sliding", ads.SLIDING, ads.sliding_counts)):
        out = str(tmp_path / name)
        files = [] if name == "sliding" else [clicks[3:] + clicks[3:4], clicks[:4]]
        jobs.window_totals(topic(*files), *window, out).awaitTermination()
        want = batch_form(ads.parse_clicks(_messages(spark, clicks)))
        assert sorted(jobs.window_totals_result(spark, out).collect()) == sorted(want.collect())


def test_a_crash_between_results_and_commit_loses_and_repeats_nothing(spark, tmp_path, topic, monkeypatch):
    geo, totals, banned = (str(tmp_path / n) for n in ("geo", "totals", "banned"))
    external = spark.createDataFrame([], "user_id long")
    table = jobs.blacklist_table(spark, f"{banned}/users")

    def run(stream):
        return [jobs.geo_daily_totals(stream, geo), jobs.ad_totals(stream, totals),
                jobs.blacklist(stream, lambda: external, banned, threshold=4)]
    with monkeypatch.context() as patch:
        _fail_after(patch, jobs.PartTable, "update")
        _fail_after(patch, batches, "write")
        assert all([_end(q) for q in run(topic([_click(i, i) for i in range(3)]))])
    assert not any([_end(q) for q in run(topic([_click(3, 9), _click(2, 2)]))])
    assert [r.clicks for r in jobs.geo_table(spark, geo).read().collect()] == [4]
    assert [r.clicks for r in batches.latest(spark, totals, jobs.AD_TOTALS, ["ad_id"]).collect()] == [4]
    bans, counts = jobs.blacklist_result(table, external)
    assert [r.user_id for r in bans.collect()] == [5] and [r.clicks for r in counts.collect()] == [4]


def test_live_trend_equals_the_batch_trend(spark, tmp_path, topic):
    rows = [_click(i, 7 * i - 10) for i in range(20)]
    jobs.live_trend(topic(rows[::2], rows[1::2]), str(tmp_path / "trend")).awaitTermination()
    want = ads.trend_json(ads.click_trend(ads.parse_clicks(_messages(spark, rows))))
    assert sorted(jobs.live_trend_result(spark, str(tmp_path / "trend")).collect()) == sorted(want.collect())


def test_blacklist_slices_do_not_depend_on_micro_batches(spark, tmp_path, topic):
    # User 5 reaches the threshold over several slices, user 6 does not.
    rows = [(_click(i, user=5 + (i % 4 == 0))[0], i, i) for i in range(24)]
    external = spark.createDataFrame([], "user_id long")
    want, _ = ads.user_daily_counts_by_batches(
        ads.with_arrival_batch(ads.parse_clicks(_messages(spark, rows))), external, threshold=8)
    out = str(tmp_path / "out")
    jobs.blacklist(topic(rows[:9], rows[9:]), lambda: external, out, threshold=8, slice_seconds=3).awaitTermination()
    bans, counts = jobs.blacklist_result(jobs.blacklist_table(spark, f"{out}/users"), external)
    assert [r.user_id for r in bans.collect()] == [5]
    assert sorted(counts.collect()) == sorted(want.select(*counts.columns).collect())


def test_store_and_side_table_follow_the_stream(spark, tmp_path, topic):
    store, out = str(tmp_path / "store"), str(tmp_path / "unbanned")
    banned = [6]
    side = lambda: spark.createDataFrame([(u,) for u in banned], "user_id long")
    for n, rows in enumerate(([_click(0), _click(1, user=6)], [_click(1, user=6), _click(2, ad=8), _click(3, user=7)])):
        stream = topic(rows)
        jobs.totals_to_store(stream, store, str(tmp_path / "counts")).awaitTermination()
        jobs.filter_side_table(stream, side, "user_id", out, ["msg_offset"]).awaitTermination()
        banned.append(7)   # the next batch reads the longer list
    got = kvstore.latest(spark, store, "dt string, ad_id long, clicks long", ["dt", "ad_id"])
    assert sorted(map(tuple, got.collect())) == [("2024-03-04", 8, 1), ("2024-03-04", 9, 3)]
    assert sorted(r.msg_offset for r in spark.read.parquet(out).collect()) == [0, 2]


def test_dashboard_shows_the_newest_refresh(spark, tmp_path, topic):
    out, board = str(tmp_path / "out"), tmp_path / "board.json"
    # One click is an hour old when it arrives, and the last one comes a minute after the others.
    clicks = topic([(_click(0)[0], 0, 1), (_click(1, -3600)[0], 1, 12)],
                   [(_click(2)[0], 2, 15), (_click(2)[0], 2, 15), (_click(3)[0], 3, 61)])
    jobs.live_dashboard(clicks, str(board), out).awaitTermination()
    feed = {int(r.refresh_time.timestamp()) - MS // 1000: (r.clicks, r.payload)
            for r in jobs.live_dashboard_result(spark, out).collect()}
    assert sorted(feed) == list(range(10, 130, 10))
    assert feed[20] == (3, '[{"xtime":"00:00","yval":"1"},{"xtime":"00:00","yval":"2"}]')
    assert feed[10][0] == 1 and feed[70][0] == 3 and feed[120][0] == 1
    assert json.loads(board.read_text()) == json.loads(feed[120][1])
    jobs.live_dashboard(topic([(_click(4)[0], 4, 2)]), str(board), out).awaitTermination()   # a late arrival
    assert json.loads(board.read_text()) == json.loads(feed[120][1])


def test_stream_join_finds_pairs_however_late(spark, tmp_path, topic):
    src, out = str(tmp_path / "actions"), str(tmp_path / "out")
    schema = T.StructType.fromDDL("user_id long, session_id string, page_id long, action_time string")

    def run(clicks, actions):
        spark.createDataFrame(actions, schema).coalesce(1).write.mode("append").parquet(src)
        jobs.join_ads_actions(topic(clicks), replay_files(spark, src, schema), out).awaitTermination()
        return sorted((r.ad_id, r.session_id) for r in spark.read.parquet(out).collect())

    # Made-up rows: each side brings one partner of the other side's earlier rows.
    assert run([_click(0, 0, ad=1), _click(1, 5, ad=2)],
               [(5, "a", 1, "2024-03-04 10:00:04"), (5, "b", 1, "bad")]) == [(1, "a")]
    assert run([_click(2, 1, ad=3, late=90_000), _click(0, 0, ad=1)],
               [(5, "c", 1, "2024-03-04 10:00:06")] * 2) == [(1, "a"), (2, "c"), (2, "c"), (3, "a")]


def test_few_parts_of_state_lie_on_disk(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    with setting(spark, key, in_memory):
        with batches.few_tasks(spark):
            assert "RocksDB" in spark.conf.get(key)
        assert spark.conf.get(key) == in_memory
