"""Single odd values that must not fail a job, and samples that repeat."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickflow.functions.ads import is_valid_message, message_fields
from clickflow.plans import clickstream, layout, weblog


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_epoch_beyond_the_timestamp_range_is_invalid(spark):
    rows = lines(spark, ["99999999999999999 a b 1 2", "9" * 30 + " a b 1 2", "1709510400000 a b 1 2",
                         "253402300799999 a b 1 2", "253402300800000 a b 1 2"])
    got = rows.select(is_valid_message().alias("ok"), message_fields()[0]).collect()
    assert [r.ok for r in got] == [False, False, True, True, False] and got[0].event_time is None


def test_ids_of_more_than_64_bits_are_invalid(spark):
    ids = ["9223372036854775807", "9223372036854775808", "0" * 30 + "7", "-1", ""]
    got = lines(spark, [f"1709510400000 a b {i} 2" for i in ids]).select(is_valid_message().alias("ok")).collect()
    assert [r.ok for r in got] == [True, False, True, False, False]


def test_log_times_are_strict_and_reach_all_years(spark):
    times = ["01/01/0001:00:00:00", "29/02/1600:23:59:59", "31/12/9999:23:59:59", "4/3/2024:0:0:0", "29/02/2023:00:00:00",
             "01/13/2024:00:00:00", "01/01/0000:00:00:00", "01/01/2024:24:00:00", "01/01/2024:00:00:00x", ""]
    rows = lines(spark, [f"a - - {t} z GET /u x 200 1" for t in times])
    got = weblog.parse_access_batches(rows).select(F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("ts")).collect()
    assert [r.ts for r in got] == ["0001-01-01 00:00:00", "1600-02-29 23:59:59", "9999-12-31 23:59:59"] + [None] * 7


def test_ids_of_any_length_sort_by_value(spark):
    ids = ["9", "10", "007", "7", "1" + "0" * 60, "9" * 45]
    rows = lines(spark, [f"a - - d z GET /product/{i} x 200 1" for i in ids])
    got = weblog.sort_product_ids_numeric(rows).orderBy("position").collect()
    assert [r.product_id for r in got] == ["1" + "0" * 60, "9" * 45, "10", "9", "007", "7"]


def test_status_and_bytes_are_exact_or_null(spark):
    rows = lines(spark, [f"a - - 04/03/2024:00:00:00 z GET /u x {s} {b}" for s, b in
                         [("200", "9007199254740993"), ("99999999999", "-"), ("-", "9" * 19), ("404", "9" * 40)]])
    got = weblog.parse_access_batches(rows).collect()
    assert [(r.status, r.bytes) for r in got] == [(200, 9007199254740993), (None, None), (None, None), (404, None)]


def test_a_repeated_hop_gives_one_row(spark, small_dir):
    actions = clickstream._actions(spark, small_dir)
    got = [(r.from_page, r.to_page) for r in clickstream.page_conversion(actions, [1, 2, 1, 2]).collect()]
    assert sorted(got) == [(1, 2), (2, 1)]


def test_samples_do_not_depend_on_file_splits(spark, mid_dir):
    drawn = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        drawn.append([sorted(map(str, run(spark, mid_dir).collect())) for run in
                      (layout.run_sample_actions, layout.run_sample_actions_replacement)])
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert drawn[0] == drawn[1]
    total = clickstream._actions(spark, mid_dir).count()
    assert abs(len(drawn[0][0]) / total - 0.1) < 0.01 and abs(len(drawn[0][1]) / total - 2) < 0.05
