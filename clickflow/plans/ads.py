"""Ad-click jobs over the message topic's records.

Messages are identified by (topic, topic_partition, msg_offset); a redelivered
message repeats its whole row and counts once.  Values are parsed by
:mod:`clickflow.functions.ads`; invalid values are set aside, never counted.

The functions taking ``clicks`` work on static and streaming DataFrames alike.
Where a streaming job's stored state depends on micro-batch boundaries (the
blacklist's counts, the watermark's drops), this module also gives the same state
computed in one pass for given batch boundaries, for back-fills and audits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions import actions as A
from clickflow.functions import ads as AD
from clickflow.operators.topk import top_k, top_k_per_group
from clickflow.operators.upsert import PartTable, add_keys, added
from clickflow.plans import duck as D
from clickflow.session import work_dir
from clickflow.sources.tables import read_table
from clickflow.streaming.batches import read

MESSAGE_KEY = ["topic", "topic_partition", "msg_offset"]
BAN_THRESHOLD = 30
TREND_BUCKET_MS = 10_000
TREND_WINDOW_MS = 60_000
LATE_MS = 10 * 60 * 1000
BATCH_GROUP = 1 << 15   # batches whose running maximum one task takes; about a day of 3-second batches


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, topic_partition, msg_offset); copies are partially merged per task."""
    return messages.dropDuplicates(MESSAGE_KEY)


def parse_clicks(messages: DataFrame) -> DataFrame:
    """Valid messages as typed click rows, with ``dt`` (UTC day) and identifiers."""
    valid = messages.where(AD.is_valid_message("value"))
    return valid.select("topic", "topic_partition", "msg_offset", "arrival_time",
                        *AD.message_fields("value")).withColumn("dt", AD.utc_day("event_time"))


def quarantine(messages: DataFrame) -> DataFrame:
    """Invalid messages, NULL values included, with their identifiers."""
    return messages.where(~AD.is_valid_message("value")).select(*MESSAGE_KEY, "value", "arrival_time")


def valid_clicks(messages: DataFrame) -> DataFrame:
    """Distinct valid messages as click rows.

    Copies of a message repeat its whole row, so the parsed rows are made distinct: that
    hashes where keeping one raw value per key would sort, and moves less data.
    """
    return parse_clicks(messages).distinct()


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_clicks(read_table(spark, data_dir, "ad_messages"))


CLICK_COLUMNS = ["topic_partition", "msg_offset", "event_time", "area", "city", "user_id", "ad_id",
                 "arrival_time"]


def ingest_ad_messages(messages: DataFrame) -> DataFrame:
    """Typed click rows of a table of messages, one per distinct valid message."""
    return valid_clicks(messages).select(*CLICK_COLUMNS)


INGEST_AD_MESSAGES_SQL = f"""
SELECT topic_partition, msg_offset, event_time, area, city, user_id, ad_id, arrival_time
FROM ({D.VALID_CLICKS})"""


def run_dedupe_ad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_messages(read_table(spark, data_dir, "ad_messages"))


DEDUPE_AD_MESSAGES_SQL = "SELECT DISTINCT * FROM ad_messages"


def take_first_messages(messages: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` messages in arrival order (redelivered copies are separate rows)."""
    order = [F.col("arrival_time").asc(), F.col("topic_partition").asc(), F.col("msg_offset").asc()]
    out = top_k(messages.select("value", "topic_partition", "msg_offset", "arrival_time"), n, order)
    return out.withColumn("position", F.col("position").cast("int"))


def run_take_first_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return take_first_messages(read_table(spark, data_dir, "ad_messages"))


TAKE_FIRST_MESSAGES_SQL = """
SELECT value, topic_partition, msg_offset, arrival_time,
       CAST(row_number() OVER (ORDER BY arrival_time, topic_partition, msg_offset) AS INTEGER) AS position
FROM ad_messages QUALIFY position <= 10"""


# ---------------------------------------------------------------- rankings and totals

def top_ads_per_province(clicks: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most clicked ads per province (area), ties cut by ad id."""
    counts = clicks.groupBy(F.col("area").alias("province"), "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    top = top_k_per_group(counts, ["province"], [F.col("clicks").desc(), F.col("ad_id").asc()], k)
    return top.select("province", "ad_id", "clicks", F.col("position").cast("int"))


def run_top_ads_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_ads_per_province(_clicks(spark, data_dir))


TOP_ADS_PER_PROVINCE_SQL = f"""
WITH c AS (SELECT area AS province, ad_id, count(*) AS clicks FROM ({D.VALID_CLICKS}) GROUP BY 1, 2)
SELECT province, ad_id, clicks,
       CAST(row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad_id) AS INTEGER) AS position
FROM c QUALIFY position <= 3"""


def geo_daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (dt, area, city, ad_id); late messages count toward their own day."""
    return clicks.groupBy("dt", "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def run_ad_geo_daily_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_daily_counts(_clicks(spark, data_dir))


AD_GEO_DAILY_COUNTS_SQL = f"""
SELECT strftime(event_time, '%Y-%m-%d') AS dt, area, city, ad_id, count(*) AS clicks
FROM ({D.VALID_CLICKS}) GROUP BY ALL"""


def daily_ad_counts(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("dt", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


DAILY_AD_COUNTS_SQL = f"""
SELECT strftime(event_time, '%Y-%m-%d') AS dt, ad_id, count(*) AS clicks
FROM ({D.VALID_CLICKS}) GROUP BY ALL"""


def ad_counts(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks"))


AD_COUNTS_SQL = f"SELECT ad_id, count(*) AS clicks FROM ({D.VALID_CLICKS}) GROUP BY ad_id"


# ---------------------------------------------------------------- trend

def bucket_counts(clicks: DataFrame, bucket_ms: int = TREND_BUCKET_MS) -> DataFrame:
    """Clicks per time bucket, all ads together; empty buckets give no row."""
    return (clicks.select((F.call_function("div", AD.event_ms("event_time"), F.lit(bucket_ms))
                           * F.lit(bucket_ms)).alias("bucket_ms"))
            .groupBy("bucket_ms").agg(F.count(F.lit(1)).alias("clicks")))


def trend_windows(buckets: DataFrame, bucket_ms: int = TREND_BUCKET_MS,
                  window_ms: int = TREND_WINDOW_MS, slide_ms: int = TREND_BUCKET_MS) -> DataFrame:
    """Copy each bucket's count to the ``window_ms / slide_ms`` windows that contain it.

    Windows are ``[end - window_ms, end)`` with ``end`` a multiple of ``slide_ms``.
    """
    first_end = F.call_function("div", F.col("bucket_ms") + F.lit(bucket_ms) + F.lit(slide_ms - 1),
                                F.lit(slide_ms)) * F.lit(slide_ms)
    last_end = F.call_function("div", F.col("bucket_ms") + F.lit(window_ms), F.lit(slide_ms)) * F.lit(slide_ms)
    ends = F.sequence(first_end, last_end, F.lit(slide_ms).cast("bigint"))
    return buckets.select(F.explode(ends).alias("window_end_ms"), "bucket_ms", "clicks")


def click_trend(clicks: DataFrame) -> DataFrame:
    """Clicks per bucket within each sliding window; raw rows are never multiplied."""
    return trend_windows(bucket_counts(clicks))


def run_ad_click_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_trend(_clicks(spark, data_dir))


AD_CLICK_TREND_SQL = f"""
WITH b AS (SELECT event_ms // 10000 * 10000 AS bucket_ms, count(*) AS clicks FROM ({D.VALID_CLICKS}) GROUP BY 1)
SELECT bucket_ms + 10000 * j AS window_end_ms, bucket_ms, clicks
FROM b, range(1, 7) t(j)"""


def buckets_json() -> Column:
    """Aggregate of (bucket_ms, clicks): a compact JSON array ordered by full bucket time.

    Sorting uses the full bucket time before formatting as ``mm:ss``, which wraps every hour.
    """
    entries = F.array_sort(F.collect_list(F.struct("bucket_ms", "clicks")))
    return F.to_json(F.transform(entries, lambda e: F.struct(
        F.date_format(F.timestamp_millis(e["bucket_ms"]), "mm:ss").alias("xtime"),
        e["clicks"].cast("string").alias("yval"))))


def trend_json(trend: DataFrame) -> DataFrame:
    """Each window's buckets as JSON; a window holds at most ``window / bucket`` of them."""
    return trend.groupBy("window_end_ms").agg(buckets_json().alias("payload"))


def running_trend(clicks: DataFrame) -> DataFrame:
    """The payload of each window as one aggregate over the clicks, for streams.

    A window has a fixed number of buckets, so it keeps one counter for each of them.
    """
    places = range(TREND_WINDOW_MS // TREND_BUCKET_MS, 0, -1)   # buckets before the window's end
    bucket = F.floor(AD.event_ms("event_time") / TREND_BUCKET_MS) * TREND_BUCKET_MS
    placed = (clicks.select(bucket.alias("bucket_ms"), F.explode(F.array(*map(F.lit, places))).alias("place"))
              .select((F.col("bucket_ms") + F.col("place") * TREND_BUCKET_MS).alias("window_end_ms"), "place"))
    counts = placed.groupBy("window_end_ms").agg(*(F.count_if(F.col("place") == p).alias(f"n{p}") for p in places))
    buckets = F.array(*(F.struct(
        F.date_format(F.timestamp_millis(F.col("window_end_ms") - p * TREND_BUCKET_MS), "mm:ss").alias("xtime"),
        F.col(f"n{p}").cast("string").alias("yval")) for p in places))
    return counts.select("window_end_ms", F.to_json(F.filter(buckets, lambda b: b["yval"] != "0")).alias("payload"))


def run_ad_trend_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_json(click_trend(_clicks(spark, data_dir)))


AD_TREND_JSON_SQL = f"""
WITH b AS (SELECT event_ms // 10000 * 10000 AS bucket_ms, count(*) AS clicks FROM ({D.VALID_CLICKS}) GROUP BY 1),
t AS (SELECT bucket_ms + 10000 * j AS window_end_ms, bucket_ms, clicks FROM b, range(1, 7) t(j))
SELECT window_end_ms,
       CAST(to_json(list({{'xtime': strftime(make_timestamp(bucket_ms * 1000), '%M:%S'),
                          'yval': CAST(clicks AS VARCHAR)}} ORDER BY bucket_ms)) AS VARCHAR) AS payload
FROM t GROUP BY window_end_ms"""


# ---------------------------------------------------------------- dashboard

REFRESH_MS = 10_000
COVERED_MS = 60_000


def refresh_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per refresh and time bucket in which they were made.

    The refreshes at multiples of ``REFRESH_MS`` that follow a click's arrival within a minute cover it.
    """
    def start(ms: Column, step: int) -> Column:
        return F.floor(ms / step) * step
    received = start(F.unix_millis("arrival_time"), REFRESH_MS)
    after = F.array(*(F.lit(ms) for ms in range(REFRESH_MS, COVERED_MS + 1, REFRESH_MS)))
    return (clicks.select(received.alias("received_ms"), F.explode(after).alias("after"),
                          start(AD.event_ms("event_time"), TREND_BUCKET_MS).alias("bucket_ms"))
            .groupBy((F.col("received_ms") + F.col("after")).alias("refresh_ms"), "bucket_ms")
            .agg(F.count(F.lit(1)).alias("clicks")))


def refreshes(counts: DataFrame) -> DataFrame:
    """Per refresh, its clicks and their JSON over the time they were made."""
    return counts.groupBy("refresh_ms").agg(F.sum("clicks").alias("clicks"), buckets_json().alias("payload"))


DASHBOARD_SQL = f"""
WITH r AS (SELECT epoch_ms(arrival_time) // 10000 * 10000 + 10000 * j AS refresh_ms,
                  event_ms // 10000 * 10000 AS bucket_ms, count(*) AS clicks
           FROM ({D.VALID_CLICKS}), range(1, 7) t(j) GROUP BY ALL)
SELECT timezone('UTC', make_timestamp(refresh_ms * 1000)) AS refresh_time, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(to_json(list({{'xtime': strftime(make_timestamp(bucket_ms * 1000), '%M:%S'),
                          'yval': CAST(clicks AS VARCHAR)}} ORDER BY bucket_ms)) AS VARCHAR) AS payload
FROM r GROUP BY refresh_ms"""


# ---------------------------------------------------------------- stream windows, batch form

TUMBLING = ("6 seconds", None)
SLIDING = ("9 seconds", "3 seconds")


def window_counts(clicks: DataFrame, length: str, slide: str | None = None) -> DataFrame:
    """Clicks per ad and event-time window; windows with no click give no row."""
    w = F.window("event_time", length, slide)
    return (clicks.groupBy(w.alias("w"), "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "ad_id", "clicks"))


def tumbling_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per ad in non-overlapping event-time windows."""
    return window_counts(clicks, *TUMBLING)


def sliding_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per ad in sliding event-time windows; windows with no click give no row."""
    return window_counts(clicks, *SLIDING)


def run_stream_tumbling_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tumbling_counts(_clicks(spark, data_dir))


def run_stream_sliding_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliding_counts(_clicks(spark, data_dir))


STREAM_TUMBLING_AD_COUNTS_SQL = f"""
SELECT timezone('UTC', make_timestamp(event_ms // 6000 * 6000 * 1000)) AS window_start,
       timezone('UTC', make_timestamp((event_ms // 6000 * 6000 + 6000) * 1000)) AS window_end,
       ad_id, count(*) AS clicks
FROM ({D.VALID_CLICKS}) GROUP BY ALL"""

STREAM_SLIDING_AD_COUNTS_SQL = f"""
WITH w AS (SELECT (event_ms // 3000 - j) * 3000 AS s, ad_id FROM ({D.VALID_CLICKS}), range(0, 3) t(j))
SELECT timezone('UTC', make_timestamp(s * 1000)) AS window_start,
       timezone('UTC', make_timestamp((s + 9000) * 1000)) AS window_end, ad_id, count(*) AS clicks
FROM w GROUP BY ALL"""


JOIN_WINDOW = "5 seconds"


def click_windows(clicks: DataFrame) -> DataFrame:
    return clicks.select("user_id", "ad_id", F.window("event_time", JOIN_WINDOW).start.alias("window_start"))


def action_windows(actions: DataFrame) -> DataFrame:
    """Actions with a valid time and the window that holds them."""
    timed = actions.select("user_id", "session_id", "page_id", A.action_utc().alias("t")).where("t IS NOT NULL")
    return timed.select("user_id", "session_id", "page_id", F.window("t", JOIN_WINDOW).start.alias("window_start"))


def same_window(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Pairs of the same user and window; even a very active user has many such keys."""
    return clicks.join(actions, ["user_id", "window_start"]).select(
        "window_start", "user_id", "ad_id", "session_id", "page_id")


def join_ads_actions(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Pairs of an ad click and an action of the same user in the same tumbling window."""
    return same_window(click_windows(clicks), action_windows(actions))


def run_stream_join_ads_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_ads_actions(_clicks(spark, data_dir), read_table(spark, data_dir, "user_actions"))


STREAM_JOIN_ADS_ACTIONS_SQL = f"""
WITH c AS (SELECT user_id, ad_id, event_ms // 5000 AS w FROM ({D.VALID_CLICKS})),
a AS (SELECT user_id, session_id, page_id,
             CAST(epoch_ms(strptime(action_time, '%Y-%m-%d %H:%M:%S')) // 5000 AS BIGINT) AS w
      FROM user_actions WHERE try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT timezone('UTC', make_timestamp(c.w * 5000 * 1000)) AS window_start, c.user_id, c.ad_id, a.session_id, a.page_id
FROM c JOIN a ON c.user_id = a.user_id AND c.w = a.w"""


# ---------------------------------------------------------------- bans

def banned_user_clicks_report(clicks: DataFrame, banned: DataFrame) -> DataFrame:
    """Per externally banned user and ad: clicks at or after the user's first ban."""
    first = banned.groupBy("user_id").agg(F.min("banned_at").alias("first_ban"))
    joined = clicks.select("user_id", "ad_id", "event_time").join(first, "user_id")
    return (joined.where(F.col("event_time") >= F.col("first_ban"))
            .groupBy("user_id", "ad_id", "first_ban").agg(F.count(F.lit(1)).alias("clicks")))


def run_banned_user_clicks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return banned_user_clicks_report(_clicks(spark, data_dir), read_table(spark, data_dir, "banned_users"))


BANNED_USER_CLICKS_REPORT_SQL = f"""
WITH f AS (SELECT user_id, min(banned_at) AS first_ban FROM banned_users GROUP BY 1)
SELECT c.user_id, c.ad_id, f.first_ban, count(*) AS clicks
FROM ({D.VALID_CLICKS}) c JOIN f ON c.user_id = f.user_id
WHERE c.event_time >= f.first_ban GROUP BY ALL"""


def with_arrival_batch(clicks: DataFrame, seconds: int = 3) -> DataFrame:
    """Micro-batch index of each row for batches of ``seconds`` of arrival time since the epoch."""
    return clicks.withColumn("batch", F.call_function("div", F.unix_millis("arrival_time"),
                                                      F.lit(seconds * 1000)))


def user_daily_counts_by_batches(clicks: DataFrame, banned: DataFrame,
                                 threshold: int = BAN_THRESHOLD,
                                 stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """What given batches of clicks add to the blacklist and its counts, in one pass.

    ``clicks`` carries a ``batch`` column.  Per (batch, dt, user, ad) let ``n`` be the
    batch count and ``cum`` its running sum over batches.  A user's ban batch is the
    first batch where any key reaches ``cum >= threshold``.  The stored count is the
    sum of ``n`` over batches with ``n < threshold`` not after the ban batch.  Returns
    (counts, stream-banned users with their ban batch).  Users of ``banned`` are
    ignored throughout.  The running sums start from the ``clicks`` of ``stored``, if given.
    """
    external = banned.select("user_id").distinct()
    accepted = clicks.join(external, "user_id", "left_anti")
    n = accepted.groupBy("batch", "dt", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("n"))
    w = (Window.partitionBy("dt", "user_id", "ad_id").orderBy("batch")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    n = n.withColumn("cum", F.sum("n").over(w))
    if stored is not None:
        n = (n.join(stored, ["dt", "user_id", "ad_id"], "left")
             .withColumn("cum", F.col("cum") + F.coalesce("clicks", F.lit(0))).drop("clicks"))
    bans = (n.where(F.col("cum") >= threshold).groupBy("user_id")
            .agg(F.min("batch").alias("banned_batch")))
    kept = (n.join(bans, "user_id", "left")
            .where((F.col("n") < threshold)
                   & (F.col("banned_batch").isNull() | (F.col("batch") <= F.col("banned_batch")))))
    counts = kept.groupBy("dt", "user_id", "ad_id").agg(F.sum("n").alias("clicks"))
    return counts, bans


def run_ad_user_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = with_arrival_batch(_clicks(spark, data_dir))
    counts, _ = user_daily_counts_by_batches(clicks, read_table(spark, data_dir, "banned_users"))
    return counts


AD_USER_DAILY_COUNTS_SQL = f"""
WITH c AS (
  SELECT epoch_ms(arrival_time) // 3000 AS batch, strftime(event_time, '%Y-%m-%d') AS dt, user_id, ad_id
  FROM ({D.VALID_CLICKS}) WHERE user_id NOT IN (SELECT user_id FROM banned_users)),
n AS (SELECT batch, dt, user_id, ad_id, count(*) AS n FROM c GROUP BY ALL),
s AS (SELECT *, sum(n) OVER (PARTITION BY dt, user_id, ad_id ORDER BY batch) AS cum FROM n),
b AS (SELECT user_id, min(batch) AS bb FROM s WHERE cum >= 30 GROUP BY 1)
SELECT dt, s.user_id, ad_id, CAST(sum(n) AS BIGINT) AS clicks
FROM s LEFT JOIN b USING (user_id)
WHERE n < 30 AND (b.bb IS NULL OR batch <= b.bb) GROUP BY ALL"""


def final_blacklist(clicks: DataFrame, banned: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """The blacklist after the whole stream, which does not depend on batch boundaries.

    A user not banned externally ends up banned exactly when some (dt, ad) of theirs
    reaches ``threshold`` valid clicks in total.
    """
    external = banned.select("user_id").distinct()
    counts = (clicks.join(external, "user_id", "left_anti")
              .groupBy("dt", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("n")))
    stream = counts.where(F.col("n") >= threshold).select("user_id").distinct()
    return (external.withColumn("source", F.lit("external"))
            .unionByName(stream.withColumn("source", F.lit("stream"))))


AD_BLACKLIST_SQL = f"""
WITH e AS (SELECT DISTINCT user_id FROM banned_users),
n AS (SELECT strftime(event_time, '%Y-%m-%d') AS dt, user_id, ad_id, count(*) AS n
      FROM ({D.VALID_CLICKS}) WHERE user_id NOT IN (SELECT user_id FROM e) GROUP BY ALL)
SELECT user_id, 'external' AS source FROM e
UNION ALL
SELECT DISTINCT user_id, 'stream' FROM n WHERE n >= 30"""


# ---------------------------------------------------------------- stored lists and totals

def run_add_banned_users(spark: SparkSession, data_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Add users with too many clicks on an ad in one day to the stored blacklist, each user once."""
    out = work_dir(spark, "banned-users")
    add_keys(read_table(spark, data_dir, "banned_users").select("user_id"), out, 0)
    counts = _clicks(spark, data_dir).groupBy("dt", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("n"))
    add_keys(counts.where(F.col("n") >= threshold).select("user_id"), out, 1)
    source = F.when(F.col("batch_id") == 0, "stored").otherwise("new").alias("source")
    return read(spark, out, "user_id long").select("user_id", source)


ADD_BANNED_USERS_SQL = f"""
WITH s AS (SELECT DISTINCT user_id FROM banned_users),
n AS (SELECT DISTINCT user_id FROM ({D.VALID_CLICKS})
      GROUP BY strftime(event_time, '%Y-%m-%d'), user_id, ad_id HAVING count(*) >= 30)
SELECT user_id, 'stored' AS source FROM s
UNION ALL SELECT user_id, 'new' FROM n WHERE user_id NOT IN (SELECT user_id FROM s)"""


def run_add_geo_counts(spark: SparkSession, data_dir: str, cutoff: str = "2024-03-07 00:00:00") -> DataFrame:
    """Store the click totals of messages that came before ``cutoff``, then add the later ones."""
    keys = ["dt", "area", "city", "ad_id"]
    table = PartTable(spark, work_dir(spark, "geo-counts"), "dt string, area string, city string, ad_id long, clicks long")
    clicks = _clicks(spark, data_dir)
    later = F.col("arrival_time") >= F.to_timestamp(F.lit(cutoff))
    for batch_id, some in enumerate((clicks.where(~later), clicks.where(later))):
        table.update(geo_daily_counts(some).withColumn("part", F.col("dt")), batch_id, added(keys, "clicks"))
    return table.read()


def late_daily_totals(clicks: DataFrame, delay_ms: int = LATE_MS) -> DataFrame:
    """Daily clicks per ad with an event-time watermark, for given micro-batches.

    ``clicks`` carries ``batch``.  Before batch b the watermark is the largest event
    time of earlier batches minus the delay; a message earlier than it is dropped and
    counted in ``late_dropped``.  Running maxima are taken within groups of batches and
    over the maxima of whole groups, so no task orders all batches.
    """
    per_batch = (clicks.groupBy("batch").agg(F.max(AD.event_ms("event_time")).alias("__max"))
                 .withColumn("__group", F.floor(F.col("batch") / BATCH_GROUP)))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    groups = per_batch.groupBy("__group").agg(F.max("__max").alias("__top")).select(
        "__group", F.max("__top").over(before(Window.orderBy("__group"))).alias("__earlier"))
    within = F.max("__max").over(before(Window.partitionBy("__group").orderBy("batch")))
    marks = per_batch.withColumn("__within", within).join(groups, "__group").select(
        "batch", (F.greatest("__within", "__earlier") - F.lit(delay_ms)).alias("__wm"))
    flagged = clicks.join(marks, "batch").withColumn(
        "__late", F.coalesce(AD.event_ms("event_time") < F.col("__wm"), F.lit(False)))
    return flagged.groupBy("dt", "ad_id").agg(
        F.count_if(~F.col("__late")).alias("clicks"), F.count_if(F.col("__late")).alias("late_dropped"))


def run_late_ad_daily_totals_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_daily_totals(with_arrival_batch(_clicks(spark, data_dir)))


LATE_AD_DAILY_TOTALS_WATERMARK_SQL = f"""
WITH c AS (SELECT epoch_ms(arrival_time) // 3000 AS batch, strftime(event_time, '%Y-%m-%d') AS dt, ad_id, event_ms
           FROM ({D.VALID_CLICKS})),
b AS (SELECT batch, max(event_ms) AS m FROM c GROUP BY 1),
w AS (SELECT batch, max(m) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS wm FROM b)
SELECT dt, ad_id, count(*) FILTER (WHERE NOT coalesce(event_ms < wm, false)) AS clicks,
       count(*) FILTER (WHERE coalesce(event_ms < wm, false)) AS late_dropped
FROM c JOIN w USING (batch) GROUP BY ALL"""


# ---------------------------------------------------------------- set operations with shop data

def union_click_events(actions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Shop clicks and ad clicks as one event list, duplicates kept."""
    shop = (actions.where(F.col("click_category_id").isNotNull() & (F.col("click_category_id") != -1))
            .select(F.lit("shop").alias("source"), "user_id",
                    F.try_to_timestamp("action_time", F.lit("yyyy-MM-dd HH:mm:ss")).alias("event_time"))
            .where(F.col("event_time").isNotNull()))
    ad = clicks.select(F.lit("ad").alias("source"), "user_id", "event_time")
    return shop.unionByName(ad)


def run_union_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_click_events(read_table(spark, data_dir, "user_actions"), _clicks(spark, data_dir))


UNION_CLICK_EVENTS_SQL = f"""
SELECT 'shop' AS source, user_id, timezone('UTC', try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS event_time
FROM user_actions
WHERE {D.CLICK} AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
UNION ALL
SELECT 'ad', user_id, event_time FROM ({D.VALID_CLICKS})"""


def intersect_users(actions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Users who acted in the shop and clicked an ad, once each (distinct on both sides first)."""
    return actions.select("user_id").distinct().intersect(clicks.select("user_id").distinct())


def run_intersect_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return intersect_users(read_table(spark, data_dir, "user_actions"), _clicks(spark, data_dir))


INTERSECT_USERS_SQL = f"""
SELECT user_id FROM user_actions INTERSECT SELECT user_id FROM ({D.VALID_CLICKS})"""


def ad_daily_reach(clicks: DataFrame) -> DataFrame:
    """Per UTC day and ad: valid clicks, distinct clicking users and clicks per user.

    A high clicks-per-user ratio on an ad flags the bursts the blacklist is built for.
    The distinct count aggregates (dt, ad, user) partially first, so a hot ad's users
    are merged before the shuffle.
    """
    return (clicks.groupBy("dt", "ad_id")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users"))
            .withColumn("clicks_per_user", F.col("clicks") / F.col("users")))


def run_ad_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_daily_reach(_clicks(spark, data_dir))


AD_DAILY_REACH_SQL = f"""
SELECT strftime(event_time, '%Y-%m-%d') AS dt, ad_id, count(*) AS clicks, count(DISTINCT user_id) AS users,
       count(*) / count(DISTINCT user_id) AS clicks_per_user
FROM ({D.VALID_CLICKS}) GROUP BY ALL"""


def ad_click_through(clicks: DataFrame, actions: DataFrame, horizon_s: int = 86_400) -> DataFrame:
    """Per ad: clicks, clicks followed by a shop order of the same user within ``horizon_s``
    seconds (order time at or after the click, before click + horizon), and the rate.

    The next order after each click is found without putting a user's whole history in
    one task: inside each (user, hour) a window over clicks and orders gives the first
    order at or after the click; a small per-(user, hour) table, with the earliest order
    of all later hours, covers clicks whose hour has no later order.
    """
    c = clicks.select("ad_id", "user_id", F.col("event_time").alias("t"), F.lit(0).alias("kind"))
    o = (actions.where(A.is_order())
         .select(F.lit(None).cast("bigint").alias("ad_id"), "user_id", A.action_utc().alias("t"),
                 F.lit(1).alias("kind"))
         .where(F.col("t").isNotNull()))
    ev = c.unionByName(o).withColumn("h", F.date_trunc("hour", "t"))
    order_t = F.when(F.col("kind") == 1, F.col("t"))
    w_in = (Window.partitionBy("user_id", "h").orderBy("t", "kind")
            .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ev = ev.withColumn("same_hour", F.min(order_t).over(w_in))
    hours = ev.groupBy("user_id", "h").agg(F.min(order_t).alias("first_order"))
    w_later = Window.partitionBy("user_id").orderBy("h").rowsBetween(1, Window.unboundedFollowing)
    hours = hours.select("user_id", "h", F.min("first_order").over(w_later).alias("later"))
    hit = (ev.where(F.col("kind") == 0).join(hours, ["user_id", "h"])
           .withColumn("next_order", F.coalesce("same_hour", "later"))
           .withColumn("converted", F.coalesce(
               F.unix_millis("next_order") < F.unix_millis("t") + F.lit(horizon_s * 1000), F.lit(False))))
    return (hit.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks"),
                                     F.count_if("converted").alias("converted"))
            .withColumn("rate", F.col("converted") / F.col("clicks")))


def run_ad_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_click_through(_clicks(spark, data_dir), read_table(spark, data_dir, "user_actions"))


AD_CLICK_THROUGH_SQL = f"""
WITH c AS (SELECT ad_id, user_id, event_time AS t FROM ({D.VALID_CLICKS})),
o AS (SELECT user_id, timezone('UTC', try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS ot FROM user_actions
      WHERE {D.ORDER} AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
m AS (SELECT c.ad_id, EXISTS (SELECT 1 FROM o WHERE o.user_id = c.user_id AND o.ot >= c.t
                                AND o.ot < c.t + INTERVAL 86400 SECOND) AS conv FROM c)
SELECT ad_id, count(*) AS clicks, count(*) FILTER (WHERE conv) AS converted,
       count(*) FILTER (WHERE conv) / count(*) AS rate
FROM m GROUP BY ad_id"""


# ---------------------------------------------------------------- delivery

def delivery_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: lost, repeated and invalid messages, and how late messages arrive.

    Copies are merged per offset first, so a partition with most of the topic costs one row
    per task afterwards.  ``p99_delay_ms`` is a real delay within 0.01 % of that rank.
    """
    sent = F.when(AD.is_valid_message("value"), F.split("value", " ")[0].try_cast("bigint"))
    each = (messages.select(*MESSAGE_KEY, (F.unix_millis("arrival_time") - sent).alias("delay"))
            .groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("n"), F.max("delay").alias("delay")))
    found = F.count(F.lit(1))
    return each.groupBy("topic", "topic_partition").agg(
        found.alias("messages"), (F.sum("n") - found).alias("redelivered"),
        (F.max("msg_offset") - F.min("msg_offset") + 1 - found).alias("missing"),
        F.count_if(F.col("delay").isNull()).alias("invalid"), F.max("delay").alias("max_delay_ms"),
        F.percentile_approx("delay", 0.99, 10_000).alias("p99_delay_ms"))


def run_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_audit(read_table(spark, data_dir, "ad_messages"))


# With an exact percentile, which the job's estimate equals on partitions of under 10,000 messages.
DELIVERY_AUDIT_SQL = f"""
WITH m AS (SELECT topic, topic_partition, msg_offset, count(*) AS n, any_value(value) AS value,
                  any_value(arrival_time) AS arrived FROM ad_messages GROUP BY 1, 2, 3),
d AS (SELECT *, CASE WHEN {D.AD_VALID}
                     THEN epoch_ms(arrived) - CAST(split_part(value, ' ', 1) AS BIGINT) END AS delay FROM m)
SELECT topic, topic_partition, count(*) AS messages, CAST(sum(n) - count(*) AS BIGINT) AS redelivered,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing, count(*) FILTER (WHERE delay IS NULL) AS invalid,
       max(delay) AS max_delay_ms, quantile_disc(delay, 0.99) AS p99_delay_ms
FROM d GROUP BY 1, 2"""
