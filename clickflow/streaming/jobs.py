"""Structured Streaming jobs.

Each job writes to a folder of its own, where its checkpoint lies too, and returns the started
``StreamingQuery``; callers pick the trigger.  What a job must remember lives in Spark's state:
message keys that were seen, running counts and both sides of a join.  Nothing expires there,
so a message counts once and is never too late, whatever the order of arrival.  The state grows
with the messages; RocksDB keeps it on disk.

Spark repeats a batch that was not finished.  Jobs therefore store by number of batch and replace
what the first attempt left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions import actions as A
from clickflow.functions import ads as AD
from clickflow.operators.upsert import PartTable, hashed_part, newer
from clickflow.plans import ads
from clickflow.plans.text import word_count
from clickflow.sources import kvstore
from clickflow.streaming import batches
from clickflow.streaming.batches import keep_changes, start, write


def each_once(messages: DataFrame) -> DataFrame:
    """The stream without copies of messages that came before, in this batch or any other."""
    return messages.dropDuplicates(ads.MESSAGE_KEY)


# ---------------------------------------------------------------- clicks, one folder per batch

def ingest(messages: DataFrame, out: str, quarantine: str, name: str | None = None,
           trigger: dict | None = None) -> StreamingQuery:
    """Parse the message stream into typed clicks and set invalid messages aside.

    Valid rows go to ``out``, invalid ones with their identifiers to ``quarantine``.  Under the
    query's ``name`` the stream tells what each batch held; see :mod:`clickflow.streaming.report`.
    """
    valid = AD.is_valid_message("value")
    seen = messages.observe("received", F.count(F.lit(1)).alias("rows"), F.min("arrival_time").alias("first"))
    new = each_once(seen).observe("new", F.count_if(valid).alias("valid"), F.count_if(~valid).alias("invalid"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        write(ads.parse_clicks(batch).select(*ads.CLICK_COLUMNS), out, batch_id)
        write(ads.quarantine(batch), quarantine, batch_id)
    return start(new, out, apply, trigger, name=name)


def batch_sink_files(clicks: DataFrame, out: str, columns: list[str], trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch's clicks to a folder of ``out``, replacing that folder on retry."""
    return start(each_once(clicks).select(*columns), out, lambda batch, n: write(batch, out, n), trigger, keep=False)


def filter_side_table(clicks: DataFrame, side: Callable[[], DataFrame], key: str, out: str, columns: list[str],
                      trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch, re-read the side table and drop clicks whose ``key`` is on it."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        write(batch.join(side().select(key).distinct(), key, "left_anti").select(*columns), out, batch_id)
    return start(each_once(clicks), out, apply, trigger)


def replay_batches(messages: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse each replayed micro-batch and store its valid clicks under its number."""
    clicks = each_once(ads.parse_clicks(messages)).select("topic_partition", "msg_offset", "user_id", "ad_id", "event_time")
    return start(clicks, out, lambda batch, n: write(batch, out, n), trigger, keep=False)


# ---------------------------------------------------------------- blacklist

USER_COUNT_KEYS = ["dt", "user_id", "ad_id"]


def blacklist_table(spark: SparkSession, path: str) -> PartTable:
    """Accepted clicks per day, user and ad; a row without day and ad marks a banned user.

    Parts are hash values of the user, so a user's ban and counts always change together.
    """
    return PartTable(spark, path, "dt string, user_id long, ad_id long, clicks long")


def blacklist_batch(table: PartTable, clicks: DataFrame, external: DataFrame, batch_id: int,
                    threshold: int = ads.BAN_THRESHOLD) -> None:
    """Apply one micro-batch of clicks to the blacklist and the stored daily counts.

    Users on the stored or external list are ignored; the rest follow the rules of
    :func:`~clickflow.plans.ads.user_daily_counts_by_batches`, going on from the stored counts.
    A ``batch`` column splits the micro-batch into slices that count as batches of their own.
    """
    if "batch" not in clicks.columns:
        clicks = clicks.withColumn("batch", F.lit(0))

    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        banned = old.where("dt IS NULL").select("user_id").unionByName(external.select("user_id"))
        counts, bans = ads.user_daily_counts_by_batches(
            new, banned, threshold, old.where("dt IS NOT NULL").select(*USER_COUNT_KEYS, "clicks"))
        marks = bans.select(F.lit(None).cast("string").alias("dt"), "user_id", F.lit(None).cast("long").alias("ad_id"),
                            F.lit(0).cast("long").alias("clicks"))
        found = counts.unionByName(marks).withColumn("part", hashed_part("user_id"))
        return old.unionByName(found).groupBy("part", *USER_COUNT_KEYS).agg(F.sum("clicks").alias("clicks"))
    table.update(clicks.withColumn("part", hashed_part("user_id")), batch_id, merge)


def blacklist(clicks: DataFrame, external: Callable[[], DataFrame], out: str, threshold: int = ads.BAN_THRESHOLD,
              slice_seconds: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """The streaming blacklist: ``external`` is re-read every micro-batch.

    With ``slice_seconds`` the stored counts depend on slices of arrival time of that length and
    not on how messages fall into micro-batches, as long as slices arrive in order.
    """
    table = blacklist_table(clicks.sparkSession, f"{out}/users")

    def apply(batch: DataFrame, batch_id: int) -> None:
        sliced = ads.with_arrival_batch(batch, slice_seconds) if slice_seconds else batch
        blacklist_batch(table, sliced, external(), batch_id, threshold)
    return start(each_once(clicks), out, apply, trigger)


def blacklist_result(table: PartTable, external: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(blacklist with source, stored daily counts)."""
    rows, listed = table.read(), external.select("user_id").distinct()
    stream = rows.where("dt IS NULL").select("user_id").join(listed, "user_id", "left_anti")
    bans = listed.withColumn("source", F.lit("external")).unionByName(stream.withColumn("source", F.lit("stream")))
    return bans, rows.where("dt IS NOT NULL").select(*USER_COUNT_KEYS, "clicks")


# ---------------------------------------------------------------- running totals

GEO_KEYS = ["dt", "area", "city", "ad_id"]


def geo_table(spark: SparkSession, out: str) -> PartTable:
    return PartTable(spark, f"{out}/totals", "dt string, area string, city string, ad_id long, clicks long")


def geo_daily_totals(clicks: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Running clicks per day, area, city and ad, kept in a table of one part per day."""
    table = geo_table(clicks.sparkSession, out)

    def apply(changed: DataFrame, batch_id: int) -> None:
        table.update(changed.withColumn("part", F.col("dt")), batch_id, newer(["part", *GEO_KEYS]))
    return start(ads.geo_daily_counts(each_once(clicks)), out, apply, trigger, "update")


AD_TOTALS = "ad_id long, clicks long"


def ad_totals(clicks: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Running clicks per ad."""
    return keep_changes(ads.ad_counts(each_once(clicks)), out, trigger)


WINDOW_TOTALS = "window_start timestamp, window_end timestamp, ad_id long, clicks long"


def window_totals(clicks: DataFrame, length: str, slide: str | None, out: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Clicks per ad in tumbling or sliding event-time windows; a late click corrects its windows."""
    return keep_changes(ads.window_counts(each_once(clicks), length, slide), out, trigger)


def window_totals_result(spark: SparkSession, out: str) -> DataFrame:
    return batches.latest(spark, out, WINDOW_TOTALS, ["window_start", "window_end", "ad_id"])


def running_count(values: DataFrame, key: str, out: str, trigger: dict | None = None) -> StreamingQuery:
    """How often each distinct ``key`` has come since the stream started, as ``n``."""
    return keep_changes(values.groupBy(key).agg(F.count(F.lit(1)).alias("n")), out, trigger)


TREND = "window_end_ms long, payload string"


def live_trend(clicks: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the rolling click trend of a dashboard up to date.

    Each micro-batch stores a new JSON payload for every window that its clicks fall into.
    """
    return keep_changes(ads.running_trend(each_once(clicks)), out, trigger)


def live_trend_result(spark: SparkSession, out: str) -> DataFrame:
    """The latest payload of each window."""
    return batches.latest(spark, out, TREND, ["window_end_ms"])


def totals_to_store(clicks: DataFrame, store: str, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Send the running clicks per day and ad that change to a key-value store.

    The tasks write to the store, each over a connection of its own; values replace earlier ones.
    """
    kvstore.register(clicks.sparkSession)
    return start(ads.daily_ad_counts(each_once(clicks)), out,
                 lambda changed, batch_id: kvstore.put_batch(changed, store, batch_id), trigger, "update")


# ---------------------------------------------------------------- live dashboard

REFRESHES = "refresh_ms long, clicks long, payload string"


def live_dashboard(clicks: DataFrame, board: str, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Refresh the ad dashboard with the clicks received during the last minute.

    Each micro-batch stores the refreshes that its clicks change, and replaces the JSON file at
    ``board`` by the newest refresh of all.  With a trigger of 10 seconds that is one refresh a
    batch.  Counts lie in parts of an hour, so a batch reads the hours that it changes.
    """
    spark, keys = clicks.sparkSession, ["refresh_ms", "bucket_ms"]
    table = PartTable(spark, f"{out}/counts", "refresh_ms long, bucket_ms long, clicks long")

    def apply(changed: DataFrame, batch_id: int) -> None:
        hours = changed.withColumn("part", F.floor(F.col("refresh_ms") / 3_600_000).cast("string"))
        counts = table.update(hours, batch_id, newer(["part", *keys]))
        feed = ads.refreshes(counts.join(changed.select("refresh_ms").distinct(), "refresh_ms", "left_semi"))
        write(feed, f"{out}/refreshes", batch_id)
        rows = batches.read(spark, f"{out}/refreshes", REFRESHES)
        newest = rows.where(F.col("batch_id") <= batch_id).orderBy(F.desc("refresh_ms"), F.desc("batch_id")).first()
        if newest and newest.batch_id == batch_id:
            kvstore.replace_file(board, newest.payload)
    return start(ads.refresh_counts(each_once(clicks)), out, apply, trigger, "update")


def live_dashboard_result(spark: SparkSession, out: str) -> DataFrame:
    """Every refresh as it was last shown."""
    feed = batches.latest(spark, f"{out}/refreshes", REFRESHES, ["refresh_ms"])
    return feed.select(F.timestamp_millis("refresh_ms").alias("refresh_time"), "clicks", "payload")


# ---------------------------------------------------------------- stateless jobs and joins

def append_to_files(rows: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the rows of a stream to Parquet files, each once."""
    return batches.writer(rows, out, trigger).format("parquet").option("path", out).start()


def join_ads_actions(clicks: DataFrame, actions: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Pair ad clicks with actions of the same user in the same window, however late either comes.

    Spark keeps both streams for good, because any later row may still find its partner there.
    """
    return append_to_files(ads.join_ads_actions(each_once(clicks), actions), out, trigger)


def per_batch_word_count(lines: DataFrame, out: str, by: list[str] | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Word counts of each micro-batch alone, written to that batch's folder."""
    return start(lines, out, lambda batch, batch_id: write(word_count(batch, by), out, batch_id), trigger,
                 keep=False)


def flatten_orders(actions: DataFrame) -> DataFrame:
    """Stateless transform: one row per integer element of each action's order product list."""
    ids = F.when(A.has_list("order_product_ids"), A.id_list("order_product_ids"))
    return actions.select("session_id", "action_time", F.explode(ids).alias("product_id"))


# ---------------------------------------------------------------- event-time watermark with a side output

LATE = "dt string, ad_id long, clicks long, late_dropped long, last_ms long"


def late_totals_batch(clicks: DataFrame, out: str, batch_id: int, delay_ms: int = ads.LATE_MS) -> None:
    """Count one micro-batch per (dt, ad) against the watermark of the batches before it.

    The watermark is the largest event time of earlier batches minus ``delay_ms``; rows earlier
    than it are left out of ``clicks`` and counted in ``late_dropped``.
    """
    last = None
    if batch_id:
        last = batches.read(clicks.sparkSession, out, LATE).where(F.col("batch_id") < batch_id).agg(F.max("last_ms")).first()[0]
    ms = AD.event_ms("event_time")
    late = F.lit(False) if last is None else ms < last - delay_ms
    write(clicks.groupBy("dt", "ad_id").agg(F.count_if(~late).alias("clicks"), F.count_if(late).alias("late_dropped"),
                                            F.max(ms).alias("last_ms")), out, batch_id)


def late_daily_totals(clicks: DataFrame, out: str, delay_ms: int = ads.LATE_MS,
                      trigger: dict | None = None) -> StreamingQuery:
    """Daily clicks per ad with an event-time watermark; dropped rows are counted, not lost."""
    return start(each_once(clicks), out, lambda batch, n: late_totals_batch(batch, out, n, delay_ms), trigger)


def late_daily_totals_result(spark: SparkSession, out: str) -> DataFrame:
    return batches.read(spark, out, LATE).groupBy("dt", "ad_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("late_dropped").alias("late_dropped"))
