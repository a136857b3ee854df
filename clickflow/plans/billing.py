"""The bill for ad clicks: quick repeats of a user on the same ad are free.

Whether a click is billed depends on the user's last billed click on the ad, and so on all
clicks before it.  To keep a very active user from filling one task, the clicks of an hour are
followed first for every moment from which a click may be billed again; most of these moments
soon lead to the same clicks.  What is left of an hour is a few rows, and a second pass strings
the hours of each user and ad together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions import ads as AD
from clickflow.plans import duck as D
from clickflow.plans.ads import valid_clicks
from clickflow.sources.tables import read_table

PAUSE_MS = 60_000
HOUR_MS = 3_600_000
SHARES = 4   # groups of users and ads per shuffle partition, each taken as one table

_HOURS = "user_id long, ad_id long, hour long, clicks long, until long, billed long, last_ms long"


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it, and on the first row."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def follow_hours(rows: pa.Table, pause_ms: int) -> pa.Table:
    """What each hour of a user and ad bills, by the moment from which it may bill again.

    Of the rows of an hour, ordered by ``until``, the first whose ``until`` isn't before that
    moment holds: it gives the number of billed clicks and the time of the last.
    """
    rows = rows.sort_by([("user_id", "ascending"), ("ad_id", "ascending"), ("ms", "ascending")])
    user, ad, hour, ms, n = (rows.column(c).to_numpy() for c in ("user_id", "ad_id", "hour", "ms", "n"))
    first = _changes(user, ad, hour)
    starts, group = np.nonzero(first)[0], np.cumsum(first) - 1
    ends = np.append(starts[1:], len(ms))[group]
    within = ms - hour * HOUR_MS
    line = group * (HOUR_MS + pause_ms) + within     # all hours one after the other, a pause apart
    following = np.searchsorted(line, line + pause_ms)
    to = np.where(following < ends, following, np.arange(len(ms)))
    steps = (following < ends).astype(np.int64)
    while (further := to[to]).tobytes() != to.tobytes():
        steps, to = steps + steps[to], further
    last = ms[to]
    # A bill of an earlier hour reaches less than a pause into this one.
    entry = first | np.append(False, within[:-1] < pause_ms)
    at = np.nonzero(entry)[0]
    at = at[np.append(_changes(group[at], steps[at], last[at])[1:], True)]
    clicks = np.add.reduceat(n, starts)[group]
    return pa.table({"user_id": user[at], "ad_id": ad[at], "hour": hour[at], "clicks": clicks[at],
                     "until": ms[at], "billed": steps[at] + 1, "last_ms": last[at]})


def string_hours(rows: pa.Table, pause_ms: int) -> pa.Table:
    """Clicks and billed clicks of every hour, given those of :func:`follow_hours`."""
    rows = rows.sort_by([(c, "ascending") for c in ("user_id", "ad_id", "hour", "until")])
    user, ad, hour = (rows.column(c).to_numpy() for c in ("user_id", "ad_id", "hour"))
    new_hour, new_pair = _changes(user, ad, hour), _changes(user, ad)
    bills = np.zeros(len(user), np.int64)
    free, done = 0, False
    columns = (new_pair, new_hour, *(rows.column(c).to_numpy() for c in ("until", "billed", "last_ms")))
    for i, (pair, opens, until, billed, last) in enumerate(zip(*(c.tolist() for c in columns))):
        free, done = 0 if pair else free, done and not opens
        if not done and until >= free:
            bills[i], free, done = billed, last + pause_ms, True
    starts = np.nonzero(new_hour)[0]
    return pa.table({"ad_id": ad[starts], "hour": hour[starts], "clicks": rows.column("clicks").to_numpy()[starts],
                     "billed": np.add.reduceat(bills, starts)})


def billable_clicks(clicks: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Clicks and billed clicks per ad and UTC day of event time.

    Of a user's clicks on an ad the first is billed, and then each that comes at least
    ``pause_ms`` after the last billed one, also across midnight.  ``pause_ms`` is an hour at most.
    """
    if not 0 < pause_ms <= HOUR_MS:
        raise ValueError("the pause must be above 0 and at most an hour")
    shares = SHARES * int(clicks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = lambda *keys: F.pmod(F.xxhash64(*keys), F.lit(shares)).alias("share")
    times = (clicks.select("user_id", "ad_id", AD.event_ms("event_time").alias("ms"))
             .groupBy("user_id", "ad_id", "ms").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("hour", F.floor(F.col("ms") / HOUR_MS)))
    hours = times.groupBy(share("user_id", "ad_id", "hour")).applyInArrow(lambda t: follow_hours(t, pause_ms), _HOURS)
    billed = hours.groupBy(share("user_id", "ad_id")).applyInArrow(
        lambda t: string_hours(t, pause_ms), "ad_id long, hour long, clicks long, billed long")
    return (billed.groupBy(AD.utc_day(F.timestamp_millis(F.col("hour") * HOUR_MS)).alias("dt"), "ad_id")
            .agg(F.sum("clicks").alias("clicks"), F.sum("billed").alias("billed")))


def run_billable_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return billable_clicks(valid_clicks(read_table(spark, data_dir, "ad_messages")))


BILLABLE_CLICKS_SQL = f"""
WITH RECURSIVE c AS MATERIALIZED (SELECT user_id, ad_id, event_ms FROM ({D.VALID_CLICKS})),
d AS MATERIALIZED (SELECT DISTINCT user_id, ad_id, event_ms, event_ms + 60000 AS free FROM c),
n AS MATERIALIZED (SELECT d.user_id, d.ad_id, d.event_ms, e.event_ms AS following
      FROM d ASOF JOIN d e ON d.user_id = e.user_id AND d.ad_id = e.ad_id AND d.free <= e.event_ms),
b AS (SELECT user_id, ad_id, min(event_ms) AS event_ms FROM c GROUP BY ALL
      UNION ALL SELECT user_id, ad_id, n.following FROM b JOIN n USING (user_id, ad_id, event_ms)),
t AS (SELECT event_ms, ad_id, 1 AS clicks, 0 AS billed FROM c UNION ALL SELECT event_ms, ad_id, 0, 1 FROM b)
SELECT strftime(make_timestamp(event_ms * 1000), '%Y-%m-%d') AS dt, ad_id, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(billed) AS BIGINT) AS billed
FROM t GROUP BY ALL"""
