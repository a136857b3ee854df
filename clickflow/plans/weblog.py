"""Web-server access-log reports: URLs, hourly load, one day's lines, line counts,
product ids from URLs and a typed parse done in per-partition batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions import weblog as WL
from clickflow.operators.slices import with_position
from clickflow.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def access_urls(lines: DataFrame) -> DataFrame:
    """Field 6 of every line with at least seven fields, duplicates kept."""
    return lines.where(WL.n_fields() >= 7).select(WL.field("value", 6).alias("url"))


def run_access_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_urls(_lines(spark, data_dir))


ACCESS_URLS_SQL = """
SELECT string_split(value, ' ')[7] AS url FROM access_log WHERE len(string_split(value, ' ')) >= 7"""


def access_hourly(lines: DataFrame) -> DataFrame:
    """Requests per hour of day over all days; lines with an invalid time are skipped."""
    t = WL.log_time()
    valid = lines.where(WL.n_fields() >= 7).select(t.alias("t")).where(F.col("t").isNotNull())
    return valid.groupBy(F.date_format("t", "HH").alias("hour")).agg(F.count(F.lit(1)).alias("hits"))


def run_access_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_hourly(_lines(spark, data_dir))


ACCESS_HOURLY_SQL = """
WITH t AS (SELECT try_strptime(string_split(value, ' ')[4], '%d/%m/%Y:%H:%M:%S') AS t
           FROM access_log WHERE len(string_split(value, ' ')) >= 7)
SELECT strftime(t, '%H') AS hour, count(*) AS hits FROM t WHERE t IS NOT NULL GROUP BY 1"""


def access_on_day(lines: DataFrame, day: str = "18/03/2024") -> DataFrame:
    """Whole lines whose time field starts with ``day`` (``dd/MM/yyyy``)."""
    return lines.where((WL.n_fields() >= 4) & WL.field("value", 3).startswith(day)).select("value")


def run_access_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_on_day(_lines(spark, data_dir))


ACCESS_ON_DAY_SQL = """
SELECT value FROM access_log
WHERE len(string_split(value, ' ')) >= 4 AND starts_with(string_split(value, ' ')[4], '18/03/2024')"""


def run_count_by_value_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).groupBy("value").agg(F.count(F.lit(1)).alias("n"))


COUNT_BY_VALUE_LINES_SQL = "SELECT value, count(*) AS n FROM access_log GROUP BY value"


def sort_product_ids_numeric(lines: DataFrame) -> DataFrame:
    """Distinct product ids from ``/product/<digits>`` URLs, ranked by numeric value desc.

    Ids are compared as decimal numbers (``11`` before ``2``), then as text for equal
    values such as ``07`` and ``7``.  Positions are numbered in a distributed way
    (range partitioning plus per-partition offsets), never in one task.
    """
    url = WL.field("value", 6)
    ids = (lines.where((WL.n_fields() >= 7) & url.rlike(r"^/product/[0-9]+\z"))
           .select(F.substring(url, 10, 1 << 30).alias("product_id")).distinct())
    # Without leading zeros, the longer number is larger and equally long ones sort as text.
    keyed = ids.withColumn("__num", F.regexp_replace("product_id", "^0+", ""))
    ranked = with_position(keyed, [F.length("__num").desc(), F.col("__num").desc(), F.col("product_id").asc()], "__pos")
    return ranked.select("product_id", (F.col("__pos") + 1).cast("int").alias("position"))


def run_sort_product_ids_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_product_ids_numeric(_lines(spark, data_dir))


SORT_PRODUCT_IDS_NUMERIC_SQL = """
WITH u AS (SELECT DISTINCT substr(string_split(value, ' ')[7], 10) AS product_id FROM access_log
           WHERE len(string_split(value, ' ')) >= 7
             AND regexp_matches(string_split(value, ' ')[7], '^/product/[0-9]+$'))
SELECT product_id,
       CAST(row_number() OVER (ORDER BY CAST(product_id AS HUGEINT) DESC, product_id) AS INTEGER) AS position
FROM u"""


ACCESS_SCHEMA = "ip string, ts timestamp, method string, url string, status int, bytes bigint"


def _integers(text: pd.Series, bits: int) -> pd.Series:
    """Exact integers of ``bits`` bits; missing where the text is none or out of range."""
    limit = 1 << (bits - 1)
    digits = text.str.fullmatch(r"-?0*[0-9]{1,19}").fillna(False).astype(bool)
    values = [int(t) if ok else limit for t, ok in zip(text, digits)]
    return pd.Series([v if -limit <= v < limit else None for v in values], index=text.index, dtype=f"Int{bits}")


def _times(text: pd.Series) -> pd.Series:
    """UTC times of ``dd/MM/yyyy:HH:mm:ss`` with all digits written, years 1 to 9999; else missing."""
    parts = text.str.extract(r"^([0-9]{2})/([0-9]{2})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})\Z")
    day, month, year, hour, minute, second = parts.fillna("0").astype("int64").to_numpy().T
    months = (year - 1970) * 12 + month - 1
    first, following = (m.astype("datetime64[M]").astype("datetime64[D]") for m in (months, months + 1))
    valid = ((year > 0) & (month >= 1) & (month <= 12) & (day >= 1) & (day <= (following - first).astype("int64"))
             & (hour < 24) & (minute < 60) & (second < 60))
    times = first.astype("datetime64[us]") + ((((day - 1) * 24 + hour) * 60 + minute) * 60 + second) * 1_000_000
    return pd.Series(np.where(valid, times, np.datetime64("NaT")), index=text.index).dt.tz_localize("UTC")


def _parse_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parse one partition's lines, batch by batch, into typed request rows."""
    for b in batches:
        parts = b["value"].fillna("").str.split(" ", regex=False)
        keep = parts.str.len() >= 10
        p = parts[keep]
        out = pd.DataFrame({
            "ip": p.str[0],
            "ts": _times(p.str[3]),
            "method": p.str[5],
            "url": p.str[6],
            "status": _integers(p.str[8], 32),
            "bytes": _integers(p.str[9], 64),
        })
        yield out


def parse_access_batches(lines: DataFrame) -> DataFrame:
    """Typed request rows parsed by a user function over Arrow batches of each partition.

    The function sees one partition's rows in batches and keeps no state between
    rows, so the result does not depend on how rows are split.
    """
    return lines.select("value").mapInPandas(_parse_batch, ACCESS_SCHEMA)


def run_parse_access_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_batches(_lines(spark, data_dir))


PARSE_ACCESS_BATCHES_SQL = """
WITH p AS (SELECT string_split(value, ' ') AS f FROM access_log WHERE len(string_split(value, ' ')) >= 10)
SELECT f[1] AS ip, timezone('UTC', try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) AS ts, f[6] AS method, f[7] AS url,
       CASE WHEN regexp_matches(f[9], '^-?[0-9]+$') THEN TRY_CAST(f[9] AS INTEGER) END AS status,
       CASE WHEN regexp_matches(f[10], '^-?[0-9]+$') THEN TRY_CAST(f[10] AS BIGINT) END AS bytes
FROM p"""


def web_visits(lines: DataFrame, break_s: int = 1800) -> DataFrame:
    """Visits: requests of one address without a break of more than ``break_s`` seconds.

    Requests of an address within the same ``break_s`` seconds belong to one visit, so they
    are merged first.  Only those merged slots are put in order per address: a busy address
    costs one row per slot there, however many requests it sends.
    """
    requests = (lines.where(WL.n_fields() >= 7)
                .select(WL.field("value", 0).alias("ip"), F.unix_seconds(WL.log_time()).alias("t"),
                        WL.field("value", 6).alias("url")).where("t IS NOT NULL")
                .withColumn("slot", F.floor(F.col("t") / break_s)))
    urls = requests.groupBy("ip", "slot", "url").agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("first"), F.max("t").alias("last"))
    in_order = Window.partitionBy("ip").orderBy("slot")
    slots = requests.groupBy("ip", "slot").agg(F.min("t").alias("from"), F.max("t").alias("to"))
    gap = F.col("from") - F.lag("to").over(in_order)
    slots = (slots.withColumn("opens", F.when(gap.isNull() | (gap > break_s), F.col("from")))
             .select("ip", "slot", F.max("opens").over(in_order).alias("start")))
    visits = urls.join(slots, ["ip", "slot"]).groupBy("ip", "start").agg(
        F.max("last").alias("end"), F.sum("n").alias("requests"), F.count_distinct("url").alias("urls"),
        F.min(F.struct("first", "url"))["url"].alias("entry_url"),
        F.min(F.struct(-F.col("last"), "url"))["url"].alias("exit_url"))
    return visits.select("ip", F.timestamp_seconds("start").alias("visit_start"),
                         F.timestamp_seconds("end").alias("visit_end"), "requests", "urls", "entry_url", "exit_url")


def run_web_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_visits(_lines(spark, data_dir))


WEB_VISITS_SQL = """
WITH r AS (SELECT string_split(value, ' ')[1] AS ip, string_split(value, ' ')[7] AS url,
                  timezone('UTC', try_strptime(string_split(value, ' ')[4], '%d/%m/%Y:%H:%M:%S')) AS t
           FROM access_log WHERE len(string_split(value, ' ')) >= 7),
g AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY ip ORDER BY t) > INTERVAL 30 MINUTE, true) AS opens
      FROM r WHERE t IS NOT NULL),
v AS (SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM g),
e AS (SELECT *, min(t) OVER (PARTITION BY ip, visit) AS a, max(t) OVER (PARTITION BY ip, visit) AS b FROM v)
SELECT ip, a AS visit_start, b AS visit_end, count(*) AS requests, count(DISTINCT url) AS urls,
       min(url) FILTER (WHERE t = a) AS entry_url, min(url) FILTER (WHERE t = b) AS exit_url
FROM e GROUP BY ip, visit, a, b"""


def url_health(lines: DataFrame) -> DataFrame:
    """Per path, hits, visitors, failed requests and response sizes.

    ``p95_bytes`` is a real response size within 0.01 % of the 95th percentile's rank.  The
    visitors are counted apart, so that the size sketches are kept per path and not per
    path and visitor.
    """
    requests = lines.where(WL.n_fields() >= 10).select(
        F.substring_index(WL.field("value", 6), "?", 1).alias("path"), WL.field("value", 0).alias("ip"),
        WL.field("value", 8).try_cast("bigint").alias("status"), WL.field("value", 9).try_cast("bigint").alias("bytes"))
    visitors = requests.groupBy("path").agg(F.count_distinct("ip").alias("visitors"))
    traffic = requests.groupBy("path").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(F.col("status") >= 400).alias("errors"),
        F.try_sum("bytes").alias("total_bytes"), F.percentile_approx("bytes", 0.95, 10_000).alias("p95_bytes"))
    return traffic.join(visitors, "path").select(
        "path", "hits", "visitors", "errors", (F.col("errors") / F.col("hits")).alias("error_rate"),
        "total_bytes", "p95_bytes")


def run_url_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_health(_lines(spark, data_dir))


# With an exact percentile, which the job's estimate equals on paths of under 10,000 lines.
URL_HEALTH_SQL = """
WITH f AS (SELECT string_split(value, ' ') AS f FROM access_log WHERE len(string_split(value, ' ')) >= 10),
r AS (SELECT split_part(f[7], '?', 1) AS path, f[1] AS ip,
             CASE WHEN regexp_matches(f[9], '^[-+]?[0-9]+$') THEN TRY_CAST(f[9] AS BIGINT) END AS status,
             CASE WHEN regexp_matches(f[10], '^[-+]?[0-9]+$') THEN TRY_CAST(f[10] AS BIGINT) END AS bytes FROM f)
SELECT path, count(*) AS hits, count(DISTINCT ip) AS visitors, count(*) FILTER (WHERE status >= 400) AS errors,
       count(*) FILTER (WHERE status >= 400) / count(*) AS error_rate, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       quantile_disc(bytes, 0.95) AS p95_bytes
FROM r GROUP BY path"""


# ---------------------------------------------------------------- alerts

DAYS_BEFORE = 7


def traffic_alerts(lines: DataFrame, factor: float = 2.0) -> DataFrame:
    """Requests per hour beside the median of the same hour on the seven days before.

    ``alert`` is ``surge`` above ``factor`` times the usual number and ``slump`` below its
    ``factor``-th part.  Hours without lines count as 0, so an outage shows.  Hours are judged from
    a week after the first line on; those with neither hits nor usual ones give no row.  Each hour
    hands its count to the seven days that it is compared with; nothing but hours is shuffled.
    """
    written = WL.field("value", 3).rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    hours = (lines.where(written).select(F.floor(F.unix_timestamp(WL.log_time("value")) / 3600).alias("hour"))
             .where("hour IS NOT NULL").groupBy("hour").agg(F.count(F.lit(1)).alias("n")))
    first, last = (hours.agg(end("hour")).scalar() for end in (F.min, F.max))
    later = F.explode(F.sequence(F.lit(0), F.lit(DAYS_BEFORE))).alias("days")
    before = F.sort_array(F.collect_list(F.when(F.col("days") > 0, F.col("n"))), asc=False)
    # Days without lines count as 0, so the median is the fourth largest of the counts there are.
    judged = (hours.select("hour", "n", later).groupBy((F.col("hour") + 24 * F.col("days")).alias("hour"))
              .agg(F.coalesce(F.sum(F.when(F.col("days") == 0, F.col("n"))), F.lit(0)).alias("hits"),
                   F.coalesce(F.get(before, F.lit(DAYS_BEFORE // 2)), F.lit(0)).alias("usual")))
    hits, usual = F.col("hits"), F.col("usual")
    return (judged.where((F.col("hour") >= first + 24 * DAYS_BEFORE) & (F.col("hour") <= last))
            .where((hits > 0) | (usual > 0))
            .select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "hits", "usual",
                    F.when(hits > factor * usual, "surge").when(hits * factor < usual, "slump").alias("alert")))


def run_traffic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_alerts(_lines(spark, data_dir))


TRAFFIC_ALERTS_SQL = """
WITH t AS (SELECT string_split(value, ' ')[4] AS t FROM access_log),
h AS (SELECT date_trunc('hour', try_strptime(t, '%d/%m/%Y:%H:%M:%S')) AS hour, count(*) AS n FROM t
      WHERE regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}') GROUP BY 1),
s AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour, min(hour) AS first FROM h),
a AS (SELECT s.hour, first, coalesce(n, 0) AS hits FROM s LEFT JOIN h USING (hour)),
u AS (SELECT hour, first, hits, CAST(median(hits) OVER (
        PARTITION BY date_part('hour', hour) ORDER BY hour ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS BIGINT) AS usual
      FROM a)
SELECT timezone('UTC', hour) AS hour, hits, usual,
       CASE WHEN hits > 2 * usual THEN 'surge' WHEN hits * 2 < usual THEN 'slump' END AS alert
FROM u WHERE hour >= first + INTERVAL 7 DAY AND (hits > 0 OR usual > 0)"""
