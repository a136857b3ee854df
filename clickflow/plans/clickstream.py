"""Clickstream jobs over the raw user action table.

Category rankings, top sessions, page conversion, session summaries and per-page,
per-user and per-keyword aggregates.  All of them read the raw 13-column table and
apply the record's rules through :mod:`clickflow.functions.actions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions import actions as A
from clickflow.operators.aggregates import count_map
from clickflow.operators.sequence import next_in_sequence
from clickflow.operators.topk import top_k, top_k_per_group
from clickflow.plans import duck as D
from clickflow.sources.tables import read_table

DEFAULT_PATH = (1, 2, 3, 4, 5, 6, 7)


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_actions")


# ---------------------------------------------------------------- category rankings

def category_events(actions: DataFrame, independent: bool = False) -> DataFrame:
    """Rows of (category_id, kind) that action rows contribute to category counts.

    First-match counting (the default): a click counts only as a click; otherwise an
    order gives one entry per order element; otherwise a payment one per pay element.
    Independent counting lets one row be a click, an order and a payment at once.
    Each row offers up to three tagged texts, and the texts are split and exploded
    with plain generators, so the whole pipeline stays in generated code.
    """
    c, o, p = A.is_click(), A.is_order(), A.is_pay()
    if not independent:
        o, p = o & ~c, p & ~c & ~A.is_order()
    offers = F.array(
        F.struct(F.lit(A.KIND_CLICK).alias("kind"),
                 F.when(c, F.col("click_category_id").cast("string")).alias("raw")),
        F.struct(F.lit(A.KIND_ORDER).alias("kind"), F.when(o, F.col("order_category_ids")).alias("raw")),
        F.struct(F.lit(A.KIND_PAY).alias("kind"), F.when(p, F.col("pay_category_ids")).alias("raw")))
    return (actions.select(F.inline(offers)).where(F.col("raw").isNotNull())
            .select("kind", F.explode(F.split("raw", ",")).alias("e"))
            .select(F.trim("e").try_cast("bigint").alias("category_id"), "kind")
            .where(F.col("category_id").isNotNull()))


def category_counts(actions: DataFrame, independent: bool = False) -> DataFrame:
    """Per category: clicks, orders and pays, from first-match or independent counting.

    One pass: each row is turned into the (category, kind) entries it contributes,
    exploded, and counted with three conditional counts.  Spark aggregates partially
    before the shuffle, so the exchange carries one row per category per task.
    """
    exploded = category_events(
        actions.select("click_category_id", "order_category_ids", "pay_category_ids"), independent)
    return exploded.groupBy("category_id").agg(
        F.count_if(F.col("kind") == A.KIND_CLICK).alias("clicks"),
        F.count_if(F.col("kind") == A.KIND_ORDER).alias("orders"),
        F.count_if(F.col("kind") == A.KIND_PAY).alias("pays"))


def _rank_order():
    return [F.col("clicks").desc(), F.col("orders").desc(), F.col("pays").desc(),
            F.col("category_id").asc()]


def hot_categories(actions: DataFrame, n: int = 10, independent: bool = False) -> DataFrame:
    """Top ``n`` categories by clicks, then orders, then payments, then id."""
    counts = category_counts(actions, independent)
    return top_k(counts, n, _rank_order()).withColumn("position", F.col("position").cast("int"))


def run_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_categories(_actions(spark, data_dir))


def run_hot_categories_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_categories(_actions(spark, data_dir), independent=True)


_EVENTS_FIRST_MATCH = f"""
WITH a AS (
  SELECT click_category_id, order_category_ids, pay_category_ids,
         {D.CLICK} AS c, {D.ORDER} AS o, {D.PAY} AS p
  FROM user_actions),
e AS (
  SELECT click_category_id AS category_id, 0 AS kind FROM a WHERE c
  UNION ALL SELECT unnest({D.ids('order_category_ids')}), 1 FROM a WHERE NOT c AND o
  UNION ALL SELECT unnest({D.ids('pay_category_ids')}), 2 FROM a WHERE NOT c AND NOT o AND p)"""

_EVENTS_INDEPENDENT = f"""
WITH a AS (
  SELECT click_category_id, order_category_ids, pay_category_ids,
         {D.CLICK} AS c, {D.ORDER} AS o, {D.PAY} AS p
  FROM user_actions),
e AS (
  SELECT click_category_id AS category_id, 0 AS kind FROM a WHERE c
  UNION ALL SELECT unnest({D.ids('order_category_ids')}), 1 FROM a WHERE o
  UNION ALL SELECT unnest({D.ids('pay_category_ids')}), 2 FROM a WHERE p)"""

_COUNTS = """,
g AS (
  SELECT category_id,
         count(*) FILTER (WHERE kind = 0) AS clicks,
         count(*) FILTER (WHERE kind = 1) AS orders,
         count(*) FILTER (WHERE kind = 2) AS pays
  FROM e GROUP BY category_id)"""

_TOP10 = """
SELECT category_id, clicks, orders, pays,
       CAST(row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, category_id) AS INTEGER) AS position
FROM g QUALIFY position <= 10"""

HOT_CATEGORIES_SQL = _EVENTS_FIRST_MATCH + _COUNTS + _TOP10
HOT_CATEGORIES_INDEPENDENT_SQL = _EVENTS_INDEPENDENT + _COUNTS + _TOP10


def top_sessions_per_category(actions: DataFrame, n: int = 10, k: int = 10) -> DataFrame:
    """For each of the ``n`` hot categories, the ``k`` sessions with most clicks on it.

    The hot categories (``n`` rows) are broadcast into a semi join, so the click scan
    is filtered map-side; counts per (category, session) are aggregated partially, and
    the per-category top-k uses a window group limit.
    """
    hot = hot_categories(actions, n).select(F.col("category_id").alias("click_category_id"))
    clicks = (actions.select("click_category_id", "session_id")
              .where(A.is_click())
              .join(F.broadcast(hot), "click_category_id", "left_semi"))
    counts = (clicks.groupBy(F.col("click_category_id").alias("category_id"), "session_id")
              .agg(F.count(F.lit(1)).alias("clicks")))
    top = top_k_per_group(counts, ["category_id"],
                          [F.col("clicks").desc(), F.col("session_id").asc()], k)
    return top.select("category_id", "session_id", "clicks", F.col("position").cast("int"))


def run_top_sessions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_sessions_per_category(_actions(spark, data_dir))


TOP_SESSIONS_PER_CATEGORY_SQL = _EVENTS_FIRST_MATCH + _COUNTS + """,
hot AS (
  SELECT category_id FROM g
  QUALIFY row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, category_id) <= 10),
s AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS clicks
  FROM user_actions
  WHERE click_category_id IN (SELECT category_id FROM hot)
  GROUP BY 1, 2)
SELECT category_id, session_id, clicks,
       CAST(row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS INTEGER) AS position
FROM s QUALIFY position <= 10"""


def category_conversion_funnel(actions: DataFrame) -> DataFrame:
    """Per category: clicks, orders, pays (independent counting) and the two rates."""
    c = category_counts(actions, independent=True)
    return c.select(
        "category_id", "clicks", "orders", "pays",
        F.when(F.col("clicks") > 0, F.col("orders") / F.col("clicks")).alias("order_rate"),
        F.when(F.col("orders") > 0, F.col("pays") / F.col("orders")).alias("pay_rate"))


def run_category_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_conversion_funnel(_actions(spark, data_dir))


CATEGORY_CONVERSION_FUNNEL_SQL = _EVENTS_INDEPENDENT + _COUNTS + """
SELECT category_id, clicks, orders, pays,
       CASE WHEN clicks > 0 THEN orders / clicks END AS order_rate,
       CASE WHEN orders > 0 THEN pays / orders END AS pay_rate
FROM g"""


# ---------------------------------------------------------------- page flow

def page_conversion(actions: DataFrame, path=DEFAULT_PATH) -> DataFrame:
    """Single-hop conversion along ``path`` from adjacent actions within sessions.

    Actions are ordered by the ``action_time`` text, then ``page_id``; equal keys are
    interchangeable because only the page sequence matters.  Pairs are formed before
    any filtering, so 1, 9, 2 is no hop from 1 to 2.  ``visits`` counts every action
    on the source page, last actions included.  Hot sessions are split by minute
    (see :func:`clickflow.operators.sequence.next_in_sequence`).
    """
    path = [int(p) for p in path]
    hops = list(dict.fromkeys(zip(path[:-1], path[1:])))  # a repeated hop gives one row
    froms = sorted({a for a, _ in hops})
    rows = (actions.select("session_id", "page_id", "action_time")
            .where(F.col("page_id").isNotNull() & F.col("action_time").isNotNull()))
    paired = next_in_sequence(rows, "session_id", ["action_time", "page_id"], "page_id",
                              F.substring("action_time", 1, 16), out="to_page")
    per_pair = (paired.where(F.col("page_id").isin(froms))
                .groupBy(F.col("page_id").alias("from_page"), "to_page")
                .agg(F.count(F.lit(1)).alias("hops")))
    # per_pair has at most (pages x pages) rows: the window below runs on that small table.
    with_visits = per_pair.withColumn("visits", F.sum("hops").over(Window.partitionBy("from_page")))
    wanted = actions.sparkSession.createDataFrame(hops, "from_page bigint, to_page bigint")
    out = with_visits.join(F.broadcast(wanted), ["from_page", "to_page"])
    return out.select("from_page", "to_page", "hops", "visits",
                      (F.col("hops") / F.col("visits")).alias("rate"))


def run_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_conversion(_actions(spark, data_dir))


PAGE_CONVERSION_SQL = """
WITH r AS (
  SELECT page_id,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS nxt
  FROM user_actions WHERE page_id IS NOT NULL AND action_time IS NOT NULL),
h AS (
  SELECT page_id AS from_page, nxt AS to_page, count(*) AS hops FROM r
  WHERE page_id BETWEEN 1 AND 6 AND nxt = page_id + 1 GROUP BY 1, 2),
v AS (SELECT page_id AS from_page, count(*) AS visits FROM r GROUP BY 1)
SELECT from_page, to_page, hops, visits, hops / visits AS rate
FROM h JOIN v USING (from_page)"""


def session_page_lists(actions: DataFrame) -> DataFrame:
    """The page path of each session: pages ordered by time text (NULL last), then page.

    ``collect_list`` aggregates partially per task; the sort happens on the final,
    per-session list, which is the result itself.
    """
    rows = actions.select("session_id", "action_time", "page_id").where(F.col("page_id").isNotNull())
    key = F.struct(F.col("action_time").isNull().alias("a"), F.col("action_time").alias("t"),
                   F.col("page_id").alias("p"))
    lists = rows.groupBy("session_id").agg(F.array_sort(F.collect_list(key)).alias("__l"))
    return lists.select("session_id", F.transform("__l", lambda s: s["p"]).alias("pages"))


def run_session_page_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_page_lists(_actions(spark, data_dir))


SESSION_PAGE_LISTS_SQL = """
SELECT session_id, list(page_id ORDER BY action_time NULLS LAST, page_id) AS pages
FROM user_actions WHERE page_id IS NOT NULL GROUP BY session_id"""


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: user, first and last time, duration and action counts."""
    t = A.action_utc()
    return actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"),
        (F.unix_timestamp(F.max(t)) - F.unix_timestamp(F.min(t))).alias("duration_s"),
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("page_id").alias("pages"),
        F.count_if(A.is_click()).alias("clicks"),
        F.count_if(A.is_order()).alias("orders"),
        F.count_if(A.is_pay()).alias("pays"))


def run_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_summary(_actions(spark, data_dir))


SESSION_SUMMARY_SQL = f"""
WITH a AS (SELECT *, timezone('UTC', try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS t FROM user_actions)
SELECT session_id, min(user_id) AS user_id, min(t) AS first_time, max(t) AS last_time,
       CAST(epoch(max(t)) - epoch(min(t)) AS BIGINT) AS duration_s,
       count(*) AS actions, count(DISTINCT page_id) AS pages,
       count(*) FILTER (WHERE {D.CLICK}) AS clicks,
       count(*) FILTER (WHERE {D.ORDER}) AS orders,
       count(*) FILTER (WHERE {D.PAY}) AS pays
FROM a GROUP BY session_id"""


# ---------------------------------------------------------------- simple aggregates

def reduce_kinds_by_page(actions: DataFrame) -> DataFrame:
    """Per page: rows, click rows, order rows and pay rows (a row may count in several)."""
    return (actions.where(F.col("page_id").isNotNull()).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(A.is_click()).alias("clicks"),
        F.count_if(A.is_order()).alias("orders"),
        F.count_if(A.is_pay()).alias("pays")))


def run_reduce_kinds_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return reduce_kinds_by_page(_actions(spark, data_dir))


REDUCE_KINDS_BY_PAGE_SQL = f"""
SELECT page_id, count(*) AS actions,
       count(*) FILTER (WHERE {D.CLICK}) AS clicks,
       count(*) FILTER (WHERE {D.ORDER}) AS orders,
       count(*) FILTER (WHERE {D.PAY}) AS pays
FROM user_actions WHERE page_id IS NOT NULL GROUP BY page_id"""


def run_count_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _actions(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


COUNT_ACTIONS_SQL = "SELECT count(*) AS n FROM user_actions"


def run_count_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return _actions(spark, data_dir).groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))


COUNT_BY_SESSION_SQL = "SELECT session_id, count(*) AS n FROM user_actions GROUP BY session_id"


def run_distinct_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _actions(spark, data_dir).distinct()


DISTINCT_ACTIONS_SQL = "SELECT DISTINCT * FROM user_actions"


def top_k_users(actions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most actions.  The crawler's skew is absorbed by partial counts."""
    counts = actions.groupBy("user_id").agg(F.count(F.lit(1)).alias("actions"))
    out = top_k(counts, k, [F.col("actions").desc(), F.col("user_id").asc()])
    return out.withColumn("position", F.col("position").cast("int"))


def run_top_k_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_k_users(_actions(spark, data_dir))


TOP_K_USERS_SQL = """
SELECT user_id, count(*) AS actions,
       CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS position
FROM user_actions GROUP BY user_id QUALIFY position <= 10"""


def keyword_count_map(actions: DataFrame) -> DataFrame:
    """One row: a map from trimmed search keyword to its row count, and the total."""
    kw = F.col("search_keyword")
    searches = actions.select(F.trim(kw).alias("kw")).where(
        kw.isNotNull() & (kw != F.lit(A.NO_LIST)) & (F.trim(kw) != F.lit("")))
    return count_map(searches, "kw")


def run_keyword_count_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_count_map(_actions(spark, data_dir))


def user_activity_profile(actions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per acting user: actions, sessions, clicks, orders, pays and the largest known age.

    Both sides are aggregated to one row per user before the join, so the join moves
    one row per user and the crawler's skew stays in the partial aggregates.
    """
    acts = actions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(A.is_click()).alias("clicks"),
        F.count_if(A.is_order()).alias("orders"),
        F.count_if(A.is_pay()).alias("pays"))
    ages = profiles.groupBy("user_id").agg(F.max("age").alias("age"))
    return acts.join(ages, "user_id", "left")


def run_user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity_profile(_actions(spark, data_dir), read_table(spark, data_dir, "user_profiles"))


USER_ACTIVITY_PROFILE_SQL = f"""
WITH a AS (
  SELECT user_id, count(*) AS actions, count(DISTINCT session_id) AS sessions,
         count(*) FILTER (WHERE {D.CLICK}) AS clicks,
         count(*) FILTER (WHERE {D.ORDER}) AS orders,
         count(*) FILTER (WHERE {D.PAY}) AS pays
  FROM user_actions GROUP BY user_id),
p AS (SELECT user_id, max(age) AS age FROM user_profiles GROUP BY user_id)
SELECT a.*, p.age FROM a LEFT JOIN p USING (user_id)"""


# ---------------------------------------------------------------- flattening

def flatten_order_products(actions: DataFrame) -> DataFrame:
    """One row per kept element of ``order_product_ids`` with its 1-based position."""
    rows = actions.select("session_id", "action_time",
                          F.when(A.has_list("order_product_ids"), A.id_list("order_product_ids")).alias("ids"))
    return rows.select("session_id", "action_time", F.posexplode("ids").alias("pos", "product_id")).select(
        "session_id", "action_time", "product_id", (F.col("pos") + 1).cast("int").alias("pos"))


def run_flatten_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_order_products(_actions(spark, data_dir))


FLATTEN_ORDER_PRODUCTS_SQL = f"""
SELECT session_id, action_time, l[i] AS product_id, CAST(i AS INTEGER) AS pos
FROM (SELECT session_id, action_time, {D.ids('order_product_ids')} AS l
      FROM user_actions WHERE {D.has_list('order_product_ids')}),
     LATERAL (SELECT unnest(range(1, len(l) + 1)) AS i)"""


def flatten_mixed_ids(actions: DataFrame) -> DataFrame:
    """Scalar click product ids pass through; order product lists give one row per element."""
    click = F.when(A.is_click("click_product_id"), F.array(F.col("click_product_id")))
    empty = F.array().cast("array<bigint>")
    both = F.concat(F.coalesce(click, empty), A.list_or_empty("order_product_ids"))
    return actions.select("session_id", F.explode(both).alias("product_id"))


def run_flatten_mixed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_mixed_ids(_actions(spark, data_dir))


FLATTEN_MIXED_IDS_SQL = f"""
SELECT session_id, click_product_id AS product_id FROM user_actions
WHERE click_product_id IS NOT NULL AND click_product_id <> -1
UNION ALL
SELECT session_id, unnest({D.ids('order_product_ids')}) FROM user_actions
WHERE {D.has_list('order_product_ids')}"""


# ---------------------------------------------------------------- joins with dimensions

def actions_left_city(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Every action with its city name and area; NULL when the city is unknown."""
    dim = cities.select("city_id", "city_name", "area")
    return (actions.select("session_id", "action_time", "city_id")
            .join(dim, "city_id", "left")
            .select("session_id", "action_time", "city_id", "city_name", "area"))


def run_actions_left_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return actions_left_city(_actions(spark, data_dir), read_table(spark, data_dir, "city_info"))


ACTIONS_LEFT_CITY_SQL = """
SELECT a.session_id, a.action_time, a.city_id, c.city_name, c.area
FROM user_actions a LEFT JOIN city_info c ON a.city_id = c.city_id"""


def city_lookup_default(actions: DataFrame, cities: DataFrame, default: str = "unknown") -> DataFrame:
    """Actions per city with the area from the city map, ``default`` when absent or NULL."""
    counts = actions.groupBy("city_id").agg(F.count(F.lit(1)).alias("actions"))
    dim = cities.select("city_id", F.col("area").alias("__area"))
    return (counts.join(dim, "city_id", "left")
            .select("city_id", F.coalesce("__area", F.lit(default)).alias("area"), "actions"))


def run_city_lookup_default(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_lookup_default(_actions(spark, data_dir), read_table(spark, data_dir, "city_info"))


CITY_LOOKUP_DEFAULT_SQL = """
SELECT a.city_id, coalesce(c.area, 'unknown') AS area, count(*) AS actions
FROM user_actions a LEFT JOIN city_info c ON a.city_id = c.city_id
GROUP BY a.city_id, c.area"""


def actions_with_profiles(actions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner join by user: a user with k profile rows has each action repeated k times.

    A plain join on ``user_id``: adaptive execution splits the partition of a crawler.
    """
    return (actions.select("session_id", "action_time", "user_id")
            .join(profiles.select("user_id", "username", "age"), "user_id")
            .select("session_id", "action_time", "user_id", "username", "age"))


def run_actions_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return actions_with_profiles(_actions(spark, data_dir), read_table(spark, data_dir, "user_profiles"))


ACTIONS_WITH_PROFILES_SQL = """
SELECT a.session_id, a.action_time, a.user_id, p.username, p.age
FROM user_actions a JOIN user_profiles p ON a.user_id = p.user_id"""


KEYWORD_COUNT_MAP_SQL = """
WITH s AS (
  SELECT trim(search_keyword) AS k FROM user_actions
  WHERE search_keyword IS NOT NULL AND search_keyword <> 'null' AND trim(search_keyword) <> ''),
c AS (SELECT k, count(*) AS n FROM s GROUP BY k)
SELECT map_from_entries(coalesce(list(struct_pack(k := k, v := n)), [])) AS counts,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total
FROM c"""


def hourly_activity(actions: DataFrame) -> DataFrame:
    """Per UTC hour of the action time: actions, distinct users and distinct sessions.

    Sizes stream triggers and shows the crawler's share of load by hour.  Rows without a
    valid time are left out.
    """
    t = A.action_utc()
    rows = actions.select(F.date_trunc("hour", t).alias("hour"), "user_id", "session_id").where(
        F.col("hour").isNotNull())
    return rows.groupBy("hour").agg(F.count(F.lit(1)).alias("actions"),
                                    F.count_distinct("user_id").alias("users"),
                                    F.count_distinct("session_id").alias("sessions"))


def run_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_activity(_actions(spark, data_dir))


HOURLY_ACTIVITY_SQL = """
WITH a AS (SELECT date_trunc('hour', timezone('UTC', try_strptime(action_time, '%Y-%m-%d %H:%M:%S'))) AS hour,
                  user_id, session_id FROM user_actions)
SELECT hour, count(*) AS actions, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM a WHERE hour IS NOT NULL GROUP BY hour"""
