"""Reports that the shop's managers and marketing read: the daily report, search outcomes,
products ordered together, unpaid orders, weekly retention and an audit of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions import actions as A
from clickflow.operators.topk import top_k_per_group
from clickflow.plans import duck as D
from clickflow.sources.tables import read_table


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_actions")


# ---------------------------------------------------------------- daily report

def daily_report(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Visitors, sessions, clicks, orders, payments and buyers by day and area, with totals.

    Rows where ``all_dates`` or ``all_areas`` is true are totals over that column; an area
    that is NULL without the flag stands for an unknown city.  Actions are first merged per
    day, city, user and session, so the totals copy those few rows and not every action.
    """
    visits = actions.groupBy("date", "city_id", "user_id", "session_id").agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(A.is_click()).alias("clicks"),
        F.count_if(A.is_order()).alias("orders"), F.count_if(A.is_pay()).alias("pays"))
    placed = visits.join(cities.select("city_id", "area"), "city_id", "left")
    report = placed.cube("date", "area").agg(
        (F.grouping("date") == 1).alias("all_dates"), (F.grouping("area") == 1).alias("all_areas"),
        F.sum("actions").alias("actions"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"), F.sum("clicks").alias("clicks"),
        F.sum("orders").alias("orders"), F.sum("pays").alias("pays"),
        F.count_distinct(F.when(F.col("pays") > 0, F.col("user_id"))).alias("buyers"))
    return report.withColumn("buyer_rate", F.try_divide("buyers", "users"))


def run_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_report(_actions(spark, data_dir), read_table(spark, data_dir, "city_info"))


DAILY_REPORT_SQL = f"""
WITH a AS (SELECT date, area, user_id, session_id, {D.CLICK} AS c, {D.ORDER} AS o, {D.PAY} AS p
           FROM user_actions LEFT JOIN city_info USING (city_id))
SELECT date, area, grouping(date) = 1 AS all_dates, grouping(area) = 1 AS all_areas, count(*) AS actions,
       count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE c) AS clicks, count(*) FILTER (WHERE o) AS orders, count(*) FILTER (WHERE p) AS pays,
       count(DISTINCT user_id) FILTER (WHERE p) AS buyers,
       count(DISTINCT user_id) FILTER (WHERE p) / count(DISTINCT user_id) AS buyer_rate
FROM a GROUP BY CUBE (date, area)"""


# ---------------------------------------------------------------- searches

def search_outcomes(actions: DataFrame) -> DataFrame:
    """Per keyword, how many searches led to a click, an order or a payment.

    A search reaches from its own second to the session's next later search.  Actions are
    first merged per session, second and keyword, so a busy session's window grows with its
    length in time and not with its traffic.
    """
    text = F.trim("search_keyword")
    moments = (actions.select("session_id", A.action_utc().alias("t"),
                              F.when((text != "") & (text != A.NO_LIST), F.lower(text)).alias("keyword"),
                              A.is_click().alias("click"), A.is_order().alias("order"), A.is_pay().alias("pay"))
               .where("t IS NOT NULL").groupBy("session_id", "t", "keyword")
               .agg(F.count(F.lit(1)).alias("n"), *(F.max(c).alias(c) for c in ("click", "order", "pay"))))
    so_far = (Window.partitionBy("session_id").orderBy("t")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    reach = Window.partitionBy("session_id", "searched_at")
    searches = (moments.withColumn("searched_at", F.max(F.when(F.col("keyword").isNotNull(), F.col("t"))).over(so_far))
                .select("keyword", "n", *(F.max(c).over(reach).alias(c) for c in ("click", "order", "pay")))
                .where("keyword IS NOT NULL"))

    def led_to(kind: str) -> Column:
        return F.sum(F.when(F.col(kind), F.col("n")).otherwise(0))
    return (searches.groupBy("keyword")
            .agg(F.sum("n").alias("searches"), led_to("click").alias("clicked"),
                 led_to("order").alias("ordered"), led_to("pay").alias("paid"))
            .withColumn("click_rate", F.col("clicked") / F.col("searches")))


def run_search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_outcomes(_actions(spark, data_dir))


SEARCH_OUTCOMES_SQL = f"""
WITH a AS (SELECT session_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t,
                  CASE WHEN trim(search_keyword) NOT IN ('', 'null') THEN lower(trim(search_keyword)) END AS keyword,
                  {D.CLICK} AS c, {D.ORDER} AS o, {D.PAY} AS p
           FROM user_actions WHERE try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
m AS (SELECT session_id, t FROM a WHERE keyword IS NOT NULL GROUP BY ALL),
s AS (SELECT session_id, t, lead(t) OVER (PARTITION BY session_id ORDER BY t) AS until FROM m),
r AS (SELECT s.session_id, s.t, bool_or(c) AS c, bool_or(o) AS o, bool_or(p) AS p
      FROM s JOIN a ON a.session_id = s.session_id AND a.t >= s.t AND (s.until IS NULL OR a.t < s.until) GROUP BY ALL)
SELECT keyword, count(*) AS searches, count(*) FILTER (WHERE r.c) AS clicked, count(*) FILTER (WHERE r.o) AS ordered,
       count(*) FILTER (WHERE r.p) AS paid, count(*) FILTER (WHERE r.c) / count(*) AS click_rate
FROM a JOIN r USING (session_id, t) WHERE keyword IS NOT NULL GROUP BY keyword"""


# ---------------------------------------------------------------- recommendations

def also_ordered(actions: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` products most often in the same order.

    ``share`` is the part of the product's orders that hold the companion; ``lift`` compares
    it with the companion's part of all orders.  Equal baskets are merged first, and each
    pair is counted once, smaller id first, and mirrored after counting.
    """
    ids = F.array_sort(F.array_distinct(A.list_or_empty("order_product_ids")))
    baskets = (actions.select(ids.alias("basket")).where(F.size("basket") > 0)
               .groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    orders = (baskets.select(F.explode("basket").alias("product_id"), "n")
              .groupBy("product_id").agg(F.sum("n").alias("orders")))
    firsts = baskets.select("basket", "n", F.posexplode("basket").alias("at", "a"))
    rest = F.slice("basket", F.col("at") + 2, F.size("basket"))
    pairs = (firsts.select("a", F.explode(rest).alias("b"), "n")
             .groupBy("a", "b").agg(F.sum("n").alias("together")))
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id"), "together"),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id"), "together"))))
    top = top_k_per_group(both, ["product_id"], [F.col("together").desc(), F.col("companion_id").asc()], k)
    companions = orders.select(F.col("product_id").alias("companion_id"), F.col("orders").alias("others"))
    total = baskets.agg(F.sum("n").cast("double")).scalar()
    return (top.join(orders, "product_id").join(companions, "companion_id")
            .select("product_id", "companion_id", F.col("position").cast("int"), "together", "orders",
                    (F.col("together") / F.col("orders")).alias("share"),
                    (F.col("together") / F.col("orders") * total / F.col("others")).alias("lift")))


def run_also_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return also_ordered(_actions(spark, data_dir))


ALSO_ORDERED_SQL = f"""
WITH b AS (SELECT row_number() OVER () AS basket, list_distinct({D.ids('order_product_ids')}) AS ids
           FROM user_actions WHERE {D.has_list('order_product_ids')}),
i AS (SELECT basket, unnest(ids) AS product_id FROM b),
o AS (SELECT product_id, count(*) AS orders FROM i GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS together
      FROM i x JOIN i y ON x.basket = y.basket AND x.product_id <> y.product_id GROUP BY ALL),
t AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY together DESC, companion_id) AS INTEGER)
             AS position FROM p QUALIFY position <= 10)
SELECT t.product_id, companion_id, position, together, o.orders, together / o.orders AS share,
       together / o.orders * (SELECT count(DISTINCT basket) FROM i) / c.orders AS lift
FROM t JOIN o ON o.product_id = t.product_id JOIN o c ON c.product_id = companion_id"""


# ---------------------------------------------------------------- reminders

def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Products that a user ordered after their last payment for them, if there was any.

    Repeated rows merge per user, product and second before the window.
    """
    kinds = F.array(F.struct(F.lit(False).alias("paid"), A.list_or_empty("order_product_ids").alias("ids")),
                    F.struct(F.lit(True).alias("paid"), A.list_or_empty("pay_product_ids").alias("ids")))
    events = (actions.select("user_id", A.action_utc().alias("t"), F.inline(kinds)).where("t IS NOT NULL")
              .select("user_id", "t", "paid", F.explode("ids").alias("product_id")).distinct())
    last_paid = F.max(F.when(F.col("paid"), F.col("t"))).over(Window.partitionBy("user_id", "product_id"))
    return (events.withColumn("last_paid", last_paid)
            .where("NOT paid AND (last_paid IS NULL OR t > last_paid)")
            .groupBy("user_id", "product_id")
            .agg(F.count(F.lit(1)).alias("open_orders"), F.min("t").alias("open_since"),
                 F.max("last_paid").alias("last_paid")))


def run_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpaid_orders(_actions(spark, data_dir))


UNPAID_ORDERS_SQL = f"""
WITH a AS (SELECT *, timezone('UTC', try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS t FROM user_actions),
o AS (SELECT user_id, t, unnest({D.ids('order_product_ids')}) AS product_id
      FROM a WHERE t IS NOT NULL AND {D.has_list('order_product_ids')}),
p AS (SELECT user_id, t, unnest({D.ids('pay_product_ids')}) AS product_id
      FROM a WHERE t IS NOT NULL AND {D.has_list('pay_product_ids')}),
l AS (SELECT user_id, product_id, max(t) AS last_paid FROM p GROUP BY ALL)
SELECT o.user_id, o.product_id, count(DISTINCT t) AS open_orders, min(t) AS open_since, max(last_paid) AS last_paid
FROM o LEFT JOIN l ON l.user_id = o.user_id AND l.product_id = o.product_id
WHERE last_paid IS NULL OR t > last_paid GROUP BY ALL"""


# ---------------------------------------------------------------- retention

def weekly_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many are active in each week after it."""
    day = F.try_to_timestamp("date", F.lit("yyyy-MM-dd"))
    active = (actions.select("user_id", F.date_trunc("week", day).cast("date").alias("week"))
              .where("week IS NOT NULL").distinct())
    cohorts = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = cohorts.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("active_users"))
    everyone = F.max("active_users").over(Window.partitionBy("cohort_week"))  # all are active in their first week
    return (counts.select("cohort_week", "weeks_later", everyone.alias("cohort_users"), "active_users")
            .withColumn("retention", F.col("active_users") / F.col("cohort_users")))


def run_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_retention(_actions(spark, data_dir))


WEEKLY_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', try_strptime(date, '%Y-%m-%d')) AS DATE) AS week
           FROM user_actions WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS retention
FROM w JOIN c USING (user_id) JOIN n USING (cohort_week) GROUP BY cohort_week, week, cohort_users"""


# ---------------------------------------------------------------- audit

def _unknown(name: str, values: DataFrame, known: DataFrame) -> DataFrame:
    """How many rows of one column hold a value that ``known`` lacks; counted per value first."""
    column = values.columns[0]
    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    listed = known.select(F.col(known.columns[0]).alias(column), F.lit(True).alias("listed")).distinct()
    return counts.join(listed, column, "left").agg(
        F.lit(name).alias("check_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("checked"),
        F.coalesce(F.sum(F.when(F.col("listed").isNull(), F.col("n"))), F.lit(0)).alias("violations"))


def audit_tables(actions: DataFrame, profiles: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """One row per check with the rows or users checked and those that violate it.

    Each check reads only the columns that it needs and merges equal values before any join.
    """
    rows = actions.groupBy(*actions.columns).agg(F.count(F.lit(1)).alias("n"))
    total = F.coalesce(F.sum("n"), F.lit(0))
    versions = profiles.distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    clicked = F.col("click_product_id")
    checks = [
        rows.agg(F.lit("repeated_action").alias("check_name"), total.alias("checked"),
                 (total - F.count(F.lit(1))).alias("violations")),
        actions.agg(F.lit("bad_time"), F.count(F.lit(1)), F.count_if(A.action_utc().isNull())),
        _unknown("unknown_city", actions.select("city_id").where("city_id IS NOT NULL"), cities.select("city_id")),
        _unknown("unknown_product", actions.select(clicked).where(A.is_click(clicked)), products.select("product_id")),
        _unknown("no_profile", actions.select("user_id"), profiles.select("user_id")),
        versions.agg(F.lit("conflicting_profile"), F.count(F.lit(1)), F.count_if(F.col("n") > 1)),
    ]
    audit = checks[0]
    for check in checks[1:]:
        audit = audit.union(check)
    return audit


def run_audit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_tables(_actions(spark, data_dir), *(
        read_table(spark, data_dir, t) for t in ("user_profiles", "city_info", "product_info")))


AUDIT_TABLES_SQL = """
SELECT 'repeated_action' AS check_name, count(*) AS checked,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_actions)) AS violations FROM user_actions
UNION ALL SELECT 'bad_time', count(*),
       count(*) FILTER (WHERE try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NULL) FROM user_actions
UNION ALL SELECT 'unknown_city', count(*), count(*) FILTER (WHERE city_id NOT IN (SELECT city_id FROM city_info))
FROM user_actions WHERE city_id IS NOT NULL
UNION ALL SELECT 'unknown_product', count(*),
       count(*) FILTER (WHERE click_product_id NOT IN (SELECT product_id FROM product_info))
FROM user_actions WHERE click_product_id <> -1
UNION ALL SELECT 'no_profile', count(*), count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM user_profiles))
FROM user_actions
UNION ALL SELECT 'conflicting_profile', count(*), count(*) FILTER (WHERE n > 1)
FROM (SELECT user_id, count(*) AS n FROM (SELECT DISTINCT * FROM user_profiles) GROUP BY 1)"""


# ---------------------------------------------------------------- search box

def search_completions(actions: DataFrame, k: int = 10, longest: int = 10) -> DataFrame:
    """The ``k`` most searched keywords for each beginning of up to ``longest`` characters.

    Keywords are trimmed and in lower case.  Searches are counted per keyword before any keyword is
    repeated for its beginnings.
    """
    searches = (actions.select(F.trim("search_keyword").alias("given")).where("given <> '' AND given <> 'null'")
                .groupBy(F.lower("given").alias("keyword")).agg(F.count(F.lit(1)).alias("searches")))
    lengths = F.sequence(F.lit(1), F.least(F.lit(longest), F.length("keyword")))
    typed = searches.withColumn("length", F.explode(lengths)).select(
        F.left("keyword", F.col("length")).alias("typed"), "keyword", "searches")
    top = top_k_per_group(typed, ["typed"], [F.col("searches").desc(), F.col("keyword").asc()], k)
    return top.select("typed", F.col("position").cast("int"), "keyword", "searches")


def run_search_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_completions(_actions(spark, data_dir))


SEARCH_COMPLETIONS_SQL = """
WITH s AS (SELECT lower(trim(search_keyword, ' ')) AS keyword, count(*) AS searches FROM user_actions
           WHERE trim(search_keyword, ' ') NOT IN ('', 'null') GROUP BY 1),
t AS (SELECT substring(keyword, 1, n) AS typed, keyword, searches FROM s, range(1, 11) r(n) WHERE n <= length(keyword))
SELECT typed, CAST(row_number() OVER (PARTITION BY typed ORDER BY searches DESC, keyword) AS INTEGER) AS position,
       keyword, searches
FROM t QUALIFY position <= 10"""
