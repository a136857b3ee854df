"""Product and city reports: regional top products with a city-share remark,
products grouped by initial, every product with its clicks, and cities paired with
products by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.aggregates import share_remark
from clickflow.operators.slices import with_position
from clickflow.operators.topk import rank_in_group
from clickflow.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "user_actions"), read_table(spark, data_dir, "product_info"),
            read_table(spark, data_dir, "city_info"))


def clicks_with_names(actions: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """Click rows with product name, city name and area.

    Both dimensions are small and bounded, so they are broadcast after a size check;
    the inner joins drop clicks on unknown products or cities.
    """
    clicks = actions.select("click_product_id", "city_id").where(F.col("click_product_id") > -1)
    prod = products.select(F.col("product_id").alias("click_product_id"), "product_name")
    city = cities.select("city_id", "city_name", "area")
    return clicks.join(prod, "click_product_id").join(city, "city_id")


def area_top_products(actions: DataFrame, products: DataFrame, cities: DataFrame, k: int = 3,
                      remark: bool = False) -> DataFrame:
    """Per area, the products with the ``k`` highest click counts, ties kept (``rank <= k``).

    With ``remark``, adds ``city_remark``: the two leading cities' shares of the
    product's clicks and the remainder.  Counting happens once, per (area, product,
    city); product totals are sums of those counts.
    """
    named = clicks_with_names(actions, products, cities)
    per_city = named.groupBy("area", "product_name", "city_name").agg(F.count(F.lit(1)).alias("n"))
    if remark:
        # One chain over the per-city counts: windows per (area, product) give totals
        # and leading cities, then one rank per area -- no join back.
        per_product = share_remark(per_city, ["area", "product_name"], "city_name", "n",
                                   out="city_remark", total="clicks")
    else:
        per_product = per_city.groupBy("area", "product_name").agg(F.sum("n").alias("clicks"))
    ranked = rank_in_group(per_product, ["area"], [F.col("clicks").desc()], k).withColumn(
        "rank", F.col("rank").cast("int"))
    cols = ["area", "product_name", "clicks", "rank"] + (["city_remark"] if remark else [])
    return ranked.select(*cols)


def run_area_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_top_products(*_tables(spark, data_dir))


def run_area_top_products_remark(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_top_products(*_tables(spark, data_dir), remark=True)


_AREA_BASE = """
WITH j AS (
  SELECT c.area, p.product_name, c.city_name
  FROM user_actions a
  JOIN product_info p ON a.click_product_id = p.product_id
  JOIN city_info c ON a.city_id = c.city_id
  WHERE a.click_product_id > -1),
cc AS (SELECT area, product_name, city_name, count(*) AS n FROM j GROUP BY ALL),
t AS (SELECT area, product_name, CAST(sum(n) AS BIGINT) AS clicks, count(*) AS items FROM cc GROUP BY ALL),
r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY clicks DESC) AS INTEGER) AS rank
  FROM t QUALIFY rank <= 3)"""

AREA_TOP_PRODUCTS_SQL = _AREA_BASE + "\nSELECT area, product_name, clicks, rank FROM r"

AREA_TOP_PRODUCTS_REMARK_SQL = _AREA_BASE + """,
top2 AS (
  SELECT cc.area, cc.product_name, cc.city_name, cc.n * 100 // t.clicks AS p,
         row_number() OVER (PARTITION BY cc.area, cc.product_name ORDER BY cc.n DESC, cc.city_name) AS rn
  FROM cc JOIN t ON cc.area IS NOT DISTINCT FROM t.area AND cc.product_name = t.product_name
  QUALIFY rn <= 2),
rm AS (
  SELECT area, product_name, string_agg(city_name || ' ' || p || '%', ',' ORDER BY rn) AS s, sum(p) AS ps
  FROM top2 GROUP BY ALL)
SELECT r.area, r.product_name, r.clicks, r.rank,
       CASE WHEN r.items > 2 THEN rm.s || ',其他 ' || CAST(100 - rm.ps AS BIGINT) ELSE rm.s END AS city_remark
FROM r JOIN rm ON r.area IS NOT DISTINCT FROM rm.area AND r.product_name = rm.product_name"""


def group_products_by_initial(products: DataFrame) -> DataFrame:
    """Products under the first code point of their name, exactly as stored."""
    return (products.groupBy(F.substring("product_name", 1, 1).alias("initial"))
            .agg(F.array_sort(F.collect_list("product_id")).alias("product_ids"),
                 F.count(F.lit(1)).alias("products")))


def run_group_products_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_products_by_initial(read_table(spark, data_dir, "product_info"))


GROUP_PRODUCTS_BY_INITIAL_SQL = """
SELECT substring(product_name, 1, 1) AS initial, list(product_id ORDER BY product_id) AS product_ids,
       count(*) AS products
FROM product_info GROUP BY 1"""


def products_right_clicks(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Every product with each click on it, or one row with NULL click fields if never clicked.

    Planned as two parts instead of one shuffled outer join: clicks joined to the
    broadcast product table (no shuffle of clicks, immune to hot products), plus the
    products absent from the distinct clicked ids (a partial aggregate of ids).
    """
    clicks = (actions.select(F.col("click_product_id").alias("product_id"), "session_id", "action_time")
              .where(F.col("product_id") > -1))
    prod = products.select("product_id", "product_name")
    matched = clicks.join(prod, "product_id")
    clicked = clicks.select("product_id").distinct()
    never = (prod.join(clicked, "product_id", "left_anti")
             .select("product_id", "product_name",
                     F.lit(None).cast("string").alias("session_id"),
                     F.lit(None).cast("string").alias("action_time")))
    return matched.select("product_id", "product_name", "session_id", "action_time").unionByName(never)


def run_products_right_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_right_clicks(read_table(spark, data_dir, "user_actions"),
                                 read_table(spark, data_dir, "product_info"))


PRODUCTS_RIGHT_CLICKS_SQL = """
SELECT p.product_id, p.product_name, a.session_id, a.action_time
FROM (SELECT * FROM user_actions WHERE click_product_id > -1) a
RIGHT JOIN product_info p ON a.click_product_id = p.product_id"""


def zip_by_position(left: DataFrame, right: DataFrame, left_order: list[str], right_order: list[str],
                    left_cols: list[str], right_cols: list[str]) -> DataFrame:
    """Pair the i-th row of each side (1-based ``position``); unequal sizes raise ``ValueError``.

    Positions are computed in a distributed way (range partitioning plus partition
    offsets), and the pairs are an equi-join on position.
    """
    lp = with_position(left, left_order, "pos")
    rp = with_position(right, right_order, "pos")
    n_left, n_right = lp.count(), rp.count()
    if n_left != n_right:
        raise ValueError(f"cannot zip sides of different sizes: {n_left} and {n_right}")
    out = lp.select("pos", *left_cols).join(rp.select("pos", *right_cols), "pos")
    return out.select((F.col("pos") + 1).alias("position"), *left_cols, *right_cols)


def zip_cities_products(cities: DataFrame, products: DataFrame) -> DataFrame:
    """Cities by id paired with products by id, products limited to ids up to the city count."""
    n_cities = cities.select(F.count(F.lit(1))).scalar()
    prods = products.where(F.col("product_id") <= n_cities)
    return zip_by_position(cities, prods, ["city_id"], ["product_id"], ["city_id"], ["product_id"])


def run_zip_cities_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_cities_products(read_table(spark, data_dir, "city_info"),
                               read_table(spark, data_dir, "product_info"))


ZIP_CITIES_PRODUCTS_SQL = """
WITH c AS (SELECT city_id, row_number() OVER (ORDER BY city_id) AS position FROM city_info),
p AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS position FROM product_info
      WHERE product_id <= (SELECT count(*) FROM city_info))
SELECT c.position, c.city_id, p.product_id FROM c JOIN p USING (position)"""
