"""Storage jobs: text export, typed Parquet round trip, key-value files, SQL over a
file path, catalog listing and totals observed while writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickflow.functions import actions as A
from clickflow.plans import ads
from clickflow.plans import duck as D
from clickflow.session import work_dir
from clickflow.sources import catalog, files
from clickflow.sources.tables import (
    ACTION_COLUMNS, CITY_INFO, PRODUCT_INFO, USER_ACTIONS, read_table, table_path)

LIST_FIELDS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def write_action_text(actions: DataFrame, path: str) -> DataFrame:
    """Export actions as '_'-joined lines (NULL as 'null') and read the lines back."""
    files.write_delimited(actions.select(*ACTION_COLUMNS), path, "_", "null")
    return files.read_lines(actions.sparkSession, path)


def run_write_action_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_action_text(read_table(spark, data_dir, "user_actions"), work_dir(spark, "action-text"))


WRITE_ACTION_TEXT_SQL = "SELECT concat_ws('_', " + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in ACTION_COLUMNS) + ") AS value FROM user_actions"


def action_records(actions: DataFrame) -> DataFrame:
    """Action rows with the four list fields as ``array<bigint>`` (NULL for NULL or 'null')."""
    return actions.select(*[A.id_list_or_null(c).alias(c) if c in LIST_FIELDS else F.col(c)
                            for c in ACTION_COLUMNS])


def run_action_parquet_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = action_records(read_table(spark, data_dir, "user_actions"))
    return files.parquet_round_trip(recs, work_dir(spark, "action-records"))


ACTION_PARQUET_ROUND_TRIP_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} = 'null' THEN NULL ELSE {D.ids(c)} END AS {c}" if c in LIST_FIELDS else c
    for c in ACTION_COLUMNS) + " FROM user_actions"


def run_ad_counts_key_value_file(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = ads.ad_counts(ads.valid_clicks(read_table(spark, data_dir, "ad_messages")))
    back = files.key_value_round_trip(counts, "ad_id", "clicks", work_dir(spark, "ad-counts-seq"))
    return back.select(F.col("ad_id").cast("bigint"), F.col("clicks").cast("bigint"))


AD_COUNTS_KEY_VALUE_FILE_SQL = ads.AD_COUNTS_SQL


def sql_on_parquet_path(spark: SparkSession, path: str) -> DataFrame:
    """Cities with an area, selected in SQL straight from the Parquet path."""
    return spark.sql(f"SELECT city_id, city_name, area FROM parquet.`{path}` WHERE area IS NOT NULL")


def run_sql_on_parquet_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_on_parquet_path(spark, table_path(data_dir, "city_info"))


SQL_ON_PARQUET_PATH_SQL = "SELECT city_id, city_name, area FROM city_info WHERE area IS NOT NULL"


def catalog_listing(spark: SparkSession, tables: dict[str, DataFrame], location: str,
                    database: str = "shop") -> DataFrame:
    """Create and select ``database``, save ``tables`` at ``location`` and list them with row counts."""
    catalog.use_database(spark, database, location)
    catalog.save_tables(spark, database, tables, location)
    return catalog.list_tables_with_counts(spark, database)


def run_catalog_listing(spark: SparkSession, data_dir: str, database: str = "shop") -> DataFrame:
    tables = {n: read_table(spark, data_dir, n) for n in ("user_actions", "product_info", "city_info")}
    current = spark.catalog.currentDatabase()
    try:
        return catalog_listing(spark, tables, work_dir(spark, f"db-{database}"), database)
    finally:
        spark.catalog.setCurrentDatabase(current)


CATALOG_LISTING_SQL = """
SELECT 'shop' AS namespace, 'user_actions' AS table_name, false AS is_temporary, count(*) AS rows FROM user_actions
UNION ALL SELECT 'shop', 'product_info', false, count(*) FROM product_info
UNION ALL SELECT 'shop', 'city_info', false, count(*) FROM city_info"""


def observed_write(actions: DataFrame, path: str) -> DataFrame:
    """Write actions unchanged while observing row and click totals during that write.

    ``Observation`` reports the metrics of the first action that completes on the
    observed plan -- here the write -- so later actions do not count again.
    """
    obs = Observation("action_totals")
    observed = actions.observe(obs, F.count(F.lit(1)).alias("rows"),
                               F.count_if(A.is_click()).alias("clicks"))
    observed.write.parquet(path)
    m = obs.get
    return actions.sparkSession.createDataFrame([(int(m["rows"]), int(m["clicks"]))], "rows bigint, clicks bigint")


def run_observed_action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return observed_write(read_table(spark, data_dir, "user_actions"), work_dir(spark, "observed"))


OBSERVED_ACTION_TOTALS_SQL = f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE {D.CLICK}) AS clicks FROM user_actions"""


def load_tables(spark: SparkSession, folders: dict[str, str], location: str, database: str) -> DataFrame:
    """Load tab-separated files into catalog tables of their names and count the rows of each.

    Declares the action, product and city tables in ``database``, made at ``location`` if absent;
    rows are added to those that a table has.
    """
    schemas = {"user_actions": USER_ACTIONS, "product_info": PRODUCT_INFO, "city_info": CITY_INFO}
    current = spark.catalog.currentDatabase()
    catalog.use_database(spark, database, location)
    try:
        for name, folder in folders.items():
            catalog.create_table(spark, database, name, schemas[name])
            catalog.load_delimited_table(spark, database, name, schemas[name], folder)
        return catalog.list_tables_with_counts(spark, database).select("table_name", "rows")
    finally:
        spark.catalog.setCurrentDatabase(current)


def run_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three tables as tab-separated text and load them into a new database."""
    location = work_dir(spark, "loaded")
    folders = {name: f"{location}-{name}" for name in ("user_actions", "product_info", "city_info")}
    for name, folder in folders.items():
        files.write_delimited(read_table(spark, data_dir, name), folder, "\t", files.DELIMITED_NULL)
    return load_tables(spark, folders, location, f"shop_{location[-12:]}")


LOAD_TABLES_SQL = """
SELECT 'user_actions' AS table_name, count(*) AS rows FROM user_actions
UNION ALL SELECT 'product_info', count(*) FROM product_info
UNION ALL SELECT 'city_info', count(*) FROM city_info"""


def run_profiles_json_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the profiles as JSON lines and turn these into Parquet."""
    exported = work_dir(spark, "profiles-json")
    read_table(spark, data_dir, "user_profiles").write.json(exported)
    back = files.json_to_parquet(spark, exported, work_dir(spark, "profiles-parquet"))
    return back.select("age", "city_id", "salary", "user_id", "username")


PROFILES_JSON_TO_PARQUET_SQL = "SELECT age, city_id, salary, user_id, username FROM user_profiles"
