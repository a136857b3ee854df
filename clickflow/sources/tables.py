"""Declared schemas of the shop's raw tables and a reader for a folder of them.

Tables are stored as one Parquet file or folder per name.  Reading with a declared
schema keeps jobs independent of writer-side type drift and lets the scan prune
columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickflow.session import ensure_utc

# The 13-field user action table, with the raw text sentinels it arrives with.
USER_ACTIONS = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
    T.StructField("city_id", T.LongType()),
])

ACTION_COLUMNS = [f.name for f in USER_ACTIONS.fields]

# The same record once parsed: real dates and times, NULL for sentinels, id lists as arrays.
TYPED_ACTIONS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.TimestampType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.ArrayType(T.LongType())),
    T.StructField("order_product_ids", T.ArrayType(T.LongType())),
    T.StructField("pay_category_ids", T.ArrayType(T.LongType())),
    T.StructField("pay_product_ids", T.ArrayType(T.LongType())),
    T.StructField("city_id", T.LongType()),
])

LINES = T.StructType([T.StructField("value", T.StringType())])

AD_MESSAGES = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

USER_PROFILES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("salary", T.LongType()),
    T.StructField("city_id", T.LongType()),
])

BANNED_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("banned_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

CITY_INFO = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("area", T.StringType()),
])

PRODUCT_INFO = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])

SCHEMAS = {
    "user_actions": USER_ACTIONS,
    "action_log": LINES,
    "ad_messages": AD_MESSAGES,
    "access_log": LINES,
    "text_lines": TEXT_LINES,
    "user_profiles": USER_PROFILES,
    "banned_users": BANNED_USERS,
    "city_info": CITY_INFO,
    "product_info": PRODUCT_INFO,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Times in these tables are UTC, and days, hours and ``mm:ss`` labels are UTC, so the
    reader pins the session time zone to UTC before any job builds on the table.
    """
    ensure_utc(spark)
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
