"""Erasing users who asked to be forgotten from tables and raw logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import work_dir
from clickflow.sources.tables import read_table

USER_TABLES = ["user_actions", "user_profiles"]
RAW_LOGS = ["action_log", "ad_messages"]


def named_users(log: DataFrame, users: DataFrame) -> DataFrame:
    """(value, user_id) of texts that contain a user's id with no further digit beside it.

    Equal texts are looked at once, whatever else is wrong with the line.
    """
    numbers = F.array_distinct(F.regexp_extract_all("value", F.lit("([0-9]+)"), 1))
    ids = users.select("user_id", F.col("user_id").cast("string").alias("number"))
    return log.select("value").distinct().select("value", F.explode(numbers).alias("number")).join(ids, "number").drop("number")


def forget(tables: dict[str, DataFrame], requests: DataFrame, path: str) -> DataFrame:
    """Write each table without the rows of the users in ``requests`` to a new folder of ``path``.

    A table with a ``user_id`` loses the rows with such an id, any other those whose ``value`` names
    one.  Returns (table_name, checked, erased, users): rows before and rows erased, repeats
    included, and how many of the users were found.
    """
    users, found = requests.select("user_id").where("user_id IS NOT NULL").distinct(), []
    for name, table in tables.items():
        key = "user_id" if "user_id" in table.columns else "value"
        hits = users if key == "user_id" else named_users(table, users).persist()
        table.join(hits.select(key).distinct(), key, "left_anti").select(*table.columns).write.parquet(f"{path}/{name}")
        kept = table.sparkSession.read.schema(table.schema).parquet(f"{path}/{name}")
        seen = table.select("user_id").distinct().join(users, "user_id") if key == "user_id" else hits.select("user_id").distinct()
        rows, none = F.count(F.lit(1)), F.lit(0).cast("long")
        found += [table.agg(F.lit(name).alias("table_name"), rows.alias("checked"), rows.alias("erased"), none.alias("users")),
                  kept.agg(F.lit(name), none, -rows, none), seen.agg(F.lit(name), none, none, rows)]
    return reduce(DataFrame.union, found).groupBy("table_name").agg(*(F.sum(c).alias(c) for c in ("checked", "erased", "users")))


def run_forget_banned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forget the externally banned users."""
    tables = {name: read_table(spark, data_dir, name) for name in USER_TABLES + RAW_LOGS}
    return forget(tables, read_table(spark, data_dir, "banned_users"), work_dir(spark, "forgotten"))


_BY_ID = """
SELECT '{0}' AS table_name, count(*) AS checked, count(b.user_id) AS erased, count(DISTINCT b.user_id) AS users
FROM {0} t LEFT JOIN b ON t.user_id = b.user_id"""

_BY_TEXT = """
SELECT '{0}', (SELECT count(*) FROM {0}), count(DISTINCT row), count(DISTINCT user_id)
FROM (SELECT row, unnest(regexp_extract_all(value, '[0-9]+')) AS n FROM (SELECT value, row_number() OVER () AS row FROM {0}))
JOIN b ON n = CAST(user_id AS VARCHAR)"""

FORGET_BANNED_USERS_SQL = "WITH b AS (SELECT DISTINCT user_id FROM banned_users)" + " UNION ALL ".join(
    [_BY_ID.format(t) for t in USER_TABLES] + [_BY_TEXT.format(t) for t in RAW_LOGS])
