"""Profile and ban jobs: means, ordered samples, set differences and per-user groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators.aggregates import NAMED_MEAN_SQL, integer_mean, register_mean
from clickflow.operators.relational import cogroup, subtract_rows
from clickflow.operators.topk import top_k
from clickflow.sources.tables import read_table


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_profiles")


def integer_mean_by_key(profiles: DataFrame, key: str = "city_id", value: str = "age") -> DataFrame:
    """Per key: sum and count of known values and their quotient truncated toward zero."""
    return profiles.groupBy(key).agg(
        F.sum(value).alias("total"), F.count(value).alias("cnt"),
        integer_mean(value).alias(f"mean_{value}"))


def run_integer_mean_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return integer_mean_by_key(_profiles(spark, data_dir))


INTEGER_MEAN_BY_KEY_SQL = """
SELECT city_id, sum(age) AS total, count(age) AS cnt,
       CASE WHEN count(age) > 0 THEN CAST(trunc(sum(age) / count(age)) AS BIGINT) END AS mean_age
FROM user_profiles GROUP BY city_id"""


def average_age_sql(spark: SparkSession, profiles: DataFrame, view: str = "profiles_for_mean") -> DataFrame:
    """Mean age through the named aggregate, called from a SQL statement."""
    fn = register_mean(spark)
    profiles.createOrReplaceTempView(view)
    return spark.sql(NAMED_MEAN_SQL.format(fn=fn, out="avg_age", value="age", key="user_id", table=view))


def run_average_age_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_age_sql(spark, _profiles(spark, data_dir))


AVERAGE_AGE_SQL_SQL = "SELECT CAST(avg(age) AS DOUBLE) AS avg_age FROM user_profiles"

PROFILE_RECORD = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("username", T.StringType()),
    T.StructField("age", T.LongType()), T.StructField("salary", T.LongType()),
    T.StructField("city_id", T.LongType())])


def average_salary_typed(profiles: DataFrame) -> DataFrame:
    """Mean salary over records conformed to the declared profile type."""
    return profiles.to(PROFILE_RECORD).agg(F.avg("salary").alias("avg_salary"))


def run_average_salary_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_salary_typed(_profiles(spark, data_dir))


AVERAGE_SALARY_TYPED_SQL = "SELECT CAST(avg(salary) AS DOUBLE) AS avg_salary FROM user_profiles"


def run_average_age_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiles(spark, data_dir).agg(integer_mean("age").alias("avg_age"))


AVERAGE_AGE_INTEGER_SQL = """
SELECT CASE WHEN count(age) > 0 THEN CAST(trunc(sum(age) / count(age)) AS BIGINT) END AS avg_age
FROM user_profiles"""


def take_ordered_profiles(profiles: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest profile rows: age (NULLs last), user, name, salary (NULLs last), city."""
    order = [F.col("age").asc_nulls_last(), F.col("user_id").asc(), F.col("username").asc(),
             F.col("salary").asc_nulls_last(), F.col("city_id").asc()]
    out = top_k(profiles.select("user_id", "username", "age", "salary", "city_id"), n, order)
    return out.withColumn("position", F.col("position").cast("int"))


def run_take_ordered_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return take_ordered_profiles(_profiles(spark, data_dir))


TAKE_ORDERED_PROFILES_SQL = """
SELECT user_id, username, age, salary, city_id,
       CAST(row_number() OVER (ORDER BY age NULLS LAST, user_id, username, salary NULLS LAST, city_id) AS INTEGER) AS position
FROM user_profiles QUALIFY position <= 5"""


def run_subtract_banned_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    left = _profiles(spark, data_dir).select("user_id")
    return subtract_rows(left, read_table(spark, data_dir, "banned_users"), ["user_id"])


SUBTRACT_BANNED_PROFILES_SQL = """
SELECT user_id FROM user_profiles WHERE user_id NOT IN (SELECT user_id FROM banned_users)"""


def profile_ban_cogroup(profiles: DataFrame, banned: DataFrame) -> DataFrame:
    """Per user in either input: sorted usernames and sorted ban reasons (NULLs first)."""
    return cogroup([profiles, banned], "user_id", ["username", "reason"], ["usernames", "reasons"])


def run_profile_ban_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_ban_cogroup(_profiles(spark, data_dir), read_table(spark, data_dir, "banned_users"))


PROFILE_BAN_COGROUP_SQL = """
WITH u AS (SELECT user_id, list(username ORDER BY username) AS usernames FROM user_profiles GROUP BY 1),
b AS (SELECT user_id, list(reason ORDER BY reason NULLS FIRST) AS reasons FROM banned_users GROUP BY 1)
SELECT coalesce(u.user_id, b.user_id) AS user_id, coalesce(u.usernames, []) AS usernames,
       coalesce(b.reasons, []) AS reasons
FROM u FULL JOIN b ON u.user_id = b.user_id"""
