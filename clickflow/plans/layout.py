"""Jobs whose results depend on an explicit layout: contiguous slices of an ordered
table, files per route or per user, compaction, and random samples."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions import actions as A
from clickflow.operators import slices as S
from clickflow.session import setting, work_dir
from clickflow.sources.tables import ACTION_COLUMNS, read_table

PROFILE_ORDER = ["user_id", "username", "age", "salary", "city_id"]


def city_slices(cities: DataFrame, slices: int = 3) -> DataFrame:
    return S.with_slice(cities, ["city_id"], slices)


def run_slice_tag_rows(spark: SparkSession, data_dir: str, slices: int = 3) -> DataFrame:
    return city_slices(read_table(spark, data_dir, "city_info"), slices).select("city_id", "slice")


SLICE_TAG_ROWS_SQL = """
SELECT city_id, CAST(((row_number() OVER (ORDER BY city_id)) * 3 - 1) // count(*) OVER () AS INTEGER) AS slice
FROM city_info"""


def run_slice_select_rows(spark: SparkSession, data_dir: str, slices: int = 3, index: int = 1) -> DataFrame:
    tagged = city_slices(read_table(spark, data_dir, "city_info"), slices)
    return tagged.where(F.col("slice") == index).select("city_id", "city_name", "area")


SLICE_SELECT_ROWS_SQL = """
SELECT city_id, city_name, area FROM city_info
QUALIFY ((row_number() OVER (ORDER BY city_id)) * 3 - 1) // count(*) OVER () = 1"""


def run_slice_collect_rows(spark: SparkSession, data_dir: str, slices: int = 3) -> DataFrame:
    tagged = city_slices(read_table(spark, data_dir, "city_info"), slices)
    return tagged.groupBy("slice").agg(F.array_sort(F.collect_list("city_id")).alias("city_ids"))


SLICE_COLLECT_ROWS_SQL = """
WITH t AS (SELECT city_id, CAST(((row_number() OVER (ORDER BY city_id)) * 3 - 1) // count(*) OVER () AS INTEGER) AS slice
           FROM city_info)
SELECT slice, list(city_id ORDER BY city_id) AS city_ids FROM t GROUP BY slice"""


def profile_slices(profiles: DataFrame, slices: int = 4) -> DataFrame:
    return S.with_slice(profiles, [F.col(c).asc_nulls_first() for c in PROFILE_ORDER], slices)


_PROFILE_SLICES = """
WITH t AS (SELECT *, ((row_number() OVER (ORDER BY user_id NULLS FIRST, username NULLS FIRST, age NULLS FIRST,
                                               salary NULLS FIRST, city_id NULLS FIRST)) * 4 - 1)
                     // count(*) OVER () AS slice
           FROM user_profiles)"""


def run_slice_max_salary(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    tagged = profile_slices(read_table(spark, data_dir, "user_profiles"), slices)
    return _slice_max_with_sum(S.slice_max(tagged, "salary"))


def _slice_max_with_sum(m: DataFrame) -> DataFrame:
    # One row per slice: the global window is tiny.
    return m.select(F.col("slice").cast("int"), "max_salary",
                    F.sum("max_salary").over(Window.partitionBy()).alias("sum_of_max"))


SLICE_MAX_SALARY_SQL = _PROFILE_SLICES + """
, m AS (SELECT CAST(slice AS INTEGER) AS slice, max(salary) AS max_salary FROM t WHERE salary IS NOT NULL GROUP BY 1)
SELECT slice, max_salary, CAST(sum(max_salary) OVER () AS BIGINT) AS sum_of_max FROM m"""


def run_aggregate_by_key_slices(spark: SparkSession, data_dir: str, slices: int = 4, zero: int = 0) -> DataFrame:
    tagged = profile_slices(read_table(spark, data_dir, "user_profiles"), slices)
    return S.aggregate_by_key_slices(tagged, "city_id", "salary", zero)


AGGREGATE_BY_KEY_SLICES_SQL = _PROFILE_SLICES + """
, m AS (SELECT city_id, slice, greatest(max(salary), 0) AS m FROM t WHERE salary IS NOT NULL GROUP BY 1, 2)
SELECT city_id, CAST(sum(m) AS BIGINT) AS result FROM m GROUP BY 1"""


def run_fold_by_key_slices(spark: SparkSession, data_dir: str, slices: int = 4, zero: int = 0) -> DataFrame:
    tagged = profile_slices(read_table(spark, data_dir, "user_profiles"), slices)
    return S.fold_by_key_slices(tagged, "city_id", "age", zero)


FOLD_BY_KEY_SLICES_SQL = """
SELECT city_id, CAST(sum(age) AS BIGINT) AS result FROM user_profiles WHERE age IS NOT NULL GROUP BY 1"""


def run_fold_all_slices(spark: SparkSession, data_dir: str, slices: int = 4, zero: int = 10) -> DataFrame:
    return S.fold_all(read_table(spark, data_dir, "user_profiles"), "age", zero, slices)


FOLD_ALL_SLICES_SQL = "SELECT CAST(coalesce(sum(age), 0) + 50 AS BIGINT) AS result FROM user_profiles"


# ---------------------------------------------------------------- files

def compact(df: DataFrame, path: str, files: int = 8) -> DataFrame:
    """Rewrite ``df`` into at most ``files`` Parquet files at ``path`` and read it back.

    ``coalesce`` merges partitions without a shuffle.  ``path`` must not exist yet: the
    job never replaces a folder it did not make.
    """
    df.coalesce(files).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_compact_action_files(spark: SparkSession, data_dir: str, files: int = 8) -> DataFrame:
    return compact(read_table(spark, data_dir, "user_actions"), work_dir(spark, "compact"), files)


COMPACT_ACTION_FILES_SQL = "SELECT * FROM user_actions"


def rebalance(df: DataFrame, path: str, files: int = 3) -> DataFrame:
    """Spread the rows of ``df`` evenly over ``files`` new Parquet files at ``path``.

    Rows are dealt out in turn, whatever their keys.  Returns the rows read back per file.
    """
    df.repartition(files).write.parquet(path)
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(number.alias("file")).groupBy("file").agg(F.count(F.lit(1)).alias("rows"))


def run_rebalance_actions(spark: SparkSession, data_dir: str, files: int = 3) -> DataFrame:
    return rebalance(read_table(spark, data_dir, "user_actions"), work_dir(spark, "rebalanced"), files)



def route() -> Column:
    """0 for clicks, 1 for other orders, 2 for everything else."""
    return F.when(A.is_click(), F.lit(0)).when(A.is_order(), F.lit(1)).otherwise(F.lit(2))


def route_by_rule(actions: DataFrame, path: str) -> DataFrame:
    """Write clicks to route 0, other orders to route 1 and the rest to route 2.

    One write with ``partitionBy(route)`` gives one folder per route; the counts are
    read back from the written folders.
    """
    actions.withColumn("route", route()).write.partitionBy("route").parquet(path)
    back = actions.sparkSession.read.parquet(path)
    return back.groupBy(F.col("route").cast("int").alias("route")).agg(F.count(F.lit(1)).alias("rows"))


def run_route_actions_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_by_rule(read_table(spark, data_dir, "user_actions"), work_dir(spark, "routes"))


ROUTE_ACTIONS_BY_RULE_SQL = f"""
SELECT CAST(CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 0
            WHEN order_category_ids IS NOT NULL AND order_category_ids <> '' AND order_category_ids <> 'null' THEN 1
            ELSE 2 END AS INTEGER) AS route, count(*) AS rows
FROM user_actions GROUP BY 1"""


def save_by_key(df: DataFrame, key: str, table: str, path: str, files: int = 16) -> DataFrame:
    """Save ``df`` at ``path`` as the new catalog table ``table`` with all rows of a ``key`` in one file.

    The table is bucketed: joins and groupings by ``key`` read each of its at most ``files`` files in
    one task and move no rows, also against other tables that were saved with as many files.
    """
    # Each task holds one bucket: with a writer per open file it need not sort its rows by bucket first.
    with setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "2"):
        df.repartition(files, key).write.bucketBy(files, key).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def files_per_key(table: DataFrame, key: str) -> DataFrame:
    """Per ``key``, its rows and the number of files that hold them."""
    return table.select(key, F.col("_metadata.file_path").alias("__f")).groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("__f").alias("files"))


def run_partition_actions_by_user(spark: SparkSession, data_dir: str, files: int = 16) -> DataFrame:
    path = work_dir(spark, "by-user")
    table = f"actions_by_user_{path[-12:]}"
    return files_per_key(save_by_key(read_table(spark, data_dir, "user_actions"), "user_id", table, path, files), "user_id")


PARTITION_ACTIONS_BY_USER_SQL = "SELECT user_id, count(*) AS rows, 1 AS files FROM user_actions GROUP BY 1"


# ---------------------------------------------------------------- sampling

def _with_draw(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """Action rows with a number from 0 to 1 that depends on seed, file and row only, so the
    same seed draws the same rows however the files are split into tasks."""
    rows = read_table(spark, data_dir, "user_actions").select("*", "_metadata.file_name", "_metadata.row_index")
    bits = F.shiftrightunsigned(F.xxhash64("file_name", "row_index", F.lit(seed)), 11)
    return rows.select(*ACTION_COLUMNS, (bits / float(1 << 53)).alias("__draw"))


def run_sample_actions(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    return _with_draw(spark, data_dir, seed).where(F.col("__draw") < fraction).select(*ACTION_COLUMNS)


def run_sample_actions_replacement(spark: SparkSession, data_dir: str, mean: float = 2.0,
                                   seed: int = 7) -> DataFrame:
    """Sample with replacement: each row repeated a Poisson(``mean``) number of times."""
    below, term, copies = 0.0, math.exp(-mean), F.lit(0)
    for n in range(1, int(mean + 12 * math.sqrt(mean)) + 20):
        below += term  # the probability of fewer than n copies
        term *= mean / n
        copies = copies + (F.col("__draw") >= min(below, 1.0)).cast("int")
    return (_with_draw(spark, data_dir, seed)
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies))).select(*ACTION_COLUMNS))
