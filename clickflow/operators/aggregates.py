"""Aggregates: means, a named SQL aggregate, a share remark and count maps."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Label of the remainder in a share remark ("other"), and the suffix after a share.
OTHER_LABEL = "其他"
PERCENT = "%"


def int_div(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero; NULL when ``b`` is 0 or NULL."""
    return F.call_function("div", a, F.nullif(b, F.lit(0)))


def integer_mean(value: str | Column) -> Column:
    """Mean truncated toward zero (``-7 / 2`` gives -3); NULL when no value is known."""
    v = F.col(value) if isinstance(value, str) else value
    return int_div(F.sum(v), F.count(v))


def integer_mean_parts(value: str | Column) -> list[Column]:
    """``total``, ``cnt`` and ``mean_<value>``, as a per-key (sum, count) then quotient."""
    v = F.col(value) if isinstance(value, str) else value
    return [F.sum(v).alias("total"), F.count(v).alias("cnt")]


@pandas_udf(T.DoubleType())
def _merge_means(total: pd.Series, count: pd.Series) -> float | None:
    s = total.dropna().sum()
    c = count.dropna().sum()
    return float(s) / float(c) if c else None


def register_mean(spark: SparkSession, name: str = "merge_mean") -> str:
    """Register the named aggregate ``name(partial_sum, partial_count) -> double``.

    It is the merge-and-evaluate half of a mean: SQL feeds it partial (sum, count)
    pairs, one per bucket, computed by Spark's built-in partial aggregation.  Only
    those pairs travel into Python, never the raw rows, so the call scales with the
    number of buckets rather than the number of rows.  Empty input gives NULL.
    """
    spark.udf.register(name, _merge_means)
    return name


# SQL for the mean through the named aggregate: built-in partial sums per bucket of
# 1024 ids, then the named merge.  ``{table}``, ``{value}``, ``{key}`` and ``{fn}`` are filled in.
NAMED_MEAN_SQL = """
SELECT {fn}(s, c) AS {out}
FROM (
  SELECT sum({value}) AS s, count({value}) AS c
  FROM {table}
  GROUP BY pmod(xxhash64({key}), 1024)
)
"""


def share_remark(counts: DataFrame, group: Sequence[str], item: str, n: str = "n",
                 leaders: int = 2, other_label: str = OTHER_LABEL, suffix: str = PERCENT,
                 out: str = "remark", total: str | None = None) -> DataFrame:
    """Describe each group by its leading items' shares of the group's count.

    ``counts`` has one row per (group, item) with its count ``n``.  Items are ordered
    by ``n`` desc, item asc; each of the first ``leaders`` is written ``<item> <p><suffix>``
    with ``p = n * 100 div group total``.  When the group has more items, a final part
    ``<other_label> <100 - sum of the p>`` follows, with no suffix.  Parts are joined by ','.
    Only ``leaders`` rows per group are gathered, so the result never holds a whole group.
    With ``total``, the group's total count is returned under that name as well.
    """
    w_rank = Window.partitionBy(*group).orderBy(F.col(n).desc(), F.col(item).asc())
    w_all = Window.partitionBy(*group)
    ranked = (counts
              .withColumn("__rn", F.row_number().over(w_rank))
              .withColumn("__total", F.sum(n).over(w_all))
              .withColumn("__items", F.count(F.lit(1)).over(w_all))
              .where(F.col("__rn") <= leaders)
              .withColumn("__p", int_div(F.col(n) * 100, F.col("__total"))))
    parts = F.array_sort(F.collect_list(F.struct(
        F.col("__rn"), F.concat(F.col(item), F.lit(" "), F.col("__p").cast("string"), F.lit(suffix)).alias("t"))))
    agg = ranked.groupBy(*group).agg(
        parts.alias("__parts"), F.sum("__p").alias("__psum"), F.max("__items").alias("__items"),
        F.max("__total").alias("__total"))
    texts = F.transform(F.col("__parts"), lambda s: s["t"])
    other = F.concat(F.lit(other_label), F.lit(" "), (F.lit(100) - F.col("__psum")).cast("string"))
    full = F.when(F.col("__items") > leaders, F.concat(texts, F.array(other))).otherwise(texts)
    extra = [F.col("__total").alias(total)] if total else []
    return agg.select(*group, *extra, F.array_join(full, ",").alias(out))


def count_map(df: DataFrame, key: str | Column, out: str = "counts", total: str = "total") -> DataFrame:
    """Reduce a table to one row: a map from key to its row count, and the total.

    Counting per key is a distributed aggregate; only the distinct keys reach the
    final single-row map, which is the result itself.  With no rows the map is empty.
    """
    k = F.col(key) if isinstance(key, str) else key
    per_key = df.groupBy(k.alias("__key")).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(
        F.coalesce(F.map_from_entries(F.collect_list(F.struct("__key", "__n"))),
                   F.create_map().cast("map<string,bigint>")).alias(out),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias(total))
