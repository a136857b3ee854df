"""Top-k rankings.

Global top-k is ``orderBy().limit()``, which Spark plans as ``TakeOrderedAndProject``:
each task keeps its own k best rows and only k rows per task reach the final merge.
Per-group top-k uses ``row_number``/``rank`` filtered by ``<= k``; Spark inserts a
partial ``WindowGroupLimit`` before the shuffle, so each group sends at most k rows
per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``position`` column.

    ``order`` should be a total order (end it with a key) so the result is unique.
    """
    head = df.orderBy(*order).limit(k)
    # The window sees at most k rows, all already in one partition after the limit.
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str | Column], order: Sequence[Column],
                    k: int, position: str = "position") -> DataFrame:
    """At most ``k`` rows per group, ties cut by ``order`` (make it total for stable output)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def rank_in_group(df: DataFrame, group: Sequence[str | Column], order: Sequence[Column],
                  k: int | None = None, rank: str = "rank") -> DataFrame:
    """SQL ``rank()`` within groups: ties share a rank and leave gaps; keep ``rank <= k``."""
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(rank, F.rank().over(w))
    return out if k is None else out.where(F.col(rank) <= k)
