"""Pair each event with the next one in its sequence, splitting hot sequences.

A plain ``lead()`` over ``Window.partitionBy(sequence)`` sends a whole sequence to one
task; one very active session would then hold a large share of the data in a single
task.  Here the window runs per (sequence, bucket), where the bucket is a prefix of the
order key (for ``yyyy-MM-dd HH:mm:ss`` text, the minute).  The last event of each
bucket is then linked to the first event of the next non-empty bucket through a small
per-bucket table.  The result equals the plain window's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_in_sequence(df: DataFrame, sequence: str, order: Sequence[str], value: str,
                     bucket: Column, out: str = "next_value") -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same ``sequence`` by ``order``.

    ``bucket`` must be monotone in ``order`` (rows of a later bucket always come
    later); rows with equal order keys must fall in the same bucket.  The last row of
    a sequence gets NULL.

    Two windows: the first, per (sequence, bucket), pairs rows inside a bucket and
    marks each bucket's first and last row; the second, per sequence but over those
    boundary rows only, gives each bucket's last row the next bucket's first value.
    """
    b = df.withColumn("__b", bucket)
    w = Window.partitionBy(sequence, "__b").orderBy(*order)
    b = (b.withColumn(out, F.lead(value).over(w))
         .withColumn("__rn", F.row_number().over(w))
         .withColumn("__last", F.lead(F.lit(1)).over(w).isNull()))
    inner = b.where(~F.col("__last"))
    edges = b.where((F.col("__rn") == 1) | F.col("__last"))
    wb = Window.partitionBy(sequence).orderBy("__b", "__rn")
    linked = (edges.withColumn(out, F.lead(value).over(wb))
              .where(F.col("__last")))
    return inner.unionByName(linked).drop("__b", "__rn", "__last")


def following_in_sequence(df: DataFrame, sequence: str, order: Sequence[str], value: str, bucket: Column,
                          n: int, out: str) -> DataFrame:
    """Add ``out``: an array of ``value`` of the row itself and of up to ``n`` rows after it.

    ``sequence``, ``order`` and ``bucket`` are those of :func:`next_in_sequence`.  Only the last
    ``n`` rows of a bucket look beyond it, and no further than the first ``n`` of the buckets
    after it, so just these go to the window over the whole sequence.
    """
    within = Window.partitionBy(sequence, "__b").orderBy(*order)
    across = Window.partitionBy(sequence).orderBy("__b", "__rn")
    ahead = lambda w: F.collect_list(value).over(w.rowsBetween(0, n))
    b = df.withColumn("__b", bucket)
    b = b.withColumns({out: ahead(within), "__rn": F.row_number().over(within)})
    ends = F.size(out) <= n
    linked = b.where(ends | (F.col("__rn") <= n)).withColumn("__ends", ends).withColumn(out, ahead(across))
    return b.where(~ends).unionByName(linked.where("__ends").drop("__ends")).drop("__b", "__rn")
