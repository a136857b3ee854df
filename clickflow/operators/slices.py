"""Row positions and contiguous slices without a global window.

Some record-collection results depend on how rows are split into slices: the maximum
of each slice, a fold whose initial value enters once per slice, one array per slice.
DataFrame partitions move with file sizes and adaptive execution, so here a slice is
an explicit column computed from a total order:

    pos   = 0 .. N-1 in that order
    slice = ((pos + 1) * S - 1) div N        -- S contiguous slices, as even as possible

``pos`` is computed in a distributed way: range-partition on the order, sort within
partitions, number rows inside each partition, materialise with ``checkpoint()`` and
add per-partition offsets through a broadcast of one row per partition.  No step puts
all rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.aggregates import int_div
from clickflow.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def with_position(df: DataFrame, order: Sequence[str | Column], position: str = "pos",
                  partitions: int | None = None) -> DataFrame:
    """Add a 0-based ``position`` following ``order`` (ascending, NULLs first).

    Equal order keys get consecutive positions in an unspecified order, so give a
    total order when positions must be repeatable.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ranged.withColumn("__mid", F.monotonically_increasing_id())
    # Materialise once: the numbering and the counts below must see the same layout.
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("__mid"), _LOCAL_BITS)
    local = F.col("__mid") - F.shiftleft(part, _LOCAL_BITS)
    tagged = tagged.withColumn("__part", part).withColumn("__local", local)
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a window over it is tiny.
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts
               .withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
               .withColumn("__total", F.sum("__n").over(Window.partitionBy())))
    out = tagged.join(F.broadcast(offsets.select("__part", "__offset", "__total")), "__part")
    return (out.withColumn(position, F.col("__offset") + F.col("__local"))
            .drop("__mid", "__part", "__local", "__offset", "__n"))


def with_slice(df: DataFrame, order: Sequence[str | Column], slices: int,
               slice_col: str = "slice", position: str = "pos") -> DataFrame:
    """Add ``slice``: the contiguous slice (0 .. slices-1) each row falls in.

    Keeps ``position`` and ``__total`` for callers that need them; drop them after.
    """
    out = with_position(df, order, position)
    sl = int_div((F.col(position) + 1) * F.lit(slices) - 1, F.col("__total"))
    return out.withColumn(slice_col, sl.cast("int"))


def slice_max(df: DataFrame, value: str, slice_col: str = "slice") -> DataFrame:
    """Largest non-NULL ``value`` of each slice; slices without values give no row."""
    return (df.where(F.col(value).isNotNull()).groupBy(slice_col)
            .agg(F.max(value).alias(f"max_{value}")))


def aggregate_by_key_slices(df: DataFrame, key: str, value: str, zero: int,
                            slice_col: str = "slice") -> DataFrame:
    """Per key: within each slice the larger of ``zero`` and the slice maximum; summed over slices.

    The first aggregate runs per (key, slice), the second per key -- the two phases of
    a keyed aggregate with a within-slice and an across-slice function.
    """
    per_slice = (df.where(F.col(value).isNotNull()).groupBy(key, slice_col)
                 .agg(F.greatest(F.max(value), F.lit(zero)).alias("__m")))
    return per_slice.groupBy(key).agg(F.sum("__m").alias("result"))


def fold_by_key_slices(df: DataFrame, key: str, value: str, zero: int,
                       slice_col: str = "slice") -> DataFrame:
    """Per key: sum of values plus ``zero`` once per slice holding the key with a value."""
    present = df.where(F.col(value).isNotNull())
    return (present.groupBy(key)
            .agg((F.sum(value) + F.lit(zero) * F.count_distinct(slice_col)).alias("result")))


def fold_all(df: DataFrame, value: str, zero: int, slices: int) -> DataFrame:
    """Global fold: ``zero`` enters once per slice and once more when slice results merge."""
    return df.agg((F.coalesce(F.sum(value), F.lit(0)) + F.lit(zero * (slices + 1))).alias("result"))
