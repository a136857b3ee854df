"""Joins and set operations with the semantics of keyed record collections.

* :func:`cogroup` -- one list per input for every key of any input.
* :func:`subtract_rows` -- left rows whose key is absent on the right, left repeats kept.
* :func:`lookup` -- add a value from a small dimension, with a default.

Joins carry no hints: Spark broadcasts a side by its measured size and splits hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cogroup(sides: Sequence[DataFrame], key: str, values: Sequence[str | Column],
            names: Sequence[str], sort: Sequence[bool] | None = None) -> DataFrame:
    """For each key found in any side, one array per side of that side's values.

    Each side is first aggregated to one row per key (partial aggregation happens
    before the shuffle), then the per-key rows are full-outer joined.  Keys match
    NULL to NULL, as keyed collections do.  A side without rows for a key gives an
    empty array, never NULL.  With ``sort`` true for a side, its array is sorted
    ascending (NULLs first) so the result does not depend on arrival order.
    """
    sort = list(sort) if sort is not None else [True] * len(sides)
    grouped = []
    for i, (df, value, name) in enumerate(zip(sides, values, names)):
        v = F.col(value) if isinstance(value, str) else value
        # collect_list skips NULLs, so wrap each value in a struct to keep NULL elements.
        agg = F.collect_list(F.struct(v.alias("v")))
        if sort[i]:
            agg = F.array_sort(agg)
        grouped.append(df.groupBy(F.col(key).alias(f"__k{i}"))
                       .agg(F.transform(agg, lambda s: s["v"]).alias(name)))
    out = grouped[0]
    kcol = F.col("__k0")
    for i, g in enumerate(grouped[1:], start=1):
        out = out.join(g, kcol.eqNullSafe(F.col(f"__k{i}")), "full")
        kcol = F.coalesce(kcol, F.col(f"__k{i}"))
        out = out.withColumn("__k0", kcol).drop(f"__k{i}")
        kcol = F.col("__k0")
    cols = [F.col("__k0").alias(key)]
    for df_name, side in zip(names, sides):
        dtype = out.schema[df_name].dataType.simpleString()
        cols.append(F.coalesce(F.col(df_name), F.array().cast(dtype)).alias(df_name))
    return out.select(*cols)


def subtract_rows(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left rows whose key does not occur on the right; left repeats are kept.

    Unlike ``DataFrame.subtract`` (which also removes left duplicates) and
    ``exceptAll`` (which removes one left copy per right copy), this keeps every left
    row without a match.  Keys match NULL to NULL.
    """
    r = right.select(*keys).distinct()
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[k]) for k in keys])
    return left.join(r, cond, "left_anti")


def lookup(df: DataFrame, dim: DataFrame, key: str, value: str, default,
           out: str | None = None) -> DataFrame:
    """Add ``dim.value`` by ``key`` (keys of ``dim`` must be unique), ``default`` if absent or NULL."""
    d = dim.select(F.col(key), F.col(value).alias("__lookup"))
    joined = df.join(d, key, "left")
    return joined.withColumn(out or value, F.coalesce(F.col("__lookup"), F.lit(default))).drop("__lookup")
