"""Tables that micro-batches change, for streams that may repeat their last batch.

A :class:`PartTable` is split into parts, such as days or hash values of a key, and a batch
rewrites only the parts that it touches.  Every part is kept twice: a batch starts from the
newest copy of the batches before it and replaces the other copy.  So a batch that broke off
or is repeated finds what it found the first time, and the rows of a part change together.
:func:`add_keys` keeps a growing list of keys, to which a batch only appends.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.streaming import batches

PARTS = 32

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def hashed_part(*keys: str, parts: int = PARTS) -> Column:
    """The part of a row when parts are hash values of ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("string")


def newer(keys: Sequence[str]) -> Merge:
    """New rows replace stored ones with the same ``keys``."""
    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        both = old.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
        values = [c for c in old.columns if c not in keys]
        return both.groupBy(*keys).agg(F.max_by(F.struct(*values), "_new").alias("v")).select(*keys, "v.*")
    return merge


def added(keys: Sequence[str], value: str) -> Merge:
    """The ``value`` of new rows is added to that of stored ones with the same ``keys``."""
    return lambda old, new: old.unionByName(new).groupBy("part", *keys).agg(F.sum(value).alias(value))


class PartTable:
    """The table at ``path``, created if absent.  One stream at a time changes it."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark, self.path = spark, path
        self.names = T.StructType.fromDDL(columns).names
        self._schema = T.StructType.fromDDL(f"{columns}, batch_id long, part string, copy int")
        self._write(spark.createDataFrame([], self._schema), "append")

    def _write(self, rows: DataFrame, mode: str) -> None:
        (rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("part", "copy")
         .parquet(self.path))

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(self.path)

    def read(self) -> DataFrame:
        rows = self._rows()
        newest = (rows.groupBy("part", "copy").agg(F.max("batch_id").alias("batch_id"))
                  .groupBy("part").agg(F.max_by("copy", "batch_id").alias("copy")))
        return rows.join(newest, ["part", "copy"]).select(*self.names)

    def update(self, rows: DataFrame, batch_id: int, merge: Merge) -> DataFrame:
        """Replace the parts that ``rows`` name in their column ``part``.

        ``merge`` gets the stored rows of these parts and ``rows``, and returns all that the parts
        hold from now on.  Returns the same rows as they were written.
        """
        touched = F.col("part").isin([r.part for r in rows.select("part").distinct().collect()])
        copies = self._rows().where(touched).groupBy("part", "copy").agg(F.max("batch_id").alias("batch_id")).collect()
        if any(c.batch_id > batch_id for c in copies):
            raise ValueError(f"{self.path} already holds a later batch than {batch_id}")
        current = {c.part: c.copy for c in sorted(copies, key=lambda c: c.batch_id) if c.batch_id < batch_id}
        old = self._rows().where(touched & F.concat_ws("/", "part", "copy").isin(
            [f"{part}/{copy}" for part, copy in current.items()])).select(*self.names, "part")
        other = F.when(F.col("part").isin([part for part, copy in current.items() if copy == 0]), 1).otherwise(0)
        changed = merge(old, rows).select(*self.names, F.lit(batch_id).cast("long").alias("batch_id"), "part",
                                          other.alias("copy"))
        self._write(changed.hint("rebalance", F.col("part")), "overwrite")
        return self._rows().where(touched & (F.col("batch_id") == batch_id)).select(*self.names, "part")


def add_keys(keys: DataFrame, out: str, batch_id: int) -> None:
    """Store the distinct rows of ``keys`` that no earlier batch has stored at ``out``.

    Stored keys are never rewritten, and of them only the parts that ``keys`` touch are read.
    """
    new = keys.distinct().withColumn("part", hashed_part(*keys.columns)).persist()
    if batch_id:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new.schema)
        touched = [r.part for r in new.select("part").distinct().collect()]
        stored = batches.read(keys.sparkSession, out, columns).where(
            F.col("part").isin(touched) & (F.col("batch_id") < batch_id))
        new = new.join(stored, new.columns, "left_anti")
    batches.write(new, out, batch_id, "part")
