"""Results of streams, kept as one folder per micro-batch.

A batch that Spark repeats after a failure replaces its own folder.  Batches are numbered by
the stream's checkpoint, so the checkpoint lies in the same folder as the results, in a
subfolder that readers skip: a stream that starts anew also starts with new results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter

from clickflow.session import STATE_SETTINGS, setting


def writer(rows: DataFrame, out: str, trigger: dict | None = None, mode: str = "append") -> DataStreamWriter:
    """A stream writer with its checkpoint in ``out``; it ends with the data unless told otherwise."""
    return (rows.writeStream.option("checkpointLocation", f"{out.rstrip('/')}/_checkpoint").outputMode(mode)
            .trigger(**(trigger or {"availableNow": True})))


def start(rows: DataFrame, out: str, apply: Callable[[DataFrame, int], None], trigger: dict | None = None,
          mode: str = "append", name: str | None = None, keep: bool = True) -> StreamingQuery:
    """Start a stream that gives each micro-batch and its number to ``apply``.

    A batch that ``apply`` reads more than once must be kept, so that the stream's stateful steps
    run once.  One that it only writes needs no copy: pass ``keep=False``.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        if not keep:
            return apply(batch, batch_id)
        batch.persist()
        apply(batch, batch_id)
        batch.unpersist()
    return writer(rows, out, trigger, mode).foreachBatch(run).start(queryName=name)


@contextmanager
def few_tasks(spark: SparkSession, most: int | None = None) -> Iterator[None]:
    """Streams started inside shuffle into at most ``most`` tasks, by default one per core.

    Each micro-batch starts every task and saves its part of the state, however little has changed,
    so more parts only cost time.  These parts are larger, so they are kept on disk and not in memory.
    A stream keeps the number that its checkpoint began with.
    """
    key = "spark.sql.shuffle.partitions"
    tasks = min(int(spark.conf.get(key)), most or spark.sparkContext.defaultParallelism)
    with ExitStack() as settings:
        for name, value in {**STATE_SETTINGS, key: str(tasks)}.items():
            settings.enter_context(setting(spark, name, value))
        yield


def write(rows: DataFrame, out: str, batch_id: int, *partition_by: str) -> None:
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{out.rstrip('/')}/batch_id={batch_id}")


def read(spark: SparkSession, out: str, columns: str) -> DataFrame:
    """The rows of all batches with their ``batch_id``; ``columns`` declares the others."""
    return spark.read.schema(T.StructType.fromDDL(columns).add("batch_id", "long")).parquet(out)


def keep_changes(totals: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Store the rows of a running aggregate that each micro-batch changes."""
    return start(totals, out, lambda batch, batch_id: write(batch, out, batch_id), trigger, "update",
                 keep=False)


def newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of each key, the row of the latest batch."""
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v")).select(*keys, "v.*")


def latest(spark: SparkSession, out: str, columns: str, keys: Sequence[str]) -> DataFrame:
    """The newest stored row of each key."""
    return newest(read(spark, out, columns), keys)
