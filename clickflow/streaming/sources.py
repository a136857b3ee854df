"""Stream sources: a message topic, a socket, and replay of prepared files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def kafka_messages(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Subscribe to ``topic`` and shape records like the ``ad_messages`` table.

    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("value").cast("string").alias("value"), "topic",
        F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrival_time"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines received over TCP from ``host:port`` (a test source without replay)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def replay_files(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1,
                 fmt: str = "parquet") -> DataFrame:
    """Stream the files of ``path`` oldest first, ``files_per_batch`` files per micro-batch.

    Prepared batches become a repeatable stream: one micro-batch per file in
    modification-time order, and a restart resumes after the last committed file.
    """
    return (spark.readStream.format(fmt).schema(schema)
            .option("maxFilesPerTrigger", files_per_batch).option("latestFirst", "false")
            .load(path))
