"""Groups of users who behave alike, for marketing to address each in its own way."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions import actions as A
from clickflow.session import work_dir
from clickflow.sources.tables import read_table

SEGMENTS = 5
STARTS = 10
KINDS_PER_TASK = 50_000
MEASURES = ["actions", "sessions", "clicks", "orders", "pays"]


def user_measures(actions: DataFrame) -> DataFrame:
    """Actions, sessions, clicks, orders and payments of each user; rows without a user are left out."""
    return actions.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("session_id").alias("sessions"),
        F.count_if(A.is_click()).alias("clicks"), F.count_if(A.is_order()).alias("orders"),
        F.count_if(A.is_pay()).alias("pays"))


def segment_measures(kinds: DataFrame, k: int = SEGMENTS, starts: int = STARTS) -> DataFrame:
    """Add ``segment``, from 1 for the most active, to distinct measures with their number of ``users``.

    K-means runs on the logarithms of the measures, each scaled to mean 0 and deviation 1 over all
    users, and the best of several ``starts`` counts.  The starts run side by side and in few
    tasks each, as a round is a short job that would leave most of a cluster idle.
    """
    users, logs = F.col("users"), {m: F.log1p(m) for m in MEASURES}
    means = kinds.agg(*((F.sum(x * users) / F.sum(users)).alias(m) for m, x in logs.items()),
                      F.count(F.lit(1)).alias("kinds")).first()
    spread = kinds.agg(*(F.sqrt(F.sum((x - means[m]) ** 2 * users) / F.sum(users)).alias(m)
                         for m, x in logs.items())).first()
    if means[0] is None:
        return kinds.withColumn("segment", F.lit(1))
    # A measure that is equal for all has only rounding errors as its spread.
    scaled = [(x - means[m]) / spread[m] if spread[m] > 1e-9 else F.lit(0.0) for m, x in logs.items()]
    points = (kinds.repartition(1 + means.kinds // KINDS_PER_TASK, *MEASURES)
              .withColumn("features", array_to_vector(F.array(*scaled))).persist())
    if means.kinds > k:
        def fit(seed: int) -> KMeansModel:
            return KMeans(k=k, seed=seed, initMode="random", maxIter=100, weightCol="users",
                          predictionCol="cluster").fit(points)
        with ThreadPoolExecutor(starts) as pool:
            fits = list(pool.map(inheritable_thread_target(points.sparkSession)(fit), range(starts)))
        placed = min(fits, key=lambda fit: fit.summary.trainingCost).transform(points)
    else:
        placed = points.withColumn("cluster", F.xxhash64(*MEASURES))  # each is a segment of its own
    points.unpersist()
    order = placed.groupBy("cluster").agg((F.sum(F.col("actions") * users) / F.sum(users)).alias("mean"))
    numbers = order.select("cluster", F.row_number().over(Window.orderBy(F.desc("mean"), "cluster")).alias("segment"))
    return placed.join(F.broadcast(numbers), "cluster").drop("cluster")


def user_segments(actions: DataFrame, users_out: str, segments_out: str, k: int = SEGMENTS) -> DataFrame:
    """Sort users into ``k`` segments; returns (user_id, segment).

    Writes each user's measures to the new folder ``users_out`` and to ``segments_out`` a table of
    the segments with their number of users and mean measures.  Users with equal measures are one
    point with a weight and share a segment.  With fewer different users than segments the last
    numbers stay unused.
    """
    spark = actions.sparkSession
    measures = user_measures(actions)
    measures.write.parquet(users_out)
    users = spark.read.schema(measures.schema).parquet(users_out)
    kinds = segment_measures(users.groupBy(*MEASURES).agg(F.count(F.lit(1)).alias("users")), k)
    means = [(F.sum(F.col(m) * F.col("users")) / F.sum("users")).alias(f"mean_{m}") for m in MEASURES]
    kinds.groupBy("segment").agg(*means, F.sum("users").alias("users")).write.parquet(segments_out)
    return users.join(kinds.drop("users"), MEASURES).select("user_id", "segment")


def run_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_segments(read_table(spark, data_dir, "user_actions"), work_dir(spark, "user-measures"),
                         work_dir(spark, "user-segments"))
