"""Personal recommendations, learnt from what users who want the same products want besides."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions import actions as A
from clickflow.sources.tables import read_table

CUTOFF = "2024-03-25"
MOST_PRODUCTS = 2000    # the model has a number for each two of them: 16 MB at most
COMMON_TASTE = 10.0     # weight of what all users want, in products that a user wants
FARTHER = 1e-4          # weight of products that only a chain of users links to a user's own


def wanted_products(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) that a user clicked, ordered or paid for, if in the catalogue."""
    ids = F.array_distinct(F.concat(F.array_compact(F.array("click_product_id")),
                                    A.list_or_empty("order_product_ids"), A.list_or_empty("pay_product_ids")))
    named = actions.select("user_id", F.explode(ids).alias("product_id")).dropna()
    return named.distinct().join(products.select("product_id").distinct(), "product_id", "left_semi")


def _pairs_wanted(baskets: DataFrame) -> DataFrame:
    """(a, b, users) that want both, a before b; users with equal baskets are merged first."""
    merged = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    firsts = merged.select("basket", "n", F.posexplode("basket").alias("at", "a"))
    rest = F.slice("basket", F.col("at") + 2, F.size("basket"))
    return firsts.select("a", F.explode(rest).alias("b"), "n").groupBy("a", "b").agg(F.sum("n").alias("users"))


def affinities(ids: np.ndarray, wanted_by: np.ndarray, pairs: pa.Table) -> np.ndarray:
    """How likely a user who wants the product of a row is to want that of a column.

    Products that no user wants together still get a little if others link them.
    """
    a, b, users = (pairs.column(c).to_numpy() for c in ("a", "b", "users"))
    together = np.zeros((len(ids), len(ids)), np.float32)
    together[np.searchsorted(ids, a), np.searchsorted(ids, b)] = users
    near = (together + together.T) / np.maximum(wanted_by, 1)[:, None].astype(np.float32)
    linked = near > 0
    while True:
        farther = linked | (linked.astype(np.float32) @ linked.astype(np.float32) > 0)
        if (farther == linked).all():
            return near + np.float32(FARTHER) * linked
        linked = farther


def recommend(actions: DataFrame, products: DataFrame, cutoff: str = CUTOFF, k: int = 10) -> DataFrame:
    """``k`` products for each user that they had not wanted before ``cutoff``, the best first.

    Only actions of earlier dates count.  A product is rated by how many of those who want one of
    the user's products want it too, and by how many users want it at all if it is linked to these.
    Users who want nearly the whole catalogue get what is left of it.  Of a catalogue with over
    ``MOST_PRODUCTS`` products those that most users want take part.
    """
    wanted = wanted_products(actions.where(F.col("date") < cutoff), products)
    counts = wanted.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    catalogue = (products.select("product_id").dropna().distinct().join(counts, "product_id", "left").fillna(0, ["n"])
                 .orderBy(F.desc("n"), "product_id").limit(MOST_PRODUCTS))
    known = catalogue.toArrow().sort_by("product_id")
    ids, wanted_by = known.column("product_id").to_numpy(), known.column("n").to_numpy()
    baskets = wanted.groupBy("user_id").agg(F.array_sort(F.collect_list("product_id")).alias("basket"))
    usual = F.array_intersect("basket", F.lit(ids.tolist()).cast("array<bigint>"))
    near = affinities(ids, wanted_by, _pairs_wanted(baskets.select(usual.alias("basket"))).toArrow())
    popular = (wanted_by / max(wanted_by.sum(), 1)).astype(np.float32)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = []
            for basket in batch.column("basket"):
                own = np.asarray(basket.values)
                at = np.searchsorted(ids, own[np.isin(own, ids)])
                likely = near[at].sum(0)
                scores = likely + COMMON_TASTE * popular * (likely > 0) + FARTHER * FARTHER * popular
                scores[at] = -1
                order = np.argsort(-scores, kind="stable")[:k]
                best.append(ids[order[scores[order] >= 0]])
            yield pa.RecordBatch.from_arrays([batch.column("user_id"), pa.array(best, pa.list_(pa.int64()))],
                                             names=["user_id", "best"])

    rated = baskets.mapInArrow(rate, "user_id long, best array<long>")
    return (rated.select("user_id", F.posexplode("best").alias("at", "product_id"))
            .select("user_id", (F.col("at") + 1).alias("position"), "product_id"))


def run_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend(read_table(spark, data_dir, "user_actions"), read_table(spark, data_dir, "product_info"))
