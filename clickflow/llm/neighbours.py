"""Nearest vectors by inner product, found by counting collisions.

Every vector is projected on a few dozen random lines, and each line keeps its values in
one sorted array.  A query opens a window around its own value on every line and widens all
of them step by step.  A vector that lies in enough windows is probably near and is
verified with the true inner product; the search ends once enough verified vectors are
nearer than what the windows cover.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import read_corpus

NEAREST = 20
QUERY_EVERY = 20
LINES = 64
COLLISIONS = 40          # of LINES; a vector at the covered distance has 44 on average
FIRST_RADIUS, WIDEN = 0.75, 1.25
BLOCK_ROWS, BLOCK_QUERIES = 32_768, 4_096   # a vector is indexed once for so many queries
SEED = 7

_APART = 16.0            # more than two values on one line can differ


class CollisionIndex:
    """Sorted projections of the rows of ``vectors``, none longer than ``longest``."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.vectors = vectors
        self.lines = np.random.default_rng(SEED).standard_normal((vectors.shape[1] + 1, LINES))
        # One more component gives all vectors the same length, so the nearest point on the
        # sphere is the one with the largest inner product.
        scaled = vectors / longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(1)))
        values = np.clip(np.column_stack([scaled, rest]) @ self.lines, -7, 7).T
        self.order = np.argsort(values, axis=1, kind="stable")
        self.base = np.arange(LINES) * _APART
        self.sorted = (np.take_along_axis(values, self.order, 1) + self.base[:, None]).ravel()
        self.order = self.order.ravel()
        self.longest = longest

    def search(self, query: np.ndarray, k: int, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and inner products of verified vectors, the ``k`` nearest among them."""
        n, length = len(self.vectors), np.linalg.norm(query)
        centre = np.clip((query / length) @ self.lines[:-1], -7, 7) + self.base
        low = high = np.searchsorted(self.sorted, centre)
        first, last = np.arange(LINES) * n, np.arange(1, LINES + 1) * n
        counts, scores = np.zeros(n, np.int64), np.full(n, -np.inf)
        verified = skip.copy()
        radius = FIRST_RADIUS
        while True:
            below = np.maximum(np.searchsorted(self.sorted, centre - radius), first)
            above = np.minimum(np.searchsorted(self.sorted, centre + radius, "right"), last)
            below, above = np.minimum(below, low), np.maximum(above, high)
            fresh = [self.order[a:b] for a, b in zip([*below, *high], [*low, *above]) if b > a]
            if fresh:
                counts += np.bincount(np.concatenate(fresh), minlength=n)
            low, high = below, above
            new = np.nonzero((counts >= COLLISIONS) & ~verified)[0]
            scores[new] = np.einsum("ij,j->i", self.vectors[new], query)
            verified[new] = True
            # Unit vectors at distance r have an inner product of 1 - r * r / 2.
            covered = (1 - radius * radius / 2) * self.longest * length
            if (scores >= covered).sum() >= k or verified.all():
                found = np.nonzero(np.isfinite(scores))[0]
                return found, scores[found]
            radius *= WIDEN


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) without null, zero or non-finite vectors."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
            .where(~bad & F.exists("vector", lambda x: x != 0)))


def _matrix(table: pa.Table) -> np.ndarray:
    return np.array(table.column("vector").combine_chunks().flatten(), np.float64).reshape(table.num_rows, -1)


def nearest_vectors(vectors: DataFrame, k: int = NEAREST, every: int = QUERY_EVERY) -> DataFrame:
    """The ``k`` nearest found of each vector whose id is divisible by ``every``.

    Returns (query_id, rank, vec_id, score), nearest first and equal scores by vec_id.  Rows
    with the query's own id are no candidates.  Vectors of another size than most take no
    part.  Blocks of queries meet blocks of vectors, so no task grows with the table.
    """
    vectors = usable(vectors)
    sizes = vectors.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).alias("longest"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    size, n, longest = most or (0, 0, 1.0)
    vectors = vectors.where(F.size("vector") == size)
    blocks, groups = -(-n // BLOCK_ROWS) or 1, -(-n // (every * BLOCK_QUERIES)) or 1
    number = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    rows = vectors.select("vec_id", "vector", number(blocks).alias("block"), each(groups).alias("group"))
    queries = vectors.where(F.col("vec_id") % every == 0).select(
        "vec_id", "vector", number(groups).alias("group"), each(blocks).alias("block"))

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if rows.num_rows and queries.num_rows:
            ids = rows.column("vec_id").to_numpy()
            index = CollisionIndex(_matrix(rows), longest)
            for query_id, query in zip(queries.column("vec_id").to_numpy(), _matrix(queries)):
                at, scores = index.search(query, k, ids == query_id)
                best = np.lexsort((ids[at], -scores))[:k]
                out.append((np.full(len(best), query_id), ids[at[best]], scores[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    found = rows.groupBy("block", "group").cogroup(queries.groupBy("block", "group")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_vectors(read_corpus(spark, data_dir, "embeddings"))
