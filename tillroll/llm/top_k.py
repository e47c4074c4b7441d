"""Exact top-k search by inner product, with ball trees and branch and bound.

Vectors are dealt into shards, queries into blocks. In each shard a ball tree bounds the
inner product of a query with all vectors of a ball by ``q . centre + |q| * radius``. The
more promising ball is searched first, and balls that can't beat the query's current k-th
score are skipped. The first shard's k-th scores are shared with all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, written

#: Vectors of a shard, queries of a block, vectors of a leaf.
SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 20_000, 2_000, 200

_NONE = -(1 << 62)


class BallTree:
    def __init__(self, vectors: np.ndarray, ids: np.ndarray, leaf: int = LEAF_ROWS):
        self.centre = vectors.mean(0)
        self.radius = float(np.sqrt(((vectors - self.centre) ** 2).sum(1).max()))
        self.parts: list[BallTree] = []
        if len(ids) > leaf and self.radius > 0:
            along = vectors @ (vectors[((vectors - self.centre) ** 2).sum(1).argmax()] - self.centre)
            order = np.argsort(along, kind="stable")
            self.parts = [BallTree(vectors[o], ids[o], leaf) for o in np.array_split(order, 2)]
        else:
            order = np.argsort(ids)
            self.vectors, self.ids = vectors[order], ids[order]

    def bound(self, q: np.ndarray, length: np.ndarray) -> np.ndarray:
        """At least the inner product with any vector of the ball, with room for rounding."""
        b = q @ self.centre + length * self.radius
        return b + 1 + 1e-9 * np.abs(b)

    def search(self, top: TopK, rows: np.ndarray) -> None:
        """Improve the results of queries ``rows``."""
        if not len(rows):
            return
        if not self.parts:
            top.offer(rows, top.q[rows] @ self.vectors.T, self.ids)
            return
        bounds = [p.bound(top.q[rows], top.length[rows]) for p in self.parts]
        left = bounds[0] >= bounds[1]
        for part, bound, first in zip(self.parts, bounds, (left, ~left), strict=True):
            part.search(top, rows[first & (bound >= top.least(rows))])
        for part, bound, first in zip(self.parts, bounds, (left, ~left), strict=True):
            part.search(top, rows[~first & (bound >= top.least(rows))])


class TopK:
    """The k best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, q: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int):
        self.q, self.own, self.floor = q, own, floor
        self.length = np.sqrt((q**2).sum(1))
        self.scores, self.ids = np.full((len(q), k), _NONE), np.full((len(q), k), np.iinfo(np.int64).max)

    def least(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[rows, -1], self.floor[rows])

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = scores.astype(np.int64)
        scores[self.own[rows][:, None] == ids] = _NONE
        better = (scores >= self.least(rows)[:, None]).any(1)
        rows, scores = rows[better], scores[better]
        k = self.scores.shape[1]
        scores = np.concatenate((self.scores[rows], scores), 1)
        ids = np.concatenate((self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))), 1)
        best = np.lexsort((ids, -scores), axis=-1)[:, :k]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def whole_vector(v: Column) -> Column:
    """Neither null nor empty nor holding a null or non-finite component."""
    return v.isNotNull() & (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    return pa.concat_arrays(table.column(name).chunks).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(table.num_rows, -1)


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, all if there are fewer.

    Both tables have vec_id (unique) and vector (array of whole numbers, none null, so small
    that sums of products stay below 2**53). Only vectors of the query's length count, and not
    the one with its own vec_id. Returns query_id, rank (from 1), vec_id and score; ties go to
    the smaller vec_id.
    """
    shards = vectors.count() // SHARD_ROWS + 1
    blocks = queries.count() // BLOCK_ROWS + 1
    keys = ["dims", "shard", "block"]
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    data = vectors.select("vec_id", "vector", F.size("vector").alias("dims"), place(shards).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.size("vector").alias("dims"), place(blocks).alias("block"))

    def search(asked: pa.Table, found: pa.Table) -> pa.Table:
        rows: list[np.ndarray] = [np.empty(0, np.int64)] * 3
        if asked.num_rows and found.num_rows:
            own = asked.column("query_id").to_numpy()
            top = TopK(_matrix(asked, "query"), own, asked.column("least").to_numpy(), k)
            BallTree(_matrix(found, "vector"), found.column("vec_id").to_numpy()).search(top, np.arange(len(own)))
            some = top.scores > _NONE
            rows = [np.repeat(own, k).reshape(-1, k)[some], top.ids[some], top.scores[some]]
        return pa.table(rows, names=["query_id", "vec_id", "score"])

    def run(asked: DataFrame, data: DataFrame) -> DataFrame:
        return asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = written(run(asked.withColumn("shard", F.lit(0)).withColumn("least", F.lit(_NONE + 1)), data.where("shard = 0")), "first-shard")
    known = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("least"))
    rest = asked.join(known, "query_id", "left").withColumn("least", F.coalesce("least", F.lit(_NONE + 1)))
    if shards > 1:
        first = first.unionByName(run(rest.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards - 1)))), data.where("shard > 0")))
    return first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """For each ``every``-th embedding, the ``k`` others with the highest inner product of components
    in 256ths, rounded down. Vectors with null or non-finite components take no part."""
    vectors = read_table(spark, data_dir, "embeddings").where(whole_vector(F.col("embedding")))
    whole = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_inner_products(whole.where(F.col("vec_id") % every == 0), whole, k)
