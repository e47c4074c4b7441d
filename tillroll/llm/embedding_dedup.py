"""Near-duplicate embeddings by cross-polytope hashing.

A fast pseudo-random rotation (three rounds of random signs and a Hadamard transform) turns
near vectors alike; the axis to which a rotated vector lies nearest is its hash. Two hashes
make a code. Each vector lies in the buckets of its own code and of the two next best codes,
in several tables. All vectors of a bucket are compared exactly; a pair that shares several
buckets counts in the first one only, so no list of pairs is ever built.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.tables import read_table, written
from tillroll.llm.top_k import whole_vector

MIN_COSINE = 0.95
TABLES = 5

#: Rows compared at once; larger buckets are split into tiles of pairs of parts.
_TILE_ROWS = 1_000
_GROUP_ROWS = 20_000


def _rotated(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    n, size = x.shape
    for s in signs:
        x = x * s
        step = 1
        while step < size:
            x = x.reshape(n, -1, 2, step)
            x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), 2)
            step *= 2
        x = x.reshape(n, size)
    return x


def polytope_codes(x: np.ndarray, tables: int, seed: int = 7) -> np.ndarray:
    """Codes of each row of ``x``: three per table, the vector's own and two that change one hash
    to the next nearest axis."""
    size = 1 << max(1, (x.shape[1] - 1).bit_length())
    padded = np.zeros((len(x), size))
    padded[:, : x.shape[1]] = x
    rng = np.random.default_rng([seed, size])
    out = []
    for table in range(tables):
        near = []
        for _ in range(2):
            y = _rotated(padded, rng.choice([-1.0, 1.0], (3, size)))
            two = np.argpartition(-np.abs(y), 1, axis=1)[:, :2]
            values = np.take_along_axis(y, two, 1)
            swap = np.abs(values[:, 1]) > np.abs(values[:, 0])
            axes = two * 2 + (values < 0)
            axes[swap] = axes[swap, ::-1]
            near.append(axes)
        (a, a2), (b, b2) = near[0].T, near[1].T
        out += [(table * 2 * size + p) * 2 * size + q for p, q in ((a, b), (a2, b), (a, b2))]
    return np.stack(out, 1).astype(np.int64)


def _unit(column: pa.Array) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def _coded(tables: int):
    def code(batches):
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            codes = np.empty((len(dims), 3 * tables), np.int64)
            for d in np.unique(dims):
                rows = np.flatnonzero(dims == d)
                codes[rows] = polytope_codes(_unit(batch.column("vector").take(pa.array(rows))), tables)
            yield batch.append_column("codes", pa.ListArray.from_arrays(np.arange(len(dims) + 1, dtype=np.int32) * codes.shape[1], codes.ravel()))

    return code


def _linked(x: np.ndarray, codes: np.ndarray, part: np.ndarray, code: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one bucket that are near and meet in no earlier bucket."""
    left, right = [], []
    for at in range(0, len(x), 256):
        near = x[at : at + 256] @ x.T >= min_cosine
        i, j = np.nonzero(near)
        i += at
        ok = i < j
        if part.any():
            ok &= part[i] != part[j]
        i, j = i[ok], j[ok]
        first = np.full(len(i), code)
        for t in range(0, codes.shape[1], 3):
            for p in range(t, t + 3):
                for q in range(t, t + 3):
                    same = codes[i, p] == codes[j, q]
                    first[same] = np.minimum(first[same], codes[i, p][same])
        left.append(i[first == code])
        right.append(j[first == code])
    return np.concatenate(left), np.concatenate(right)


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES) -> DataFrame:
    """Links between vectors (vec_id, vector) whose cosine is at least ``min_cosine``.

    Every link returned is exact; a few near the threshold may be missed. vec_id is not null and
    occurs once. Vectors that are null, empty, zero or hold null or non-finite components link
    with nothing, nor do vectors of different lengths. Identical vectors are compared once.

    Returns vec_id, n_links (others linked directly), component_id (smallest vec_id reachable)
    and kept (whether that is its own).
    """
    usable = whole_vector(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), "vector")
    distinct = written(rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    coded = distinct.withColumn("dims", F.size("vector"))
    coded = written(coded.mapInArrow(_coded(tables), f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in coded.schema)}, codes array<long>"), "coded-vectors")

    placed = coded.withColumn("code", F.explode("codes"))
    large = placed.groupBy("dims", "code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > _TILE_ROWS)
    groups = coded.count() * 3 * tables // _GROUP_ROWS + 1
    parts = F.ceil(F.coalesce("n", F.lit(1)) / _TILE_ROWS).cast("int")
    dealt = (
        placed.join(written(large, "large-buckets"), ["dims", "code"], "left")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("first_id"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("bucket", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("code"), F.lit(groups))).otherwise(F.col("code") + groups))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("code")
        get = lambda name: table.column(name).combine_chunks()
        flat = lambda name: pa.concat_arrays(table.column(name).chunks)
        code, ids, copies = (get(c).to_numpy(zero_copy_only=False) for c in ("code", "first_id", "copies"))
        across = (get("low").to_numpy(zero_copy_only=False) != get("high").to_numpy(zero_copy_only=False)).any()
        part = get("part").to_numpy(zero_copy_only=False) + 1 if across else np.zeros(len(code), np.int32)
        x, codes = _unit(flat("vector")), flat("codes").flatten().to_numpy().reshape(len(code), -1)
        edge = np.flatnonzero(np.concatenate(([True], code[1:] != code[:-1], [True])))
        out = [np.empty((0, 3), np.int64)]
        for a, b in zip(edge[:-1], edge[1:], strict=True):
            if b - a < 2:
                continue
            i, j = _linked(x[a:b], codes[a:b], part[a:b], code[a], min_cosine)
            if not len(i):
                continue
            links = np.bincount(i, copies[a:b][j], b - a) + np.bincount(j, copies[a:b][i], b - a)
            root = ids[a:b].copy()
            while True:
                low = np.minimum(root[i], root[j])
                if (root[i] == low).all() and (root[j] == low).all():
                    break
                np.minimum.at(root, i, low)
                np.minimum.at(root, j, low)
            some = links > 0
            out.append(np.stack((ids[a:b][some], links[some].astype(np.int64), root[some]), 1))
        return pa.table(list(np.concatenate(out).T), names=["first_id", "links", "near_id"])

    found = written(dealt.groupBy("dims", "bucket", "low", "high").applyInArrow(compare, "first_id long, links long, near_id long"), "vector-links")
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.selectExpr("first_id a", "near_id b"))
    classes = distinct.join(links, "first_id", "left").join(components, F.col("first_id") == F.col("node"), "left")
    classes = written(classes.select("vector", "first_id", "copies", "links", "component"), "vector-classes")
    n_links = F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0))
    return (
        rows.join(classes, "vector", "left")
        .select("vec_id", n_links.alias("n_links"), F.coalesce("component", "first_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that say nearly the same, and which one of each to keep."""
    return near_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
