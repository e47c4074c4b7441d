"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

A shingle is five consecutive words; it weighs its count in the document times the mean
inverse document frequency of its words, which counts all documents. Improved consistent weighted sampling draws one
shingle per hash function so that two documents draw the same one with a probability equal
to their weighted Jaccard similarity. Bands of draws give candidate pairs, which are
verified on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.tables import read_table, written
from tillroll.llm.textarrays import byte_arrays, mixed, run_ranks, word_bounds, word_ranks

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, ROWS = 12, 4

#: Characters of text that a task holds at once.
BLOCK_CHARS = 8_000_000

#: Shingles that are hashed at once.
_CHUNK = 1024

#: Documents of a bucket that are compared in one task; larger buckets are split into tiles of
#: pairs of parts.
_TILE_ROWS = 500

#: Sums of weights by which most pairs are told apart without looking at their shingles.
_FOLDS = 1024


class Draws:
    """Random numbers of consistent weighted sampling, by hash function and 16 bits of the shingle."""

    def __init__(self, count: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.turn = rng.integers(1, 2**62, (count, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.rate = rng.gamma(2, 1, 1 << 16).astype(np.float32)
        cost = np.log(rng.gamma(2, 1, 1 << 16)).astype(np.float32)
        self.shift = rng.random(1 << 16, np.float32)
        self.inverse = 1 / self.rate
        self.base = cost + self.rate * (self.shift - 1)

    def __call__(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One fingerprint of (shingle, weight level) per hash function."""
        lows, picks = [], []
        logs = np.log(weights).astype(np.float32)
        for at in range(0, len(shingles), _CHUNK):
            own = shingles[at : at + _CHUNK]
            place = own * self.turn
            place >>= np.uint64(48)
            place = place.view(np.int64)
            level = self.inverse.take(place, mode="clip")  # always in range; clip is the faster mode
            level *= logs[at : at + _CHUNK]
            level += self.shift.take(place, mode="clip")
            np.floor(level, out=level)
            value = self.base.take(place, mode="clip")
            value -= self.rate.take(place, mode="clip") * level
            best = value.argmin(1)
            rows = np.arange(len(best))
            lows.append(value[rows, best])
            picks.append(mixed(own[best] ^ (level[rows, best].astype(np.int64).view(np.uint64) << np.uint64(40))))
        best = np.argmin(lows, 0)
        return np.array(picks)[best, np.arange(len(best))]


def word_levels(n: np.ndarray, total: int) -> np.ndarray:
    """Inverse document frequencies of words in ``n`` of ``total`` documents, in tenths: one byte each."""
    return np.minimum(np.rint(10 * (1 + np.log(total / n))), 255).astype(np.uint8)


def words_of(text: np.ndarray) -> np.ndarray:
    """Fingerprints of a text's words."""
    return word_ranks(text, *word_bounds(text))


def weighted_shingles(words: np.ndarray, levels: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted fingerprints of the shingles of a text's ``words``, and their weights. A shorter text is one shingle.
    levels: the inverse document frequency of each word, in tenths."""
    size = min(size, len(words))
    if not size:
        return words, np.empty(0)
    shingles, first, n = np.unique(run_ranks(words, size), return_index=True, return_counts=True)
    sums = np.cumsum(np.append(0, levels.astype(np.int64)))
    return shingles, n * (sums[first + size] - sums[first]) / (10 * size)


def _shingles_of(texts: pa.Array, levels: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for text, level in zip(byte_arrays(texts), levels, strict=True):
        yield weighted_shingles(words_of(text), np.frombuffer(level.as_py() or b"", np.uint8))


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Of each document (doc_id, text): levels of its words, a fingerprint of all its shingles, and its bands of draws.

    Document frequencies count all documents. Blocks of texts look up those of their own words, so no
    task and no broadcast holds the vocabulary. Texts without words have null fingerprints.
    """
    total, chars = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(chars // BLOCK_CHARS + 1)).cast("int"))

    def count(key: tuple, table: pa.Table) -> pa.Table:
        words = [np.unique(words_of(t)) for b in table.to_batches() for t in byte_arrays(b.column("text"))]
        word, n = np.unique(np.concatenate([np.empty(0, np.uint64), *words]), return_counts=True)
        return pa.table([pa.array(np.full(len(word), key[0].as_py(), np.int32)), pa.array(word.view(np.int64)), pa.array(n)], names=["block", "word", "n"])

    found = written(blocks.groupBy("block").applyInArrow(count, "block int, word long, n long"), "block-words")
    frequencies = written(found.groupBy("word").agg(F.sum("n").alias("n")), "document-frequencies")
    known = found.select("block", "word").join(frequencies, "word")

    def sign(texts: pa.Table, known: pa.Table) -> pa.Table:
        draws = Draws(bands * rows)
        word = known.column("word").to_numpy().view(np.uint64)
        order = np.argsort(word)
        word, level = word[order], word_levels(known.column("n").to_numpy()[order], total)
        levels, content, signed = [], [], []
        for batch in texts.to_batches():
            for text in byte_arrays(batch.column("text")):
                words = words_of(text)
                own = level[np.searchsorted(word, words)]
                shingles, weights = weighted_shingles(words, own)
                levels.append(own.tobytes())
                if not len(shingles):
                    content.append(None)
                    signed.append(None)
                    continue
                content.append(int(mixed(shingles * np.uint64(3) + weights.astype(np.float32).view(np.uint32)).sum().view(np.int64)))
                signed.append(run_ranks(draws(shingles, weights), rows)[::rows].view(np.int64))
        columns = [texts.column("doc_id"), pa.array(levels, pa.binary()), pa.array(content, pa.int64()), pa.array(signed, pa.list_(pa.int64()))]
        return pa.table(columns, names=["doc_id", "levels", "content", "bands"])

    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(sign, "doc_id long, levels binary, content long, bands array<long>")


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets of shingles."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def links_across(members: DataFrame, docs: DataFrame, min_similarity: float) -> DataFrame:
    """Links (a, b) between groups that share a bucket.

    members: band, value, first_id and group_id of each class in each bucket. Buckets of one group
    have nothing left to find. In the others all members of different groups are compared; groups
    that get linked count as one from then on.
    """
    bucket = ["band", "value"]
    several = members.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n"), F.min("group_id").alias("low"), F.max("group_id").alias("high")).where("low < high")
    several = written(several.select(*bucket, F.ceil(F.col("n") / _TILE_ROWS).cast("int").alias("parts")), "open-buckets")
    tiles = (
        members.join(several, bucket)
        .withColumn("part", F.pmod(F.xxhash64("first_id"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(*bucket, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "first_id", "group_id")
    )

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        ids, part = table.column("first_id").to_numpy(), table.column("part").to_numpy()
        group = table.column("group_id").to_numpy().copy()
        own = [s for b in table.to_batches() for s in _shingles_of(b.column("text"), b.column("levels"))]
        total = np.array([weights.sum() for _, weights in own])
        folded = np.array([np.bincount((s % np.uint64(_FOLDS)).astype(np.int64), w, _FOLDS) for s, w in own], np.float32)
        across = key[2] != key[3]
        found = []
        for i in range(len(ids)):
            differ = group[i + 1 :] != group[i]
            if across:
                differ &= part[i + 1 :] != part[i]
            rest = i + 1 + np.flatnonzero(differ)
            # Sums over shingles share at least as much weight as the shingles do.
            most = np.minimum(folded[i], folded[rest]).sum(1) * 1.001
            for j in rest[most * (1 + min_similarity) >= min_similarity * (total[i] + total[rest])]:
                if group[i] != group[j] and similarity(own[i], own[j]) >= min_similarity:
                    found.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        return pa.table(list(np.array(found, np.int64).reshape(-1, 2).T), names=["a", "b"])

    texts = tiles.join(docs, F.col("first_id") == F.col("doc_id")).drop("doc_id")
    return texts.groupBy(*bucket, "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Groups of documents (doc_id, text) that are linked by a similarity of ``min_similarity`` or more.

    Documents with the same shingles are one class from the start. In each bucket of a band, all
    classes are compared with the bucket's smallest class and with two drawn by hash; where that
    leaves several groups in a bucket, these are compared with each other. So every link between
    documents that share a bucket counts. Null texts and texts without words are like no other.
    doc_id is not null and occurs once.

    Returns doc_id, group_id (smallest doc_id of the group) and kept (whether that is its own).
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = written(signatures(docs, bands, rows), "signatures")
    classes = signed.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"))
    classes = written(classes, "text-classes")
    placed = classes.select("first_id", F.posexplode("bands").alias("band", "value"))
    drawn = [F.min_by("first_id", F.xxhash64(F.lit(k), "first_id")).alias(f"drawn{k}") for k in (1, 2)]
    buckets = placed.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n"), F.min("first_id").alias("drawn0"), *drawn).where("n > 1")
    met = placed.join(written(buckets, "buckets"), ["band", "value"]).select("first_id", F.explode(F.array("drawn0", "drawn1", "drawn2")).alias("other"))
    pairs = written(met.where("first_id <> other").selectExpr("least(first_id, other) a", "greatest(first_id, other) b").distinct(), "candidate-pairs")

    # Written, so that Spark knows how small it is before it moves any text.
    members = written(pairs.selectExpr("a doc_id").unionByName(pairs.selectExpr("b doc_id")).distinct(), "candidates")
    levels = signed.select("doc_id", "levels").join(members, "doc_id")
    texts = written(docs.join(members, "doc_id").join(levels, "doc_id"), "candidate-texts")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (_shingles_of(batch.column(f"text_{x}"), batch.column(f"levels_{x}")) for x in "ab")
            near = [similarity(a, b) >= min_similarity for a, b in zip(first, second, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    both = pairs.join(texts.selectExpr("doc_id a", "text text_a", "levels levels_a"), "a").join(texts.selectExpr("doc_id b", "text text_b", "levels levels_b"), "b")
    links = both.mapInArrow(verify, "a long, b long")
    joined = connected_components(links)
    members = placed.join(joined, F.col("first_id") == F.col("node"), "left").select("band", "value", "first_id", F.coalesce("component", "first_id").alias("group_id"))
    more = links_across(members, texts, min_similarity)
    groups = connected_components(joined.selectExpr("node a", "component b").unionByName(more))
    groups = classes.join(groups, F.col("first_id") == F.col("node"), "left").select("content", F.coalesce("component", "first_id").alias("group_id"))
    return (
        signed.select("doc_id", "content")
        .join(written(groups, "text-groups"), "content", "left")
        .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
        .withColumn("kept", F.col("doc_id") == F.col("group_id"))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal documents, and which one of each to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
