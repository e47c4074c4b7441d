"""Mix sources to target weights by systematic sampling.

Each document of a source is expected in the mix ``target / source size`` times. Laid end
to end, these expectations form a line per source; with one random offset, a document is
taken once for each whole number that falls into its part. Documents lie on the line in
order of size, so every stretch of it holds like documents and the words taken come close
to the target. The place on the line comes from counts of small groups, so that a source
with most of the rows is never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, written

SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 17

#: Rows of one size class that share a sort, on average.
_GROUP_ROWS = 20_000


def n_words(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code point order, null last, get the weights in turn. The targets share the
    total size by weight, but stop at ``max_repeats`` times the source's size; the excess is
    shared again by weight. In other words, target = min(max_repeats * size, weight * level)
    for the one level at which the targets add up to the total. Sources fill up in order of
    cap / weight, so the level is the first one that the next source can hold.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy("ratio", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return (
        per_source.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap")).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """How often to take each document of ``docs`` (doc_id, source, text): column ``copies``.

    Returns doc_id, size (words), source_size, target, copies and taken (words taken). Null
    and empty texts have size 0, and null is a source of its own. A table without words gets
    targets of 0 and no copies. doc_id is not null and occurs once. The same rows and seed give
    the same mix.
    """
    sizes = written(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "document-sizes")
    groups = sizes.count() // _GROUP_ROWS + 1
    placed = sizes.withColumn("size_class", F.floor(F.log2(F.col("size") + F.lit(1.0)) * 16).cast("int")).withColumn(
        "part", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(groups))
    )
    keys = ["source", "size_class", "part"]
    line = Window.partitionBy("source").orderBy("size_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("before", F.coalesce(F.sum("n").over(line), F.lit(0)))
    targets = source_targets(sizes, weights, max_repeats)
    starts = before.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))).select("b.*", "source_size", "target")
    starts = written(starts.withColumnsRenamed({k: f"at_{k}" for k in keys}), "mixing-groups")

    within = Window.partitionBy(*keys).orderBy("size", F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id")
    rank = F.col("before") + F.col("rank")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed + 2), "source"), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(rank * expected + offset) - F.floor((rank - 1) * expected + offset)
    same = F.col("source").eqNullSafe(F.col("at_source")) & (F.col("size_class") == F.col("at_size_class")) & (F.col("part") == F.col("at_part"))
    return (
        placed.withColumn("rank", F.row_number().over(within))
        .join(starts, same)
        .withColumn("copies", F.least(copies, F.lit(max_repeats)).cast("long"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("copies")
