"""Find every run of ``length`` units that occurs more than once in a corpus, exactly.

Texts are sequences of units (bytes or words). Looking at every position of every text
in Spark would shuffle many times the corpus, so positions are decided in three steps:

1. *Anchors.* In every ``window`` neighbouring short runs of ``short`` units the one with
   the smallest fingerprint is an anchor. A long run contains an anchor that depends on
   its own units alone, so equal long runs have equal anchors. If an anchor is unique, no long
   run around it repeats, and it is dropped.
2. *Paths.* If an anchor's surroundings, wide
   enough for every long run around it, occur elsewhere as a whole, all of these runs repeat.
   Both are decided without looking at the long runs.
3. *Branches.* Only where an anchor occurs in differing surroundings, the long runs around it are
   fingerprinted and grouped one by one, once for each kind of surroundings.

Groups are counted with partial aggregation and joined back, so a run that a third of all
documents share never meets in one task. Equality is equality of 64-bit fingerprints at two
lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import written
from tillroll.llm.textarrays import byte_arrays, run_ranks, sliding_all, sliding_least

#: Documents whose results are sent to Spark together.
_BATCH = 500

#: Documents whose anchors form a block, and characters of text for which one part of all anchors is compared.
_BLOCK = 2_500
PART_CHARS = 32_000_000


@dataclass(frozen=True)
class RunRule:
    """What counts as a repeat.

    units: text bytes -> one fingerprint per unit. length: units of a run. short, window: size
    of anchors and how many neighbouring ones compete. earlier: a run counts only if it also
    occurs in a document with a smaller id; otherwise any other occurrence counts.
    """

    units: Callable[[np.ndarray], np.ndarray]
    length: int
    short: int
    window: int
    earlier: bool

    @property
    def lead(self) -> int:
        """Units between the start of a run and the window that holds its middle anchor."""
        return (self.length - self.short - self.window + 1) // 2

    @property
    def left(self) -> int:
        """Most units of a run before its middle anchor."""
        return self.lead + self.window - 1

    @property
    def right(self) -> int:
        """Most units of a run from its middle anchor on."""
        return self.length - self.lead


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _column(parts: list[np.ndarray], kind) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, kind)


def _anchors(rule: RunRule, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of a text's anchors and of their surroundings; which anchor each window has."""
    ranks = run_ranks(units, rule.short)
    least = sliding_least(ranks, rule.window)
    new = np.concatenate(([True], least[1:] != least[:-1]))
    chosen = least[new]
    padded = np.concatenate((np.zeros(rule.left, np.uint64), units, np.zeros(rule.right, np.uint64)))
    return ranks[chosen], run_ranks(padded, rule.left + rule.right)[chosen], np.cumsum(new) - 1


def _find_anchors(rule: RunRule, parts: int):
    """Blocks of anchors: their fingerprints, surroundings and documents, in order of part and fingerprint."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for whole in batches:
            for at in range(0, whole.num_rows, _BLOCK):
                batch = whole.slice(at, _BLOCK)
                keys, around, ids = [], [], []
                for doc, text in zip(batch.column(0).to_pylist(), byte_arrays(batch.column(1)), strict=True):
                    units = rule.units(text)
                    if len(units) >= rule.length:
                        key, near, _ = _anchors(rule, units)
                        keys.append(key)
                        around.append(near)
                        ids.append(np.full(len(key), doc, np.int64))
                key = _column(keys, np.uint64)
                order = np.lexsort((key, key % np.uint64(parts)))
                columns = (_signed(key[order]), _signed(_column(around, np.uint64)[order]), _column(ids, np.int64)[order])
                yield pa.record_batch([pa.array([block]), *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns)], names=["block", "anchors", "arounds", "docs"])
                block += 1

    return find


def _distinct(anchors: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a block: its distinct anchors, where each part begins among them, and these parts."""
    distinct = anchors[np.append(True, anchors[1:] != anchors[:-1])[: len(anchors)]]
    part, starts = np.unique(distinct.view(np.uint64) % np.uint64(parts), return_index=True)
    return distinct, np.append(starts, len(distinct)), part.astype(np.int32)


def anchors(docs: DataFrame, rule: RunRule, part_chars: int = PART_CHARS) -> DataFrame:
    """(anchor, around, doc_id): fingerprints of anchors that occur more than once, and of their surroundings.

    Blocks of texts send their distinct anchors, and get back which of them other blocks have too. Most
    anchors occur once, and nothing else of them is moved.
    """
    parts = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // part_chars + 1
    blocks = written(docs.select("doc_id", "text").mapInArrow(_find_anchors(rule, parts), "block long, anchors array<long>, arounds array<long>, docs array<long>"), "anchor-blocks")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, values in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                distinct, starts, part = _distinct(values.values.to_numpy(), parts)
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(distinct))
                yield pa.record_batch([pa.array(np.full(len(part), block)), pa.array(part), lists], names=["block", "part", "anchors"])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        lists = table.column("anchors").combine_chunks()
        _, which, n = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = np.split(n[which] > 1, np.cumsum(lists.value_lengths().to_numpy())[:-1])
        return pa.table([table.column("block"), table.column("part"), pa.array([np.packbits(s).tobytes() for s in shared], pa.binary())], names=["block", "part", "shared"])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                anchor, around, doc = (batch.column(c)[row].values.to_numpy() for c in (0, 1, 2))
                masks = sorted(batch.column(3)[row].as_py(), key=lambda m: m["part"])
                distinct, starts, _ = _distinct(anchor, parts)
                shared = np.concatenate([np.unpackbits(np.frombuffer(m["shared"], np.uint8), count=size) for m, size in zip(masks, np.diff(starts), strict=True)])
                new = np.append(True, anchor[1:] != anchor[:-1])
                n = np.diff(np.append(np.flatnonzero(new), len(anchor)))
                kept = np.repeat((shared > 0) | (n > 1), n)
                yield pa.record_batch([pa.array(x[kept]) for x in (anchor, around, doc)], names=["anchor", "around", "doc_id"])

    shared = blocks.select("block", "anchors").mapInArrow(send, "block long, part int, anchors array<long>").groupBy("part").applyInArrow(compare, "block long, part int, shared binary")
    masks = written(shared, "shared-anchors").groupBy("block").agg(F.collect_list(F.struct("part", "shared")).alias("masks"))
    return blocks.join(masks, "block").select("anchors", "arounds", "docs", "masks").mapInArrow(keep, "anchor long, around long, doc_id long")


def repeated_anchors(found: DataFrame, rule: RunRule) -> DataFrame:
    """(around, n, first_doc, branching): each kind of surroundings of anchors that repeat."""
    kinds = found.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    kinds = written(kinds, "surroundings")
    repeated = kinds.groupBy("anchor").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("kinds"), F.min("first_doc").alias("low"), F.max("last_doc").alias("high"))
    repeated = repeated.where("low < high" if rule.earlier else "all > 1").select("anchor", (F.col("kinds") > 1).alias("branching"))
    return kinds.join(repeated, "anchor").select("around", "n", "first_doc", "branching")


def _judge(rule: RunRule, units: np.ndarray, known: np.ndarray, sure: np.ndarray, open_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each long run of a document: does it repeat for sure, and must it be looked at?

    known: surroundings of the document's repeated anchors, sorted; sure, open_: the same of the
    runs within them.
    """
    n = len(units) - rule.length + 1
    _, around, of = _anchors(rule, units)
    at = np.minimum(np.searchsorted(known, around), len(known) - 1)
    repeats = known[at] == around
    possible = sliding_all(repeats[of], len(of) - n + 1)
    middle = of[rule.lead : rule.lead + n]
    return possible & sure[at][middle], possible & open_[at][middle]


def repeated_runs(docs: DataFrame, rule: RunRule) -> DataFrame:
    """(doc_id, starts): per document the sorted positions of runs that repeat and cover all of
    its repeated text; neighbouring positions are at most ``length`` apart within a stretch.

    Documents without a repeat have no row.
    """
    found = written(anchors(docs, rule), "anchors")
    repeated = written(repeated_anchors(found, rule), "repeated-anchors")
    sure = F.col("first_doc") < F.col("doc_id") if rule.earlier else F.col("n") > 1
    open_ = F.col("branching") & (F.col("first_doc") == F.col("doc_id"))
    known = (
        found.select("around", "doc_id")
        .join(repeated, "around")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("around", sure.alias("sure"), open_.alias("open"))).alias("known"))
    )
    texts = docs.select("doc_id", "text").join(known, "doc_id").select("doc_id", "text", "known.around", "known.sure", "known.open")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _BATCH):
                batch = whole.slice(start, _BATCH)
                ids, keys, places, sure = [], [], [], []
                rows = zip(batch.column(0).to_pylist(), byte_arrays(batch.column(1)), batch.column(2), batch.column(3), batch.column(4), strict=True)
                for doc, text, around, certain, undecided in rows:
                    around = around.values.to_numpy().view(np.uint64)
                    order = np.argsort(around)
                    units = rule.units(text)
                    yes, open_ = _judge(rule, units, around[order], *(x.values.to_numpy(zero_copy_only=False)[order] for x in (certain, undecided)))
                    yes, open_ = spread(np.flatnonzero(yes), rule.length), np.flatnonzero(open_)
                    ranks = run_ranks(units, rule.length)[open_] if len(open_) else np.empty(0, np.uint64)
                    clear = np.append([0], np.cumsum(~covered(len(units), yes, rule.length)))
                    asks = clear[open_ + rule.length] > clear[open_]
                    ids.append(np.full(len(yes) + len(open_), doc, np.int64))
                    places += [yes, np.where(asks, open_, -1)]
                    keys += [np.zeros(len(yes), np.uint64), ranks]
                    sure += [np.ones(len(yes), bool), np.zeros(len(open_), bool)]
                yield pa.record_batch(
                    [pa.array(_column(ids, np.int64)), pa.array(_column(places, np.int64).astype(np.int32)), pa.array(_signed(_column(keys, np.uint64))), pa.array(_column(sure, bool))],
                    names=["doc_id", "start", "run", "sure"],
                )

    # Open runs whose units are all covered already have start -1: they only count for others.
    judged = written(texts.mapInArrow(judge, "doc_id long, start int, run long, sure boolean"), "judged-runs")
    open_runs = judged.where("not sure").select("doc_id", "start", "run")
    groups = open_runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    groups = written(groups.where("first_doc < last_doc" if rule.earlier else "n > 1").select("run", "first_doc"), "repeated-runs")
    hits = open_runs.where("start >= 0").join(groups, "run")
    if rule.earlier:
        hits = hits.where("first_doc < doc_id")
    starts = judged.where("sure").select("doc_id", "start").unionByName(hits.select("doc_id", "start"))
    return starts.groupBy("doc_id").agg(F.array_sort(F.collect_list("start")).alias("starts"))


def spread(starts: np.ndarray, length: int) -> np.ndarray:
    """Fewer starts whose runs cover the same units: ends of each stretch and steps of ``length`` within."""
    if not len(starts):
        return starts
    first = np.concatenate(([True], starts[1:] != starts[:-1] + 1))
    last = np.append(first[1:], True)
    begin = starts[first]
    offset = starts - np.repeat(begin, np.diff(np.append(np.flatnonzero(first), len(starts))))
    return starts[first | last | (offset % length == 0)]


def covered(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``n`` units lie in a run of ``length`` that begins at one of ``starts``."""
    marks = np.zeros(n + 1, np.int32)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + length, -1)
    return np.cumsum(marks[:-1]) > 0
