"""Score texts with a hashed maximum-entropy language model.

The probability of a word is factored: first its class, given the words before, then the
word within its class. Frequent words are classes of their own; the others are classed by
their last letters. A softmax over classes has weights for the previous class, the one
before (a skip feature) and a hash of both. It is trained on the counts of the whole corpus
by gradient steps that Spark adds up over the contexts, and texts are scored in batches.

What follows single words is learned from hashed pairs of words, neighbours and words with one
between them. Their number grows with the corpus. The more often a word was seen, the more its
pairs count against the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, written
from tillroll.llm.textarrays import byte_arrays, lowered, pair, word_bounds, word_ranks

#: Classes: frequent words, word endings, and the end of a text.
OWN, ENDINGS = 64, 64
END_CLASS = OWN + ENDINGS
CLASSES = END_CLASS + 1
#: Weight rows for hashed pairs of classes.
PAIRS = 4096
STEPS = 12

#: The classes' prediction weighs as much as so many sightings of the word before.
PRIOR = 100

#: Characters of text that a task holds at once.
BLOCK_CHARS = 8_000_000

#: Stands for the end of a text among fingerprints of words.
END_WORD = np.uint64(0xE0D0)


def held_out(doc_id: Column) -> Column:
    """A seventh of all documents, of which nothing is learned."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(7)) == 2


def _tokens(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a text's words and its end, and the classes of their endings."""
    text = lowered(text)
    starts, ends = word_bounds(text)
    last = text[ends - 1].astype(np.int64)
    last += 31 * np.where(ends - starts > 1, text[np.maximum(ends - 2, 0)], 0)
    return np.append(word_ranks(text, starts, ends), END_WORD), np.append(OWN + last * 7919 % 1009 % ENDINGS, END_CLASS)


def _classes(words: np.ndarray, endings: np.ndarray, own: np.ndarray) -> np.ndarray:
    """own: fingerprints of the frequent words, sorted; a word's place is its class."""
    if not len(own):
        return endings
    at = np.minimum(np.searchsorted(own, words), len(own) - 1)
    return np.where(own[at] == words, at, endings)


def _word_pairs(words: np.ndarray, parts: int) -> np.ndarray:
    """Of each token, its pair with the word before, then of each its pair with the one before that.
    The upper half of a number is one of ``parts``, the lower half a slot in it."""
    before = np.concatenate(([END_WORD + np.uint64(1), END_WORD], words[:-1]))
    pairs = np.concatenate((pair(before[1:], words), pair(~before[:-1], words)))
    return (pairs >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | pairs & np.uint64(0xFFFFFFFF)


def _add_up(key: tuple, table: pa.Table) -> pa.Table:
    """For each block's slots of one part, how often all blocks together saw them."""
    slots = table.column("slots").combine_chunks()
    _, place = np.unique(pc.list_flatten(slots).to_numpy(zero_copy_only=False), return_inverse=True)
    seen = np.bincount(place, pc.list_flatten(table.column("seen")).to_numpy())[place].astype(np.float32)
    ends = np.cumsum(np.append(0, pc.list_value_length(slots).to_numpy(zero_copy_only=False)))
    totals = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(seen, pa.float32()))
    return pa.table([table.column("block"), table.column("part"), totals], names=["block", "part", "totals"])


def _contexts(classes: np.ndarray) -> np.ndarray:
    """Of each token: the previous class and the one before that, as one number."""
    before = np.concatenate(([END_CLASS, END_CLASS], classes[:-1]))
    return before[1:] * CLASSES + before[:-1]


def _features(context: np.ndarray) -> np.ndarray:
    """Rows of weights that are active in each context."""
    one, two = context // CLASSES, context % CLASSES
    return np.stack((np.zeros_like(one), 1 + one, 1 + CLASSES + two, 1 + 2 * CLASSES + context * 40503 % 65521 % PAIRS))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def train_classes(counts: DataFrame, steps: int = STEPS) -> np.ndarray:
    """Weights of the class model from (context, class, n) counts.

    Each step moves a weight by how far the class was seen more often with its feature than the
    model expects, relative to both. That is a gradient step with a rate for each weight.
    """
    spark = counts.sparkSession
    weights = np.zeros((1 + 2 * CLASSES + PAIRS, CLASSES))
    rows = written(counts.groupBy("context").agg(F.collect_list("class").alias("classes"), F.collect_list("n").alias("ns")), "class-counts")

    def partial(shared):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen, expected = np.zeros((2, *shared.value.shape))
            for batch in batches:
                features = _features(batch.column(0).to_numpy())
                n = np.zeros((batch.num_rows, CLASSES))
                sizes = batch.column(1).value_lengths().to_numpy()
                n[np.repeat(np.arange(len(n)), sizes), batch.column(1).flatten().to_numpy()] = batch.column(2).flatten().to_numpy()
                likely = np.exp(_log_softmax(sum(shared.value[f] for f in features))) * n.sum(1, keepdims=True)
                for f in features:
                    np.add.at(seen, f, n)
                    np.add.at(expected, f, likely)
            some = np.flatnonzero(expected.sum(1))
            yield pa.record_batch([pa.array(some), pa.array(list(seen[some]), pa.list_(pa.float64())), pa.array(list(expected[some]), pa.list_(pa.float64()))], names=["feature", "seen", "expected"])

        return add

    for _ in range(steps):
        shared = spark.sparkContext.broadcast(weights)
        total = np.zeros((2, *weights.shape))
        for r in rows.coalesce(8).mapInArrow(partial(shared), "feature long, seen array<double>, expected array<double>").toLocalIterator():
            total[:, r.feature] += r.seen, r.expected
        seen, expected = total
        weights = weights + 0.5 * (seen - expected) / (seen + expected + 1)
        shared.destroy()
    return weights


@dataclass(frozen=True)
class ClassModel:
    own: np.ndarray
    log_class: np.ndarray
    log_mass: np.ndarray


def score_texts(docs: DataFrame, learn_from: Column, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Log10 probabilities of ``docs`` (doc_id, text) under two models learned where ``learn_from`` holds.

    A-Z are lowered; tokens are the words between ASCII white space and one end per text. Null
    texts have no words. doc_id is not null and occurs once. A word's count comes from all
    learned texts; blocks of texts look up the counts of their own words and pairs of words, so no task and no
    broadcast holds the vocabulary.

    Returns doc_id, n_tokens, n_known (tokens that were learned), train_tokens, base_score (words
    by their count plus one, all unseen words as one) and score (the class model, where unseen words
    of a class count as one, corrected by pairs of words).
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn_from, F.lit(False)).alias("learn"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = chars // block_chars + 1
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))

    def count_words(key: tuple, table: pa.Table) -> pa.Table:
        words, endings, learned, last, pairs = [], [], [], [], []
        for batch in table.to_batches():
            for text, learn in zip(byte_arrays(batch.column("text")), batch.column("learn").to_pylist(), strict=True):
                w, e = _tokens(text)
                words.append(w)
                endings.append(e.astype(np.int16))
                learned.append(np.full(len(w), learn))
                last.append(np.arange(len(w)) == max(len(w) - 2, 0) if learn else np.zeros(len(w), bool))
                pairs.append(_word_pairs(w, parts))
        word, first, inverse = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
        n = np.bincount(inverse, np.concatenate(learned)).astype(np.int64)
        n_last = np.bincount(inverse, np.concatenate(last)).astype(np.int64)
        slot, inverse = np.unique(np.concatenate(pairs), return_inverse=True)
        seen = np.bincount(inverse, np.concatenate([np.tile(k, 2) for k in learned])).astype(np.int32)
        part, starts = np.unique(slot >> np.uint64(32), return_index=True)
        ends = pa.array(np.append(starts, len(slot)), pa.int32())
        slots = pa.ListArray.from_arrays(ends, pa.array(slot.astype(np.uint32).view(np.int32)))
        seen = pa.ListArray.from_arrays(ends, pa.array(seen))

        def column(of_words: np.ndarray | None, of_parts: pa.Array | None, kind: pa.DataType) -> pa.ChunkedArray:
            return pa.chunked_array([pa.nulls(len(word), kind) if of_words is None else pa.array(of_words, kind), pa.nulls(len(part), kind) if of_parts is None else of_parts])

        return pa.table(
            {
                "block": pa.array(np.full(len(word) + len(part), key[0].as_py(), np.int32)),
                "word": column(word.view(np.int64), None, pa.int64()),
                "ending": column(np.concatenate(endings)[first].astype(np.int32), None, pa.int32()),
                "n": column(n, None, pa.int64()),
                "n_last": column(n_last, None, pa.int64()),
                "part": column(None, pa.array(part.astype(np.int32)), pa.int32()),
                "slots": column(None, slots, slots.type),
                "seen": column(None, seen, seen.type),
            }
        )

    counted = blocks.groupBy("block").applyInArrow(count_words, "block int, word long, ending int, n long, n_last long, part int, slots array<int>, seen array<int>")
    counted = written(counted, "block-words")
    found = counted.where("part is null")
    sums = [F.any_value("ending").alias("ending"), F.sum("n").alias("n"), F.sum("n_last").alias("n_last")]
    vocabulary = written(found.groupBy("word").agg(*sums).where("n > 0"), "vocabulary")
    frequent = vocabulary.where(F.col("ending") != END_CLASS).orderBy(F.desc("n"), "word").limit(OWN).select("word", "n").collect()
    own = np.sort(np.array([r.word for r in frequent], np.int64).view(np.uint64))
    tokens, types = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    mass = np.ones(CLASSES)
    for r in vocabulary.where(~F.col("word").isin([r.word for r in frequent])).groupBy("ending").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        mass[r.ending] += r.n - (r.ending == END_CLASS)
    place = {int(w): k for k, w in enumerate(own.view(np.int64))}
    for r in frequent:
        mass[place[r.word]] = r.n + 1

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [np.empty(0, np.int64)]
            for text in byte_arrays(batch.column(0)):
                classes = _classes(*_tokens(text), own)
                cells.append(_contexts(classes) * CLASSES + classes)
            cell, n = np.unique(np.concatenate(cells), return_counts=True)
            yield pa.record_batch([pa.array(cell // CLASSES), pa.array((cell % CLASSES).astype(np.int32)), pa.array(n)], names=["context", "class", "n"])

    counts = docs.where("learn").select("text").mapInArrow(count_classes, "context long, class int, n long")
    weights = train_classes(counts.groupBy("context", "class").agg(F.sum("n").alias("n")))
    log_class = _log_softmax(sum(weights[f] for f in _features(np.arange(CLASSES**2)))) / np.log(10)
    shared = spark.sparkContext.broadcast(ClassModel(own, log_class.astype(np.float32), np.log10(mass)))
    smallest = float(np.log10(tokens + types + 1))

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        model = shared.value
        totals = known.filter(pc.is_valid(known.column("part"))).sort_by("part").column("totals")
        totals = pc.list_flatten(totals).to_numpy()
        known = known.filter(pc.is_null(known.column("part")))
        word = known.column("word").to_numpy().view(np.uint64)
        order = np.argsort(word)
        word = np.append(word[order], np.uint64(2**64 - 1))
        n, n_last = (np.append(known.column(c).to_numpy()[order], 0) for c in ("n", "n_last"))
        tokens_of = [(doc, *_tokens(text)) for b in texts.to_batches() for doc, text in zip(b.column("doc_id").to_pylist(), byte_arrays(b.column("text")), strict=True)]
        pairs = np.concatenate([np.empty(0, np.uint64), *(_word_pairs(w, parts) for _, w, _ in tokens_of)])
        seen = totals[np.unique(pairs, return_inverse=True)[1]]
        out, start = [], 0
        for doc, w, endings in tokens_of:
            at = np.searchsorted(word, w)
            there = word[at] == w
            count = np.where(there, n[at], 0)
            classes = _classes(w, endings, model.own)
            gain = np.log10(count + 1.0)
            base = float(gain.sum() - len(w) * smallest)
            within = np.where(classes == END_CLASS, 0.0, gain - model.log_mass[classes])
            likely = 10 ** (model.log_class[_contexts(classes), classes] + within)
            # How often any token came after the word before, and two after the one before that.
            followed = count - np.where(there, n_last[at], 0)
            after = np.append(count[-1], count[:-1])
            after_next = np.concatenate(([0, followed[-1]], followed[:-2]))[: len(w)]
            near, far = seen[start : start + 2 * len(w)].reshape(2, -1)
            start += 2 * len(w)
            likely[1:] = (far[1:] + PRIOR * likely[1:]) / (after_next[1:] + PRIOR)
            likely = (near + PRIOR * likely) / (after + PRIOR)
            out.append((doc, len(w), int((count > 0).sum()), tokens, base, float(np.log10(likely).sum())))
        kinds = [pa.int64()] * 4 + [pa.float64()] * 2
        columns = list(zip(*out, strict=True)) or [()] * 6
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    known = found.select("block", "word").join(vocabulary.select("word", "n", "n_last"), "word")
    totals = counted.where("part is not null").select("block", "part", "slots", "seen").groupBy("part").applyInArrow(_add_up, "block int, part int, totals array<float>")
    known = known.unionByName(written(totals, "pair-totals"), allowMissingColumns=True)
    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of the others, as a measure of fluency."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_texts(docs, ~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
