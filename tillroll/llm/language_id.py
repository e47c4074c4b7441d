"""Identify languages by cross-parsing: which language's text explains a document in fewest phrases?

A suffix automaton of a language's text knows all of its substrings. A document is parsed
greedily: each phrase is the longest match with the language's text. Text in the same
language needs few, long phrases; the number of phrases per letter estimates the cross
entropy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table

UNKNOWN = "und"

#: The labelled sample of a language: documents, and characters of all of them together.
SAMPLE_DOCS, SAMPLE_CHARS = 100, 40_000

#: Characters of a piece of a text that is too long to be learned whole.
SAMPLE_PIECE = 100

_PIECE = 512
_BATCH = 1000
_BROKE = np.int32(1 << 30)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, of which nothing is learned."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``symbols``; 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, depth, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        link.append(0)
        depth.append(depth[last] + 1)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if depth[q] == depth[p] + 1:
                link[new] = q
            else:
                split = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                depth.append(depth[p] + 1)
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = split
                    p = link[p]
                link[q] = link[new] = split
        last = new
    return moves


def _letters(text: str) -> np.ndarray:
    """UTF-8 bytes in lower case; each run of ASCII non-letters is one space."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    other = (data < 97) | ((data > 122) & (data < 128))
    data = np.where(other, 32, data).astype(np.uint8)
    return data[~(other & np.append([False], other[:-1]))]


@dataclass(frozen=True)
class LanguageModel:
    """Automata as dense tables: ``moves[k][state * width + symbol]`` is the next state times
    width, plus _BROKE where a phrase ends. Symbol 0 is padding."""

    languages: list[str]
    symbols: np.ndarray
    width: int
    moves: list[np.ndarray]

    @classmethod
    def of(cls, texts: dict[str, list[str]]) -> LanguageModel:
        samples = {k: np.concatenate([_letters(t + " ") for t in v]) for k, v in sorted(texts.items())}
        used = np.unique(np.concatenate(list(samples.values()))) if samples else np.empty(0, np.uint8)
        symbols = np.ones(256, np.uint8)  # 1: a byte in no sample
        symbols[used] = np.arange(2, len(used) + 2)
        width = len(used) + 2
        moves = []
        for sample in samples.values():
            steps = suffix_automaton(symbols[sample].tolist())
            start = np.full(width, _BROKE)
            start[list(steps[0])] = np.array(list(steps[0].values())) * width + _BROKE
            table = np.tile(start, (len(steps), 1))
            for state, step in enumerate(steps):
                table[state, list(step)] = np.fromiter(step.values(), np.int32, len(step)) * width
            table[:, 0] = 0
            moves.append(table.astype(np.int32).ravel())
        return cls(list(samples), symbols, width, moves)

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases per byte of each text (rows) by language (columns). Texts are parsed in pieces
        of 512 bytes, all pieces side by side."""
        sizes = np.array([len(t) for t in texts])
        pieces = -(-sizes // _PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        grid = np.zeros((int(pieces.sum()), _PIECE), np.uint8)
        flat, at = grid.ravel(), 0
        for t, n in zip(texts, pieces.tolist(), strict=True):
            flat[at : at + len(t)] = self.symbols[t]
            at += n * _PIECE
        steps = np.ascontiguousarray(grid.T).astype(np.int32)
        out = np.empty((len(texts), len(self.languages)))
        for k, moves in enumerate(self.moves):
            state = np.zeros(len(grid), np.int32)
            count = np.zeros(len(grid), np.int32)
            for step in steps:
                state += step
                state = moves.take(state)
                count += state >> 30
                state &= _BROKE - 1
            out[:, k] = (np.bincount(owner, count, len(texts)) + pieces) / np.maximum(sizes, 1)
        return out


def sample_pieces(text: str, share: int, piece: int = SAMPLE_PIECE) -> list[str]:
    """The whole text if it has at most ``share`` characters, else pieces spread evenly over it."""
    if len(text) <= share:
        return [text]
    piece = min(piece, share)
    count = share // piece
    room = len(text) - piece
    starts = [room * k // (count - 1) for k in range(count)] if count > 1 else [room // 2]
    return [text[at : at + piece] for at in starts]


def learn_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Automata of the languages in column lang, from up to ``sample_docs`` documents each, drawn by
    a hash of doc_id. They share ``sample_chars`` evenly; of a text longer than its share, pieces
    from its beginning to its end are taken. Held-out documents and null labels are left out. The
    driver holds the sample, whose size depends on the number of languages alone."""
    labelled = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")) & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang", F.row_number().over(order).alias("n")).where(F.col("n") <= sample_docs)
    chosen = chosen.select("doc_id", F.expr(f"{sample_chars} div count(*) over (partition by lang)").alias("share"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [sample_pieces(t, max(n, 1)) for t, n in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(parts, pa.list_(pa.string()))], names=["doc_id", "lang", "pieces"])

    sampled = labelled.join(F.broadcast(chosen.select("doc_id", "share")), "doc_id").select(F.col("doc_id").cast("long"), "lang", "text", "share")
    texts: dict[str, list[str]] = {}
    for r in sampled.mapInArrow(pieces, "doc_id long, lang string, pieces array<string>").orderBy("doc_id").collect():
        texts.setdefault(r.lang, []).extend(r.pieces)
    return LanguageModel.of(texts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The likeliest language of each of ``docs`` (doc_id, text).

    Returns doc_id, lang_pred and score: by what share the best language needs fewer phrases
    than the second (1 if there is no second). Null texts, and texts without any letter, are
    ``und`` with score 0. Ties go to the first language by name. A model without languages leaves
    lang_pred null, with score 0, where there are letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, _BATCH):
                batch = whole.slice(start, _BATCH)
                texts = [t if t and any(map(str.isalpha, t)) else None for t in batch.column(1).to_pylist()]
                names, scores = [None if t else UNKNOWN for t in texts], np.zeros(len(texts))
                some = [i for i, t in enumerate(texts) if t]
                if some and model.languages:
                    rates = model.phrases([_letters(texts[i]) for i in some])
                    best = rates.argmin(1)
                    ranked = np.sort(rates, 1)
                    scores[some] = 1 - ranked[:, 0] / ranked[:, 1] if ranked.shape[1] > 1 else 1.0
                    for i, k in zip(some, best.tolist(), strict=True):
                        names[i] = model.languages[k]
                yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labels of the others."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, learn_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.coalesce("lang_pred", F.lit(UNKNOWN)).alias("lang_pred"), "score")
