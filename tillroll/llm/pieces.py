"""Encode and decode texts with a SentencePiece BPE model, many words at a time.

The distinct words of a batch lie in one flat array of symbols. In each round, every word merges
its best pair of neighbours, wherever the pair stands, and the array closes up. Words leave when no
pair is left.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.tables import read_table

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
_NO_RANK = np.int64(2**62)

#: Symbols of a word up to which all words take part in common rounds; longer ones are merged pair by pair.
LONG_WORD = 2_000
#: Characters of distinct words merged at once, and characters of words remembered by a Python worker.
ROUND_CHARS = 1_000_000
KNOWN_CHARS = 4_000_000


def _each_bad_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("each-bad-byte", _each_bad_byte)


class PieceModel:
    """Ids of texts and texts of ids, as the library gives them for BPE models with byte fallback."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        model, size = self.library, self.library.get_piece_size()
        self.size = size
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        self.pieces = {model.id_to_piece(i): i for i in range(size) if not special[i]}
        if any(model.is_unused(i) for i in range(size)) or not any(model.is_byte(i) for i in range(size)):
            raise ValueError(f"{path}: only models with byte fallback and without unused pieces can be read")
        self.whole_texts = not all(_WORD.fullmatch(p) for p in self.pieces)
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.symbols = np.arange(size, size + 0x110000, dtype=np.int32)  # characters without a piece get ids of their own
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self._learn_merges()
        self.known, self.known_chars = {"": b""}, 0

        self.end = model.eos_id()
        self.control = np.array([model.is_control(i) for i in range(size)])
        self.surface = [b""] * size
        for i in range(size):
            if not model.is_control(i):
                piece = model.id_to_piece(i)
                self.surface[i] = bytes([int(piece[3:5], 16)]) if model.is_byte(i) else " ⁇ ".encode() if model.is_unknown(i) else piece.replace(SPACE, " ").encode()

    def _learn_merges(self) -> None:
        """For each pair of ids that makes a piece: the piece and its rank among all pieces, best first."""
        score = {i: self.library.get_score(i) for i in self.pieces.values()}
        rank = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        merges = sorted(
            (self.pieces[p[:k]] << 32 | self.pieces[p[k:]], rank[score[i]], i)
            for p, i in self.pieces.items() for k in range(1, len(p)) if p[:k] in self.pieces and p[k:] in self.pieces
        )
        pairs, ranks, made = np.array([*merges, (2**63 - 1, _NO_RANK, 0)], np.int64).T
        self.pairs, self.ranks, self.made = np.ascontiguousarray(pairs), ranks, made.astype(np.int32)
        # A piece may at once be part of a better or equal pair. Then the pair must be judged before its next place is merged.
        best = np.full(self.size, _NO_RANK)
        for half in (self.pairs[:-1] >> 32, self.pairs[:-1] & 0xFFFFFFFF):
            np.minimum.at(best, half, ranks[:-1])
        own = np.full(self.size, -1, np.int64)
        own[self.made[:-1]] = ranks[:-1]
        self.one_at_a_time = best <= own

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, and the piece it makes."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NO_RANK), self.made[at]

    def _rounds(self, symbols: np.ndarray, word: np.ndarray, out: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Merge all words; finished ones go to ``out`` as (word numbers, symbols)."""
        rank, made = np.full(len(symbols), _NO_RANK), np.zeros(len(symbols), np.int32)  # of each symbol with the next
        new = np.arange(len(symbols))
        while len(symbols):
            new = new[:-1] if len(new) and new[-1] == len(symbols) - 1 else new
            rank[new], made[new] = self._look_up(symbols[new], symbols[new + 1])
            rank[new[word[new] != word[new + 1]]] = _NO_RANK
            rank[-1] = _NO_RANK
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            going = best < _NO_RANK
            out.append((word[~going], symbols[~going]))
            merge = np.flatnonzero((rank == best) & going)
            if not len(merge):
                return
            piece = made[merge]
            first = np.append(True, word[merge[1:]] != word[merge[:-1]])
            # Of pairs that overlap, the first, third, ... are merged.
            run = np.append(True, np.diff(merge) > 1)
            place = np.arange(len(merge))
            odd = (place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 1
            leader = piece[np.maximum.accumulate(np.where(first, place, 0))]
            take = first | ~(odd | self.one_at_a_time[leader] | (piece != leader))
            merge = merge[take]
            symbols[merge] = piece[take]
            going[merge + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[merge] = changed[np.maximum(merge - 1, 0)] = True
            changed[np.maximum(merge - 2, 0)] |= ~going[np.maximum(merge - 1, 0)]
            symbols, word, rank, made, changed = symbols[going], word[going], rank[going], made[going], changed[going]
            new = np.flatnonzero(changed)

    def _pair_by_pair(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one long word, best pair first."""
        ids = symbols.tolist()
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))

        ranks, made = self._look_up(symbols[:-1], symbols[1:])
        heap = [(int(ranks[i]), int(i), ids[i], ids[i + 1], int(made[i])) for i in np.flatnonzero(ranks < _NO_RANK)]
        heapify(heap)
        while heap:
            _, i, left, right, piece = heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = piece, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0:
                    r, m = self._look_up(np.array([ids[a]]), np.array([ids[b]]))
                    if r[0] < _NO_RANK:
                        heappush(heap, (int(r[0]), a, ids[a], ids[b], int(m[0])))
        return np.array([i for i in ids if i >= 0], np.int32)

    def _as_bytes(self, word: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece become the ids of their bytes."""
        strange = np.flatnonzero(symbols >= self.size)
        if not len(strange):
            return word, symbols
        distinct, which = np.unique(symbols[strange], return_inverse=True)
        spelled = [self.bytes[list(chr(c - self.size).encode())] for c in distinct.tolist()]
        sizes = np.ones(len(symbols), np.int64)
        sizes[strange] = np.array([len(b) for b in spelled])[which]
        out = np.repeat(symbols, sizes)
        out[np.repeat(symbols >= self.size, sizes)] = np.concatenate([spelled[k] for k in which.tolist()])
        return np.repeat(word, sizes), out

    def _merge_words(self, words: list[str]) -> list[bytes]:
        sizes = np.array([len(w) for w in words])
        symbols = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(words)), sizes)
        short = np.repeat(sizes <= LONG_WORD, sizes)
        done = [(np.empty(0, np.int64), np.empty(0, np.int32))]
        self._rounds(symbols[short], word[short], done)
        for i in np.flatnonzero(sizes > LONG_WORD):
            ids = self._pair_by_pair(symbols[word == i])
            done.append((np.full(len(ids), i), ids))
        word, symbols = (np.concatenate(c) for c in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        word, symbols = self._as_bytes(word[order], symbols[order])
        ends = np.searchsorted(word, np.arange(len(words) + 1)) * 4
        ids = symbols.astype("<i4").tobytes()
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def _words(self, text: str) -> list[str]:
        """Parts of a normalized text that no piece reaches across."""
        if self.whole_texts or SPACE + SPACE in text or " " in text:
            return [text] if self.whole_texts else _WORD.findall(text)
        return text.replace(SPACE, " " + SPACE).replace("\n", " \n ").split(" ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, with the end id."""
        split = [self._words(t) for t in map(self.library.normalize, texts)]
        if self.known_chars > KNOWN_CHARS:
            self.known, self.known_chars = {"": b""}, 0
        known = self.known
        new = [w for w in set().union(*split) if w not in known]
        sizes = np.cumsum([*map(len, new)])
        cuts = np.flatnonzero(np.diff(np.append(0, sizes) // ROUND_CHARS)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(new)]):
            if a < b:
                known.update(zip(new[a:b], self._merge_words(new[a:b]), strict=True))
        self.known_chars += int(sizes[-1]) if new else 0
        end = np.array([self.end], "<i4").tobytes()
        return [np.frombuffer(b"".join([*map(known.__getitem__, text), end]), "<i4") for text in split]

    def decode(self, ids: np.ndarray) -> str:
        surfaces = list(map(self.surface.__getitem__, ids.tolist()))
        # The space that encoding puts before a text goes again.
        first = next((k for k, s in enumerate(surfaces) if s), None)
        if first is not None and self.library.id_to_piece(int(ids[first])).startswith(SPACE):
            surfaces[first] = surfaces[first][1:]
        # Bytes on two sides of a control id are no character.
        cuts = [0, *np.flatnonzero(self.control[ids]).tolist(), len(ids)]
        return "".join(b"".join(surfaces[a:b]).decode("utf-8", "each-bad-byte") for a, b in zip(cuts, cuts[1:]))


@cache
def _model(path: str) -> PieceModel:
    """One per Python worker, which runs many tasks."""
    return PieceModel(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encode the texts of ``docs`` (doc_id, text) and decode them again.

    model: path of a SentencePiece BPE model that each executor can read. Null texts are taken as empty.
    Returns doc_id, ids (ending with the end id) and decoded. Rows stay in their partitions.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                ids = pieces.encode([t or "" for t in rows.column(1).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)])
                ids_column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
                decoded = pa.array([pieces.decode(i) for i in ids], pa.string())
                yield pa.record_batch([rows.column(0), ids_column, decoded], names=["doc_id", "ids", "decoded"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of ids of each document, and digests of its ids and of what they decode to.

    tokenizer_dir: folder of the tokenizer files, by default that of TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(read_table(spark, data_dir, "documents"), path)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
