"""Pack tokenized texts into training sequences by vector bin packing.

A sequence has several limits at once: tokens, segments (pieces of documents) and
loss-bearing tokens. The dot-product heuristic fills one sequence at a time with the piece
whose demands, weighted by what is left of each limit, are largest. Where no whole piece
fits well, the next one is cut, so that padding stays small.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tillroll.llm.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Room of at most so many tokens may stay as padding.
MAX_PADDING = 16

#: Where the tokenizer always begins a new piece: at a space before anything but white space.
_GAP = re.compile(r" (?=\S)")
_WIDE = re.compile(r" (?:\s|$)")

_OUT = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
_KINDS = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]


def pack(tokens: np.ndarray, loss: np.ndarray, limits: tuple[int, int, int], max_padding: int = MAX_PADDING) -> list[tuple[int, int, int, int, int]]:
    """Place items with ``tokens`` and ``loss``-bearing tokens into sequences.

    limits: tokens, segments and loss-bearing tokens of a sequence. Returns (item, start,
    length, sequence, offset). An item's loss-bearing tokens are taken to be spread evenly, and
    a piece counts them rounded up. Items without tokens are left out.
    """
    room_t, room_s, room_l = limits
    out: list[tuple[int, int, int, int, int]] = []
    done = np.zeros(len(tokens), np.int64)
    sequence = 0
    share = np.divide(loss, tokens, out=np.zeros(len(tokens)), where=tokens > 0)
    whole = np.where(share > 0, np.minimum(room_t, (room_l / np.maximum(share, 1e-9)).astype(np.int64)), room_t)
    for i in np.flatnonzero(tokens > whole):  # long items fill sequences of their own but for their rest
        while tokens[i] - done[i] > whole[i]:
            out.append((int(i), int(done[i]), int(whole[i]), sequence, 0))
            done[i] += whole[i]
            sequence += 1

    shelves: dict[tuple[int, int], list[int]] = {}
    for i in np.flatnonzero(tokens > done):
        left = int(tokens[i] - done[i])
        shelves.setdefault((left, int(np.ceil(left * share[i]))), []).append(int(i))
    sizes = np.array(sorted(shelves), np.int64).reshape(-1, 2)
    stock = np.array([len(shelves[tuple(k)]) for k in sizes.tolist()], np.int64)
    scale_t, scale_s, scale_l = 1 / room_t**2, 1 / room_s**2, 1 / max(1, room_l) ** 2
    carried: tuple[int, int, int] | None = None  # a cut item and what is left of it
    while carried or stock.any():
        t, s, l, offset = room_t, room_s, room_l, 0
        if carried:
            i, n, need = carried
            out.append((i, int(tokens[i] - n), n, sequence, 0))
            t, s, l, offset, carried = t - n, s - 1, l - need, n, None
        while s and t:
            fits = (stock > 0) & (sizes[:, 0] <= t) & (sizes[:, 1] <= l)
            if not fits.any():
                break
            k = int(np.argmax(np.where(fits, sizes[:, 0] * (t * scale_t) + s * scale_s + sizes[:, 1] * (l * scale_l), -1.0)))
            n, need = sizes[k].tolist()
            i = shelves[n, need].pop()
            stock[k] -= 1
            out.append((i, int(tokens[i] - n), n, sequence, offset))
            t, s, l, offset = t - n, s - 1, l - need, offset + n
        if t > max_padding and s and stock.any():
            k = int(np.flatnonzero(stock)[-1])
            n, need = sizes[k].tolist()
            i = shelves[n, need][-1]
            part = min(t, n - 1) if share[i] == 0 else min(t, n - 1, int(l / share[i]))
            if part > 0:
                shelves[n, need].pop()
                stock[k] -= 1
                out.append((i, int(tokens[i] - n), part, sequence, offset))
                carried = i, n - part, int(np.ceil((n - part) * share[i]))
        sequence += 1
    return out


class CachedEncoder:
    """Ids of texts; each distinct word, with the punctuation around it, is tokenized once."""

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.max_words = max_words

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, text: str) -> np.ndarray:
        first, *words = _GAP.split(text) if _WIDE.search(text) else text.split(" ")
        known = self.known
        new = [w for w in set(words) if w not in known]
        if new:
            if len(known) > self.max_words:
                known.clear()
                new = list(set(words))
            known.update(zip(new, self._ids([" " + w for w in new]), strict=True))
        return np.frombuffer(b"".join([*self._ids([first]), *map(known.__getitem__, words)]), "<u4")


@cache
def _encoder(path: str) -> CachedEncoder:
    """One per Python worker, which runs many tasks."""
    return CachedEncoder(path)


def pack_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, max_segments: int | None = None, end_id: int = END_ID) -> DataFrame:
    """Pack all of ``docs`` (doc_id, text) into sequences of at most ``sequence_tokens`` tokens.

    tokenizer: path of a byte-level BPE file that each executor can read. A text's ids end with
    ``end_id``; null and empty texts are that id alone. All tokens bear loss. Without
    ``max_segments``, a sequence takes as many pieces as fit. Each task packs its own rows, batch by
    batch, without a shuffle; sequences don't span batches.

    Returns one row per piece: doc_id, start (ids of the document before it), length,
    ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens, sequence_id and offset
    in the sequence.
    """
    limits = (sequence_tokens, max_segments or sequence_tokens, sequence_tokens)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(tokenizer), np.array([end_id], "<u4")
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids = [np.concatenate((encode(t or ""), end)) for t in batch.column(1).to_pylist()]
            sizes = np.array([len(x) for x in ids], np.int64)
            doc = batch.column(0).to_pylist()
            rows = [
                (doc[i], start, n, zlib.crc32(ids[i][start : start + n].tobytes()), len(ids[i]), sequence + k, at)
                for i, start, n, k, at in pack(sizes, sizes, limits)
            ]
            sequence = max((r[5] for r in rows), default=sequence - 1) + 1
            columns = list(zip(*rows, strict=True)) or [()] * len(_OUT)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, _KINDS, strict=True)], names=_OUT)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(place, ", ".join(f"{c} long" for c in _OUT))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences.

    tokenizer_dir: folder of the tokenizer files, by default that of TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path)
