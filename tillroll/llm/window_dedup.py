"""Remove word windows that an earlier document holds too.

Runs of five words are sampled by their fingerprints and grouped with what surrounds them. Where
all copies of a run go on alike, the first document that holds it decides the whole stretch at
once. Only windows where copies part are compared one by one, again by their first document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.repeats import RunRule, covered, repeated_runs
from tillroll.llm.tables import read_table
from tillroll.llm.textarrays import byte_arrays, word_bounds, word_ranks

WINDOW_WORDS = 13


def _word_units(text: np.ndarray) -> np.ndarray:
    return word_ranks(text, *word_bounds(text))


def repeated_windows(docs: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, starts): where windows begin whose words also occur in a document with a smaller id."""
    short = max(1, words * 2 // 5)
    return repeated_runs(docs, RunRule(_word_units, words, short, words - short + 1, earlier=True))


def remove_repeated_windows(docs: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) without words that an earlier document says in the same context.

    A word goes if a window of ``words`` consecutive words that covers it also occurs in a
    document with a smaller doc_id; the first document keeps its words, and repeats within
    one document stay. Windows are judged on the input. Words are split at ASCII white space
    and compared as they are. Null texts have no words. doc_id is not null and occurs once.

    Returns doc_id, n_words, n_removed, kept (the kept words, joined by one space) and
    kept_sha256.
    """
    starts = repeated_windows(docs, words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, at in zip(byte_arrays(batch.column(1)), batch.column(2), strict=True):
                parts = text.tobytes().split()
                n = len(parts)
                if at.is_valid and len(at):
                    mask = covered(n, at.values.to_numpy(), words)
                    parts = [parts[i] for i in np.flatnonzero(~mask)]
                kept = b" ".join(parts)
                out.append((n, n - len(parts), kept.decode(), hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*out, strict=True)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["doc_id", "n_words", "n_removed", "kept", "kept_sha256"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text").join(starts, "doc_id", "left")
    return rows.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")


def repeated_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words an earlier document already holds, and the digest of the rest."""
    return remove_repeated_windows(read_table(spark, data_dir, "documents")).drop("kept")
