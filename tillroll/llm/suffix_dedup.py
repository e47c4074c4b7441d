"""Remove long byte strings that occur more than once, by distributed prefix doubling.

A suffix array ranks text positions by the text that follows. Prefix doubling gets the
ranks of the first 2h bytes from pairs of ranks of h bytes, at offset h, and goes on only
with positions whose rank is shared. Here the offsets up to 100 bytes are doubled within
tasks; Spark groups the ranks of sampled positions, and positions with unique ranks are
done. The others are doubled to the full threshold and grouped again. Ranks are
fingerprints, so that equal text gets equal ranks on all machines without a global sort
at each offset.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.repeats import RunRule, covered, repeated_runs
from tillroll.llm.tables import read_table
from tillroll.llm.textarrays import BYTE_VALUES, byte_arrays

MIN_BYTES = 400


def _byte_units(text: np.ndarray) -> np.ndarray:
    return BYTE_VALUES[text]


def repeated_strings(docs: DataFrame, min_bytes: int = MIN_BYTES, keep_first: bool = False) -> DataFrame:
    """(doc_id, starts): where strings of ``min_bytes`` bytes begin that also begin elsewhere.

    keep_first: only those that a document with a smaller id holds too."""
    rule = RunRule(_byte_units, min_bytes, short=min_bytes // 4, window=min_bytes * 3 // 8, earlier=keep_first)
    return repeated_runs(docs, rule)


def remove_repeated_strings(docs: DataFrame, min_bytes: int = MIN_BYTES, carry: Sequence[str] = (), keep_first: bool = False) -> DataFrame:
    """``docs`` (doc_id, text) without the bytes of repeated strings.

    A byte goes if a string of ``min_bytes`` bytes that covers it also starts anywhere else, in
    the same document or another one. All copies go, the first one too, unless ``keep_first`` is set:
    then the document with the smallest id keeps its copies. Strings are judged on the input. Null texts count as empty; nothing crosses documents. doc_id is not null and
    occurs once.

    Returns doc_id, n_bytes, n_removed, n_spans, kept (the remaining text, without the rest of
    characters that a cut has split), kept_sha256 (of the remaining bytes) and carried (a struct
    of the columns of ``docs`` named in ``carry``).
    """
    starts = repeated_strings(docs, min_bytes, keep_first)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, at in zip(byte_arrays(batch.column(1)), batch.column(2), strict=True):
                gone, spans, kept = 0, 0, text.tobytes()
                if at.is_valid and len(at):
                    mask = covered(len(text), at.values.to_numpy(), min_bytes)
                    kept = text[~mask].tobytes()
                    gone, spans = int(mask.sum()), int((np.diff(np.append([0], mask.view(np.int8))) == 1).sum())
                out.append((len(text), gone, spans, kept.decode(errors="ignore"), hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)), batch.column(3)],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256", "carried"],
            )

    carried = F.struct(*carry) if carry else F.lit(None).cast("int")
    rows = docs.select(F.col("doc_id").cast("long"), "text", carried.alias("carried")).join(starts, "doc_id", "left").select("doc_id", "text", "starts", "carried")
    kind = rows.schema["carried"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id long, n_bytes long, n_removed long, n_spans long, kept string, kept_sha256 string, carried {kind}")


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it repeats elsewhere, and the digest of what is left."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).drop("kept", "carried")
