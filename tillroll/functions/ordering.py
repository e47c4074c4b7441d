"""Order-dependent aggregates over the source position (sheet_no, row_no).

Spark rows have no order, and ``first`` depends on partitioning. Source order is
carried explicitly as a position struct, and ``min_by`` / ``max_by`` with a null
ordering for null values give the first or last non-null value deterministically.
They are ordinary aggregates, so Spark combines them map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def position() -> Column:
    return F.struct(F.col("sheet_no"), F.col("row_no"))


def first_non_null(c: str) -> Column:
    """The first non-null value of ``c`` in source order; null if all are null."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), position()))


def latest_non_null(c: str, ts: str) -> Column:
    """The non-null value of ``c`` on the latest line by (ts is null, ts, position).

    Lines without a time rank after dated ones; a later source line wins a tie.
    """
    order = F.struct(F.col(ts).isNull(), F.col(ts), F.col("sheet_no"), F.col("row_no"))
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order))
