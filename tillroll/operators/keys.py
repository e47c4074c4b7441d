"""Dense, stable surrogate ids without a single-task global window.

A global ``row_number()`` would pull every row into one task. Instead the rows are
range-partitioned and sorted by the id order, then written to the shared scratch
folder with their partition and their index within it, so that sampled range bounds
cannot change on recomputation or after a lost executor. Each partition is counted (the
driver receives one number per partition), running offsets come from those counts, and
every row gets ``base + offset of its partition + its index within the partition``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import new_run_dir, saved

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def assign_dense_ids(df: DataFrame, order_by: Sequence[str | Column], id_col: str, base: Column | int = 0) -> DataFrame:
    """Add ``id_col`` = base + 1, base + 2, ... in ``order_by`` order, with no gaps.

    ``order_by`` must be a total order (unique) for ids to be reproducible.
    ``base`` may be a one-row aggregate column such as a stored maximum; it is
    joined in as a single broadcast row.
    """
    spark = df.sparkSession
    ordered = df.orderBy(*order_by).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    indexed = saved(ordered, new_run_dir(spark, "numbered"))
    # One count per partition: as many rows as the ordered data has partitions.
    per_partition = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    counts = sorted((r["_pid"], r["_n"]) for r in per_partition)
    running, offsets = 0, []
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    table = spark.createDataFrame(offsets, "_pid int, _offset bigint")
    out = indexed.join(F.broadcast(table), "_pid")
    base_col = base if isinstance(base, Column) else F.lit(base)
    return out.withColumn(id_col, (base_col + F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_pid", "_local", "_offset"
    )


def max_or_zero(df: DataFrame, c: str) -> int:
    """Largest stored value of an id column, 0 for an empty table (one small aggregate)."""
    v = df.agg(F.max(c)).first()[0]
    return int(v) if v is not None else 0
