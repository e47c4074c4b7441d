"""Intermediate tables of multi-step operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import new_run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def written(df: DataFrame, label: str, batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return it read back.

    Cuts the lineage with a table that every executor can read, so a lost executor
    costs only the tasks of the step under way. The shuffle files of the finished step
    are dropped at once: the table replaces them. Where rows are large, ``batch_bytes`` limits how
    much of them is handed to Python at once; a batch has one row at least.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    settings = {_CLEANUP: "true"} | ({} if batch_bytes is None else {_BATCH_BYTES: str(batch_bytes)})
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
