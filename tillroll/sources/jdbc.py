"""Warehouse tables into a relational database through Spark's JDBC writer.

Rows are inserted in batches of ``batch_size`` per statement round trip, from
every partition in parallel. Each partition commits on its own, so a failed
write can leave part of the rows behind; rerunning the load is safe because the
loads only offer rows whose keys are not yet stored (anti joins against the
table as read back through ``read_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000, mode: str = "append") -> None:
    """Insert the rows of ``df`` into ``table`` at ``url``."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    df.write.jdbc(url=url, table=table, mode=mode, properties=props)


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int = 1) -> DataFrame:
    """Read a stored table, split into ``partitions`` ranges of ``partition_column`` when given."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url=url, table=table, properties=props)
    return spark.read.jdbc(url=url, table=table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)
