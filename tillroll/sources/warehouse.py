"""Warehouse tables on plain Parquet with all-or-nothing loads.

A table is a folder of generations; the newest generation is the table. A
generation is a folder of published segments. A load writes its rows to a hidden
staging folder (readers skip names starting with ``_``), checks them there, and
publishes them with one rename, so a table is either fully loaded or untouched.
Emptying a table begins a new generation the same way.
An existing stored table can serve as a table's first generation (its seed);
seeds are only read, never changed. A table with a partition column changes by upsert:
new rows are checked first, then Spark's partitioned writer replaces the partitions that
they touch. One writer per warehouse is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.keys import assign_dense_ids, max_or_zero
from tillroll.schemas import (
    ALL_TABLES, DERIVED_COLUMNS, ID_COLUMNS, PARTITION_COLUMNS, TABLE_COMMENTS, TABLE_KEYS, WAREHOUSE_SCHEMAS,
)
from tillroll.session import dropping_shuffles


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- file system ---------------------------------------------------------
    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _list(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p))

    def _generation(self, table: str) -> int:
        gens = [n for n in self._list(self._path(table)) if n.startswith("gen-")]
        return max((int(n[4:]) for n in gens), default=0)

    def _gen_dir(self, table: str, gen: int) -> str:
        return self._path(table, f"gen-{gen:06d}")

    # -- reads -----------------------------------------------------------------
    def schema(self, table: str):
        return WAREHOUSE_SCHEMAS[table]

    def _conform(self, df: DataFrame, table: str) -> DataFrame:
        schema = self.schema(table)
        have, derived = set(df.columns), DERIVED_COLUMNS.get(table, {})
        return df.select(*[
            (F.col(f.name) if f.name in have else F.expr(derived.get(f.name, "null"))).cast(f.dataType).alias(f.name, metadata=f.metadata)
            for f in schema.fields
        ])

    def _partitions(self, table: str) -> str:
        """The folder of a partitioned table's rows, one folder below it per partition value."""
        return f"{self._gen_dir(table, self._generation(table))}/rows"

    def _read_partitioned(self, table: str) -> DataFrame:
        if not self._list(self._partitions(table)):
            return self.spark.createDataFrame([], self.schema(table))
        return self._conform(self.spark.read.schema(self.schema(table)).parquet(self._partitions(table)), table)

    def read(self, table: str) -> DataFrame:
        """The table as currently published."""
        if table in PARTITION_COLUMNS:
            return self._read_partitioned(table)
        gen = self._generation(table)
        gen_dir = self._gen_dir(table, gen)
        segments = [n for n in self._list(gen_dir) if n.startswith("seg-")]
        parts = []
        if gen == 0 and table in self.seeds:
            parts.append(self._conform(self.spark.read.parquet(self.seeds[table]), table))
        if segments:
            parts.append(
                self._conform(
                    self.spark.read.schema(self.schema(table)).parquet(*[f"{gen_dir}/{s}" for s in segments]), table
                )
            )
        if not parts:
            return self.spark.createDataFrame([], self.schema(table))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- writes ----------------------------------------------------------------
    def stage(self, df: DataFrame, table: str) -> str:
        """Write rows to a hidden staging folder of the table; returns its path."""
        path = self._path(table, f"_staging-{uuid.uuid4().hex}")
        with dropping_shuffles(self.spark):
            df.write.mode("errorifexists").parquet(path)
        return path

    def read_staged(self, path: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def publish_append(self, staged: str, table: str) -> str:
        """Make staged rows part of the current generation with one rename; returns their new path."""
        gen = self._generation(table)
        gen_dir = self._gen_dir(table, gen)
        self._fs.mkdirs(self._Path(gen_dir))
        n = len([s for s in self._list(gen_dir) if s.startswith("seg-")])
        target = f"{gen_dir}/seg-{n:06d}-{uuid.uuid4().hex[:8]}"
        if not self._fs.rename(self._Path(staged), self._Path(target)):
            raise OSError(f"could not publish {staged} as {target}")
        return target

    def publish_generation(self, staged: str | None, table: str) -> None:
        """Replace the whole table with staged rows (or nothing) with one rename."""
        gen = self._generation(table) + 1
        holder = self._path(table, f"_gen-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._Path(holder))
        if staged is not None:
            if not self._fs.rename(self._Path(staged), self._Path(f"{holder}/seg-000000")):
                raise OSError(f"could not stage {staged}")
        if not self._fs.rename(self._Path(holder), self._Path(self._gen_dir(table, gen))):
            raise OSError(f"could not publish generation {gen} of {table}")

    def append(self, df: DataFrame, table: str) -> int:
        """Append rows atomically; returns the number of rows written."""
        if table in PARTITION_COLUMNS:
            raise ValueError(f"{table} is written by upsert")
        staged = self.stage(self._conform(df, table), table)
        n = self.read_staged(staged).count()
        self.publish_append(staged, table)
        return n

    def reset(self, table: str) -> None:
        """Empty the table; earlier generations stay on disk.

        The new generation holds a file without rows that declares the table's columns,
        types and column comments.
        """
        self.publish_generation(self.stage(self.spark.createDataFrame([], self.schema(table)).coalesce(1), table), table)

    def merge(self, df: DataFrame, table: str) -> DataFrame:
        """The rows of ``df`` as an upsert into a partitioned table would store them.

        A row whose key is stored keeps its id, and its values in the columns that ``df`` lacks. Other rows get the
        ids after the largest stored one, in the order of their keys. The rows are written to a staging folder once.
        """
        keys, row_id, partition = TABLE_KEYS[table], ID_COLUMNS[table], PARTITION_COLUMNS[table]
        given = [c for c in self.schema(table).names if c in df.columns and c != row_id]
        new = self.read_staged(self.stage(self._conform(df, table).select(*given), table))
        table_now = self.read(table)
        stored = table_now.join(new.select(partition).distinct(), partition, "left_semi")
        absent = [c for c in self.schema(table).names if c not in given]
        both = new.join(stored.dropna(subset=keys).select(*keys, *absent), keys, "left")
        fresh = assign_dense_ids(both.where(F.col(row_id).isNull()).drop(row_id), keys, row_id, max_or_zero(table_now, row_id))
        rows = self._conform(both.where(F.col(row_id).isNotNull()).unionByName(fresh), table)
        return self.read_staged(self.stage(rows, table), self.schema(table))

    def replace(self, new: DataFrame, table: str) -> None:
        """Spark's writer replaces the partitions that hold new rows, and no others.

        What they will hold is written first, since a partition can't be read while it is replaced.
        """
        keys, partition = TABLE_KEYS[table], PARTITION_COLUMNS[table]
        old = self.read(table).join(new.select(partition).distinct(), partition, "left_semi").join(new.select(*keys), keys, "left_anti")
        rows = self.read_staged(self.stage(old.unionByName(new), table), self.schema(table))
        # Rebalancing splits a large partition over as many tasks as its size asks for.
        writer = rows.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition).parquet(self._partitions(table))

    def upsert(self, df: DataFrame, table: str, references: dict[str, DataFrame] | None = None) -> int:
        """Replace rows with the same key and add the rest; one row per key afterwards.

        Rows with a null in their key never conflict. ``references`` gives, by column, a table
        with a column of that name that must hold every value which is not null. New rows that
        share a key or refer to nothing raise ValueError, and the table stays as it was. Returns the number of rows
        written. A run that is stopped while partitions are replaced is made good by running it again.
        """
        keys = TABLE_KEYS[table]
        if not df.dropna(subset=keys).groupBy(*keys).count().where("count > 1").isEmpty():
            raise ValueError(f"new rows of {table} share a key ({', '.join(keys)})")
        for column, known in (references or {}).items():
            if not df.select(column).dropna().distinct().join(known.select(column), column, "left_anti").isEmpty():
                raise ValueError(f"new rows of {table} have a {column} that does not exist")
        new = self.merge(df, table)
        self.replace(new, table)
        return new.count()

    def rebuild_all(self) -> None:
        """Empty all eight tables; declared column comments live in the schemas."""
        for t in ALL_TABLES:
            self.reset(t)

    @staticmethod
    def comment(table: str) -> str:
        return TABLE_COMMENTS[table]


def stored_warehouse(spark: SparkSession, root: str, data_dir: str) -> Warehouse:
    """A warehouse whose four loaded tables start as the stored ``loaded_*`` tables."""
    seeds = {t: f"{data_dir}/loaded_{t}.parquet" for t in ["customers", "products", "orders", "order_items"]}
    return Warehouse(spark, root, seeds)


def order_key_scan(stored_orders: DataFrame) -> DataFrame:
    """Invoice number to order id of every stored order, from every earlier run."""
    return stored_orders.select("invoice_no", "order_id")
