"""The ingest job: validate, clean, normalize, then load the four tables in order.

Cleaned lines are written once to the run's work folder and read back, which
cuts lineage and lets all four tables and their checks share one input without
recomputing the cleaning. Each table load stages its new rows, counts their
violations from the staged files, and is published with one rename only when
there are none; otherwise the staged rows stay as the failure report and later
tables are not attempted. Reruns insert nothing, because every load anti-joins
against what is stored.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import loading
from tillroll.operators.cleaning import tag_lines, tidy_text
from tillroll.operators.normalize import normalize
from tillroll.schemas import LOAD_ORDER
from tillroll.session import dropping_shuffles
from tillroll.sources.raw import typed_lines, validate_columns
from tillroll.sources.warehouse import Warehouse

DEFAULT_LOAD_TS = "2024-03-01 00:00:00"

log = logging.getLogger("tillroll.ingest")


@dataclass
class TableLoad:
    table_name: str
    offered: int | None = None
    inserted: int = 0
    skipped: int | None = None
    violations: int | None = None
    status: str = "not_run"
    path: str | None = None  # of the new rows, or of the rows that failed


SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("offered", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("skipped", T.LongType()),
    T.StructField("violations", T.LongType()),
    T.StructField("status", T.StringType()),
])


def summary_frame(spark: SparkSession, loads: list[TableLoad]) -> DataFrame:
    rows = [(r.table_name, r.offered, r.inserted, r.skipped, r.violations, r.status) for r in loads]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


@dataclass
class Prepared:
    kept: DataFrame
    rejected: DataFrame
    built: dict


def prepare(raw: DataFrame, work_dir: str) -> Prepared:
    """Validate and clean once; write kept and rejected lines; plan the four tables.

    Each line is tagged once and written into one dataset partitioned by outcome; each output is then read back by partition pruning.
    """
    validate_columns(raw)
    spark = raw.sparkSession
    path = f"{work_dir}/lines"
    both = tidy_text(tag_lines(typed_lines(raw)), F.col("reject_reason").isNull()).withColumn(
        "outcome", F.coalesce("reject_reason", F.lit("kept"))).drop("reject_reason")
    with dropping_shuffles(spark):
        both.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    lines = spark.read.schema(both.schema).parquet(path)  # without rows there is no file to take it from
    kept = lines.where(F.col("outcome") == "kept").drop("outcome")
    rejected = lines.where(F.col("outcome") != "kept").withColumnRenamed("outcome", "reject_reason")
    return Prepared(kept, rejected, normalize(kept))


def load_table(wh: Warehouse, table: str, new_rows: DataFrame, offered: int, load_ts: str) -> tuple[TableLoad, DataFrame]:
    """Stage new rows and publish them unless one has a violation.

    Both are counted in the staged files, of which one column is read. An Observation would count them during the write, but
    Spark can't score with an ML model any more in a session that has used one.
    """
    rows = loading.apply_defaults(new_rows, load_ts, table)
    staged = wh.stage(rows, table)
    n, bad = wh.read_staged(staged, rows.schema).agg(F.count(F.lit(1)), F.count("violation")).first()
    res = TableLoad(table, offered=offered, skipped=offered - n, violations=bad)
    if bad:
        res.status, res.path = "failed", staged
    else:
        res.status, res.inserted, res.path = "loaded", n, wh.publish_append(staged, table)
    return res, wh.read_staged(res.path, rows.schema)


def prepared_rows(kept: DataFrame) -> dict[str, int]:
    """Rows of each normalized table, in one pass over the kept lines; lines without an invoice are left out."""
    keys = {"customers": "customer_id", "products": "stock_code", "orders": "invoice_no"}
    counts = [F.count_distinct(c).alias(t) for t, c in keys.items()]
    found = kept.agg(*counts, F.count("invoice_no").alias("order_items"), F.count_if(F.col("invoice_no").isNull()).alias("orphans")).first()
    if found["orphans"]:
        log.warning("%d cleaned lines have no order and are not loaded", found["orphans"])
    return {t: found[t] for t in LOAD_ORDER}


def load_tables(wh: Warehouse, prep: Prepared, load_ts: str = DEFAULT_LOAD_TS, stop_after: str | None = None,
                replay_safe: bool = True) -> list[TableLoad]:
    """Load customers, products, orders and order items, in that order, all or nothing each.

    ``stop_after`` ends the run after the named table is written, as an
    interrupted job would.
    """
    built, stored, offered = prep.built, {t: wh.read(t) for t in LOAD_ORDER}, prepared_rows(prep.kept)
    results: dict[str, TableLoad] = {t: TableLoad(t, offered[t]) for t in LOAD_ORDER}
    staged_orders = None

    def new_rows(table: str) -> DataFrame:
        if table == "customers":
            return loading.new_customers(built["customers"], stored["customers"])
        if table == "products":
            return loading.new_products(built["products"], stored["products"])
        if table == "orders":
            return loading.new_orders(built["orders"], stored["orders"], built["customers"], stored["customers"])
        imap = loading.invoice_map(stored["orders"], staged_orders, built["order_items"])
        resolved = loading.resolve_order_ids(built["order_items"], imap)
        return loading.new_order_items(resolved, stored["order_items"], built["products"], stored["products"], replay_safe)

    for table in LOAD_ORDER:
        results[table], staged = load_table(wh, table, new_rows(table), offered[table], load_ts)
        if table == "orders":
            staged_orders = staged
        if results[table].status != "loaded" or stop_after == table:
            break
    return list(results.values())


def ingest(raw: DataFrame, wh: Warehouse, load_ts: str = DEFAULT_LOAD_TS, stop_after: str | None = None,
           replay_safe: bool = True) -> list[TableLoad]:
    """Validate, clean, normalize and load raw lines into the warehouse."""
    run = uuid.uuid4().hex[:12]
    prep = prepare(raw, f"{wh.root}/quarantine/run-{run}")
    return load_tables(wh, prep, load_ts, stop_after, replay_safe)


def rebuild(raw: DataFrame, wh: Warehouse, load_ts: str = DEFAULT_LOAD_TS) -> list[tuple[str, int, str]]:
    """Empty all eight tables, then load the four from the raw lines alone."""
    wh.rebuild_all()
    loads = ingest(raw, wh, load_ts)
    out = []
    for r in loads:
        out.append((r.table_name, wh.read(r.table_name).count() if r.status == "loaded" else 0, r.status))
    for t in ["customer_features", "demand_weekly", "model_runs", "drift_reports"]:
        out.append((t, wh.read(t).count(), "created"))
    return out
