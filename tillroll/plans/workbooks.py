"""Load a delivery of branch workbooks into the warehouse in one run.

Each workbook is judged as if it came alone: its columns first, then the rows that it would
insert. All are judged in the same Spark jobs, so a delivery of many small files costs no more
than one large file. Refused workbooks are left out whole, and the lines of all others are one
ingest, in which lines that several workbooks hold are stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import kept_lines
from tillroll.operators.keys import assign_dense_ids
from tillroll.operators.loading import independent_violations
from tillroll.plans.ingest import DEFAULT_LOAD_TS, ingest
from tillroll.schemas import LOAD_ORDER
from tillroll.sources.raw import typed_lines
from tillroll.sources.warehouse import Warehouse
from tillroll.sources.workbook import missing_columns, workbook_lines

#: More rows than a sheet can have (2^20), and more sheets than a workbook is given.
_ROWS = 1 << 21


def ingest_delivery(files: DataFrame, wh: Warehouse, work_dir: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Load the workbooks of ``files`` (file_id, content) into ``wh``.

    Returns one row per workbook: file_id; status ('missing_columns', 'violation' or 'loaded'); missing_columns (null
    if it has all); lines (rows read) and inserted_items (order lines written from it). A workbook without rows is loaded.
    work_dir: a new folder for the lines read and, under ``violations``, the rows for which workbooks were refused.
    """
    spark = files.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work_dir}/{name}")

    # The delivery's sheets are numbered in order of their files, and rows in order of their sheets.
    numbers = assign_dense_ids(files.select("file_id"), ["file_id"], "sheet_no")
    judged = written(numbers.join(missing_columns(files), "file_id"), "files")
    own_place = F.col("sheet_no").cast("bigint") * _ROWS + F.col("row_no")
    decoded = workbook_lines(files).withColumn("row_no", own_place).drop("sheet_no")
    lines = written(decoded.join(judged.selectExpr("file_id", "cast(sheet_no as int) sheet_no"), "file_id"), "lines")

    complete = lines.join(judged.where("missing_columns is null").select("file_id"), "file_id", "left_semi")
    stored = {t: wh.read(t) for t in LOAD_ORDER}
    violations = written(independent_violations(kept_lines(complete, ["file_id"]), stored, ["file_id"]), "violations")
    refused = violations.select("file_id").distinct().withColumn("refused", F.lit(True))
    counts = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    status = F.when(F.col("missing_columns").isNotNull(), "missing_columns").when(F.col("refused"), "violation").otherwise("loaded")
    report = judged.join(refused, "file_id", "left").join(counts, "file_id", "left").withColumn("status", status)
    report = written(report.fillna(0, ["lines"]), "status")

    accepted = lines.join(report.where("status = 'loaded'").select("file_id"), "file_id", "left_semi")
    loads = ingest(typed_lines(accepted.withColumn("received_at", F.lit(load_ts).cast("timestamp_ntz"))), wh, load_ts)
    items = loads[-1]
    if items.status == "loaded":
        inserted = spark.read.parquet(items.path).groupBy("sheet_no").agg(F.count(F.lit(1)).alias("inserted_items"))
        report = report.join(inserted, "sheet_no", "left").fillna(0, ["inserted_items"])
    else:
        report = report.withColumn("inserted_items", F.lit(0).cast("bigint"))
    return report.select("file_id", "status", "missing_columns", "lines", "inserted_items")
