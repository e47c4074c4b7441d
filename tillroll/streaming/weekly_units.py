"""Running weekly units per product from arriving invoice lines.

Lines that pass the row rules and carry a time and a stock code count toward
their product and Monday week. A line is late when its invoice time is more than
14 days before the latest one of all earlier arrival days; late lines are
dropped, and repeated lines count once. Spark's own watermark moves with each
micro-batch, so what it drops depends on how files fall into batches. Here the
stream only logs the passing lines, exactly once, and lateness follows from the
arrival days: a running maximum over one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import nan_to_null
from tillroll.functions.text import strip_ws
from tillroll.functions.time import week_start
from tillroll.operators.cleaning import DUPLICATE_KEY, passes_row_rules
from tillroll.schemas import RAW_SCHEMA

LATE_DAYS = 14

PASSED_SCHEMA = "arrival_day date, invoice_no string, stock_code string, quantity int, unit_price double, invoice_date timestamp_ntz"


def run(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int = 1000) -> None:
    """Log the passing lines of every file that has arrived, from the checkpoint on.

    ``files_per_trigger`` bounds a micro-batch and has no effect on the result.
    """
    source = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    lines = source.withColumn("unit_price", nan_to_null("unit_price"))
    passed = lines.where(passes_row_rules() & F.col("invoice_date").isNotNull() & F.col("stock_code").isNotNull())
    q = (passed.select(F.to_date("received_at").alias("arrival_day"), *DUPLICATE_KEY).writeStream.format("parquet")
         .option("path", f"{out_dir}/passed").option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def judged_lines(spark: SparkSession, out_dir: str, late_days: int = LATE_DAYS) -> DataFrame:
    """All logged lines, with whether each came too late to count."""
    lines = spark.read.schema(PASSED_SCHEMA).parquet(f"{out_dir}/passed")
    # One row per arrival day. Late lines are older than the latest time and don't move it.
    earlier = Window.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, -1)
    latest = lines.groupBy("arrival_day").agg(F.max("invoice_date").alias("latest"))
    marks = latest.select("arrival_day", (F.max("latest").over(earlier) - F.make_dt_interval(days=F.lit(late_days))).alias("mark"))
    return lines.join(marks, "arrival_day").withColumn("late", F.coalesce(F.col("invoice_date") < F.col("mark"), F.lit(False))).drop("mark")


def weekly_units(spark: SparkSession, out_dir: str) -> DataFrame:
    """Units per (stripped stock code, week) over all counted lines so far."""
    counted = judged_lines(spark, out_dir).where(~F.col("late")).dropDuplicates(DUPLICATE_KEY)
    return counted.groupBy(strip_ws("stock_code").alias("stock_code"), week_start("invoice_date").alias("week_start")).agg(
        F.sum("quantity").cast("bigint").alias("units_sold"))


def dropped_late(spark: SparkSession, out_dir: str) -> int:
    """How many lines came too late."""
    return judged_lines(spark, out_dir).where("late").count()
