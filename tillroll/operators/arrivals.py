"""Arrival-time reports over raw lines: late lines and per-day cleaning outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.time import week_start

LATE_DAYS = 2


def late_line_report(raw: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per arrival date: lines received more than ``late_days`` days after their invoice time."""
    delay = F.timestamp_diff("SECOND", F.col("invoice_date"), F.col("received_at"))
    due = F.col("invoice_date") + F.make_dt_interval(days=F.lit(late_days))
    late = raw.where(F.col("received_at") > due).withColumn("_delay", delay)
    return late.groupBy(F.to_date("received_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.count_distinct("invoice_no").alias("late_invoices"),
        F.floor(F.max("_delay") / 86400).cast("int").alias("max_delay_days"),
        week_start(F.min("invoice_date")).alias("oldest_week"),
    )


def arrival_outcomes(kept: DataFrame, rejected: DataFrame) -> DataFrame:
    """Lines per arrival date and cleaning outcome ('kept' or the reject reason)."""
    both = kept.select("received_at", F.lit("kept").alias("outcome")).unionByName(
        rejected.select("received_at", F.col("reject_reason").alias("outcome")))
    return both.groupBy(F.to_date("received_at").alias("arrival_date"), "outcome").agg(
        F.count(F.lit(1)).alias("lines"))
