"""Compare stored orders with the delivered lines, invoice by invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import try_decimal

_LINE = ["invoice_no", "stock_code", "quantity", "unit_price"]


def reconcile_orders(items: DataFrame, stored_orders: DataFrame, stored_items: DataFrame) -> DataFrame:
    """Per invoice: delivered lines, stored lines, how many of them pair up, and what that means.

    Equal lines are counted before the two sides meet, so repeated lines never multiply.
    """
    source = items.where(F.col("invoice_no").isNotNull()).withColumn("unit_price", try_decimal("unit_price", 10, 2))
    kept = stored_items.join(stored_orders.select("order_id", "invoice_no"), "order_id")
    sides = source.select(*_LINE, F.lit(1).alias("s"), F.lit(0).alias("t")).unionByName(
        kept.select(*_LINE, F.lit(0).alias("s"), F.lit(1).alias("t")))
    lines = sides.groupBy(*_LINE).agg(F.sum("s").alias("s"), F.sum("t").alias("t"))
    counts = lines.groupBy("invoice_no").agg(
        F.sum("s").alias("source_lines"), F.sum("t").alias("stored_lines"), F.sum(F.least("s", "t")).alias("matched_lines"))
    known = stored_orders.select("invoice_no").distinct().withColumn("loaded", F.lit(True))
    zero = F.lit(0).cast("bigint")
    out = counts.join(known, "invoice_no", "full").select(
        "invoice_no", "loaded", *[F.coalesce(c, zero).alias(c) for c in ("source_lines", "stored_lines", "matched_lines")])
    same = (F.col("source_lines") == F.col("matched_lines")) & (F.col("stored_lines") == F.col("matched_lines"))
    status = (F.when(F.col("loaded").isNull(), "not_loaded").when(F.col("source_lines") == 0, "not_delivered")
              .when(same, "equal").otherwise("different"))
    return out.withColumn("status", status).drop("loaded")
