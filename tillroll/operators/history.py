"""Order history: stored order lines plus new ones from cleaned raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import cents, line_total
from tillroll.functions.time import as_utc

HISTORY_COLUMNS = ["invoice_no", "customer_id", "invoice_date", "stock_code", "quantity", "unit_price", "line_total",
                   "source"]


def order_history(stored_orders: DataFrame, stored_items: DataFrame, built_orders: DataFrame,
                  built_items: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """One row per order line, stored and new, with line totals.

    Stored lines join their stored order (lines without one are left out). New
    lines are kept lines whose invoice is not stored, with quantity and price,
    joined to their built order; their times are read as UTC. Besides the
    listed columns the rows carry ``order_id`` (stored only) and ``received_at``
    (new only, when the kept lines themselves are given as ``kept``, which then
    stand in for ``built_items``) for downstream jobs.
    """
    stored = stored_items.join(stored_orders.select("order_id", "invoice_no", "customer_id", "invoice_date"),
                               "order_id", "inner").select(
        "invoice_no", "customer_id", F.col("invoice_date").cast("timestamp").alias("invoice_date"), "stock_code",
        "quantity", F.col("unit_price").cast("decimal(10,2)").alias("unit_price"),
        line_total("quantity", F.col("unit_price").cast("decimal(10,2)")).alias("line_total"),
        F.lit("stored").alias("source"), "order_id", F.lit(None).cast("timestamp_ntz").alias("received_at"))
    if kept is not None:
        built_items = kept.select("row_no", "sheet_no", "invoice_no", "stock_code", "quantity", "unit_price",
                                  "received_at")
    else:
        built_items = built_items.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    items = built_items.where(
        F.col("invoice_no").isNotNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    ).join(stored_orders.select("invoice_no"), "invoice_no", "left_anti")
    new = items.join(built_orders.select("invoice_no", "customer_id", F.col("invoice_date").alias("_order_date")),
                     "invoice_no", "inner").select(
        "invoice_no", "customer_id", as_utc("_order_date").alias("invoice_date"), "stock_code", "quantity",
        cents("unit_price").alias("unit_price"), line_total("quantity", cents("unit_price")).alias("line_total"),
        F.lit("new").alias("source"), F.lit(None).cast("bigint").alias("order_id"), "received_at")
    return stored.unionByName(new)


def order_totals(history: DataFrame) -> DataFrame:
    """Per invoice: its customer and time, number of lines, units and exact total value.

    When an invoice number was stored more than once, the values of the stored
    order with the smallest id are reported.
    """
    pick = F.struct(F.when(F.col("source") == "stored", 0).otherwise(1), F.col("order_id"))
    return history.groupBy("invoice_no").agg(
        F.min_by(F.col("customer_id"), pick).alias("customer_id"),
        F.min_by(F.col("invoice_date"), pick).alias("invoice_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").alias("order_value"),
    )
