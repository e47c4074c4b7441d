"""Products that are bought in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bought_together(history: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Pairs of products found together in at least ``min_share`` of all orders, with their lift.

    A pair can't be more frequent than its products, so rarer products go before pairs are
    made: at most (products per order / min_share) products are left, whatever the catalogue.
    """
    baskets = history.where(F.col("stock_code").isNotNull()).select("invoice_no", "stock_code").distinct()
    enough = F.broadcast(baskets.agg((F.count_distinct("invoice_no")).alias("orders")))
    counts = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")).join(
        enough, F.col("n") >= F.col("orders") * min_share)
    common = baskets.join(counts.select("stock_code"), "stock_code", "left_semi")
    a = common.selectExpr("invoice_no", "stock_code AS product_a")
    b = common.selectExpr("invoice_no", "stock_code AS product_b")
    pairs = a.join(b, "invoice_no").where(F.col("product_a") < F.col("product_b")).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    out = pairs.join(counts.selectExpr("stock_code AS product_a", "n AS orders_a", "orders"), "product_a").join(
        counts.selectExpr("stock_code AS product_b", "n AS orders_b"), "product_b")
    lift = F.col("orders_together").cast("double") * F.col("orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return out.where(F.col("orders_together") >= F.col("orders") * min_share).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
