"""Sales per month and country, with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: By the grouping number of (month, country): which of the two a row keeps.
LEVELS = ["month_country", "month", "country", "all"]


def sales_report(history: DataFrame, stored_orders: DataFrame, built_orders: DataFrame) -> DataFrame:
    """Orders, customers, units and revenue per month and country, per month, per country and in all.

    A line's country is that of its order, stored or new; null is a country of its own. Lines
    without a date don't count. Lines are added up per order first, so that only orders
    take part in the subtotals.
    """
    dated = history.where(F.col("invoice_date").isNotNull())
    stored = dated.where("source = 'stored'").join(stored_orders.select("order_id", "country"), "order_id")
    new = dated.where("source = 'new'").join(built_orders.select("invoice_no", "country"), "invoice_no")
    columns = [F.to_date(F.trunc("invoice_date", "month")).alias("month"), "country", "invoice_no", "customer_id", "quantity", "line_total"]
    orders = stored.select(*columns).unionByName(new.select(*columns)).groupBy("month", "country", "invoice_no", "customer_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    level = F.element_at(F.array(*map(F.lit, LEVELS)), (F.grouping_id() + 1).cast("int"))
    return orders.cube("month", "country").agg(
        level.alias("level"),
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    ).select("level", "month", "country", "orders", "customers", "units", "revenue")
