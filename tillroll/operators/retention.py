"""Customer retention by month of first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cohort_retention(history: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: how many of its customers order.

    Lines without a customer or a date don't count. Every month up to the latest one of the
    others has a row, also without orders.
    """
    dated = history.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    months = dated.select("customer_id", F.to_date(F.trunc("invoice_date", "month")).alias("month")).distinct()
    firsts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.round(F.months_between("month", "cohort_month")).cast("int")
    active = months.join(firsts, "customer_id").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    # One row per cohort from here on.
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = months.agg(F.max("month").alias("last_month"))
    age = F.round(F.months_between("last_month", "cohort_month")).cast("int")
    grid = sizes.join(F.broadcast(last), F.col("cohort_month") <= F.col("last_month")).select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), age)).alias("months_since"))
    n = F.coalesce("active_customers", F.lit(0).cast("bigint"))
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", n.alias("active_customers"),
        F.round(n / F.col("cohort_size"), 4).cast("decimal(5,4)").alias("retention"))
