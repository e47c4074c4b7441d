"""Customer features at a snapshot date: RFM, activity, returns and churn target.

Orders are distinct (invoice, customer) pairs of the order history, dated by the
calendar date of their earliest line; nothing dated after the snapshot enters a
feature. Everything is one or two grouped aggregates over the history, so a
large account only adds rows to map-side partial aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import strip_ws


def _date(d) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def customer_orders(history: DataFrame) -> DataFrame:
    """One row per (invoice, customer): order date and total value of its lines."""
    return history.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()).groupBy(
        "invoice_no", "customer_id").agg(
        F.to_date(F.min("invoice_date")).alias("order_date"),
        F.sum("line_total").alias("order_value"),
    )


def rfm_features(orders: DataFrame, snapshot) -> DataFrame:
    """Recency in days, number of orders and total spend per customer at the snapshot."""
    s = _date(snapshot)
    return orders.where(F.col("order_date") <= s).groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("invoice_no").alias("_freq"),
        F.sum("order_value").alias("_money"),
    ).select(
        "customer_id",
        s.alias("snapshot_date"),
        F.datediff(s, F.col("_last")).cast("int").alias("recency_days"),
        F.col("_freq").cast("int").alias("frequency"),
        F.coalesce(F.col("_money"), F.lit(0)).cast("decimal(12,2)").alias("monetary_value"),
    )


def activity_features(history: DataFrame, rfm: DataFrame, snapshot) -> DataFrame:
    """Average order value and number of distinct purchase dates at the snapshot."""
    s = _date(snapshot)
    days = history.where(F.col("customer_id").isNotNull() & (F.to_date("invoice_date") <= s)).groupBy(
        "customer_id").agg(F.count_distinct(F.to_date("invoice_date")).cast("int").alias("days_active"))
    return rfm.join(days, "customer_id", "left").select(
        "customer_id",
        "snapshot_date",
        F.round(F.col("monetary_value") / F.col("frequency"), 2).cast("decimal(10,2)").alias("avg_order_value"),
        F.coalesce(F.col("days_active"), F.lit(0)).alias("days_active"),
    )


def return_rate(rejected: DataFrame, rfm: DataFrame, snapshot) -> DataFrame:
    """Share of a customer's invoices that were cancellations, up to the snapshot.

    Cancellations come from the quarantined lines (reason ``cancellation``), per
    stripped customer id; kept invoices are the snapshot's order frequency.
    """
    s = _date(snapshot)
    cancelled = rejected.where(
        (F.col("reject_reason") == "cancellation") & F.col("customer_id").isNotNull()
        & (F.to_date("invoice_date") <= s)
    ).groupBy(strip_ws("customer_id").alias("customer_id")).agg(
        F.count_distinct("invoice_no").alias("cancelled_invoices"))
    both = cancelled.join(rfm.select("customer_id", F.col("frequency").alias("kept_invoices")), "customer_id",
                          "full_outer")
    c = F.coalesce(F.col("cancelled_invoices"), F.lit(0)).cast("bigint")
    k = F.coalesce(F.col("kept_invoices"), F.lit(0)).cast("bigint")
    return both.where((c + k) > 0).select(
        "customer_id",
        s.alias("snapshot_date"),
        c.alias("cancelled_invoices"),
        k.alias("kept_invoices"),
        F.round(c / (c + k), 4).cast("decimal(5,4)").alias("return_rate"),
    )


def churn_target(history: DataFrame, orders: DataFrame, rfm: DataFrame, snapshot, horizon_days: int = 90) -> DataFrame:
    """True when the customer orders nothing in the horizon after the snapshot.

    Null when the history, guest orders included, ends before the horizon does.
    """
    s = _date(snapshot)
    end = F.date_add(s, horizon_days)
    ahead = orders.where((F.col("order_date") > s) & (F.col("order_date") <= end)).select(
        "customer_id").distinct().withColumn("_ordered", F.lit(True))
    placed = history.groupBy("invoice_no").agg(F.to_date(F.min("invoice_date")).alias("order_date"))
    data_end = placed.agg(F.max("order_date")).first()[0]
    known = F.lit(data_end is not None) & (F.lit(data_end).cast("date") >= end)
    return rfm.select("customer_id", "snapshot_date").join(ahead, "customer_id", "left").select(
        "customer_id",
        "snapshot_date",
        F.when(known, F.col("_ordered").isNull()).alias("churned"),
    )


def snapshot_features(history: DataFrame, orders: DataFrame, rejected: DataFrame, snapshot,
                      missing_return_rate: float | None = 0.0) -> DataFrame:
    """RFM, activity and return rate of every customer at the snapshot.

    A customer with no return-rate row gets ``missing_return_rate`` (0 for model
    inputs, None to keep it null in the stored features).
    """
    rfm = rfm_features(orders, snapshot)
    act = activity_features(history, rfm, snapshot)
    rr = return_rate(rejected, rfm, snapshot).select("customer_id", "return_rate")
    out = rfm.join(act.drop("snapshot_date"), "customer_id").join(rr, "customer_id", "left")
    if missing_return_rate is None:
        return out
    return out.withColumn("return_rate", F.coalesce(F.col("return_rate"), F.lit(missing_return_rate).cast("decimal(5,4)")))


def month_ends(first: str, last: str) -> list[dt.date]:
    out = []
    y, m = dt.date.fromisoformat(first).year, dt.date.fromisoformat(first).month
    end = dt.date.fromisoformat(last)
    while True:
        nxt = dt.date(y + (m // 12), m % 12 + 1, 1)
        d = nxt - dt.timedelta(days=1)
        if d > end:
            return out
        out.append(d)
        y, m = nxt.year, nxt.month


def feature_history(history: DataFrame, orders: DataFrame, first: str, last: str) -> DataFrame:
    """RFM and activity features at every month end from ``first`` to ``last``.

    Instead of one pass per snapshot, orders and purchase dates are summed per
    customer and month once; each date and invoice falls in exactly one month, so
    running sums over a customer's months give frequency, spend and active days
    at every month end. Activity before the first snapshot is folded into it.
    Customers appear from the month of their first order.
    """
    ends = month_ends(first, last)
    start, stop = F.lit(ends[0]), F.lit(ends[-1])

    def snap(d: Column) -> Column:
        return F.greatest(F.last_day(d), start)

    per_month = orders.where(F.col("order_date") <= stop).groupBy(
        "customer_id", snap(F.col("order_date")).alias("snapshot_date")).agg(
        F.count_distinct("invoice_no").alias("_n"),
        F.sum("order_value").alias("_v"),
        F.max("order_date").alias("_last"),
    )
    dates = history.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()).select(
        "customer_id", F.to_date("invoice_date").alias("_d")).where(F.col("_d") <= stop)
    days = dates.groupBy("customer_id", snap(F.col("_d")).alias("snapshot_date")).agg(
        F.count_distinct("_d").alias("_days"))
    grid = per_month.groupBy("customer_id").agg(F.min("snapshot_date").alias("_first")).select(
        "customer_id",
        F.explode(F.sequence(F.col("_first"), stop, F.expr("interval 1 month"))).alias("_m"),
    ).select("customer_id", F.last_day("_m").alias("snapshot_date"))
    w = Window.partitionBy("customer_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    joined = grid.join(per_month, ["customer_id", "snapshot_date"], "left").join(
        days, ["customer_id", "snapshot_date"], "left")
    run = joined.select(
        "customer_id", "snapshot_date",
        F.sum(F.coalesce("_n", F.lit(0))).over(w).alias("_freq"),
        F.sum(F.coalesce("_v", F.lit(0))).over(w).alias("_money"),
        F.max("_last").over(w).alias("_lastd"),
        F.sum(F.coalesce("_days", F.lit(0))).over(w).alias("_dact"),
    )
    return run.select(
        "customer_id",
        "snapshot_date",
        F.datediff("snapshot_date", "_lastd").cast("int").alias("recency_days"),
        F.col("_freq").cast("int").alias("frequency"),
        F.col("_money").cast("decimal(12,2)").alias("monetary_value"),
        F.round(F.col("_money") / F.col("_freq"), 2).cast("decimal(10,2)").alias("avg_order_value"),
        F.col("_dact").cast("int").alias("days_active"),
    )
