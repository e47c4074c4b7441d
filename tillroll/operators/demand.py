"""Weekly demand per product and its moving-average forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.time import week_start


def weekly_demand(history: DataFrame) -> DataFrame:
    """Units and revenue per product and Monday-starting week."""
    return history.where(F.col("invoice_date").isNotNull() & F.col("stock_code").isNotNull()).groupBy(
        "stock_code", week_start("invoice_date").alias("week_start")).agg(
        F.sum("quantity").cast("int").alias("units_sold"),
        F.sum("line_total").cast("decimal(12,2)").alias("revenue"),
    )


def fill_weeks(weekly: DataFrame) -> DataFrame:
    """Every week from a product's first to its last week; empty weeks as 0 units, 0.00 revenue."""
    span = weekly.groupBy("stock_code").agg(F.min("week_start").alias("_a"), F.max("week_start").alias("_b"))
    grid = span.select("stock_code", F.explode(F.sequence("_a", "_b", F.expr("interval 1 week"))).alias("week_start"))
    return grid.join(weekly, ["stock_code", "week_start"], "left").select(
        "stock_code", "week_start",
        F.coalesce("units_sold", F.lit(0)).cast("int").alias("units_sold"),
        F.coalesce("revenue", F.lit(0).cast("decimal(12,2)")).cast("decimal(12,2)").alias("revenue"),
    )


def demand_forecast(weekly: DataFrame, window: int = 8, z: float = 1.96) -> DataFrame:
    """Mean of the previous ``window`` weeks with a band of ``z`` sample deviations.

    The window only looks at the product's own earlier weeks, so its partitions
    hold one row per week of one product, whatever that product sells.
    """
    filled = fill_weeks(weekly)
    w = Window.partitionBy("stock_code").orderBy("week_start").rowsBetween(-window, -1)
    mean, sd = F.avg("units_sold").over(w), F.stddev_samp("units_sold").over(w)
    stats = filled.withColumn("_mean", mean).withColumn("_sd", sd)
    return stats.select(
        "stock_code", "week_start", "units_sold", "revenue",
        F.round("_mean").cast("int").alias("forecast_units"),
        F.when(F.col("_sd").isNotNull(), F.round(F.greatest(F.lit(0.0), F.col("_mean") - z * F.col("_sd"))))
        .cast("int").alias("forecast_lower"),
        F.round(F.col("_mean") + z * F.col("_sd")).cast("int").alias("forecast_upper"),
    )


def backfill_weeks(history: DataFrame, cutoff: str) -> DataFrame:
    """Weekly demand of closed weeks touched by lines arriving after the cutoff.

    A line arrives late when it is new and its raw line was received after the
    cutoff; closed weeks start before the cutoff's own week. Values cover all
    lines of the week, ready to upsert over the stored rows.
    """
    c = F.lit(cutoff).cast("timestamp_ntz")
    open_week = week_start(c)
    touched = history.where(
        (F.col("source") == "new") & (F.col("received_at") > c) & F.col("invoice_date").isNotNull()
        & F.col("stock_code").isNotNull()
    ).select("stock_code", week_start("invoice_date").alias("week_start")).where(
        F.col("week_start") < open_week).distinct()
    return weekly_demand(history).join(touched, ["stock_code", "week_start"], "left_semi")


def forecast_errors(forecast: DataFrame, *keys: str) -> DataFrame:
    """How far forecasts were from the units sold, per ``keys`` (none: over all products)."""
    error = F.col("forecast_units") - F.col("units_sold")
    inside = F.col("units_sold").between(F.col("forecast_lower"), F.col("forecast_upper")).cast("double")
    banded = F.when(F.col("forecast_lower").isNotNull() & F.col("forecast_upper").isNotNull(), inside)
    return forecast.where(F.col("forecast_units").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("weeks"), F.avg(F.abs(error)).alias("mean_abs_error"), F.avg(error).alias("mean_error"),
        F.avg(banded).alias("band_coverage"))


def price_history(kept: DataFrame, stored_products: DataFrame) -> DataFrame:
    """Per product and week the median line price, the stored price, and whether they differ in cents."""
    lines = kept.where(F.col("stock_code").isNotNull() & F.col("invoice_date").isNotNull() & F.col("unit_price").isNotNull())
    weekly = lines.groupBy("stock_code", week_start("invoice_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.median("unit_price").alias("median_price"))
    stored = stored_products.select("stock_code", F.col("unit_price").alias("stored_price"))
    return weekly.join(stored, "stock_code", "left").withColumn(
        "repriced", F.round("median_price", 2).cast("decimal(20,2)") != F.col("stored_price"))
