"""Split cleaned lines into customers, products, orders and order lines.

Each table is one grouped aggregate over the kept lines. The order-dependent
choices (first country, first customer of an invoice, latest description) are
``min_by`` / ``max_by`` over the source position, so they are deterministic
under any partitioning and still combine map-side before the shuffle, which
keeps a wholesale account holding a large share of lines from landing whole in
one task. Null grouping keys are dropped, as a grouped table has no null key.

``within`` names columns (such as a file's id) that split the lines into independent
loads; each then has tables of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ordering import first_non_null, latest_non_null


def build_customers(kept: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per stripped customer id: first non-null country and first purchase date."""
    return (
        kept.where(F.col("customer_id").isNotNull())
        .groupBy(*within, "customer_id")
        .agg(
            first_non_null("country").alias("country"),
            F.to_date(F.min("invoice_date")).alias("first_purchase"),
        )
    )


def build_products(kept: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per stripped stock code: latest description and exact median line price.

    The median is per line, not weighted by quantity, and averages the two middle
    values of an even count. Spark keeps one count per distinct price per product,
    which stays small for a price list.
    """
    return (
        kept.where(F.col("stock_code").isNotNull())
        .groupBy(*within, "stock_code")
        .agg(
            latest_non_null("description", "invoice_date").alias("description"),
            F.median("unit_price").alias("unit_price"),
        )
    )


def build_orders(kept: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per invoice number as stored: first non-null customer, time and country."""
    return (
        kept.where(F.col("invoice_no").isNotNull())
        .groupBy(*within, "invoice_no")
        .agg(
            first_non_null("customer_id").alias("customer_id"),
            first_non_null("invoice_date").alias("invoice_date"),
            first_non_null("country").alias("country"),
        )
    )


def build_order_items(kept: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per kept line; lines of the same invoice and code stay separate."""
    return kept.select(*within, "row_no", "sheet_no", "invoice_no", "stock_code", "quantity", "unit_price")


def normalize(kept: DataFrame, within: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The four tables, all planned over the same cleaned input."""
    return {
        "customers": build_customers(kept, within),
        "products": build_products(kept, within),
        "orders": build_orders(kept, within),
        "order_items": build_order_items(kept, within),
    }
