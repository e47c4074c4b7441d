"""Bring the feature and demand tables up to date after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.demand import demand_forecast, weekly_demand
from tillroll.operators.features import customer_orders, feature_history
from tillroll.operators.keys import max_or_zero
from tillroll.schemas import ID_COLUMNS, TABLE_KEYS
from tillroll.sources.warehouse import Warehouse


def refresh_marts(history: DataFrame, wh: Warehouse, products: DataFrame, customers: DataFrame, first: str, last: str) -> DataFrame:
    """Upsert weekly demand with its forecasts, and customer features at each month end from ``first`` to ``last``.

    history: order lines, read several times. products (stock_code) and customers (customer_id): all that exist. A table
    with a row that refers to nothing stays as it was. Stored rows keep their ids, and churn scores of other jobs.

    Returns one row per row of this run: table_name, parent_key, period_date, row_id, is_new and violation.
    """
    marts = {
        "demand_weekly": (demand_forecast(weekly_demand(history)), products),
        "customer_features": (feature_history(history, customer_orders(history), first, last), customers),
    }
    reports = []
    for table, (rows, parents) in marts.items():
        parent, period = TABLE_KEYS[table]
        stored = max_or_zero(wh.read(table), ID_COLUMNS[table])
        merged = wh.merge(rows, table)
        known = parents.select(parent).distinct().withColumn("_known", F.lit(True))
        dangling = F.when(F.col(parent).isNotNull() & F.col("_known").isNull(), "foreign_key")
        report = merged.join(known, parent, "left").select(
            F.lit(table).alias("table_name"), F.col(parent).alias("parent_key"), F.col(period).alias("period_date"),
            F.col(ID_COLUMNS[table]).alias("row_id"), (F.col(ID_COLUMNS[table]) > stored).alias("is_new"), dangling.alias("violation"))
        if report.where("violation is not null").isEmpty():
            wh.replace(merged, table)
        reports.append(report)
    return reports[0].unionByName(reports[1])
