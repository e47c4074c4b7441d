import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.plans.marts import refresh_marts
from tillroll.session import new_run_dir
from tillroll.sources.warehouse import Warehouse


def _history(spark, lines):
    """Made-up order lines: invoice, customer, day of January 2024, product, units."""
    rows = [(i, c, dt.datetime(2024, 1, d, 9), p, n, Decimal(n)) for i, c, d, p, n in lines]
    return spark.createDataFrame(rows, "invoice_no string, customer_id string, invoice_date timestamp, stock_code string, quantity int, line_total decimal(12,2)")


def test_ids_last_and_faulty_tables_stay_as_they_were(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-refresh"))
    products, customers = (spark.createDataFrame([(v,) for v in "abc"], f"{c} string") for c in ("stock_code", "customer_id"))
    run = {"wh": wh, "products": products, "customers": customers, "first": "2024-01-31", "last": "2024-01-31"}
    old = [("1", "b", 2, "b", 3), ("2", "c", 16, "b", 1)]

    def report(rows):
        return sorted(tuple(r) for r in rows.select("table_name", "parent_key", F.dayofmonth("period_date"), "row_id", "is_new", "violation").collect())

    assert report(refresh_marts(_history(spark, old), **run)) == [
        ("customer_features", "b", 31, 1, True, None), ("customer_features", "c", 31, 2, True, None),
        ("demand_weekly", "b", 1, 1, True, None), ("demand_weekly", "b", 8, 2, True, None), ("demand_weekly", "b", 15, 3, True, None)]
    again = report(refresh_marts(_history(spark, old), **run))
    assert [r[3] for r in again] == [1, 2, 1, 2, 3] and not any(r[4] for r in again)

    more = [*old, ("3", "a", 9, "b", 7), ("4", "a", 9, "unknown", 7)]
    assert report(refresh_marts(_history(spark, more), **run)) == [
        ("customer_features", "a", 31, 3, True, None), ("customer_features", "b", 31, 1, False, None), ("customer_features", "c", 31, 2, False, None),
        ("demand_weekly", "b", 1, 1, False, None), ("demand_weekly", "b", 8, 2, False, None), ("demand_weekly", "b", 15, 3, False, None),
        ("demand_weekly", "unknown", 8, 4, True, "foreign_key")]
    assert wh.read("customer_features").count() == 3
    assert [r.units_sold for r in wh.read("demand_weekly").orderBy("demand_id").collect()] == [3, 0, 1]
