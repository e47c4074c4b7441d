"""Reports over small histories whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

from tillroll.operators.baskets import bought_together
from tillroll.operators.demand import forecast_errors, price_history
from tillroll.operators.reconcile import reconcile_orders
from tillroll.operators.retention import cohort_retention

T = dt.datetime


def test_retention_counts_each_customer_once_a_month(spark):
    rows = [("a", T(2023, 1, 5)), ("a", T(2023, 1, 9)), ("a", T(2023, 3, 31)), ("b", T(2023, 1, 31)), ("c", T(2023, 2, 1)), (None, T(2023, 4, 2)), ("d", None)]
    got = cohort_retention(spark.createDataFrame(rows, "customer_id string, invoice_date timestamp_ntz")).collect()
    assert {(r.cohort_month.month, r.months_since): (r.cohort_size, r.active_customers, r.retention) for r in got} == {
        (1, 0): (2, 2, Decimal(1)), (1, 1): (2, 0, Decimal(0)), (1, 2): (2, 1, Decimal("0.5")),
        (2, 0): (1, 1, Decimal(1)), (2, 1): (1, 0, Decimal(0))}


def test_pairs_and_lift(spark):
    rows = [("1", "A"), ("1", "A"), ("1", "B"), ("2", "A"), ("2", "B"), ("2", "c"), ("3", "A"), ("4", "D"), ("4", None)]
    got = bought_together(spark.createDataFrame(rows, "invoice_no string, stock_code string"), min_share=0.5).collect()
    assert [tuple(r) for r in got] == [("A", "B", 2, 3, 2, 2 * 4 / (3 * 2))]


def test_reconciliation_pairs_each_line_once(spark):
    d = Decimal("1.50")
    items = [("1", "A", 2, 1.5), ("1", "A", 2, 1.5), ("2", "A", 1, 1.5), ("4", "B", 1, None), (None, "B", 1, 1.0)]
    stored = [(10, "A", 2, d), (11, "A", 1, d), (13, "B", 1, None), (99, "B", 1, d)]
    orders = [(10, "1"), (11, "2"), (12, "3"), (13, "4")]
    got = reconcile_orders(
        spark.createDataFrame([*items, ("5", "C", 1, 1.0)], "invoice_no string, stock_code string, quantity int, unit_price double"),
        spark.createDataFrame(orders, "order_id long, invoice_no string"),
        spark.createDataFrame(stored, "order_id long, stock_code string, quantity int, unit_price decimal(10,2)")).collect()
    assert {r.invoice_no: tuple(r)[1:] for r in got} == {
        "1": (2, 1, 1, "different"), "2": (1, 1, 1, "equal"), "3": (0, 0, 0, "not_delivered"), "4": (1, 1, 1, "equal"), "5": (1, 0, 0, "not_loaded")}


def test_price_history_flags_repricing_in_cents(spark):
    kept = [("A", T(2023, 1, 2), 1.004), ("A", T(2023, 1, 8, 23), 1.0), ("A", T(2023, 1, 9), 1.005), ("B", T(2023, 1, 9), 2.0), ("B", None, 9.0)]
    stored = spark.createDataFrame([("A", Decimal("1.00"))], "stock_code string, unit_price decimal(10,2)")
    got = price_history(spark.createDataFrame(kept, "stock_code string, invoice_date timestamp_ntz, unit_price double"), stored).collect()
    assert {(r.stock_code, r.week_start.day): (r.lines, r.median_price, r.repriced) for r in got} == {
        ("A", 2): (2, 1.002, False), ("A", 9): (1, 1.005, True), ("B", 9): (1, 2.0, None)}


def test_forecast_errors(spark):
    rows = [("A", 10, 12, 8, 12), ("A", 10, 7, 5, 9), ("A", 5, None, None, None), ("B", 1, 1, None, 2)]
    got = forecast_errors(spark.createDataFrame(rows, "stock_code string, units_sold int, forecast_units int, forecast_lower int, forecast_upper int"), "stock_code")
    assert {r.stock_code: tuple(r)[1:] for r in got.collect()} == {"A": (2, 2.5, -0.5, 0.5), "B": (1, 0.0, 0.0, None)}
