"""Small invoice-line frames built by the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from tillroll.schemas import RAW_SCHEMA

RECEIVED = dt.datetime(2011, 1, 10, 2, 0)


def _line(row_no, invoice, code, desc, qty, ts, price, cust, country, sheet=0, received=RECEIVED):
    return (row_no, sheet, invoice, code, desc, qty, ts, price, cust, country, received)


def one_per_rule(spark):
    """One kept line, and for each row rule a line that fails it alone; the last repeats the first."""
    t = dt.datetime
    rows = [
        _line(1, "700101", "44210", "blue enamel jug", 3, t(2011, 1, 4, 11, 15), 7.25, "21500", "Norway"),
        _line(2, "C700102", "44211", "tin tray", 2, t(2011, 1, 4, 12, 0), 3.1, "21501", "Norway"),
        _line(3, "700103", "44212", "paper lantern", 10, t(2011, 1, 5, 9, 30), -0.4, "21502", "Malta"),
        _line(4, "700104", "DOT", "delivery", 1, t(2011, 1, 5, 9, 45), 12.0, "21503", "Malta"),
        _line(5, "700105", "44213", "cork mat", 0, t(2011, 1, 6, 16, 20), 1.95, "21504", "Japan"),
        _line(6, "700101", "44210", "blue enamel jug", 3, t(2011, 1, 4, 11, 15), 7.25, "21500", "Norway"),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def edge_rows(spark):
    """Eleven lines covering nulls, spacing, case, repeats and rounding edges."""
    t = dt.datetime
    rows = [
        _line(1, "100", "A1", None, 2, t(2011, 1, 5, 10, 5), 1.0, "7", None),
        _line(2, "100", "A1", " kid's 3d t-light ", 3, t(2011, 1, 5, 10, 0), 2.0, " 7", "France "),
        _line(3, "099", "A1", "OLD NAME", 1, t(2011, 1, 1, 9, 0), 4.0, "7", "Spain"),
        _line(4, "100", "A1", "OTHER", 2, t(2011, 1, 5, 10, 5), 1.0, "8", "Italy"),
        _line(5, "C101", "POST", "X", -1, t(2011, 1, 6, 8, 0), 0.0, None, "UK"),
        _line(6, "102", "B2", "X", 1, t(2011, 1, 6, 8, 0), 1.0, None, "UK"),
        _line(7, "c103", "POST ", "POSTAGE", 1, t(2011, 1, 6, 8, 0), 2.55, "9", "UK"),
        _line(8, "c103", "POST ", "POSTAGE", 1, t(2011, 1, 6, 8, 0), 2.56, "9", "UK"),
        _line(9, None, "B2", "BOWL", 1, t(2011, 1, 7, 8, 0), 0.001, "9", "UK"),
        _line(10, "104", "B2", "BOWL", None, t(2011, 1, 8, 8, 0), None, " ", "UK"),
        _line(11, "105", "B2", "BOWL", 0, t(2011, 1, 8, 8, 0), 1.0, "9", "UK"),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)
