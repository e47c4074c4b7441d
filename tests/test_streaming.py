"""Streams over export files written by the test, with a stop and restart between deliveries."""

import datetime as dt
import os
import random
import tempfile
import time

import pytest
from tillroll.operators.cleaning import clean
from tillroll.schemas import RAW_SCHEMA
from tillroll.streaming import weekly_units


def _line(row_no, invoice, code, qty, ts, price, cust, received, sheet=0):
    return (row_no, sheet, invoice, code, "MUG", qty, ts, price, cust, "UK", received)


def _deliver(spark, folder, name, rows, order):
    """Write one export file into the landing folder, stamped in delivery order."""
    staging = tempfile.mkdtemp(prefix="export-")
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("overwrite").parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    target = os.path.join(folder, f"{name}.parquet")
    os.rename(os.path.join(staging, part), target)
    stamp = time.time() - 1000 + order
    os.utime(target, (stamp, stamp))
    return target


@pytest.mark.parametrize("files_per_trigger", [1, 64])
def test_weekly_stream_drops_late_lines(spark, files_per_trigger):
    d = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(d, "landing")
    os.makedirs(landing)
    day1 = [_line(1, "200", "A1", 3, dt.datetime(2023, 3, 1, 9), 1.0, "7", dt.datetime(2023, 3, 2)),
            _line(2, "201", "A1", 4, dt.datetime(2023, 2, 10, 9), 1.0, "7", dt.datetime(2023, 3, 2))]
    # Older than the watermark left by day 1 (1 March minus 14 days): dropped.
    day2 = [_line(3, "202", "A1", 5, dt.datetime(2023, 2, 14, 9), 1.0, "7", dt.datetime(2023, 3, 3)),
            _line(4, "200", "A1", 3, dt.datetime(2023, 3, 1, 9), 1.0, "7", dt.datetime(2023, 3, 3)),
            _line(5, "203", " A1 ", 1, dt.datetime(2023, 2, 16, 9), 1.0, "7", dt.datetime(2023, 3, 3))]
    out, ck = os.path.join(d, "out"), os.path.join(d, "ck")
    for order, (name, rows) in enumerate([("day2a", day2[:2]), ("day1a", day1[:1]), ("day1b", day1[1:]), ("day2b", day2[2:])]):
        _deliver(spark, landing, name, rows, order)
        if order == 2:
            weekly_units.run(spark, landing, out, ck, files_per_trigger)
    weekly_units.run(spark, landing, out, ck, files_per_trigger)
    got = {(r.stock_code, str(r.week_start)): r.units_sold for r in weekly_units.weekly_units(spark, out).collect()}
    assert weekly_units.dropped_late(spark, out) == 1
    assert got == {("A1", "2023-02-27"): 3, ("A1", "2023-02-06"): 4, ("A1", "2023-02-13"): 1}
