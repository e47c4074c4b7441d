"""Daily replay computed for all days at once equals loading the days one by one."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.plans import ingest as ingest_plan
from tillroll.plans import replay as replay_plan
from tillroll.session import new_run_dir
from tillroll.sources.raw import typed_scan
from tillroll.sources.warehouse import stored_warehouse

TABLE_COLUMNS = {
    "customers": ["customer_id", "country", "first_purchase"],
    "products": ["stock_code", "description", "unit_price"],
    "orders": ["order_id", "invoice_no", "customer_id", "invoice_date", "country"],
    "order_items": ["item_id", "order_id", "stock_code", "quantity", "unit_price"],
}


@pytest.fixture(scope="module")
def few_days(spark, data_root):
    """Six arrival days of the smallest table set: one re-delivered day, then five new ones."""
    path = os.path.join(data_root, "sf0.001")
    raw = typed_scan(spark, f"{path}/invoice_lines.parquet")
    ordered = [r[0] for r in raw.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").limit(30).collect()]
    days = [ordered[0]] + ordered[-5:]
    return path, raw.where(F.to_date("received_at").isin(days)), days


def test_replay_equals_day_by_day(spark, few_days):
    path, lines, days = few_days
    one_by_one = stored_warehouse(spark, new_run_dir(spark, "test-daily"), path)
    for d in days:
        ingest_plan.ingest(lines.where(F.to_date("received_at") == F.lit(d)), one_by_one)
    together = stored_warehouse(spark, new_run_dir(spark, "test-replay"), path)
    result = replay_plan.replay(replay_plan.batch_lines(lines), together, ingest_plan.DEFAULT_LOAD_TS)
    replay_plan.load_replay(result, together)
    for table, cols in TABLE_COLUMNS.items():
        a = sorted(one_by_one.read(table).select(cols).collect())
        b = sorted(together.read(table).select(cols).collect())
        assert a == b, table


def test_first_batch_date_is_first_successful_day(spark, few_days):
    path, lines, days = few_days
    wh = stored_warehouse(spark, new_run_dir(spark, "test-replay-days"), path)
    result = replay_plan.replay(replay_plan.batch_lines(lines), wh, ingest_plan.DEFAULT_LOAD_TS)
    firsts = dict(result.customers.select("customer_id", "first_batch_date").collect())
    assert firsts and set(firsts.values()) <= set(days)


def test_failing_day_delays_inserts_like_day_by_day(spark):
    import datetime as dt

    from tillroll.schemas import RAW_SCHEMA
    from tillroll.sources.warehouse import Warehouse

    def line(row_no, invoice, code, cust, country, day):
        ts = dt.datetime(2023, 5, day, 9, 0)
        return (row_no, 0, invoice, code, "MUG", 2, ts, 1.5, cust, country, ts + dt.timedelta(hours=20))

    # Made-up lines: day 2 has a country longer than the stored limit.
    rows = [
        line(1, "900", "A1", "1", "UK", 1),
        line(2, "901", "A1", "2", "X" * 101, 2),
        line(3, "902", "B2", "3", "France", 2),
        line(4, "903", "B2", "2", "Spain", 3),
        line(5, "904", "C3", "3", "Italy", 3),
    ]
    lines = spark.createDataFrame(rows, RAW_SCHEMA)
    one_by_one = Warehouse(spark, new_run_dir(spark, "test-fail-daily"))
    for d in sorted({r[10].date() for r in rows}):
        ingest_plan.ingest(lines.where(F.to_date("received_at") == F.lit(d)), one_by_one)
    together = Warehouse(spark, new_run_dir(spark, "test-fail-replay"))
    result = replay_plan.replay(replay_plan.batch_lines(lines), together, ingest_plan.DEFAULT_LOAD_TS)
    replay_plan.load_replay(result, together)
    assert result.failed_days["customers"] == {dt.date(2023, 5, 3)}  # lines of 2 May arrive on 3 May
    for table, cols in TABLE_COLUMNS.items():
        a = sorted(one_by_one.read(table).select(cols).collect())
        b = sorted(together.read(table).select(cols).collect())
        assert a == b, table
    countries = dict(together.read("customers").select("customer_id", "country").collect())
    assert countries == {"1": "UK", "2": "Spain", "3": "Italy"}


def test_only_keys_with_a_faulty_row_are_read_repeatedly(spark, tmp_path):
    import datetime as dt

    days = [dt.date(2024, 1, n) for n in range(1, 5)]
    rows = [("fine", days[0], False), ("fine", days[2], False), ("late", days[0], False), ("late", days[1], True),
            ("faulty", days[1], True), ("faulty", days[2], True), ("faulty", days[3], False)]
    found = replay_plan._failing_days(spark.createDataFrame(rows, f"k string, {replay_plan.DAY} date, _bad boolean"),
                                      ["k"], f"{tmp_path}/suspects")
    assert found == {days[1], days[2]}
    assert {r.k for r in spark.read.parquet(f"{tmp_path}/suspects").collect()} == {"late", "faulty"}
