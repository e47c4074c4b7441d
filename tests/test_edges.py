"""Edges of single jobs: stored values that stay as they are, empty input, overflow, exact times."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.fixtures import one_per_rule
from tillroll import jobs
from tillroll.operators.arrivals import late_line_report
from tillroll.operators.features import churn_target
from tillroll.plans import ingest as ingest_plan
from tillroll.plans import replay as replay_plan
from tillroll.session import new_run_dir
from tillroll.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def folder(spark):
    """Raw lines with one NaN price and a column of their own."""
    path = new_run_dir(spark, "test-edges")
    price = F.when(F.col("row_no") == 1, F.lit(float("nan"))).otherwise(F.col("unit_price"))
    one_per_rule(spark).withColumn("unit_price", price).withColumn("branch", F.lit("north")).write.parquet(f"{path}/invoice_lines.parquet")
    return path


def test_single_rules_leave_other_lines_unchanged(spark, folder):
    for job in (jobs.drop_cancellations, jobs.drop_missing_customer, jobs.drop_nonpositive_quantity, jobs.drop_non_product_codes, jobs.strip_text):
        assert math.isnan(job(spark, folder).where("row_no = 1").first().unit_price)
    assert jobs.drop_nonpositive_price(spark, folder).where("row_no = 1").first().unit_price is None


def test_column_check_keeps_extra_columns(spark, folder):
    assert jobs.validate_columns(spark, folder).first().branch == "north"


def test_cleaning_nothing_gives_nothing(spark):
    prep = ingest_plan.prepare(one_per_rule(spark).where("false"), new_run_dir(spark, "test-empty"))
    assert prep.kept.count() == prep.rejected.count() == prep.built["orders"].count() == 0


def test_tables_after_a_failed_load_still_say_what_was_offered(spark):
    raw = one_per_rule(spark).withColumn("customer_id", F.lit("9" * 51))
    loads = ingest_plan.ingest(raw, Warehouse(spark, new_run_dir(spark, "test-offered")))
    assert [(r.status, r.offered, r.skipped) for r in loads] == [("failed", 1, 0)] + [("not_run", 1, None)] * 3


def test_daily_loads_refuse_the_totals_that_a_plain_load_refuses(spark):
    raw = one_per_rule(spark).where("row_no = 1").withColumn("unit_price", F.lit(9e7)).withColumn("quantity", F.lit(1000))
    plain, daily = (Warehouse(spark, new_run_dir(spark, f"test-total-{k}")) for k in range(2))
    ingest_plan.ingest(raw, plain)
    replay_plan.load_replay(replay_plan.replay(replay_plan.batch_lines(raw), daily, jobs.LOAD_TS), daily)
    for table, rows in (("orders", 1), ("order_items", 0)):
        assert plain.read(table).count() == daily.read(table).count() == rows


def test_rebuilt_tables_declare_their_columns(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-declared"))
    wh.rebuild_all()
    for table in ("orders", "order_items", "demand_weekly"):
        assert spark.read.parquet(f"{wh.root}/{table}/gen-000001/*").schema.names == wh.schema(table).names
        assert wh.read(table).count() == 0


def test_guest_orders_count_toward_the_end_of_the_data(spark):
    t = dt.datetime
    rows = [("1", "7", t(2022, 12, 1), 5.0), ("2", None, t(2023, 6, 1), 5.0)]
    history = spark.createDataFrame(rows, "invoice_no string, customer_id string, invoice_date timestamp_ntz, line_total double")
    orders = spark.createDataFrame([("1", "7", dt.date(2022, 12, 1))], "invoice_no string, customer_id string, order_date date")
    rfm = spark.createDataFrame([("7", dt.date(2022, 12, 31))], "customer_id string, snapshot_date date")
    assert churn_target(history, orders, rfm, "2022-12-31").first().churned is True


def test_late_means_more_than_two_days_to_the_microsecond(spark):
    t = dt.datetime
    rows = [("1", t(2023, 1, 1), t(2023, 1, 3)), ("2", t(2023, 1, 1), t(2023, 1, 3, 0, 0, 0, 500000))]
    late = late_line_report(spark.createDataFrame(rows, "invoice_no string, invoice_date timestamp_ntz, received_at timestamp_ntz"))
    assert [r.late_lines for r in late.collect()] == [1]
