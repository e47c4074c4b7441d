import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import edge_rows, one_per_rule
from tillroll import jobs
from tillroll.operators import loading
from tillroll.operators.keys import assign_dense_ids
from tillroll.plans import ingest as ingest_plan
from tillroll.schemas import LOAD_ORDER
from tillroll.session import new_run_dir
from tillroll.sources.warehouse import Warehouse


def test_dense_ids_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select(F.format_string("inv%05d", (F.col("id") * 7919) % 5000).alias("k"))
    a = dict(assign_dense_ids(base.repartition(3), ["k"], "id", 100).select("k", "id").collect())
    b = dict(assign_dense_ids(base.repartition(17), ["k"], "id", 100).select("k", "id").collect())
    assert a == b
    assert sorted(a.values()) == list(range(101, 5101))
    assert [a[k] for k in sorted(a)] == list(range(101, 5101))


def test_rebuild_numbers_orders_by_invoice_and_items_by_position(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-rebuild"))
    raw = edge_rows(spark).where(F.col("row_no") != 10)
    ingest_plan.rebuild(raw, wh)
    orders = [(r.order_id, r.invoice_no) for r in wh.read("orders").orderBy("order_id").collect()]
    assert orders == [(1, "099"), (2, "100"), (3, "c103")]
    items = [(r.item_id, r.order_id) for r in wh.read("order_items").orderBy("item_id").collect()]
    assert items == [(1, 2), (2, 2), (3, 1), (4, 3), (5, 3)]
    prices = sorted(str(r.unit_price) for r in wh.read("products").collect())
    assert prices == ["0.00", "2.00", "2.55"]


def test_failed_items_write_nothing_and_report(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-fail"))
    loads = {r.table_name: r for r in ingest_plan.ingest(edge_rows(spark), wh)}
    assert loads["orders"].status == "loaded"
    assert loads["order_items"].status == "failed"
    assert loads["order_items"].violations == 1
    assert wh.read("order_items").count() == 0
    report = spark.read.parquet(loads["order_items"].path)
    assert report.where(F.col("violation") == "not_null").count() == 1


def test_rerun_inserts_nothing(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-rerun"))
    first = ingest_plan.ingest(one_per_rule(spark), wh)
    assert [r.inserted for r in first] == [1, 1, 1, 1]
    second = ingest_plan.ingest(one_per_rule(spark), wh)
    assert [r.inserted for r in second] == [0, 0, 0, 0]
    assert all(r.status == "loaded" and r.skipped == r.offered for r in second)
    assert str(wh.read("order_items").first().unit_price) == "7.25"


def test_interrupted_run_resumes_with_same_ids(spark):
    raw = edge_rows(spark).where(F.col("row_no") != 10)
    a = Warehouse(spark, new_run_dir(spark, "test-resume"))
    ingest_plan.ingest(raw, a, stop_after="products")
    assert a.read("orders").count() == 0
    ingest_plan.ingest(raw, a)
    b = Warehouse(spark, new_run_dir(spark, "test-single"))
    ingest_plan.ingest(raw, b)
    for t in ["customers", "products", "orders", "order_items"]:
        cols = [c for c in a.read(t).columns if c != "created_at"]
        assert sorted(a.read(t).select(cols).collect()) == sorted(b.read(t).select(cols).collect())


def test_upsert_keeps_one_row_per_key(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-upsert"))
    rows = spark.createDataFrame([("A", "2024-01-01", 1), ("B", "2024-01-01", 2)], "stock_code string, d string, u int")
    df = rows.select("stock_code", F.to_date("d").alias("week_start"), F.col("u").alias("units_sold"))
    wh.upsert(df, "demand_weekly")
    wh.upsert(df.where("stock_code = 'A'").withColumn("units_sold", F.lit(5)), "demand_weekly")
    got = dict((r.stock_code, r.units_sold) for r in wh.read("demand_weekly").collect())
    assert got == {"A": 5, "B": 2}


def test_staging_is_hidden_from_readers(spark):
    root = new_run_dir(spark, "test-hidden")
    wh = Warehouse(spark, root)
    staged = wh.stage(spark.createDataFrame([("x",)], "customer_id string"), "customers")
    assert os.path.basename(staged).startswith("_")
    assert wh.read("customers").count() == 0
    wh.publish_append(staged, "customers")
    assert wh.read("customers").count() == 1


def test_upsert_rewrites_only_touched_partitions(spark):
    root = new_run_dir(spark, "test-partitions")
    wh = Warehouse(spark, root)
    rows = spark.createDataFrame(
        [("A", "2024-01-01", 1), ("B", "2024-01-01", 2), ("A", "2024-01-08", 3)], "stock_code string, d string, u int")
    df = rows.select("stock_code", F.to_date("d").alias("week_start"), F.col("u").alias("units_sold"))
    wh.upsert(df, "demand_weekly")

    def files():
        rows = os.path.join(root, "demand_weekly", "gen-000000", "rows")
        return {week: set(os.listdir(os.path.join(rows, week))) for week in os.listdir(rows) if "=" in week}

    before = files()
    change = df.where("stock_code = 'A' AND week_start = DATE'2024-01-08'").withColumn("units_sold", F.lit(9))
    wh.upsert(change, "demand_weekly")
    got = sorted((r.stock_code, str(r.week_start), r.units_sold) for r in wh.read("demand_weekly").collect())
    assert got == [("A", "2024-01-01", 1), ("A", "2024-01-08", 9), ("B", "2024-01-01", 2)]
    after = files()
    assert set(before) == set(after) == {"week_start=2024-01-01", "week_start=2024-01-08"}
    assert before["week_start=2024-01-01"] == after["week_start=2024-01-01"]
    assert not before["week_start=2024-01-08"] & after["week_start=2024-01-08"]


def test_upsert_keeps_ids_and_columns_that_new_rows_lack(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-ids"))
    features = "customer_id string, snapshot_date string, frequency int"
    first = spark.createDataFrame([("b", "2024-01-31", 1), ("a", "2024-02-29", 2), (None, "2024-01-31", 3)], features)
    wh.upsert(first.withColumn("churn_score", F.lit(0.25)), "customer_features")
    wh.upsert(spark.createDataFrame([("c", "2024-01-31", 4), ("b", "2024-01-31", 5), (None, "2024-01-31", 6)], features), "customer_features")
    got = sorted((r.feature_id, r.customer_id, r.frequency, None if r.churn_score is None else float(r.churn_score)) for r in wh.read("customer_features").collect())
    assert got == [(1, None, 3, 0.25), (2, "a", 2, 0.25), (3, "b", 5, 0.25), (4, None, 6, None), (5, "c", 4, None)]


def test_refused_or_interrupted_upsert_changes_nothing(spark, monkeypatch):
    wh = Warehouse(spark, new_run_dir(spark, "test-refused"))
    week = ["DATE'2024-01-01' week_start", "1 units_sold"]
    old = spark.range(2).selectExpr("cast(id as string) stock_code", *week)
    wh.upsert(old, "demand_weekly", references={"stock_code": old})
    before = sorted(wh.read("demand_weekly").collect())
    with pytest.raises(ValueError, match="share a key"):
        wh.upsert(old.unionByName(old), "demand_weekly")
    with pytest.raises(ValueError, match="does not exist"):
        wh.upsert(spark.range(3).selectExpr("cast(id as string) stock_code", *week), "demand_weekly", references={"stock_code": old})

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(Warehouse, "replace", stop)
        wh.upsert(old.selectExpr("stock_code", "date_add(week_start, 7 * cast(stock_code as int)) week_start", "7 units_sold"), "demand_weekly")
    assert sorted(wh.read("demand_weekly").collect()) == before


def test_too_long_customer_fails_its_load_and_stops_the_run(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-too-long"))
    # A made-up account number longer than the stored limit of 50 characters.
    raw = one_per_rule(spark).withColumn("customer_id", F.lit("9" * 51))
    loads = {r.table_name: r for r in ingest_plan.ingest(raw, wh)}
    assert loads["customers"].status == "failed" and loads["customers"].violations == 1
    assert loads["customers"].inserted == 0 and wh.read("customers").count() == 0
    assert [loads[t].status for t in ["products", "orders", "order_items"]] == ["not_run"] * 3
    assert all(loads[t].skipped is None and loads[t].violations is None for t in ["products", "orders", "order_items"])


@pytest.fixture
def large_tables(spark, tmp_path):
    """A folder with edge rows and stored tables of a row each, in a session that treats all tables as large."""
    edge_rows(spark).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    wh = Warehouse(spark, f"{tmp_path}/stored")
    ingest_plan.ingest(one_per_rule(spark), wh)
    for t in LOAD_ORDER:
        wh.read(t).write.parquet(f"{tmp_path}/loaded_{t}.parquet")
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in large}
    for name, value in large.items():
        spark.conf.set(name, value)
    yield str(tmp_path)
    for name, value in before.items():
        spark.conf.set(name, value)


def test_references_of_large_tables_are_checked(spark, large_tables):
    assert jobs.check_foreign_keys(spark, large_tables).collect() == []


def test_required_values_of_large_tables_are_checked(spark, large_tables):
    missing = {tuple(r) for r in jobs.check_not_null(spark, large_tables).collect()}
    assert missing == {("order_items", "10", "quantity"), ("order_items", "10", "unit_price")}


def test_rows_of_large_tables_are_summed_up(spark, large_tables):
    summary = {r.table_name: tuple(r)[1:] for r in jobs.load_summary(spark, large_tables).collect()}
    assert summary == {"customers": (3, 3, 0), "products": (3, 3, 0), "orders": (4, 4, 0), "order_items": (6, 6, 0)}


def test_lines_without_an_order_are_found_without_numbering(spark, large_tables, monkeypatch):
    monkeypatch.setattr("tillroll.operators.loading.assign_dense_ids", None)
    assert [r.row_no for r in jobs.orphan_items(spark, large_tables).collect()] == [9]


def test_only_lines_beyond_the_stored_ones_are_new(spark):
    line = "order_id bigint, stock_code string, quantity int, unit_price decimal(10,2), sheet_no int, row_no int"
    orders = [(5, "A"), (5, "A"), (7, "A"), (9, None), (10, "A"), (-3, "A"), (10, "A")]
    rows = [(order, code, 1, Decimal("1.50"), 1, n) for n, (order, code) in enumerate(orders)]
    stored = spark.createDataFrame([rows[0], rows[3]], line).drop("sheet_no", "row_no")
    lines = spark.createDataFrame(rows, line)
    assert sorted(r.row_no for r in loading.skip_replays(lines, stored).collect()) == [1, 2, 4, 5, 6]
    assert loading.skip_replays(lines, stored.limit(0)).count() == 7


def test_lines_of_new_orders_stay_in_their_tasks(spark, large_tables):
    stored = spark.createDataFrame([(5, "A", 1, Decimal("1.50"))], "order_id bigint, stock_code string, quantity int, unit_price decimal(10,2)")
    lines = spark.range(6, 86, 1, 4).selectExpr("id order_id", "'A' stock_code", "1 quantity", "cast(1.5 as decimal(10,2)) unit_price",
                                                "1 sheet_no", "id row_no", "spark_partition_id() task")
    new = loading.skip_replays(lines, stored).withColumn("task_now", F.spark_partition_id()).collect()
    assert len(new) == 80 and all(r.task == r.task_now for r in new)
