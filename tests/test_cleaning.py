import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import edge_rows, one_per_rule
from tillroll.operators import cleaning, normalize
from tillroll.sources.raw import MissingColumnsError, typed_lines, validate_columns


def test_valid_schema_passes_unchanged(spark):
    df = one_per_rule(spark)
    assert validate_columns(df).count() == 6


def test_missing_column_names_it(spark):
    df = one_per_rule(spark).drop("customer_id")
    with pytest.raises(MissingColumnsError, match="missing expected columns") as err:
        validate_columns(df)
    assert "customer_id" in str(err.value)


def test_each_rule_rejects_its_line(spark):
    kept, rejected = cleaning.clean(one_per_rule(spark))
    rows = kept.collect()
    assert len(rows) == 1
    assert rows[0]["row_no"] == 1
    assert rows[0]["description"] == "Blue Enamel Jug"
    reasons = dict(rejected.select("row_no", "reject_reason").collect())
    assert reasons == {2: "cancellation", 3: "bad_price", 4: "non_product", 5: "bad_quantity", 6: "duplicate"}


def test_invariants_on_kept_lines(spark):
    kept = cleaning.kept_lines(one_per_rule(spark))
    assert kept.where(F.col("invoice_no").startswith("C")).count() == 0
    assert kept.where(F.col("stock_code") == "DOT").count() == 0
    assert kept.where(F.col("quantity") <= 0).count() == 0
    assert kept.where(F.col("unit_price") <= 0).count() == 0
    key = cleaning.DUPLICATE_KEY
    assert kept.groupBy(*key).count().where("count > 1").count() == 0


def test_audit_adds_up(spark):
    audit = {r["step"]: r for r in cleaning.cleaning_audit(one_per_rule(spark)).collect()}
    assert audit["input"]["rows"] == 6
    assert audit["kept"]["rows"] == 1
    assert audit["kept"]["pct_removed"] == 83.3
    removed = sum(audit[r]["rows"] for r in cleaning.REASONS)
    assert removed == 5
    assert [audit[s]["step_order"] for s in ["input", "duplicate", "kept"]] == [1, 7, 8]


def test_audit_of_empty_input(spark):
    empty = one_per_rule(spark).where(F.lit(False))
    audit = {r["step"]: r for r in cleaning.cleaning_audit(empty).collect()}
    assert audit["input"]["rows"] == 0 and audit["kept"]["pct_removed"] is None


def test_edge_outcomes(spark):
    kept, rejected = cleaning.clean(edge_rows(spark))
    assert sorted(r[0] for r in kept.select("row_no").collect()) == [1, 2, 3, 7, 8, 9, 10]
    reasons = dict(rejected.select("row_no", "reject_reason").collect())
    assert reasons == {4: "duplicate", 5: "cancellation", 6: "missing_customer", 11: "bad_quantity"}
    total = kept.count() + rejected.count()
    assert total == 11


def test_edge_tables(spark):
    kept = cleaning.kept_lines(edge_rows(spark))
    customers = {r[0]: (r[1], r[2]) for r in normalize.build_customers(kept).collect()}
    assert customers == {
        "": ("UK", dt.date(2011, 1, 8)),
        "7": ("France", dt.date(2011, 1, 1)),
        "9": ("UK", dt.date(2011, 1, 6)),
    }
    products = {r[0]: (r[1], r[2]) for r in normalize.build_products(kept).collect()}
    assert products["A1"][0] == "Kid'S 3D T-Light"
    assert products["POST"] == ("Postage", pytest.approx(2.555))
    assert products["B2"][0] == "Bowl"
    orders = {r[0]: (r[1], r[2], r[3]) for r in normalize.build_orders(kept).collect()}
    assert orders["100"] == ("7", dt.datetime(2011, 1, 5, 10, 5), "France")
    assert orders["099"] == ("7", dt.datetime(2011, 1, 1, 9, 0), "Spain")
    assert set(orders) == {"099", "100", "104", "c103"}
    assert normalize.build_order_items(kept).count() == 7


def test_nan_price_is_null_after_scan(spark):
    df = one_per_rule(spark).withColumn("unit_price", F.when(F.col("row_no") == 1, F.lit(float("nan"))).otherwise(
        F.col("unit_price")))
    typed = typed_lines(df)
    assert typed.where(F.col("unit_price").isNull()).count() == 1
    kept = cleaning.kept_lines(typed)
    assert kept.where(F.col("row_no") == 1).count() == 1


def test_tagging_moves_lines_once(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = cleaning.tag_lines(edge_rows(spark))._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange ") == 1
